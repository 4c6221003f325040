"""Append-only Parquet tables whose appends are safe to retry.

A table is a directory.  Each append is one *batch*, identified by the writer
(the job or streaming query that produced it) and a batch number, and stored
under ``writer=<name>/batch_id=<n>``.  An append first writes to a private
staging directory (``_staging/...``, ignored by readers) and then renames it
into place.  A batch that is already in place is skipped, so re-running a
micro-batch after a crash, or retrying a failed write, never adds rows, and
readers never see a partial batch.  Renaming a directory is atomic on HDFS
and local file systems; on object stores without atomic rename, use a table
format with transactional commits instead.

Stored rows are replaced by a *rewrite*: ``_rewrites/<n>`` holds new rows and the
list of the batches that they stand for, and also appears by one rename.  Readers
take the newest rewrite and the batches it does not cover, so they see the table
as it was or as it is.  Covered batches stay in place, which keeps their replays
without effect and readers that have begun unharmed; their files may be deleted
(not their folders) once no reader is older than the rewrite.

A :class:`CatalogTable` is known by its name instead, in any file format.  There a
batch is a partition whose folder joins the table by one catalog operation, so
nothing is renamed and object stores will do.  Its rows can't be rewritten.

File-system calls go through Hadoop's ``FileSystem`` API, so the same code
works for any Hadoop-compatible URI.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventpipe import schemas

WRITER = "writer"
BATCH_ID = "batch_id"
INIT_WRITER = "init"
STAGING = "_staging"
REWRITES = "_rewrites"
# Ids are most of what is stored; other codecs hardly shrink their digits.
COMPRESSION = "zstd"


class _FileSystem:
    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = jvm.org.apache.hadoop.fs.Path(path).getFileSystem(conf)

    def path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def exists(self, p: str) -> bool:
        return bool(self._fs.exists(self.path(p)))

    def mkdirs(self, p: str) -> None:
        self._fs.mkdirs(self.path(p))

    def folders(self, p: str) -> list[str]:
        """Names of the folders directly in ``p``; none if it does not exist."""
        return [s.getPath().getName() for s in self._fs.listStatus(self.path(p)) if s.isDirectory()] if self.exists(p) else []

    def rename(self, src: str, dst: str) -> bool:
        return bool(self._fs.rename(self.path(src), self.path(dst)))

    def delete(self, p: str) -> None:
        self._fs.delete(self.path(p), True)


@dataclass(frozen=True)
class CatalogTable:
    """A table that the session's catalog knows by ``name``, stored in ``file_format``.

    Restarts need a catalog that outlives the session.  Besides the declared columns the
    table shows each row's ``writer`` and ``batch_id``.  Spark finds no ORC rows by a time with microseconds unless
    ``spark.sql.orc.filterPushdown`` is off; the stored times are right.
    """

    name: str
    file_format: str = "parquet"

    def create(self, spark: SparkSession, schema: StructType) -> None:
        columns = ", ".join(f"`{c.name}` {c.dataType.simpleString()}" for c in schema)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({columns}, {WRITER} STRING, {BATCH_ID} BIGINT) "
            f"USING {self.file_format} PARTITIONED BY ({WRITER}, {BATCH_ID})"
        )

    def holds(self, spark: SparkSession, writer: str, batch_id: int) -> bool:
        return not spark.sql(f"SHOW PARTITIONS {self.name} PARTITION ({_partition(writer, batch_id)})").isEmpty()

    def append(self, df: DataFrame, writer: str, batch_id: int) -> bool:
        """Write ``df`` to a folder of its own and add that as a partition; False if the batch is there already."""
        spark = df.sparkSession
        if self.holds(spark, writer, batch_id):
            return False
        described = spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").where("col_name = 'Location'").first()
        folder = f"{described['data_type'].rstrip('/')}/{writer}-{int(batch_id)}-{uuid.uuid4().hex}"
        df.write.format(self.file_format).save(folder)
        try:
            spark.sql(f"ALTER TABLE {self.name} ADD PARTITION ({_partition(writer, batch_id)}) LOCATION '{folder}'")
        except Exception:
            # Another run of the same batch may have been faster; its rows count.
            if self.holds(spark, writer, batch_id):
                return False
            raise
        return True


def _partition(writer: str, batch_id: int) -> str:
    return f"{WRITER} = '{writer}', {BATCH_ID} = {int(batch_id)}"


def batch_path(table: str, writer: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/{WRITER}={writer}/{BATCH_ID}={int(batch_id)}"


def append_batch(
    df: DataFrame,
    table: str | CatalogTable,
    writer: str,
    batch_id: int,
    attempts: int = 3,
    backoff_seconds: float = 1.0,
    file_format: str = "parquet",
) -> bool:
    """Append ``df`` as batch ``(writer, batch_id)`` of ``table`` unless it is already there.

    Returns True when this call committed the batch, False when it was already
    committed.  A failed attempt is retried with a fresh staging directory; the
    last failure is raised, so a write that keeps failing fails the job.  A
    catalog table is tried once and keeps its own format.
    """
    if isinstance(table, CatalogTable):
        return table.append(df, writer, batch_id)
    spark = df.sparkSession
    fs = _FileSystem(spark, table)
    target = batch_path(table, writer, batch_id)
    if fs.exists(target):
        return False
    last_error: Exception | None = None
    for attempt in range(attempts):
        staging = f"{table.rstrip('/')}/{STAGING}/{writer}-{int(batch_id)}-{uuid.uuid4().hex}"
        try:
            writer_options = {"compression": COMPRESSION} if file_format in ("parquet", "orc") else {}
            df.write.mode("errorifexists").format(file_format).options(**writer_options).save(staging)
            fs.mkdirs(f"{table.rstrip('/')}/{WRITER}={writer}")
            if fs.rename(staging, target):
                return True
            fs.delete(staging)
            if fs.exists(target):
                return False
            raise OSError(f"could not move batch into {target}")
        except Exception as error:  # retried below, then re-raised
            last_error = error
            if fs.exists(staging):
                fs.delete(staging)
            if fs.exists(target):
                return False
            if attempt + 1 < attempts:
                time.sleep(backoff_seconds * (attempt + 1))
    assert last_error is not None
    raise last_error


def ensure_table(spark: SparkSession, table: str | CatalogTable, schema: StructType | str, version: int = 0) -> None:
    """Create a missing table with ``schema`` by committing an empty initial batch.

    A higher ``version`` records further columns of a table that exists; rows stored before have nulls there.
    """
    struct = schemas.struct(schema) if isinstance(schema, str) else schema
    if isinstance(table, CatalogTable):
        return table.create(spark, struct)
    empty = spark.createDataFrame([], struct)
    append_batch(empty, table, INIT_WRITER, version)


@dataclass(frozen=True)
class Snapshot:
    """What a table holds at one moment: its newest rewrite (0: none), and the batches in place with those that the rewrite covers."""

    spark: SparkSession
    table: str
    rewrite: int
    batches: frozenset[str]
    covered: frozenset[str]

    def rows(self, schema: StructType | str) -> DataFrame:
        """The rows of this moment with the declared columns; a column that a file lacks is null."""
        struct = schemas.struct(schema) if isinstance(schema, str) else schema
        paths = [f"{self.table}/{batch}" for batch in sorted(self.batches - self.covered)]
        if self.rewrite:
            paths.append(f"{self.table}/{REWRITES}/{self.rewrite}/rows")
        return self.spark.read.schema(struct).parquet(*paths)


def snapshot(spark: SparkSession, table: str) -> Snapshot:
    fs, table = _FileSystem(spark, table), table.rstrip("/")
    # The rewrite is looked up before the batches: one that commits in between is simply not seen yet.
    newest = max(map(int, fs.folders(f"{table}/{REWRITES}")), default=0)
    covered = [r["batch"] for r in spark.read.parquet(f"{table}/{REWRITES}/{newest}/covered").collect()] if newest else []
    writers = [name for name in fs.folders(table) if name.startswith(f"{WRITER}=")]
    batches = [f"{writer}/{batch}" for writer in writers for batch in fs.folders(f"{table}/{writer}")]
    return Snapshot(spark, table, newest, frozenset(batches), frozenset(covered))


def replace_rows(df: DataFrame, of: Snapshot) -> None:
    """Put ``df`` in the place of all rows of a snapshot; batches committed since then stay.

    Fails, and changes nothing, if the table was rewritten since the snapshot was taken.
    """
    fs, number = _FileSystem(of.spark, of.table), of.rewrite + 1
    staging, target = f"{of.table}/{STAGING}/rewrite-{number}-{uuid.uuid4().hex}", f"{of.table}/{REWRITES}/{number}"
    df.write.parquet(f"{staging}/rows", compression=COMPRESSION)
    of.spark.createDataFrame([(batch,) for batch in sorted(of.batches)], "batch STRING").coalesce(1).write.parquet(f"{staging}/covered")
    fs.mkdirs(f"{of.table}/{REWRITES}")
    if fs.exists(target) or not fs.rename(staging, target):
        fs.delete(staging)
        raise OSError(f"{of.table} was rewritten by another job")


def read_table(spark: SparkSession, table: str | CatalogTable, schema: StructType | str) -> DataFrame:
    """Read a table's rows (all committed batches, rewrites applied) with its declared columns."""
    if isinstance(table, CatalogTable):
        names = (schemas.struct(schema) if isinstance(schema, str) else schema).fieldNames()
        return spark.table(table.name).select(*[F.col(f"`{c}`") for c in names])
    if _FileSystem(spark, table).exists(f"{table.rstrip('/')}/{REWRITES}"):
        return snapshot(spark, table).rows(schema)
    struct = schemas.struct(schema) if isinstance(schema, str) else schema
    full = StructType(list(struct.fields)).add(WRITER, "string").add(BATCH_ID, "long")
    return spark.read.schema(full).parquet(table).select(*[F.col(f"`{c}`") for c in struct.fieldNames()])


def read_batch(spark: SparkSession, table: str, schema: StructType | str, writer: str, batch_id: int) -> DataFrame:
    """Read the rows of one committed batch of a table."""
    struct = schemas.struct(schema) if isinstance(schema, str) else schema
    return spark.read.schema(struct).parquet(batch_path(table, writer, batch_id))


def table_stream(spark: SparkSession, table: str, schema: StructType | str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table's batches as a stream, as they are committed."""
    struct = schemas.struct(schema) if isinstance(schema, str) else schema
    full = StructType(list(struct.fields)).add(WRITER, "string").add(BATCH_ID, "long")
    reader = spark.readStream.schema(full)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(table).select(*[F.col(f"`{c}`") for c in struct.fieldNames()])


def workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's tables under the cluster's shared ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext._jsc.sc().conf().get(
        "spark.checkpoint.dir", ""
    )
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return f"{root.rstrip('/')}/eventpipe/{name}-{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"
