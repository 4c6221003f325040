"""Jobs that mend or shrink the tables that the ingest has written, while it goes on.

Each takes a snapshot of a table and puts corrected rows in its place
(``eventpipe.plans.tables.replace_rows``): readers see the table as it was or as it is,
and batches that the ingest commits meanwhile stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpipe import schemas
from eventpipe.functions.json import parse_object, resolve_fields
from eventpipe.functions.staging import materialize
from eventpipe.operators.cell_log import LOG_COLUMNS, cell_history, expired
from eventpipe.operators.conform import conform
from eventpipe.operators.deadletter import RAW
from eventpipe.plans.ingest import IngestTables
from eventpipe.plans.tables import Snapshot, append_batch, ensure_table, read_batch, read_table, replace_rows, snapshot, workspace

RAW_WITH_METADATA = f"{schemas.RAW}, Metadata STRING"
REPLAY = "replay"


def correct_rollups(spark: SparkSession, tables: IngestTables, counts: DataFrame) -> DataFrame:
    """Make the rollup table hold exactly ``counts`` (``event, total, timestamp``).

    The streaming ingest leaves out late records and windows that are still
    open.  Returns the corrected rows with ``streamed_total``, the total stored before, null where
    the window was missing.  A table that is right already is not rewritten,
    so a second correction changes nothing.
    """
    before = snapshot(spark, tables.rollup)
    keys = ["event", "timestamp"]
    stored = before.rows(schemas.ROLLUP).groupBy(*keys).agg(F.sum("total").alias("streamed_total"), F.count("*").alias("copies"))
    # Both sides have one row for each event and window.
    compared = counts.join(stored, keys, "full").select(*keys, "total", "streamed_total", "copies")
    path = workspace(spark, "rollup_correction")
    compared.write.parquet(path)
    compared = spark.read.schema(f"{schemas.ROLLUP}, streamed_total BIGINT, copies BIGINT").parquet(path)
    right = F.col("total").eqNullSafe(F.col("streamed_total")) & (F.col("copies") == 1)
    corrected = compared.where("total IS NOT NULL")
    if not compared.where(~right).isEmpty():
        replace_rows(corrected.select(*schemas.struct(schemas.ROLLUP).fieldNames()), before)
    return corrected.select("event", "timestamp", "total", "streamed_total")


def expire_cell_versions(spark: SparkSession, tables: IngestTables, retention: int | str = "1 day") -> DataFrame:
    """Remove replaced cell versions older than ``retention`` from the cell log; return the log's history afterwards.

    Age counts back from the newest version.  No current value changes.
    Where nothing has expired, the log is not rewritten.
    """
    before = snapshot(spark, tables.cells)
    log = before.rows(schemas.CELL_LOG)
    history, past = cell_history(log), expired(log, retention)
    if not history.where(past).isEmpty():
        replace_rows(history.where(~past).select(*LOG_COLUMNS), before)
    return cell_history(read_table(spark, tables.cells, schemas.CELL_LOG))


def replay_dead_letters(spark: SparkSession, tables: IngestTables) -> DataFrame:
    """Give the raw table a ``Metadata`` column and ingest its dead letters again; return the raw table.

    Records that now fit move to the raw table.  Others stay dead letters, with
    the reason that now applies and the time at which they first failed.  Other stages' letters stay as they are.

    A replay first stores what it will do.  If it is interrupted, the next
    call finishes that replay, so no row is lost or doubled.
    """
    letters = ", ".join((schemas.DEAD_LETTERS, RAW_WITH_METADATA.replace("Timestamp TIMESTAMP", "client_time TIMESTAMP")))
    ensure_table(spark, tables.raw, RAW_WITH_METADATA, version=1)
    now = snapshot(spark, tables.dead_letters)
    work = f"{tables.work}/{REPLAY}"
    append_batch(spark.createDataFrame([(batch,) for batch in now.batches], "batch STRING"), f"{work}/batches", REPLAY, now.rewrite)
    batches = read_batch(spark, f"{work}/batches", "batch STRING", REPLAY, now.rewrite).collect()
    before = Snapshot(spark, now.table, now.rewrite, frozenset(r["batch"] for r in batches), now.covered)

    append_batch(_refitted(before.rows(schemas.DEAD_LETTERS)).select(*schemas.struct(letters).fieldNames()), f"{work}/letters", REPLAY, now.rewrite)
    refitted = read_batch(spark, f"{work}/letters", letters, REPLAY, now.rewrite)
    accepted = refitted.where("reason IS NULL").select("event", "Name", "UUID", "UserUUID", F.col("client_time").alias("Timestamp"), "Metadata")
    append_batch(accepted, tables.raw, REPLAY, now.rewrite)
    replace_rows(refitted.where("reason IS NOT NULL").select(*schemas.struct(schemas.DEAD_LETTERS).fieldNames()), before)
    return read_table(spark, tables.raw, RAW_WITH_METADATA)


def _refitted(letters: DataFrame) -> DataFrame:
    """Dead letters with the raw columns of their records; ``reason`` is null for those of stage raw that fit now."""
    failed = F.col("stage") == RAW
    letters = letters.withColumnsRenamed({"timestamp": "failed_at", "reason": "old_reason"})
    parsed = materialize(letters, {"fields": resolve_fields(parse_object(F.when(failed, F.col("data"))))})
    types = schemas.RAW_TYPES | {"Metadata": "JSON"}
    fitted = conform(parsed, types).withColumnRenamed("Timestamp", "client_time")
    # A letter that can't be read again keeps its reason, as do those of other stages.
    reason = F.when(F.col("fields").isNotNull(), F.col("reason")).otherwise(F.col("old_reason"))
    return fitted.withColumn("reason", reason).withColumnRenamed("failed_at", "timestamp")
