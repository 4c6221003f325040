"""The cell log: every version of each cell, and the record that wrote it.

The wide-column table is stored as a log that is only appended to.  Which version is
current follows from the versions alone, so arrival order and batch boundaries don't matter:

* a version written by a record beats all that came from a snapshot of the store;
* of the former the greatest ``version_time`` (publish time) wins, then ``source_id``,
  the value by its UTF-8 bytes, and ``line_number``, where none is lowest;
* of the latter the greatest ``version_time`` wins, then the value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventpipe.functions.time import window_seconds
from eventpipe.operators.cells import CELL_KEY

SNAPSHOT = "snapshot"
LOG_COLUMNS = (*CELL_KEY, "version_time", "origin", "source_id", "line_number", "value")
# Row keys are counted in this many buckets; those of a bucket with more versions than one task should take are crowded.
BUCKETS = 1 << 16
TASK_VERSIONS = 1_000_000


def _rank() -> Column:
    """All that a version has besides its cell, in the order that decides which one is current."""
    return F.struct((F.col("origin") != SNAPSHOT).alias("recorded"), "version_time", "source_id", "value", "line_number", "origin")


def record_versions(cells: DataFrame) -> DataFrame:
    """Cells of records (from ``unpivot_cells``) as versions: a projection, no shuffle."""
    return cells.withColumnRenamed("publish_time", "version_time").select(*LOG_COLUMNS)


def snapshot_versions(snapshot: DataFrame) -> DataFrame:
    """The stored versions of a wide-column store."""
    none = {"origin": F.lit(SNAPSHOT), "source_id": F.lit(None).cast("bigint"), "line_number": F.lit(None).cast("int")}
    return snapshot.withColumns(none).select(*LOG_COLUMNS)


def _by_row(log: DataFrame, task_versions: int) -> tuple[DataFrame, DataFrame | None]:
    """The log with all versions of a row key in one partition, and the versions of crowded row keys, if any.

    Cells of a record share most of their text, so they take far less room in a shuffle side by side than spread by cell.
    There are as many partitions as keep a task's versions in memory, however long the log has grown.
    """
    bucket = F.pmod(F.xxhash64("row_key"), F.lit(BUCKETS))
    sizes = log.groupBy(bucket.alias("bucket")).count()
    full = F.collect_list(F.when(F.col("count") > task_versions, F.col("bucket")))
    found = sizes.agg(F.sum("count").alias("versions"), full.alias("full")).first()
    needed = -(-(found["versions"] or 0) // max(task_versions, 1))
    # Left to itself, Spark may also merge small partitions.
    usual = int(log.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitions = [needed] if needed > usual else []
    if not found["full"]:
        return log.repartition(*partitions, "row_key"), None
    crowded = bucket.isin(found["full"])
    return log.where(~crowded).repartition(*partitions, "row_key"), log.where(crowded)


def _newest(log: DataFrame) -> DataFrame:
    newest = log.groupBy(*CELL_KEY).agg(F.max(_rank()).alias("newest"))
    return newest.select(*CELL_KEY, *[f"newest.{name}" for name in LOG_COLUMNS if name not in CELL_KEY])


def current_versions(log: DataFrame, task_versions: int = TASK_VERSIONS) -> DataFrame:
    """The current version of each cell; cells of crowded row keys are reduced on every partition first."""
    rows, crowded = _by_row(log, task_versions)
    return _newest(rows) if crowded is None else _newest(rows).unionByName(_newest(crowded))


def cell_history(log: DataFrame, task_versions: int = TASK_VERSIONS) -> DataFrame:
    """All versions with ``is_current``, true for exactly one version of each cell.

    Each version is shuffled once.  For crowded row keys the current versions are found by an
    aggregate and joined back, so the versions of a hot cell are never sorted, and Spark may split them.
    """
    rows, crowded = _by_row(log, task_versions)
    newest = F.max(_rank()).over(Window.partitionBy(*CELL_KEY))
    history = _marked(rows.withColumn("newest", newest))
    if crowded is None:
        return history
    return history.unionByName(_marked(crowded.join(_newest(crowded).select(*CELL_KEY, _rank().alias("newest")), list(CELL_KEY))))


def _marked(versions: DataFrame) -> DataFrame:
    return versions.select(*LOG_COLUMNS, _rank().eqNullSafe(F.col("newest")).alias("is_current"))


def expired(log: DataFrame, retention: int | str = "1 day") -> Column:
    """Which versions of the log's history were replaced and are older than its newest version by more than ``retention``."""
    newest = log.agg(F.unix_micros(F.max("version_time"))).first()[0]
    if newest is None:
        return F.lit(False)
    return ~F.col("is_current") & (F.unix_micros("version_time") < newest - window_seconds(retention) * 1_000_000)
