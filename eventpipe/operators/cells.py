"""The wide-column view: cells keyed by row key, family and qualifier.

Each good record with a row key sets one cell per non-null top-level field
(family ``events``, qualifier = field name, value = field text).  A rewrite
replaces the cells it names and keeps the others; null fields never erase a cell.

The table is an append-only *cell log*; the current value of a cell is the
version with the greatest ``(publish_time, source_id, value)``, chosen by a
grouped ``max_by``.  That aggregate has a map-side partial step, so a row key
written by a very large share of records (one busy user, say) is reduced on
each partition before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventpipe.functions.json import is_json_null, is_string, last_field_ignoring_case, unquoted_json, value_text
from eventpipe.functions.staging import materialize, stage
from eventpipe.operators.decode import RECORD_ID

FAMILY = "events"
NO_ROW_KEY = "no_row_key"
CELL_KEY = ("row_key", "family", "qualifier")


def derive_row_key(good: DataFrame, field_name: str = "uuid") -> DataFrame:
    """Add ``row_key`` and ``reason`` (``no_row_key`` when there is none) to good records.

    The key is the last non-null field named ``field_name`` in any letter case,
    when that value is a non-empty string.
    """
    found = stage(good, {"_key": last_field_ignoring_case(F.col("fields"), field_name)})
    found = stage(found, {"_key_text": F.when(
        is_string(F.col("_key")), F.try_variant_get(F.col("_key"), "$", "string")
    )})
    key = F.when(F.col("_key_text") != "", F.col("_key_text"))
    keyed = materialize(found, {"row_key": key, "reason": F.when(key.isNull(), F.lit(NO_ROW_KEY))})
    return keyed.drop("_key", "_key_text")


def unpivot_cells(keyed: DataFrame, family: str = FAMILY) -> DataFrame:
    """One cell per non-null top-level field of each record that has a row key.

    Keeps the record id columns and ``publish_time``; nested values are not
    split, they become compact JSON with sorted keys.
    """
    carried = [c for c in (*RECORD_ID, "publish_time") if c in keyed.columns]
    exploded = keyed.filter(F.col("row_key").isNotNull()).select(
        *carried, "row_key", F.explode(F.col("fields")).alias("field")
    )
    present = stage(exploded.filter(~is_json_null(F.col("field.value"))), {"_json": unquoted_json(F.col("field.value"))})
    return present.select(
        *carried,
        "row_key",
        F.lit(family).alias("family"),
        F.col("field.key").alias("qualifier"),
        value_text(F.col("field.value"), text=F.col("_json")).alias("value"),
    )


def latest_cells(versions: DataFrame, order: list[str]) -> DataFrame:
    """One row per cell: the value of the version greatest by ``order`` (then by value)."""
    rank = F.struct(*[F.col(c) for c in order], F.col("value"))
    return versions.groupBy(*CELL_KEY).agg(F.max_by("value", rank).alias("value"))


def current_cell_snapshot(snapshot: DataFrame) -> DataFrame:
    """Reduce stored cell versions to the current value: the greatest ``version_time`` wins."""
    return snapshot.groupBy(*CELL_KEY).agg(
        F.max_by("value", F.struct("version_time", "value")).alias("value"),
        F.max("version_time").alias("version_time"),
    )


def cell_versions(cells: DataFrame) -> DataFrame:
    """Cells of records as cell-log rows (the ordering columns travel with the value)."""
    return cells.select(*CELL_KEY, "value", "publish_time", "source_id")


def upsert_cells(current: DataFrame | None, cells: DataFrame) -> DataFrame:
    """Merge new cells onto the current cells: a new cell always beats a stored one.

    Among new cells of one cell the greatest ``publish_time`` wins, then the
    greatest ``source_id``, then the greatest value.  ``current`` has
    ``row_key, family, qualifier, value`` (or is None for an empty table).
    """
    new = cell_versions(cells).select(*CELL_KEY, "value", F.lit(1).alias("is_new"), "publish_time", "source_id")
    if current is None:
        merged = new
    else:
        old = current.select(
            *CELL_KEY,
            "value",
            F.lit(0).alias("is_new"),
            F.lit(None).cast("timestamp").alias("publish_time"),
            F.lit(None).cast("bigint").alias("source_id"),
        )
        merged = old.unionByName(new)
    return latest_cells(merged, ["is_new", "publish_time", "source_id"])


def collect_wide_rows(cells: DataFrame) -> DataFrame:
    """One row per row key with a map of ``family:qualifier`` to the current value.

    A row's entries are bounded by its distinct qualifiers, not by the number of
    records that wrote it.
    """
    return cells.groupBy("row_key").agg(
        F.map_from_entries(
            F.collect_list(F.struct(F.concat_ws(":", "family", "qualifier").alias("k"), F.col("value").alias("v")))
        ).alias("cells")
    ).select("row_key", "cells", F.size("cells").cast("int").alias("cell_count"))


def user_keyed_cells(good: DataFrame, field_name: str = "UserUUID") -> DataFrame:
    """A wide-column view keyed by user: each row holds the fields of the user's latest records."""
    keyed = derive_row_key(good, field_name)
    return upsert_cells(None, unpivot_cells(keyed))


# The same result as current_cell_snapshot in DuckDB SQL over the input tables, for tests.
CURRENT_CELL_SNAPSHOT_SQL = """
SELECT row_key, family, qualifier, arg_max(value, version_time) AS value, max(version_time) AS version_time
FROM cell_snapshot
GROUP BY row_key, family, qualifier
"""
