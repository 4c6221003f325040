"""Dead letters: every record that failed a stage, kept for later analysis.

Stages and reasons:

* ``decode``: ``malformed_json``, ``missing_name``, ``invalid_name``; ``data``
  is ``{"json": <original payload>}``.
* ``raw`` and ``rollup``: ``unknown_field``, ``bad_type``; ``data`` is the
  failed row's own compact JSON.
* ``cells``: ``no_row_key``; ``data`` is the decoded record's JSON.

``timestamp`` is the processing time, not derived from the input.  One record
can fail in several stages (a raw reject without a row key gives two).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventpipe.functions.json import record_json, wrap_payload
from eventpipe.operators.decode import RECORD_ID

DECODE, RAW, ROLLUP, CELLS = "decode", "raw", "rollup", "cells"
COLUMNS = (*RECORD_ID, "stage", "reason", "data", "timestamp")


def wrap_bad_payload(bad: DataFrame) -> DataFrame:
    """Add ``data``: the original payload wrapped in a one-field JSON object."""
    return bad.withColumn("data", wrap_payload(F.col("payload")))


def _letters(failed: DataFrame, stage: str, data: Column, clock: Column) -> DataFrame:
    ids = [F.col(c) if c in failed.columns else F.lit(None).cast(t).alias(c)
           for c, t in zip(RECORD_ID, ("string", "bigint", "int"))]
    return failed.select(*ids, F.lit(stage).alias("stage"), "reason", data.alias("data"), clock.alias("timestamp"))


def record_dead_letters(rejected: DataFrame, stage: str, clock: Column | None = None) -> DataFrame:
    """Dead letters for decoded records rejected by ``stage``; rows must carry ``fields`` and ``reason``."""
    failed = rejected.filter(F.col("reason").isNotNull())
    return _letters(failed, stage, record_json(F.col("fields")), clock if clock is not None else F.current_timestamp())


def rollup_dead_letters(rejected_rollups: DataFrame, clock: Column | None = None) -> DataFrame:
    """Dead letters for rollup rows the rollup table refuses; ``data`` is the row as JSON."""
    failed = rejected_rollups.filter(F.col("reason").isNotNull())
    data = F.to_json(F.struct("event", "total", "timestamp"))
    return _letters(failed, ROLLUP, data, clock if clock is not None else F.current_timestamp())


def record_dead_letters_once(checked: DataFrame, clock: Column | None = None) -> DataFrame:
    """All dead letters of checked records in one pass: decode, raw and cells failures.

    ``checked`` carries ``route``, ``route_reason``, ``raw_reason``, ``row_key``,
    ``fields`` and ``payload`` (see ``eventpipe.plans.ingest.check_records``).
    Each record yields zero, one or two letters through a single ``explode``,
    so the input is read and decoded once rather than once per stage.
    """
    clock = clock if clock is not None else F.current_timestamp()
    letter = "struct<stage:string,reason:string,data:string>"
    none = F.array().cast(f"array<{letter}>")

    def one(stage: str, reason: Column, data: Column) -> Column:
        return F.array(F.struct(F.lit(stage).alias("stage"), reason.alias("reason"), data.alias("data")))

    good = F.col("route") == "good"
    letters = F.when(~good, one(DECODE, F.col("route_reason"), wrap_payload(F.col("payload")))).otherwise(
        F.concat(
            F.when(F.col("raw_reason").isNotNull(), one(RAW, F.col("raw_reason"), record_json(F.col("fields"))))
            .otherwise(none),
            F.when(F.col("row_key").isNull(), one(CELLS, F.lit("no_row_key"), record_json(F.col("fields"))))
            .otherwise(none),
        )
    )
    exploded = checked.select(*RECORD_ID, F.explode(letters).alias("letter"))
    return exploded.select(
        *RECORD_ID, "letter.stage", "letter.reason", "letter.data", clock.alias("timestamp")
    )


def to_dead_letter(parts: list[DataFrame]) -> DataFrame:
    """Union dead letters from several stages into the dead-letter layout."""
    return reduce(lambda a, b: a.unionByName(b), [p.select(*COLUMNS) for p in parts])


def merge_dead_letters(letters: DataFrame) -> DataFrame:
    """Count dead letters by stage and reason."""
    return letters.groupBy("stage", "reason").agg(F.count(F.lit(1)).alias("row_count"))
