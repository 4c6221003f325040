"""Test-traffic generation: encode events as payloads and corrupt a seeded share.

Random choices are derived from a hash of the seed and the row's id, never from
``rand()``, so the output is the same under any partitioning and any retry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The text a generator sends instead of JSON, to exercise the dead-letter path.
CORRUPT_PAYLOAD = "this is bad data I can't parse"
# Default share of corrupted payloads: 2 in 100,000.
DEFAULT_RATE = 2 / 100_000

EVENT_FIELDS = ("Name", "UUID", "UserUUID", "Timestamp", "Metadata")


def encode_events(events: DataFrame) -> DataFrame:
    """Add ``payload``: compact JSON with keys Name, UUID, UserUUID, Timestamp, Metadata.

    Nulls are written explicitly, so an event without metadata reads
    ``"Metadata":null``; ``<``, ``>`` and ``&`` are written as ``\\u003c``,
    ``\\u003e`` and ``\\u0026``.  ``Metadata`` may be absent (always null) or a
    JSON text, embedded as is.
    """
    metadata = F.col("Metadata") if "Metadata" in events.columns else F.lit(None).cast("string")
    body = F.to_json(
        F.struct(
            F.col("Name").cast("string").alias("Name"),
            F.col("UUID").cast("string").alias("UUID"),
            F.col("UserUUID").cast("string").alias("UserUUID"),
            F.col("Timestamp").cast("bigint").alias("Timestamp"),
            F.lit(None).cast("string").alias("Metadata"),
        ),
        {"ignoreNullFields": "false"},
    )
    escaped = F.regexp_replace(
        F.regexp_replace(F.regexp_replace(body, "<", "\\\\u003c"), ">", "\\\\u003e"), "&", "\\\\u0026"
    )
    embedded = F.when(
        metadata.isNotNull(),
        F.concat(F.regexp_replace(escaped, r',"Metadata":null\}$', ""), F.lit(',"Metadata":'), metadata, F.lit("}")),
    ).otherwise(escaped)
    return events.withColumn("payload", embedded)


def seeded_unit(seed: int, key: Column) -> Column:
    """A uniform number in [0, 1) from the seed and a key, stable across partitionings."""
    digest = F.xxhash64(F.lit(seed), key)
    return F.pmod(digest, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def inject_corruption(payloads: DataFrame, key: str, seed: int = 0, rate: float = DEFAULT_RATE) -> DataFrame:
    """Replace a seeded share ``rate`` of payloads with text that is not JSON; adds ``replaced``."""
    replaced = seeded_unit(seed, F.col(key)) < F.lit(rate)
    return payloads.withColumn("replaced", replaced).withColumn(
        "payload", F.when(F.col("replaced"), F.lit(CORRUPT_PAYLOAD)).otherwise(F.col("payload"))
    )
