"""Publish payloads to a message log that the ingest reads.

The log is a retry-safe table (:mod:`eventpipe.plans.tables`) with the
``messages`` schema.  New ids are above every id already in the log and unique
within a publish: the current maximum (one aggregate) plus Spark's
partition-aware ``monotonically_increasing_id``, so no data passes through the
driver.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventpipe import schemas
from eventpipe.plans.tables import append_batch, ensure_table, read_table

PUBLISHER = "publisher"


def publish_messages(payloads: DataFrame, log: str, batch_id: int | None = None) -> DataFrame:
    """Append one message per ``payload`` row to the log, creating the log if absent.

    ``batch_id`` names this publish; publishing the same batch id again adds
    nothing.  Returns the published rows, read back from the log.
    """
    spark = payloads.sparkSession
    ensure_table(spark, log, schemas.MESSAGES)
    existing = read_table(spark, log, schemas.MESSAGES)
    top = existing.agg(F.max("message_id").alias("top")).first()["top"]
    base = 0 if top is None else int(top) + 1
    batch = int(time.time() * 1000) if batch_id is None else batch_id
    now = F.current_timestamp()
    rows = payloads.select(
        (F.lit(base) + F.monotonically_increasing_id()).alias("message_id"),
        now.alias("publish_time"),
        now.alias("received_time"),
        F.col("payload").cast("string").alias("payload"),
    )
    append_batch(rows, log, PUBLISHER, batch)
    return spark.read.schema(schemas.MESSAGES).parquet(f"{log.rstrip('/')}/writer={PUBLISHER}/batch_id={batch}")
