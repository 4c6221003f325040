"""Event time, tumbling windows and per-window counts of good events.

Counting is ``groupBy(event, window start).count()``: a hash aggregate whose
partial step runs before the shuffle, so only one row per event and window
leaves each partition however skewed the names are.  Every record counts
once; totals do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventpipe.functions.time import (
    window_end,
    window_label_from_start,
    window_seconds,
    window_start,
    window_start_micros,
)
from eventpipe.operators.cells import derive_row_key
from eventpipe.operators.conform import with_client_time
from eventpipe.operators.decode import RECORD_ID


def assign_event_time(records: DataFrame, time_column: str = "publish_time") -> DataFrame:
    """Add ``event_time``: by default the publish time (file lines carry their notification's)."""
    return records.withColumn("event_time", F.col(time_column).cast("timestamp"))


def tumbling_windows(records: DataFrame, size: int | str = "1 minute") -> DataFrame:
    """Add the epoch-aligned, half-open window ``[window_start, window_end)`` of ``event_time``."""
    return records.withColumn("window_start", window_start(F.col("event_time"), size)).withColumn(
        "window_end", window_end(F.col("event_time"), size)
    )


def count_per_window(good: DataFrame, size: int | str = "1 minute", time: Column | None = None) -> DataFrame:
    """Count good records per event and window: ``event, total, timestamp``.

    ``timestamp`` is the window's last whole second.  Records without an event
    time fall in no window.  Empty windows give no row.
    """
    event_time = F.col("event_time") if time is None else time
    keyed = good.select("event", window_start_micros(event_time, size).alias("window_start_us"))
    counted = keyed.filter(F.col("window_start_us").isNotNull()).groupBy("event", "window_start_us").count()
    return counted.select(
        "event",
        F.col("count").alias("total"),
        window_label_from_start(F.col("window_start_us"), size).alias("timestamp"),
    )


def minute_rollups(good: DataFrame) -> DataFrame:
    return count_per_window(good, "1 minute")


def hourly_rollups(good: DataFrame) -> DataFrame:
    return count_per_window(good, "1 hour")


def daily_rollups(good: DataFrame) -> DataFrame:
    return count_per_window(good, "1 day")


def client_time_rollups(good: DataFrame, size: int | str = "1 minute") -> DataFrame:
    """Count per event and window of the record's own ``Timestamp`` field instead of publish time."""
    return count_per_window(with_client_time(good), size, F.col("client_time"))


def event_name_totals(good: DataFrame) -> DataFrame:
    """Good records per exact event name over the whole input."""
    return good.groupBy("event").agg(F.count(F.lit(1)).alias("total"))


def window_rows(good: DataFrame, size: int | str = "1 minute") -> DataFrame:
    """Per good record: its id and window bounds."""
    return tumbling_windows(good, size).select(*RECORD_ID, "window_start", "window_end")


def user_event_totals(good: DataFrame, field_name: str = "UserUUID") -> DataFrame:
    """Good records per user and event name: ``user, event, total``.

    The user is the record's last non-null field named ``field_name`` in any
    letter case, when that is a non-empty string; other records count under a
    NULL user, so totals still sum to the good records.  The aggregate combines
    partial counts on each partition first, so one very busy user costs one row
    per partition in the shuffle.
    """
    users = derive_row_key(good, field_name).select(F.col("row_key").alias("user"), "event")
    return users.groupBy("user", "event").agg(F.count(F.lit(1)).alias("total"))


def unique_events(good: DataFrame) -> DataFrame:
    """One row per event that clients sent, however often they sent it.

    Records with the same row key are copies of one event.  The copy published
    first gives the ``event`` name; ``name_count`` above 1 shows that a later
    copy changed it.  Records without a row key are left out.  Both aggregates
    combine partial results first, so an event sent very often stays cheap.
    """
    keyed = derive_row_key(good).filter(F.col("row_key").isNotNull())
    names = keyed.groupBy("row_key", "event").agg(
        F.min(F.struct("publish_time", "source_id", "line_number")).alias("first"),
        F.max("publish_time").alias("last"),
        F.count(F.lit(1)).alias("records"),
    )
    return names.groupBy("row_key").agg(
        F.min_by("event", "first").alias("event"),
        F.min("first.publish_time").alias("first_publish_time"),
        F.max("last").alias("last_publish_time"),
        F.sum("records").alias("record_count"),
        F.count(F.lit(1)).alias("name_count"),
    )


def late_deliveries(messages: DataFrame, delay: int | str = "2 minutes", size: int | str = "1 minute") -> DataFrame:
    """Per window of publish time: deliveries, and deliveries received more than ``delay`` after publishing.

    ``messages`` is the delivery log (every delivery counts).  With ``delay``
    set to a streaming rollup's watermark delay, the late count shows how much
    traffic arrives behind the watermark.
    """
    delay_micros = window_seconds(delay) * 1_000_000
    lag = F.unix_micros("received_time") - F.unix_micros("publish_time")
    keyed = messages.select(
        window_start_micros(F.col("publish_time"), size).alias("window_start_us"),
        (lag > F.lit(delay_micros)).cast("int").alias("late"),
    ).filter(F.col("window_start_us").isNotNull())
    counted = keyed.groupBy("window_start_us").agg(
        F.count(F.lit(1)).alias("deliveries"), F.sum("late").alias("late_deliveries")
    )
    return counted.select(
        F.timestamp_micros("window_start_us").alias("window_start"),
        "deliveries",
        F.col("late_deliveries").cast("bigint").alias("late_deliveries"),
    )


# The same result as late_delivery_minutes (two-minute delay) in DuckDB SQL over the input tables, for tests.
LATE_DELIVERY_MINUTES_SQL = """
SELECT time_bucket(INTERVAL 1 MINUTE, publish_time) AS window_start,
       count(*) AS deliveries,
       count(*) FILTER (WHERE epoch_us(received_time) - epoch_us(publish_time) > 120000000) AS late_deliveries
FROM messages
WHERE publish_time IS NOT NULL
GROUP BY ALL
"""
