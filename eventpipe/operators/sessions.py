"""Sessions: stretches of a user's events without a long pause, by the client's clock."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventpipe.functions.time import window_seconds


def user_sessions(raw: DataFrame, gap: int | str = "30 minutes", block: int | str = "1 day") -> DataFrame:
    """Group each user's raw rows into sessions: ``UserUUID, session_start, session_end, event_count``.

    An event belongs to the session of the event before it if less than ``gap``
    lies between them.  Every row counts, also copies of an event; rows without a user or time are left out.

    Rows are counted by user and time first.  Sessions are then built within
    blocks of time and neighbouring ones joined where the pause between them is
    too short, so that no task sorts more than a user's times of one ``block``, or their sessions.
    """
    known = raw.where("UserUUID IS NOT NULL AND Timestamp IS NOT NULL")
    times = known.groupBy("UserUUID", F.unix_micros("Timestamp").alias("start")).agg(F.count("*").alias("event_count"))
    times = times.withColumn("end", F.col("start")).withColumn("block", F.floor(F.col("start") / (window_seconds(block) * 1_000_000)))
    sessions = _joined(_joined(times, ["UserUUID", "block"], gap), ["UserUUID"], gap)
    return sessions.select(
        "UserUUID",
        F.timestamp_micros("start").alias("session_start"),
        F.timestamp_micros("end").alias("session_end"),
        "event_count",
    )


def _joined(spans: DataFrame, keys: list[str], gap: int | str) -> DataFrame:
    """Join successive spans (``start``, ``end``, ``event_count``) of a key that are less than ``gap`` apart."""
    order = Window.partitionBy(*keys).orderBy("start")
    pause: Column = F.col("start") - F.lag("end").over(order)
    opens = F.when(pause < window_seconds(gap) * 1_000_000, 0).otherwise(1)
    numbered = spans.withColumn("opens", opens).withColumn("session", F.sum("opens").over(order))
    joined = numbered.groupBy(*keys, "session").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("event_count").alias("event_count"))
    return joined.drop("session")
