"""The merged record stream: live messages and landed file lines together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def live_records(messages: DataFrame) -> DataFrame:
    """Messages (from ``read_messages``) as records: source_id is the message id, no line number."""
    return messages.select(
        F.lit("live").alias("origin"),
        F.col("message_id").alias("source_id"),
        F.lit(None).cast("int").alias("line_number"),
        "publish_time",
        "payload",
    )


def file_records(landed: DataFrame) -> DataFrame:
    """Landed file lines as records: source_id is the notification id."""
    return landed.select(
        F.lit("file").alias("origin"),
        F.col("notification_id").alias("source_id"),
        "line_number",
        "publish_time",
        "payload",
    )


def merge_sources(messages: DataFrame, landed: DataFrame) -> DataFrame:
    """Union of file lines and live messages; duplicates are kept and order is undefined."""
    return file_records(landed).unionByName(live_records(messages))
