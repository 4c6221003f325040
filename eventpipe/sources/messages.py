"""The live message log.

The log holds one row per delivery.  A message can be delivered more than once
(same ``message_id``, ``publish_time`` and ``payload``, a later
``received_time``), so reading it as messages removes the extra deliveries.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpipe import schemas


def read_messages(messages: DataFrame) -> DataFrame:
    """One row per distinct ``message_id``, with the received time of its first delivery.

    All deliveries of a message share publish time and payload, so they are
    grouped on all three: a hash aggregate with a map-side partial step.
    """
    return (
        messages.groupBy("message_id", "publish_time", "payload")
        .agg(F.min("received_time").alias("received_time"))
        .select(
            "message_id",
            "publish_time",
            "received_time",
            F.lit("live").alias("origin"),
            "payload",
        )
    )


@dataclass(frozen=True)
class MessageSource:
    """Where live messages come from: any format that Spark reads as a stream, with its options.

    Files hold the message columns by name.  A source with columns of its own,
    such as a broker, gives a SQL expression for each message column instead, for example
    ``{"payload": "CAST(value AS STRING)", "publish_time": "timestamp", ...}``.
    """

    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    columns: Mapping[str, str] = field(default_factory=dict)


def message_stream(spark: SparkSession, source: MessageSource | str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read live messages as a stream; a path stands for a log folder of Parquet files."""
    if isinstance(source, str):
        source = MessageSource(options={"path": source})
    reader = spark.readStream.format(source.format).options(**source.options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    declared = schemas.struct(schemas.MESSAGES)
    if not source.columns:
        return reader.schema(declared).load().select(*declared.fieldNames())
    return reader.load().select(*[F.expr(source.columns[c.name]).cast(c.dataType).alias(c.name) for c in declared])


def deduplicate_message_stream(stream: DataFrame) -> DataFrame:
    """Drop redelivered copies from a message stream, however late a message or its copy arrives.

    The state holds every message id seen, so that no first delivery is ever
    taken for late.  For long runs use the RocksDB state store, which keeps it
    on disk.
    """
    return stream.dropDuplicates(["message_id"]).withColumn("origin", F.lit("live"))


# The same result as read_messages in DuckDB SQL over the input tables, for tests.
READ_MESSAGES_SQL = """
SELECT message_id, any_value(publish_time) AS publish_time, min(received_time) AS received_time,
       'live' AS origin, any_value(payload) AS payload
FROM messages
GROUP BY message_id
"""
