"""Schemas of the inputs, the intermediate record stream and the output tables.

Column order follows declaration order.  Every output column is flat and nullable.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# Inputs.
MESSAGES = "message_id BIGINT, publish_time TIMESTAMP, received_time TIMESTAMP, payload STRING"
NOTIFICATIONS = "message_id BIGINT, publish_time TIMESTAMP, attributes MAP<STRING,STRING>, data STRING"
UPLOADS = (
    "object_name STRING, bucket STRING, generation BIGINT, size BIGINT, content_type STRING, "
    "content_encoding STRING, created TIMESTAMP, data BINARY"
)
CELL_SNAPSHOT = "row_key STRING, family STRING, qualifier STRING, value STRING, version_time TIMESTAMP"

# The merged record stream: one row per live message or file line.
RECORDS = "origin STRING, source_id BIGINT, line_number INT, publish_time TIMESTAMP, payload STRING"
# Lines of uploaded files, landed before decoding.
LANDING = (
    "notification_id BIGINT, object_uri STRING, generation BIGINT, line_number INT, "
    "publish_time TIMESTAMP, payload STRING"
)

# Output tables.
RAW = "event STRING, Name STRING, UUID STRING, UserUUID STRING, Timestamp TIMESTAMP"
ROLLUP = "event STRING, total BIGINT, timestamp TIMESTAMP"
DEAD_LETTERS = "timestamp TIMESTAMP, data STRING, stage STRING, reason STRING"
# Every version of every cell of the wide-column table, with the record that wrote it.
# Versions imported from a snapshot of the store have the origin 'snapshot' and no record.
CELL_LOG = (
    "row_key STRING, family STRING, qualifier STRING, version_time TIMESTAMP, origin STRING, "
    "source_id BIGINT, line_number INT, value STRING"
)
# The current cells of the wide-column table.
CELLS = "row_key STRING, family STRING, qualifier STRING, value STRING"

RAW_COLUMNS = ("event", "Name", "UUID", "UserUUID", "Timestamp")
RAW_TYPES = {"event": "STRING", "Name": "STRING", "UUID": "STRING", "UserUUID": "STRING", "Timestamp": "TIMESTAMP"}
ROLLUP_TYPES = {"event": "STRING", "total": "INTEGER", "timestamp": "TIMESTAMP"}
DEAD_LETTER_TYPES = {"timestamp": "TIMESTAMP", "data": "STRING", "stage": "STRING", "reason": "STRING"}

# Table column types by name, as a warehouse declares them, and their Spark types.
SPARK_TYPES = {"STRING": "STRING", "INTEGER": "BIGINT", "TIMESTAMP": "TIMESTAMP"}


def struct(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


def schema_from_types(types: dict[str, str]) -> StructType:
    """Build a Spark schema from a column-name-to-type map (STRING, INTEGER, TIMESTAMP)."""
    return struct(", ".join(f"`{name}` {SPARK_TYPES[kind.upper()]}" for name, kind in types.items()))
