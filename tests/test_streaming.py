"""The streaming ingest over a growing message log, run as separate restarts."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from record_helpers import at
from eventpipe import schemas
from eventpipe.plans.ingest import IngestTables, current_cells, fan_out, stage_checked, write_rollup_rows
from eventpipe.sources.files import load_uploaded_files
from eventpipe.sources.messages import MessageSource, message_stream
from eventpipe.sources.notifications import read_notifications


def publish(spark, log_dir, rows):
    """Append deliveries (message_id, publish time, received time, payload) to the log folder."""
    df = spark.createDataFrame(rows, schemas.MESSAGES)
    df.write.mode("append").parquet(log_dir)


def delivery(message_id, event, publish_time, received_time=None, extra=""):
    published = at(publish_time)
    received = at(received_time) if received_time else published
    return (message_id, published, received, '{"Name":"%s","UUID":"id-%d"%s}' % (event, message_id, extra))


def forget_newest_commit(ingest, query):
    """Leave the checkpoint as after a stop between a table write and the commit of its micro-batch."""
    checkpoint = f"{ingest.tables.checkpoints}/{query}/commits"
    newest = max(int(n) for n in os.listdir(checkpoint) if n.isdigit())
    os.remove(f"{checkpoint}/{newest}")
    crc = f"{checkpoint}/.{newest}.crc"
    if os.path.exists(crc):
        os.remove(crc)


def note(message_id, name):
    attributes = {"bucketId": "b", "objectId": name, "objectGeneration": "1", "eventType": "OBJECT_FINALIZE"}
    return (message_id, at("2024-01-01 00:00:00"), attributes, "{}")


def announce(spark, scratch, *notes):
    spark.createDataFrame(list(notes), schemas.NOTIFICATIONS).write.mode("append").parquet(f"{scratch}/notifications")


def test_source_with_columns_of_its_own(spark):
    columns = {"message_id": "value", "publish_time": "timestamp", "received_time": "timestamp", "payload": "CAST(value AS STRING)"}
    stream = message_stream(spark, MessageSource("rate", {"rowsPerSecond": "1"}, columns))
    assert [(f.name, f.dataType) for f in stream.schema] == [(f.name, f.dataType) for f in schemas.struct(schemas.MESSAGES)]
