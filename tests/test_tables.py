"""Retry-safe appends, the batch ingest and the message-log publisher."""

from __future__ import annotations

from record_helpers import make_records
from eventpipe import schemas
from eventpipe.operators.generate import encode_events
from eventpipe.plans.ingest import ingest_events
from eventpipe.plans.publish import publish_messages
from eventpipe.plans.tables import append_batch, ensure_table, read_table
from eventpipe.sources.messages import read_messages


def test_append_is_once_per_batch(spark, scratch):
    table = f"{scratch}/raw"
    ensure_table(spark, table, schemas.RAW)
    ensure_table(spark, table, schemas.RAW)
    assert read_table(spark, table, schemas.RAW).count() == 0
    rows = spark.createDataFrame([("e", "n", "u", "x", None)], schemas.RAW)
    assert append_batch(rows, table, "job", 1)
    assert not append_batch(rows, table, "job", 1)
    assert append_batch(rows, table, "job", 2)
    assert append_batch(rows, table, "other", 1)
    assert read_table(spark, table, schemas.RAW).count() == 3


def test_stored_rows_are_compressed_with_zstd(spark, scratch):
    append_batch(spark.range(3), f"{scratch}/t", "job", 1)
    files = [row["name"] for row in spark.read.parquet(f"{scratch}/t").selectExpr("_metadata.file_name AS name").distinct().collect()]
    assert files and all(name.endswith(".zstd.parquet") for name in files)


def test_failed_write_raises_and_leaves_no_batch(spark, scratch):
    table = f"{scratch}/t"
    ensure_table(spark, table, "x STRING")
    broken = spark.createDataFrame([("a",)], "x STRING").selectExpr("raise_error('disk full') AS x")
    try:
        append_batch(broken, table, "job", 1, attempts=2, backoff_seconds=0)
        raised = False
    except Exception:
        raised = True
    assert raised
    assert read_table(spark, table, "x STRING").count() == 0
    assert append_batch(spark.createDataFrame([("a",)], "x STRING"), table, "job", 1)


def test_ingest_twice_with_same_run_adds_nothing(spark, scratch):
    payloads = ['{"Name":"a","UUID":"u1","Timestamp":1}', "broken", '{"Name":"b","x":{"k":1}}']  # "broken" is made up
    records = make_records(spark, payloads)
    messages = records.selectExpr(
        "source_id AS message_id", "publish_time", "publish_time AS received_time", "payload"
    )
    notes = spark.createDataFrame([], schemas.NOTIFICATIONS)
    uploads = spark.createDataFrame([], schemas.UPLOADS)
    first = {tuple(r) for r in ingest_events(spark, messages, notes, uploads, None, scratch).collect()}
    again = {tuple(r) for r in ingest_events(spark, messages, notes, uploads, None, scratch).collect()}
    assert first == again
    assert first == {
        ("raw", None, None, 1),
        ("cells", None, None, 3),
        ("wide_rows", None, None, 1),
        ("rollup", None, None, 2),
        ("dead_letters", "decode", "malformed_json", 1),
        ("dead_letters", "raw", "unknown_field", 1),
        ("dead_letters", "cells", "no_row_key", 1),
    }


def test_publish_creates_log_and_appends_new_ids(spark, scratch):
    events = spark.createDataFrame(
        [("a", "e1", "u1", 1), ("b", "e2", None, 2)], "Name STRING, UUID STRING, UserUUID STRING, Timestamp BIGINT"
    )
    payloads = encode_events(events)
    log = f"{scratch}/log"
    first = publish_messages(payloads, log, batch_id=1).collect()
    second = publish_messages(payloads, log, batch_id=2).collect()
    ids = [r["message_id"] for r in first + second]
    assert len(set(ids)) == 4
    assert min(r["message_id"] for r in second) > max(r["message_id"] for r in first)
    assert publish_messages(payloads, log, batch_id=2).count() == 2
    assert read_messages(read_table(spark, log, schemas.MESSAGES)).count() == 4
