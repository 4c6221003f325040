"""Uploaded objects: line splitting, decompression, notifications and missing objects."""

from __future__ import annotations

import bz2
import gzip

import pytest

from eventpipe import schemas
from eventpipe.sources.files import load_uploaded_files, read_file_lines
from eventpipe.sources.notifications import match_files, notification_uri, read_notifications
from record_helpers import at

UPLOADS = (
    "object_name STRING, bucket STRING, generation BIGINT, size BIGINT, content_type STRING, "
    "content_encoding STRING, created TIMESTAMP, data BINARY"
)
NOTIFICATIONS = "message_id BIGINT, publish_time TIMESTAMP, attributes MAP<STRING,STRING>, data STRING"


def upload(name: str, data: bytes, generation: int = 1):
    return (name, "bkt", generation, len(data), "text/plain", None, at("2024-01-01 00:00:00"), bytearray(data))


def note(message_id: int, name: str, generation: int = 1, when: str = "2024-01-01 00:00:01"):
    attributes = {"bucketId": "bkt", "objectId": name, "objectGeneration": str(generation), "eventType": "OBJECT_FINALIZE"}
    return (message_id, at(when), attributes, "{}")


@pytest.fixture(scope="module")
def uploads(spark):
    rows = [
        upload("mixed.txt", b"a\r\nb\rc\n\nd"),
        upload("ends.txt", b"x\n"),
        upload("blank.txt", b"\n"),
        upload("bom.json", b"\xef\xbb\xbf{\"Name\":\"a\"}\n"),
        upload("empty.jsonl", b""),
        upload("z.jsonl.gz", gzip.compress(b"g1\ng2\n")),
        upload("z.jsonl.bz2", bz2.compress(b"b1\r\nb2")),
        upload("empty.bz2", bz2.compress(b"")),
        upload("dir/manual upload é.json", b"s1\ns2"),
        upload("dir/_partial.jsonl", b"p1"),
        upload("mixed.txt", b"v2", generation=2),
        # Made up for the test: a Latin-1 byte that is not valid UTF-8.
        upload("latin1.txt", b"ok\ncaf\xe9\n"),
    ]
    return spark.createDataFrame(rows, UPLOADS)


def lines_of(df, name_col="object_name", line_col="line"):
    out: dict = {}
    for r in df.collect():
        out.setdefault((r[name_col], r["generation"]), []).append((r["line_number"], r[line_col]))
    return {k: [line for _, line in sorted(v)] for k, v in out.items()}


def test_read_file_lines(uploads):
    got = lines_of(read_file_lines(uploads))
    assert got[("mixed.txt", 1)] == ["a", "b", "c", "", "d"]
    assert got[("mixed.txt", 2)] == ["v2"]
    assert got[("ends.txt", 1)] == ["x"]
    assert got[("blank.txt", 1)] == [""]
    assert got[("bom.json", 1)] == ['{"Name":"a"}']
    assert got[("z.jsonl.gz", 1)] == ["g1", "g2"]
    assert got[("z.jsonl.bz2", 1)] == ["b1", "b2"]
    assert got[("dir/manual upload é.json", 1)] == ["s1", "s2"]
    assert got[("dir/_partial.jsonl", 1)] == ["p1"]
    assert ("empty.jsonl", 1) not in got and ("empty.bz2", 1) not in got
    assert got[("latin1.txt", 1)][0] == "ok" and len(got[("latin1.txt", 1)]) == 2


def test_each_notification_reads_its_version(spark, uploads):
    notes = spark.createDataFrame(
        [note(1, "mixed.txt"), note(1, "mixed.txt"), note(2, "mixed.txt"), note(3, "mixed.txt", 2, "2024-01-02 00:00:00"),
         note(4, "dir/manual upload é.json"), note(5, "empty.jsonl")],
        NOTIFICATIONS,
    )
    landed = load_uploaded_files(read_notifications(notes), uploads).collect()
    per_note: dict = {}
    for r in landed:
        per_note.setdefault(r["notification_id"], []).append((r["line_number"], r["payload"], r["publish_time"]))
    assert [p for _, p, _ in sorted(per_note[1])] == ["a", "b", "c", "", "d"]
    assert [p for _, p, _ in sorted(per_note[2])] == ["a", "b", "c", "", "d"]
    assert [p for _, p, _ in sorted(per_note[3])] == ["v2"]
    assert {t for _, _, t in per_note[3]} == {at("2024-01-02 00:00:00").replace(tzinfo=None)}
    assert 5 not in per_note
    uris = {r["notification_id"]: r["object_uri"] for r in landed}
    assert uris[4] == "gs://bkt/dir/manual upload é.json"


def test_uri_and_match(spark, uploads):
    notes = read_notifications(spark.createDataFrame([note(1, "a b/é.txt"), note(2, "empty.jsonl")], NOTIFICATIONS))
    assert {r["notification_id"]: r["uri"] for r in notification_uri(notes).collect()}[1] == "gs://bkt/a b/é.txt"
    matched = match_files(notes.filter("notification_id = 2"), uploads).collect()
    assert [(r["notification_id"], r["size"]) for r in matched] == [(2, 0)]


def test_missing_object_fails(spark, uploads):
    notes = read_notifications(spark.createDataFrame([note(1, "mixed.txt"), note(9, "nowhere.txt")], NOTIFICATIONS))
    with pytest.raises(Exception, match="no object version matches notification 9"):
        load_uploaded_files(notes, uploads).collect()
    with pytest.raises(Exception, match="no object version matches notification 9"):
        match_files(notes, uploads).collect()


def test_missing_object_fails_whatever_is_selected(spark):
    notes = spark.createDataFrame([(1, at("2024-01-01 00:00:00"), "b", "gone", 5, "OBJECT_FINALIZE")],
                                  "notification_id BIGINT, publish_time TIMESTAMP, bucket STRING, object_name STRING, generation BIGINT, event_type STRING")
    uploads = spark.createDataFrame([], schemas.UPLOADS)
    for matched in (match_files(notes, uploads), load_uploaded_files(notes, uploads)):
        with pytest.raises(Exception, match="no object version matches"):
            matched.count()
