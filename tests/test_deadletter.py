"""Dead letters: wrapping bad payloads and collecting failures of every stage."""

from __future__ import annotations

import json

from record_helpers import make_records
from eventpipe.jobs import dead_letters
from eventpipe.operators.deadletter import merge_dead_letters, wrap_bad_payload
from eventpipe.operators.decode import bad_records, route_records


def test_wrap_escapes_like_json(spark):
    # Made-up broken payloads with quotes, backslashes and control characters.
    payloads = ['x"y', "a\\b", "l1\nl2\r\t\b\f\x01\x1f", "/ é <&>"]
    wrapped = wrap_bad_payload(bad_records(route_records(make_records(spark, payloads))))
    data = {r["source_id"]: r["data"] for r in wrapped.collect()}
    assert data[0] == '{"json":"x\\"y"}'
    assert data[2] == '{"json":"l1\\nl2\\r\\t\\b\\f\\u0001\\u001F"}'
    assert data[3] == '{"json":"/ é <&>"}'
    for i, payload in enumerate(payloads):
        assert json.loads(data[i]) == {"json": payload}


def test_every_stage_and_reason(spark):
    # Made-up payloads, one per failure kind.
    payloads = [
        "garbled",
        '{"x":1}',
        '{"Name":5}',
        '{"Name":"a","UUID":"u","Metadata":{"k":1}}',
        '{"Name":"a","UUID":"u","Timestamp":"soon"}',
        '{"Name":"a","Timestamp":1}',
        '{"Name":"a","UUID":"u","Timestamp":1}',
        '{"Name":"a","Name":"b","more":1}',
    ]
    letters = dead_letters(make_records(spark, payloads)).cache()
    counts = {(r["stage"], r["reason"]): r["row_count"] for r in merge_dead_letters(letters).collect()}
    assert counts == {
        ("decode", "malformed_json"): 1,
        ("decode", "missing_name"): 1,
        ("decode", "invalid_name"): 1,
        ("raw", "unknown_field"): 2,
        ("raw", "bad_type"): 1,
        ("cells", "no_row_key"): 2,
    }
    by_source = {(r["source_id"], r["stage"]): r["data"] for r in letters.collect()}
    assert json.loads(by_source[(3, "raw")]) == {"Name": "a", "UUID": "u", "Metadata": {"k": 1}}
    assert json.loads(by_source[(7, "raw")]) == {"Name": "b", "more": 1}
    assert json.loads(by_source[(0, "decode")]) == {"json": "garbled"}
    assert all(r["timestamp"] is not None for r in letters.collect())
