"""Encoding events as payloads and seeded corruption."""

from __future__ import annotations

import json
import math

from eventpipe.operators.generate import CORRUPT_PAYLOAD, encode_events, inject_corruption

EVENTS = "Name STRING, UUID STRING, UserUUID STRING, Timestamp BIGINT"


def test_encode_round_trip(spark):
    events = spark.createDataFrame(
        [("play_song", "e-1", "u-2", 1704067200), ("<&>", "e-2", None, 5), ('q"é', "e-3", "u", None)], EVENTS
    )
    rows = [r["payload"] for r in encode_events(events).collect()]
    assert rows[0] == '{"Name":"play_song","UUID":"e-1","UserUUID":"u-2","Timestamp":1704067200,"Metadata":null}'
    assert rows[1] == '{"Name":"\\u003c\\u0026\\u003e","UUID":"e-2","UserUUID":null,"Timestamp":5,"Metadata":null}'
    decoded = [json.loads(p) for p in rows]
    assert decoded[2] == {"Name": 'q"é', "UUID": "e-3", "UserUUID": "u", "Timestamp": None, "Metadata": None}
    assert "é" in rows[2]


def test_corruption_is_seeded_and_partition_independent(spark):
    payloads = spark.range(200_000).selectExpr("id AS event_id", "'{}' AS payload")
    rate = 0.001
    one = inject_corruption(payloads.repartition(3), "event_id", seed=7, rate=rate)
    two = inject_corruption(payloads.repartition(11), "event_id", seed=7, rate=rate)
    picked_one = {r["event_id"] for r in one.filter("replaced").collect()}
    picked_two = {r["event_id"] for r in two.filter("replaced").collect()}
    assert picked_one == picked_two
    expected = rate * 200_000
    assert abs(len(picked_one) - expected) <= 3 * math.sqrt(expected * (1 - rate)) + 1
    assert {r["payload"] for r in one.filter("replaced").collect()} == {CORRUPT_PAYLOAD}
    other_seed = {r["event_id"] for r in inject_corruption(payloads, "event_id", seed=8, rate=rate).filter("replaced").collect()}
    assert other_seed != picked_one
