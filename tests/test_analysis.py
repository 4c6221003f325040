"""User retention and the field inventory against plain Python over the same records."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter

from eventpipe.operators.decode import route_records
from eventpipe.operators.retention import user_retention
from eventpipe.plans.inventory import field_inventory
from record_helpers import at, make_records


def test_retention_equals_counts_of_sets(spark):
    draw = random.Random(8)
    start = at("1969-12-30 23:59:59.999999")
    rows = [(f"u{draw.randrange(12)}", start + dt.timedelta(hours=draw.randrange(240))) for _ in range(150)]
    days = {}
    for user, time in rows:
        days.setdefault(user, set()).add(time.date())
    expected = Counter((min(seen), (day - min(seen)).days) for seen in days.values() for day in seen)
    odd = [(None, start), ("nobody", None), rows[0], rows[0]]
    found = user_retention(spark.createDataFrame(rows + odd, "UserUUID STRING, Timestamp TIMESTAMP")).collect()
    assert {(r["first_day"], r["days_after"]): r["user_count"] for r in found} == expected
    assert user_retention(spark.createDataFrame([], "UserUUID STRING, Timestamp TIMESTAMP")).count() == 0


def kind(value) -> str:
    names = {str: "string", bool: "boolean", int: "number", float: "number", dict: "object", list: "array", type(None): "null"}
    return names[type(value)]


def walk(record: dict, above: str = ""):
    for name, value in record.items():
        path = f"{above}/{name.replace('~', '~0').replace('/', '~1')}"
        yield path, kind(value)
        if isinstance(value, dict):
            yield from walk(value, path)


def test_inventory_equals_a_walk_through_every_record(spark):
    payloads = [
        '{"Name":"a","name":1,"x":{"y":{"z":[{"no":1}]},"a/b~c":null,"":2.5}}',
        '{"Name":null,"x":{},"x":{"y":true}}',
        '{"Name":"a","x":"{text}","é ":{"deep":{"er":{"est":1e3}}}}',
        "{}",
        "broken",  # made up for the test
        None,
    ]
    expected = Counter(pair for payload in payloads[:4] for pair in walk(json.loads(payload)))
    found = field_inventory(route_records(make_records(spark, payloads))).collect()
    assert {(r["field_path"], r["json_type"]): r["record_count"] for r in found} == expected
    span = {(r["first_publish_time"].second, r["last_publish_time"].second) for r in found if (r["field_path"], r["json_type"]) == ("/Name", "string")}
    assert span == {(0, 2)}
