"""Row keys, cells, upserts and the wide-row view."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from eventpipe.functions.json import number_text
from record_helpers import at, by_id, make_records
from eventpipe.operators.cells import (
    collect_wide_rows,
    current_cell_snapshot,
    derive_row_key,
    unpivot_cells,
    upsert_cells,
    user_keyed_cells,
)
from eventpipe.operators.decode import good_records, route_records


def cells_of(df):
    return {(r["row_key"], r["family"], r["qualifier"]): r["value"] for r in df.collect()}


def keyed(spark, payloads):
    return derive_row_key(good_records(route_records(make_records(spark, payloads))))


def test_row_key_rules(spark):
    payloads = [
        '{"Name":"a","uuid":"p","UUID":"q"}',
        '{"Name":"a"}',
        '{"Name":"a","UUID":5}',
        '{"Name":"a","UUID":""}',
        '{"Name":"a","Uuid":"r","UUID":null}',
    ]
    got = by_id(keyed(spark, payloads), "row_key", "reason")
    assert got == {
        0: ("q", None),
        1: (None, "no_row_key"),
        2: (None, "no_row_key"),
        3: (None, "no_row_key"),
        4: ("r", None),
    }


def test_unpivot_values(spark):
    payload = '{"Name":"a","UUID":"u","x":1.0,"y":true,"n":null,"m":{"b":[1,2.50],"a":null},"x2":1.5e9,"s":"t"}'
    cells = unpivot_cells(keyed(spark, [payload]))
    got = {r["qualifier"]: r["value"] for r in cells.collect()}
    assert got == {
        "Name": "a",
        "UUID": "u",
        "x": "1",
        "y": "true",
        "m": '{"a":null,"b":[1,2.5]}',
        "x2": "1500000000",
        "s": "t",
    }
    assert {r["family"] for r in cells.collect()} == {"events"}


def test_upsert_keeps_unnamed_cells_and_ignores_nulls(spark):
    payloads = [
        '{"Name":"a","UUID":"u","x":1,"y":true}',
        '{"Name":"b","UUID":"u","x":null,"m":{"k":1}}',
        '{"Name":"a","uuid":"p","UUID":"q"}',
    ]
    merged = upsert_cells(None, unpivot_cells(keyed(spark, payloads)))
    got = cells_of(merged)
    row_u = {q: v for (k, _, q), v in got.items() if k == "u"}
    assert row_u == {"Name": "b", "UUID": "u", "x": "1", "y": "true", "m": '{"k":1}'}
    row_q = {q: v for (k, _, q), v in got.items() if k == "q"}
    assert row_q == {"Name": "a", "uuid": "p", "UUID": "q"}
    assert not [k for (k, _, _) in got if k == "p"]


def test_new_cell_beats_snapshot_and_snapshot_cells_stay(spark):
    snapshot = spark.createDataFrame(
        [
            ("u", "events", "Name", "old", at("2030-01-01 00:00:00")),
            ("u", "events", "Name", "older", at("2020-01-01 00:00:00")),
            ("u", "events", "Kept", "k", at("2020-01-01 00:00:00")),
            ("v", "audit", "ingested_by", "", at("2020-01-01 00:00:00")),
        ],
        "row_key STRING, family STRING, qualifier STRING, value STRING, version_time TIMESTAMP",
    )
    current = current_cell_snapshot(snapshot)
    assert cells_of(current) == {
        ("u", "events", "Name"): "old",
        ("u", "events", "Kept"): "k",
        ("v", "audit", "ingested_by"): "",
    }
    merged = upsert_cells(current, unpivot_cells(keyed(spark, ['{"Name":"new","UUID":"u"}'])))
    got = cells_of(merged)
    assert got[("u", "events", "Name")] == "new"
    assert got[("u", "events", "Kept")] == "k"
    assert got[("v", "audit", "ingested_by")] == ""


def test_ties_break_by_source_then_value(spark):
    rows = [
        ("file", 7, 1, at("2024-01-01 00:00:00"), '{"Name":"a","UUID":"u","x":"1"}'),
        ("file", 7, 2, at("2024-01-01 00:00:00"), '{"Name":"a","UUID":"u","x":"2"}'),
        ("live", 9, None, at("2023-12-31 00:00:00"), '{"Name":"a","UUID":"u","x":"9"}'),
    ]
    records = spark.createDataFrame(
        rows, "origin STRING, source_id BIGINT, line_number INT, publish_time TIMESTAMP, payload STRING"
    )
    merged = upsert_cells(None, unpivot_cells(derive_row_key(good_records(route_records(records)))))
    assert cells_of(merged)[("u", "events", "x")] == "2"


def test_wide_rows(spark):
    cells = spark.createDataFrame(
        [("u", "events", "UUID", "u"), ("u", "events", "uuid", "x"), ("v", "audit", "a", "")],
        "row_key STRING, family STRING, qualifier STRING, value STRING",
    )
    rows = {r["row_key"]: (r["cells"], r["cell_count"]) for r in collect_wide_rows(cells).collect()}
    assert rows == {"u": ({"events:UUID": "u", "events:uuid": "x"}, 2), "v": ({"audit:a": ""}, 1)}


def test_user_keyed_latest_record_wins(spark):
    payloads = [
        '{"Name":"a","UUID":"e1","UserUUID":"u1"}',
        '{"Name":"b","UserUUID":"u1"}',
        '{"Name":"c","UUID":"e3","userUUID":"u2"}',
        '{"Name":"d","UUID":"e4"}',
    ]
    got = cells_of(user_keyed_cells(good_records(route_records(make_records(spark, payloads)))))
    assert got[("u1", "events", "Name")] == "b"
    assert got[("u1", "events", "UUID")] == "e1"
    assert got[("u2", "events", "userUUID")] == "u2"
    assert {k for (k, _, _) in got} == {"u1", "u2"}


def test_numbers_keep_every_digit(spark):
    shown = {"1.0E25": "1" + "0" * 25, "1.0E-19": "0." + "0" * 18 + "1", "1.2345678901234567E-5": "0.000012345678901234567",
             "-1.5E9": "-1500000000", "1.25E1": "12.5", "100.0": "100", "7": "7", "0.5": "0.5"}
    rows = spark.createDataFrame([(k,) for k in shown], "n STRING").select("n", number_text(F.col("n")).alias("text")).collect()
    assert {r["n"]: r["text"] for r in rows} == shown


def test_cells_come_from_compiled_code(spark, capsys):
    unpivot_cells(keyed(spark, ['{"Name":"a","UUID":"u","Timestamp":1}'])).explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    # The JVM only interprets methods of 8000 bytes or more.
    assert sizes and max(sizes) < 8000
