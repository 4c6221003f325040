"""Tumbling windows and per-window counts."""

from __future__ import annotations

import datetime as dt

from record_helpers import at, make_records, naive
from eventpipe.operators.decode import good_records, route_records
from eventpipe.operators.rollup import (
    assign_event_time,
    count_per_window,
    daily_rollups,
    event_name_totals,
    minute_rollups,
    tumbling_windows,
    unique_events,
)

SCHEMA = "origin STRING, source_id BIGINT, line_number INT, publish_time TIMESTAMP, payload STRING"


def records_at(spark, items):
    rows = [("live", i, None, at(t), '{"Name":"%s"}' % name) for i, (name, t) in enumerate(items)]
    return spark.createDataFrame(rows, SCHEMA)


def rollup_set(df):
    return {(r["event"], r["total"], r["timestamp"]) for r in df.collect()}


def test_window_edges_and_labels(spark):
    items = [
        ("a", "2024-01-01 00:00:00"),
        ("a", "2024-01-01 00:00:59.999000"),
        ("b", "2024-01-01 00:00:30"),
        ("a", "2024-01-01 00:01:00"),
    ]
    good = assign_event_time(good_records(route_records(records_at(spark, items))))
    assert rollup_set(minute_rollups(good)) == {
        ("a", 2, naive(at("2024-01-01 00:00:59"))),
        ("b", 1, naive(at("2024-01-01 00:00:59"))),
        ("a", 1, naive(at("2024-01-01 00:01:59"))),
    }
    windows = {r["source_id"]: (r["window_start"], r["window_end"]) for r in tumbling_windows(good).collect()}
    assert windows[1] == (naive(at("2024-01-01 00:00:00")), naive(at("2024-01-01 00:01:00")))
    assert windows[3] == (naive(at("2024-01-01 00:01:00")), naive(at("2024-01-01 00:02:00")))


def test_daily_and_before_epoch(spark):
    items = [("a", "2024-01-01 23:59:59"), ("a", "2024-01-02 00:00:00"), ("a", "1969-12-31 23:59:59")]
    good = assign_event_time(good_records(route_records(records_at(spark, items))))
    assert rollup_set(daily_rollups(good)) == {
        ("a", 1, naive(at("2024-01-01 23:59:59"))),
        ("a", 1, naive(at("2024-01-02 23:59:59"))),
        ("a", 1, naive(at("1969-12-31 23:59:59"))),
    }


def test_names_are_exact(spark):
    items = [(n, "2024-01-01 00:00:00") for n in ["a", "A", "a ", "", "a", "\\u00e9", "e\\u0301"]]
    good = good_records(route_records(records_at(spark, items)))
    totals = {r["event"]: r["total"] for r in event_name_totals(good).collect()}
    assert totals == {"a": 2, "A": 1, "a ": 1, "": 1, "\u00e9": 1, "e\u0301": 1}


def test_totals_do_not_depend_on_partitioning(spark):
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [("live", i, None, base + dt.timedelta(seconds=7 * i), '{"Name":"n%d"}' % (i % 3)) for i in range(3000)]
    records = spark.createDataFrame(rows, SCHEMA)
    expected = None
    for parts in (1, 3, 17):
        good = assign_event_time(good_records(route_records(records.repartition(parts))))
        got = rollup_set(count_per_window(good, "1 hour"))
        assert sum(t for _, t, _ in got) == 3000
        expected = expected or got
        assert got == expected


def test_records_without_time_fall_in_no_window(spark):
    rows = [("live", 1, None, None, '{"Name":"a"}'), ("live", 2, None, at("2024-01-01 00:00:00"), '{"Name":"a"}')]
    good = assign_event_time(good_records(route_records(spark.createDataFrame(rows, SCHEMA))))
    assert rollup_set(minute_rollups(good)) == {("a", 1, naive(at("2024-01-01 00:00:59")))}


def test_user_event_totals(spark):
    from eventpipe.operators.rollup import user_event_totals

    rows = [
        ("live", 1, None, at("2024-01-01 00:00:00"), '{"Name":"a","UserUUID":"u1"}'),
        ("live", 2, None, at("2024-01-01 00:00:00"), '{"Name":"a","userUUID":"u1"}'),
        ("live", 3, None, at("2024-01-01 00:00:00"), '{"Name":"b","UserUUID":"u1"}'),
        ("live", 4, None, at("2024-01-01 00:00:00"), '{"Name":"a","UserUUID":7}'),
        ("live", 5, None, at("2024-01-01 00:00:00"), '{"Name":"a"}'),
    ]
    good = good_records(route_records(spark.createDataFrame(rows, SCHEMA)))
    got = {(r["user"], r["event"]): r["total"] for r in user_event_totals(good).collect()}
    assert got == {("u1", "a"): 2, ("u1", "b"): 1, (None, "a"): 2}


def test_late_deliveries(spark):
    from eventpipe.operators.rollup import late_deliveries

    rows = [
        (1, at("2024-01-01 00:00:10"), at("2024-01-01 00:00:11"), "{}"),
        (1, at("2024-01-01 00:00:10"), at("2024-01-01 00:05:00"), "{}"),
        (2, at("2024-01-01 00:00:50"), at("2024-01-01 00:02:51"), "{}"),
        (3, at("2024-01-01 00:01:00"), at("2024-01-01 00:01:00"), "{}"),
    ]
    messages = spark.createDataFrame(rows, "message_id BIGINT, publish_time TIMESTAMP, received_time TIMESTAMP, payload STRING")
    got = {(r["window_start"], r["deliveries"], r["late_deliveries"]) for r in late_deliveries(messages).collect()}
    assert got == {(naive(at("2024-01-01 00:00:00")), 3, 2), (naive(at("2024-01-01 00:01:00")), 1, 0)}


def test_copies_of_an_event_become_one_row(spark):
    payloads = ['{"Name":"b","UUID":"u"}', '{"Name":"a","UUID":"u"}', '{"Name":"b","uuid":"u"}', '{"Name":"a","UUID":"U"}', '{"Name":"a"}']
    found = unique_events(good_records(route_records(make_records(spark, payloads)))).collect()
    start = naive(at("2024-01-01 00:00:00"))
    after = lambda seconds: start + dt.timedelta(seconds=seconds)
    assert {tuple(row) for row in found} == {("u", "b", start, after(2), 3, 2), ("U", "a", after(3), after(3), 1, 1)}
