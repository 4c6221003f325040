"""Fitting good records to the raw table's typed schema."""

from __future__ import annotations

import pytest

from record_helpers import at, by_id, make_records, naive
from eventpipe.operators.conform import conform, conform_raw_rows, with_client_time
from eventpipe.operators.decode import good_records, route_records

JAN1 = naive(at("2024-01-01 00:00:00"))

# Extra fields after a valid Name, and the expected (reason, UUID, UserUUID, Timestamp).
CASES = [
    ('"Metadata":null', None, None, None, None),
    ('"Metadata":{"k":1}', "unknown_field", None, None, None),
    ('"other":0', "unknown_field", None, None, None),
    ('"uuid":"u"', None, "u", None, None),
    ('"uuid":"p","UUID":"q"', None, "q", None, None),
    ('"UUID":"q","uuid":null', None, "q", None, None),
    ('"UserUUID":7', None, None, "7", None),
    ('"UserUUID":1.0', None, None, "1", None),
    ('"UserUUID":1.5e9', None, None, "1500000000", None),
    ('"UserUUID":true', None, None, "true", None),
    ('"UserUUID":[7]', "bad_type", None, None, None),
    ('"UserUUID":{"a":1}', "bad_type", None, None, None),
    ('"Timestamp":1704067200', None, None, None, JAN1),
    ('"Timestamp":"1704067200"', None, None, None, JAN1),
    ('"Timestamp":1704067200.0', None, None, None, JAN1),
    ('"Timestamp":"2024-01-01 00:00:00"', None, None, None, JAN1),
    ('"Timestamp":"2024-01-01T00:00:00Z"', None, None, None, JAN1),
    ('"timestamp":1704067200', None, None, None, JAN1),
    ('"Timestamp":"soon"', "bad_type", None, None, None),
    ('"Timestamp":true', "bad_type", None, None, None),
    ('"Timestamp":1704067200000', "bad_type", None, None, None),
    ('"Timestamp":"2024-02-30 00:00:00"', "bad_type", None, None, None),
    ('"Timestamp":"2024-01-01"', "bad_type", None, None, None),
    ('"Timestamp":null', None, None, None, None),
    ('"Metadata":{"k":1},"Timestamp":"soon"', "unknown_field", None, None, None),
]


@pytest.fixture(scope="module")
def conformed(spark):
    payloads = ['{"Name":"a",' + extra + "}" for extra, *_ in CASES]
    good = good_records(route_records(make_records(spark, payloads)))
    return conform_raw_rows(good).cache()


def test_raw_rules(conformed):
    got = by_id(conformed, "reason", "UUID", "UserUUID", "Timestamp")
    for i, (extra, reason, uuid, user, ts) in enumerate(CASES):
        assert got[i] == (reason, uuid, user, ts), extra


def test_rejected_rows_have_no_values(conformed):
    rejected = conformed.filter("reason IS NOT NULL").collect()
    assert rejected
    for row in rejected:
        assert (row["event"], row["Name"], row["UUID"], row["UserUUID"], row["Timestamp"]) == (None,) * 5


def test_name_and_event_columns(spark):
    payloads = ['{"Name":"a","name":"b"}', '{"Name":"a","event":"e"}']
    good = good_records(route_records(make_records(spark, payloads)))
    got = by_id(conform_raw_rows(good), "event", "Name", "reason")
    assert got == {0: (None, "b", None), 1: ("e", "a", None)}


def test_fraction_of_a_second_is_kept(spark):
    good = good_records(route_records(make_records(spark, ['{"Name":"a","Timestamp":1704067200.25}'])))
    row = conform_raw_rows(good).first()
    assert row["Timestamp"] == naive(at("2024-01-01 00:00:00.250000"))


def test_client_time_is_read_even_when_rejected(spark):
    payloads = ['{"Name":"a","x":1,"Timestamp":"1704067200"}', '{"Name":"a","Timestamp":"soon"}']
    good = good_records(route_records(make_records(spark, payloads)))
    got = by_id(with_client_time(good), "client_time")
    assert got == {0: (JAN1,), 1: (None,)}


def test_further_text_columns_add_no_conversion(spark):
    good = good_records(route_records(make_records(spark, ['{"Name":"n","a":1.50,"b":2}'])))

    def conversions(*names):
        fitted = conform(good, {name: "STRING" for name in names})
        return fitted._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract")

    assert conversions("Name", "a", "b") == conversions("Name")
