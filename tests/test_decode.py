"""Decoding payloads, requiring a string Name, and routing."""

from __future__ import annotations

import pytest

from record_helpers import by_id, make_records
from eventpipe.operators.decode import decode_payloads, require_name, route_records

# Payloads and their expected (route reason, event).  The malformed ones are
# made up for the test.
CASES = [
    ('{"Name":"a"}', None, "a"),
    ('{"Name":""}', None, ""),
    ('{"Name":"5"}', None, "5"),
    ('{"Name":"a"} junk', None, "a"),
    ('{"Name":"a","Name":"b"}', None, "b"),
    ('  \t{"Name":"a"}', None, "a"),
    ('{"Name":"a\\u200b"}', None, "a\u200b"),
    ('{"Name":" A "}', None, " A "),
    ("{}", "missing_name", None),
    ('{"name":"a"}', "missing_name", None),
    ('{"NAME":"a"}', "missing_name", None),
    ('{"Name":null}', "invalid_name", None),
    ('{"Name":5}', "invalid_name", None),
    ('{"Name":true}', "invalid_name", None),
    ('{"Name":["a"]}', "invalid_name", None),
    ('{"Name":{"x":1}}', "invalid_name", None),
    ('{"Name":"a","Name":null}', "invalid_name", None),
    ("not json", "malformed_json", None),
    ("", "malformed_json", None),
    ("   ", "malformed_json", None),
    ("null", "malformed_json", None),
    ("5", "malformed_json", None),
    ('"x"', "malformed_json", None),
    ("[]", "malformed_json", None),
    ('[{"Name":"a"}]', "malformed_json", None),
    ("{'Name':'a'}", "malformed_json", None),
    ('{"Name":"a",}', "malformed_json", None),
    ('{"Name":"a"', "malformed_json", None),
    ('{"Name":"a","x":NaN}', "malformed_json", None),
    ('{"Name":"a","x":Infinity}', "malformed_json", None),
    ('{"Name":"a" /* c */}', "malformed_json", None),
    ('{"Name":"a","m":{"k":1,"k":2}}', "malformed_json", None),
    ("\ufeff" + '{"Name":"a"}', "malformed_json", None),
]


@pytest.fixture(scope="module")
def routed(spark):
    return route_records(make_records(spark, [p for p, _, _ in CASES])).cache()


def test_route_reasons_and_events(routed):
    got = by_id(routed, "route", "reason", "event")
    for i, (payload, reason, event) in enumerate(CASES):
        route = "good" if reason is None else "bad"
        assert got[i] == (route, reason, event), payload


def test_good_plus_bad_is_all(routed):
    assert routed.count() == len(CASES)
    assert routed.filter("route = 'good'").count() + routed.filter("route = 'bad'").count() == len(CASES)


def test_keys_in_first_appearance_order(spark):
    payloads = ['{"b":1,"a":null,"B":2,"b":3}', "oops"]  # the second is made-up broken text
    got = by_id(decode_payloads(make_records(spark, payloads)), "reason", "keys")
    assert got[0] == (None, ["b", "a", "B"])
    assert got[1] == ("malformed_json", None)


def test_require_name_covers_decoded_records_only(spark):
    payloads = ['{"Name":"a"}', '{"x":1}', "{bad"]  # the last is made-up broken text
    got = by_id(require_name(make_records(spark, payloads)), "event", "reason")
    assert got == {0: ("a", None), 1: (None, "missing_name")}


def test_filter_on_route_does_not_change_rows(spark):
    records = make_records(spark, [p for p, _, _ in CASES])
    good_ids = sorted(r["source_id"] for r in route_records(records).filter("route = 'good'").collect())
    expected = [i for i, (_, reason, _) in enumerate(CASES) if reason is None]
    assert good_ids == expected
