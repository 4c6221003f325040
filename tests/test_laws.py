"""Laws that hold over whole input tables, checked on the smallest scale factor."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from eventpipe import jobs
from eventpipe.operators.rollup import count_per_window
from eventpipe.plans.ingest import check_records


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def checked(spark, tables):
    return check_records(jobs.records(spark, tables)).cache()


def test_records_are_good_or_decode_failures(checked):
    total = checked.count()
    good = checked.filter("route = 'good'").count()
    bad = checked.filter("route = 'bad'").count()
    assert total == good + bad
    assert total > 0


def test_good_records_are_raw_rows_or_raw_rejects(checked):
    good = checked.filter("route = 'good'")
    accepted = good.filter("raw_reason IS NULL").count()
    rejected = good.filter("raw_reason IS NOT NULL").count()
    assert accepted + rejected == good.count()


def test_rollup_totals_sum_to_good_records(checked):
    good = checked.filter("route = 'good'").withColumn("event_time", F.col("publish_time"))
    for size in ("1 minute", "1 hour", "1 day"):
        total = count_per_window(good, size).agg(F.sum("total")).first()[0]
        assert total == good.count()


def test_one_message_per_id(spark, tables):
    messages = jobs.read_messages(spark, tables)
    raw = jobs.read_input(spark, tables, "messages")
    assert messages.count() == raw.select("message_id").distinct().count()


def test_dead_letter_counts_match_routes(spark, tables, checked):
    counts = {(r["stage"], r["reason"]): r["row_count"] for r in jobs.merge_dead_letters(spark, tables).collect()}
    decode = sum(n for (stage, _), n in counts.items() if stage == "decode")
    raw = sum(n for (stage, _), n in counts.items() if stage == "raw")
    assert decode == checked.filter("route = 'bad'").count()
    assert raw == checked.filter("route = 'good' AND raw_reason IS NOT NULL").count()


def test_cells_cover_every_keyed_record(spark, tables):
    cells = jobs.upsert_cells(spark, tables)
    assert cells.select("row_key", "family", "qualifier").distinct().count() == cells.count()
    wide = jobs.collect_wide_rows(spark, tables)
    assert wide.agg(F.sum("cell_count")).first()[0] == cells.count()
