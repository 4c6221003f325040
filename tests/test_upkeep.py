"""Cell history and the jobs that mend or shrink stored tables, on a few made-up records."""

from __future__ import annotations

import pytest
from record_helpers import make_records
from pyspark.sql import functions as F

from eventpipe import schemas
from eventpipe.operators.cell_log import cell_history, current_versions
from eventpipe.operators.cells import collect_wide_rows
from eventpipe.plans import upkeep
from eventpipe.plans.ingest import IngestTables, create_tables, current_cells, fan_out, stage_checked, write_cells
from eventpipe.plans.tables import append_batch, ensure_table, read_table, replace_rows, snapshot

SNAPSHOT = [
    ("u1", "events", "Name", "old", "2020-01-01 00:00:00"),
    ("u1", "events", "Name", "older", "2019-01-01 00:00:00"),
    ("u1", "audit", "Name", "kept", "2018-01-01 00:00:00"),
]
PAYLOADS = [
    '{"Name":"a","UUID":"u1","x":1}',
    '{"Name":"b","UUID":"u1","Metadata":{"k":[1,2.50]}}',
    '{"Name":"b","UUID":"u2","Metadata":null}',
    '{"Name":"c","UUID":"u3","Metadata":"text","Timestamp":"soon"}',
    '{"Name":"d"}',
]


@pytest.fixture()
def written(spark, scratch):
    """Tables after one run over the payloads, and the checked records."""
    tables = IngestTables(scratch)
    stored = spark.createDataFrame(SNAPSHOT, "row_key STRING, family STRING, qualifier STRING, value STRING, time STRING")
    create_tables(spark, tables, stored.select("*", F.col("time").cast("timestamp").alias("version_time")))
    checked = stage_checked(spark, make_records(spark, PAYLOADS), tables, 0)
    fan_out(checked, tables, "run", 0)
    return tables, checked


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=str)


def test_history_marks_one_version_of_each_cell(spark, written):
    tables, _ = written
    history = cell_history(read_table(spark, tables.cells, schemas.CELL_LOG))
    names = history.where("row_key = 'u1' AND qualifier = 'Name'")
    assert {(r["family"], r["value"], r["origin"], r["is_current"]) for r in names.collect()} == {
        ("events", "old", "snapshot", False),
        ("events", "older", "snapshot", False),
        ("events", "a", "live", False),
        ("events", "b", "live", True),
        ("audit", "kept", "snapshot", True),
    }
    key = ("row_key", "family", "qualifier")
    assert rows(history.where("is_current"), *key, "value") == rows(current_cells(spark, tables), *key, "value")


def test_cells_need_no_raw_columns(spark, written, tmp_path):
    tables, checked = written
    slim = stage_checked(spark, make_records(spark, PAYLOADS), IngestTables(str(tmp_path)), 0, raw=False)
    assert slim.where("UUID IS NOT NULL OR Name IS NOT NULL OR raw_reason IS NOT NULL").isEmpty()
    kept = ("source_id", "route", "event", "row_key")
    assert rows(slim, *kept) == rows(checked, *kept)


def test_expired_versions_go_for_good(spark, written):
    tables, checked = written
    before = rows(current_cells(spark, tables), "row_key", "family", "qualifier", "value")
    left = upkeep.expire_cell_versions(spark, tables, "1 day")
    assert [r["value"] for r in left.where("origin = 'snapshot'").collect()] == ["kept"]
    assert left.where("value = 'a'").count() == 1
    rewrite = snapshot(spark, tables.cells).rewrite
    # A replay of the batch and a second run add and remove nothing.
    write_cells(checked, tables, "run", 0)
    assert upkeep.expire_cell_versions(spark, tables, "1 day").count() == left.count()
    assert snapshot(spark, tables.cells).rewrite == rewrite == 1
    assert rows(current_cells(spark, tables), "row_key", "family", "qualifier", "value") == before
    write_cells(checked, tables, "run", 1)
    assert read_table(spark, tables.cells, schemas.CELL_LOG).count() > left.count()


def test_crowded_row_keys_give_the_same_versions(spark, written):
    log = read_table(spark, written[0].cells, schemas.CELL_LOG)
    for view in (cell_history, current_versions):
        plain = view(log)
        assert rows(view(log, task_versions=0), *plain.columns) == rows(plain, *plain.columns)
        # u1 has most versions, so only its bucket is crowded.
        assert rows(view(log, task_versions=5), *plain.columns) == rows(plain, *plain.columns)


def test_a_longer_log_gets_more_tasks(spark, scratch):
    log = spark.range(900).selectExpr(
        "concat('row', id) AS row_key", "'events' AS family", "'Name' AS qualifier", "timestamp_seconds(id) AS version_time",
        "'live' AS origin", "id AS source_id", "CAST(NULL AS INT) AS line_number", "'a' AS value",
    )
    for view in (current_versions, cell_history):
        found = view(log, task_versions=30)
        assert found.count() == 900
        assert found.rdd.getNumPartitions() == 30


def shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_history_shuffles_each_version_once(spark, written):
    assert shuffles(cell_history(read_table(spark, written[0].cells, schemas.CELL_LOG))) == 1


def test_wide_rows_need_no_second_shuffle(spark, written):
    assert shuffles(collect_wide_rows(current_cells(spark, written[0]))) == 1


def letters_of(spark, tables):
    return rows(read_table(spark, tables.dead_letters, schemas.DEAD_LETTERS), "stage", "reason", "data")


@pytest.mark.parametrize("stop_before", [None, "append", "rewrite"])
def test_replayed_letters_move_once(spark, written, monkeypatch, stop_before):
    tables, _ = written
    assert [x[:2] for x in letters_of(spark, tables)] == [("cells", "no_row_key")] + [("raw", "unknown_field")] * 3

    def stopped(*args):
        raise InterruptedError

    if stop_before:
        with monkeypatch.context() as patch:
            if stop_before == "rewrite":
                patch.setattr(upkeep, "replace_rows", stopped)
            else:
                patch.setattr(upkeep, "append_batch", lambda df, table, *rest: stopped() if table == tables.raw else append_batch(df, table, *rest))
            with pytest.raises(InterruptedError):
                upkeep.replay_dead_letters(spark, tables)
        # A letter that arrives before the replay is finished waits for the next one.
        late = spark.createDataFrame([('{"Name":"late","Metadata":7}', "raw", "unknown_field")], "data STRING, stage STRING, reason STRING")
        letter = late.select(F.current_timestamp().alias("timestamp"), "data", "stage", "reason")
        append_batch(letter, tables.dead_letters, "run", 1)
        upkeep.replay_dead_letters(spark, tables)
        assert [x[1:2] for x in letters_of(spark, tables)] == [("no_row_key",), ("bad_type",), ("unknown_field",), ("unknown_field",)]
    expected = [("b", "u1", '{"k":[1,2.5]}'), ("b", "u2", None), ("d", None, None)] + [("late", None, "7")] * bool(stop_before)
    for _ in range(2):
        raw = upkeep.replay_dead_letters(spark, tables)
        assert rows(raw, "Name", "UUID", "Metadata") == sorted(expected, key=str)
        assert [x[:2] for x in letters_of(spark, tables)] == [("cells", "no_row_key"), ("raw", "bad_type"), ("raw", "unknown_field")]


def test_corrected_counts_replace_wrong_ones(spark, scratch):
    tables = IngestTables(scratch)
    ensure_table(spark, tables.rollup, schemas.ROLLUP)

    def counts(*values):
        return spark.createDataFrame(values, "event STRING, total BIGINT, time STRING").select("event", "total", F.col("time").cast("timestamp").alias("timestamp"))

    first, second = "2024-01-01 00:00:59", "2024-01-01 00:01:59"
    append_batch(counts(("a", 1, first), ("b", 5, first), ("gone", 1, first)), tables.rollup, "stream", 0)
    true = counts(("a", 3, first), ("b", 5, first), ("a", 1, second))
    corrected = upkeep.correct_rollups(spark, tables, true)
    assert rows(corrected, "event", "total", "streamed_total") == [("a", 1, None), ("a", 3, 1), ("b", 5, 5)]
    assert rows(read_table(spark, tables.rollup, schemas.ROLLUP), "event", "total", "timestamp") == rows(true, "event", "total", "timestamp")
    assert rows(upkeep.correct_rollups(spark, tables, true), "event", "total", "streamed_total") == [("a", 1, 1), ("a", 3, 3), ("b", 5, 5)]
    assert snapshot(spark, tables.rollup).rewrite == 1


def test_a_rewrite_keeps_later_batches_and_loses_to_an_earlier_one(spark, scratch):
    table = f"{scratch}/t"

    def values(*names):
        return spark.createDataFrame([(name,) for name in names], "x STRING")

    append_batch(values("a", "b"), table, "job", 0)
    before = snapshot(spark, table)
    reader = read_table(spark, table, "x STRING")
    append_batch(values("c"), table, "job", 1)
    replace_rows(values("A"), before)
    assert rows(read_table(spark, table, "x STRING"), "x") == [("A",), ("c",)]
    assert rows(reader, "x") == [("a",), ("b",)]
    with pytest.raises(OSError):
        replace_rows(values("lost"), before)
    assert not append_batch(values("again"), table, "job", 0)
    assert rows(read_table(spark, table, "x STRING"), "x") == [("A",), ("c",)]


def test_an_append_after_a_partial_write_is_whole(spark, scratch):
    table = f"{scratch}/t"
    ensure_table(spark, table, "x BIGINT")
    # What a writer leaves that was stopped half-way.
    spark.range(3).select(F.col("id").alias("x")).write.parquet(f"{table}/_staging/job-0-stopped")
    assert read_table(spark, table, "x BIGINT").count() == 0
    append_batch(spark.range(5).select(F.col("id").alias("x")), table, "job", 0)
    assert read_table(spark, table, "x BIGINT").count() == 5
