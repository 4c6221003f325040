"""Queries that SQL can state exactly, compared with DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import duckdb
import pytest

from eventpipe import jobs
from eventpipe.operators.cells import CURRENT_CELL_SNAPSHOT_SQL
from eventpipe.operators.rollup import LATE_DELIVERY_MINUTES_SQL
from eventpipe.sources.messages import READ_MESSAGES_SQL
from eventpipe.sources.notifications import MATCH_FILES_SQL, NOTIFICATION_URI_SQL, READ_NOTIFICATIONS_SQL

PAIRS = [
    (jobs.read_messages, READ_MESSAGES_SQL),
    (jobs.read_notifications, READ_NOTIFICATIONS_SQL),
    (jobs.notification_uri, NOTIFICATION_URI_SQL),
    (jobs.match_files, MATCH_FILES_SQL),
    (jobs.current_cell_snapshot, CURRENT_CELL_SNAPSHOT_SQL),
    (jobs.late_delivery_minutes, LATE_DELIVERY_MINUTES_SQL),
]


def canonical(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    return value


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def duck(tables):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("messages", "notifications", "uploads", "cell_snapshot"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables}/{name}.parquet')")
    return con


@pytest.mark.parametrize("job, sql", PAIRS, ids=[job.__name__ for job, _ in PAIRS])
def test_matches_sql(spark, duck, tables, job, sql):
    df = job(spark, tables)
    got = Counter(tuple(canonical(v) for v in r) for r in df.collect())
    relation = duck.sql(sql)
    expected = Counter(tuple(canonical(v) for v in r) for r in relation.fetchall())
    assert relation.columns == df.columns
    assert got == expected
