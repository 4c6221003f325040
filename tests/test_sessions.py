"""User sessions against a plain loop over each user's sorted times."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

from eventpipe.operators.sessions import user_sessions

START = datetime(2024, 1, 1, 23, 0, tzinfo=timezone.utc)


def test_sessions_equal_those_of_a_loop(spark):
    draw = random.Random(4)
    times = {f"user {n}": [draw.choice((0, 60, 1799, 1800, 90_000)) for _ in range(n * 12)] for n in range(1, 6)}
    rows, expected = [(None, START), ("user 1", None)], set()
    for user, pauses in times.items():
        now, opened, count = START, START, 0
        for pause in pauses:
            if pause >= 1800 and count:
                expected.add((user, opened.timestamp(), now.timestamp(), count))
                opened, count = now + timedelta(seconds=pause), 0
            now, count = now + timedelta(seconds=pause), count + 1
            if count == 1:
                opened = now
            rows.append((user, now))
        expected.add((user, opened.timestamp(), now.timestamp(), count))
    draw.shuffle(rows)
    raw = spark.createDataFrame(rows, "UserUUID STRING, Timestamp TIMESTAMP")
    found = user_sessions(raw, block="1 hour").selectExpr("UserUUID", "unix_seconds(session_start)", "unix_seconds(session_end)", "event_count")
    assert {tuple(r) for r in found.collect()} == expected
    assert {tuple(r)[3] for r in user_sessions(raw).collect()} == {e[3] for e in expected}
