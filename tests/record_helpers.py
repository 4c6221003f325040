"""Builders and readers of small record tables for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

UTC = dt.timezone.utc


def at(text: str) -> dt.datetime:
    """A UTC instant from ``YYYY-MM-DD HH:MM:SS[.ffffff]``."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_records(spark: SparkSession, payloads: list[str], start: str = "2024-01-01 00:00:00") -> DataFrame:
    """Live records, one per payload, published one second apart."""
    base = at(start)
    rows = [("live", i, None, base + dt.timedelta(seconds=i), p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(
        rows, "origin STRING, source_id BIGINT, line_number INT, publish_time TIMESTAMP, payload STRING"
    )


def by_id(df: DataFrame, *columns: str) -> dict:
    return {r["source_id"]: tuple(r[c] for c in columns) for r in df.select("source_id", *columns).collect()}


def naive(value: dt.datetime) -> dt.datetime:
    """Instants collected from Spark come back as naive UTC datetimes (session zone UTC)."""
    return value.astimezone(UTC).replace(tzinfo=None)

