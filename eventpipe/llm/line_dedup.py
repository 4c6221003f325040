"""Remove the lines that a site repeats on many of its pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventpipe.llm.scratch import stored


# Pages that hold a line count as copies of one page when two of them share this much of their lines, on average.
COPIES_SHARE = 0.7
# Least lines under so many orders stand for a page's lines; pages agree in one as often as they share lines.
ORDERS = 8


def boilerplate_lines(docs: DataFrame, host_column: str = "source", text_column: str = "text", max_ratio: float = 0.02, min_pages: int = 5) -> DataFrame:
    """List each host's boilerplate: ``host`` and ``lines``, an array of line hashes.

    A line is boilerplate when more than ``max_ratio`` of the host's pages hold
    it, and at least ``min_pages`` do.  A page counts once however often it
    repeats the line, and pages with equal texts count as one.  A line that
    only stands on edited copies of one page, which share most of their other lines too, is not boilerplate.
    Fewer than (lines per page) / ``max_ratio`` lines can be that frequent, so
    the arrays stay short on hosts of any size.
    """
    lines = F.coalesce(F.array_distinct(_line_hashes(_lines(text_column))), F.array().cast("array<bigint>")).alias("lines")
    pages = docs.select(F.col(f"`{host_column}`").alias("host"), F.md5(F.col(f"`{text_column}`").cast("binary")).alias("page"), lines)
    pages = stored(pages.dropDuplicates(["host", "page"]).drop("page"), "pages")
    # A page is counted with its lines, under a null hash, so both counts come from one pass.
    counted = pages.select("host", F.explode(F.array_append("lines", F.lit(None))).alias("line"))
    counts = stored(counted.groupBy("host", "line").agg(F.count("*").alias("pages")).where(f"pages >= {int(min_pages)} OR line IS NULL"), "line_counts")
    totals = counts.where("line IS NULL").select(F.col("host").alias("site"), F.col("pages").alias("total"))
    frequent = counts.where("line IS NOT NULL").join(totals, F.col("host").eqNullSafe(F.col("site"))).where(F.col("pages") > max_ratio * F.col("total"))
    frequent = stored(_by_host(frequent), "frequent_lines")
    return _by_host(_agreement(pages, frequent).where(F.col("agreement") < COPIES_SHARE))


def _by_host(lines: DataFrame) -> DataFrame:
    return lines.groupBy("host").agg(F.collect_list("line").alias("lines"))


def _agreement(pages: DataFrame, frequent: DataFrame) -> DataFrame:
    """How much two pages that hold a frequent line have in common: ``host``, ``line`` and ``agreement`` from 0 to 1."""
    listed = frequent.select(F.col("host").alias("site"), F.col("lines").alias("known"))
    held = pages.join(listed, F.col("host").eqNullSafe(F.col("site"))).withColumn("held", F.array_intersect("lines", "known")).where("size(held) > 0")
    least = F.expr(f"transform(sequence(1, {ORDERS}), k -> array_min(transform(lines, line -> xxhash64(line, k))))")
    found = held.select("host", "held", F.posexplode(least).alias("order", "least")).select("host", "order", "least", F.explode("held").alias("line"))
    same = found.groupBy("host", "line", "order", "least").agg(F.count("*").cast("double").alias("n"))
    of = same.groupBy("host", "line", "order").agg(F.sum("n").alias("pages"), F.sum(F.col("n") * (F.col("n") - 1)).alias("pairs"))
    return of.groupBy("host", "line").agg(F.avg(F.col("pairs") / (F.col("pages") * (F.col("pages") - 1))).alias("agreement"))


def drop_boilerplate(docs: DataFrame, host_column: str = "source", text_column: str = "text", max_ratio: float = 0.02, min_pages: int = 5) -> DataFrame:
    """Return ``docs`` with their hosts' boilerplate lines taken out of the text.

    Lines end at a line feed and are compared exactly.  Lines without any
    visible character are always kept.  A text whose lines all go becomes
    empty; null and empty texts stay as they are.  Pages without a host form a
    host of their own.  Rows and columns stay the same otherwise.
    """
    listed = stored(boilerplate_lines(docs, host_column, text_column, max_ratio, min_pages), "boilerplate")
    listed = listed.select(F.col("host").alias("_boilerplate_host"), F.col("lines").alias("_boilerplate"))
    text = F.col(f"`{text_column}`")
    kept = F.filter(_lines(text_column), lambda line: ~F.array_contains(F.col("_boilerplate"), F.xxhash64(line)) | ~line.rlike(r"\S"))
    cleaned = F.when(F.col("_boilerplate").isNull(), text).otherwise(F.array_join(kept, "\n"))
    joined = docs.join(listed, F.col(f"`{host_column}`").eqNullSafe(F.col("_boilerplate_host")), "left")
    return joined.withColumn(text_column, cleaned).select(*[F.col(f"`{name}`") for name in docs.columns])


def _lines(text_column: str):
    return F.split(F.col(f"`{text_column}`"), "\n", -1)


def _line_hashes(lines):
    return F.transform(F.filter(lines, lambda line: line.rlike(r"\S")), lambda line: F.xxhash64(line))
