"""Uploaded objects and their text lines.

Objects are rows of the uploads table (one per object version, bytes in
``data``).  Names ending ``.gz`` or ``.bz2`` are decompressed by a small
Arrow-batched pandas UDF, the only Python on this path; plain objects never
leave the JVM.  Decoding, byte-order-mark removal and line splitting are
built-in expressions.
"""

from __future__ import annotations

import bz2
import gzip

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from eventpipe.plans.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_small
from eventpipe.sources.notifications import DEFAULT_SCHEME, missing_objects_guard, object_uri

COMPRESSED_NAME = r"\.(gz|bz2)$"
# Line ends: CRLF, lone CR or LF.
LINE_END = "\r\n|\r|\n"
FINAL_LINE_END = "(\r\n|\r|\n)\\z"
BYTE_ORDER_MARK = "^\ufeff"


@F.pandas_udf(BinaryType())
def decompress(names: pd.Series, data: pd.Series) -> pd.Series:
    """Decompress object bytes by name: ``.gz`` with gzip, ``.bz2`` with bzip2."""

    def one(name: str, blob: bytes) -> bytes:
        if name.endswith(".gz"):
            return gzip.decompress(blob)
        if name.endswith(".bz2"):
            return bz2.decompress(blob)
        return blob

    return pd.Series([None if b is None else one(n, b) for n, b in zip(names, data)], dtype=object)


def object_text(uploads: DataFrame) -> DataFrame:
    """Add ``text``: the object's bytes, decompressed by extension, as UTF-8 without a leading BOM."""
    # Only compressed objects' bytes go to Python; the others pass by in the same scan.
    packed = F.when(F.col("object_name").rlike(COMPRESSED_NAME), F.col("data"))
    decoded = uploads.withColumn("data", F.coalesce(decompress(F.col("object_name"), packed), F.col("data")))
    # A cast reads the bytes as UTF-8 without failing on a malformed sequence,
    # where decode() would stop the whole job on one bad byte.
    return decoded.withColumn("text", F.regexp_replace(F.col("data").cast("string"), BYTE_ORDER_MARK, ""))


def split_lines(text: Column) -> Column:
    """Lines of a text: ends are CRLF, CR or LF; a final end adds no empty line; empty text has none."""
    body = F.regexp_replace(text, FINAL_LINE_END, "")
    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(body, LINE_END, -1))


def read_file_lines(uploads: DataFrame) -> DataFrame:
    """One row per line of every object version, numbered from 1 in file order."""
    texts = object_text(uploads.select("bucket", "object_name", "generation", "data"))
    return texts.select(
        "bucket",
        "object_name",
        "generation",
        F.posexplode(split_lines(F.col("text"))).alias("position", "line"),
    ).select(
        "bucket",
        "object_name",
        "generation",
        (F.col("position") + 1).cast("int").alias("line_number"),
        "line",
    )


def load_uploaded_files(
    notifications: DataFrame,
    uploads: DataFrame,
    scheme: str = DEFAULT_SCHEME,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Land every line of each notified object version as a message with the notification's time.

    ``notifications`` is the output of ``read_notifications``.  Every distinct
    notification reads its object, so an object named twice is read twice.  The
    join key is the object version (bucket, name, generation).  The object
    bytes are the large side and should never be shuffled, so the notification
    side (a few scalars per object) is broadcast when it has at most
    ``max_broadcast_rows`` rows; beyond that both sides shuffle on the key.  A
    notification whose object is missing makes the query fail.
    """
    keys = ["bucket", "object_name", "generation"]
    notes = broadcast_if_small(notifications.select("notification_id", "publish_time", *keys), max_broadcast_rows)
    objects = uploads.select(*keys, "data")
    joined = object_text(objects.join(notes, keys, "inner"))
    lines = joined.select(
        "notification_id",
        object_uri(F.col("bucket"), F.col("object_name"), scheme).alias("object_uri"),
        "generation",
        "publish_time",
        F.posexplode(split_lines(F.col("text"))).alias("position", "payload"),
    ).select(
        "notification_id",
        "object_uri",
        "generation",
        (F.col("position") + 1).cast("int").alias("line_number"),
        "publish_time",
        "payload",
    )
    guard = missing_objects_guard(notes, uploads).select(
        "notification_id",
        F.lit(None).cast("string").alias("object_uri"),
        F.lit(None).cast("bigint").alias("generation"),
        F.lit(None).cast("int").alias("line_number"),
        F.lit(None).cast("timestamp").alias("publish_time"),
        F.lit(None).cast("string").alias("payload"),
    )
    return lines.unionByName(guard)
