"""Files that lie in a drop folder, read by path or glob pattern through Spark's text source.

An object ``name`` of ``bucket`` is the file ``<folder>/<bucket>/<name>``, except for what
Spark's and Hadoop's readers would take for something else: a part that starts with an underscore
or dot (hidden files), characters of patterns and URIs, characters beyond ASCII, and endings of compressed files
other than ``.gz`` and ``.bz2``.  Those are percent-encoded, as is the percent sign.
"""

from __future__ import annotations

import re
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventpipe.plans.joins import broadcast_if_small
from eventpipe.plans.tables import append_batch, read_table, workspace

LINES = "bucket STRING, object_name STRING, line_number INT, payload STRING"
_PATTERN = "*?[]{}\\"
_ALWAYS = r"[%:]|[^\x00-\x7F]|(?<![^/])[_.]"
_OTHER_COMPRESSED = r"\.(?=(?i:gz|bz2|deflate|lz4|snappy|zst|zstd|passthrough)$)(?!(gz|bz2)$)"


def stored_path(bucket: str, name: str) -> str:
    """Path of an object within the drop folder."""
    return _encoded(f"{bucket}/{name}", rf"[{re.escape(_PATTERN)}]|{_ALWAYS}|{_OTHER_COMPRESSED}")


def _encoded(text: str, characters: str) -> str:
    return re.sub(characters, lambda m: quote(m[0], safe="") if m[0] not in "_." else f"%{ord(m[0]):02X}", text)


def read_drop_folder(spark: SparkSession, folder: str, patterns: tuple[str, ...] = ("*",)) -> DataFrame:
    """Every line of the files that ``patterns`` match, with the file's place: ``path``, ``block``, ``row``, ``payload``.

    A pattern is a path of bucket and object name in which ``*``, ``?``,
    ``[...]`` and ``{..,..}`` have their usual meaning; one that matches a folder takes all files in it.
    Raises FileNotFoundError for a pattern that matches no file.  A file matched several times is read once.
    """
    paths = [f"{folder.rstrip('/')}/{_encoded(pattern, f'{_ALWAYS}|{_OTHER_COMPRESSED}')}" for pattern in patterns]
    reader = spark.read.option("recursiveFileLookup", "true")
    for pattern, path in zip(patterns, paths):
        try:
            matched = len(reader.text(path)._jdf.inputFiles())
        except Exception as error:
            if "PATH_NOT_FOUND" not in str(error):
                raise
            matched = 0
        if not matched:
            raise FileNotFoundError(f"no file matches {pattern!r} in {folder}")
    return reader.text(paths).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
        F.col("value").alias("payload"),
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Replace ``block`` and ``row`` by ``line_number``, counted from 1 through each file.

    Large files are read in blocks by many tasks.  Lines are numbered within
    their block, after the lines of all blocks before it; nothing is sorted and only
    one row for each block is ever moved.  ``lines`` must be a stored table, as another reading may cut files elsewhere.
    """
    blocks = lines.groupBy("path", "block").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("path", "block", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1).alias("shift"))
    numbered = lines.join(broadcast_if_small(blocks), ["path", "block"])
    return numbered.withColumn("line_number", (F.col("row") + F.col("shift")).cast("int")).drop("block", "row", "shift")


def load_drop_folder(spark: SparkSession, folder: str, table: str, patterns: tuple[str, ...] = ("*",), batch_id: int = 0) -> DataFrame:
    """Append the numbered lines of the matched files to a landing table, once for each ``batch_id``; return the table.

    Columns are ``bucket, object_name, line_number, payload``, with names as they were before they were made paths.
    """
    work = workspace(spark, "drop_folder")
    lines = read_drop_folder(spark, folder, patterns)
    lines.write.parquet(work)
    numbered = number_lines(spark.read.schema(lines.schema).parquet(work))
    named = numbered.withColumns(_names(F.col("path"), folder)).select("bucket", "object_name", "line_number", "payload")
    append_batch(named, table, "drop_folder", batch_id)
    return read_table(spark, table, LINES)


def stored_objects(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """The files of a drop folder that hold anything, as rows of the uploads table: ``bucket, object_name, generation, size, created, data``.

    The generation is the time of writing in microseconds.  Only the columns that are used are read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{folder.rstrip('/')}/{pattern}")
    facts = {"generation": F.unix_micros("modificationTime"), "size": F.col("length"), "created": F.col("modificationTime"), "data": F.col("content")}
    named = files.withColumns(_names(F.col("_metadata.file_path"), folder) | facts)
    return named.select("bucket", "object_name", "generation", "size", "created", "data")


def _names(uri: Column, folder: str) -> dict[str, Column]:
    parts = F.split(_object_path(uri, folder), "/", 2)
    return {"bucket": _decoded(parts[0]), "object_name": _decoded(parts[1])}


def _object_path(uri: Column, folder: str) -> Column:
    """The part of a file's URI below ``folder``, as a plain path."""
    scheme = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"
    below = len(re.sub("/+", "/", re.sub(scheme, "", folder)).rstrip("/"))
    return F.substr(_decoded(F.regexp_replace(uri, scheme, "")), F.lit(below + 2))


def _decoded(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
