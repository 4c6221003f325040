"""Inventory of the fields that payloads carry, to decide which columns a table needs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventpipe.functions.json import value_kind
from eventpipe.functions.staging import materialize
from eventpipe.plans.tables import workspace

OBJECTS = "publish_time TIMESTAMP, field_path STRING, members MAP<STRING,VARIANT>"


def field_inventory(decoded: DataFrame) -> DataFrame:
    """Count records by field and type: ``field_path, json_type, record_count, first_publish_time, last_publish_time``.

    ``decoded`` has ``publish_time`` and ``fields``, as ``route_records`` gives
    them; malformed records have no fields.  A path is made of the names from the top level down, each after a
    ``/``; ``~`` and ``/`` in names are written ``~0`` and ``~1``.  Fields in
    arrays don't count.

    Objects are opened level by level.  Each level is one pass over the objects
    of the level above, which are written out, so there are as many passes as levels.
    """
    spark = decoded.sparkSession
    level = decoded.select("publish_time", F.lit("").alias("above"), F.explode("fields").alias("field"))
    level = level.select("publish_time", _path("field.key"), F.col("field.value").alias("value"))
    found = []
    while True:
        texts = materialize(level, {"text": F.to_json("value")})
        typed = texts.withColumn("json_type", F.coalesce(value_kind(F.col("value"), F.col("text")), F.lit("null")))
        found.append(
            typed.groupBy("field_path", "json_type").agg(
                F.count("*").alias("record_count"),
                F.min("publish_time").alias("first_publish_time"),
                F.max("publish_time").alias("last_publish_time"),
            )
        )
        members = F.try_variant_get("value", "$", "map<string,variant>").alias("members")
        path = workspace(spark, "nested_fields")
        typed.where("json_type = 'object' AND text != '{}'").select("publish_time", "field_path", members).write.parquet(path)
        objects = spark.read.schema(OBJECTS).parquet(path)
        if objects.isEmpty():
            return reduce(DataFrame.unionByName, found)
        level = objects.select("publish_time", F.col("field_path").alias("above"), F.explode("members"))
        level = level.select("publish_time", _path("key"), "value")


def _path(name: str) -> Column:
    escaped = F.replace(F.replace(F.col(name), F.lit("~"), F.lit("~0")), F.lit("/"), F.lit("~1"))
    return F.concat("above", F.lit("/"), escaped).alias("field_path")
