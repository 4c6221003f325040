"""Intermediate tables in the folder that the whole cluster shares.

Iterative operators cut their lineage here instead of keeping blocks on
executors, so a lost executor only costs the tasks it was running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventpipe.plans.tables import workspace


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and read it back.

    The table that comes back has a known size, so Spark itself chooses between
    broadcasting it and shuffling it in later joins.
    """
    spark = df.sparkSession
    path = workspace(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
