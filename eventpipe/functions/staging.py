"""Evaluate an expression once per row, however often later steps refer to it.

Catalyst plans are trees: a column defined once and referenced five times is
computed five times when projections collapse, and a filter pushed through a
projection gets its own copy of the column's whole definition.  For cheap
columns that is fine; for a JSON parse or a higher-order function over every
field it multiplies the work.

* :func:`stage` adds columns in their own projection.  Catalyst does not merge
  a projection into the next one when that would repeat a non-trivial
  expression, so later steps read the stored value.
* :func:`materialize` adds columns through a one-row ``explode``.  A generator's
  output is also a barrier for filter push-down, so filters on these columns
  stay above it instead of re-deriving them from the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PACKED = "_materialized"


def stage(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    return df.withColumns(columns)


def materialize(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    packed = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    exploded = df.withColumn(_PACKED, F.explode(F.array(packed)))
    kept = [F.col(f"`{c}`") for c in df.columns if c not in columns]
    return exploded.select(*kept, *[F.col(f"{_PACKED}.`{name}`").alias(name) for name in columns])
