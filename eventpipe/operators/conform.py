"""Fit decoded records to a typed table schema before writing.

Parquet tables have no per-row insert errors, so the check a warehouse would
make on insert is made here, as expressions:

1. Null-valued fields are ignored; a column without a field is NULL.
2. A field fills the column whose name equals it ignoring case; when several
   do, the last in the record wins.
3. Any other non-null field rejects the row as ``unknown_field``.
4. ``STRING`` takes a string as is, a number as its shortest decimal text and a
   boolean as ``true``/``false``.  ``INTEGER`` takes whole numbers.
   ``TIMESTAMP`` takes epoch seconds (number or numeric text) or a UTC
   date-time text, in years 1 to 9999.  ``JSON`` takes any value as text, objects
   and arrays as compact JSON with sorted keys.
5. Anything else rejects the row as ``bad_type``; ``unknown_field`` wins.

A rejected row has all table columns NULL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventpipe import schemas
from eventpipe.functions.json import epoch_timestamp, is_json_null, last_field_ignoring_case, unquoted_json, value_text, value_texts
from eventpipe.functions.staging import materialize, stage

UNKNOWN_FIELD = "unknown_field"
BAD_TYPE = "bad_type"


def _convert(value: Column, text: Column, kind: str) -> Column:
    """``text`` is the value's flat text for strings and integers, and its unquoted JSON for the other types."""
    kind = kind.upper()
    if kind == "STRING":
        return text
    if kind == "JSON":
        return value_text(value, text=text)
    if kind == "TIMESTAMP":
        return epoch_timestamp(value, text)
    if kind == "INTEGER":
        return F.when(text.rlike(r"^-?[0-9]+$"), text.try_cast("bigint"))
    raise ValueError(f"unsupported column type {kind}")


def conform(records: DataFrame, types: dict[str, str], fields: str = "fields") -> DataFrame:
    """Add one typed column per entry of ``types`` and ``reason`` (NULL when the row fits).

    Each step is its own projection, so a field's value and its JSON text are
    computed once however many rules read them; the result is materialized so
    that filters on ``reason`` do not re-derive it.
    """
    slots = {name: f"_v{i}" for i, name in enumerate(types)}
    texts = {name: f"_t{i}" for i, name in enumerate(types)}
    lowered = [name.lower() for name in types]
    # Last fields first, so that the first match of a name is the one that counts.
    found = stage(records, {"_given": F.reverse(F.filter(F.col(fields), lambda f: ~is_json_null(f["value"])))})
    found = stage(found, {"_names": F.transform("_given", lambda f: F.lower(f["key"]))})
    found = stage(
        found,
        {
            **{slots[n]: F.get("_given", F.array_position("_names", n.lower()).cast("int") - 1)["value"] for n in types},
            "_unknown": F.exists("_names", lambda name: ~name.isin(lowered)),
        },
    )
    flat = [n for n, kind in types.items() if kind.upper() in ("STRING", "INTEGER")]
    found = stage(found, {"_flat": value_texts(F.array(*[F.col(slots[n]) for n in flat]).cast("array<variant>"), nested=False)})
    found = stage(found, {texts[n]: F.col("_flat")[flat.index(n)] if n in flat else unquoted_json(F.col(slots[n])) for n in types})
    converted = stage(found, {f"_c_{n}": _convert(F.col(slots[n]), F.col(texts[n]), k) for n, k in types.items()})
    bad = reduce(lambda a, b: a | b, [F.col(slots[n]).isNotNull() & F.col(f"_c_{n}").isNull() for n in types])
    reason = F.when(F.col("_unknown"), F.lit(UNKNOWN_FIELD)).when(bad, F.lit(BAD_TYPE))
    checked = stage(converted, {"_reason": reason})
    out = {n: F.when(F.col("_reason").isNull(), F.col(f"_c_{n}")) for n in types}
    temporary = [*slots.values(), *texts.values(), "_given", "_names", "_flat", "_unknown", *[f"_c_{n}" for n in types], "_reason"]
    kept = [c for c in records.columns if c not in types and c != "reason"]
    result = materialize(checked, {**out, "reason": F.col("_reason")})
    return result.select(*[F.col(f"`{c}`") for c in kept], *[F.col(f"`{n}`") for n in types], "reason").drop(
        *[c for c in temporary if c in result.columns]
    )


def conform_raw_rows(good: DataFrame) -> DataFrame:
    """Add the five raw columns and ``reason`` (NULL for an accepted row) to good records.

    The record's routing ``event`` column is replaced by the raw ``event``
    column, which only a payload field named ``event`` fills.
    """
    return conform(good.drop("event"), schemas.RAW_TYPES)


def with_client_time(records: DataFrame, column: str = "client_time") -> DataFrame:
    """Add the record's own ``Timestamp`` field read as the raw table reads it; NULL when unreadable."""
    found = stage(records, {"_ts_value": last_field_ignoring_case(F.col("fields"), "Timestamp")})
    found = stage(found, {"_ts_json": unquoted_json(F.col("_ts_value"))})
    timed = materialize(found, {column: epoch_timestamp(F.col("_ts_value"), F.col("_ts_json"))})
    return timed.drop("_ts_value", "_ts_json")


def conform_rollup_rows(rollups: DataFrame) -> DataFrame:
    """Add ``reason`` to rollup rows: ``bad_type`` when a value does not fit the rollup schema."""
    fits = (
        F.col("event").isNotNull()
        & F.col("total").isNotNull()
        & (F.col("total") >= 0)
        & F.col("timestamp").isNotNull()
        & (F.year("timestamp").between(1, 9999))
    )
    return rollups.withColumn("reason", F.when(~fits, F.lit(BAD_TYPE)))
