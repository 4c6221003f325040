"""Decode payloads, require a string ``Name`` and route records.

A record is a row of the merged stream (``origin, source_id, line_number,
publish_time, payload``).  Routing adds:

* ``fields``: the decoded object (see :mod:`eventpipe.functions.json`), NULL
  when the payload is not a JSON object;
* ``route``: ``good`` or ``bad``;
* ``reason``: ``malformed_json``, ``missing_name`` or ``invalid_name`` for bad
  records, checked in that order; NULL for good ones;
* ``event``: the ``Name`` string, unchanged, for good records.

Good records feed the raw, cell and rollup branches; each bad record becomes one
dead letter.  Routing is a projection: no shuffle, and one parse per record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventpipe.functions.json import exact_field, field_keys, is_string, parse_object, resolve_fields
from eventpipe.functions.staging import materialize, stage

MALFORMED_JSON = "malformed_json"
MISSING_NAME = "missing_name"
INVALID_NAME = "invalid_name"
NAME_KEY = "Name"

RECORD_ID = ("origin", "source_id", "line_number")


def decode(records: DataFrame) -> DataFrame:
    """Add ``fields``, the decoded object, or NULL when the payload is malformed.

    The parse is materialized, so filters on anything derived from it never
    parse a payload a second time (or, below a deduplication, once per copy).
    """
    parsed = materialize(records, {"_parsed": parse_object(F.col("payload"))})
    return materialize(parsed, {"fields": resolve_fields(F.col("_parsed"))}).drop("_parsed")


def name_check(records: DataFrame) -> DataFrame:
    """Add ``reason`` and ``event`` to decoded records from their top-level ``Name``."""
    named = stage(records, {"_name": exact_field(F.col("fields"), NAME_KEY)})
    reason = (
        F.when(F.col("fields").isNull(), F.lit(MALFORMED_JSON))
        .when(F.col("_name").isNull(), F.lit(MISSING_NAME))
        .when(~is_string(F.col("_name")), F.lit(INVALID_NAME))
    )
    checked = stage(named, {"reason": reason})
    event = F.when(F.col("reason").isNull(), F.try_variant_get(F.col("_name"), "$", "string"))
    route = F.when(F.col("reason").isNull(), F.lit("good")).otherwise(F.lit("bad"))
    return materialize(checked, {"event": event, "route": route, "reason": F.col("reason")}).drop("_name")


def route_records(records: DataFrame) -> DataFrame:
    """Decode and classify every record as good or bad, with the reason."""
    return name_check(decode(records))


def good_records(routed: DataFrame) -> DataFrame:
    return routed.filter(F.col("route") == "good")


def bad_records(routed: DataFrame) -> DataFrame:
    return routed.filter(F.col("route") == "bad")


def decode_payloads(records: DataFrame) -> DataFrame:
    """Per record: ``reason`` (``malformed_json`` or NULL) and the distinct top-level ``keys``."""
    decoded = decode(records)
    return decoded.select(
        *RECORD_ID,
        F.when(F.col("fields").isNull(), F.lit(MALFORMED_JSON)).alias("reason"),
        field_keys(F.col("fields")).alias("keys"),
    )


def require_name(records: DataFrame) -> DataFrame:
    """Per decodable record: the ``Name`` string as ``event``, or why there is none."""
    checked = name_check(decode(records))
    return checked.filter(F.col("fields").isNotNull()).select(*RECORD_ID, "event", "reason")
