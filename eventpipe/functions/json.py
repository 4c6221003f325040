"""Column expressions for schemaless JSON event records.

A payload is parsed once into ``MAP<STRING, VARIANT>``: Spark's JSON reader keeps
key order, key case, value types and explicit nulls, and returns NULL for text
that is not a single JSON object.  The map keeps repeated keys, so
:func:`resolve_fields` turns it into the record's *fields*: an
``ARRAY<STRUCT<key STRING, value VARIANT>>`` with one entry per distinct key, in
order of first appearance, holding the key's last value.

Everything here is a built-in expression, so it runs inside whole-stage codegen
and works the same on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strict JSON: double-quoted names and strings only, no NaN/Infinity, comments,
# leading zeros or unescaped control characters.
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedControlChars": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "mode": "PERMISSIVE",
}

OBJECT_TYPE = "map<string,variant>"

# Epoch seconds written as text: optional sign, digits with an optional fraction,
# optional exponent.
NUMERIC_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# A UTC date-time: YYYY-MM-DD HH:MM:SS, with T instead of the space, and Z, optional.
DATE_TIME_TEXT = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})Z?$"

# Epoch seconds of 0001-01-01 00:00:00 and 10000-01-01 00:00:00 UTC.
MIN_EPOCH_SECONDS = -62135596800
END_EPOCH_SECONDS = 253402300800


def parse_object(payload: Column) -> Column:
    """Parse text as one strict JSON object; NULL when it is anything else.

    Leading white space and text after the closing brace are allowed; a nested
    object with a repeated key makes the whole payload unreadable.
    """
    return F.from_json(payload, OBJECT_TYPE, STRICT_JSON_OPTIONS)


def resolve_fields(parsed: Column) -> Column:
    """Distinct keys of a parsed object in first-appearance order, each with its last value."""
    keys = F.map_keys(parsed)
    distinct = F.array_distinct(keys)
    deduplicated = F.transform(
        distinct,
        lambda k: F.struct(
            k.alias("key"),
            F.element_at(F.filter(F.map_entries(parsed), lambda e: e["key"] == k), -1)["value"].alias("value"),
        ),
    )
    # Repeated keys are rare; skip the quadratic rebuild when there are none.
    return F.when(F.size(distinct) == F.size(keys), F.map_entries(parsed)).otherwise(deduplicated)


def field_keys(fields: Column) -> Column:
    return F.transform(fields, lambda f: f["key"])


def exact_field(fields: Column, name: str) -> Column:
    """The value of the field called exactly ``name``; NULL when absent."""
    return F.try_element_at(F.filter(fields, lambda f: f["key"] == F.lit(name)), F.lit(1))["value"]


def last_field_ignoring_case(fields: Column, name: str) -> Column:
    """The value of the last non-null field whose name equals ``name`` ignoring case."""
    matching = F.filter(
        fields,
        lambda f: (F.lower(f["key"]) == F.lit(name.lower())) & ~F.is_variant_null(f["value"]),
    )
    return F.try_element_at(matching, F.lit(-1))["value"]


def is_json_null(value: Column) -> Column:
    return value.isNull() | F.is_variant_null(value)


def is_string(value: Column) -> Column:
    """Whether a JSON value is a string, told from its type: printing a string as JSON takes far longer."""
    return F.schema_of_variant(value) == "STRING"


def unquoted_json(value: Column) -> Column:
    """Compact JSON of a value that is not a string; NULL for a string, whose text the value itself gives."""
    return F.when(~is_string(value), F.to_json(value))


def value_kind(value: Column, text: Column | None = None) -> Column:
    """One of string, number, boolean, object, array, null; NULL for a missing value.

    ``text`` is ``to_json(value)`` when the caller has already computed it.
    """
    first = F.substring(F.to_json(value) if text is None else text, 1, 1)
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(F.is_variant_null(value), F.lit("null"))
        .when(first == '"', F.lit("string"))
        .when(first == "{", F.lit("object"))
        .when(first == "[", F.lit("array"))
        .when(first.isin("t", "f"), F.lit("boolean"))
        .otherwise(F.lit("number"))
    )


def number_text(json_number: Column) -> Column:
    """Shortest plain decimal text of a JSON number as Spark prints it.

    Integers and decimals already print in shortest form.  Doubles print like
    ``1.5E9`` or ``100.0`` and are rewritten as ``1500000000`` and ``100``, by
    moving the point within the text, so that no digit is lost at any size.
    """
    double = json_number.contains("E") | json_number.endswith(".0")
    # Within a lambda the rewriting adds no generated code: with it, a method grows too large for the JVM to compile.
    return F.when(double, F.get(F.transform(F.array(json_number), _plain_double), F.lit(0))).otherwise(json_number)


def _plain_double(printed: Column) -> Column:
    form = r"^(-?)([0-9]+)\.?([0-9]*?)0*E([+-]?[0-9]+)$"
    sign, whole, part = (F.regexp_extract(printed, form, i) for i in (1, 2, 3))
    digits = F.concat(whole, part)
    point = F.length(whole) + F.regexp_extract(printed, form, 4).try_cast("int")
    size = F.length(digits)
    plain = (
        F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
        .when(point >= size, F.concat(digits, F.repeat(F.lit("0"), point - size)))
        .otherwise(F.concat(F.left(digits, point), F.lit("."), F.substr(digits, point + 1)))
    )
    return (
        F.when(printed.rlike(form), F.concat(sign, plain))
        .when(printed.endswith(".0"), F.regexp_replace(printed, r"\.0$", ""))
        .otherwise(printed)
    )


def value_text(value: Column, nested: bool = True, text: Column | None = None) -> Column:
    """Text of a JSON value as stored in a table cell.

    A string as is; a number in shortest decimal form; ``true``/``false``; an
    object or array as compact JSON with keys sorted at every level (or NULL when
    ``nested`` is false).  NULL for a missing or null value.  ``text`` is
    ``unquoted_json(value)`` when the caller has already computed it.
    """
    text = unquoted_json(value) if text is None else text
    first = F.substring(text, 1, 1)
    nested_text = text if nested else F.lit(None).cast("string")
    return (
        F.when(is_json_null(value), F.lit(None).cast("string"))
        .when(text.isNull(), F.try_variant_get(value, "$", "string"))
        .when(first.isin("{", "["), nested_text)
        .when(first.isin("t", "f"), text)
        .otherwise(number_text(text))
    )


def value_texts(values: Column, nested: bool = True) -> Column:
    """:func:`value_text` of each of an array of JSON values.

    The conversion stands in the plan once, however many values there are, which keeps the generated code small.
    """
    printed = F.transform(values, lambda v: F.struct(v.alias("value"), unquoted_json(v).alias("text")))
    return F.transform(printed, lambda p: value_text(p["value"], nested, p["text"]))


def epoch_timestamp(value: Column, text: Column | None = None) -> Column:
    """Read a JSON value as a UTC timestamp; NULL when it cannot be read.

    Accepts epoch seconds as a number or numeric string (fractions kept to the
    microsecond) and ``YYYY-MM-DD HH:MM:SS`` (optionally with ``T`` and ``Z``);
    the result must fall in years 1 to 9999.  Independent of the session time zone.
    ``text`` is ``unquoted_json(value)`` when the caller has already computed it.
    """
    text = unquoted_json(value) if text is None else text
    string = F.try_variant_get(value, "$", "string")
    numeric = (
        F.when(text.isNull(), F.when(string.rlike(NUMERIC_TEXT), string))
        .when(text.rlike("^[-0-9]"), text)
    )
    seconds = numeric.try_cast("decimal(38,6)")
    from_seconds = F.when(
        (seconds >= F.lit(MIN_EPOCH_SECONDS)) & (seconds < F.lit(END_EPOCH_SECONDS)),
        F.timestamp_micros(F.floor(seconds * F.lit(1_000_000)).cast("long")),
    )
    def part(i: int) -> Column:
        return F.regexp_extract(string, DATE_TIME_TEXT, i).cast("int")

    from_text = F.when(
        text.isNull() & string.rlike(DATE_TIME_TEXT) & (part(1) >= 1) & (part(6) < 60),
        F.try_make_timestamp(part(1), part(2), part(3), part(4), part(5), part(6), F.lit("UTC")),
    )
    return F.when(is_json_null(value), F.lit(None).cast("timestamp")).otherwise(F.coalesce(from_seconds, from_text))


def wrap_payload(payload: Column) -> Column:
    """``{"json": <payload>}`` as compact JSON, the payload escaped as a JSON string."""
    return F.to_json(F.struct(payload.alias("json")))


def record_json(fields: Column) -> Column:
    """Compact JSON of a decoded record, one member per distinct key (its last value)."""
    return F.to_json(F.map_from_entries(fields))
