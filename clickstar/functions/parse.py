"""Decoding and parsing of topic payloads.

A payload is one UTF-8 JSON object.  Anything else - NULL, zero bytes, invalid
UTF-8, text that is not one complete JSON value, or a value that is not an
object - parses to NULL in every event field while the record itself stays.
Inside an object, a field whose JSON type does not fit the schema is NULL and
the rest of the object survives (Spark's permissive JSON reader).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickstar.schema import EVENT_SCHEMA, OPTION_FIELDS

# White space allowed around a JSON value (RFC 8259).
_JSON_WHITESPACE = " \t\r\n"

# Reader options that leave only standard JSON.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def payload_text(value: Column) -> Column:
    """Payload bytes as text.  NULL stays NULL and zero bytes give ''.

    Invalid UTF-8 is not rejected here (the text is then unspecified but not
    NULL); use :func:`is_utf8` to tell such payloads apart.
    """
    return value.cast("string")


def is_utf8(text: Column) -> Column:
    return F.is_valid_utf8(text)


def _trimmed(text: Column) -> Column:
    return F.trim(text, F.lit(_JSON_WHITESPACE))


def as_element(text: Column) -> Column:
    """The text as the only element of a JSON array."""
    return F.concat(F.lit("["), text, F.lit("]"))


def as_member(text: Column) -> Column:
    """The text as the value of the only key, ``v``, of a JSON object."""
    return F.concat(F.lit('{"v":'), text, F.lit("}"))


def is_one_json_value(text: Column) -> Column:
    """True when the text is exactly one JSON value.

    Spark's JSON reader stops after the first value, so trailing text would pass.
    No text but a single value is valid both as an array element and as an
    object member: whatever follows the value breaks one of the two.
    """
    element = F.from_json(as_element(text), "array<string>", STRICT_JSON)
    member = F.from_json(as_member(text), "map<string,string>", STRICT_JSON)
    return element.isNotNull() & member.isNotNull()


def has_object_shape(text: Column) -> Column:
    """True when the text, without surrounding white space, starts with '{' and
    ends with '}'."""
    t = _trimmed(text)
    # Trimming copies the text, so it is left to the few that have white space around them.
    return (text.startswith("{") & text.endswith("}")) | (t.startswith("{") & t.endswith("}"))


def quote_numbers(text: Column, fields: list[str]) -> Column:
    """Put quotes around numbers that the JSON reader would rewrite (1.50 as 1.5, 1e2 as 100.0) where
    they are the value of one of the text ``fields``.

    A field name between an unescaped quote and a quote with a colon is always a key: inside a
    JSON string each quote has a backslash.  Numbers inside an object or array that a text field holds
    are still rewritten.
    """
    number = r"-?(?:0|[1-9]\d*)(?:\.\d+(?:[eE][+-]?\d+)?|[eE][+-]?\d+)|-0"
    quoted = F.regexp_replace(text, rf'(?<!\\)("(?:{"|".join(fields)})"\s*:\s*)({number})(?=\s*[,}}])', '$1"$2"')
    # Looking for any such number behind a colon takes far less time, and few payloads have one.
    return F.when(text.rlike(r":\s*-?(?:0(?<=-0)|\d+[.eE])"), quoted).otherwise(text)


def parse_event(value: Column, schema: T.StructType | T.MapType = EVENT_SCHEMA) -> Column:
    """Struct of the event fields, or a map of all fields; NULL when the payload is not one JSON object.

    The object is read as a member of a wrapping object, after a check that it is
    also valid as an array element (see :func:`is_one_json_value`).
    """
    text = payload_text(value)
    # Counting the elements reads the array to its end without building their values.
    element = F.json_array_length(as_element(text))
    wrapped = T.StructType([T.StructField("v", schema)])
    exact = text
    if isinstance(schema, T.StructType):
        members = OPTION_FIELDS if "option" in schema.names else []
        exact = quote_numbers(text, [f.name for f in schema if f.dataType == T.StringType()] + members)
    return F.when(
        value.isNotNull() & is_utf8(text) & has_object_shape(text) & element.isNotNull(),
        F.from_json(as_member(exact), wrapped, STRICT_JSON)["v"],
    )


def is_json_object(value: Column) -> Column:
    """True when the payload is valid UTF-8 holding exactly one JSON object, that
    is, when :func:`parse_event` gives a struct."""
    return parse_event(value, event_schema_subset(["_id"])).isNotNull()


def event_schema_subset(fields: list[str]) -> T.StructType:
    """The event schema narrowed to ``fields`` (schema order), so the parser
    materialises only what a job reads."""
    wanted = set(fields)
    return T.StructType([f for f in EVENT_SCHEMA.fields if f.name in wanted])


def parse_records(
    records: DataFrame,
    keep: list[str] | None = None,
    fields: list[str] | None = None,
) -> DataFrame:
    """Topic records to one row per record with the event fields as columns.

    ``keep`` lists envelope columns to carry (default: partition and offset);
    ``fields`` narrows the parsed fields (default: all 21).
    """
    keep = ["partition", "offset"] if keep is None else keep
    schema = EVENT_SCHEMA if fields is None else event_schema_subset(fields)
    # As the output of a generator, so that a filter on a field does not parse the payload a second time.
    event = F.explode(F.array(parse_event(F.col("value"), schema))).alias("event")
    return records.select(*keep, event).select(
        *keep, *[F.col("event." + f.name).alias(f.name) for f in schema.fields]
    )


def malformed_reason(value: Column) -> Column:
    """Why a payload is not one JSON object, or NULL when it is one.

    Reasons, first match wins: null, empty, bad_utf8, not_json (not exactly one
    complete JSON value; white space alone included), not_object.
    """
    text = payload_text(value)
    is_object = is_json_object(value)
    return (
        F.when(value.isNull(), F.lit("null"))
        .when(F.length(value) == 0, F.lit("empty"))
        .when(~is_utf8(text), F.lit("bad_utf8"))
        .when(is_object, F.lit(None).cast("string"))
        .when(is_one_json_value(text), F.lit("not_object"))
        .otherwise(F.lit("not_json"))
    )
