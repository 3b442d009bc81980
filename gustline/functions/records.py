"""Column expressions over topic records (the broker's record shape).

A record's ``value`` holds the raw bytes of a forecast-service response. A
record is *decodable* when those bytes are UTF-8 JSON whose top level is an
object holding an object named ``hourly``; everything else goes to
quarantine with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gustline.functions.messages import AFTER, ELEMENTS

RESPONSE_FIELDS: tuple[tuple[str, str], ...] = (
    ("latitude", "double"),
    ("longitude", "double"),
    ("generationtime_ms", "double"),
    ("utc_offset_seconds", "int"),
    ("timezone", "string"),
    ("timezone_abbreviation", "string"),
    ("elevation", "double"),
)


def value_text(value: Column | str = "value") -> Column:
    """The value as text, with invalid UTF-8 bytes replaced by U+FFFD."""
    v = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(v.cast("string"))


def parse_value(value: Column | str = "value") -> Column:
    """Parse the value bytes as a JSON document (``variant``).

    NULL for a NULL value, empty bytes, invalid UTF-8 or text that is not
    valid JSON. Parsing is strict, so a truncated response is rejected.
    """
    v = F.col(value) if isinstance(value, str) else value
    text = v.cast("string")
    # Only if nothing follows the value does the array around it end where it should.
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(AFTER)))
    element = lambda w, i: F.try_variant_get(w, f"$[{i}]", "variant")
    whole = lambda w: element(w, ELEMENTS - 1).isNotNull() & element(w, ELEMENTS).isNull()
    only = F.transform(F.array(wrapped), lambda w: F.when(whole(w), element(w, 0)))
    return F.when(F.is_valid_utf8(text), only[0])


def object_field(doc: Column, name: str) -> Column:
    """A JSON object member as ``map<string, variant>``; NULL unless an object."""
    return F.try_variant_get(doc, f"$.{name}", "map<string,variant>")


def json_text_map(obj: Column) -> Column:
    """Map every member of an object to the JSON text of its value."""
    return F.transform_values(obj, lambda _k, v: F.to_json(v))


def response_field(doc: Column, name: str, type_name: str) -> Column:
    """A top-level response field by exact name, NULL if absent or mistyped."""
    return F.try_variant_get(doc, f"$.{name}", type_name)


def is_response(doc: Column) -> Column:
    """True when the document is an object holding an ``hourly`` object."""
    return doc.isNotNull() & object_field(doc, "hourly").isNotNull()


def rejection_reason(value: Column, doc: Column, registered: Column) -> Column:
    """Why a record cannot become a message; NULL when it is accepted.

    The first reason that applies wins: an unregistered topic, a NULL value,
    bytes that are not UTF-8 JSON, then JSON that is not a response.
    """
    return (
        F.when(~registered, F.lit("unregistered_topic"))
        .when(value.isNull(), F.lit("null_value"))
        .when(doc.isNull(), F.lit("not_json"))
        .when(~is_response(doc), F.lit("not_response"))
    )
