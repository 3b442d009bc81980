"""Column expressions that read landed messages.

A landed message is two JSON documents: the merged-topic envelope
(``record_metadata``) and the merged message itself (``record_content``).
Each series inside ``hourly`` is a *string* holding the text of an array,
so a message is parsed twice: once for the document, once per series.

All parsing is lenient: malformed text becomes NULL instead of failing the
job, because one broken message must not stop a rebuild of the history.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gustline.columns import MEASURES, TIME_AXIS

_SERIES = (TIME_AXIS, *MEASURES)

# What follows a JSON value to show where it ends, and the length of the array that this makes.
AFTER = ",null,null,null]"
ELEMENTS = 4

METADATA_SCHEMA = T.StructType(
    [
        T.StructField("CreateTime", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
    ]
)


def content_schema(hourly_as_map: bool = False) -> T.StructType:
    """Schema of a merged message.

    ``hourly`` is read as a struct of the nine known series by default, which
    is the cheapest form for unnesting; ``hourly_as_map`` keeps every key,
    which audits need to tell an absent series from a JSON ``null``.
    """
    hourly: T.DataType
    if hourly_as_map:
        hourly = T.MapType(T.StringType(), T.StringType())
    else:
        hourly = T.StructType([T.StructField(s, T.StringType()) for s in _SERIES])
    return T.StructType(
        [
            T.StructField("idloc", T.StringType()),
            T.StructField("api_time_formatted", T.StringType()),
            T.StructField("latitude", T.DoubleType()),
            T.StructField("longitude", T.DoubleType()),
            T.StructField("elevation", T.DoubleType()),
            T.StructField("timezone_abbreviation", T.StringType()),
            T.StructField("hourly_units", T.MapType(T.StringType(), T.StringType())),
            T.StructField("hourly", hourly),
        ]
    )


def only_value(text: Column | str, kind: T.DataType) -> Column:
    """Parse text that holds one JSON value and nothing after it; NULL otherwise.

    The parser stops after a complete value, so the text is read as the first
    element of an array with ``AFTER`` behind it. Anything else that follows
    the value ends the array early, adds to it or breaks it.
    """
    col = F.col(text) if isinstance(text, str) else text
    values = F.from_json(F.concat(F.lit("["), col, F.lit(AFTER)), T.ArrayType(kind))
    return F.get(F.filter(F.array(values), lambda v: F.size(v) == ELEMENTS), 0)[0]


def parse_metadata(col: Column | str = "record_metadata") -> Column:
    """Envelope fields; a NULL or malformed envelope gives NULL fields."""
    return only_value(col, METADATA_SCHEMA)


def parse_content(col: Column | str = "record_content", hourly_as_map: bool = False) -> Column:
    """Message fields by exact (case-sensitive) name; absent fields are NULL.

    Content that is not a JSON object yields a struct of NULLs.
    """
    return only_value(col, content_schema(hourly_as_map))


def number_array(text: Column) -> Column:
    """Parse the text of a JSON array of numbers into ``array<double>``.

    Missing or malformed text gives NULL. Elements written as quoted numbers
    are converted; any other non-number element becomes NULL on its own.
    The direct numeric parse covers almost every series, so the slower
    string-then-cast route only runs when it fails.
    """
    direct = only_value(text, T.ArrayType(T.DoubleType()))
    via_text = only_value(text, T.ArrayType(T.StringType())).try_cast("array<double>")
    return F.coalesce(direct, via_text)


def time_tokens(text: Column) -> Column:
    """Split a time axis into tokens.

    Spaces, double quotes and square brackets are deleted before splitting on
    commas, so the quoted JSON form and the bare ``[a, b]`` form give the same
    tokens. ``'[]'`` gives one empty token.
    """
    return F.split(F.translate(text, ' "[]', ""), ",")


_HOUR_TOKEN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}$"


def parse_hour(token: Column) -> Column:
    """Read ``yyyy-MM-ddTHH:mm`` as a zoneless timestamp.

    Returns NULL when the token has another shape or names an impossible
    date or time. The session time zone plays no part.
    """

    def part(start: int, length: int) -> Column:
        return F.substring(token, start, length).cast("int")

    return F.when(
        token.rlike(_HOUR_TOKEN),
        F.try_make_timestamp_ntz(
            part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), F.lit(0)
        ),
    )
