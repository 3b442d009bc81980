"""Give landed messages that lost their location or issue time both back.

The issue time also stands in the message as text. The location follows from
the site: if all other messages from that site name one location, it is that one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions.messages import parse_metadata
from gustline.functions.records import parse_value, response_field

SITE = ("latitude", "longitude", "elevation", "time_zone")
_CLOCK = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d\.\d{3}$"


def clock_ms(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSS`` in UTC as epoch milliseconds; NULL for anything else."""
    part = lambda start, length: F.substring(text, start, length).cast("int")
    seconds = F.substring(text, 18, 6).cast("decimal(16,6)")
    time = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), seconds)
    return F.when(text.rlike(_CLOCK), F.timestamp_diff("MILLISECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), time))


def read_messages(raw: DataFrame) -> DataFrame:
    """Landing rows with what identifies them; ``damaged`` if location or issue time are missing from a JSON object."""
    docs = raw.select("*", F.inline(F.array(F.struct(parse_value("record_content").alias("doc"), parse_metadata()["CreateTime"].alias("created")))))
    doc = F.col("doc")
    is_object = F.try_variant_get(doc, "$", "map<string,variant>").isNotNull()
    place = response_field(doc, "idloc", "string")
    return docs.select(
        "record_metadata",
        "record_content",
        "created",
        place.alias("place"),
        response_field(doc, "api_time_formatted", "string").alias("api_time_formatted"),
        *[response_field(doc, c, "double").alias(c) for c in SITE[:3]],
        response_field(doc, "timezone_abbreviation", "string").alias("time_zone"),
        (is_object & (place.isNull() | F.col("created").isNull())).alias("damaged"),
    )


def repaired_messages(raw: DataFrame) -> DataFrame:
    """Every damaged landing row with the ``location_id`` and ``issued_ms`` it should have, NULL where unknown.

    Only the distinct sites and the damaged rows are shuffled.
    """
    messages = read_messages(raw)
    sites = (
        messages.where(F.col("place").isNotNull())
        .groupBy(*SITE)
        .agg(F.min("place").alias("only"), F.max("place").alias("other"))
        .where("only = other")
        .drop("other")
    )
    return messages.where("damaged").join(sites, list(SITE), "left").select(
        "record_metadata",
        "record_content",
        F.coalesce("place", "only").alias("location_id"),
        F.coalesce("created", clock_ms(F.col("api_time_formatted"))).alias("issued_ms"),
        "api_time_formatted",
        *SITE,
        "place",
        "created",
    )


def _with_member(text: Column, name: str, value: Column) -> Column:
    """A JSON object's text with one member set; text that is no object becomes one."""
    members = F.coalesce(F.try_variant_get(parse_value(text), "$", "map<string,variant>"), F.expr("CAST(map() AS MAP<STRING, VARIANT>)"))
    others = F.map_filter(members, lambda k, _: k != name)
    return F.to_json(F.map_concat(others, F.create_map(F.lit(name), value.cast("variant"))))


def repaired_history(raw: DataFrame) -> DataFrame:
    """The landing table with every damaged row filled in as far as possible; other rows keep their exact text."""
    intact = read_messages(raw).where(~F.coalesce("damaged", F.lit(False))).select("record_metadata", "record_content")
    fill = lambda missing, found: F.col(missing).isNull() & F.col(found).isNotNull()
    filled = repaired_messages(raw).select(
        F.when(fill("created", "issued_ms"), _with_member(F.col("record_metadata"), "CreateTime", F.col("issued_ms")))
        .otherwise(F.col("record_metadata"))
        .alias("record_metadata"),
        F.when(fill("place", "location_id"), _with_member(F.col("record_content"), "idloc", F.col("location_id")))
        .otherwise(F.col("record_content"))
        .alias("record_content"),
    )
    return intact.unionByName(filled)
