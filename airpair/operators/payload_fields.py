"""Which fields and value types payloads carry, found from the payloads themselves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airpair.operators.ingest import JSON_OPTIONS, once_per_position, parse_envelopes

#: Reasons for rejection that leave a payload one JSON object.
OBJECTS = ("missing_key", "bad_timestamp", "bad_measure")


def typed_fields(text: Column) -> Column:
    """The own fields of a JSON object as (field, json_type) structs, in order; a repeated key comes repeatedly.

    Every quoted text in the object gets a leading letter before it is parsed
    as a map of text, so that a text and a number of the same digits stay apart.
    For that, escaped backslashes and quotes are first written as codes; every
    quotation mark left then opens or closes a text.
    """
    coded = F.replace(F.replace(text, F.lit("\\\\"), F.lit("\\u005c")), F.lit('\\"'), F.lit("\\u0022"))
    marked = F.regexp_replace(coded, '"([^"]*+)"', '"s$1"')
    entries = F.map_entries(F.from_json(marked, "map<string,string>", JSON_OPTIONS))
    start = lambda v: F.substring(v, 1, 1)
    kind = lambda v: (F.when(v.isNull() | (v == "null"), "null").when(start(v) == "s", "string").when(start(v) == "{", "object")
                      .when(start(v) == "[", "array").when(v.isin("true", "false"), "boolean").otherwise("number"))
    return F.transform(entries, lambda e: F.struct(F.substr(e["key"], F.lit(2)).alias("field"), kind(e["value"]).alias("json_type")))


def last_of_each(fields: str) -> Column:
    """The fields without those whose key comes again later."""
    names = F.col(f"{fields}.field")
    again = lambda e, i: F.array_contains(F.slice(names, i + 2, F.size(names)), e["field"])
    return F.when(F.size(names) == F.size(F.array_distinct(names)), F.col(fields)).otherwise(F.filter(fields, lambda e, i: ~again(e, i)))


def payload_field_profile(messages: DataFrame, tasks: int | None = None) -> DataFrame:
    """Per topic, field and value type: messages that carry it, and when the first and last of them arrived.

    Every envelope position counts once.  Payloads need to be JSON objects and
    nothing more; keys and values that make a reading invalid are listed too.
    ``tasks`` is that of ``once_per_position``.
    """
    parsed = parse_envelopes(messages).where(F.col("reason").isNull() | F.col("reason").isin(*OBJECTS))
    fields = parsed.select("topic", "partition", "offset", "arrival_time", typed_fields(F.col("value_text")).alias("fields"))
    once = once_per_position(fields, tasks)
    return once.select("topic", "arrival_time", F.inline(last_of_each("fields"))).groupBy("topic", "field", "json_type").agg(
        F.count(F.lit(1)).alias("messages"), F.min("arrival_time").alias("first_seen"), F.max("arrival_time").alias("last_seen"))
