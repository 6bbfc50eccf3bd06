"""What becomes of every message in the streaming job."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airpair.config import TOPICS, WEATHER_TOPIC
from airpair.functions.expressions import epoch_floor, window_label
from airpair.operators.ingest import parse_envelopes

PLACE = ("topic", "partition", "offset", "batch_id")


def judged_messages(messages: DataFrame, window_seconds: int = 10) -> DataFrame:
    """Messages of both topics with the ``reason`` why one is no valid reading, or else the ``window`` it falls into."""
    return parse_envelopes(messages).select(*PLACE, "reason", epoch_floor(F.col("event_time"), window_seconds).alias("window"))


def message_fates(judged: DataFrame, messages: DataFrame) -> DataFrame:
    """One row per message: whether the job writes it, or at which step it is lost.

    A reading is written if its batch holds the window's other topic too,
    split if only other batches do, and unmatched if none does.  ``judged`` is
    the result of ``judged_messages``; it is read twice, so write it first.
    """
    has = lambda weather: F.max((F.col("topic") == WEATHER_TOPIC) == F.lit(weather))
    batches = judged.where(F.col("window").isNotNull()).groupBy("batch_id", "window").agg(has(True).alias("w"), has(False).alias("p"))
    whole = Window.partitionBy("window")
    both = batches.select("batch_id", "window", (F.col("w") & F.col("p")).alias("here"), (F.max("w").over(whole) & F.max("p").over(whole)).alias("anywhere"))
    fate = (F.when(F.col("reason").isNotNull(), "rejected").when(F.col("here"), "written").when(F.col("anywhere"), "split").otherwise("unmatched"))
    known = judged.join(both, ["batch_id", "window"], "left").select(*PLACE, fate.alias("fate"), "reason", window_label(F.col("window")).alias("window_start"))
    none = F.lit(None).cast("string")
    others = messages.where(F.col("topic").isNull() | ~F.col("topic").isin(list(TOPICS)))
    return known.unionAll(others.select(*PLACE, F.lit("other_topic"), none, none))
