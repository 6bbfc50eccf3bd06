"""Assign records to weighted shards by rendezvous hashing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from airpair.llm.common import saved
from airpair.sources.tables import table


def _bids(key: Column, weights: Sequence[float]) -> list[Column]:
    """One (score, shard) per shard; the score is a weighted exponential draw from the key's hash."""
    draw = lambda i: (F.shiftrightunsigned(F.xxhash64(key, F.lit(i)), 11) + 0.5) / float(1 << 53)
    return [F.struct((F.log(draw(i)) / w).alias("score"), F.lit(i).alias("shard")) for i, w in enumerate(weights)]


def _winner(bids: list[Column]) -> Column:
    return (F.greatest(*bids) if len(bids) > 1 else bids[0]).getField("shard")


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard with the highest bid for ``key``; shard i receives keys in proportion to ``weights[i]``.

    Only the key and the weights decide.  A further shard takes keys into
    itself and moves none between the others.  All null keys share one shard.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("weights must be positive")
    return _winner(_bids(key, weights))


def assign_shards(docs: DataFrame, key: str, text: str, weights: Sequence[float], next_weight: float = 1.0) -> DataFrame:
    """Each record's shard, its place there, and its shard if one more were added.

    Returns the key, ``size`` (UTF-8 bytes of the text plus 8), ``text_crc32``,
    ``shard``, ``slot`` (0, 1, ... within the shard) and ``grown_shard``.  A
    null text counts as empty.  Repeated rows get a slot each.  An empty table
    gives an empty result.  Other columns are left out.

    Slots are numbered inside (input split, shard) groups and then shifted by
    the rows of the splits before, so no shard passes through one task.
    """
    bids = _bids(F.col(key), [*weights, next_weight])
    body = F.coalesce(F.col(text), F.lit(""))
    placed = saved(docs.select(
        F.col(key),
        (F.octet_length(body) + F.lit(8)).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
        _winner(bids[:-1]).alias("shard"),
        _winner(bids).alias("grown_shard"),
        F.spark_partition_id().alias("split"),
        F.monotonically_increasing_id().alias("place"),
    ))
    counts = placed.groupBy("split", "shard").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("split", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("split", "shard").orderBy("place")
    numbered = placed.withColumn("rank", F.row_number().over(within) - 1)
    return numbered.join(starts, ["split", "shard"]).select(
        key, "size", "text_crc32", "shard", (F.col("start") + F.col("rank")).alias("slot"), "grown_shard")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents over 24 equal shards, keyed by document id."""
    placed = assign_shards(table(spark, base_dir, "documents"), "doc_id", "text", [1.0] * 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
