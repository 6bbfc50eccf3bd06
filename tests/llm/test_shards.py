"""Rendezvous shards: one law, gapless slots, few moves, weights."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pytest
from corpus import frame, odd_texts
from pyspark.sql import functions as F

from airpair.llm.shards import assign_shards, rendezvous_shard


def test_every_row_has_a_slot(spark):
    texts = odd_texts()
    rows = assign_shards(frame(spark, texts), "doc_id", "text", [1.0] * 5).collect()
    assert len(rows) == len(texts)
    slots, shard_of = defaultdict(list), {}
    for r in rows:
        slots[r.shard].append(r.slot)
        assert shard_of.setdefault(r.doc_id, r.shard) == r.shard
        assert r.grown_shard in (r.shard, 5)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    expected = Counter((len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for t in texts)
    assert Counter((r["size"], r.text_crc32) for r in rows) == expected


def test_growth_moves_keys_only_to_the_new_shard_and_weights_count(spark):
    keys = spark.range(20_000)
    got = keys.select(rendezvous_shard(F.col("id"), [1, 1, 2]).alias("a"), rendezvous_shard(F.col("id"), [1, 1, 2, 1]).alias("b")).collect()
    assert all(r.b in (r.a, 3) for r in got)
    assert sum(r.a == 2 for r in got) == pytest.approx(10_000, rel=0.05)
    assert sum(r.b == 3 for r in got) == pytest.approx(4_000, rel=0.08)


def test_empty_table_and_bad_weights(spark):
    assert assign_shards(frame(spark, odd_texts()).limit(0), "doc_id", "text", [1.0, 1.0]).count() == 0
    with pytest.raises(ValueError):
        rendezvous_shard(F.lit(1), [1, 0])
