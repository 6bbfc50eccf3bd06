"""Ranked search against scores computed document by document."""

from __future__ import annotations

import math
import random
import re

from airpair.llm import lexical

WORDS = [f"w{i}" for i in range(60)] + ["É", "é", "ÀB", "Àb", "x1", "中文"]


def by_hand(docs, items, k):
    terms = lambda t: ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w) for w in re.findall(r"(?:[0-9A-Za-z]|[^\x00-\x7f])+", t or "")]
    counted = [(i, terms(t)) for i, t in docs]
    texts, length = sum(bool(t) for _, t in counted), sum(len(t) for _, t in counted)
    out = []
    for item in sorted({i for i, _ in items}):
        wanted, scores = {w for i, t in items if i == item for w in terms(t)}, []
        for doc, own in counted:
            score, m = 0, 50 + 50 * len(own) * texts // length
            for w in wanted & set(own):
                df, tf = sum(w in t for _, t in counted), own.count(w)
                score += math.floor(1000 * math.log((2 * texts + 2) / (2 * df + 1))) * (1_000_000_000 * tf // (1000 * tf + 20 * m))
            if score and doc is not None:
                scores.append((-score, doc))
        out += [(item, r + 1, d, -s) for r, (s, d) in enumerate(sorted(scores)[:k])]
    return out


def test_ranks_match_plain_scores(spark):
    pick = random.Random(1)
    text = lambda n: " ".join(pick.choice(WORDS).upper() if pick.random() < 0.2 else WORDS[int(pick.random() ** 2 * len(WORDS))] for _ in range(n))
    docs = [(i, text(pick.choice((0, 1, 5, 5, 5, 30, 300)))) for i in range(900)]
    docs += [(1000 + i, "w1, w2; w1\x00w2") for i in range(70)] + [(2000, None), (2001, " .\n"), (None, "w1 w2"), (2002, "w3 " * 50_000)]
    items = [(i, text(n)) for i, n in enumerate((1, 4, 9, 30))] + [(7, None), (8, "absent"), (9, "w1"), (9, "w2 w1"), (9, "w2 w1")]
    frames = spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, m int, n int"), spark.createDataFrame(items, "item_id long, text string")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        for k in (1, 50):
            got = lexical.rank_documents(frames[0].repartition(6), frames[1], k=k).collect()
            assert sorted(map(tuple, got)) == by_hand(docs, items, k)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_empty_tables(spark):
    none, some = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical.rank_documents(none, items).count() == 0
    assert lexical.rank_documents(some, items.where("item_id = 2")).count() == 0
