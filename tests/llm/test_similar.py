"""Components of similar documents against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
from corpus import odd_texts, sentence

from airpair.llm import similar
from airpair.llm.similar import one_of_each, similar_documents


def shingles(text: str | None, size: int) -> frozenset:
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
    return frozenset(tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


def plainly(texts: list, size: int, percent: int) -> list[int]:
    sets, group = [shingles(t, size) for t in texts], list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) and group[i] != group[j]:
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]
    return group


def corpus() -> list:
    rng = random.Random(8)
    shared = sentence(rng, 30)
    texts = odd_texts()
    for _ in range(12):
        words = (sentence(rng, rng.choice([6, 25, 80, 300])) + " " + rng.choice(["", shared])).split()
        for _ in range(rng.choice([1, 2, 5, 40])):
            copy = list(words)
            for _ in range(rng.randint(0, max(1, len(words) // 50))):
                copy[rng.randrange(len(copy))] = sentence(rng, 1)
            texts.append(" ".join(copy))
            words = copy if rng.random() < 0.5 else words
    return texts + [shared + " " + sentence(rng, 10) for _ in range(40)]


@pytest.mark.parametrize("rows", [4096, 7])
def test_components_match_all_pairs(spark, monkeypatch, rows):
    monkeypatch.setattr(similar, "BLOCK_ROWS", rows)
    texts = corpus()
    docs = spark.createDataFrame(list(enumerate(texts)), "row long, text string").repartition(5)
    got = {r.row: r for r in similar_documents(docs).collect()}
    expected = plainly(texts, 4, 85)
    assert len(set(expected)) < len(texts) - 60
    assert [got[i].component for i in range(len(texts))] == expected
    assert [got[i].n_shingles for i in range(len(texts))] == [len(shingles(t, 4)) for t in texts]


def test_one_of_each_group_stays(spark):
    texts = corpus()
    rows = [(None if i == 70 else i, t, "x") for i, t in enumerate(texts)] + [(3, texts[3], "x"), (60, texts[60], "x")]
    kept = one_of_each(spark.createDataFrame(rows, "doc_id long, text string, row string")).collect()
    assert len(kept) == len(set(plainly(texts + [texts[3], texts[60]], 5, 80)))
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert one_of_each(empty).count() == 0


def test_parts_of_large_blocks_are_bounded(spark, monkeypatch):
    from airpair.llm import similar

    monkeypatch.setattr(similar, "BLOCK_ROWS", 20)
    rows = [(i, 1, 200, 0 if i < 80 else i) for i in range(200)] + [(i, 2, 3, i) for i in range(3)]
    dealt = similar.deal_groups(spark.createDataFrame(rows, "id long, block long, size long, group long")).collect()
    parts = {}
    for r in dealt:
        parts.setdefault((r.block, r.part), []).append((r.id, r.group))
    met = {(b, x, y) for (b, _), members in parts.items() for x, g in members for y, h in members if x < y and g != h}
    assert met == {(b, x, y) for x, b, _, g in rows for y, c, _, h in rows if b == c and x < y and g != h}
    assert max(map(len, parts.values())) <= 80
