"""Secret spans against a plain scan of every text.  All credentials here are made up for the test."""

from __future__ import annotations

import random
import re

from corpus import frame, odd_texts, sentence

from airpair.llm.secrets import BASE_RULES, MORE_RULES, find_secrets, trigram_query

PARTS = [
    "password=hunter22", "passwd : 'abc'", 'API_KEY="Zx9/+=.-_q"', "apikey = 12345", "secret: token = abcdef", "Token:\nabcdef", "token=token=abcdefg",
    "AKIA" + "Q7" * 8, "AKIA" + "Q" * 15, "xAKIAKIA" + "B" * 16, "0123456789abcdef" * 2, "f" * 23, "F" * 30, "ghp_" + "a1B2" * 9,
    "-----BEGIN RSA PRIVATE KEY-----", "eyJhbGci.eyJzdWI.c2ln", "xoxb-1234567890-abc", "sk_live_" + "4e" * 12, "pass word", "😀 secret=😀", "é漢",
]


def scanned(text: str | None) -> list[tuple]:
    found = []
    for i, r in enumerate(BASE_RULES + MORE_RULES):
        found += [(m.start(), i, m.end(), r.kind) for m in re.finditer(r.pattern, text or "") if len(m[r.group]) >= r.least]
    return sorted(found)


def test_spans_match_a_plain_scan(spark):
    rng = random.Random(4)
    texts = odd_texts() + [" ".join(rng.choice([sentence(rng, 4), rng.choice(PARTS)]) for _ in range(12)) for _ in range(80)] + PARTS + ["".join(PARTS) * 30]
    rows = find_secrets(frame(spark, texts)).collect()
    assert len(rows) == len(texts)
    assert sum(len(r.secrets) for r in rows) > 200
    for r in rows:
        assert [tuple(s) for s in r.secrets] == scanned(r.text)
    assert find_secrets(frame(spark, texts).limit(0)).count() == 0


def test_text_with_many_matches(spark):
    # Made-up values that look like hashes.
    text = "\n".join(f"{i:032x}" for i in range(100_000))
    found = find_secrets(spark.createDataFrame([(text,)], "text string")).first().secrets
    assert [(s.start, s.end) for s in found] == [(33 * i, 33 * i + 32) for i in range(100_000)]


def test_queries_follow_from_the_patterns():
    query = {r.kind: trigram_query(r.pattern) for r in BASE_RULES + MORE_RULES}
    assert query["hex"] == []
    assert query["access"] == [frozenset({frozenset({"aki", "kia"})})]
    assert frozenset({"tok", "oke", "ken"}) in query["assign"][0]
    assert trigram_query(r"abc|x") == [] and trigram_query(r"(?:abc)?d") == []
