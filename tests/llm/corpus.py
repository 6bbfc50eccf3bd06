"""Small made-up corpora for the tests, with odd rows: nulls, blanks, repeats, long and broken texts."""

from __future__ import annotations

import random

SYLLABLES = ["ta", "ri", "mo", "ken", "lu", "sha", "vi", "por", "ne", "du", "ß", "é", "漢"]


def sentence(rng: random.Random, n: int) -> str:
    words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]
    return " ".join(words).capitalize() + "."


def odd_texts(seed: int = 3) -> list[str | None]:
    rng = random.Random(seed)
    plain = ["\n".join(sentence(rng, rng.randint(3, 30)) for _ in range(rng.randint(1, 9))) for _ in range(30)]
    return [
        None, "", " ", "\n\n", "a", "  two  blanks ", "tab\t\tand \n line \n end ", "don't we'll they've",
        "x" * 3000, "same words here " * 400, "<|endoftext|>", "left  <|endoftext|> right<|endoftext|>", "　wide blank   em",
        "numbers 12 345,678.90 ###*** $$$ | <b>", "line one two\nline one two\nline one two\r\n", "ends in a blank \n ", "😀 emoji 👩‍👩‍👧 \x1c\x1f \x85 end",
        *plain, *plain[:4],
    ]


def frame(spark, texts, **extra):
    """A documents table over three partitions; one id is null and one is repeated."""
    ids = [None if i == 5 else 7 if i == 8 else i for i in range(len(texts))]
    rows = [(i, t, "en", f"src{(i or 0) % 3}", None if t is None else len(t)) for i, t in zip(ids, texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3)
