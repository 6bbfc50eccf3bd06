"""Text measures against plain Python; learned rules on held-out rows."""

from __future__ import annotations

import random
import re
from collections import Counter

from corpus import frame, odd_texts, sentence

from airpair.llm.quality import score_documents, text_measures


def measured(text: str | None) -> tuple:
    text = text or ""
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_measures_match_plain_python(spark):
    texts = [*odd_texts(), "a b c a b c d", "a a a a", "a a a", "b a a a c a a a"]
    got = text_measures(frame(spark, texts)).collect()
    assert len(got) == len(texts)
    for r in got:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measured(r.text), r.text


def test_rules_separate_junk_on_unlabelled_documents(spark):
    rng = random.Random(1)
    clean = [" ".join(sentence(rng, 20) for _ in range(6)) for _ in range(300)]
    junk = [" ".join(w + rng.choice(["***", "%%%", "$$$"]) for w in sentence(rng, 100).split()) for _ in range(150)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(clean + junk)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(0, 450, 2)] + [(None, 0), (2, None)], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in score_documents(docs, labels).collect()}
    held_out = [(kept[i], i < 300) for i in range(1, 450, 2)]
    assert sum(a == b for a, b in held_out) >= 0.98 * len(held_out)


def test_without_labels_only_the_base_rules_reject(spark):
    docs = frame(spark, odd_texts())
    labels = spark.createDataFrame([], "doc_id long, quality int")
    rows = score_documents(docs, labels).collect()
    assert len(rows) == docs.count() and all(r.kept != r.base_failed and r.rule == 0 for r in rows)
    assert score_documents(docs.limit(0), labels).count() == 0
