"""Benchmark questions in documents: verbatim, with other numbers and names, and look-alikes that fill slots inconsistently."""

from __future__ import annotations

import random
from collections import Counter

from corpus import frame, odd_texts, sentence

from airpair.llm.common import identified
from airpair.llm.decontaminate import find_leaks, without_leaks

QUESTION = ("the baker {a} sold {n} loaves on monday and then {a} sold {m} more loaves on tuesday so how many loaves "
            "did {a} sell in both days if every loaf weighs {k} grams and {a} keeps none of them")


def test_reworded_slots_are_caught_and_clean_texts_stay(spark):
    rng = random.Random(11)
    items = spark.createDataFrame([(1, QUESTION.format(a="Anna", n=12, m=30, k=500)), (2, sentence(rng, 25)), (3, "too short"), (4, None), (None, "x " * 20), (5, "")],
                                  "item_id long, text string")
    second = items.where("item_id = 2").first().text
    wrap = lambda t: f"{sentence(rng, 40)} {t} {sentence(rng, 30)}"
    leaky = [wrap(QUESTION.format(a="Anna", n=12, m=30, k=500)), wrap(QUESTION.format(a="Robert", n=7, m=1250, k=80)), wrap(second), second]
    mixed = QUESTION.replace("{a}", "{}").format("Tom", "Eve", "Max", "Joe", n=1, m=2, k=3)
    clean = [*odd_texts(), wrap("too short"), wrap(" ".join(second.split()[:9])), wrap(mixed)]
    docs = frame(spark, leaky + clean)
    kept = Counter(r.text for r in without_leaks(docs, items).collect())
    assert (Counter(clean) - kept, kept - Counter(clean)) == (Counter(), Counter())
    assert without_leaks(docs, items).count() == len(clean)
    assert without_leaks(docs, items.limit(0)).count() == docs.count()
    assert without_leaks(docs.limit(0), items).count() == 0


def test_each_occurrence_is_judged_by_itself(spark):
    rng = random.Random(4)
    repeats = "Hand over 3 red pens to the man in the hat and 5 red pens to the man in the hat"
    fill = lambda a, n, m, k: QUESTION.format(a=a, n=n, m=m, k=k)
    items = spark.createDataFrame([(1, fill("Anna", 12, 30, 500)), (2, repeats)], "item_id long, text string")
    longer = fill("Robert", 7, 1250, 80).replace("on tuesday", "on the next tuesday")
    mixed = QUESTION.replace("{a}", "{}").format("Tom", "Eve", "Max", "Joe", n=1, m=2, k=3)
    other = sentence(rng, 40)
    texts = [f"{other} {fill('Anna', 12, 30, 500)} {other} {fill('Robert', 7, 1250, 80)}", f"{other} {repeats} {other}",
             f"{longer} {other} {longer.replace('Robert', 'Maria').replace('7', '9')}", f"{mixed} {other} {mixed}"]
    docs = identified(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "text")
    leaks = find_leaks(docs, items).join(docs, ["_id_a", "_id_b"]).select("doc_id", "item_id").collect()
    assert sorted(map(tuple, leaks)) == [(0, 1), (1, 2), (2, 1)]


def test_short_and_number_heavy_items_are_found(spark):
    rng = random.Random(8)
    texts = ["What is the capital of France?", "What is 12 + 30 - 7 * 4 + 18 / 3 - 5 ?", "Who wrote Hamlet?"]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    found = [f"{sentence(rng, 20)[:-1]} {t} {sentence(rng, 20)}" for t in texts]
    clean = ["What is 12 + 30 - 7 * 4 + 18 / 3 - 6 ?", "Who wrote Faust?", "the capital of France", "What is", ""]
    docs = identified(spark.createDataFrame(list(enumerate(found + texts + clean)), "doc_id long, text string"), "text")
    leaks = find_leaks(docs, items).join(docs, ["_id_a", "_id_b"]).select("doc_id", "item_id", "share").collect()
    assert sorted(map(tuple, leaks)) == [(i, i % 3, 1.0) for i in range(6)]


def test_large_benchmarks_join_by_shuffle(spark, monkeypatch):
    from airpair.llm import decontaminate

    rng = random.Random(5)
    items = spark.createDataFrame([(i, sentence(rng, 20)) for i in range(30)], "item_id long, text string")
    docs = identified(items.selectExpr("item_id as doc_id", "concat('before it ', text) as text"), "text")
    sent = {(r._id_a, r.item_id) for r in find_leaks(docs, items).collect()}
    monkeypatch.setattr(decontaminate, "MAX_SENT", 0)
    assert {(r._id_a, r.item_id) for r in find_leaks(docs, items).collect()} == sent and len(sent) == 30
