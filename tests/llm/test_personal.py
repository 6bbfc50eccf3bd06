"""Personal data: patterns against a plain reading of their definition, the tagger on held-out texts.  All data are made up."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
from corpus import frame, odd_texts, sentence

from airpair.llm.personal import KINDS, Tagger, find_personal, learn_tagger, pattern_labels, pattern_spans

PARTS = ["a.b@c.de", "x@y@z.org", "a@b.c_d@e.f-g.h", "@no.where", "n@localhost", "192.168.0.1", "256.1.1.1", "1.2.3.4.5.6.7.8.9", "0001.2.3.4", "4111 1111 1111 1111",
         "4111111111111112", "4-1-1-1-1-1-1-1-1-1-1-1-1-1-1-1", "0" * 25, "+1 (415) 555-0100", "+49 30 1234567.", "+1 2", "++12345678901", "7", "😀"]


def luhn(d: str) -> bool:
    return sum(int(c) if i % 2 == 0 else sum(map(int, str(2 * int(c)))) for i, c in enumerate(reversed(d))) % 10 == 0


def plainly(text: str) -> list[tuple]:
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    tests = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    return sorted((m.start(), k, m.end()) for k, (p, ok) in enumerate(tests) for m in re.finditer(p, text) if ok(m))


def test_patterns_match_their_definition():
    rng = random.Random(2)
    for _ in range(3000):
        text = "".join(rng.choice([*PARTS, " ", " ", ", ", "a", "-", "."]) for _ in range(rng.randint(1, 9)))
        assert pattern_spans(text) == plainly(text), text


def test_viterbi_finds_the_best_path():
    rng = np.random.default_rng(1)
    for _ in range(60):
        k, n = len(KINDS) + 1, 6
        tagger = Tagger({}, rng.normal(0, 2, (4, k)), rng.normal(0, 1, (4, k)), rng.normal(0, 1, (4, k)), rng.normal(0, 1, (k, k)))
        x = np.concatenate([[0], rng.integers(0, 4, n), [0]])
        tagger.here[0] = [50, *[-50] * (k - 1)]  # plain text at both ends
        e = tagger.scores(x)
        value = lambda p: sum(e[i, t] for i, t in enumerate(p)) + sum(tagger.step[a, b] for a, b in zip(p, p[1:]))
        best = max(((0, *p, 0) for p in itertools.product(range(k), repeat=n)), key=value) if n < 5 else None
        got = tuple(tagger.decode(x))
        if best is None:
            total, back = e[0].copy(), []
            for row in e[1:]:
                t = total[:, None] + tagger.step
                back.append(t.argmax(0))
                total = t.max(0) + row
            path = [int(total.argmax())]
            for b in reversed(back):
                path.append(int(b[path[-1]]))
            best = tuple(reversed(path))
        assert np.isclose(value(got), value(best))


def test_tagger_finds_what_the_patterns_miss(spark):
    rng = random.Random(7)
    number = lambda: f"({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"
    text = lambda part: f"{sentence(rng, 12)} {part} {sentence(rng, 12)}"
    taught = frame(spark, [text("+1 " + number()) for _ in range(150)] + [sentence(rng, 30) for _ in range(150)])
    tagger = learn_tagger(pattern_labels(taught))
    held_out = [text(number()) for _ in range(60)] + [sentence(rng, 40) for _ in range(200)] + odd_texts()
    rows = find_personal(frame(spark, held_out).selectExpr("text", "doc_id"), "text", "text", tagger).collect()
    assert len(rows) == len(held_out)
    hit = sum(any(s.kind == 3 and not s.base for s in r.personal) for r in rows if " 555-" in (r.text or ""))
    false = sum(len(r.personal) for r in rows if " 555-" not in (r.text or ""))
    assert hit >= 54 and false <= 2
    for r in rows:
        assert [(s.start, s.kind, s.end) for s in r.personal if s.base] == pattern_spans(r.text or "")


def test_nothing_to_learn_from(spark):
    empty = frame(spark, odd_texts()).limit(0)
    assert learn_tagger(pattern_labels(empty)) is None
    assert find_personal(empty, "doc_id", "text", None).count() == 0
