"""Token counts and packing against the tokenizer library, and the window cuts against all splits."""

from __future__ import annotations

import os
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from corpus import frame, odd_texts
from tokenizers import Tokenizer

from airpair.llm.packing import best_cuts, pack_documents, text_ids
from airpair.llm.token_counts import count_tokens, vocabulary_path


@pytest.fixture(scope="module")
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_counts_match_the_library(spark, tokenizer):
    texts = odd_texts()
    docs = frame(spark, texts).withColumnRenamed("doc_id", "n").selectExpr("text as doc_id", "text", "n as n_bytes")
    for r in count_tokens(docs, "doc_id", "text").collect():
        text = r.doc_id or ""
        assert r.n_tokens == len(tokenizer.encode(text, add_special_tokens=False).ids), repr(text)
        assert r.n_bytes == len(text.encode())


def test_pieces_rebuild_every_document(spark, tokenizer):
    texts = odd_texts()
    docs = frame(spark, texts)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for p in pack_documents(docs, "doc_id", "text", size=256).collect():
        pieces[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
        assert p.length * 4 == len(p.token_ids) and p.length > 0
    expected = defaultdict(list)
    for r in docs.collect():
        expected[r.doc_id].append([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1])
    for doc, whole in expected.items():
        if len(whole) == 1:
            found = sorted(pieces[doc], key=lambda p: p.start)
            assert [p.start for p in found] == list(np.cumsum([0, *(p.length for p in found)])[:-1])
            assert np.frombuffer(b"".join(bytes(p.token_ids) for p in found), "<u4").tolist() == whole[0]
        assert sum(p.length for p in pieces[doc]) == sum(map(len, whole))
    for s in sequences.values():
        s.sort(key=lambda p: p.offset)
        assert [p.offset for p in s] == list(np.cumsum([0, *(p.length for p in s)])[:-1])
        assert sum(p.length for p in s) <= 256
    total = sum(len(w) for x in expected.values() for w in x)
    assert 256 * (len(sequences) - 3) <= total * 1.06
    assert pack_documents(docs.limit(0), "doc_id", "text").count() == 0


def test_long_runs_of_blanks(tokenizer):
    ids = text_ids(vocabulary_path(None))
    for run in (" " * 20_000, "\n \u2003" * 9_000):
        for text in (run, f"a{run}b", f"{run}.", f"a {run}<|endoftext|>{run}b"):
            assert ids.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert len(ids.encode("a" + " " * 2_000_000 + "b")) > 2


def test_cuts_cost_least(spark):
    rng = np.random.default_rng(5)
    for _ in range(40):
        places = np.cumsum([0, *rng.integers(1, 6, 9)]).tolist()
        costs = rng.integers(0, 7, 10).astype(float).tolist()
        cost = lambda cuts: sum(8 + costs[places.index(c)] for c in cuts)
        fits = lambda cuts: all(b - a <= 8 for a, b in zip([0, *cuts], cuts))
        options = [(*c, places[-1]) for n in range(9) for c in combinations(places[1:-1], n) if fits((*c, places[-1]))]
        found = best_cuts(places, costs, 8)
        assert fits(found) and cost(found) == min(map(cost, options))
