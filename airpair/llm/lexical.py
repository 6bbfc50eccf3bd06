"""Rank documents for short queries by the terms that they share.

The index is stratified by length: documents whose normaliser is equal form a
stratum, where a term's impact depends on nothing but how often it occurs.
Impacts are therefore computed once per stratum and frequency, and the highest
one of each term bounds what any document of the stratum can score.  Strata are
visited from the highest bound down, until no other can reach the results.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airpair.llm.common import saved
from airpair.sources.tables import table

#: Letters, digits and everything beyond ASCII.
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_LOWER = {u: u + 32 for u in range(65, 91)}
#: Queries that one pass over the index answers.
QUERIES_TOGETHER = 500
#: Spellings whose term a worker remembers, at most.
MAX_REMEMBERED = 500_000


def lowered(term: str) -> str:
    """The term with A-Z, and nothing else, in lower case."""
    return term.lower() if term.isascii() else term.translate(_LOWER)


def count_terms(docs: DataFrame, doc_id: str, text: str, vocabulary: dict[str, int]) -> DataFrame:
    """Per row: ``doc_id``, the number ``n`` of its terms, and which terms of ``vocabulary`` occur how often.

    A null text has no terms.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}
        for b in batches:
            ids, sizes, terms, tfs = b.column(0), [], [], []
            ends = [0]
            for value in b.column(1):
                found = TERM.findall(value.as_py() or "")
                sizes.append(len(found))
                own: dict[int, int] = {}
                for term, tf in Counter(found).items():
                    at = known.get(term)
                    if at is None:
                        at = known[term] = vocabulary.get(lowered(term), -1)
                    if at >= 0:
                        own[at] = own.get(at, 0) + tf
                terms.extend(own)
                tfs.extend(own.values())
                ends.append(len(terms))
            if len(known) > MAX_REMEMBERED:
                known.clear()
            ends = pa.array(ends, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(ends, pa.array(terms, pa.int32())),
                 pa.ListArray.from_arrays(ends, pa.array(tfs, pa.int32()))], ["doc_id", "n", "terms", "tfs"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(counted, "doc_id long, n long, terms array<int>, tfs array<int>")


def spans(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """All positions from each start up to its stop, one range after the other."""
    lengths = stops - starts
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


class Segment:
    """A part of the index: postings by term, stratum and frequency."""

    def __init__(self, m: np.ndarray, sizes: np.ndarray, terms: np.ndarray, tfs: np.ndarray, n_terms: int):
        strata, of_doc = np.unique(m, return_inverse=True)
        docs = np.repeat(np.arange(len(m)), sizes)
        order = np.lexsort((tfs, of_doc[docs], terms))
        self.docs, stratum, terms, tfs = docs[order], of_doc[docs][order], terms[order], tfs[order].astype(np.int64)
        new = np.ones(len(order), bool)  # a posting that differs from the one before in term, stratum or frequency
        new[1:] = (terms[1:] != terms[:-1]) | (stratum[1:] != stratum[:-1]) | (tfs[1:] != tfs[:-1])
        tf = tfs[new]
        self.impact = ((1_000_000_000 * tf) // (1000 * tf + 20 * strata[stratum[new]]))[np.cumsum(new) - 1]
        new[1:] = (terms[1:] != terms[:-1]) | (stratum[1:] != stratum[:-1])
        self.start = np.flatnonzero(new)
        self.stop = np.append(self.start[1:], len(order))[:len(self.start)]
        self.stratum, self.peak = stratum[self.start], self.impact[self.stop - 1] if len(order) else self.impact
        self.term_at = np.searchsorted(terms[self.start], np.arange(n_terms + 1))
        self.held = np.bincount(of_doc, minlength=len(strata))

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of at least ``least``, with the ``k`` best of the segment among them."""
        lists = spans(self.term_at[terms], self.term_at[terms + 1])
        weight = np.repeat(weights, self.term_at[terms + 1] - self.term_at[terms])
        stratum = self.stratum[lists]
        # Sums stay far below 2 ** 53, so doubles hold them exactly.
        bound = np.bincount(stratum, weight * self.peak[lists], len(self.held))
        order = np.argsort(-bound, kind="stable")
        first = np.searchsorted(np.cumsum(self.held[order]), k) + 1
        found, scores = [], []
        for part in (order[:first], order[first:]):
            visit = np.zeros(len(bound), bool)
            visit[part] = bound[part] >= least
            at = visit[stratum]
            starts, stops = self.start[lists[at]], self.stop[lists[at]]
            postings = spans(starts, stops)
            score = np.bincount(self.docs[postings], np.repeat(weight[at], stops - starts) * self.impact[postings])
            good = np.flatnonzero(score >= least)
            found.append(good)
            scores.append(score[good].astype(np.int64))
            together = np.concatenate(scores)
            if len(together) >= k:
                least = max(least, int(np.partition(together, -k)[-k]))
        return np.concatenate(found), np.concatenate(scores)


def search_index(index: DataFrame, queries: list[tuple[np.ndarray, np.ndarray]], n_terms: int, k: int) -> DataFrame:
    """The best ``k`` documents of every task for each query (its terms and their weights): ``query``, ``doc_id``, ``score``.

    ``index`` has the columns of ``count_terms`` and ``m``, ordered by ``m``.
    Each batch becomes a segment, and what earlier ones found raises the bar.
    """

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(queries)
        for b in batches:
            if not b.num_rows:
                continue
            ids, m, terms, tfs = (b.column(c) for c in ("doc_id", "m", "terms", "tfs"))
            ids = ids.to_numpy(zero_copy_only=False)
            part = Segment(m.to_numpy(), terms.value_lengths().to_numpy(), terms.flatten().to_numpy(), tfs.flatten().to_numpy(), n_terms)
            for q, (own, weights) in enumerate(queries):
                old_ids, old = best[q]
                docs, scores = part.search(own, weights, k, int(old[-1]) if len(old) == k else 1)
                if len(docs):
                    all_ids, all_scores = np.append(old_ids, ids[docs]), np.append(old, scores)
                    order = np.lexsort((all_ids, -all_scores))[:k]
                    best[q] = all_ids[order], all_scores[order]
        sizes = [len(s) for _, s in best]
        if sum(sizes):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.arange(len(best), dtype=np.int32), sizes)), pa.array(np.concatenate([i for i, _ in best])),
                 pa.array(np.concatenate([s for _, s in best]))], ["query", "doc_id", "score"])

    return index.mapInArrow(searched, "query int, doc_id long, score long")


def _top(rows: DataFrame, k: int, *keys) -> DataFrame:
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id"))
    return rows.withColumn("rank", place).where(F.col("rank") <= k)


def rank_documents(docs: DataFrame, queries: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
                   item_text: str = "text", k: int = 50) -> DataFrame:
    """The ``k`` best documents for each query: ``item_id``, ``rank``, ``doc_id``, ``score``.

    Rows of ``queries`` with the same ``item_id`` are one query with the terms of
    all its texts; each term counts once.  Documents score above 0 if they share a
    term that not nearly all of them hold.  Equal scores rank by rising ``doc_id``.  A
    document without text has no terms; one without an id counts in the statistics
    and is never a result.  Repeated documents are ranked each.  Queries are read
    in groups of ``QUERIES_TOGETHER``, so their number has no bound.
    """
    spark = docs.sparkSession
    rows = queries.select(F.col(item_id).alias("id"), F.col(item_text).alias("text")).orderBy("id").toLocalIterator()
    items = ((i, {lowered(t) for _, text in own for t in TERM.findall(text or "")}) for i, own in groupby(rows, key=lambda r: r[0]))
    ranked = None
    while block := list(islice(items, QUERIES_TOGETHER)):
        vocabulary = {t: i for i, t in enumerate(sorted(set().union(*(terms for _, terms in block))))}
        counted = saved(count_terms(docs, doc_id, text, vocabulary))
        texts, length = counted.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
        held = {r.term: r.df for r in counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df")).collect()}
        weigh = lambda t: math.floor(1000 * math.log((2 * texts + 2) / (2 * held[t] + 1)))
        wanted = [np.array(sorted(vocabulary[t] for t in terms if vocabulary[t] in held), np.int64) for _, terms in block]
        searches = [(own, np.array([weigh(t) for t in own], np.int64)) for own in wanted]
        index = counted.where("size(terms) > 0 AND doc_id IS NOT NULL").withColumn("m", F.expr(f"50 + (50 * n * {texts}) div {length or 1}")).sort("m", "doc_id")
        best = search_index(index, searches, len(vocabulary), k)
        best = _top(_top(best, k, "query", F.pmod("doc_id", F.lit(32))), k, "query")
        names = spark.createDataFrame([(q, i) for q, (i, _) in enumerate(block)], f"query int, {item_id} {queries.schema[item_id].dataType.simpleString()}")
        found = best.join(F.broadcast(names), "query").select(item_id, "rank", "doc_id", "score")
        ranked = found if ranked is None else ranked.unionAll(found)
    return spark.createDataFrame([], f"{item_id} long, rank int, doc_id long, score long") if ranked is None else ranked


def ranked_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 best documents for every benchmark question."""
    return rank_documents(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))
