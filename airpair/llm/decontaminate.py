"""Find benchmark questions in documents, also with other numbers, names and units."""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airpair.llm.common import identified, saved
from airpair.sources.tables import table

#: Words of a template window.
WINDOW = 8
#: Words of an item that is looked for, at least; one or two words are a phrase, not a question.
LEAST_WORDS = 3
#: Words of a window that have to be other than placeholders.
LEAST_PLAIN = 5
#: Share of an item's windows that a document has to hold.
LEAST_SHARE = 0.5
#: Share of an item's slot values that may stand for more than one value in the document or in one occurrence.
MOST_MIXED = 0.1
#: Benchmark windows that are sent to every task, at most; more are joined by a shuffle.
MAX_SENT = 2_000_000

_NUMBER = re.compile(r"[-+$€£]?[0-9][0-9.,:/]*%?")
_UNITS = frozenset(
    "mm cm m km in ft yd mi miles mile meters metres kilometers inches feet mg g kg lb lbs oz grams kilograms pounds "
    "ml l liters litres s sec seconds minutes minute min hours hour h days day weeks week months month years year "
    "dollars euros cents usd eur percent degrees".split())
_MARKS = ".,;:!?()[]{}\"'*%$&#|<>"
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

WINDOWS = "_id_a long, _id_b long, place int, template long, slot long"


class _Words(dict):
    """Numbers of words; ``rows`` holds each word's template code, its code as a name, its value and what follows a sentence."""

    def __init__(self) -> None:
        self.codes, self.names, self.values, self.ends = array("Q"), array("Q"), array("Q"), array("b")

    def __missing__(self, word: str) -> int:
        bare = word.strip(_MARKS)
        low = bare.lower()
        value = xxhash.xxh3_64_intdigest(low)
        slot = "<number>" if _NUMBER.fullmatch(bare) else "<unit>" if low in _UNITS else None
        name = slot is None and bare[:1].isupper() and bare[1:].islower()
        self.codes.append(xxhash.xxh3_64_intdigest(slot) if slot else value)
        self.names.append(xxhash.xxh3_64_intdigest("<name>") if name else self.codes[-1])
        self.values.append(value)
        self.ends.append(word[-1:] in ".!?:")
        found = self[word] = len(self.codes) - 1
        return found

    def _placed(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word number, text number and place in the text of every word."""
        words = [t.split() for t in texts]
        sizes = np.array([len(w) for w in words])
        x = np.concatenate([np.fromiter(map(self.__getitem__, w), np.int64, len(w)) for w in words] or [np.zeros(0, np.int64)])
        text, begins = np.repeat(np.arange(len(texts)), sizes), np.cumsum(sizes) - sizes
        return x, text, np.arange(len(x)) - begins[text]

    def runs(self, texts: list[str], sizes: list[int], sought: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Like :meth:`templates`, for all runs of ``sizes`` words; where few plain words remain, the hash holds the slot values too.

        ``sought`` are the hashes to return, in order; None stands for all.
        """
        x, text, place = self._placed(texts)
        value, code, name = (np.array(a, np.uint64)[x] for a in (self.values, self.codes, self.names))
        inner = np.where(np.append(True, np.array(self.ends, bool)[x])[:len(x)], code, name)
        found = [(np.zeros(0, np.int64),) * 3]
        for size in sizes:
            n = max(len(x) - size + 1, 0)
            template, exact, slots = np.full(n, size, np.uint64), np.full(n, size + (1 << 32), np.uint64), np.zeros(n, np.int64)
            for k in range(size if n else 0):
                words, values = (inner if k else code)[k:k + n], value[k:k + n]  # the first word opens the run
                slots += words != values
                template, exact = (template ^ words) * _MULTIPLIER, (exact ^ values) * _MULTIPLIER
                template, exact = template ^ (template >> np.uint64(29)), exact ^ (exact >> np.uint64(29))
            free = (slots <= WINDOW - LEAST_PLAIN) & (size - slots >= LEAST_PLAIN)
            hashes = np.where(free, template, exact).view(np.int64)
            good = text[:n] == text[size - 1:]
            if sought is not None and len(sought):
                good &= sought[np.minimum(np.searchsorted(sought, hashes), len(sought) - 1)] == hashes
            found.append((text[:n][good], place[:n][good], hashes[good]))
        of, at, hashes = (np.concatenate(c) for c in zip(*found))
        return of, at, hashes, np.zeros(len(of), np.int64)

    def wholes(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Each text as one run, with its number of words for the place; texts under LEAST_WORDS give none."""
        sizes = [len(t.split()) for t in texts]
        kept = [i for i, n in enumerate(sizes) if n >= LEAST_WORDS]
        hashes = [self.runs([texts[i]], [sizes[i]])[2][0] for i in kept]
        return np.array(kept, np.int64), np.array([sizes[i] for i in kept], np.int64), np.array(hashes, np.int64), np.zeros(len(kept), np.int64)

    def templates(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Text number, place, template hash and first slot value of every window that holds enough plain words."""
        x, text, place = self._placed(texts)
        if len(x) < WINDOW:
            return (np.zeros(0, np.int64),) * 4
        value, opens = np.array(self.values)[x], np.append(True, np.array(self.ends, bool)[x][:-1]) | (place == 0)
        code = np.where(opens, np.array(self.codes)[x], np.array(self.names)[x])
        slot = code != value
        n = len(x) - WINDOW + 1
        template, slots = np.zeros(n, np.uint64), np.zeros(n, np.int64)
        for k in range(WINDOW):
            template = (template ^ code[k:k + n]) * _MULTIPLIER
            template ^= template >> np.uint64(29)
            slots += slot[k:k + n]
        good = np.flatnonzero((text[:n] == text[WINDOW - 1:]) & (slots <= WINDOW - LEAST_PLAIN))
        return text[good], place[good], template[good].view(np.int64), np.where(slot, value, 0)[good].view(np.int64)


def template_windows(texts: DataFrame, text: str, find: Callable[[_Words, list[str]], tuple] = _Words.templates) -> DataFrame:
    """The template windows of every text, with the columns ``_id_a`` and ``_id_b`` of ``texts``.

    Numbers, units and names inside a sentence become typed placeholders.
    ``slot`` is a hash of the word behind a placeholder at the window's start, else 0.
    ``find`` may give other runs of words in place of the windows.
    """

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _Words()
        for b in batches:
            for at in range(0, b.num_rows, 200):
                part = b.slice(at, 200)
                if len(words) > 500_000:
                    words = _Words()
                of, place, template, slot = find(words, [t or "" for t in part.column(2).to_pylist()])
                ids = [part.column(i).to_numpy()[of] for i in (0, 1)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*ids, place.astype(np.int32), template, slot)],
                                                 ["_id_a", "_id_b", "place", "template", "slot"])

    return texts.select("_id_a", "_id_b", text).mapInArrow(windows, WINDOWS)


def holds_occurrence(hits: np.ndarray, windows: int) -> bool:
    """Whether one occurrence of an item has enough of its windows and fills its slots consistently.

    ``hits`` has a row for each window met: place in the item, place in the
    document, slot value in the item and in the document.  Windows of one
    occurrence lie at the same distance from their places in the item; words
    put in or left out shift those before or after them.
    """
    shift = hits[:, 1] - hits[:, 0]
    hits = hits[np.lexsort((hits[:, 0], shift))]
    shifts, begins = np.unique(np.sort(shift), return_index=True)
    runs = np.split(hits, begins[1:])

    def consistent(part: np.ndarray) -> bool:
        slots = np.unique(part[part[:, 2] != 0][:, 2:], axis=0)
        values, n = np.unique(slots[:, 0], return_counts=True)
        return len(part) >= LEAST_SHARE * windows and (n > 1).sum() <= MOST_MIXED * len(values)

    for at in sorted(range(len(runs)), key=lambda i: -len(runs[i])):
        if consistent(runs[at]):
            return True
        parts, low, high = [runs[at]], runs[at][0, :2], runs[at][-1, :2]
        near = range(*np.searchsorted(shifts, (shifts[at] - windows, shifts[at] + windows + 1)))
        for other in sorted(near, key=lambda i: abs(shifts[i] - shifts[at])):
            run = runs[other]
            before, after = run[(run[:, :2] < low).all(1)], run[(run[:, :2] > high).all(1)]
            parts += [before, after]
            low, high = before[0, :2] if len(before) else low, after[-1, :2] if len(after) else high
        if consistent(np.concatenate(parts)):
            return True
    return False


def _with_occurrence(pairs: DataFrame) -> DataFrame:
    """The pairs of a document and an item whose ``hits`` hold a consistent occurrence."""

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            good = []
            for windows, hits in zip(b.column("windows").to_pylist(), b.column("hits")):
                fields = hits.values.flatten()
                good.append(holds_occurrence(np.stack([f.to_numpy().astype(np.int64) for f in fields], axis=1), windows))
            yield b.select(["_id_a", "_id_b", "item_a", "item_b"]).filter(pa.array(good, pa.bool_()))

    return pairs.mapInArrow(kept, "_id_a long, _id_b long, item_a long, item_b long")


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of a document (``_id_a``, ``_id_b`` of :func:`identified` over its text) and an ``item_id`` that it holds.

    ``share`` is the part of the item's windows found.  Slots have to be filled
    consistently: a value of the item stands for one value in the document, or
    in one occurrence there.
    Null and empty texts hold nothing.  Items too short or with too many numbers
    for several windows are met as a whole.
    """
    known = identified(items.where("text is not null and item_id is not null"), "text")
    texts = known.select("_id_a", "_id_b", "text").distinct()
    of_items = saved(template_windows(texts, "text"))
    # one window is lost where the text before it changes how its first word reads, so such items are looked for as a whole
    several = of_items.groupBy("_id_a", "_id_b").count().where("count > 1").select("_id_a", "_id_b")
    wholes = saved(template_windows(texts.join(several, ["_id_a", "_id_b"], "left_anti"), "text", _Words.wholes))
    sizes = [r.place for r in wholes.select("place").distinct().collect()]
    of_items = of_items.join(several, ["_id_a", "_id_b"], "left_semi").union(wholes.withColumn("place", F.lit(0)))
    sought = of_items.select("template", F.col("_id_a").alias("item_a"), F.col("_id_b").alias("item_b"),
                             F.col("place").alias("item_place"), F.col("slot").alias("item_slot"))
    windows = template_windows(docs, "text")
    if sizes:
        few = wholes.count() <= MAX_SENT
        hashes = np.array(sorted({r.template for r in wholes.select("template").collect()}), np.int64) if few else None
        windows = windows.union(template_windows(docs, "text", lambda words, read: words.runs(read, sizes, hashes)))
    hits = saved(windows.join(F.broadcast(sought) if sought.count() <= MAX_SENT else sought, "template"))
    pair = ["_id_a", "_id_b", "item_a", "item_b"]
    per_value = hits.groupBy(*pair, "item_slot").agg(
        F.collect_set("item_place").alias("places"), F.min("slot").alias("low"), F.max("slot").alias("high"))
    met = per_value.groupBy(*pair).agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("found"),
        F.sum((F.col("item_slot") != 0).cast("int")).alias("values"),
        F.sum(((F.col("item_slot") != 0) & (F.col("low") != F.col("high"))).cast("int")).alias("mixed"))
    sizes = of_items.groupBy(F.col("_id_a").alias("item_a"), F.col("_id_b").alias("item_b")).agg(F.count("*").alias("windows"))
    held = saved(met.join(sizes, ["item_a", "item_b"]).withColumn("share", F.col("found") / F.col("windows")).where(F.col("share") >= LEAST_SHARE))
    clear = F.col("mixed") <= MOST_MIXED * F.col("values")
    # several copies, or a template that the item repeats, mix values that each occurrence keeps apart
    unclear = hits.join(held.where(~clear).select(*pair, "windows"), pair).groupBy(*pair, "windows").agg(
        F.collect_list(F.struct("item_place", "place", "item_slot", "slot")).alias("hits"))
    leaks = held.where(clear).select(*pair, "share").union(
        held.join(_with_occurrence(unclear), pair, "left_semi").select(*pair, "share"))
    named = known.select("item_id", F.col("_id_a").alias("item_a"), F.col("_id_b").alias("item_b"))
    return leaks.join(named, ["item_a", "item_b"]).select("_id_a", "_id_b", "item_id", "share")


def leaked_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the share of it found."""
    docs = identified(table(spark, base_dir, "documents").select("doc_id", "text"), "doc_id", "text")
    leaks = find_leaks(docs, table(spark, base_dir, "benchmark"))
    return leaks.join(docs.select("_id_a", "_id_b", "doc_id"), ["_id_a", "_id_b"]).select("doc_id", "item_id", "share")


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item."""
    known = identified(docs, "text")
    leaks = find_leaks(known, items).select("_id_a", "_id_b").distinct()
    return known.join(leaks, ["_id_a", "_id_b"], "left_anti").select(docs.columns)
