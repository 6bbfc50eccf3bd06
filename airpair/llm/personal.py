"""Find personal data with patterns and a conditional random field over word shapes."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airpair.sources.tables import table

KINDS = ("email", "ip", "card", "phone")
#: Documents that the labelled table is made from, at most; chosen by a hash of the text.
MAX_LABELLED = 5_000
#: Words of a labelled example.
EXAMPLE_WORDS = 24

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++){3}")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")

Span = tuple[int, int, int]  # start, kind, end


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    done, at = 0, text.find("@")
    while at >= 0:
        before = text[done:at]
        start = done + len(before.rstrip(_LOCAL))
        if start < at and (m := _DOMAIN.match(text, at + 1)):
            yield start, 0, m.end()
            done = m.end()
        else:
            done = at + 1
        at = text.find("@", done)


def pattern_spans(text: str) -> list[Span]:
    """Spans that the fixed patterns find: per kind the leftmost that do not overlap, less those that fail its test."""
    found = list(_emails(text)) if "@" in text else []
    if _DIGIT.search(text):
        found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and _luhn(digits):
                found.append((m.start(), 2, m.end()))
        if "+" in text:
            found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_DIGIT.findall(m[0])) <= 15]
    return sorted(found)


_CLASSES = [(re.compile(r"[^\W\d_]*[A-ZÀ-Þ][^\W\d_]*"), "A"), (re.compile(r"[^\W\dA_]+"), "a"), (re.compile(r"[0-9]+"), lambda m: "0" if len(m[0]) < 5 else "00")]


def word_shape(word: str) -> str:
    """Letters become one A or a, digit runs one or two 0, other characters stay; cut after twelve signs."""
    for pattern, sign in _CLASSES:
        word = pattern.sub(sign, word)
    return word[:12]


@dataclass
class Tagger:
    """A linear-chain conditional random field; tag 0 is plain text and tag k is ``KINDS[k - 1]``."""

    shapes: dict[str, int]
    here: np.ndarray
    before: np.ndarray
    after: np.ndarray
    step: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Tag scores of each word from its shape and its neighbours'; the last axis of ``x`` runs along the text."""
        edge = np.zeros((*x.shape[:-1], 1), x.dtype)
        return (self.here[x] + self.before[np.concatenate([edge, x[..., :-1]], -1)]
                + self.after[np.concatenate([x[..., 1:], edge], -1)])

    def decode(self, x: np.ndarray) -> np.ndarray:
        """The best tags of one long row of words.

        Where plain text leads by more than any steps can repay, it is the
        best tag whatever the neighbours are; only the stretches between such
        words go through Viterbi, all of them at once.
        """
        e, s = self.scores(x), self.step
        repay = (s[:, None, 1:] + s.T[None, :, 1:] - s[:, :1, None] - s[:1].T[None]).max()
        open_ = np.flatnonzero(e[:, 0] - e[:, 1:].max(1) <= max(repay, 0))
        tags = np.zeros(len(x), np.int8)
        if not len(open_):
            return tags
        first = np.flatnonzero(np.diff(open_, prepend=-2) > 1)
        starts, sizes = open_[first], np.diff(np.append(first, len(open_)))
        order = np.argsort(-sizes, kind="stable")
        starts, sizes = starts[order], sizes[order]
        best, back = e[starts] + s[0], []
        ends = np.zeros(len(starts), np.int8)
        for k in range(1, sizes[0] + 1):
            n = int(np.searchsorted(-sizes, -k, "right"))  # stretches of k words or more come first
            going = int(np.searchsorted(-sizes, -(k + 1), "right"))
            ends[going:n] = (best[going:n] + s[:, 0]).argmax(1)
            if going:
                total = best[:going, :, None] + s[None]
                back.append(total.argmax(1).astype(np.int8))
                best = total.max(1) + e[starts[:going] + k]
        for k in range(int(sizes[0]) - 1, -1, -1):
            n = int(np.searchsorted(-sizes, -(k + 1), "right"))
            tags[starts[:n] + k] = ends[:n]
            if k:
                ends[:n] = back[k - 1][np.arange(n), ends[:n]]
        return tags


def _marginals(e: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tag and step probabilities of padded rows of words, by the forward-backward recursion."""
    n, size, k = e.shape
    soft = lambda v, axis: np.log(np.exp(v - v.max(axis, keepdims=True)).sum(axis)) + v.max(axis)
    a, b = np.zeros_like(e), np.zeros_like(e)
    a[:, 0] = e[:, 0] + step[0]
    b[:, -1] = step[:, 0]
    for t in range(1, size):
        a[:, t] = soft(a[:, t - 1, :, None] + step, 1) + e[:, t]
        b[:, -1 - t] = soft(step + (e[:, -t] + b[:, -t])[:, None], 2)
    total = soft(a[:, -1] + step[:, 0], 1)
    pairs = np.exp(a[:, :-1, :, None] + step + (e[:, 1:] + b[:, 1:])[:, :, None] - total[:, None, None, None])
    return np.exp(a + b - total[:, None, None]), pairs.sum((0, 1))


def train_tagger(examples: Sequence[tuple[Sequence[str], Sequence[int]]], rounds: int = 150, rate: float = 0.5) -> Tagger | None:
    """Fit the field to (words, tags) rows of at most ``EXAMPLE_WORDS`` words by adaptive gradient steps.

    Shapes seen once share a place with unknown ones.  No examples give None.
    """
    if not examples:
        return None
    shaped = [[word_shape(w) for w in words] for words, _ in examples]
    seen = [s for row in shaped for s in row]
    common = sorted({s for s in seen if seen.count(s) > 1}) if len(seen) < 2000 else sorted(s for s, n in zip(*np.unique(seen, return_counts=True)) if n > 1)
    shapes = {str(s): i for i, s in enumerate(common, 2)}  # 0 is the edge of a text, 1 an unknown shape
    k = len(KINDS) + 1
    x, y = np.zeros((len(examples), EXAMPLE_WORDS), int), np.zeros((len(examples), EXAMPLE_WORDS), int)
    for i, (row, (_, tags)) in enumerate(zip(shaped, examples)):
        x[i, :len(row)] = [shapes.get(s, 1) for s in row]
        y[i, :len(row)] = tags
    true = np.eye(k)[y]
    tagger = Tagger(shapes, *(np.zeros((len(shapes) + 2, k)) for _ in range(3)), np.zeros((k, k)))
    steps = np.zeros((k, k))
    np.add.at(steps, (y[:, :-1], y[:, 1:]), 1)
    past = [np.full_like(w, 1e-8) for w in (tagger.here, tagger.before, tagger.after, tagger.step)]
    edge = np.zeros((len(x), 1), int)
    places = (x, np.concatenate([edge, x[:, :-1]], 1), np.concatenate([x[:, 1:], edge], 1))
    for _ in range(rounds):
        p, pairs = _marginals(tagger.scores(x), tagger.step)
        off = (true - p).reshape(-1, k)
        slopes = [np.stack([np.bincount(at.ravel(), off[:, c], len(shapes) + 2) for c in range(k)], 1) for at in places] + [steps - pairs]
        for w, g, h in zip((tagger.here, tagger.before, tagger.after, tagger.step), slopes, past):
            g -= 0.1 * w
            h += g * g
            w += rate * g / np.sqrt(h)
    return tagger


_WORD = re.compile(r"\S+")
_EDGES = ".,;:!?()[]{}<>\"'*%$&#|"


def labelled_examples(text: str, spans: Sequence[Span]) -> list[tuple[list[str], list[int]]]:
    """Rows of words with their tags: one around each span, and the text's first words if it has none.

    A span of several words gives a second row without its first word, as
    people leave out country codes and the like.
    """
    words = [(m.start(), m.end()) for m in _WORD.finditer(text)]
    starts = [w[0] for w in words]
    tags = np.zeros(len(words), int)
    rows = []
    for start, kind, end in spans:
        tags[max(0, np.searchsorted(starts, start, "right") - 1):np.searchsorted(starts, end)] = kind + 1
    for at in [int(np.searchsorted(starts, s[0], "right")) - 1 for s in spans] or [EXAMPLE_WORDS // 3]:
        part = slice(max(0, at - EXAMPLE_WORDS // 3), max(0, at - EXAMPLE_WORDS // 3) + EXAMPLE_WORDS)
        row, tagged = [text[a:b] for a, b in words[part]], tags[part].tolist()
        rows.append((row, tagged))
        first = next((i for i, (a, b) in enumerate(zip(tagged, tagged[1:])) if a and a == b), None)
        if first is not None:
            rows.append((row[:first] + row[first + 1:], tagged[:first] + tagged[first + 1:]))
    return [r for r in rows if r[0]]


def learn_tagger(labelled: DataFrame) -> Tagger | None:
    """Fit a tagger to a small table of ``text`` and ``spans`` (arrays of start, kind number and end)."""
    return train_tagger(list(chain.from_iterable(labelled_examples(r.text, [tuple(s) for s in r.spans]) for r in labelled.collect())))


def pattern_labels(docs: DataFrame, most: int = MAX_LABELLED) -> DataFrame:
    """A labelled table from at most ``most`` documents: the words around each span that the patterns find."""
    sample = docs.where("text is not null").select(F.xxhash64("text").alias("h")).distinct().orderBy(F.xxhash64("h")).limit(most)

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for text in b.column(0).to_pylist():
                spans = pattern_spans(text)[:20]
                for s in spans or [(0, 0, 0)]:
                    low, high = max(0, text.rfind(" ", 0, max(0, s[0] - 80)) + 1), s[2] + 160
                    rows.append((text[low:high], [[a - low, k, z - low] for a, k, z in spans if a >= low and z <= high]))
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.list_(pa.list_(pa.int32())))], ["text", "spans"])

    chosen = docs.withColumn("h", F.xxhash64("text")).join(F.broadcast(sample), "h").dropDuplicates(["h"])
    return chosen.select("text").mapInArrow(labelled, "text string, spans array<array<int>>")


class _ShapeIds(dict):
    """Shape numbers of words, remembered."""

    def __init__(self, shapes: dict[str, int]):
        self.shapes = shapes

    def __missing__(self, word: str) -> int:
        found = self[word] = self.shapes.get(word_shape(word), 1)
        return found


def _tagged_spans(text: str, tags: np.ndarray) -> list[Span]:
    """Runs of equally tagged words with a digit or an @, without the marks around them."""
    places = [(m.start(), m.end()) for m in _WORD.finditer(text)]
    found = []
    for i in np.flatnonzero((tags > 0) & (np.diff(tags, prepend=0) != 0)):
        j = i
        while j + 1 < len(tags) and tags[j + 1] == tags[i]:
            j += 1
        start, end = places[i][0], places[j][1]
        body = text[start:end].rstrip(_EDGES)
        start, end = start + len(body) - len(body.lstrip(_EDGES.replace("(", ""))), start + len(body)
        if start < end and ("@" in text[start:end] or _DIGIT.search(text, start, end)):
            found.append((start, int(tags[i]) - 1, end))
    return found


SPANS = T.ArrayType(T.StructType([T.StructField(c, T.IntegerType()) for c in ("start", "kind", "end")] + [T.StructField("base", T.BooleanType())]))
_ARROW_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())]))


def find_personal(docs: DataFrame, key: str, text: str, tagger: Tagger | None) -> DataFrame:
    """``key`` and the ``personal`` spans of every text (start, kind, end, found by a pattern), by start.

    The tagger adds spans that touch none of the patterns'.  A null text has none.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _ShapeIds(tagger.shapes) if tagger else None
        for b in batches:
            out, texts = [], [x or "" for x in b.column(1).to_pylist()]
            for at in range(0, len(texts), 200):
                if known is not None and len(known) > 500_000:
                    known.clear()
                out += _spans_of(texts[at:at + 200], tagger, known)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(out, _ARROW_SPANS)], [key, "personal"])

    rows = docs.select(F.col(key), F.col(text).alias("_text"))
    return rows.mapInArrow(found, T.StructType([rows.schema[key], T.StructField("personal", SPANS)]))


def _spans_of(texts: list[str], tagger: Tagger | None, known: _ShapeIds | None) -> list[list[tuple]]:
    base = [pattern_spans(t) for t in texts]
    more: list[list[Span]] = [[] for _ in texts]
    if tagger:
        words = [t.split() for t in texts]
        begins = np.cumsum([0, *(len(w) + 1 for w in words)])
        x = np.zeros(begins[-1], int)  # a 0 after each text is its edge
        for w, a in zip(words, begins):
            x[a:a + len(w)] = np.fromiter(map(known.__getitem__, w), int, len(w))
        tags = tagger.decode(x)
        tags[begins[1:] - 1] = 0
        for i in np.unique(np.searchsorted(begins, np.flatnonzero(tags), "right") - 1):
            more[i] = [s for s in _tagged_spans(texts[i], tags[begins[i]:begins[i + 1] - 1])
                       if not any(s[0] < b[2] and b[0] < s[2] for b in base[i])]
    return [sorted([(*s, True) for s in a] + [(*s, False) for s in m]) for a, m in zip(base, more)]


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document: counts and a checksum of the patterns' spans, and all spans."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    found = find_personal(docs, "doc_id", "text", learn_tagger(pattern_labels(docs)))
    base = F.filter("personal", lambda s: s["base"])
    name = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s), s["start"], s["end"])), ",")
    count = lambda i: F.size(F.filter(base, lambda s: s["kind"] == i)).cast("long")
    return found.select("doc_id", *(count(i).alias(f"n_{k}") for i, k in enumerate(KINDS)),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("personal")).alias("spans"))
