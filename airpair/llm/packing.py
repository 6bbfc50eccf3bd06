"""Pack tokenised documents into fixed-length training sequences, in their order."""

from __future__ import annotations

import json
import re
from collections import deque
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airpair.llm.token_counts import WHITE_SPACE, byte_letters, vocabulary_path
from airpair.sources.tables import table

#: What a cut costs, in tokens of padding: between documents, after a sentence, elsewhere.
AT_DOCUMENT, AT_SENTENCE, INSIDE = 0, 4, 32
#: Longest stretch without a place to cut.
STEP = 64
#: Tokens that are planned together.
BLOCK = 1 << 19
_PIECE = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_LONG_BLANK = re.compile(f"[{WHITE_SPACE}]{{10000,}}")

PIECES = T.StructType([
    T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
    T.StructField("doc_tokens", T.LongType()), T.StructField("sequence_id", T.LongType()),
    T.StructField("offset", T.LongType()), T.StructField("token_ids", T.BinaryType())])


class TextIds:
    """Token ids under a byte-level vocabulary file; strings of special tokens become their ids."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        byte = {letter: b for b, letter in enumerate(byte_letters())}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        vocab = {t: i for t, i in spec["model"]["vocab"].items() if t not in special}
        in_order = [vocab["".join(m if isinstance(m, list) else m.split(" "))] for m in spec["model"]["merges"]]
        if in_order != sorted(in_order):
            raise ValueError(f"{path}: ids do not follow the order of merges")
        ranks = {bytes(map(byte.__getitem__, t)): i for t, i in vocab.items()}
        self.encoding = tiktoken.Encoding(path, pat_str=_PIECE, mergeable_ranks=ranks, special_tokens=special)
        self.one_piece = tiktoken.Encoding(f"{path} in one piece", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})
        self.special = tuple(special)
        self.ends_sentence = np.zeros(self.encoding.n_vocab, bool)
        self.ends_sentence[[i for t, i in vocab.items() if t[-1] in ".!?" or t[-1] == byte_letters()[10]]] = True

    def encode(self, text: str) -> np.ndarray:
        parts, done = [], 0
        for run in _LONG_BLANK.finditer(text):
            # The pattern would search a long run blank by blank: it is one piece, less a last blank that text follows.
            end = run.end() - (run.end() < len(text) and not text.startswith(self.special, run.end()))
            parts += [self.encoding.encode_to_numpy(text[done:run.start()], allowed_special="all"),
                      self.one_piece.encode_to_numpy(text[run.start():end], disallowed_special=())]
            done = end
        parts.append(self.encoding.encode_to_numpy(text[done:], allowed_special="all"))
        return np.concatenate(parts).astype("<u4", copy=False)


@lru_cache(maxsize=2)
def text_ids(path: str) -> TextIds:
    """One encoder per file and Python worker."""
    return TextIds(path)


def best_cuts(places: Sequence[int], costs: Sequence[float], size: int) -> list[int]:
    """Places that split a token stream into windows of at most ``size`` at the least padding plus cut costs.

    ``places`` rise from 0 to the stream's end by at most ``size`` at a time.
    The value of a place is the cost of the best split that ends there plus
    the place itself, so a window's padding needs no term of its own and the
    best start within reach is at the head of a queue of rising values.
    """
    value, start, queue = [0.0] * len(places), [0] * len(places), deque([0])
    for i in range(1, len(places)):
        while places[queue[0]] < places[i] - size:
            queue.popleft()
        start[i] = queue[0]
        value[i] = v = value[queue[0]] + size + costs[i]
        while queue and value[queue[-1]] >= v:
            queue.pop()
        queue.append(i)
    cuts, i = [], len(places) - 1
    while i:
        cuts.append(places[i])
        i = start[i]
    return cuts[::-1]


def _cut_places(ids: np.ndarray, doc_ends: np.ndarray, ends_sentence: np.ndarray) -> tuple[list[int], list[float]]:
    sentences = np.flatnonzero(ends_sentence[ids]) + 1
    places = np.union1d(np.union1d(sentences, doc_ends), [0, len(ids)])
    gaps = np.flatnonzero(np.diff(places) > STEP)
    inside = [np.arange(places[g] + STEP, places[g + 1], STEP) for g in gaps]
    everywhere = np.union1d(places, np.concatenate(inside)) if inside else places
    costs = np.full(len(everywhere), float(INSIDE))
    costs[np.searchsorted(everywhere, places)] = AT_SENTENCE
    costs[np.searchsorted(everywhere, np.append(doc_ends, 0))] = AT_DOCUMENT
    return everywhere.astype(int).tolist(), costs.tolist()


class _Stream:
    """Documents waiting for their windows: keys, lengths, and how much of the first has gone out."""

    def __init__(self, size: int, first_sequence: int, ends_sentence: np.ndarray):
        self.size, self.sequence, self.ends_sentence = size, first_sequence, ends_sentence
        self.parts: list[tuple[object, int, int, np.ndarray]] = []  # key, start in the document, its tokens, ids
        self.waiting = 0

    def add(self, key: object, start: int, total: int, ids: np.ndarray) -> None:
        self.parts.append((key, start, total, ids))
        self.waiting += len(ids)

    def flush(self, last: bool) -> Iterator[tuple]:
        """Rows for all windows but the last, which waits for more unless the stream ends."""
        if not self.parts:
            return
        ids = np.concatenate([p[3] for p in self.parts])
        begins = np.cumsum([0, *(len(p[3]) for p in self.parts)])
        whole = [p[1] + len(p[3]) == p[2] for p in self.parts]
        cuts = best_cuts(*_cut_places(ids, begins[1:][whole], self.ends_sentence), self.size)
        done = cuts if last else cuts[:-1]
        begin, k = 0, 0
        for end in done:
            at = begin
            while at < end:
                key, start, total, _ = self.parts[k]
                to = min(end, int(begins[k + 1]))
                yield key, start + at - int(begins[k]), to - at, total, self.sequence, at - begin, ids[at:to].tobytes()
                at = to
                k += to == begins[k + 1]
            begin, self.sequence = end, self.sequence + 1
        rest = self.parts[k:]
        if rest and begin > begins[k]:
            key, start, total, part = rest[0]
            gone = begin - int(begins[k])
            rest[0] = (key, start + gone, total, part[gone:])
        self.parts, self.waiting = rest, len(ids) - begin


def pack_documents(docs: DataFrame, key: str, text: str, size: int = 2048, end_id: int = 1, path: str | None = None) -> DataFrame:
    """One row per piece of a document in a sequence of at most ``size`` tokens.

    Each document is its token ids followed by ``end_id``; a null text is
    empty.  Columns: the key, ``start`` and ``length`` of the piece in its
    document, ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence and
    ``token_ids`` (little-endian, 32 bits each).  Every input split is packed
    as one stream in its order, so nothing is shuffled; only the last sequence
    of a split may be short.  Repeated rows are packed as often as they occur.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_ids(vocabulary_path(path))
        stream = _Stream(size, TaskContext.get().partitionId() << 32, encoder.ends_sentence)
        end = np.array([end_id], "<u4")

        def rows(found: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*found))
            return pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(columns, arrow)], names=[f.name for f in arrow])

        arrow = None
        for b in batches:
            arrow = arrow or [b.schema.field(0), *to_arrow]
            for k, text in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                ids = np.append(encoder.encode(text or ""), end)
                for start in range(0, len(ids), BLOCK):
                    stream.add(k, start, len(ids), ids[start:start + BLOCK])
                    if stream.waiting >= BLOCK and (found := list(stream.flush(last=False))):
                        yield rows(found)
        if found := list(stream.flush(last=True)):
            yield rows(found)

    to_arrow = [pa.field(f.name, pa.binary() if f.name == "token_ids" else pa.int64()) for f in PIECES]
    chosen = docs.select(F.col(key), F.col(text))
    return chosen.mapInArrow(packed, T.StructType([chosen.schema[key], *PIECES]))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in sequences of 2,048 tokens, each piece with a checksum of its ids."""
    pieces = pack_documents(table(spark, base_dir, "documents"), "doc_id", "text")
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
