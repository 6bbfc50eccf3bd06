"""Count byte-pair tokens without producing token identifiers."""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airpair.sources.tables import table

#: Split pattern of byte-level vocabularies, with white space spelled out.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PIECE = (rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{WHITE_SPACE}\p{{L}}\p{{N}}]+"
          rf"|[{WHITE_SPACE}]+(?![^{WHITE_SPACE}])|[{WHITE_SPACE}]+")
#: A blank next to other white space, where a text can't be cut before each blank.
_BLANK_RUN = re.compile(r"\s (?:\s|\Z)")
#: Words whose counts a worker remembers, at most.
MAX_REMEMBERED = 1_500_000


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies.

    Printable bytes stand for themselves; the others take the letters from 256 on, in order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class PairMerger:
    """Token counts under the merges of one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self.rank = {tuple(p): i for i, p in enumerate(pairs)}
        self.letters = byte_letters()
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self.piece = regex.compile(_PIECE)
        self.known: dict[str, int] = {}

    def merged(self, piece: str) -> int:
        """Symbols left of one piece when no adjacent pair can merge any more."""
        symbols: list[str | None] = [self.letters[b] for b in piece.encode()]
        n = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        rank = self.rank.get
        heap = [(r, i) for i in range(n - 1) if (r := rank((symbols[i], symbols[i + 1]))) is not None]
        heapq.heapify(heap)
        merges = 0
        while heap:
            r, i = heapq.heappop(heap)
            j = after[i]
            if symbols[i] is None or j >= n or rank((symbols[i], symbols[j])) != r:
                continue
            symbols[i] += symbols[j]
            symbols[j] = None
            merges += 1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (r := rank((symbols[i], symbols[k]))) is not None:
                    heapq.heappush(heap, (r, i))
            h = before[i]
            if h >= 0 and (r := rank((symbols[h], symbols[i]))) is not None:
                heapq.heappush(heap, (r, h))
        return n - merges

    def _count(self, part: str) -> int:
        n = self.known.get(part)
        if n is None:
            n = self.known[part] = sum(map(self.merged, self.piece.findall(part)))
        return n

    def count(self, text: str) -> int:
        """Tokens of a text; each special string counts as one."""
        if len(self.known) > MAX_REMEMBERED:
            self.known.clear()
        plain = self.special.split(text)
        total = len(plain) - 1
        for part in plain:
            if _BLANK_RUN.search(part):
                total += sum(map(self._count, self.piece.findall(part)))
            elif part:
                first, *rest = part.split(" ")
                total += self._count(first) + sum(map(self._count, [" " + w for w in rest]))
        return total


@lru_cache(maxsize=2)
def merger(path: str) -> PairMerger:
    """One merger per file and Python worker."""
    return PairMerger(path)


def vocabulary_path(path: str | None, name: str = "byte_bpe_50k.json") -> str:
    """``path``, or file ``name`` in the folder that TOKENIZER_DIR names on the machine that asks."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def count_tokens(docs: DataFrame, key: str, text: str, path: str | None = None) -> DataFrame:
    """``key``, ``n_bytes`` and ``n_tokens`` of every row; a null text counts as empty and has no tokens.

    ``path`` names a byte-level vocabulary in JSON that every executor can open.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = merger(vocabulary_path(path)).count
        for b in batches:
            n = [count(x) if x else 0 for x in b.column("_text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [b.column(key), b.column("n_bytes"), pa.array(n, pa.int64())], [key, "n_bytes", "n_tokens"])

    rows = docs.select(F.col(key), F.octet_length(F.coalesce(F.col(text), F.lit(""))).cast("long").alias("n_bytes"),
                       F.col(text).alias("_text"))
    schema = T.StructType([rows.schema[key], T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])
    return rows.mapInArrow(counted, schema)


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    counts = count_tokens(table(spark, base_dir, "documents"), "doc_id", "text")
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)
