"""Link documents with similar word shingles through signature trees."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airpair.llm.common import release, saved
from airpair.llm.groups import connected_groups
from airpair.sources.tables import table

#: 64-bit numbers in the signature of a short text.
SIGNATURE = 32
#: Long texts have signatures up to so many times as long; must be a power of two.
WIDEST = 16
#: Documents in a leaf of a signature tree.
LEAF = 16
#: Documents of one block that are compared in one task, about.
BLOCK_ROWS = 4096
#: Common shingles that every task knows, at most; they only decide the order in which shingles are looked at.
MAX_COMMON = 100_000
#: Ids that are sent to every task, at most; more are joined by a shuffle.
MAX_SENT = 500_000
#: Estimated similarities in percent from which pairs are tried first, one after the other.
LIKELY = (95, 90, 85)
#: Texts whose shingles a task remembers while it verifies pairs.
REMEMBERED = 64
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class _Words(dict):
    """Hashes of words, remembered."""

    def __missing__(self, word: bytes) -> int:
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found


def shingle_set(text: str | None, size: int, words: _Words) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; a shorter text is one run.

    Only A-Z change case, and words end at spaces and control blanks.
    """
    parts = (text or "").encode().lower().split()
    if not parts:
        return np.zeros(0, np.uint64)
    if len(words) > 1_000_000:
        words.clear()
    w = np.fromiter(map(words.__getitem__, parts), np.uint64, len(parts))
    size = min(size, len(w))
    n = len(w) - size + 1
    h = np.full(n, size, np.uint64)
    for k in range(size):
        h = (h ^ w[k:k + n]) * _MULTIPLIER
        h ^= h >> np.uint64(31)
    return np.unique(h)


def _signature(shingles: np.ndarray) -> np.ndarray:
    """A bitmap of the shingles with two bits for each or more, up to the longest one."""
    wide = SIGNATURE
    while wide < SIGNATURE * WIDEST and 32 * wide < len(shingles):
        wide *= 2
    bits = np.zeros(64 * wide, bool)
    bits[(shingles >> np.uint64(20)) % np.uint64(64 * wide)] = True
    return np.packbits(bits)


def _folded(signature: np.ndarray, wide: int) -> np.ndarray:
    """The signature that the same shingles have at a smaller length."""
    return np.bitwise_or.reduce(signature.reshape(-1, wide))


def common_shingles(docs: DataFrame, size: int) -> np.ndarray:
    """The shingles that most documents share, rarest first, from counts over all documents.

    Counts leave out shingles that occur once among the documents that are read together.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _Words()
        for b in batches:
            sets = [shingle_set(t, size, words) for t in b.column(0).to_pylist()]
            shingles, n = np.unique(np.concatenate(sets), return_counts=True)
            often = n > 2
            yield pa.RecordBatch.from_arrays([pa.array(shingles[often].view(np.int64)), pa.array(n[often])], ["shingle", "n"])

    counts = docs.select("text").mapInArrow(counted, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = counts.where("n >= 20").orderBy(F.desc("n"), "shingle").limit(MAX_COMMON).collect()
    return np.array([r.shingle for r in reversed(top)], np.int64).view(np.uint64)


def profiles(docs: DataFrame, size: int, percent: int, common: np.ndarray) -> DataFrame:
    """Per document: the set's size, 128 bits that name it, its signature, and the shingles it is looked up by.

    Two sets that are similar enough share one of the first shingles of
    each, in any order that is the same for all; rare ones come first here.
    """
    by_value = np.argsort(common)
    known, rank = common[by_value], by_value + 1

    def profiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _Words()
        for b in batches:
            rows = []
            for text in b.column(1).to_pylist():
                s = shingle_set(text, size, words)
                order = np.zeros(len(s), np.int64)
                if len(known) and len(s):
                    at = np.minimum(np.searchsorted(known, s), len(known) - 1)
                    order = np.where(known[at] == s, rank[at], 0)
                first = s[np.argsort(order, kind="stable")][:len(s) - (percent * len(s) + 99) // 100 + 1] if len(s) else s
                name = xxhash.xxh3_128_digest(s.tobytes())
                rows.append((len(s), *np.frombuffer(name, np.int64).tolist(), _signature(s).tobytes(), first.view(np.int64)))
            columns = list(zip(*rows))
            yield pa.RecordBatch.from_arrays(
                [b.column(0), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary()), pa.array(columns[4], pa.list_(pa.int64()))],
                ["doc_id", "n", "set_a", "set_b", "signature", "first"])

    return docs.select("doc_id", "text").mapInArrow(
        profiled, "doc_id long, n long, set_a long, set_b long, signature binary, first array<long>")


class SignatureTree:
    """Documents in a binary tree whose nodes hold the union of their signatures and the range of their sizes."""

    def __init__(self, sizes: np.ndarray, signatures: np.ndarray, percent: int):
        self.sizes, self.bits, self.percent = sizes, signatures, percent
        self.spare = sizes - np.bitwise_count(signatures).sum(1, dtype=np.int64)  # shingles that share a bit with another
        self.nodes: dict[tuple[int, int], tuple] = {}

    def _node(self, low: int, high: int) -> tuple:
        """Union of signatures, least and largest size, most spare shingles of the documents low to high."""
        found = self.nodes.get((low, high))
        if found is None:
            if high - low <= LEAF:
                found = (np.bitwise_or.reduce(self.bits[low:high]), self.sizes[low], self.sizes[high - 1], self.spare[low:high].max())
            else:
                a, b = self._node(low, (low + high) // 2), self._node((low + high) // 2, high)
                found = (a[0] | b[0], a[1], b[2], max(a[3], b[3]))
            self.nodes[low, high] = found
        return found

    def _can_link(self, a: tuple, b: tuple) -> bool:
        """Whether some pair may share enough: no pair shares more than the common bits and the spare shingles."""
        if 100 * a[2] < self.percent * b[1] or 100 * b[2] < self.percent * a[1]:
            return False
        most = np.bitwise_count(a[0] & b[0]).sum(dtype=np.int64) + min(a[3], b[3])
        return (100 + self.percent) * most >= self.percent * (a[1] + b[1])

    def _leaf_pairs(self, a: range, b: range) -> tuple[np.ndarray, np.ndarray]:
        x, y = slice(a.start, a.stop), slice(b.start, b.stop)
        shared = np.bitwise_count(self.bits[x, None] & self.bits[None, y]).sum(2, dtype=np.int64)
        most = shared + np.minimum(self.spare[x, None], self.spare[None, y])
        total = self.sizes[x, None] + self.sizes[None, y]
        i, j = np.nonzero((100 + self.percent) * np.minimum(most, np.minimum(self.sizes[x, None], self.sizes[None, y])) >= self.percent * total)
        i, j = i + a.start, j + b.start
        return i[i < j], j[i < j]

    def pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places of all pairs that the signatures do not rule out, by walking two branches at a time."""
        waiting = [((0, len(self.sizes)), (0, len(self.sizes)))]
        while waiting:
            a, b = waiting.pop()
            if a != b and not self._can_link(self._node(*a), self._node(*b)):
                continue
            if max(a[1] - a[0], b[1] - b[0]) <= LEAF:
                yield self._leaf_pairs(range(*a), range(*b))
                continue
            halves = lambda n: [(n[0], sum(n) // 2), (sum(n) // 2, n[1])] if n[1] - n[0] > LEAF else [n]
            waiting += [(p, q) for p in halves(a) for q in halves(b) if p <= q]


def _may_link(one: np.ndarray, other: np.ndarray, n_one: int, n_other: int, percent: int) -> bool:
    """Whether the whole signatures of two long texts leave room for enough common shingles."""
    wide = min(len(one), len(other))
    one, other = _folded(one, wide), _folded(other, wide)
    bits = lambda x: int(np.bitwise_count(x).sum(dtype=np.int64))
    most = bits(one & other) + min(n_one - bits(one), n_other - bits(other))
    return (100 + percent) * most >= percent * (n_one + n_other)


def _likely(tree: SignatureTree, i: np.ndarray, j: np.ndarray, least: int) -> np.ndarray:
    """Whether the similarity that the common bits suggest is ``least`` percent or more."""
    m = 64 * SIGNATURE
    union = -m * np.log1p(-np.minimum(np.bitwise_count(tree.bits[i] | tree.bits[j]).sum(1, dtype=np.int64), m - 1) / m)
    return 100 * (tree.sizes[i] + tree.sizes[j] - union) >= least * union


def _compared(ids: np.ndarray, sizes: np.ndarray, signatures: list[bytes], groups: np.ndarray, percent: int, every: bool) -> Iterator[np.ndarray]:
    """Pairs of one block to verify, a few at a time: all between different groups, or only likely ones that join these.

    In the latter case the likeliest pairs come first, since few of them fail.
    """
    order = np.lexsort((ids, sizes))
    ids, groups = ids[order], np.unique(groups[order], return_inverse=True)[1]
    whole = [np.frombuffer(signatures[k], np.uint64) for k in order]
    tree = SignatureTree(sizes[order], np.stack([_folded(x, SIGNATURE) for x in whole]), percent)
    for least in [0] if every else LIKELY:
        for i, j in tree.pairs():
            keep = groups[i] != groups[j]
            i, j = i[keep], j[keep]
            if least and len(i):
                keep = _likely(tree, i, j, least)
                i, j = i[keep], j[keep]
            keep = []
            for k, (x, y) in enumerate(zip(i.tolist(), j.tolist())):
                if groups[x] == groups[y]:
                    continue
                if min(len(whole[x]), len(whole[y])) > SIGNATURE and not _may_link(whole[x], whole[y], tree.sizes[x], tree.sizes[y], percent):
                    continue
                keep.append(k)
                if not every:
                    groups[groups == groups[y]] = groups[x]
            if keep:
                yield np.stack([ids[i[keep]], ids[j[keep]]], axis=1)


def _pairs(blocks: DataFrame, percent: int, every: bool) -> DataFrame:
    """Compare the rows of each (``block``, ``part``) and return the pairs ``a`` < ``b`` to verify."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns)))
        out, n = [], 0
        for _, block in groupby(rows, lambda r: r[:2]):
            _, _, ids, sizes, signatures, groups = zip(*block)
            if len(set(groups)) > 1:
                for pairs in _compared(np.array(ids), np.array(sizes), signatures, np.array(groups), percent, every):
                    out.append(pairs)
                    n += len(pairs)
                    if n > 200_000:
                        yield batch(out)
                        out, n = [], 0
        if out:
            yield batch(out)

    def batch(pairs: list[np.ndarray]) -> pa.RecordBatch:
        p = np.unique(np.sort(np.concatenate(pairs), axis=1), axis=0)
        return pa.RecordBatch.from_arrays([pa.array(p[:, 0]), pa.array(p[:, 1])], ["a", "b"])

    rows = blocks.repartition("block", "part").sortWithinPartitions("block", "part")
    return rows.select("block", "part", "id", "n", "signature", "group").mapInArrow(compared, "a long, b long").distinct()


def _sent(small: DataFrame) -> DataFrame:
    return F.broadcast(small) if small.count() <= MAX_SENT else small


def _verified(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose shingle sets are similar enough, counted exactly; ``pairs`` is a saved table, released at the end."""

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _Words()
        known = lru_cache(REMEMBERED)(lambda text: shingle_set(text, size, words))
        for b in batches:
            good = []
            for one, other in zip(b.column(2).to_pylist(), b.column(3).to_pylist()):
                x, y = known(one), known(other)
                both = len(np.intersect1d(x, y, assume_unique=True))
                good.append(100 * both >= percent * (len(x) + len(y) - both))
            yield b.select([0, 1]).filter(pa.array(good, pa.bool_()))

    ends = saved(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    known = saved(docs.join(_sent(ends), "id").select("id", "text"))  # texts shrink when written, hashes don't
    of = lambda end: known.select(F.col("id").alias(end), F.col("text").alias(f"of_{end}"))
    links = saved(pairs.join(of("a"), "a").join(of("b"), "b").select("a", "b", "of_a", "of_b").mapInArrow(linked, "a long, b long"))
    release(ends, known, pairs)
    return links


def deal_groups(member: DataFrame) -> DataFrame:
    """Deal the rows of blocks with several groups over parts, so that rows of different groups meet in some part.

    ``member`` has ``id``, ``block``, its ``size`` and ``group``.  In a large
    block the main group and all others are cut into chunks of about
    BLOCK_ROWS; a part holds two chunks, of which one at most is of the main group.
    """
    mixed = member.groupBy("block").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.min_by("group", "id").alias("main")).where("low <> high")
    marked = member.join(mixed.select("block", "main"), "block")
    others = marked.where((F.col("size") > BLOCK_ROWS) & (F.col("group") != F.col("main"))).groupBy("block").agg(F.count("*").alias("n_others"))
    chunks = lambda n: F.ceil(n / BLOCK_ROWS).cast("int")
    cut = marked.join(others, "block", "left").withColumns({"of_main": chunks(F.col("size") - F.col("n_others")), "of_others": chunks(F.col("n_others"))})
    place = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    upto = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    part = lambda i, j: i.cast("long") * F.col("of_others") + j
    of_main = F.transform(upto("of_others"), lambda j: part(place("of_main"), j))
    with_main = F.transform(upto("of_main"), lambda i: part(i, place("of_others")))
    with_others = F.transform(upto("of_others"), lambda j: part(F.col("of_main") + F.least(j, place("of_others")), F.greatest(j, place("of_others"))))
    parts = (F.when(F.col("n_others").isNull(), F.array(F.lit(0).cast("long")))
             .when(F.col("group") == F.col("main"), of_main).otherwise(F.concat(with_main, with_others)))
    return cut.select("id", "block", "group", F.explode(parts).alias("part"))


def similar_documents(docs: DataFrame, size: int = 4, percent: int = 85) -> DataFrame:
    """``row``, ``n_shingles`` and ``component`` of every row of ``docs`` (columns ``row``, ``text``).

    ``row`` numbers the rows and has no repeats.  Two texts link when their
    sets of ``size``-word shingles have a Jaccard similarity of ``percent``
    percent or more; ``component`` is the smallest row that links reach.  Texts
    without words link with nothing.

    Equal sets count as one.  Sets that share a looked-up shingle form a block.
    First each set is compared in its largest block, which joins most copies
    into groups.  Then all blocks are gone through twice for pairs between
    different groups only: for the likeliest pairs that would join them, and for
    all pairs that are left.  So a large group of copies is not verified pair by pair.  A large block is dealt over several parts of bounded size.
    """
    texts = docs.select(F.col("row").alias("doc_id"), "text")
    known = saved(profiles(texts, size, percent, common_shingles(texts, size)))
    sets = saved(known.where("n > 0").groupBy("set_a", "set_b").agg(
        F.min("doc_id").alias("id"), F.first("n").alias("n"), F.first("signature").alias("signature"), F.first("first").alias("first")))
    postings = sets.select("id", "n", F.explode("first").alias("block"))
    blocks = saved(postings.groupBy("block").agg(
        F.count("*").alias("size"), F.min("n").alias("least"), F.max("n").alias("most"), F.min("id").alias("head"), F.bit_xor(F.xxhash64("id")).alias("members"))
        .where(f"size > 2 or (size = 2 and 100 * least >= {percent} * most)")
        .groupBy("size", "members", "head").agg(F.min("block").alias("block")).select("block", "size", "head"))
    inside = saved(postings.join(blocks, "block").select("block", "size", "head", "id"))
    signed = sets.select("id", "n", "signature")
    parts = F.ceil(F.col("size") / BLOCK_ROWS).cast("int")
    spread = F.pmod(F.xxhash64("id"), parts).cast("int")

    largest = inside.groupBy("id").agg(F.max(F.struct("size", "block", "head")).alias("b")).select("id", "b.*")
    dealt = largest.select("id", "block", F.when(F.col("id") == F.col("head"), F.sequence(F.lit(0), parts - 1)).otherwise(F.array(spread)).alias("parts"))
    first = dealt.select("id", "block", F.explode("parts").alias("part")).join(signed, "id").withColumn("group", F.col("id"))
    texts = texts.withColumnRenamed("doc_id", "id")
    links = _verified(saved(_pairs(first, percent, every=False)), texts, size, percent)

    for every in (False, True):
        groups = connected_groups(links)
        member = inside.join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn("group", F.coalesce("group", "id"))
        found = saved(_pairs(deal_groups(member).join(signed, "id"), percent, every))
        more = _verified(found, texts, size, percent)
        links, old = saved(links.union(more)), links
        release(old, more)
    release(blocks, inside)

    of_sets = sets.join(connected_groups(links).withColumnRenamed("node", "id"), "id", "left").select(
        "set_a", "set_b", F.coalesce("group", "id").alias("component"))
    found = saved(known.join(of_sets, ["set_a", "set_b"], "left").select(
        F.col("doc_id").alias("row"), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component")))
    release(known, sets, links)
    return found


def document_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of similar documents that each document belongs to, by its smallest id."""
    docs = table(spark, base_dir, "documents").select(F.col("doc_id").alias("row"), "text")
    found = similar_documents(docs)
    return found.select(F.col("row").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))


def one_of_each(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The documents with one, the first by id, of each group of similar ones; equal rows count as one group.

    Null ids come last and repeated ids are told apart by their texts.  Rows
    are numbered where they lie, so ``docs`` has to come from files or another
    source that gives the same partitions each time.
    """
    order = F.struct(F.col("doc_id").isNull().alias("last"), F.col("doc_id"), F.xxhash64("text"))
    numbered = docs.withColumns({"_row": F.monotonically_increasing_id(), "_order": order})
    found = similar_documents(numbered.select(F.col("_row").alias("row"), "text"), size, percent)
    ranked = found.join(numbered.select(F.col("_row").alias("row"), "_order"), "row")
    first = ranked.groupBy("component").agg(F.min(F.struct("_order", "row")).alias("x")).select(F.col("x.row").alias("_row"))
    return numbered.join(first, "_row", "left_semi").select(docs.columns)
