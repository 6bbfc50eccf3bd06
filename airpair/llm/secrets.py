"""Find secrets with regular expressions behind a trigram index."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product
from re import _constants as op
from re import _parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airpair.llm.common import identified, let, saved
from airpair.sources.tables import table

#: Candidate documents whose ids are sent to every task, at most; more are joined by a shuffle.
MAX_SENT = 500_000
_MAX_STRINGS = 64
#: Matches of a text whose places are worked out together.
STEPS_TOGETHER = 256


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and the least length of the match or of one of its groups."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]+", 24),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]+", 40),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]+", 15),
    Rule("payment", r"[rs]k_live_[A-Za-z0-9]+", 24),
)

#: One of several strings has to occur; each is given by its trigrams.
Clause = frozenset[frozenset[str]]


def _strings(node: tuple) -> set[str] | None:
    """All lower-case texts that one parsed item can match, or None if there are many."""
    kind, value = node
    if kind is op.LITERAL:
        return {chr(value).lower()}
    if kind is op.IN and all(k is op.LITERAL for k, _ in value):
        return {chr(c).lower() for _, c in value}
    if kind is op.SUBPATTERN:
        return _joined(value[-1])
    if kind is op.BRANCH:
        parts = [_joined(b) for b in value[1]]
        return None if None in parts else set().union(*parts)
    if kind is op.MAX_REPEAT and value[:2] == (0, 1):
        part = _joined(value[2])
        return None if part is None else {"", *part}
    return None


def _joined(items: Sequence[tuple]) -> set[str] | None:
    found = {""}
    for node in items:
        part = _strings(node)
        if part is None or len(found) * len(part) > _MAX_STRINGS:
            return None
        found = {a + b for a, b in product(found, part)}
    return found


def trigram_query(pattern: str) -> list[Clause]:
    """Clauses that every text with a match meets; none if the pattern demands no trigram."""
    runs, current = [], {""}
    for node in _parser.parse(pattern):
        part = _strings(node)
        if part is not None and len(current) * len(part) <= _MAX_STRINGS:
            current = {a + b for a, b in product(current, part)}
        else:
            runs.append(current)
            current = part if part is not None else {""}
    runs.append(current)
    return [frozenset(frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in run) for run in runs if min(map(len, run)) >= 3]


def trigram_postings(docs: DataFrame, text: str, trigrams: Sequence[str]) -> DataFrame:
    """The inverted index: a row (``trigram``, ``_id_a``, ``_id_b``) for each document that holds the trigram in any case."""
    lower = F.lower(F.col(text))
    held = let(lower, lambda x: F.array_compact(F.array(*(F.when(F.contains(x, F.lit(t)), F.lit(t)) for t in trigrams))))
    return docs.select("_id_a", "_id_b", F.explode(held).alias("trigram"))


def candidates(docs: DataFrame, text: str, queries: dict[str, list[Clause]]) -> DataFrame:
    """Documents that meet each rule's query: ``_id_a``, ``_id_b`` and the ``_kinds`` to verify."""
    terms = [(kind, c, o, len(option), t) for kind, clauses in queries.items() for c, clause in enumerate(clauses)
             for o, option in enumerate(sorted(clause, key=sorted)) for t in sorted(option)]
    wanted = docs.sparkSession.createDataFrame(terms, "kind string, clause int, option int, needed int, trigram string")
    clauses = docs.sparkSession.createDataFrame([(k, len(c)) for k, c in queries.items()], "kind string, clauses int")
    postings = trigram_postings(docs, text, sorted({t[-1] for t in terms}))
    met = (postings.join(F.broadcast(wanted), "trigram").groupBy("_id_a", "_id_b", "kind", "clause", "option", "needed")
           .agg(F.countDistinct("trigram").alias("n")).where("n = needed"))
    whole = (met.groupBy("_id_a", "_id_b", "kind").agg(F.countDistinct("clause").alias("n"))
             .join(F.broadcast(clauses), "kind").where("n = clauses"))
    return whole.groupBy("_id_a", "_id_b").agg(F.collect_set("kind").alias("_kinds"))


def match_spans(text: Column, rule: Rule, order: int) -> Column:
    """Leftmost matches that do not overlap, as (start, order, end, kind) in code points; short ones are dropped."""
    size = lambda m: F.length(m if rule.group == 0 else F.regexp_extract(m, rule.pattern, rule.group))
    empty = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")

    def placed(found: Column) -> Column:
        steps = F.zip_with(F.split(text, rule.pattern, -1), found, lambda gap, m: F.struct(F.length(gap).alias("gap"), m.alias("m")))
        long = lambda part: F.aggregate(part, F.lit(0), lambda n, step: n + step["gap"] + F.coalesce(F.length(step["m"]), F.lit(0)))
        cut = lambda s: F.transform(F.sequence(F.lit(0), F.floor((F.size(s) - 1) / STEPS_TOGETHER).cast("int")),
                                    lambda i: F.slice(s, i * STEPS_TOGETHER + 1, F.lit(STEPS_TOGETHER)))
        begins = lambda parts: F.aggregate(parts, F.array(F.lit(0)), lambda done, part: F.array_append(done, F.element_at(done, -1) + long(part)))

        def add(done: Column, step: Column) -> Column:
            at = done["at"] + step["gap"]
            end = at + F.length(step["m"])
            span = F.struct(at.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(rule.kind).alias("kind"))
            return F.struct(F.coalesce(end, at).alias("at"), F.when(size(step["m"]) >= rule.least, F.array_append(done["spans"], span))
                            .otherwise(done["spans"]).alias("spans"))

        def spans(part: Column, at: Column) -> Column:
            return F.aggregate(part, F.struct(at.alias("at"), empty.alias("spans")), add)["spans"]

        # Appending copies an array, so only short ones grow.
        return let(let(steps, cut), lambda parts: F.flatten(F.zip_with(parts, F.slice(begins(parts), 1, F.size(parts)), spans)))

    return let(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)),
               lambda m: F.when(F.exists(m, lambda x: size(x) >= rule.least), placed(m)).otherwise(empty))


def find_secrets(docs: DataFrame, text: str = "text", rules: Sequence[Rule] = BASE_RULES + MORE_RULES) -> DataFrame:
    """Add ``secrets``, the array of (start, order, end, kind) in every text, by start.

    A null text counts as empty.  Rules whose pattern demands trigrams are run
    only on documents that the index yields; the others scan every text.
    """
    known = identified(docs.withColumn(text, F.coalesce(F.col(text), F.lit(""))), text)
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    found = saved(candidates(known, text, queries)) if queries else None
    if found is not None:
        known = known.join(F.broadcast(found) if found.count() <= MAX_SENT else found, ["_id_a", "_id_b"], "left")
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")
    spans = [F.when(F.array_contains("_kinds", r.kind), match_spans(F.col(text), r, i)).otherwise(none) if r.kind in queries
             else match_spans(F.col(text), r, i) for i, r in enumerate(rules)]
    return known.withColumn("secrets", F.sort_array(F.concat(*spans))).drop("_id_a", "_id_b", "_kinds")


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document: counts, a checksum of the base kinds, and all spans."""
    found = find_secrets(table(spark, base_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("secrets", lambda s: s["order"] < len(BASE_RULES))
    return found.select("doc_id", *(count(r.kind) for r in BASE_RULES), F.sha2(span_list(base), 256).alias("base_sha256"),
                        span_list(F.col("secrets")).alias("spans"))
