"""Quality rules: text measures and a decision list learned from labelled documents."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airpair.llm.common import let, words
from airpair.sources.tables import table

#: Labelled documents that a list is learned from, at most; chosen by a hash of their id.
MAX_LABELLED = 20_000
#: Values at which a measure may be cut, at most.
MAX_CUTS = 15

MEASURES = {
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
    "upper_share": "n_upper / greatest(word_chars, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
}

_POSITION_BITS = 24


def _window_text(w: Column, p: Column) -> Column:
    return F.concat_ws(" ", F.get(w, p), F.get(w, p + 1), F.get(w, p + 2))


def _same_as_neighbour(keys: Column, value: Column, i: Column, of) -> Column:
    return F.coalesce(of(F.get(keys, i - 1)) == of(value), F.lit(False)) | F.coalesce(
        of(F.get(keys, i + 1)) == of(value), F.lit(False))


def repeated_word_count(w: Column) -> Column:
    """Words that lie in a 3-word window found twice or more in the list ``w``.

    Windows are sorted by a short hash packed with their position, which finds
    every repeat; those found are compared by their words.
    """
    starts = F.when(F.size(w) >= 3, F.sequence(F.lit(0), F.size(w) - 3)).otherwise(F.array().cast("array<int>"))
    low = (1 << _POSITION_BITS) - 1
    packed = F.sort_array(F.transform(starts, lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))
                                      .bitwiseAND(F.lit(~low)).bitwiseOR(i.cast("long"))))
    likely = let(packed, lambda s: F.transform(
        F.filter(s, lambda x, i: _same_as_neighbour(s, x, i, lambda v: F.shiftright(v, _POSITION_BITS))),
        lambda x: x.bitwiseAND(F.lit(low)).cast("int")))
    candidates = F.when(F.size(w) <= low, likely).otherwise(starts)
    keyed = F.sort_array(F.transform(candidates, lambda p: F.struct(_window_text(w, p).alias("k"), p.alias("p"))))
    found = let(keyed, lambda s: F.sort_array(F.transform(
        F.filter(s, lambda x, i: _same_as_neighbour(s, x, i, lambda v: v["k"])), lambda x: x["p"])))
    covered = let(found, lambda s: F.transform(
        s, lambda p, i: F.least(F.lit(3), p - F.coalesce(F.get(s, i - 1), F.lit(-3))).cast("long")))
    return F.aggregate(covered, F.lit(0).cast("long"), lambda a, b: a + b)


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add counts of words, symbols, repeated lines and repeated words to every row.

    A null or blank text has no words and all counts 0.  The columns added
    replace columns of the same name.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    removed = lambda pattern: (F.length(body) - F.length(F.regexp_replace(body, pattern, ""))).cast("long")
    lines = F.filter(F.split(body, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    of_words = let(words(body), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.aggregate(w, F.lit(0).cast("long"), lambda a, x: a + F.length(x)).alias("word_chars"),
        repeated_word_count(w).alias("n_repeat_words")))
    of_lines = let(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    measured = docs.withColumns({
        "_words": of_words, "_lines": of_lines, "n_symbols": removed(r"[#*$%&|<>]"), "n_marks": removed("!"),
        "n_upper": removed(r"\p{Lu}")})
    return measured.withColumns(
        {k: F.col(f"_words.{k}") for k in ("n_words", "word_chars", "n_repeat_words")}
        | {k: F.col(f"_lines.{k}") for k in ("n_lines", "n_dup_lines")}).drop("_words", "_lines")


@dataclass(frozen=True)
class Condition:
    """``measure > cut``, or ``measure <= cut`` if not ``above``."""

    measure: str
    cut: float
    above: bool

    def column(self) -> Column:
        value = F.expr(MEASURES[self.measure])
        return value > self.cut if self.above else value <= self.cut

    def holds(self, row: dict) -> bool:
        return (row[self.measure] > self.cut) == self.above


Rule = tuple[Condition, ...]


def _counts(rule: Rule, rows: Sequence[dict]) -> tuple[int, int]:
    hit = [r for r in rows if all(c.holds(r) for c in rule)]
    return sum(r["bad"] for r in hit), sum(r["good"] for r in hit)


def _precision(counts: tuple[int, int]) -> float:
    bad, good = counts
    return (bad + 1) / (bad + good + 2)


def _grown(rows: list[dict], cuts: dict[str, list[float]], longest: int) -> Rule:
    """Add the condition that raises precision times the root of coverage most, until none does."""
    rule: Rule = ()
    total = max(1, sum(r["bad"] for r in rows))
    value = lambda c: _precision(c) ** 4 * (c[0] / total) ** 0.5
    best = value(_counts(rule, rows))
    while len(rule) < longest and rows:
        options = [(value(_counts((c,), rows)), c) for m, at in cuts.items() for x in at for c in
                   (Condition(m, x, True), Condition(m, x, False))]
        top, condition = max(options, key=lambda o: (o[0], o[1].measure, o[1].cut, o[1].above))
        if top <= best:
            break
        best, rule = top, (*rule, condition)
        rows = [r for r in rows if condition.holds(r)]
    return rule


def _pruned(rule: Rule, rows: Sequence[dict]) -> Rule:
    """The shortest opening part of the rule that is as precise on rows it was not grown on."""
    return max((rule[:n] for n in range(1, len(rule) + 1)), key=lambda r: (_precision(_counts(r, rows)), -len(r)))


def learn_rules(labelled: DataFrame, bad: str, precision: float = 0.9, most: int = 8, longest: int = 3) -> list[Rule]:
    """Threshold conjunctions that pick out rows whose ``bad`` is 1, in the order they were found.

    ``labelled`` has the columns of :func:`text_measures`; rows with a null
    label are left out.  Sequential covering: grow a rule on two thirds of the
    rows, prune it on the rest, keep it if it stays precise there, remove what
    it covers, and repeat.  The driver sees only counts per combination of cut
    values.  Without rows of both kinds there are no rules.
    """
    m = labelled.where(F.col(bad).isNotNull()).select(
        F.col(bad).cast("int").alias("bad"), F.pmod(F.xxhash64(*sorted(MEASURES_FROM)), F.lit(3)).alias("fold"),
        *(F.expr(e).alias(k) for k, e in MEASURES.items())).cache()
    at = [(i + 1) / (MAX_CUTS + 1) for i in range(MAX_CUTS)]
    found = m.groupBy("bad").agg(*(F.percentile_approx(k, at, 1000).alias(k) for k in MEASURES)).collect()
    if len(found) < 2:
        m.unpersist()
        return []
    cuts = {k: sorted({x for row in found for x in row[k]}) for k in MEASURES}
    cell = lambda k: F.coalesce(F.array_min(F.filter(F.array(*map(F.lit, cuts[k])), lambda c: c >= F.col(k))), F.lit(float("inf")))
    cells = m.groupBy("fold", *(cell(k).alias(k) for k in MEASURES)).agg(
        F.sum("bad").alias("bad"), F.sum(1 - F.col("bad")).alias("good")).collect()
    m.unpersist()
    rows = [r.asDict() for r in cells]
    grow, prune, rules = [r for r in rows if r["fold"]], [r for r in rows if not r["fold"]], []
    while len(rules) < most and sum(r["bad"] for r in grow):
        rule = _grown(grow, cuts, longest)
        rule = _pruned(rule, prune) if rule else rule
        if not rule or min(_precision(_counts(rule, grow)), _precision(_counts(rule, prune))) < precision:
            break
        rules.append(rule)
        outside = lambda r, rule=rule: not all(c.holds(r) for c in rule)
        grow, prune = list(filter(outside, grow)), list(filter(outside, prune))
    return rules


#: Count columns that the measures are made from.
MEASURES_FROM = ("n_words", "word_chars", "n_symbols", "n_marks", "n_upper", "n_lines", "n_dup_lines", "n_repeat_words")


def first_rule(rules: Sequence[Rule]) -> Column:
    """The number, from 1, of the first rule that a measured row meets, else 0."""
    verdict = F.lit(0)
    for number, rule in reversed(list(enumerate(rules, 1))):
        holds = rule[0].column()
        for c in rule[1:]:
            holds = holds & c.column()
        verdict = F.when(holds, number).otherwise(verdict)
    return verdict


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the measures, ``base_failed``, ``rule`` and ``kept`` to every document.

    ``labels`` has ``doc_id`` and ``quality`` (0 is bad).  At most
    ``MAX_LABELLED`` labelled documents, chosen by a hash of the id, teach the
    rules; all documents are measured and judged.  ``base_failed`` marks texts
    under 50 words or with over half of their words in repeated windows.
    """
    sample = (labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED))
    taught = text_measures(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))
    rules = learn_rules(taught.withColumn("bad", 1 - F.col("quality")), "bad")
    judged = text_measures(docs).withColumns({
        "base_failed": (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
        "rule": first_rule(rules)})
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("rule") == 0))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures and verdict for every document."""
    scored = score_documents(table(spark, base_dir, "documents"), table(spark, base_dir, "labels"))
    return scored.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "rule")
