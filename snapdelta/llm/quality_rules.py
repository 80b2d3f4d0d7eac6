"""Keeping or rejecting documents by an ordered list of rules learnt from labelled ones.

A rule is a conjunction of thresholds on statistics of the text. Rules are learnt
one after the other: each is grown on the labelled documents that no earlier rule
rejects, pruned on others held back for that, and becomes a Spark expression.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdelta.sources.tables import read_table

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
REPEAT_WINDOW = 3
#: Labelled documents that rules are learnt from, at most. They are drawn by a hash of their id.
TRAINING_DOCUMENTS = 20_000
THRESHOLDS = 64
#: Rules that are tried, at most.
MOST_RULES = 20
#: A rule stays only if this share of what it rejects, among the documents held back, is labelled bad.
LEAST_PRECISION = 0.95
SPACE = r"[\x20\x09-\x0D]+"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: What rules may look at, from the counts of ``text_statistics``.
FEATURES = {
    "n_words": "n_words",
    "chars_per_word": "word_chars / n_words",
    "symbols_per_word": "n_symbols / n_words",
    "marks_per_word": "n_marks / n_words",
    "capitals_per_char": "n_capitals / word_chars",
    "digits_per_char": "n_digits / word_chars",
    "dup_lines_per_line": "n_dup_lines / n_lines",
    "repeats_per_word": "n_repeat_words / n_words",
    "distinct_per_word": "n_distinct_words / n_words",
}


def text_statistics(documents: DataFrame) -> DataFrame:
    """Add counts over the whole ``text`` to the documents; older columns of their names are replaced.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (of ``#*$%&|<>``),
    ``n_marks`` (of ``!?;:``), ``n_capitals``, ``n_digits``, ``n_lines`` (with a word),
    ``n_dup_lines`` (equal to an earlier one), ``n_distinct_words`` and
    ``n_repeat_words`` (words in windows of three that the text has more than once).
    A NULL text counts as empty.
    """
    added = [*COUNTS, "n_marks", "n_capitals", "n_digits", "n_lines", "n_distinct_words"]
    kept = [name for name in documents.columns if name not in added]
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    words = documents.select(
        *[F.col(f"`{name}`") for name in kept],
        F.array_remove(F.split(text, SPACE), "").alias("_words"),
        lines.alias("_lines"),
        *[F.regexp_count(text, F.lit(found)).cast("long").alias(name) for name, found in (("n_symbols", "[#*$%&|<>]"), ("n_marks", "[!?;:]"), ("n_capitals", r"\p{Lu}"), ("n_digits", "[0-9]"))],
    )
    windows = F.transform(
        F.slice("_words", 1, F.greatest(F.size("_words") - (REPEAT_WINDOW - 1), F.lit(0))),
        lambda word, i: F.struct(F.xxhash64(word, *[F.get("_words", i + n) for n in range(1, REPEAT_WINDOW)]).alias("hash"), i.alias("at")),
    )
    ordered = words.withColumn("_windows", F.sort_array(windows))
    again = F.transform(
        "_windows",
        lambda x, i: F.when((x["hash"] == F.get("_windows", i - 1)["hash"]) | (x["hash"] == F.get("_windows", i + 1)["hash"]), x["at"]),
    )
    found = ordered.withColumn("_starts", F.sort_array(F.array_compact(again)))
    covered = F.aggregate(
        "_starts",
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(-REPEAT_WINDOW).alias("last")),
        lambda done, at: F.struct((done["n"] + F.least(at - done["last"], F.lit(REPEAT_WINDOW))).alias("n"), at.alias("last")),
        lambda done: done["n"],
    )
    return found.select(
        *[F.col(f"`{name}`") for name in kept],
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        covered.alias("n_repeat_words"),
        "n_marks",
        "n_capitals",
        "n_digits",
        F.size("_lines").cast("long").alias("n_lines"),
        F.size(F.array_distinct("_words")).cast("long").alias("n_distinct_words"),
    )


def _features() -> dict[str, Column]:
    """Each feature as an expression; those of texts without words are 0."""
    return {name: F.coalesce(F.expr(f"try_divide({a}, {b})" if b else a), F.lit(0)).cast("double") for name, (a, _, b) in ((n, x.partition(" / ")) for n, x in FEATURES.items())}


@dataclass(frozen=True)
class Condition:
    """``feature`` at or above the threshold, or below it."""

    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = _features()[self.feature]
        return value >= self.threshold if self.above else value < self.threshold

    def holds(self, rows: np.ndarray) -> np.ndarray:
        value = rows[:, list(FEATURES).index(self.feature)]
        return value >= self.threshold if self.above else value < self.threshold


Rule = tuple[Condition, ...]


def _covered(rule: Rule, rows: np.ndarray) -> np.ndarray:
    return reduce(np.logical_and, (x.holds(rows) for x in rule), np.ones(len(rows), bool))


def _grow(rows: np.ndarray, bad: np.ndarray) -> Rule:
    """Add the condition that gains most information about bad documents until no good one is covered."""
    rule: list[Condition] = []
    while (~bad).any() and bad.any() and len(rule) < len(FEATURES):
        best, gain = None, 1e-9
        before = np.log2(bad.mean())
        for at, feature in enumerate(FEATURES):
            values = rows[:, at]
            for threshold in np.unique(np.quantile(values, np.linspace(0, 1, THRESHOLDS + 1)[1:], method="higher")):
                above = values >= threshold
                for side, own in ((True, above), (False, ~above)):
                    hits, n = int((own & bad).sum()), int(own.sum())
                    if hits and n < len(values) and (now := hits * (np.log2(hits / n) - before)) > gain:
                        best, gain = Condition(feature, side, float(threshold)), now
        if best is None:
            break
        rule.append(best)
        own = best.holds(rows)
        rows, bad = rows[own], bad[own]
    return tuple(rule)


def _precision(rule: Rule, rows: np.ndarray, bad: np.ndarray) -> float:
    """Share of bad documents among those covered, drawn towards a half where they are few."""
    own = _covered(rule, rows)
    return (int((own & bad).sum()) + 1) / (int(own.sum()) + 2)


def learn_rules(rows: np.ndarray, bad: np.ndarray) -> list[Rule]:
    """The rejecting rules, in order, for ``rows`` of feature values and whether each is ``bad``."""
    held = np.arange(len(rows)) % 3 == 0
    rules: list[Rule] = []
    for _ in range(MOST_RULES):
        rule = _grow(rows[~held], bad[~held])
        if not rule:
            break
        shorter = [rule[:n] for n in range(len(rule), 0, -1)]
        rule = max(shorter, key=lambda x: _precision(x, rows[held], bad[held]))
        own = _covered(rule, rows[held])
        if own.any() and (own & bad[held]).sum() >= LEAST_PRECISION * own.sum():
            rules.append(rule)
        rest = ~_covered(rule, rows)  # what a failed rule covers isn't tried again either
        rows, bad, held = rows[rest], bad[rest], held[rest]
    return rules


def training_statistics(documents: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> tuple[np.ndarray, np.ndarray]:
    """Feature values and badness of at most ``most`` labelled documents, those of the smallest hashes."""
    drawn = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("_quality"))
    drawn = drawn.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    own = documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")  # at most so many rows
    found = text_statistics(own).select("doc_id", "_quality", *[x.alias(name) for name, x in _features().items()])
    rows = sorted(tuple(row) for row in found.collect())
    values = np.array([row[2:] for row in rows], dtype=float).reshape(-1, len(FEATURES))
    return values, np.array([row[1] == 0 for row in rows], dtype=bool)


def verdict(rules: list[Rule]) -> Column:
    """The number of the first rule that rejects a document, counted from 1; NULL if it is kept."""
    cases = [reduce(Column.__and__, (x.column() for x in rule)) for rule in rules]
    return F.coalesce(*[F.when(case, F.lit(n)) for n, case in enumerate(cases, 1)], F.lit(None).cast("int"))


def apply_rules(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn rules from the labelled documents and add counts and verdicts to all of them.

    Adds the columns of ``text_statistics``, ``base_failed`` (fewer than 50 words, or
    over half of them in repeated windows), ``rejected_by`` (the rule's number) and
    ``kept``. Without labels of both kinds nothing but the base rule rejects.
    """
    rules = learn_rules(*training_statistics(documents, labels))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    judged = text_statistics(documents.drop("base_failed", "rejected_by", "kept"))
    judged = judged.withColumns({"base_failed": failed, "rejected_by": verdict(rules)})
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rejected_by").isNull())


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    judged = apply_rules(documents, read_table(spark, tables_dir, "labels"))
    return judged.select("doc_id", *COUNTS, "base_failed", "kept", "rejected_by")
