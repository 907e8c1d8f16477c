"""Quality rules as a short-circuit cascade.

Each rule rejects a text. Their order is fitted on a small sample: the rule
that rejects most per second of work goes first, the next is chosen on what
is left, and so on. A document then pays only for the rules up to the first
that rejects it. The order changes the cost and the rule named as the reason,
never which documents are kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seclake.llm.columns import SPACES, bind, read_table, words_of

SYMBOLS = "[#*$%&|<>]"
WORD = r"[^\x20\x09-\x0D]+"
MIN_WORDS = 50
SAMPLE_ROWS = 1000


@dataclass(frozen=True)
class Rule:
    """`rejects` maps the text column to a boolean that is never null."""

    name: str
    rejects: Callable[[Column], Column]


def word_chars(text: Column) -> Column:
    for space in SPACES:
        text = F.replace(text, F.lit(space), F.lit(""))
    return F.length(text)


def count_of(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.length(F.ltrim(line, F.lit(SPACES))) > 0)
    return bind(lines, lambda kept: F.size(kept) - F.size(F.array_distinct(kept)))


def _covered(places: Column) -> Column:
    """Positions covered by three-word windows that start at the sorted `places`."""
    gaps = F.transform(places, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(places, i + 1) - at, F.lit(3))))
    return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)


def _repeated_places(windows: Column) -> Column:
    """Start positions, sorted, of the windows whose name another one has.

    Equal names stand next to each other after one sort, so a text of any
    length takes n log n steps.
    """
    named = F.sort_array(F.transform(windows, lambda name, i: F.struct(name.alias("name"), i.alias("at"))))
    return bind(named, lambda rows: F.sort_array(F.transform(
        F.filter(rows, lambda row, i: row["name"].eqNullSafe(F.get(rows, i + 1)["name"])
                 | row["name"].eqNullSafe(F.get(rows, i - 1)["name"])),
        lambda row: row["at"])))


def _window_names(words: Column) -> Column:
    """A 64-bit name for every window of three words."""
    def windows(names: Column) -> Column:
        return F.transform(F.slice(names, 3, F.greatest(F.size(names) - 2, F.lit(0))),
                           lambda third, i: F.xxhash64(F.get(names, i), F.get(names, i + 1), third))

    return bind(F.transform(words, lambda word: F.xxhash64(word)), windows)


def repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more in the text."""
    return bind(_window_names(words), lambda names: F.when(F.size(F.array_distinct(names)) == F.size(names), F.lit(0))
                .otherwise(bind(_repeated_places(names), _covered)))


#: Texts of fewer than 50 words or mostly made of repeated word windows.
BASE_RULES = (
    Rule("too_short", lambda t: count_of(t, WORD) < MIN_WORDS),
    Rule("repetitive", lambda t: bind(words_of(t), lambda ws: 100 * repeated_words(ws) > 50 * F.size(ws))),
)

#: What running prose does not do, whatever its language.
PROSE_RULES = (
    Rule("symbols", lambda t: 60 * count_of(t, SYMBOLS) > F.length(t)),
    Rule("exclamations", lambda t: 30 * count_of(t, "!") > F.length(t)),
    Rule("capitals", lambda t: 5 * count_of(t, r"\p{Lu}") > 2 * F.length(t)),
    Rule("repeated_lines", lambda t: bind(duplicate_lines(t), lambda n: (n > 3) & (10 * n > 3 * F.size(F.split(t, "\n", -1))))),
)


def fit_cascade(docs: DataFrame, rules: Sequence[Rule], text: str = "text", sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """`rules` in the order of rejections per second on the first `sample_rows` rows.

    One timed job a rule gives its cost; one count of the combinations of
    verdicts gives how much each rule rejects of what earlier ones left. An
    empty table keeps the given order.
    """
    sample = docs.select(F.coalesce(F.col(text), F.lit("")).alias("t")).limit(sample_rows).persist()
    try:
        flags = [rule.rejects(F.col("t")).alias(f"r{i}") for i, rule in enumerate(rules)]
        left = [(row[:-1], row[-1]) for row in sample.select(*flags).groupBy(*[f"r{i}" for i in range(len(rules))]).count().collect()]
        costs = []
        for flag in [F.lit(False).alias("r"), *flags]:
            began = time.perf_counter()
            sample.select(F.count_if(flag)).collect()
            costs.append(time.perf_counter() - began)
    finally:
        sample.unpersist()
    cost = [max(c - costs[0], 1e-3) for c in costs[1:]]
    order: list[int] = []
    while len(order) < len(rules):
        rate = {i: sum(n for verdict, n in left if verdict[i]) / cost[i] for i in range(len(rules)) if i not in order}
        order.append(max(rate, key=lambda i: (rate[i], -i)))
        left = [(verdict, n) for verdict, n in left if not verdict[order[-1]]]
    return [rules[i] for i in order]


def rejected_by(text: Column, cascade: Sequence[Rule]) -> Column:
    """Name of the first rule of the cascade that rejects the text, or null.

    Later rules are not evaluated once one has rejected. A null text counts
    as an empty one.
    """
    verdict = F.lit(None).cast("string")
    for rule in reversed(cascade):
        verdict = F.when(rule.rejects(F.coalesce(text, F.lit(""))), F.lit(rule.name)).otherwise(verdict)
    return verdict


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows that every rule accepts, unchanged; repeated rows stay repeated."""
    return docs.where(rejected_by(F.col(text), fit_cascade(docs, [*BASE_RULES, *PROSE_RULES], text)).isNull())


def assess_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document: the base rules need 50 words and
    at most half of them in repeated windows; the cascade judges the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    cascade = fit_cascade(docs, PROSE_RULES)
    t = F.coalesce(F.col("text"), F.lit(""))
    counted = docs.select("doc_id", "text", bind(words_of(t), lambda ws: F.struct(
        F.size(ws).cast("long").alias("n_words"), repeated_words(ws).cast("long").alias("n_repeat_words"))).alias("w"))
    failed = (F.col("w.n_words") < MIN_WORDS) | (100 * F.col("w.n_repeat_words") > 50 * F.col("w.n_words"))
    return counted.select(
        "doc_id", "w.n_words", word_chars(t).cast("long").alias("word_chars"), count_of(t, SYMBOLS).cast("long").alias("n_symbols"),
        duplicate_lines(t).cast("long").alias("n_dup_lines"), "w.n_repeat_words", failed.alias("base_failed"),
        F.when(failed, False).otherwise(rejected_by(t, cascade).isNull()).alias("kept"))
