"""Quality scores from a generalised additive model with pairwise terms.

Each feature, and each of a few pairs of features, has a lookup table over its
bins. Boosting fits them in turn: round after round, every table gets a small
step from a shallow tree fitted to what all tables together still miss. The
score of a document is the sum of its table entries, through the logistic
function, so each score can be read off feature by feature.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seclake.llm.columns import cut_lineage, read_table
from seclake.llm.labelled import held_out, one_row_per_key, training_keys

BINS = 32
ROUNDS = 200
PAIR_ROUNDS = 60
PAIRS = 6
RATE = 0.1
THRESHOLD = 0.3


def _share(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)) / F.greatest(F.length(text), F.lit(1))


def _word_shares(texts: pd.Series) -> pd.DataFrame:
    """Shares of distinct words and of words that repeat the one before."""
    rows = [(len(set(w)) / max(1, len(w)), sum(map(eq, w, w[1:])) / max(1, len(w))) for w in (text.split() for text in texts)]
    return pd.DataFrame(rows, columns=["kinds", "doubled"], dtype=float)


def features_of(text: Column) -> dict[str, Column]:
    """Language-independent features; null and empty texts have all zeros."""
    t = F.coalesce(text, F.lit(""))
    lines = F.split(t, "\n")
    words = F.pandas_udf(_word_shares, "kinds double, doubled double")(t)
    return {
        "kinds": words["kinds"], "doubled": words["doubled"], "length": F.log1p(F.length(t)),
        "spaces": _share(t, " "), "capitals": _share(t, r"\p{Lu}"), "digits": _share(t, "[0-9]"), "stops": _share(t, "[.,;:]"),
        "marks": _share(t, "[!?]"), "symbols": _share(t, r"[^\p{L}\p{N}\s.,;:!?]"),
        "lines": F.size(F.array_distinct(lines)) / F.size(lines),
    }


@dataclass
class AdditiveModel:
    """`tables[i]` belongs to feature i, `pair_tables[i, j]` to a pair."""

    edges: list[np.ndarray]
    base: float
    tables: list[np.ndarray]
    pair_tables: dict[tuple[int, int], np.ndarray]

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, i], "right") for i, e in enumerate(self.edges)], 1)

    def score(self, x: np.ndarray) -> np.ndarray:
        b = self.bins(np.nan_to_num(x))
        total = self.base + sum(table[b[:, i]] for i, table in enumerate(self.tables))
        total = total + sum(table[b[:, i], b[:, j]] for (i, j), table in self.pair_tables.items())
        return 1 / (1 + np.exp(-total))


def _cut(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best cut of ordered bins in two."""
    g, w = np.cumsum(gradient), np.cumsum(weight)
    gain = g[:-1] ** 2 / (w[:-1] + 1) + (g[-1] - g[:-1]) ** 2 / (w[-1] - w[:-1] + 1) if len(g) > 1 else np.zeros(1)
    return float(gain.max()), int(gain.argmax()) + 1


def _tree(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Step of each bin from a tree of depth two over the ordered bins."""
    step, middle = np.zeros(len(gradient)), _cut(gradient, weight)[1]
    for low, high in ((0, middle), (middle, len(gradient))):
        if high > low:
            cut = low + (_cut(gradient[low:high], weight[low:high])[1] if high - low > 1 else 1)
            for leaf in (slice(low, cut), slice(cut, high)):
                step[leaf] = gradient[leaf].sum() / (weight[leaf].sum() + 1)
    return step


def _quarters(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Step of each cell from a cut of the rows and then one of each part's columns."""
    step, row = np.zeros(gradient.shape), _cut(gradient.sum(1), weight.sum(1))[1]
    for part in (slice(0, row), slice(row, None)):
        column = _cut(gradient[part].sum(0), weight[part].sum(0))[1]
        for leaf in ((part, slice(0, column)), (part, slice(column, None))):
            step[leaf] = gradient[leaf].sum() / (weight[leaf].sum() + 1)
    return step


def fit_additive(x: np.ndarray, y: np.ndarray) -> AdditiveModel:
    """Fit on features `x` and labels `y` (0 or 1). Without both labels the
    score is the same for all: near the label seen, 0.5 if there is none."""
    rate = (y.sum() + 0.5) / (len(y) + 1)
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) if len(y) else np.empty(0) for column in x.T]
    model = AdditiveModel(edges, float(np.log(rate / (1 - rate))), [np.zeros(len(e) + 1) for e in edges], {})
    if len(np.unique(y)) < 2:
        return model
    b, total = model.bins(x), np.full(len(y), model.base)

    def sums(places: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(places, y - p, size), np.bincount(places, p * (1 - p), size)

    for _ in range(ROUNDS):
        for i, table in enumerate(model.tables):
            step = RATE * _tree(*sums(b[:, i], len(table)))
            table += step
            total += step[b[:, i]]
    cells = {}
    for i, j in combinations(range(len(edges)), 2):
        shape = (len(model.tables[i]), len(model.tables[j]))
        places = b[:, i] * shape[1] + b[:, j]
        g, w = (s.reshape(shape) for s in sums(places, shape[0] * shape[1]))
        cells[i, j] = ((_quarters(g, w) * g).sum(), places, shape)
    for pair in sorted(cells, key=lambda pair: -cells[pair][0])[:PAIRS]:
        model.pair_tables[pair] = np.zeros(cells[pair][2])
    for _ in range(PAIR_ROUNDS):
        for pair, table in model.pair_tables.items():
            _, places, shape = cells[pair]
            step = RATE * _quarters(*(s.reshape(shape) for s in sums(places, table.size)))
            table += step
            total += step.ravel()[places]
    return model


def score_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", text: str = "text") -> DataFrame:
    """key, held_out and score (0 to 1, higher for label 1) of every row of `docs`.

    Features are computed once and saved; fitting reads those of at most
    `TRAINING_ROWS` labelled rows outside the held-out part, one a key. Only the text
    enters a score: rows with equal texts get equal scores.
    """
    features = features_of(F.col(text))
    rows = cut_lineage(docs.select(F.col(key), *[c.cast("double").alias(f"f_{name}") for name, c in features.items()]))
    names = [f"f_{name}" for name in features]
    known = one_row_per_key(rows.join(training_keys(labels, label, key), key), key, *names, "label").toPandas().to_numpy(float)
    model = fit_additive(known[:, :-1], known[:, -1])

    @F.pandas_udf("double")
    def score(*columns: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack([c.to_numpy(float) for c in columns], 1)))

    return rows.select(key, held_out(key).alias("held_out"), score(*names).alias("score"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and verdict of every document."""
    scored = score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
