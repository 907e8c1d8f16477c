"""Toxicity scores from gradient-boosted trees over a few dense features.

The lexicon is learned: it holds the words and beginnings of words that toxic
training texts have far more often than others, in whatever language they are.
A beginning covers the endings that insults take; one that harmless words share
does not stand out and stays away. Isotonic
regression on texts that the trees have not seen turns their output into
probabilities.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seclake.llm.columns import cut_lineage, read_table
from seclake.llm.labelled import held_out, one_row_per_key, training_keys

#: Letters that a beginning has at least; shorter words count whole.
BEGINNING = 4
#: Second-person words of English, German, French and Spanish.
YOU = frozenset(("you", "your", "yours", "yourself", "du", "dich", "dir", "dein", "deine", "ihr", "euch", "tu", "te", "toi", "ton", "ta", "vous", "votre", "ti", "tus", "usted"))
#: Lexicon entries: at most so many, each in this share of toxic texts, and so many times as frequent there as in others.
#: Chosen by how well texts of one part of the training rows are told apart after fitting on the others.
ENTRIES, LEAST_SHARE, LIFT = 2000, 0.003, 16.0
THRESHOLD = 0.5


def _words(text: str | None) -> list[str]:
    """Lower-case runs of letters."""
    return re.findall(r"[^\W\d_]+", (text or "").lower())


def _beginnings(word: str) -> list[str]:
    return [word[:n] for n in range(min(BEGINNING, len(word)), len(word) + 1)]


def learn_lexicon(known: DataFrame) -> set[str]:
    """Words and beginnings of words that mark toxic texts, from rows (text, label)."""
    @F.pandas_udf("array<string>")
    def entries_of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: list({entry for word in set(_words(text)) for entry in _beginnings(word)}))

    entries = known.select("label", F.explode(entries_of("text")).alias("entry"))
    totals = known.agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("other")).first()
    counts = entries.groupBy("entry").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("other"))
    lift = F.col("toxic") * ((totals.other or 0) + 1) / ((F.col("other") + 1) * ((totals.toxic or 0) + 1))
    found = counts.where((F.col("toxic") >= F.lit(3 + LEAST_SHARE * (totals.toxic or 0))) & (lift >= LIFT)).orderBy(F.desc("toxic"), "entry").limit(ENTRIES)
    return {row.entry for row in found.collect()}


def features_of(text: Column, lexicon: set[str]) -> dict[str, Column]:
    """Null and empty texts have all zeros."""
    t = F.coalesce(text, F.lit(""))
    share = lambda pattern: F.regexp_count(t, F.lit(pattern)) / F.greatest(F.length(t), F.lit(1))

    @F.pandas_udf("hits double, density double, kinds double, aimed double")
    def hits_in(texts: pd.Series) -> pd.DataFrame:
        rows, listed = [], {}
        for words in map(_words, texts):
            for word in set(words).difference(listed):
                listed[word] = not lexicon.isdisjoint(_beginnings(word))
            hits = [i for i, word in enumerate(words) if listed[word]]
            aimed = sum(not YOU.isdisjoint(words[max(0, i - 3):i + 4]) for i in hits)
            rows.append((len(hits), len(hits) / max(1, len(words)), len({words[i] for i in hits}), aimed))
        return pd.DataFrame(rows, columns=["hits", "density", "kinds", "aimed"], dtype=float)

    return {
        "lexicon": hits_in(t),
        "capitals": share(r"\p{Lu}"), "marks": share("[!?]"), "disguised": share(r"\p{L}[0-9@$*!#]+\p{L}"),
    }


def score_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", key: str = "doc_id", text: str = "text") -> DataFrame:
    """key, held_out and score (0 to 1, higher for label 1) of every row of `docs`.

    Fits on at most `TRAINING_ROWS` labelled rows, one a key, outside the held-out part:
    four in five for the trees, the rest for the calibration. Only the text
    enters a score. Without both labels among them all scores are 0.
    """
    wanted = cut_lineage(training_keys(labels, label, key))
    texts = docs.select(key, F.coalesce(text, F.lit("")).alias("text")).join(F.broadcast(wanted), key)
    known = cut_lineage(one_row_per_key(texts, key, "text", "label"))
    if known.select("label").distinct().count() < 2:
        return docs.select(key, held_out(key).alias("held_out"), F.lit(0.0).alias("score"))
    lexicon = learn_lexicon(known)

    def vectors(df: DataFrame, *columns: str) -> DataFrame:
        features = features_of(F.col("text"), lexicon)
        rows = df.select(*columns, *[c.alias(name) for name, c in features.items()]).select("*", "lexicon.*").drop("lexicon")
        inputs = [name for name in rows.columns if name not in columns]
        return VectorAssembler(inputCols=inputs, outputCol="features").transform(rows).select(*columns, "features")

    train = cut_lineage(vectors(known.select("label", "text", (F.pmod(F.xxhash64("text"), F.lit(5)) == 0).alias("later")), "label", "later"))
    trees = GBTClassifier(maxDepth=3, maxIter=15, stepSize=0.3, seed=1).fit(train.where("not later"))
    raw = lambda df: trees.transform(df).withColumn("raw", vector_to_array("probability")[1])
    steps = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="p").fit(raw(train).where("later").select("raw", "label"))
    rows = vectors(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), "key")
    scored = steps.transform(raw(rows).select("key", "raw"))
    # The steps of the calibration tie many texts; a small part of the trees' own output keeps their order.
    score = (0.98 * F.col("p") + 0.02 * F.col("raw")).alias("score")
    return scored.select(F.col("key").alias(key), score).select(key, held_out(key).alias("held_out"), "score")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    scored = score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
