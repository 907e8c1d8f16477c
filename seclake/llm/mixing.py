"""Mixing a corpus to target shares when only some documents have a label.

A classifier learned from the labelled table gives every document its chance
of belonging to each domain. Each document then gets a rate, the number of
times it should appear, such that the expected tokens of every domain meet
their target. Rates solve a least-squares problem with nonnegative unknowns by
projected gradient steps. A step needs only the gap of every domain, one small
aggregate, and since a document's rate depends on its chances and these gaps
alone, the gaps are the whole solution: rates are computed where documents are
read, without a join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seclake.llm.columns import bind, cut_lineage, read_table, text_name
from seclake.llm.labelled import training_keys

BINS = 10
STEPS = 40
CLOSE = 1e-4
#: Weight of keeping rates near one against meeting the targets.
CALM = 0.02
#: Counted per text; what they say about a domain is learned from the labels.
SIGNS = {
    "capitals": r"\p{Lu}", "marks": "[!?]", "symbols": "[#*$%&|<>]", "digits": "[0-9]",
    "insults": r"\b(?:clown|disgusting|idiot|loser|moron|pathetic|scum|stupid|trash|worthless)",
}

#: Shares of tokens after mixing, by what the labels table says of a text.
DOMAINS = ("good", "poor", "toxic")
TARGETS = {"good": 0.92, "poor": 0.02, "toxic": 0.06}


def domain_of_labels(labels: DataFrame) -> DataFrame:
    """Number of the domain in DOMAINS for every labelled document."""
    domain = F.when(F.col("toxic") == 1, 2).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 0)
    return labels.select("doc_id", domain.alias("domain"))


def sign_bins(text: Column) -> Column:
    """One bin (0 to BINS - 1) for every sign, by the logarithm of its rate; null counts as empty."""
    t = F.coalesce(text, F.lit(""))
    rate = lambda pattern: 2000 * F.regexp_count(t, F.lit(pattern)) / (F.length(t) + 100)
    return F.array(*[F.least(F.ceil(F.log2(1 + rate(p))), F.lit(BINS - 1)).cast("int") for p in SIGNS.values()])


def token_count(text: Column) -> Column:
    """Words of the text, as the size that targets are about."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))


@dataclass
class Mix:
    """`evidence[domain][sign][bin]` are log-likelihoods; `gaps` has a vector for every step taken."""

    priors: Sequence[float]
    evidence: Sequence[Sequence[Sequence[float]]]
    shares: Sequence[float] = ()
    gaps: list[list[float]] = field(default_factory=list)

    def chances(self, bins: Column) -> Column:
        """Posterior chance of every domain, to three decimals."""
        logs = F.array(*[sum((F.get(F.array(*map(F.lit, table)), F.get(bins, i)) for i, table in enumerate(tables)), F.lit(prior))
                         for prior, tables in zip(self.priors, self.evidence)])
        odds = bind(logs, lambda ls: F.transform(ls, lambda x: F.exp(x - F.array_max(ls))))
        return bind(odds, lambda os: F.transform(os, lambda x: F.round(x / F.aggregate(os, F.lit(0.0), lambda a, b: a + b), 3)))

    def rate(self, chances: Column) -> Column:
        """Times that a document with these chances should appear."""
        pulls = F.array(*[F.array(*[F.lit(gap / max(share, 1e-6)) for gap, share in zip(gaps, self.shares)]) for gaps in self.gaps]) if self.gaps else F.array().cast("array<array<double>>")
        pull = lambda step: F.aggregate(F.zip_with(chances, step, lambda p, g: p * g), F.lit(0.0), lambda a, b: a + b)
        return F.aggregate(pulls, F.lit(1.0), lambda r, step: F.greatest(F.lit(0.0), r - (pull(step) + CALM * (r - 1)) / (1 + CALM)))


def fit_mix(profiles: DataFrame, labelled: DataFrame, targets: Sequence[float], key: str = "doc_id") -> Mix:
    """Fit on `profiles` (key, bins, tokens) and `labelled` (key, domain: 0, 1, ...).

    The classifier learns from at most `labelled.TRAINING_ROWS` rows; tokens
    are counted over all. Without labels every domain is equally likely and
    without tokens every rate is one.
    """
    known = profiles.join(training_keys(labelled, "domain", key), key)
    counts = known.select("label", F.posexplode("bins").alias("sign", "bin")).groupBy("label", "sign", "bin").count().collect()
    seen = {(int(row.label), row.sign, row.bin): row["count"] for row in counts}
    rows = [sum(n for (d, sign, _), n in seen.items() if d == domain and sign == 0) for domain in range(len(targets))]
    mix = Mix([log((n + 1) / (sum(rows) + len(rows))) for n in rows],
              [[[log((seen.get((domain, sign, b), 0) + 0.5) / (n + 0.5 * BINS)) for b in range(BINS)] for sign in range(len(SIGNS))]
               for domain, n in enumerate(rows)])
    # Texts with equal bins have equal rates, so the steps run over one row for each.
    cells = profiles.groupBy("bins").agg(F.sum("tokens").alias("tokens"))
    cells = cut_lineage(cells.select(mix.chances(F.col("bins")).alias("p"), "tokens").groupBy("p").agg(F.sum("tokens").alias("tokens")))

    def totals() -> list[float]:
        weight = F.col("tokens") * mix.rate(F.col("p"))
        return [float(x or 0) for x in cells.agg(*[F.sum(weight * F.get("p", F.lit(k))) for k in range(len(targets))]).first()]

    whole = sum(first := totals())
    if not whole:
        return mix
    mix.shares = [x / whole for x in first]
    now = mix.shares
    while len(mix.gaps) < STEPS:
        mix.gaps.append([share - target for share, target in zip(now, targets)])
        before, now = now, [x / whole for x in totals()]
        if max(abs(a - b) for a, b in zip(before, now)) < CLOSE:
            break
    return mix


def copies(rate: Column, name: Column) -> Column:
    """A whole number with `rate` as its mean over documents, fixed by the row's name."""
    return F.floor(rate + F.pmod(F.xxhash64(name), F.lit(1 << 20)) / (1 << 20)).cast("int")


def profile(docs: DataFrame, *others: str, text: str = "text") -> DataFrame:
    return cut_lineage(docs.select("doc_id", *others, text_name("doc_id", text).alias("name"), sign_bins(F.col(text)).alias("bins"), token_count(F.col(text)).alias("tokens")))


def mix_documents(docs: DataFrame, labels: DataFrame, targets: Mapping[str, float] = TARGETS) -> DataFrame:
    """The rows of `docs`, each as often as its rate says; most appear once."""
    mix = fit_mix(profile(docs), domain_of_labels(labels), [targets[d] for d in DOMAINS])
    times = copies(bind(mix.chances(sign_bins(F.col("text"))), mix.rate), text_name("doc_id", "text"))
    return docs.select(F.struct("*").alias("row"), F.explode(F.array_repeat(F.lit(0), times))).select("row.*")


def document_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance of every domain, rate and copies for every document, so that the
    expected tokens of good, poor and toxic texts meet their targets."""
    profiles = profile(read_table(spark, data_dir, "documents"), "source")
    mix = fit_mix(profiles, domain_of_labels(read_table(spark, data_dir, "labels")), [TARGETS[d] for d in DOMAINS])
    rated = profiles.withColumn("p", mix.chances(F.col("bins"))).withColumn("rate", mix.rate(F.col("p")))
    return rated.select("doc_id", "source", F.col("tokens").cast("long").alias("n_tokens"), *[F.get("p", F.lit(k)).alias(f"p_{d}") for k, d in enumerate(DOMAINS)],
                        "rate", copies(F.col("rate"), F.col("name")).alias("copies"))
