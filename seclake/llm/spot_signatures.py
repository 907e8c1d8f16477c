"""Document fingerprints from spot signatures.

The words between two common words (articles, prepositions and the like) form
a chain, and the set of a text's chains is its fingerprint. Common words are
everywhere in running text and almost absent from menus and tables, so the
chains follow the prose and small edits change few of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seclake.llm.columns import bind, cut_lineage
from seclake.llm.components import connected_components

#: Function words of English, German, French and Spanish.
COMMON = (
    "a an and are as at be by for from he in is it of on or she that the this to was were with "
    "auf das dem den der des die ein eine im ist mit nicht und von zu "
    "au aux ce dans des du elle est et il la le les ne par pas pour que qui sur un une "
    "al con de del el en es las los no por se su una y"
)
SIMILARITY = 0.8


def _one_of(words: list[str]) -> str:
    """A pattern for any of the words, grouped by first letter so that most fail at once."""
    ends: dict[str, list[str]] = {}
    for word in words:
        ends.setdefault(word[0], []).append(word[1:])
    return "|".join(f"{first}(?:{'|'.join(rest)})" for first, rest in ends.items())


def signatures(text: Column) -> Column:
    """The distinct chains of a text as sorted 32-bit names.

    A text without any has its distinct words instead, and one without words
    the whole text, so equal texts have equal fingerprints. Null counts as
    empty.
    """
    t = F.coalesce(text, F.lit(""))
    words = F.regexp_replace(F.concat(F.lit(" "), F.lower(t), F.lit(" ")), r"[^\p{L}]+", " ")
    parts = F.split(F.regexp_replace(words, f" (?:{_one_of(sorted(set(COMMON.split())))})(?= )", "|"), r"\|")
    names = lambda found: F.array_distinct(F.transform(found, lambda chain: F.hash(chain)))
    chains = bind(parts, lambda p: F.array_remove(F.slice(p, 2, F.size(p)), " "))
    plain = F.array_remove(F.split(words, " "), "")
    return F.sort_array(bind(chains, lambda c: F.when(F.size(c) > 0, names(c)).otherwise(
        bind(plain, lambda w: F.when(F.size(w) > 0, names(w)).otherwise(F.array(F.hash(t)))))))


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two fingerprints, 0 to 1."""
    shared = F.size(F.array_intersect(a, b))
    return shared / (F.size(a) + F.size(b) - shared)


def similar_groups(prints: DataFrame, key: str = "doc_id", similarity: float = SIMILARITY) -> DataFrame:
    """(key, group_id) for rows (key, signatures): the smallest key that chains
    of fingerprints of at least the given similarity reach.

    Equal fingerprints are compared once. Sets are compared only if their
    lengths allow the similarity, and only if they share one of their rarest
    signatures: of n, one among the n - ceil(similarity * n) + 1 rarest has to
    be shared. No pair is missed, and frequent chains bring nobody together.
    """
    rows = cut_lineage(prints.select(key, "signatures", F.xxhash64("signatures").alias("set")))
    sets = rows.groupBy("set").agg(F.first("signatures").alias("signatures"), F.min(key).alias("least"))
    spread = sets.select("set", F.explode("signatures").alias("signature"))
    ranked = spread.join(spread.groupBy("signature").agg(F.count("*").alias("n")), "signature").groupBy("set").agg(
        F.sort_array(F.collect_list(F.struct("n", "signature"))).alias("rare"))
    size = F.size("rare")
    first = ranked.select("set", size.alias("size"), F.explode(F.slice("rare", 1, size - F.ceil(similarity * size).cast("int") + 1)).alias("r"))
    first = first.select("set", "size", "r.signature")
    a, b = first.alias("a"), first.alias("b")
    fits = (F.col("a.size") >= F.col("b.size") * similarity) & (F.col("a.size") <= F.col("b.size"))
    pairs = a.join(b, (F.col("a.signature") == F.col("b.signature")) & fits & (F.col("a.set") != F.col("b.set"))).select(
        F.col("a.set").alias("a"), F.col("b.set").alias("b")).distinct()
    full = pairs.join(sets.select(F.col("set").alias("a"), F.col("signatures").alias("x")), "a").join(
        sets.select(F.col("set").alias("b"), F.col("signatures").alias("y")), "b")
    groups = connected_components(full.where(likeness(F.col("x"), F.col("y")) >= similarity).select("a", "b"))
    rooted = sets.join(groups, sets.set == groups.node, "left").select("set", "least", F.coalesce("component", "set").alias("root"))
    ids = rooted.groupBy("root").agg(F.min("least").alias("group_id"))
    return rows.join(rooted.join(ids, "root").select("set", "group_id"), "set").select(key, "group_id")
