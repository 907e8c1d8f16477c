"""From raw documents to sampled token ids, in five stages.

Each stage takes the documents that the one before kept. All but the last
return the columns of `documents`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from seclake.llm import mixing, piece_sampling, quality_rules, simhash, suffix_dedup
from seclake.llm.columns import read_table
from seclake.session import checkpoint_root


def reject_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that a quality rule rejects."""
    return quality_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return simhash.keep_one_of_each(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that repeat across or within documents from their texts."""
    return suffix_dedup.drop_repeated_passages(docs)


def mix_domains(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and drop documents so that domains meet their target shares."""
    return mixing.mix_documents(docs, read_table(spark, data_dir, "labels"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sampled segmentations of every document, as token ids."""
    return piece_sampling.sample_segmentations(docs, piece_sampling.default_model())


STAGES = [
    ("quality rules", reject_poor),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("mixing", mix_domains),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages; each result is saved before the next stage reads it."""
    folder = f"{checkpoint_root(spark)}/seclake/corpus/{uuid.uuid4().hex}"
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
