"""Turn a raw document table into shuffled training shards.

Low-quality texts go first, then near-copies and documents that hold benchmark
passages; what is left is mixed to the sources' weights and dealt to shards.
Every stage reads what the one before it wrote, so a stage that fails can be
run again on its own input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genrepulse.llm.common import ScratchTables, corpus_table
from genrepulse.llm.decontaminate import exact_matches, find_passages
from genrepulse.llm.mixing import mix_sources, mixed_copies, word_count
from genrepulse.llm.neardup import drop_near_duplicates
from genrepulse.llm.quality import score_quality, train_quality_model
from genrepulse.llm.sharding import shuffle_into_shards, text_bytes

#: Documents that score lower are rejected.
LEAST_QUALITY = 0.3
SHARDS = 40


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model, fitted on the labelled ones, accepts."""
    model = train_quality_model(docs, corpus_table(spark, sf_dir, "labels"))
    return score_quality(docs, model).where(F.col("score") >= LEAST_QUALITY).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of ten words that a benchmark item has."""
    found = find_passages(docs, corpus_table(spark, sf_dir, "benchmark"))
    return found.where(F.size(exact_matches(F.col("matches"))) == 0).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their share of words."""
    mixed = mix_sources(docs, "source", word_count(F.col("text")), key=["doc_id"])
    return mixed_copies(mixed, "text", whole=True).select(docs.columns)


def deal_to_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every row with its shard and its place there, in random order."""
    return shuffle_into_shards(docs, SHARDS, text_bytes(F.col("text")) + 16)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicates", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_to_weights),
    ("sharding", deal_to_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each but the last writes its result."""
    scratch = ScratchTables(spark, "corpus-pipeline")
    docs = corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = scratch.write(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
