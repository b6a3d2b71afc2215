"""From raw documents to token shards: filter, deduplicate, decontaminate, mix, encode.

Each stage takes (spark, docs, tables_dir) and returns what the next one reads.
``run`` writes every stage's result to the shared checkpoint folder, so a stage
is never computed twice and a lost executor costs only its own tasks. Tables that
a stage needs only on the way are removed once its result is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from costlens.llm import decontamination, jobs, mixing, quality, simhash
from costlens.llm.common import shared_folder, temporary_tables


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that break no quality rule."""
    return quality.keep_good_documents(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.FINGERPRINT_BITS)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_contaminated(docs, jobs.table(spark, tables_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or thinned so that sources reach their target weights."""
    return mixing.mix_sources(docs)


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token shards of the corpus; returns where each document stands in them."""
    return jobs.stored_tokens(docs)


STAGES = [
    ("quality_rules", good_quality),
    ("near_duplicates", one_of_each),
    ("decontamination", without_benchmark),
    ("source_mix", mixed),
    ("token_shards", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = jobs.table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = shared_folder(spark, name)
        with temporary_tables(spark):
            result = stage(spark, docs, tables_dir)
            result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
