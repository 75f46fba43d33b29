"""From raw documents to training shards, stage by stage.

Each stage takes the documents that the one before kept, and every decision of
a stage takes effect: what it rejects is gone for the next.

Null and empty texts are no reason to fail or to reject: they pass the first three
stages. Rows that repeat a text with words are near duplicates, of which
one stays; the mix takes rows of one doc_id together. Columns that the stages
don't know are kept, and an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from timeclock.llm import decontamination, near_duplicates, queries, sharding, toxicity
from timeclock.llm.store import stored
from timeclock.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model of the labelled ones doesn't take for toxic."""
    documents, labels = (spark.read.parquet(table_path(sf_dir, name)) for name in ("documents", "labels"))
    return toxicity.without_toxic(docs, queries.toxicity_model(documents, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth are benchmark passages."""
    return decontamination.without_benchmark(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the target mix of lengths, languages and sources, repeated where a second epoch is due."""
    return queries.mixed_documents(docs).select(docs.columns)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the shard that each goes to."""
    return sharding.assign_shards(docs, queries.SHARD_BYTES)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("mixing sources", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written before the next one reads it."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
