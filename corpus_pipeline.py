"""Turn raw documents into sharded training data with five stages from ``forecourt.llm``.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full output
of the previous stage. All but the last preserve the input columns. Empty input produces empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession

from forecourt.llm import (
    decontamination,
    language,
    mixing,
    near_duplicates,
    queries,
    sharding,
)
from forecourt.runtime import scratch
from forecourt.runtime.workload import spread
from forecourt.sources.parquet import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language profiles on labelled documents and drop texts that are null, have no letters or match no profile."""
    docs = spread(docs)
    return language.filter_by_language_score(docs, language.fit_language_profiles(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of exact duplicates, near duplicates or repeated rows."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        spread(docs), read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to the training mix. Null counts as its own source."""
    return mixing.sample_mix(docs, queries.TRAINING_MIX)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row, including duplicates, a ``shard`` and its own ``slot``."""
    return sharding.shard_documents(docs, queries.SHARDS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.materialize(stage(spark, docs, sf_dir))
    return docs
