"""Named ``(spark, data_dir)`` entry points that run each operator on a full table with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, get, lit, octet_length, size

from forecourt.llm import (
    decontamination,
    language,
    line_dedup,
    mixing,
    near_duplicates,
    search,
    sharding,
    token_counts,
    token_files,
    toxicity,
)
from forecourt.llm.similarity import SimilaritySettings
from forecourt.runtime import scratch
from forecourt.runtime.workload import spread
from forecourt.sources.parquet import read_table

TRAINING_MIX = mixing.MixSettings(
    mixing.cyclic_weights([5, 2, 1]), budget=1.5, max_epochs=2
)
CONTEXT_TOKENS = 512
SHARDS = 40


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the held-out third."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(3, 1)
    model = toxicity.fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    mixed = mixing.mix_sources(_read_documents(spark, data_dir), TRAINING_MIX)
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "repeats", "source"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours by inner product, excluding itself, of each vector with an id divisible by 50."""
    vectors = search.quantize(read_table(spark, data_dir, "embeddings"))
    return search.top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def token_stream(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset, token count and checksum."""
    output_dir = scratch.new_scratch_path(spark, "tokens")
    tokenizer_path = _tokenizer(tokenizer_dir, "word_bpe_49k.json")
    token_files.write_token_files(
        read_table(spark, data_dir, "documents"), output_dir, tokenizer_path, end_id=1
    )
    stream = token_files.read_token_files(spark, output_dir)
    return stream.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing row counts and co-locating identical texts."""
    entries = _read_documents(spark, data_dir).select(
        "doc_id",
        (_text_bytes() + 16).alias("size"),
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
        lit("rows").alias("law"),
        sharding.text_group_key().alias("group"),
    )
    sharded = sharding.shard_documents(entries, SHARDS, col("group"))
    return sharded.drop("group").withColumn("grown_shard", lit(None).cast("int"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles fitted without the held-out fifth."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(5, 0)
    predictions = language.identify_languages(
        docs, language.fit_language_profiles(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the model's context length."""
    counted = token_counts.count_tokens(
        _read_documents(spark, data_dir), _tokenizer(tokenizer_dir, "byte_bpe_50k.json")
    )
    over_limit = col("n_tokens") > CONTEXT_TOKENS
    return counted.select(
        "doc_id",
        _text_bytes().alias("n_bytes"),
        "n_tokens",
        over_limit.alias("over_limit"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and report the lines removed from each document."""
    cleaned = line_dedup.deduplicate_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id",
        "text",
        "n_lines",
        size("removed_lines").alias("n_removed"),
        "removed_lines",
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using 4-word shingles and a Jaccard similarity threshold of 0.85."""
    similarity = SimilaritySettings(width=4, threshold=0.85)
    grouped = near_duplicates.group_near_duplicates(
        read_table(spark, data_dir, "documents"), similarity
    )
    return grouped.select("doc_id", "n_shingles", "component_id")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of leaked benchmark items, and best match with its span."""
    leaks = decontamination.find_leaks(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    best_match = [
        get("leaks", 0)[field].alias(field) for field in ("item_id", "start", "end")
    ]
    similarity = coalesce(get("leaks", 0)["similarity"], lit(0.0)).alias("similarity")
    return leaks.select(
        "doc_id",
        "contaminated",
        size("leaks").alias("n_items"),
        similarity,
        *best_match
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "documents"))


def _in_fold(num_folds: int, number: int) -> Column:
    """Return whether a document is in fold ``number``. Documents with a null id belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        number
    )


def _text_bytes() -> Column:
    return coalesce(octet_length("text"), lit(0)).cast("long")


def _tokenizer(tokenizer_dir: str | None, name: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
