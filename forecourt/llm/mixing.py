"""Mix sources to target weights using capped water-filling.

A word budget is allocated to sources by weight, with each source capped at a maximum number of epochs. The excess
from capped sources is redistributed to the others until none exceeds its cap. Each source then contributes all its
documents for every full epoch, and a seeded sample of them for the remaining fractional epoch.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    regexp_count,
    sequence,
    spark_partition_id,
    try_divide,
    when,
    xxhash64,
)

from forecourt.llm.frames import (
    hash_bin,
    with_exclusive_prefix_sum,
    unwrap_rows,
    wrap_rows,
)
from forecourt.operators.joins import lookup_join, salted_lookup
from forecourt.runtime import scratch
from forecourt.runtime.literals import create_local_dataframe

Weighting = Callable[[DataFrame], DataFrame]
"""Adds ``weight`` to a DataFrame with one row per ``source`` and its ``source_size``."""

BROADCAST_BYTES = 8 << 20


@dataclass(frozen=True)
class MixSettings:
    """Settings for mixing sources.

    ``budget`` times the corpus word count is allocated by ``weighting``, with each source capped at ``max_epochs``
    times its own word count.
    """

    weighting: Weighting
    budget: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_epochs < 0:
            raise ValueError("budget and max_epochs cannot be negative")


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Return a weighting that looks up weights by source name, falling back to ``default``."""

    def add_weights(sources: DataFrame) -> DataFrame:
        lookup = create_local_dataframe(
            sources.sparkSession, weights.items(), "source string, weight double"
        )
        return lookup_join(sources, lookup, ["source"]).fillna({"weight": default})

    return add_weights


def cyclic_weights(pattern: Sequence[float]) -> Weighting:
    """Return a weighting that cycles through ``pattern`` over the sources in code-point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        order = asc_nulls_last("source")
        partitioned = scratch.materialize(
            sources.repartitionByRange(order).withColumn("range", spark_partition_id())
        )
        indexed = with_exclusive_prefix_sum(
            partitioned, "place", lit(1), [], col("range"), [order]
        )
        weight = lit([float(value) for value in pattern])[
            (col("place") % len(pattern)).cast("int")
        ]
        return indexed.withColumn("weight", weight).drop("range", "place")

    return add_weights


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace. Returns 0 for null."""
    return coalesce(regexp_count(text, lit(r"\S+")), lit(0)).cast("long")


def mix_sources(docs: DataFrame, settings: MixSettings) -> DataFrame:
    """Compute how many times each document appears in the mix.

    Adds ``size`` (the document's word count), ``source_size`` and ``target`` (its source's actual and target word
    counts), ``taken`` (size times repeats) and ``repeats``. A source's sampled word count is within half a document
    of its target, and no document is repeated more than ``max_epochs`` rounded up. Sampling depends only on the seed,
    ``doc_id`` and ``text``, so it is deterministic and duplicate rows are sampled together as one document.

    A null source is treated like any other, and a null text has size 0. A source with no words or no positive weight
    has target 0 and is not sampled. If the budget exceeds the combined caps, every weighted source is at its cap.
    """
    size_cols = {name: col(name) for name in ("size", "source_size", "target")}
    return unwrap_rows(
        _plan_mix(docs, settings),
        **size_cols,
        taken=col("repeats") * col("size"),
        repeats=col("repeats")
    )


def sample_mix(docs: DataFrame, settings: MixSettings) -> DataFrame:
    """Return each row, unchanged, repeated the number of times computed by ``mix_sources``."""
    sampled = _plan_mix(docs, settings).filter("repeats > 0")
    return unwrap_rows(
        sampled.withColumn("epoch", explode(sequence(lit(1), "repeats")))
    )


def allocate_capped_targets(
    sources: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Add each source's ``target``: its weight times a common water-filling level, or its cap if that is lower.

    Each iteration clamps the sources that have reached their cap and raises the level to redistribute the remaining
    budget. Only aggregates are collected to the driver, so this scales to any number of sources.
    """
    cap = col("source_size") * float(max_epochs)
    weight = greatest(col("weight").cast("double"), lit(0.0))
    level, prev_num_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (cap <= weight * level)
        num_capped, capped_size, uncapped_weight, total_size = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, col("source_size")).otherwise(0)),
            F.sum(when(~is_capped, weight)),
            F.sum("source_size"),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", least(cap, weight * level))
        level = max(
            level, (budget * total_size - max_epochs * capped_size) / uncapped_weight
        )
        prev_num_capped = num_capped


def _plan_mix(docs: DataFrame, settings: MixSettings) -> DataFrame:
    sample_hash = xxhash64(lit(settings.seed), "doc_id", "text")
    rows = wrap_rows(
        docs, source=col("source"), size=word_count(col("text")), draw=sample_hash
    )
    draws = rows.groupBy("source", "draw").agg(
        F.sum("size").alias("size"), count("*").alias("n")
    )
    draws = scratch.materialize(draws)
    sizes = draws.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.sum("n").alias("n")
    )
    targets = allocate_capped_targets(
        scratch.materialize(settings.weighting(sizes)),
        settings.budget,
        settings.max_epochs,
    )
    plan = scratch.materialize(_with_sampling_cutoff(targets, draws))

    # Broadcast the plan to avoid shuffling the texts. If it is too large, use a salted join to handle skewed sources.
    plan_bytes = (
        plan.agg(F.sum(coalesce(octet_length("source"), lit(0)) + 64)).first()[0] or 0
    )
    if plan_bytes <= BROADCAST_BYTES:
        joined = lookup_join(rows, broadcast(plan), ["source"])
    else:
        joined = salted_lookup(rows, plan, ["source"], "n")
    return joined.withColumn("repeats", expr("epochs + if(draw <= last_draw, 1, 0)"))


def _with_sampling_cutoff(targets: DataFrame, draws: DataFrame) -> DataFrame:
    """Add the number of full ``epochs`` and ``last_draw``, the highest ``draw`` sampled for the fractional epoch."""
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    plan = targets.withColumns(
        {"epochs": epochs, "rest": col("target") - epochs * col("source_size")}
    )
    cumulative = with_exclusive_prefix_sum(
        draws.drop("n"), "ahead", col("size"), ["source"], hash_bin("draw"), ["draw"]
    )
    sampled = salted_lookup(
        cumulative, plan.select("source", "n", "rest"), ["source"], "n"
    ).filter("ahead + size / 2 < rest")
    return lookup_join(
        plan,
        sampled.groupBy("source").agg(F.max("draw").alias("last_draw")),
        ["source"],
    )
