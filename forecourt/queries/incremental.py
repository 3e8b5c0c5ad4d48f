"""Incremental and streaming jobs, each run from empty state over all the data in the input directory."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.model import registry
from forecourt.model.prices import MARKET_KEY, MUNICIPAL_WEEK_KEY
from forecourt.plans import outlet_history
from forecourt.plans.price_refresh import MonthlyPriceFact
from forecourt.queries.model import open_model
from forecourt.runtime import scratch
from forecourt.sources.batches import list_committed_batch_ids
from forecourt.sources.feeds import OUTLET_REGISTRY, PRICE_SURVEY, SELLER_VOLUMES, Feed
from forecourt.sources.parquet import open_batch, table_path
from forecourt.streaming.concentration import MarketConcentration
from forecourt.streaming.intake import PriceIngestion
from forecourt.streaming.job import stream_feed
from forecourt.streaming.weekly import WeeklyPrices


def _read_feed_stream(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return stream_feed(spark, feed, table_path(data_dir, feed.table))


def _materialize_lookup_tables(
    spark: SparkSession, data_dir: str, *tables: str
) -> list[DataFrame]:
    """Materialize the model's lookup tables once so every load or micro-batch can reuse them."""
    return [
        scratch.materialize(df)
        for df in open_model(spark, data_dir).tables(tables).values()
    ]


def registry_batch_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outlets added, removed or changed between consecutive registry snapshots."""
    raw_batch = open_batch(spark, data_dir)
    history = raw_batch.history(OUTLET_REGISTRY)
    return outlet_history.diff_batches(
        registry.parse_registry(history),
        list_committed_batch_ids(history, raw_batch.ledger),
    )


def upsert_outlets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every committed registry batch into one outlet table, and return it."""
    table = outlet_history.OutletTable(
        spark, scratch.new_scratch_path(spark, "outlets")
    )
    return table.catch_up(open_batch(spark, data_dir))


def incremental_price_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the monthly fact table from the price survey in half-yearly loads, and return the table."""
    lookups = _materialize_lookup_tables(
        spark, data_dir, "dim_municipality", "product_rules"
    )
    fact = MonthlyPriceFact(scratch.new_scratch_path(spark, "monthly_prices"), *lookups)
    return fact.apply_by_half_year(
        open_batch(spark, data_dir).rows(PRICE_SURVEY)
    ).select(
        *MARKET_KEY,
        "observations",
        "outlets",
        "municipalities",
        "median_price",
        "spread",
        "refreshed_by"
    )


def stream_price_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the price survey into a typed table with quality flags, and return the counts per source file."""
    job = PriceIngestion(
        scratch.new_scratch_path(spark, "intake"),
        *_materialize_lookup_tables(spark, data_dir, "product_rules")
    )
    return job.catch_up(_read_feed_stream(spark, data_dir, PRICE_SURVEY))


def stream_weekly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the price survey into weekly aggregates per municipality, and return them."""
    lookups = _materialize_lookup_tables(
        spark, data_dir, "dim_municipality", "product_rules"
    )
    job = WeeklyPrices(scratch.new_scratch_path(spark, "weekly_prices"), *lookups)
    return job.catch_up(_read_feed_stream(spark, data_dir, PRICE_SURVEY)).select(
        *MUNICIPAL_WEEK_KEY,
        "observations",
        "outlets",
        "median_price",
        "mean_price",
        "min_price",
        "max_price"
    )


def stream_market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the declarations into seller balances and concentration metrics, and return the metrics per market."""
    job = MarketConcentration(
        scratch.new_scratch_path(spark, "concentration"),
        *_materialize_lookup_tables(spark, data_dir, "product_rules")
    )
    return job.catch_up(_read_feed_stream(spark, data_dir, SELLER_VOLUMES)).drop(
        "leader_share_pct"
    )
