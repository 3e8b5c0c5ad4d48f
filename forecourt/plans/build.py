"""Build and publish the model for one raw batch.

Every table is computed once and read back by its downstream tables. The ``stage_counts`` table is truncated
first and written last, so it acts as a completion marker: after an interrupted build, readers reject the
partially replaced tables until a rerun has finished.
"""

from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import asdict, fields

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull, lit

from forecourt.model import observations, prices
from forecourt.model.settings import DEFAULT_SETTINGS, ModelSettings
from forecourt.model.tables import MODEL_TABLES, TABLE_INPUTS, MarketModel
from forecourt.operators.groups import SkewSplit, find_hot_keys, split_by_skew
from forecourt.operators.joins import union_by_name
from forecourt.plans.ingest import open_batch
from forecourt.runtime import scratch
from forecourt.runtime.parallel import in_parallel
from forecourt.sources import feeds
from forecourt.sources.batches import (
    BatchError,
    RawBatch,
    utc_now,
    timestamp_ntz_literal,
)
from forecourt.sources.feeds import BATCH_ID
from forecourt.sources.namespace import Namespace

STAGE_COUNTS_TABLE = "stage_counts"
BATCH_DIMENSION = "dim_batch"
FACT_VIEWS = {
    "fact_prices": "conform_prices",
    "fact_municipal_sales": "conform_municipal_sales",
    "fact_registry": "conform_registry",
}

# Date columns of the large fact tables. These are partitioned by year and sorted by date, so a filter on
# ``PARTITION_YEAR`` prunes partitions, and a date filter skips files and row groups using their statistics.
PARTITION_YEAR = "partition_year"
FACT_DATE_COLUMNS = {
    "price_outliers": "obs_date",
    "weekly_prices": "week_start",
    "seller_net_volume": "month_start",
    "seller_share_rank": "month_start",
}

# The large feeds are also partitioned by year but keep their source order, since a sort would spill all their rows.
FEED_DATE_COLUMNS = {
    "conform_prices": "obs_date",
    "conform_seller_volumes": "month_start",
}


def build_model(
    namespace: Namespace,
    settings: ModelSettings = DEFAULT_SETTINGS,
    batch_id: str | None = None,
) -> DataFrame:
    """Publish the model of a batch stored in the namespace, by default the current one. Returns the stage counts."""
    return publish_model(open_batch(namespace, batch_id), namespace, settings)


def publish_model(
    raw_batch: RawBatch,
    namespace: Namespace,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Overwrite the namespace's model with one built from ``raw_batch``, adding the batch id to every row."""
    ledger_entries = _validate_batch(raw_batch)
    if namespace.has(STAGE_COUNTS_TABLE):
        namespace.publish(
            STAGE_COUNTS_TABLE,
            namespace.spark.createDataFrame(
                [], namespace.read(STAGE_COUNTS_TABLE).schema
            ),
        )

    model = MarketModel(raw_batch, settings)
    write_futures: dict[str, Future] = {}

    def build_table(table: str) -> None:
        for dependency in TABLE_INPUTS[table]:
            write_futures[dependency].result()
        rows = getattr(model, table).withColumn(BATCH_ID, lit(raw_batch.batch_id))
        if table in FEED_DATE_COLUMNS:
            stored = _write_by_year(namespace, table, rows, settings)
        else:
            stored = _publish_table(namespace, table, rows)
        model.use_stored(table, stored.drop(BATCH_ID, PARTITION_YEAR))
        if table == "conform_prices" and namespace.file_format == "parquet":
            model.municipal_prices = _group_by_municipal_year(
                namespace, model.eligible_prices
            )

    # Write independent tables concurrently; each waits only for its own dependencies.
    with ThreadPoolExecutor(len(TABLE_INPUTS)) as pool:
        for table in TABLE_INPUTS:
            write_futures[table] = pool.submit(
                inheritable_thread_target(namespace.spark)(build_table), table
            )
        namespace.publish(BATCH_DIMENSION, ledger_entries)
        for view, table in FACT_VIEWS.items():
            write_futures[table].result()
            namespace.expose(view, table)
        for future in write_futures.values():
            future.result()
    return namespace.publish(STAGE_COUNTS_TABLE, stage_counts(model).coalesce(1))


def read_published_model(namespace: Namespace) -> MarketModel:
    """Read the namespace's model from its published tables. Raises ``BatchError`` unless the last build finished."""
    last_run = (
        namespace.read(STAGE_COUNTS_TABLE).first()
        if namespace.has(STAGE_COUNTS_TABLE)
        else None
    )
    if last_run is None:
        raise BatchError(f"{namespace.name} holds no complete model; run the build")
    settings = ModelSettings(
        **{
            field.name: last_run[field.name]
            for field in fields(ModelSettings)
            if field.name in last_run
        }
    )
    model = MarketModel(open_batch(namespace, last_run["batch_id"]), settings)
    for table, stored in zip(
        MODEL_TABLES,
        in_parallel(namespace.spark, namespace.read, MODEL_TABLES),
        strict=True,
    ):
        model.use_stored(table, stored.drop(BATCH_ID, PARTITION_YEAR))
    return model


def stage_counts(model: MarketModel) -> DataFrame:
    """Return row counts per stage, from raw feed to mart, with the build's batch id, settings and timestamp."""
    stages = {
        "bronze_preco": (model.raw.rows(feeds.PRICE_SURVEY), "Price rows received"),
        "bronze_logistica_mercado": (
            model.raw.rows(feeds.SELLER_VOLUMES),
            "Declarations received",
        ),
        "silver_preco": (model.conform_prices, "Price rows in the analysis years"),
        "silver_venda_municipio": (
            model.conform_municipal_sales,
            "Municipal sales in the analysis years",
        ),
        "silver_venda_empresa": (
            model.conform_seller_volumes,
            "Declarations in the analysis years, or undated",
        ),
        "gold_mercado_uf_mes": (
            model.state_month_mart,
            "Monthly markets with a price or a volume",
        ),
        "gold_mercado_municipio_anual": (
            model.municipal_year_mart,
            "Municipal years with a price or sales",
        ),
    }
    counts = union_by_name(
        rows.agg(
            lit(stage).alias("stage"),
            count("*").alias("row_count"),
            lit(model.raw.batch_id).alias("batch_id"),
            lit(description).alias("description"),
        )
        for stage, (rows, description) in stages.items()
    )
    settings_cols = {name: lit(value) for name, value in asdict(model.settings).items()}
    return counts.withColumns(
        {"run_at": timestamp_ntz_literal(utc_now()), **settings_cols}
    )


def count_model_rows(namespace: Namespace) -> DataFrame:
    """Return each published table's row count, count of rows with enough coverage (where applicable) and batch id."""
    model = read_published_model(namespace)

    def count_table_rows(table: str, rows: DataFrame) -> DataFrame:
        covered_count = (
            count_if("enough_coverage")
            if "enough_coverage" in rows.columns
            else lit(None).cast("bigint")
        )
        return rows.agg(
            lit(table).alias("table_name"),
            count("*").alias("row_count"),
            covered_count.alias("covered_rows"),
            lit(model.raw.batch_id).alias("batch_id"),
        )

    return union_by_name(
        count_table_rows(table, rows) for table, rows in model.tables().items()
    )


def _publish_table(namespace: Namespace, table: str, rows: DataFrame) -> DataFrame:
    if table not in FACT_DATE_COLUMNS:
        return namespace.publish(table, rows)
    with_year = rows.withColumn(
        PARTITION_YEAR,
        col("year") if "year" in rows.columns else F.year(FACT_DATE_COLUMNS[table]),
    )
    return namespace.publish(
        table,
        with_year.sortWithinPartitions(PARTITION_YEAR, FACT_DATE_COLUMNS[table]),
        [PARTITION_YEAR],
    )


def _write_by_year(
    namespace: Namespace, table: str, rows: DataFrame, settings: ModelSettings
) -> DataFrame:
    date_col = FEED_DATE_COLUMNS[table]
    with_year = rows.withColumn(PARTITION_YEAR, F.year(date_col))
    namespace.publish(table, with_year.filter(isnull(date_col)), [PARTITION_YEAR])
    for year in range(settings.first_year, settings.last_year + 1):
        # Unlike a filter on the year, a date range predicate is pushed down to the scan and skips row groups.
        in_year = expr(
            f"{date_col} BETWEEN make_date({year}, 1, 1) AND make_date({year}, 12, 31)"
        )
        namespace.append_partition(
            table, with_year.filter(in_year), PARTITION_YEAR, year
        )
    return namespace.measured(table)


def _group_by_municipal_year(
    namespace: Namespace, eligible_prices: DataFrame
) -> SkewSplit:
    """Bucket the eligible prices, except those with hot keys, so that all municipal fact tables share one shuffle."""
    rows = prices.select_municipal_columns(eligible_prices)
    keys = prices.MUNICIPAL_YEAR_KEY
    non_skewed, skewed = split_by_skew(
        rows, keys, scratch.materialize(find_hot_keys(rows, keys))
    )
    return SkewSplit(
        namespace.bucketed(non_skewed, keys, observations.NATURAL_KEY), skewed
    )


def _validate_batch(raw_batch: RawBatch) -> DataFrame:
    """Fail before any write unless the batch is committed, has rows and has the required columns."""
    if raw_batch.batch_id is None:
        raise BatchError("The ledger is empty; load a batch first")
    ledger_entries = raw_batch.ledger.filter(col(BATCH_ID) == raw_batch.batch_id)
    if raw_batch.requested_id and ledger_entries.isEmpty():
        raise BatchError(f"Batch {raw_batch.batch_id} was never committed")

    def validate_feed(feed: feeds.Feed) -> None:
        rows = raw_batch.rows(feed)
        if BATCH_ID in rows.columns and rows.isEmpty():
            raise BatchError(f"Batch {raw_batch.batch_id} has no rows in {feed.table}")

    in_parallel(ledger_entries.sparkSession, validate_feed, feeds.FEEDS)
    return ledger_entries
