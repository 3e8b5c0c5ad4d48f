"""Incrementally refresh the monthly price fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, format_string, lit, year

from forecourt.functions.dates import half_year, month_start
from forecourt.model import observations, prices
from forecourt.model.settings import DEFAULT_SETTINGS, ModelSettings
from forecourt.runtime import scratch, storage
from forecourt.sources.feeds import LOADED_AT
from forecourt.sources.versions import AppendLog

_FACT_SCHEMA = """month_start date, state string, product string, observations bigint, outlets bigint,
    municipalities bigint, median_price decimal(20,3), mean_price double, p10_price decimal(20,3),
    p90_price decimal(20,3), spread decimal(20,3), refreshed_by string"""


class MonthlyPriceFact:
    """The result of ``prices.aggregate_state_month`` over all loads so far, stored partitioned by month.

    A late-arriving row can supersede an earlier one during deduplication, so each month affected by a load is
    recomputed from all of its stored rows. Other months are neither read nor written. Load ids must sort
    chronologically.
    """

    def __init__(
        self,
        path: str,
        municipalities: DataFrame,
        product_rules: DataFrame,
        settings: ModelSettings = DEFAULT_SETTINGS,
    ):
        self.spark = municipalities.sparkSession
        self.municipalities = municipalities
        self.product_rules = product_rules
        self.settings = settings
        self.fact_folder = storage.join(scratch.qualify_path(self.spark, path), "fact")
        self._loads = AppendLog(
            self.spark, storage.join(str(path), "loads"), period="month_start"
        )

    def apply(self, load_id: str, raw_df: DataFrame) -> None:
        """Store the load and overwrite the affected month partitions. Idempotent, even after an interrupted run."""
        resolved_df = observations.resolve(
            raw_df, self.municipalities, self.product_rules, self.settings
        )
        load_df = resolved_df.withColumns(
            {"month_start": month_start("obs_date"), "load_id": lit(load_id)}
        )
        self._loads.append(load_id, load_df)

        (affected_months,) = (
            self._loads.read([load_id]).agg(collect_set("month_start")).first()
        )
        if not affected_months:
            return
        affected_df = self._loads.read().filter(
            col("month_start").isin(affected_months)
        )
        monthly_stats = prices.aggregate_state_month(
            observations.select_survivors(affected_df, self.settings).filter(
                observations.is_usable()
            )
        )
        # Dynamic overwrite only replaces written partitions, so a month with no results gets a null-state placeholder row.
        loads_by_month = (
            affected_df.select("month_start", "load_id")
            .distinct()
            .groupBy("month_start")
        )
        refreshed_df = loads_by_month.agg(F.max("load_id").alias("refreshed_by")).join(
            monthly_stats, "month_start", "left"
        )
        writer = refreshed_df.write.partitionBy("month_start").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").parquet(self.fact_folder)

    def apply_by_half_year(self, price_survey: DataFrame) -> DataFrame:
        """Split a raw table by load time into half-yearly loads (e.g. ``2023-1``), apply them and return the fact table."""
        with_load_id = price_survey.withColumn(
            "load_id", format_string("%04d-%d", year(LOADED_AT), half_year(LOADED_AT))
        )
        loads = scratch.materialize(with_load_id, partition_by=["load_id"])
        for load_id in sorted(loads.agg(collect_set("load_id")).first()[0]):
            self.apply(load_id, loads.filter(col("load_id") == load_id))
        return self.read()

    def read(self) -> DataFrame:
        """Read the fact table. ``refreshed_by`` is the latest load that affected the month."""
        empty_df = self.spark.createDataFrame([], _FACT_SCHEMA)
        if not storage.list_folder(self.fact_folder):
            return empty_df
        fact_df = self.spark.read.schema(empty_df.schema).parquet(self.fact_folder)
        return fact_df.filter("state IS NOT NULL").select(*empty_df.columns)
