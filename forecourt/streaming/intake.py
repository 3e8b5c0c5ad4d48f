"""Streaming ingestion of price rows, with data quality counts per source file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, count_if, isnull, year

from forecourt.functions.dates import month_start
from forecourt.functions.identifiers import is_tax_id
from forecourt.model import labels, observations
from forecourt.model.settings import DEFAULT_SETTINGS, ModelSettings
from forecourt.sources.feeds import LOADED_AT
from forecourt.sources.versions import AppendLog
from forecourt.streaming.job import StreamingJob

FLAGS = ("undated", "out_of_range", "invalid_price", "bad_tax_id", "unmapped", "late")


class PriceIngestion(StreamingJob):
    """Parses, flags and stores every price row exactly once, including invalid rows."""

    def __init__(
        self,
        folder: str,
        product_rules: DataFrame,
        settings: ModelSettings = DEFAULT_SETTINGS,
    ):
        super().__init__(product_rules.sparkSession, folder)
        self.product_rules = product_rules
        self.settings = settings
        self.rows = AppendLog(self.spark, self.path("rows"))
        self._tallies = AppendLog(self.spark, self.path("tallies"))

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Parse price rows, map their products and add data quality flags.

        Files are published a month in arrears, so a row is late only if it predates the month before its load.
        """
        previous_month = add_months(month_start(col(LOADED_AT).cast("date")), -1)
        flags = {
            "undated": isnull("obs_date"),
            "out_of_range": ~self.settings.covers(year("obs_date")),
            "invalid_price": ~observations.has_valid_price(),
            "bad_tax_id": ~is_tax_id("tax_id"),
            "unmapped": col("product") == labels.UNMAPPED_PRODUCT,
            "late": col("obs_date") < previous_month,
        }
        mapped = observations.with_products(
            observations.parse_price_survey(stream, LOADED_AT), self.product_rules
        )
        return mapped.withColumns(flags).fillna(False, FLAGS)

    def figures(self, df: DataFrame) -> DataFrame:
        flag_counts = (count_if(flag).alias(flag) for flag in FLAGS)
        return df.groupBy("source_file").agg(
            count("*").alias("row_count"), *flag_counts
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.rows.append(batch_id, batch_df)
        self._tallies.append(batch_id, self.figures(self.rows.read([batch_id])))

    def result(self) -> DataFrame:
        """Return the stored row count and the count of each quality flag per source file."""
        totals = (F.sum(name).alias(name) for name in ("row_count", *FLAGS))
        return self._tallies.read().groupBy("source_file").agg(*totals)
