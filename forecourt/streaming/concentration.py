"""Market concentration, maintained from a stream of declarations and late adjustments."""

from pyspark.sql import DataFrame

from forecourt.model import market, volumes
from forecourt.model.prices import MARKET_KEY
from forecourt.model.settings import DEFAULT_SETTINGS, ModelSettings
from forecourt.sources.versions import KeyedTable
from forecourt.streaming.job import StreamingJob


class MarketConcentration(StreamingJob):
    """Incrementally updates seller balances and the concentration of each market.

    Balances are a stateful streaming aggregation, with one sum per seller and market in the analysis years.
    Each micro-batch emits the balances that changed, and only the affected markets are recomputed.
    """

    output_mode = "update"

    def __init__(
        self,
        folder: str,
        product_rules: DataFrame,
        settings: ModelSettings = DEFAULT_SETTINGS,
    ):
        super().__init__(product_rules.sparkSession, folder)
        self.product_rules = product_rules
        self.settings = settings
        self.balances = KeyedTable(
            self.spark,
            self.path("balances"),
            [*MARKET_KEY, "seller_key"],
            period="month_start",
        )
        self.markets = KeyedTable(self.spark, self.path("markets"), MARKET_KEY)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return market.aggregate_streaming_balances(
            volumes.resolve_declarations(stream, self.product_rules, self.settings)
        )

    def figures(self, df: DataFrame) -> DataFrame:
        return market.compute_seller_concentration(df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in self.balances.steps():
            # A replayed micro-batch is already stored, but it must still run for Spark to commit its state.
            batch_df.write.format("noop").mode("append").save()
        self.balances.upsert(batch_id, batch_df)
        affected_keys = (
            self.balances.changed_keys(batch_id).select(*MARKET_KEY).distinct()
        )
        self.markets.upsert(
            batch_id, self.figures(self.balances.read(affected_keys)), affected_keys
        )

    def result(self) -> DataFrame:
        return self.markets.read()
