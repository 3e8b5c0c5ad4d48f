"""Weekly municipal prices, maintained from a stream of observations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, collect_set, lit

from forecourt.model import observations, prices
from forecourt.model.observations import DEDUP_KEY, SURVIVOR_ORDER
from forecourt.model.prices import MUNICIPAL_WEEK_KEY
from forecourt.model.settings import DEFAULT_SETTINGS, ModelSettings
from forecourt.operators.joins import lookup_join
from forecourt.operators.ranking import top_n
from forecourt.runtime import scratch
from forecourt.sources.versions import AppendLog, KeyedTable
from forecourt.streaming.job import StreamingJob

_OBSERVATION_COLUMNS = (*DEDUP_KEY, *SURVIVOR_ORDER, "year", "week_start")


class WeeklyPrices(StreamingJob):
    """Incrementally maintains the output of ``prices.aggregate_weekly``.

    Deduplication keeps the same surviving row per key as the batch model, regardless of arrival order. A
    changelog records +1 for each new survivor and -1 for the row it replaces. Only the municipality-weeks in a
    micro-batch's changes are recomputed, so one late row recomputes one week of one municipality. Exact medians
    need the individual observations, so these are stored in Parquet rather than in streaming state.
    """

    def __init__(
        self,
        folder: str,
        municipalities: DataFrame,
        product_rules: DataFrame,
        settings: ModelSettings = DEFAULT_SETTINGS,
    ):
        super().__init__(municipalities.sparkSession, folder)
        self.municipalities = municipalities
        self.product_rules = product_rules
        self.settings = settings
        self.weeks = KeyedTable(self.spark, self.path("weeks"), MUNICIPAL_WEEK_KEY)
        self._journal = AppendLog(self.spark, self.path("journal"), period="week_start")

    def prepare(self, stream: DataFrame) -> DataFrame:
        resolved = observations.resolve(
            stream, self.municipalities, self.product_rules, self.settings
        )
        return resolved.select(*DEDUP_KEY, *SURVIVOR_ORDER)

    def figures(self, df: DataFrame) -> DataFrame:
        return prices.aggregate_weekly(
            observations.select_survivors(df, self.settings).filter(
                observations.is_usable()
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id not in self._journal.steps():
            self._journal.append(batch_id, self._changes_of_survivor(batch_df))
        changes = self._journal.read([batch_id]).filter(observations.is_usable())
        if len(self._journal.steps()) == 1:
            self.weeks.upsert(batch_id, prices.aggregate_weekly(changes))
            return
        affected_keys = changes.select(*MUNICIPAL_WEEK_KEY).distinct()
        survivors = self._survivors(affected_keys, MUNICIPAL_WEEK_KEY).filter(
            observations.is_usable()
        )
        self.weeks.upsert(batch_id, prices.aggregate_weekly(survivors), affected_keys)

    def result(self) -> DataFrame:
        return self.weeks.read()

    def _changes_of_survivor(self, resolved: DataFrame) -> DataFrame:
        deduplicated = prices.with_calendar(
            observations.select_survivors(resolved, self.settings)
        )
        incoming = deduplicated.select(*_OBSERVATION_COLUMNS, lit(1).alias("change"))
        if not self._journal.steps():
            return incoming
        incoming = scratch.materialize(incoming)
        existing = self._survivors(incoming, DEDUP_KEY).withColumn("change", lit(-1))
        # Ties keep the existing row. Insert incoming rows that rank first and retract existing rows that rank second.
        order = [
            *map(asc_nulls_last, observations.survivor_order(self.settings)),
            "change",
        ]
        ranked = top_n(incoming.unionByName(existing), DEDUP_KEY, order, 2)
        return ranked.filter("(place = 1) = (change = 1)").drop("place")

    def _survivors(
        self, key_filter: DataFrame, join_keys: tuple[str, ...]
    ) -> DataFrame:
        """Return the current survivors matching ``key_filter`` on ``join_keys``, reading only their week partitions."""
        (weeks,) = key_filter.agg(collect_set("week_start")).first()
        pruned_log = self._journal.read().filter(col("week_start").isin(weeks))
        changes = lookup_join(
            pruned_log, key_filter.select(*join_keys), join_keys, "left_semi"
        )
        return (
            changes.groupBy(*_OBSERVATION_COLUMNS)
            .agg(F.sum("change").alias("change"))
            .filter("change > 0")
        )
