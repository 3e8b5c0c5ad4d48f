"""Track changes to the outlet registry across its snapshot loads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, element_at, expr, lit, struct

from forecourt.model import registry
from forecourt.model.registry import OUTLET_ATTRIBUTES
from forecourt.sources.batches import RawBatch, list_committed_batch_ids
from forecourt.sources.feeds import OUTLET_REGISTRY
from forecourt.sources.versions import AppendLog

_SCHEMA = """tax_id string, legal_name string, state string, municipality string, brand string,
    first_batch_id string, last_batch_id string, batches_seen bigint, active boolean"""


def diff_batches(entries: DataFrame, batch_ids: Sequence[str]) -> DataFrame:
    """Return the outlets added, removed or changed between consecutive ``batch_ids`` of parsed registry entries.

    Each outlet version is emitted twice, as the new side of one comparison and the old side of the next, so a
    single aggregation compares all consecutive batches.
    """
    batch_order = lit(list(batch_ids)).cast("array<string>")
    versions = registry.deduplicate_outlets(
        entries.filter(col("batch_id").isin(*batch_ids)), ["batch_id"]
    ).select(
        "tax_id",
        array_position(batch_order, col("batch_id")).cast("int").alias("position"),
        struct(*OUTLET_ATTRIBUTES).alias("version"),
    )
    column_diff_sql = ", ".join(
        f"if(old.{name} <=> new.{name}, NULL, '{name}')"
        for name in sorted(OUTLET_ATTRIBUTES)
    )
    later_position = col("later")
    return (
        versions.selectExpr(
            "tax_id",
            "stack(2, position, version, NULL, position + 1, NULL, version) AS (later, new, old)",
        )
        .filter(later_position.between(2, len(batch_ids)))
        .groupBy("tax_id", "later")
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
        .filter("old IS DISTINCT FROM new")
        .select(
            element_at(batch_order, later_position).alias("batch_id"),
            "tax_id",
            element_at(batch_order, later_position - 1).alias("previous_batch_id"),
            expr(
                "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_kind"
            ),
            expr(
                f"if(old IS NULL OR new IS NULL, array(), array_compact(array({column_diff_sql}))) AS changed_columns"
            ),
            col("old.brand").alias("old_brand"),
            col("new.brand").alias("new_brand"),
        )
    )


class OutletTable:
    """A table with one row per outlet ever registered. Outlets removed from the registry are marked inactive.

    A snapshot updates nearly every row, so each merge writes a full new version of the table.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._versions = AppendLog(spark, path)

    def merged_batches(self) -> list[str]:
        """Return the ids of the batches merged so far, oldest first."""
        return self._versions.steps()

    def read(self) -> DataFrame:
        """Read the latest version of the table."""
        latest = self.merged_batches()[-1:]
        return (
            self._versions.read(latest)
            if latest
            else self.spark.createDataFrame([], _SCHEMA).limit(0)
        )

    def merge(self, batch_id: str, outlets: DataFrame) -> None:
        """Upsert a batch with one row per tax id. Merging the same batch again is a no-op."""
        updates_df = outlets.select(
            "tax_id",
            struct(*OUTLET_ATTRIBUTES, lit(batch_id).alias("batch_id")).alias("new"),
        )
        merged_df = (
            self.read()
            .join(updates_df, "tax_id", "full")
            .selectExpr(
                "tax_id",
                *(
                    f"if(new IS NULL, {name}, new.{name}) AS {name}"
                    for name in OUTLET_ATTRIBUTES
                ),
                "coalesce(first_batch_id, new.batch_id) AS first_batch_id",
                "coalesce(new.batch_id, last_batch_id) AS last_batch_id",
                "zeroifnull(batches_seen) + int(new IS NOT NULL) AS batches_seen",
                "new IS NOT NULL AS active",
            )
        )
        self._versions.append(batch_id, merged_df)

    def catch_up(self, raw_batch: RawBatch) -> DataFrame:
        """Merge, in order, every committed batch that has not been merged yet, and return the table."""
        history = raw_batch.history(OUTLET_REGISTRY)
        entries = registry.parse_registry(history)
        merged_batch_ids = set(self.merged_batches())
        for batch_id in list_committed_batch_ids(history, raw_batch.ledger):
            if batch_id not in merged_batch_ids:
                self.merge(
                    batch_id,
                    registry.deduplicate_outlets(
                        entries.filter(col("batch_id") == batch_id)
                    ),
                )
        return self.read()
