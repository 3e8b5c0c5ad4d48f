"""Revisions to published figures caused by late-arriving declarations or a different price deduplication rule."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    expr,
    lag,
    lead,
    row_number,
    when,
    zeroifnull,
)

from forecourt.model.market import LITRES_TYPE, concentration_band
from forecourt.model.prices import MARKET_KEY
from forecourt.operators import shares
from forecourt.operators.joins import attach_group_stats
from forecourt.runtime import scratch
from forecourt.sources.feeds import LOADED_AT

_VERSION_KEY = (*MARKET_KEY, "load_date")


def market_restatements(declarations: DataFrame) -> DataFrame:
    """Return a snapshot of each monthly market for every date on which it received eligible declarations.

    ``declarations`` must include the load timestamp. A seller's balance is forward-filled until its next load, but
    only over the market's load dates, so the fan-out is bounded by the number of calendar days.
    """
    eligible_df = declarations.filter("eligible").withColumn(
        "load_date", col(LOADED_AT).cast("date")
    )
    daily_changes = scratch.materialize(
        eligible_df.groupBy(*_VERSION_KEY, "seller_key").agg(
            count("*").alias("rows"), F.sum("volume_litres").alias("litres")
        )
    )
    seller_window = Window.partitionBy(*MARKET_KEY, "seller_key").orderBy("load_date")
    effective_dates_sql = "filter(load_days, day -> day >= load_date AND (day >= replaced_on) IS NOT TRUE)"
    balances = (
        attach_group_stats(
            daily_changes, MARKET_KEY, load_days=collect_set("load_date")
        )
        .withColumns(
            {
                "balance": F.sum("litres").over(seller_window),
                "replaced_on": lead("load_date").over(seller_window),
            }
        )
        .filter("balance > 0")
        .select(
            *MARKET_KEY,
            "seller_key",
            "balance",
            explode(expr(effective_dates_sql)).alias("load_date"),
        )
    )
    concentration = shares.compute_concentration(
        balances, _VERSION_KEY, "seller_key", "balance"
    )

    market_window = Window.partitionBy(*MARKET_KEY).orderBy("load_date")
    version = row_number().over(market_window)
    change_flags = {
        name: ~lag(name).over(market_window).eqNullSafe(col(name))
        for name in ("leader", "band")
    }
    return (
        daily_changes.groupBy(*_VERSION_KEY)
        .agg(
            F.sum("rows").alias("new_rows"),
            F.sum("litres").cast(LITRES_TYPE).alias("change_litres"),
        )
        .join(
            concentration.withColumn("band", concentration_band()),
            list(_VERSION_KEY),
            "left",
        )
        .select(
            *_VERSION_KEY,
            version.alias("version"),
            "new_rows",
            "change_litres",
            F.sum("change_litres")
            .over(market_window)
            .cast(LITRES_TYPE)
            .alias("net_litres"),
            zeroifnull("participants").alias("sellers"),
            "hhi",
            "band",
            col("leader").alias("leader_key"),
            *(
                when(version > 1, flag).alias(f"{name}_changed")
                for name, flag in change_flags.items()
            ),
        )
    )


def survivor_order_impact(
    default_prices: DataFrame, valid_first_prices: DataFrame
) -> DataFrame:
    """Compare monthly prices under both deduplication orderings and count the observations valid-first recovers."""

    def select_metrics(monthly_prices: DataFrame, prefix: str) -> DataFrame:
        return monthly_prices.selectExpr(
            *MARKET_KEY,
            f"observations AS {prefix}_observations",
            f"median_price AS {prefix}_median",
            f"mean_price AS {prefix}_mean",
        )

    joined_df = select_metrics(default_prices, "default").join(
        select_metrics(valid_first_prices, "valid_first"), list(MARKET_KEY), "full"
    )
    filled_df = joined_df.fillna(
        0, ["default_observations", "valid_first_observations"]
    )
    return filled_df.withColumn(
        "recovered", expr("valid_first_observations - default_observations")
    )
