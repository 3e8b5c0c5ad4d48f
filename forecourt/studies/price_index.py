"""A fixed-effects price index that controls for the survey sampling different outlets each month."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, inline, log

from forecourt.model.settings import ModelSettings

SERIES_KEY = ("state", "product")


def panel_price_index(
    eligible: DataFrame, settings: ModelSettings, iterations: int = 10
) -> DataFrame:
    """Compute a monthly price index per state and main product, with each series starting at 100.

    Log prices are decomposed into month and outlet fixed effects by alternating means, with outlet effects
    initialized to 0. Substituting the outlet step into the month step gives ``effects = offset + overlap @ effects``,
    where ``overlap`` is a months-by-months matrix. The matrix is aggregated in one pass over the outlets, so the
    iterations run on that small matrix instead of on the observations.
    """
    months = range(12 * (settings.last_year - settings.first_year + 1))
    month_index = expr(
        f"(year(obs_date) - {settings.first_year}) * 12 + month(obs_date) - 1 AS slot"
    )
    outlet_months = (
        eligible.filter("is_main AND length(tax_id) = 14")
        .groupBy(*SERIES_KEY, "tax_id", month_index)
        .agg(count("*").alias("visits"), F.sum(log("price")).alias("log_sum"))
    )
    outlets = outlet_months.groupBy(*SERIES_KEY, "tax_id").agg(
        F.sum("visits").alias("outlet_visits"),
        expr("sum(log_sum) / sum(visits) AS outlet_mean"),
        expr(
            f"array({', '.join(f'sum(if(slot = {month}, visits, 0))' for month in months)}) AS by_month"
        ),
        expr("collect_list(struct(slot, visits, log_sum)) AS cells"),
    )
    overlap_exprs = (
        f"sum(visits * by_month[{month}] / outlet_visits) / sum(visits)"
        for month in months
    )
    equations = (
        outlets.select("*", inline("cells"))
        .groupBy(*SERIES_KEY, "slot")
        .agg(
            F.sum("visits").alias("observations"),
            expr("sum(log_sum) / sum(visits) AS mean"),
            expr("sum(log_sum - visits * outlet_mean) / sum(visits) AS offset"),
            expr(f"array({', '.join(overlap_exprs)}) AS overlap"),
        )
    )
    linear_systems = equations.groupBy(*SERIES_KEY).agg(
        expr(
            "sort_array(collect_list(struct(slot, observations, mean, offset, overlap))) AS rows"
        )
    )
    effects_expr = f"""aggregate(
        array_repeat(0, {iterations - 1}),
        rows.mean,
        (effects, step) -> transform(rows, own -> aggregate(
            zip_with(rows.slot, effects, (other, effect) -> own.overlap[other] * effect),
            own.offset,
            (total, term) -> total + term)))"""
    return (
        linear_systems.withColumn("effects", expr(effects_expr))
        .selectExpr(*SERIES_KEY, "effects", "posexplode(rows) AS (position, own)")
        .selectExpr(
            *SERIES_KEY,
            f"add_months(make_date({settings.first_year}, 1, 1), own.slot) AS month_start",
            "own.observations",
            "100 * exp(effects[position] - effects[0]) AS price_index",
        )
    )
