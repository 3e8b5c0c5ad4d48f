"""Competition reports: company rankings, group shares and market concentration.

``balances`` holds monthly seller balances with ``company`` and ``seller_group``. Only positive monthly balances
are included, so 100 litres in January and -40 in February give an annual volume of 100. Shares are always
relative to the whole market, before any top-N limit or group filter.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    desc,
    expr,
    first,
    inline,
    lit,
    struct,
    when,
)

from forecourt.functions.ratios import (
    to_million_litres,
    round_to_decimal,
    rounded_percent,
    share_pct,
)
from forecourt.model import labels
from forecourt.model.market import (
    LITRES_TYPE,
    concentration_band,
    filter_positive_balances,
)
from forecourt.model.prices import MARKET_KEY
from forecourt.operators import shares
from forecourt.operators.ranking import top_n

ANNUAL_MARKET = ("year", "state", "product")
COMPANY = ("company", "seller_group")

MONTH_NAMES = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)


def _aggregate_volumes(balances: DataFrame, *grain: str) -> DataFrame:
    positive_balances = filter_positive_balances(balances).withColumn(
        "year", F.year("month_start")
    )
    return positive_balances.groupBy(*grain).agg(F.sum("net_litres").alias("litres"))


def _rounded_litres() -> Column:
    return round_to_decimal("litres", 30).alias("volume_litres")


def _share_pct() -> Column:
    return rounded_percent("litres", "total", 7, 3).alias("share_pct")


def company_ranking(
    balances: DataFrame, market_cols: Sequence[str], n: int = 10
) -> DataFrame:
    """Return the top ``n`` companies by volume per market (``MARKET_KEY`` or ``ANNUAL_MARKET``), breaking ties by name."""
    top_companies = shares.get_top_entities(
        _aggregate_volumes(balances, *market_cols, *COMPANY),
        market_cols,
        COMPANY,
        "litres",
        n,
    )
    return top_companies.select(
        *market_cols, "place", *COMPANY, _rounded_litres(), _share_pct()
    )


def _aggregate_selected_groups(
    balances: DataFrame, entity_cols: Sequence[str], groups: Sequence[str]
) -> DataFrame:
    """Sum annual volumes per entity in ``groups``. Other sellers collapse into one row used only for the market total."""
    is_selected = col("seller_group").isin(*groups)
    masked_balances = balances.withColumns(
        {name: when(is_selected, col(name)) for name in entity_cols}
    )
    return (
        _aggregate_volumes(masked_balances, *ANNUAL_MARKET, *entity_cols)
        .withColumn("total", F.sum("litres").over(Window.partitionBy(*ANNUAL_MARKET)))
        .filter("seller_group IS NOT NULL")
    )


def selected_company_share(balances: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Return annual volume and market share for each company belonging to one of ``groups``."""
    return _aggregate_selected_groups(balances, COMPANY, groups).select(
        *ANNUAL_MARKET, *COMPANY, _rounded_litres(), _share_pct()
    )


def selected_group_share(balances: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Return annual volume and market share for each of ``groups``, aggregated across its companies."""
    return _aggregate_selected_groups(balances, ["seller_group"], groups).select(
        *ANNUAL_MARKET,
        "seller_group",
        to_million_litres("litres").alias("million_litres"),
        _share_pct(),
    )


def annual_concentration(balances: DataFrame) -> DataFrame:
    """Compute company concentration from annual volumes, since averaging monthly indexes would overstate it."""
    concentration = shares.compute_concentration(
        _aggregate_volumes(balances, *ANNUAL_MARKET, "company"),
        ANNUAL_MARKET,
        "company",
        "litres",
    )
    return concentration.select(
        *ANNUAL_MARKET,
        round_to_decimal("total", 30).alias("volume_litres"),
        col("participants").alias("companies"),
        F.round("hhi").cast("int").alias("hhi"),
        round_to_decimal("top3_share_pct", 6, 2).alias("top3_share_pct"),
        "leader",
        round_to_decimal("leader_share_pct", 6, 2).alias("leader_share_pct"),
        concentration_band().alias("band"),
    )


def concentration_trend(concentration: DataFrame) -> DataFrame:
    """Compare each market with its prior-month HHI and leader and its year-ago HHI. Missing months yield nulls."""
    month_index = col("_month")
    market_window = Window.partitionBy("state", "product").orderBy(month_index)

    def lag_by_months(column: str, months: int) -> Column:
        return first(column).over(market_window.rangeBetween(-months, -months))

    with_lags = concentration.withColumn(
        "_month", expr("year(month_start) * 12 + month(month_start)")
    ).withColumns(
        {
            "previous_hhi": lag_by_months("hhi", 1),
            "previous_leader": lag_by_months("leader", 1),
            "year_ago_hhi": lag_by_months("hhi", 12),
        }
    )
    leader_changed = expr("leader != previous_leader")
    leader_start_month = F.max(
        when(coalesce(leader_changed, lit(True)), month_index)
    ).over(market_window)
    return with_lags.select(
        *MARKET_KEY,
        "hhi",
        "leader",
        "previous_hhi",
        "previous_leader",
        "year_ago_hhi",
        leader_changed.alias("leader_changed"),
        (month_index - leader_start_month + 1).alias("leader_months"),
    )


def group_share_as_of(balances: DataFrame, rule_history: DataFrame) -> DataFrame:
    """Compute monthly group shares using point-in-time seller rules, so acquisitions do not restate past shares.

    When rules overlap, the latest ``valid_from`` takes precedence. Each seller has only a few manually
    maintained rules, so they are collected into one array to avoid fan-out when joining to the balances.
    """
    precedence = (
        "valid_from IS NULL, -unix_date(valid_from), seller_group IS NULL, seller_group"
    )
    rules_by_seller = rule_history.groupBy("seller_key").agg(
        expr(
            f"sort_array(collect_set(struct({precedence}, valid_from, valid_to))) AS rules"
        )
    )
    validity_predicate = "month_start BETWEEN coalesce(rule.valid_from, month_start) AND coalesce(rule.valid_to, month_start)"
    effective_group = expr(
        f"get(filter(rules, rule -> {validity_predicate}), 0).seller_group"
    )
    group_volumes = (
        filter_positive_balances(balances)
        .join(rules_by_seller, "seller_key", "left")
        .groupBy(
            *MARKET_KEY,
            coalesce(effective_group, lit(labels.UNCLASSIFIED_GROUP)).alias(
                "seller_group"
            ),
        )
        .agg(
            count("*").alias("sellers"),
            F.sum("net_litres").cast(LITRES_TYPE).alias("volume_litres"),
        )
    )
    with_total = group_volumes.withColumn(
        "total", F.sum("volume_litres").over(Window.partitionBy(*MARKET_KEY))
    )
    return with_total.select(
        *group_volumes.columns, share_pct("volume_litres", "total").alias("share_pct")
    )


def evidence_extracts(
    balances: DataFrame,
    year: int,
    month: int,
    product: str,
    groups: Sequence[str],
    states: Sequence[str] | None = None,
) -> DataFrame:
    """Build three extracts per state in one pass: the top three companies for ``year`` and for ``month``, and ``groups``."""
    if not 1 <= month <= 12:
        raise ValueError(f"Not a month: {month}")
    sales = filter_positive_balances(balances).filter(
        (F.year("month_start") == year) & (col("product") == product)
    )
    if states is not None:
        sales = sales.filter(col("state").isin(*states))

    def build_extract_struct(name: str, entity_col: str, condition: Column) -> Column:
        return when(
            condition,
            struct(lit(name).alias("extract_name"), col(entity_col).alias("entity")),
        )

    extracts = array(
        build_extract_struct("annual_top3", "company", lit(True)),
        build_extract_struct(
            f"{MONTH_NAMES[month - 1]}_top3", "company", F.month("month_start") == month
        ),
        build_extract_struct("groups", "seller_group", lit(True)),
    )
    partition_cols = ["extract_name", "state"]
    volumes = (
        sales.select("state", "net_litres", inline(array_compact(extracts)))
        .groupBy(*partition_cols, "entity")
        .agg(F.sum("net_litres").alias("litres"))
    )
    is_group_extract = col("extract_name") == "groups"
    selected_volumes = volumes.filter(~is_group_extract | col("entity").isin(*groups))
    return (
        top_n(
            selected_volumes,
            partition_cols,
            [desc("litres"), "entity"],
            max(3, len(groups)),
        )
        .filter(is_group_extract | (col("place") <= 3))
        .join(
            shares.compute_market_totals(volumes, partition_cols, "litres"),
            partition_cols,
        )
        .select(
            *partition_cols,
            "entity",
            "place",
            to_million_litres("litres").alias("million_litres"),
            _share_pct(),
        )
    )


def top_brands(brand_shares: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` brands by outlet count in each state."""
    partition_cols = ["snapshot_date", "state"]
    return top_n(brand_shares, partition_cols, [desc("outlets"), "brand"], n).select(
        *partition_cols,
        "place",
        "brand",
        "outlets",
        rounded_percent("outlets", "state_outlets", 6, 2).alias("share_pct"),
    )
