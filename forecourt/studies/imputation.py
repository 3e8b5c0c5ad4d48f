"""Annual price imputation for municipalities that the survey does not cover."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnull, lit, when

from forecourt.functions.identifiers import is_municipality_code
from forecourt.functions.ratios import ratio
from forecourt.model.prices import MUNICIPAL_YEAR_KEY
from forecourt.operators.distribution import describe
from forecourt.operators.joins import lookup_join
from forecourt.runtime import scratch

# Peer groups in fallback order, from most to least specific.
PEER_GROUPS = (("product", "year", "state"), ("product", "year"), ("product",))

# The number of training rows at which a size class's observed premium is shrunk by half.
SHRINKAGE_PRIOR_ROWS = 200

_IS_TRAIN = "role = 'train'"


def impute_prices(municipal_mart: DataFrame, holdout_modulus: int = 5) -> DataFrame:
    """Compute an ``estimated_price`` for every municipality, product and year with sales.

    Well-covered municipalities are ``train`` rows, except those whose code is a multiple of
    ``holdout_modulus``, which are held out as ``test`` rows to measure the error. The rest are ``unpriced``.

    The estimate is the mean price of the most specific peer group with training rows, multiplied by the premium
    for the market's size class. It uses only exact sums and medians, so results are bit-for-bit reproducible.
    """
    role = (
        when(isnull("observed_price"), "unpriced")
        .when(col("code").cast("int") % holdout_modulus == 0, "test")
        .otherwise("train")
    )
    markets = scratch.materialize(
        municipal_mart.filter(col("has_sales") & is_municipality_code("code"))
        .groupBy(
            *MUNICIPAL_YEAR_KEY,
            "state",
            expr("floor(log10(1 + volume_litres)) AS size_class"),
        )
        .agg(expr("min(median_price) FILTER (WHERE publishable) AS observed_price"))
        .withColumn("role", role)
    )
    with_peers = _with_peer_price(markets)
    return lookup_join(
        with_peers, _size_premiums(with_peers.filter(_IS_TRAIN)), ["size_class"]
    ).selectExpr(
        *MUNICIPAL_YEAR_KEY,
        "role",
        "observed_price",
        "peer_price * coalesce(premium, 1) AS estimated_price",
    )


def _with_peer_price(markets: DataFrame) -> DataFrame:
    train_df = markets.filter(_IS_TRAIN)
    mean_price = ratio(F.sum("observed_price"), count("*"))
    (global_mean,) = train_df.agg(mean_price).first()
    mean_columns = {
        f"mean_by_{'_'.join(group_keys)}": group_keys for group_keys in PEER_GROUPS
    }
    for name, group_keys in mean_columns.items():
        markets = lookup_join(
            markets,
            train_df.groupBy(*group_keys).agg(mean_price.alias(name)),
            group_keys,
        )
    return markets.withColumn(
        "peer_price", coalesce(*mean_columns, lit(global_mean))
    ).drop(*mean_columns)


def _size_premiums(train_df: DataFrame) -> DataFrame:
    """Compute the median ratio of observed to peer price per size class, shrunk towards 1 for small samples."""
    relative_prices = train_df.withColumn(
        "relative", expr("round(observed_price / peer_price, 4)")
    )
    return describe(
        relative_prices, ["size_class"], "relative", {"typical": 0.5}
    ).selectExpr(
        "size_class",
        f"1 + (typical - 1) * observations / (observations + {SHRINKAGE_PRIOR_ROWS}) AS premium",
    )
