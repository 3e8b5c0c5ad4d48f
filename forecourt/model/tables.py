"""Model table definitions and their dependencies."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from forecourt.model import (
    dimensions,
    mappings,
    market,
    marts,
    observations,
    prices,
    registry,
    volumes,
)
from forecourt.model.settings import DEFAULT_SETTINGS, ModelSettings
from forecourt.operators.groups import SkewSplit
from forecourt.runtime import scratch
from forecourt.runtime.workload import spread
from forecourt.sources import feeds
from forecourt.sources.batches import RawBatch

CONFORMED_TABLES = (
    "conform_prices",
    "conform_municipal_sales",
    "conform_seller_volumes",
    "conform_registry",
)

# Each model table and its upstream model tables, in topological order.
TABLE_INPUTS = {
    "product_rules": (),
    "seller_rules": (),
    "dim_municipality": (),
    "conform_registry": (),
    "conform_prices": ("product_rules", "dim_municipality"),
    "conform_municipal_sales": ("product_rules",),
    "conform_seller_volumes": ("product_rules",),
    "dim_product": ("product_rules",),
    "dim_outlet": ("conform_registry",),
    "dim_seller": ("conform_seller_volumes", "seller_rules"),
    "dim_calendar": ("conform_prices",),
    "dim_brand": ("conform_prices", "conform_registry"),
    "dim_state": ("conform_prices", "conform_seller_volumes", "dim_municipality"),
    "municipality_match_audit": ("conform_prices", "dim_municipality"),
    "weekly_prices": ("conform_prices",),
    "annual_prices": ("conform_prices", "weekly_prices"),
    "state_month_prices": ("conform_prices",),
    "price_outliers": ("conform_prices",),
    "seller_net_volume": ("conform_seller_volumes", "dim_seller"),
    "seller_share_rank": ("seller_net_volume", "dim_seller"),
    "market_concentration": ("seller_net_volume", "dim_seller"),
    "brand_network_share": ("conform_registry",),
    "state_month_mart": (
        "seller_net_volume",
        "state_month_prices",
        "market_concentration",
    ),
    "municipal_year_mart": ("conform_municipal_sales", "annual_prices", "dim_product"),
    "survey_coverage": ("municipal_year_mart",),
    "reconcile_volumes": ("conform_seller_volumes", "conform_municipal_sales"),
}
MODEL_TABLES = tuple(TABLE_INPUTS)

# The intermediate steps that each table can replace, because it contains their rows and columns.
_CONTAINED_STEPS = {
    "conform_prices": ("typed_prices", "resolved_prices"),
    "conform_municipal_sales": ("typed_sales", "mapped_sales"),
    "conform_seller_volumes": ("typed_declarations", "mapped_declarations"),
    "conform_registry": ("typed_registry",),
    "annual_prices": ("mart_annual_prices",),
    "seller_net_volume": ("seller_balances", "company_balances"),
}


class MarketModel:
    """The model tables for one raw batch, as lazily evaluated DataFrames.

    Each name in ``MODEL_TABLES`` is a property. The other properties are intermediate steps. A table is built
    from the earliest step that has the required columns, so requesting it reads only the feeds, and runs only
    the shuffles, that it needs. Aggregates used by several steps, such as the municipality codes and the
    declared totals, are materialized in the shared scratch directory on first access.
    """

    def __init__(self, raw: RawBatch, settings: ModelSettings = DEFAULT_SETTINGS):
        self.raw = raw
        self.settings = settings

    def tables(self, names: tuple[str, ...] = MODEL_TABLES) -> dict[str, DataFrame]:
        """Return the requested tables, keyed by name."""
        return {name: getattr(self, name) for name in names}

    def use_stored(self, table: str, rows: DataFrame) -> None:
        """Use ``rows`` for later reads of ``table`` and the steps it contains, instead of recomputing them."""
        for name in (table, *_CONTAINED_STEPS.get(table, ())):
            setattr(self, name, rows)
        if table == "conform_prices":
            self.surviving_prices = rows.filter("survivor")
            self.eligible_prices = self.municipal_prices = self.mart_prices = (
                rows.filter("eligible")
            )

    # Mappings

    @cached_property
    def product_rules(self) -> DataFrame:
        return mappings.product_rules(self.raw.rows(feeds.PRODUCT_MAP))

    @cached_property
    def seller_rule_history(self) -> DataFrame:
        return mappings.seller_rule_history(self.raw.rows(feeds.SELLER_MAP))

    @cached_property
    def seller_rules(self) -> DataFrame:
        return mappings.seller_rules(self.seller_rule_history)

    @cached_property
    def dim_product(self) -> DataFrame:
        return dimensions.build_product_dim(self.product_rules)

    # Municipal sales

    @cached_property
    def typed_sales(self) -> DataFrame:
        gasoline = self.raw.rows(feeds.MUNICIPAL_GASOLINE)
        ethanol = self.raw.rows(feeds.MUNICIPAL_ETHANOL)
        return volumes.typed_sales(gasoline, ethanol, self.settings)

    @cached_property
    def mapped_sales(self) -> DataFrame:
        return volumes.mapped_sales(self.typed_sales, self.product_rules)

    @cached_property
    def conform_municipal_sales(self) -> DataFrame:
        return volumes.conform_sales(self.mapped_sales)

    @cached_property
    def dim_municipality(self) -> DataFrame:
        return dimensions.municipalities(self.typed_sales)

    # Retail prices

    @cached_property
    def typed_prices(self) -> DataFrame:
        return observations.filter_in_period(
            observations.parse_price_survey(self.raw.rows(feeds.PRICE_SURVEY)),
            self.settings,
        )

    @cached_property
    def resolved_prices(self) -> DataFrame:
        raw_prices = spread(self.raw.rows(feeds.PRICE_SURVEY))
        return observations.resolve(
            raw_prices, self.dim_municipality, self.product_rules, self.settings
        )

    @cached_property
    def conform_prices(self) -> DataFrame:
        return observations.conform(self.resolved_prices, self.settings)

    @cached_property
    def surviving_prices(self) -> DataFrame:
        return observations.select_survivors(self.resolved_prices, self.settings)

    @cached_property
    def eligible_prices(self) -> DataFrame:
        return self.surviving_prices.filter(observations.is_usable())

    @cached_property
    def municipal_prices(self) -> DataFrame | SkewSplit:
        return self.eligible_prices

    @cached_property
    def municipality_match_audit(self) -> DataFrame:
        return dimensions.municipality_match_audit(
            self.typed_prices, self.dim_municipality
        )

    @cached_property
    def weekly_prices(self) -> DataFrame:
        return prices.aggregate_weekly(self.municipal_prices)

    @cached_property
    def annual_prices(self) -> DataFrame:
        return prices.aggregate_annual(
            self.weekly_prices, self.municipal_prices, self.settings
        )

    @cached_property
    def mart_prices(self) -> DataFrame:
        """Return the eligible main-product prices for the municipal mart.

        Filtering early is safe because deduplication and price statistics are computed per product.
        """
        raw_prices = spread(self.raw.rows(feeds.PRICE_SURVEY))
        main_product_prices = observations.resolve_main_products(
            raw_prices, self.dim_municipality, self.product_rules, self.settings
        )
        return observations.select_survivors(main_product_prices, self.settings).filter(
            observations.is_usable()
        )

    @cached_property
    def mart_annual_prices(self) -> DataFrame:
        return prices.aggregate_annual(
            prices.aggregate_weekly(self.mart_prices), self.mart_prices, self.settings
        )

    @cached_property
    def state_month_prices(self) -> DataFrame:
        return prices.aggregate_state_month(self.eligible_prices)

    def monthly_prices_of(self, year: int, product: str) -> DataFrame:
        """Compute ``state_month_prices`` for one year and product, filtering before deduplication."""
        filtered = self.resolved_prices.filter(
            (F.year("obs_date") == year) & (col("product") == product)
        )
        return prices.aggregate_state_month(
            observations.select_survivors(filtered, self.settings).filter(
                observations.is_usable()
            )
        )

    @cached_property
    def price_outliers(self) -> DataFrame:
        return prices.flag_price_outliers(self.municipal_prices)

    # Seller declarations

    @cached_property
    def typed_declarations(self) -> DataFrame:
        declarations = volumes.typed_declarations(self.raw.rows(feeds.SELLER_VOLUMES))
        return volumes.filter_in_period_or_undated(declarations, self.settings)

    @cached_property
    def mapped_declarations(self) -> DataFrame:
        raw_declarations = spread(self.raw.rows(feeds.SELLER_VOLUMES))
        return volumes.resolve_declarations(
            raw_declarations, self.product_rules, self.settings
        )

    @cached_property
    def conform_seller_volumes(self) -> DataFrame:
        return volumes.conform_declarations(self.mapped_declarations)

    @cached_property
    def declared_totals(self) -> DataFrame:
        return scratch.materialize(market.declared_totals(self.mapped_declarations))

    @cached_property
    def dim_seller(self) -> DataFrame:
        return dimensions.build_seller_dim(self.declared_totals, self.seller_rules)

    @cached_property
    def seller_balances(self) -> DataFrame:
        return market.seller_balances(self.declared_totals)

    @cached_property
    def company_balances(self) -> DataFrame:
        return market.with_companies(self.seller_balances, self.dim_seller)

    @cached_property
    def seller_net_volume(self) -> DataFrame:
        return market.seller_net_volume(self.declared_totals, self.dim_seller)

    @cached_property
    def seller_share_rank(self) -> DataFrame:
        return market.seller_share_rank(self.seller_balances, self.dim_seller)

    @cached_property
    def market_concentration(self) -> DataFrame:
        return market.market_concentration(self.seller_balances, self.dim_seller)

    # Outlet registry

    @cached_property
    def typed_registry(self) -> DataFrame:
        return registry.parse_registry(self.raw.rows(feeds.OUTLET_REGISTRY))

    @cached_property
    def conform_registry(self) -> DataFrame:
        return registry.conform(self.typed_registry)

    @cached_property
    def dim_outlet(self) -> DataFrame:
        return registry.deduplicate_outlets(self.typed_registry)

    @cached_property
    def brand_network_share(self) -> DataFrame:
        return registry.brand_network_share(self.typed_registry)

    # Multi-source dimensions and marts

    @cached_property
    def dim_calendar(self) -> DataFrame:
        return dimensions.build_calendar_dim(self.typed_prices, self.settings)

    @cached_property
    def dim_state(self) -> DataFrame:
        return dimensions.build_state_dim(
            self.dim_municipality, self.typed_prices, self.typed_declarations
        )

    @cached_property
    def dim_brand(self) -> DataFrame:
        return dimensions.build_brand_dim(self.typed_registry, self.typed_prices)

    @cached_property
    def state_month_mart(self) -> DataFrame:
        market_totals = market.compute_market_totals(self.seller_balances)
        return marts.build_state_month_mart(
            market_totals, self.state_month_prices, self.market_concentration
        )

    @cached_property
    def municipal_year_mart(self) -> DataFrame:
        return marts.build_municipal_year_mart(
            self.mapped_sales, self.mart_annual_prices, self.dim_product
        )

    @cached_property
    def survey_coverage(self) -> DataFrame:
        return marts.survey_coverage(self.municipal_year_mart)

    @cached_property
    def reconcile_volumes(self) -> DataFrame:
        return marts.reconcile_volumes(self.mapped_declarations, self.mapped_sales)
