"""Standard report definitions and their parameters."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from forecourt.model.prices import MARKET_KEY
from forecourt.model.tables import MarketModel
from forecourt.reports import competition, coverage, pricing
from forecourt.reports.competition import ANNUAL_MARKET


@dataclass(frozen=True)
class ReportFocus:
    """Report parameters: the economic groups to track, and the year and product used to compare states."""

    groups: tuple[str, ...] = ("Veltrana", "Ombrizé", "Quirambo", "Tazulia")
    year: int = 2024
    product: str = "ETANOL_HIDRATADO"


@dataclass(frozen=True)
class Report:
    """A report definition: its name, its sort columns and the function that builds it."""

    name: str
    order: tuple[str, ...]
    derive: Callable[[MarketModel, ReportFocus], DataFrame]


DEFAULT_FOCUS = ReportFocus()

STANDARD_REPORTS = (
    Report(
        "monthly_ranking",
        (*MARKET_KEY, "place"),
        lambda model, _: competition.company_ranking(
            model.company_balances, MARKET_KEY
        ),
    ),
    Report(
        "annual_ranking",
        (*ANNUAL_MARKET, "place"),
        lambda model, _: competition.company_ranking(
            model.company_balances, ANNUAL_MARKET
        ),
    ),
    Report(
        "selected_company_share",
        (*ANNUAL_MARKET, "seller_group", "company"),
        lambda model, focus: competition.selected_company_share(
            model.company_balances, focus.groups
        ),
    ),
    Report(
        "annual_concentration",
        ANNUAL_MARKET,
        lambda model, _: competition.annual_concentration(model.company_balances),
    ),
    Report(
        "annual_price_summary",
        ANNUAL_MARKET,
        lambda model, _: pricing.annual_price_summary(model.state_month_prices),
    ),
    Report(
        "indicator_extremes",
        ("indicator", "direction"),
        lambda model, focus: pricing.indicator_extremes(
            model.state_month_prices, focus.year, focus.product
        ),
    ),
    Report(
        "monthly_series",
        ("product", "state", "month_start"),
        lambda model, _: pricing.monthly_series(model.state_month_mart),
    ),
    Report(
        "price_correlations",
        ("year", "product"),
        lambda model, _: pricing.price_correlations(model.state_month_mart),
    ),
    Report(
        "reconciliation_report",
        ("year", "recon_group", "place"),
        lambda model, _: coverage.reconciliation_report(model.reconcile_volumes),
    ),
    Report(
        "national_coverage",
        ("year", "product"),
        lambda model, _: coverage.national_coverage(model.survey_coverage),
    ),
    Report(
        "comparable_municipalities",
        (*ANNUAL_MARKET, "municipality", "code"),
        lambda model, _: coverage.comparable_municipalities(model),
    ),
    Report(
        "top_brands",
        ("snapshot_date", "state", "place"),
        lambda model, _: competition.top_brands(model.brand_network_share),
    ),
    Report(
        "mart_completeness",
        ("year", "product"),
        lambda model, _: coverage.mart_completeness(model.state_month_mart),
    ),
)
