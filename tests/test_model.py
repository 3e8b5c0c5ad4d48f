"""Tests of the model's business rules on examples small enough to verify by hand. All names and IDs are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from forecourt.model.tables import MODEL_TABLES, TABLE_INPUTS, MarketModel
from forecourt.reports import competition
from forecourt.sources.batches import RawBatch
from tests.helpers import make_raw_table, values

PRODUCT_MAP = [
    {
        "fonte": feed,
        "produto_origem_normalizado": "ETANOL HIDRATADO",
        "produto_analitico": "E",
        "grupo_reconciliacao_municipal": "ALCOOIS",
        "usar_analise_principal": "sim",
    }
    for feed in ("PRECOS", "VENDAS_MUNICIPAIS", "LOGISTICA_MERCADO")
]


@pytest.fixture
def model_of(spark):
    def build_model(**tables: list[dict]) -> MarketModel:
        tables = {
            "product_map": PRODUCT_MAP,
            "municipal_ethanol": [make_sales_row()],
        } | tables

        def read_table(table: str):
            return spark.createDataFrame(make_raw_table(table, tables.get(table, ())))

        return MarketModel(RawBatch(read_table, lambda: read_table("load_log")))

    return build_model


def make_sales_row(
    litres: str | None = "100",
    code: str = "1000001",
    name: str = "Alfa",
    state: str = "AA",
) -> dict:
    return {
        "ano": "2023",
        "uf": state,
        "codigo_ibge": code,
        "municipio": name,
        "vendas": litres,
    }


def price(
    amount: str, outlet: int = 1, day: str = "2023-03-01", place: str = "ALFA"
) -> dict:
    outlet_fields = {
        "estado_sigla": "AA",
        "municipio": place,
        "cnpj_da_revenda": str(outlet),
    }
    return outlet_fields | {
        "produto": "Etanol Hidratado",
        "data_da_coleta": day,
        "valor_de_venda": amount,
    }


def make_declaration_row(
    seller: str, litres: int, month: int = 1, state: str = "AA"
) -> dict:
    market_fields = {
        "periodo": f"2023/{month:02}",
        "uf_destino": state,
        "produto": "Etanol Hidratado",
    }
    return market_fields | {"vendedor": seller, "qtd_produto_liquido": str(litres)}


def test_tables_are_listed_in_dependency_order():
    for position, inputs in enumerate(TABLE_INPUTS.values()):
        assert set(inputs) <= set(MODEL_TABLES[:position])


def test_current_batch_is_latest_committed_batch(model_of):
    load_log = [
        {"lote_id": batch_id, "data_ingestao": datetime(2024, 1, 1)}
        for batch_id in "ab"
    ]
    outlets = [
        {"lote_id": batch_id, "data_ingestao": datetime(2025, 1, 1)}
        for batch_id in "abc"
    ]
    assert values(
        model_of(outlet_registry=outlets, load_log=load_log).conform_registry,
        "batch_id",
    ) == ["b"]
    assert (
        values(
            model_of(outlet_registry=outlets[:1], load_log=load_log).conform_registry,
            "batch_id",
        )
        == []
    )
    assert values(model_of(outlet_registry=outlets).conform_registry, "batch_id") == []


def test_snapshot_date_uses_utc_for_timezone_aware_load_timestamp(spark):
    df = spark.sql(
        "SELECT 'b' AS lote_id, TIMESTAMP '2024-01-01 00:30:00Z' AS data_ingestao"
    )
    model = MarketModel(RawBatch(lambda _: df, lambda: df))
    assert values(model.conform_registry, "snapshot_date") == [date(2024, 1, 1)]


def test_duplicate_municipality_names_resolve_to_lowest_code_without_fanout(model_of):
    model = model_of(
        price_survey=[price("4,10")],
        municipal_ethanol=[make_sales_row(code="1000009"), make_sales_row(name="Álfa")],
    )
    assert values(model.conform_prices, "code") == ["1000001"]


def test_deduplication_can_keep_invalid_price_over_valid_duplicate(model_of):
    conformed_df = model_of(price_survey=[price("5,10"), price("0")]).conform_prices
    assert values(conformed_df, "price", "repeated", "survivor", "eligible") == [
        (0, True, True, False),
        (Decimal("5.1"), True, False, False),
    ]


def test_weekly_quantiles_are_observed_values(model_of):
    week = model_of(
        price_survey=[price(str(n), outlet=n) for n in (1, 2, 3, 4)]
    ).weekly_prices.first()
    assert (
        week.median_price,
        week.mean_price,
        week.p10_price,
        week.p90_price,
        week.spread,
    ) == (2, 2.5, 1, 4, 3)
    assert week.price_stddev == pytest.approx(1.118034)


def test_coverage_requires_three_outlets_and_four_weeks(model_of):
    coverage = {"A": (3, 4), "B": (2, 4), "C": (3, 3)}
    sales = [
        make_sales_row(code=f"100000{n}", name=name) for n, name in enumerate(coverage)
    ]
    observations = [
        price(
            "4",
            outlet=ord(name) * 10 + week % outlet_count,
            day=f"2023-03-{1 + 7 * week:02}",
            place=name,
        )
        for name, (outlet_count, week_count) in coverage.items()
        for week in range(week_count)
    ]
    annual_df = model_of(
        price_survey=observations, municipal_ethanol=sales
    ).annual_prices
    assert values(annual_df, "outlets", "weeks", "enough_coverage") == [
        (2, 4, False),
        (3, 3, False),
        (3, 4, True),
    ]


def test_coverage_exceeds_100_percent_when_prices_have_no_sales(model_of):
    sales = [make_sales_row(), make_sales_row(None, "1000002", "Beta")]
    model = model_of(
        price_survey=[price("4"), price("4", 2, place="BETA")], municipal_ethanol=sales
    )
    assert values(
        model.survey_coverage, "with_sales", "with_price", "coverage_pct"
    ) == [(1, 2, 200)]


def test_adjustments_net_out_and_market_share_uses_only_positive_balances(model_of):
    january_rows = [
        make_declaration_row("A", 70),
        make_declaration_row("a", -10),
        make_declaration_row("B", 30),
        make_declaration_row("C", 10),
        make_declaration_row("D", -5),
    ]
    mart_df = model_of(
        seller_volumes=[*january_rows, make_declaration_row("D", -5, month=2)]
    ).state_month_mart
    columns = (
        "month_start",
        "net_litres",
        "positive_litres",
        "positive_sellers",
        "negative_rows",
        "hhi",
        "leader",
    )
    assert values(mart_df, *columns) == [
        (date(2023, 1, 1), 95, 100, 3, 2, 4600, "A"),
        (date(2023, 2, 1), -5, 0, 0, 1, None, None),
    ]


def test_annual_volume_excludes_negative_months(model_of):
    balances_df = model_of(
        seller_volumes=[
            make_declaration_row("A", 100),
            make_declaration_row("A", -40, month=2),
        ]
    ).company_balances
    assert values(
        competition.company_ranking(balances_df, competition.ANNUAL_MARKET),
        "volume_litres",
    ) == [100]


def test_evidence_extracts_filter_by_month_and_states(model_of):
    balances_df = model_of(
        seller_volumes=[
            make_declaration_row("A", 1, 3),
            make_declaration_row("B", 3),
            make_declaration_row("C", 9, 3, "BB"),
        ]
    ).company_balances
    extracts_df = competition.evidence_extracts(
        balances_df, 2023, 3, "E", groups=[], states=["AA"]
    )
    assert values(extracts_df, "extract_name", "place", "entity", "share_pct") == [
        ("annual_top3", 1, "B", 75),
        ("annual_top3", 2, "A", 25),
        ("march_top3", 1, "A", 100),
    ]


def test_undated_declaration_is_kept_for_audit_only(model_of):
    model = model_of(seller_volumes=[make_declaration_row("A", 1) | {"periodo": ""}])
    assert values(model.conform_seller_volumes, "month_start", "eligible") == [
        (None, False)
    ]
    assert model.dim_seller.isEmpty() and model.seller_balances.isEmpty()


def test_reconciliation_statuses(model_of):
    cases = {
        "AA": (101, "100", 12, "COMPATIVEL"),
        "BB": (102, "100", 12, "DIVERGENCIA_DE_ESCOPO"),
        "CC": (100, "100", 11, "PERIODO_INCOMPLETO"),
        "DD": (100, None, 12, "SEM_BASE_COMPARAVEL"),
        "EE": (0, "0", 12, "DIVERGENCIA_DE_ESCOPO"),
    }
    declarations = [
        make_declaration_row("A", declared_litres if month == 1 else 0, month, state)
        for state, (declared_litres, _, month_count, _) in cases.items()
        for month in range(1, month_count + 1)
    ]
    sales = [
        make_sales_row(sold_litres, state=state)
        for state, (_, sold_litres, _, _) in cases.items()
    ]
    reconciled_df = model_of(
        seller_volumes=declarations, municipal_ethanol=sales
    ).reconcile_volumes
    assert values(reconciled_df, "state", "status") == [
        (state, case[-1]) for state, case in cases.items()
    ]
