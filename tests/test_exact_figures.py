"""Test that published metrics are rounded and classified from exact values at any magnitude."""

import math
import random
from datetime import date
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from forecourt.functions.statistics import rounded_stddev
from forecourt.model.market import concentration_band
from forecourt.operators import shares
from forecourt.queries import reports
from forecourt.reports import competition
from forecourt.runtime.literals import create_local_dataframe
from tests.helpers import values, write_raw_tables


def decimal_from_thousandths(thousandths: int) -> Decimal:
    return Decimal(f"{thousandths}E-3")


def round_half_up(value: Fraction) -> int:
    return math.floor(value + Fraction(1, 2))


def test_hhi_is_rounded_and_classified_correctly_at_any_magnitude(spark):
    rng = random.Random(1)
    boundary_shares = [20, 20, 15, 15, 10, 10, 5, 5]
    markets = [
        [share * 10**exponent for share in boundary_shares] + extra
        for exponent in (0, 9, 17, 27)
        for extra in ([], [1])
    ]
    markets += [
        [7 * 10**exponent] * num_sellers
        for exponent in (0, 25)
        for num_sellers in (1, 3, 4, 7, 32)
    ]
    markets += [
        [rng.randrange(1, 10**exponent) for _ in range(6)] for exponent in range(1, 30)
    ]
    rows = [
        (market, n, decimal_from_thousandths(size))
        for market, sizes in enumerate(markets)
        for n, size in enumerate(sizes)
    ]
    volumes = create_local_dataframe(
        spark, rows, "market int, seller int, size decimal(30,3)"
    )
    result = shares.compute_concentration(volumes, ["market"], "seller", "size")
    for market, hhi, rounded_hhi, band in result.select(
        "market", "hhi", F.round("hhi"), concentration_band()
    ).collect():
        sizes = markets[market]
        exact_hhi = Fraction(10_000 * sum(size**2 for size in sizes), sum(sizes) ** 2)
        assert (
            math.isclose(hhi, exact_hhi, rel_tol=1e-14)
            and 10_000 / len(sizes) <= hhi <= 10_000
        )
        assert rounded_hhi == round_half_up(exact_hhi)
        assert (band == "BAIXA_CONCENTRACAO", band == "ALTA_CONCENTRACAO") == (
            exact_hhi < 1500,
            exact_hhi >= 2500,
        )


def test_share_rounds_up_at_midpoint_and_down_just_below(spark):
    rng, rows, expected = random.Random(2), [], []
    for market in range(100):
        unit = rng.randrange(2 * 10**10, 4 * 10**10) * 10 ** (market % 3 * 6)
        offset = market % 2
        sizes = {"A": 62_345 * unit - offset, "B": 37_655 * unit + offset}
        rows += [
            (
                date(2023, 1, 1),
                f"{market:03}",
                "P",
                company,
                decimal_from_thousandths(size),
            )
            for company, size in sizes.items()
        ]
        expected.append((f"{market:03}", Decimal("62.34" if offset else "62.35")))
    schema = "month_start date, state string, product string, company string, net_litres decimal(30,3)"
    result = competition.annual_concentration(
        create_local_dataframe(spark, rows, schema)
    )
    assert values(result, "state", "leader_share_pct") == expected


def test_standard_deviation_is_exact_at_any_magnitude(spark):
    rng = random.Random(3)
    groups = [[base, base + 1] for base in (5000, 10**13, 10**20 - 2)] + [
        [1, 10**20 - 2],
        [1 - 10**20, 10**20 - 1],
    ]
    groups += [
        [rng.randrange(10**exponent) for _ in range(rng.randint(1, 12))]
        for exponent in range(1, 21)
    ]
    rows = [
        (group, decimal_from_thousandths(amount))
        for group, amounts in enumerate(groups)
        for amount in amounts
    ]
    result = (
        create_local_dataframe(spark, rows, "g int, x decimal(20,3)")
        .groupBy("g")
        .agg(rounded_stddev("x"))
    )
    for group, stddev in result.collect():
        amounts, n = groups[group], len(groups[group])
        doubled_stddev = (
            math.isqrt(
                4 * (n * sum(amount**2 for amount in amounts) - sum(amounts) ** 2)
            )
            // n
        )
        assert stddev == decimal_from_thousandths((doubled_stddev + 1) // 2)


def test_relative_price_is_rounded_from_exact_ratio_of_medians(spark, tmp_path):
    prices = {"A": "0,003", "B": "0,003", "C": "10000000000000,001"}
    survey = [
        {
            "estado_sigla": "AA",
            "municipio": municipality,
            "cnpj_da_revenda": f"{ord(municipality)}{week}",
            "produto": "E",
        }
        | {"data_da_coleta": f"2023-03-{1 + 7 * week:02}", "valor_de_venda": price}
        for municipality, price in prices.items()
        for week in range(4)
    ]
    sales = [
        {
            "ano": "2023",
            "uf": "AA",
            "codigo_ibge": f"10000{ord(municipality)}",
            "municipio": municipality,
        }
        | {"produto": "E", "vendas": "1"}
        for municipality in prices
    ]
    product_mappings = [
        {
            "fonte": source,
            "produto_origem_normalizado": "E",
            "produto_analitico": "E",
            "usar_analise_principal": "s",
        }
        for source in ("PRECOS", "VENDAS_MUNICIPAIS")
    ]
    data_dir = write_raw_tables(
        tmp_path,
        price_survey=survey,
        municipal_ethanol=sales,
        product_map=product_mappings,
    )
    result = reports.comparable_municipalities(spark, data_dir)
    assert values(result, "relative_price") == [1, 1, Decimal("3333333333333333.667")]
