"""Tests of column functions on hand-computed and random values. The malformed strings are synthetic."""

import math
import random
from datetime import date
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col

from forecourt.functions import dates, identifiers, numbers, ratios, statistics, text
from forecourt.runtime.literals import create_local_dataframe

CASES = {
    text.fold: {
        " São João ": "SAO JOAO",
        None: "",
        "a\u00a0 b\t": "A\u00a0 B\t",
        "ßý": "SSÝ",
        "a\u0303": "A\u0303",
    },
    text.name_key: {
        "Alfa S.A.": "ALFA S A",
        "ALFA S/A": "ALFA S A",
        "Alfa SA": "ALFA SA",
        "--": "",
        None: "",
    },
    text.parse_flag: {
        "Sim": True,
        " S": True,
        "1": True,
        "TRUE": True,
        "yes": False,
        "": False,
        None: None,
    },
    numbers.parse_amount: {
        "1.234,56": Decimal("1234.56"),
        "-12,5": Decimal("-12.5"),
        " 5.49 ": Decimal("5.49"),
        "5.499": Decimal(5499),
        "+5.499": Decimal("5.499"),
        "1234.567": Decimal("1234.567"),
        "12E3": Decimal(12000),
        ".5": Decimal("0.5"),
        "5.": Decimal(5),
        "-0,0005": Decimal("-0.001"),
        "5e-4": Decimal("0.001"),
        "0E50": Decimal(0),
        "1E-999999999": Decimal(0),
        "0" * 60 + "1": Decimal(1),
        "99999999999999999,999": Decimal("99999999999999999.999"),
        **dict.fromkeys(
            [
                "99999999999999999,9995",
                "1E17",
                "1E999999999999",
                "1,234.56",
                "+5,49",
                "5,",
                "NaN",
            ]
        ),
        **dict.fromkeys(["", "-", "5\n", "\t5", "5d", "\u0665", "R$ 5,49", None]),
    },
    numbers.parse_integer: {
        " 2023": 2023,
        "+02023": 2023,
        "-1": -1,
        "2023.0": None,
        "2147483648": None,
        "2023\n": None,
    },
    dates.parse_day: {
        "03/01/2022": date(2022, 1, 3),
        " 2024-02-29 ": date(2024, 2, 29),
        "10/10/1582": date(1582, 10, 10),
        **dict.fromkeys(
            [
                "3/1/2022",
                "31/04/2023",
                "2023-02-29",
                "01/01/0000",
                "2022-01-03 10:00",
                "2022-01-03\n",
                None,
            ]
        ),
    },
    dates.parse_month: {
        "2023/07": date(2023, 7, 1),
        **dict.fromkeys(["2023/13", "2023/7", "2023-07", "0000/01", None]),
    },
    identifiers.clean_tax_id: {
        "00.000.001/0001-00": "00000001000100",
        "ISENTO": "",
        "\u06651": "1",
        None: "",
    },
    identifiers.clean_code: {
        "3500001.0": "3500001",
        "1.0.0": "1.0",
        " 1.0 ": " 1.0 ",
        "1.0\n": "1.0\n",
        None: None,
    },
    identifiers.is_state: {"NA": True, "N/A": False, "AA\n": False, "": False},
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_cleaning_functions(spark, function):
    input_df = create_local_dataframe(
        spark, [(raw,) for raw in CASES[function]], "raw string"
    )
    assert dict(input_df.select("raw", function("raw")).collect()) == CASES[function]


def test_week_can_span_two_calendar_years(spark):
    dates_df = create_local_dataframe(
        spark, [(date(2022, 12, 31),), (date(2023, 1, 1),)], "day date"
    )
    date_parts = (
        dates_df.withColumns(dates.calendar_columns("day"))
        .select("year", "week_start", "iso_week")
        .collect()
    )
    assert date_parts == [
        (2022, date(2022, 12, 26), 52),
        (2023, date(2022, 12, 26), 52),
    ]


def test_rounded_percent_matches_exact_arithmetic(spark):
    rng = random.Random(3)
    near_ties = [(5 * 10**21 + offset, 10**27) for offset in (-1, 0, 1)] + [
        (-1, 200_000),
        (1, -8),
        (10**29, 1),
    ]
    pairs = near_ties + [
        (rng.randint(-(10**9), 10**9), rng.randint(1, 10**6)) for _ in range(300)
    ]
    df = create_local_dataframe(
        spark,
        [(Decimal(f"{a}E-3"), Decimal(f"{b}E-3")) for a, b in pairs],
        "a decimal(30,3), b decimal(30,3)",
    )
    for a, b, result in df.select(
        "a", "b", ratios.rounded_percent("a", "b", 38, 3)
    ).collect():
        exact = Fraction(a) / Fraction(b) * 100_000
        assert Fraction(result) * 1000 == math.floor(abs(exact) + Fraction(1, 2)) * (
            1 if exact > 0 else -1
        )


def test_ratios_are_null_for_zero_denominator(spark):
    df = spark.sql("SELECT 1 AS a, 0 AS b").select(
        ratios.percent("a", "b"), ratios.rounded_percent("a", "b", 7, 3)
    )
    assert df.first() == (None, None)


@pytest.mark.parametrize(
    ("amounts", "deviation"),
    [
        (["5.001", "5.002"], "0.001"),
        (["4.1", "4.103"], "0.002"),
        (["1", "2", "3", "4"], "1.118"),
        (["7"], "0"),
        (["0", "4E15"], "2E15"),
    ],
)
def test_rounded_stddev(spark, amounts, deviation):
    df = create_local_dataframe(
        spark, [(Decimal(amount),) for amount in amounts], "x decimal(20,3)"
    )
    assert df.agg(statistics.rounded_stddev("x")).first()[0] == Decimal(deviation)


def test_correlation_is_null_for_constant_column(spark):
    df = create_local_dataframe(
        spark, [(0.1, 1.0), (0.1, 2.0), (0.1, 4.0), (9.0, None)], "x double, y double"
    )
    assert df.agg(statistics.correlation(col("x"), col("y"))).first() == (None,)


def test_two_factor_ols_matches_numpy_lstsq(spark):
    points = np.random.default_rng(1).normal(size=(30, 3))
    df = create_local_dataframe(spark, points.tolist(), "y double, a double, b double")
    y, a, b = map(col, "yab")
    fit, collinear_fit = df.agg(
        statistics.fit_two_factor_ols(y, a, b),
        statistics.fit_two_factor_ols(y, a, a * 2 + 1),
    ).first()
    coefficients, (ss_residual,), *_ = np.linalg.lstsq(
        np.c_[np.ones(30), points[:, 1:]], points[:, 0]
    )
    assert fit == pytest.approx(
        (*coefficients, 1 - ss_residual / (30 * points[:, 0].var()))
    )
    assert collinear_fit is None
    assert df.limit(3).agg(statistics.fit_two_factor_ols(y, a, b)).first() == (None,)
