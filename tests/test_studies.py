"""Test results with no SQL equivalent against brute-force results, error bounds or held-out data."""

import math
import random
import statistics
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from forecourt.queries import model, quality, sql, studies
from forecourt.runtime.literals import create_local_dataframe
from forecourt.studies.imputation import impute_prices
from forecourt.studies.segments import FEATURES, market_segments
from tests.helpers import assert_same_rows, connect, values

MART_COLUMNS = """code string, product string, year int, state string, volume_litres decimal(20,3),
    median_price decimal(20,3), relative_price double, mean_spread double, has_sales boolean, publishable boolean"""


@pytest.fixture(params=["medium_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def name_key_sql(column: str) -> str:
    return sql.CLEANING_RULES["key"].replace("$", column)


def test_panel_price_index_matches_alternating_fixed_effects_fit(spark, data_dir):
    eligible_pdf = (
        connect(data_dir)
        .sql(sql.build_statement("eligible_prices"))
        .filter("is_main AND length(tax_id) = 14")
        .df()
    )
    expected = []
    for series_key, series_pdf in eligible_pdf.groupby(["state", "product"]):
        log_price = np.log(series_pdf["price"])
        outlet_effect = 0
        for _ in range(10):
            month_effect = (
                (log_price - outlet_effect)
                .groupby(series_pdf["month_start"])
                .transform("mean")
            )
            outlet_effect = (
                (log_price - month_effect)
                .groupby(series_pdf["tax_id"])
                .transform("mean")
            )
        monthly_pdf = month_effect.groupby(series_pdf["month_start"]).agg(
            ["size", "first"]
        )
        for month, count, effect in monthly_pdf.itertuples():
            expected.append(
                (
                    *series_key,
                    month.date(),
                    count,
                    100 * math.exp(effect - monthly_pdf["first"].iloc[0]),
                )
            )
    assert_same_rows(studies.panel_price_index(spark, data_dir), expected)


def test_approx_quantiles_are_exact_for_small_groups(spark, data_dir):
    conn = connect(data_dir)
    approx_df = model.approx_state_month_prices(spark, data_dir)
    exact_rows = (
        conn.sql(sql.build_statement("state_month_prices"))
        .select(*approx_df.columns)
        .fetchall()
    )
    for approx_row, exact_row in zip(
        sorted(approx_df.collect()), sorted(exact_rows), strict=True
    ):
        assert tuple(approx_row) == (
            *exact_row[:4],
            pytest.approx(exact_row[4], rel=0.05, abs=2),
            *exact_row[5:],
        )

    fence_columns = "code, product, year(obs_date), count(*), p25_price, p75_price, lower_fence, upper_fence"
    expected = conn.sql(
        f"SELECT {fence_columns}, count_if(is_outlier) FROM ({sql.build_statement('price_outliers')}) GROUP BY ALL"
    )
    assert_same_rows(model.approx_outlier_fences(spark, data_dir), expected.fetchall())


def test_approx_raw_profile_matches_exact_profile_within_tolerance(spark, data_dir):
    conn = connect(data_dir)
    profile_rows = quality.approx_raw_profile(spark, data_dir).collect()
    for table, column_count in Counter(row.table_name for row in profile_rows).items():
        assert column_count == [str(dtype) for dtype in conn.table(table).types].count(
            "VARCHAR"
        )
    for table, column, *metrics, approx_distinct in profile_rows:
        *expected, exact_distinct = conn.sql(
            "SELECT count(*), count(*) - count(v), max(length(v)), count(DISTINCT v)"
            f" FROM (SELECT if(trim({column}, ' ') = '', NULL, {column}) AS v FROM {table})"
        ).fetchall()[0]
        assert metrics == expected and approx_distinct == pytest.approx(
            exact_distinct, rel=0.05, abs=2
        )


@pytest.fixture(scope="module")
def mart(spark):
    """Build a synthetic municipal mart. Prices depend on state, product and year; state ZZ is never publishable."""
    rng, rows = random.Random(9), []
    for i in range(400):
        state = rng.choice(["AA", "BB", "CC", "", "ZZ"])
        for product, year in [("E", 2022), ("E", 2023), ("G", 2023)]:
            price = (
                3
                + 2 * (product == "G")
                + 0.4 * (year - 2022)
                + 0.5 * (state == "AA")
                + rng.gauss(0, 0.1)
            )
            metrics = (
                Decimal(int(rng.lognormvariate(12, 2))),
                round(Decimal(price), 3),
                rng.gauss(1, 0.03),
            )
            rows.append(
                (
                    str(1000000 + i),
                    product,
                    year,
                    state,
                    *metrics,
                    rng.random(),
                    True,
                    state != "ZZ",
                )
            )
    edge_case_rows = [
        (code, "E", 2024, "AA", Decimal(0), None, None, None, True, False)
        for code in (None, "12", "1000000")
    ]
    return create_local_dataframe(
        spark, [*rows, *rows[:20], *edge_case_rows], MART_COLUMNS
    )


def test_imputation_holdout_error_is_comparable_to_state_mean_baseline(mart):
    rows = (
        impute_prices(mart)
        .join(
            mart.select("code", "product", "year", "state").distinct(),
            ["code", "product", "year"],
        )
        .collect()
    )
    assert len(rows) == 1201 and all(0 < row.estimated_price < 7 for row in rows)
    training_prices = defaultdict(list)
    for row in rows:
        if row.role == "train":
            training_prices[row.state, row.product, row.year].append(
                float(row.observed_price)
            )
    holdout_rows = [row for row in rows if row.role == "test"]
    model_error = statistics.median(
        abs(row.estimated_price - float(row.observed_price)) for row in holdout_rows
    )
    baseline_error = statistics.median(
        abs(
            statistics.mean(training_prices[row.state, row.product, row.year])
            - float(row.observed_price)
        )
        for row in holdout_rows
    )
    assert len(holdout_rows) > 100 and model_error <= 1.1 * baseline_error


def test_imputation_does_not_leak_holdout_prices(mart):
    perturbed_df = mart.withColumn(
        "median_price", expr("if(int(code) % 5 = 0, median_price * 3, median_price)")
    )
    estimates = [
        values(impute_prices(df), "code", "product", "year", "estimated_price")
        for df in (mart, perturbed_df.repartition(5))
    ]
    assert estimates[0] == estimates[1]
    assert set(
        values(impute_prices(mart.where("int(code) % 5 = 0")), "estimated_price")
    ) == {None}


def test_segments_are_compact_and_deterministic(mart):
    first_run, second_run = (
        values(market_segments(df), *FEATURES, "segment")
        for df in (mart, mart.repartition(5))
    )
    assert (
        first_run == second_run and len(first_run) == mart.where("publishable").count()
    )
    assert_clusters_compact(first_run)


def assert_clusters_compact(segmented_rows):
    points, labels = np.array(segmented_rows)[:, :3], np.array(segmented_rows)[
        :, 3
    ].astype(int)
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(labels) == set(range(5))
    squared_distances = np.stack(
        [
            ((points - points[labels == label].mean(axis=0)) ** 2).sum(axis=1)
            for label in range(5)
        ]
    )
    assert (squared_distances.argmin(axis=0) == labels).mean() >= 0.95
    assert (
        squared_distances[labels, np.arange(len(labels))].sum()
        <= 0.7 * (points**2).sum()
    )


def test_imputation_and_segmentation_on_sample_data(spark, large_data):
    imputed_pdf = (
        studies.impute_municipal_prices(spark, large_data)
        .toPandas()
        .astype({"observed_price": float})
    )
    states_pdf = (
        model.dim_municipality(spark, large_data)
        .groupBy("code")
        .agg(F.min("state").alias("state"))
        .toPandas()
    )
    imputed_pdf = imputed_pdf.merge(states_pdf)
    market_keys = ["state", "product", "year"]
    state_means = (
        imputed_pdf[imputed_pdf.role == "train"]
        .groupby(market_keys)
        .observed_price.mean()
        .rename("baseline")
    )
    holdout_pdf = imputed_pdf[imputed_pdf.role == "test"].join(
        state_means, market_keys, "inner"
    )
    errors = (
        holdout_pdf[["estimated_price", "baseline"]]
        .sub(holdout_pdf.observed_price, axis=0)
        .abs()
        .median()
    )
    assert (
        len(holdout_pdf) > 100
        and (imputed_pdf.estimated_price > 0).all()
        and errors.estimated_price <= 1.1 * errors.baseline
    )
    assert_clusters_compact(
        values(
            studies.municipal_market_segments(spark, large_data), *FEATURES, "segment"
        )
    )


@pytest.mark.parametrize("copies", [0, 1, 3])
def test_segmentation_handles_fewer_points_than_clusters(spark, copies):
    market_row = (
        "1000001",
        "E",
        2023,
        "AA",
        Decimal(10),
        Decimal(4),
        1.0,
        9.0,
        True,
        True,
    )
    segmented_df = market_segments(
        create_local_dataframe(spark, [market_row] * copies, MART_COLUMNS)
    )
    assert values(segmented_df, "relative_spread", "segment") == [(1.0, 0)] * copies
