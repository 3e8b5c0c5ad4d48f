"""Test the generic operators against hand-computed and brute-force results."""

import math
import random
import statistics
from collections import Counter
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from forecourt.model.market import concentration_band
from forecourt.operators import (
    components,
    distribution,
    joins,
    ranking,
    repeats,
    shares,
    similarity,
)
from forecourt.runtime.literals import create_local_dataframe
from tests.helpers import assert_same_rows, values


def test_lookup_join_preserves_rows_and_matches_null_keys(spark):
    df = create_local_dataframe(spark, [("a",), ("a",), ("b",), (None,)], "key string")
    lookup_df = create_local_dataframe(
        spark, [("a", 1), (None, 2), ("z", 3)], "key string, found int"
    )
    assert values(joins.lookup_join(df, lookup_df, ["key"]), "key", "found") == [
        (None, 2),
        ("a", 1),
        ("a", 1),
        ("b", None),
    ]


@pytest.mark.parametrize("partitions", [1, 7])
def test_deduplication_keeps_one_row_per_key_regardless_of_partitioning(
    spark, partitions
):
    choice = random.Random(2).choice
    rows = [
        (choice([None, *range(60)]), choice([1, 2, 3, None]), choice("ab"))
        for _ in range(150)
    ] + [(0, 1, "a")] * 80
    df = create_local_dataframe(
        spark, rows, "key int, rank int, note string"
    ).repartition(partitions)
    key_counts = Counter(row[0] for row in rows)
    seen_keys = set()
    expected = []
    for row in sorted(rows, key=lambda row: (row[1] or math.inf, row[2])):
        expected.append((*row, key_counts[row[0]] > 1, row[0] not in seen_keys))
        seen_keys.add(row[0])
    assert_same_rows(repeats.flag_survivors(df, ["key"], ["rank"]), expected)
    assert_same_rows(
        repeats.flag_duplicates(df, ["key"]), (row[:4] for row in expected)
    )
    assert_same_rows(
        ranking.first_per_key(df, ["key"], ["rank"]),
        (row[:3] for row in expected if row[4]),
    )


def test_rank_by_measure_matches_full_sort(spark):
    rng = random.Random(5)
    rows = [
        (n % 3, f"s{n:03}", rng.choice([1, 1000, 1001, rng.randint(1, 10**12)]))
        for n in range(400)
    ]
    expected = []
    for group in range(3):
        group_rows = sorted(
            (row for row in rows if row[0] == group), key=lambda row: (-row[2], row[1])
        )
        expected += [
            (*row, sum(size for _, _, size in group_rows), rank)
            for rank, row in enumerate(group_rows, 1)
        ]
    df = create_local_dataframe(spark, rows, "market int, name string, size bigint")
    assert_same_rows(ranking.rank_by_measure(df, ["market"], "size", "name"), expected)


def test_top_and_bottom_returns_overlapping_rows_once(spark):
    df = create_local_dataframe(
        spark, [("a", 1), ("b", 2), ("c", 2), ("d", 3)], "name string, size int"
    )
    extremes_df = ranking.top_and_bottom(df, "size", "name", 2)
    assert values(extremes_df, "name", "is_top", "is_bottom") == [
        ("a", False, True),
        ("b", True, True),
        ("d", True, False),
    ]


def test_describe_matches_brute_force_group_statistics(spark):
    rng = random.Random(8)
    groups = {
        size: [
            (rng.randint(1, 30), rng.choice(["", "a", "b", None])) for _ in range(size)
        ]
        for size in range(1, 42)
    }
    expected = []
    for size, group_rows in groups.items():
        numbers = sorted(number for number, _ in group_rows)
        stats = (
            float(statistics.mean(numbers)),
            statistics.pstdev(numbers),
            numbers[0],
            numbers[-1],
        )
        quantiles = (
            numbers[math.ceil(Fraction(decile, 10) * size) - 1] for decile in (1, 5, 7)
        )
        expected.append(
            (
                size,
                size,
                *stats,
                *quantiles,
                len({tag for _, tag in group_rows} - {None}),
            )
        )
    df = create_local_dataframe(
        spark,
        [(size, *row) for size, group_rows in groups.items() for row in group_rows],
        "g int, x int, tag string",
    )
    assert_same_rows(
        distribution.describe(
            df, ["g"], "x", {"a": 0.1, "b": 0.5, "c": 0.7}, {"tags": "tag"}
        ),
        expected,
    )


def test_sketches_stay_within_error_bounds(spark):
    row_count = 300_000
    df = spark.range(row_count).selectExpr(
        "0 AS g",
        f"id * 7919 % {row_count} + 1 AS x",
        "if(id % 50000 = 0, '', string(id % 50000)) AS tag",
    )
    result = distribution.describe_approx(
        df, ["g"], "x", {"low": 0.1, "high": 0.9}, {"tags": "tag"}
    ).first()
    assert result.observations == row_count
    assert (result.low, result.high) == pytest.approx(
        (0.1 * row_count, 0.9 * row_count), abs=row_count / 10_000
    )
    assert result.tags == pytest.approx(50_000, rel=0.05)
    assert df.filter("tag = ''").agg(
        distribution.estimate_distinct(col("tag"))
    ).first() == (1,)


def test_approx_quantiles_are_exact_below_five_thousand_rows(spark):
    group_sizes_df = spark.range(4980, 5000).toDF("g")
    df = group_sizes_df.selectExpr("g", "explode(sequence(1, g)) AS x").repartition(16)
    quantiles = {"a": 0.1, "b": 0.25, "c": 0.5, "d": 0.75, "e": 0.9}
    approx_df = distribution.describe_approx(df, ["g"], "x", quantiles)
    assert_same_rows(
        approx_df,
        distribution.describe(df, ["g"], "x", quantiles).select(*approx_df.columns),
    )


@pytest.mark.parametrize(("last", "outliers"), [(16, []), (17, [17])])
def test_value_on_iqr_fence_is_not_an_outlier(spark, last, outliers):
    df = create_local_dataframe(
        spark, [(0, x) for x in (10, 11, 12, 13, last)], "g int, x int"
    )
    flagged_df = distribution.flag_outliers(
        df,
        distribution.describe(df, ["g"], "x", {"p25": 0.25, "p75": 0.75}),
        ["g"],
        "x",
    )
    assert set(values(flagged_df, "lower_fence", "upper_fence")) == {(8, 16)}
    assert values(flagged_df.filter("is_outlier"), "x") == outliers


def test_concentration_is_exact_at_band_thresholds(spark):
    boundary_shares = [20, 20, 15, 15, 10, 10, 5, 5]
    markets = {
        "three": ([60, 30, 10], 4600, 100, "ALTA_CONCENTRACAO"),
        "four equal": (["0.007"] * 4, 2500, 75, "ALTA_CONCENTRACAO"),
        "ten equal": ([3] * 10, 1000, 30, "BAIXA_CONCENTRACAO"),
        "boundary": (
            [share * Decimal("123456789.123") for share in boundary_shares],
            1500,
            55,
            "CONCENTRACAO_MODERADA",
        ),
        "huge boundary": (
            [share * 3 * 10**20 for share in boundary_shares],
            1500,
            55,
            "CONCENTRACAO_MODERADA",
        ),
        "just below": (
            [share * 10**12 for share in boundary_shares] + ["0.001"],
            1500,
            55,
            "BAIXA_CONCENTRACAO",
        ),
    }
    rows = [
        (name, f"s{n}", Decimal(size))
        for name, (sizes, *_) in markets.items()
        for n, size in enumerate(sizes)
    ]
    volumes_df = create_local_dataframe(
        spark, rows, "market string, seller string, size decimal(30,3)"
    )
    result_df = shares.compute_concentration(volumes_df, ["market"], "seller", "size")
    assert_same_rows(
        result_df.select(
            "market", "hhi", "top3_share_pct", concentration_band(), "leader"
        ),
        (
            (name, float(hhi), float(top3), band, "s0")
            for name, (_, hhi, top3, band) in markets.items()
        ),
    )


@pytest.mark.parametrize(
    "size", ["int(n)", "n / 100000D", "CAST(n / 100000 AS decimal(12,8))"]
)
def test_concentration_is_scale_invariant(spark, size):
    volumes_df = spark.sql(
        f"SELECT 0 AS market, n AS seller, {size} AS size FROM VALUES (4), (3), (2), (1) AS t(n)"
    )
    result_df = shares.compute_concentration(volumes_df, ["market"], "seller", "size")
    assert_same_rows(
        result_df.select("hhi", "top3_share_pct", "leader", "leader_share_pct"),
        [(3000.0, 90.0, 4, 40.0)],
    )


def test_connected_components_returns_no_rows_for_empty_graph(spark):
    assert (
        components.connected_components(
            create_local_dataframe(spark, [], "a string, b string")
        ).collect()
        == []
    )


def generate_text_variants(
    seed: int, lengths: list[int], variants_per_length: int
) -> list[str]:
    """Return sorted, distinct strings within three edits of a random base string of each length."""
    rng, variants = random.Random(seed), set()
    for length in lengths:
        base_text = "".join(rng.choices("AB ", k=length))
        for _ in range(variants_per_length):
            text = base_text
            for _ in range(rng.randint(0, 3)):
                position = rng.choice([0, len(text), rng.randint(0, len(text))])
                text = (
                    text[:position]
                    + rng.choice(["", "A", "C"])
                    + text[position + rng.randint(0, 1) :]
                )
            variants.add(text)
    return sorted(variants)
