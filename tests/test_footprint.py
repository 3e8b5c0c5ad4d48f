"""Tests of shuffle, sort and storage volume, which determine the disk and memory needed for large inputs."""

import re
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame

from forecourt.model import market, marts, observations, prices
from forecourt.model.settings import DEFAULT_SETTINGS
from forecourt.operators import distribution, groups, joins, repeats
from forecourt.plans import build
from forecourt.queries.model import open_model
from forecourt.reports import coverage
from forecourt.runtime import scratch, storage, workload
from forecourt.sources.namespace import Namespace
from tests.helpers import (
    assert_same_rows,
    get_executed_plan,
    settings_changed,
    values,
    write_raw_tables,
)

ROWS = 20_000


def plan_nodes(node) -> Iterator:
    """Yield every node of an executed plan, including those inside AQE query stages."""
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from plan_nodes(node.executedPlan())
    elif re.search("QueryStage", node.nodeName()):
        yield from plan_nodes(node.plan())
    for index in range(node.children().size()):
        yield from plan_nodes(node.children().apply(index))


def collect_shuffle_metrics(
    df: DataFrame, metric: str = "shuffleRecordsWritten"
) -> list[int]:
    """Execute ``df`` and return the value of ``metric`` for each shuffle."""
    df.collect()
    nodes = plan_nodes(df._jdf.queryExecution().executedPlan())
    return [
        node.metrics().apply(metric).value()
        for node in nodes
        if node.nodeName() == "Exchange"
    ]


@pytest.fixture
def few_repeats(spark):
    """Return a DataFrame with unique keys, except for the first ten rows, whose key is null."""
    return spark.range(ROWS, numPartitions=4).selectExpr(
        "if(id < 10, NULL, id) AS key", "id AS size"
    )


def test_flag_survivors_avoids_shuffling_unique_keys(few_repeats):
    assert (
        sum(
            collect_shuffle_metrics(
                repeats.flag_survivors(few_repeats, ["key"], ["size"])
            )
        )
        < ROWS / 100
    )


def test_flag_survivors_is_exact_despite_bitmap_collisions(few_repeats, monkeypatch):
    monkeypatch.setattr(repeats, "BITMAP_WORDS", 1)
    expected = [
        (None if n < 10 else n, n, n < 10, n == 0 or n >= 10) for n in range(ROWS)
    ]
    assert_same_rows(repeats.flag_survivors(few_repeats, ["key"], ["size"]), expected)


def test_partition_count_scales_with_published_table_size(spark, monkeypatch):
    monkeypatch.setattr(
        workload,
        "SOURCE_BYTES_PER_PARTITION",
        8 * ROWS // spark.sparkContext.defaultParallelism,
    )
    namespace = Namespace.in_scratch(spark, "test")
    partition_counts = []
    for row_count in (ROWS, 4 * ROWS):
        keys_df = spark.range(row_count, numPartitions=1).selectExpr(
            "md5(string(id)) AS key", "id % 2 AS part"
        )
        published_df = namespace.publish("keys", keys_df, ["part"])
        partition_counts.append(
            workload.repartition_for_memory(published_df, "key").rdd.getNumPartitions()
        )
    assert partition_counts[1] == pytest.approx(4 * partition_counts[0], rel=0.15)


def test_published_row_key_uses_under_40_bytes_per_row(spark):
    keys_df = spark.range(ROWS, numPartitions=1).selectExpr(
        "sha2(string(id), 256) AS row_key"
    )
    (path,) = Namespace.in_scratch(spark, "test").publish("keys", keys_df).inputFiles()
    with storage.open_file(path) as file:
        assert file.size() < 40 * ROWS


def test_weekly_prices_shuffle_each_observation_once(spark):
    eligible = spark.range(ROWS, numPartitions=4).selectExpr(
        "string(id % 50) AS code",
        "'SP' || id % 2 AS state",
        "string(id % 3) AS product",
        "string(id) AS tax_id",
        "date_add(DATE '2023-01-01', int(id % 31)) AS obs_date",
        "CAST(id AS decimal(20,3)) AS price",
    )
    assert collect_shuffle_metrics(prices.aggregate_weekly(eligible)) == [ROWS]


def get_last_write_plan(spark, table: str) -> str:
    """Return the physical plan of the most recent write to ``table``."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = (
        executions.apply(index).physicalPlanDescription()
        for index in reversed(range(executions.size()))
    )
    return next(plan for plan in plans if re.search(rf"Arguments: \S+/{table},", plan))


def test_append_partition_matches_columns_by_name_without_sorting(spark):
    namespace = Namespace.in_scratch(spark, "test")
    namespace.append_partition(
        "parts", spark.range(2).selectExpr("id AS a", "'x' AS part"), "part", "x"
    )
    namespace.append_partition(
        "parts", spark.range(1).selectExpr("id AS b", '"it\'s" AS part'), "part", "it's"
    )
    assert "Sort" not in get_last_write_plan(spark, "parts")
    assert values(namespace.read("parts"), "part", "a", "b") == [
        ("it's", None, 0),
        ("x", 0, None),
        ("x", 1, None),
    ]


def test_flag_duplicates_shuffles_only_candidate_duplicates(few_repeats):
    flagged_df = repeats.flag_duplicates(few_repeats, ["key"])
    assert sum(collect_shuffle_metrics(flagged_df)) < ROWS / 100
    assert values(flagged_df.where("repeated"), "size") == list(range(10))


def test_seller_balances_shuffle_each_total_once(spark):
    totals_df = spark.range(ROWS, numPartitions=4).selectExpr(
        "add_months(DATE '2023-01-01', int(id % 12)) AS month_start",
        "string(id % 5) AS state",
        "string(id % 3) AS product",
        "string(id % 7) AS source_product",
        "string(id) AS seller_key",
        "1L AS rows",
        "1L AS eligible_rows",
        "CAST(id AS decimal(30,3)) AS net_litres",
        "0L AS negative_rows",
    )
    sellers_df = spark.range(1).selectExpr(
        "string(id) AS seller_key",
        "'A' AS company",
        "'B' AS seller_group",
        "TRUE AS is_mapped",
    )
    assert collect_shuffle_metrics(market.seller_net_volume(totals_df, sellers_df)) == [
        ROWS
    ]


def test_select_survivors_does_not_sort_before_shuffle(spark):
    columns = (*observations.DEDUP_KEY, *observations.SURVIVOR_ORDER)
    resolved_df = spark.range(100, numPartitions=2).selectExpr(
        *(f"id % 10 AS {name}" for name in columns)
    )
    survivors_df = observations.select_survivors(resolved_df, DEFAULT_SETTINGS)
    assert len(survivors_df.collect()) == 10
    assert "Sort" not in get_executed_plan(survivors_df).rpartition("Exchange")[2]


@pytest.fixture
def eligible(spark):
    """Return skewed observations spanning two calendar years, with half of the rows in one municipality."""
    return spark.range(ROWS, numPartitions=4).selectExpr(
        "string(if(id % 2 = 0, 0, id % 10)) AS code",
        "'S' || id % 3 AS state",
        "'P' || id % 7 DIV 6 AS product",
        "'G' || id % 7 AS source_product",
        "string(id % 997) AS tax_id",
        "date_add(DATE '2022-12-20', int(id % 31)) AS obs_date",
        "CAST(if(id % 101 = 0, id * 9, id % 3001) AS decimal(20,3)) AS price",
    )


def test_outliers_shuffle_each_observation_once(eligible):
    *others, largest = sorted(
        collect_shuffle_metrics(prices.flag_price_outliers(eligible))
    )
    assert largest == ROWS and sum(others) < ROWS / 100


def test_skewed_groups_are_split_out_and_get_same_outlier_bounds(eligible, monkeypatch):
    monkeypatch.setattr(groups, "CROWDED_ROWS", ROWS // 4)
    df = eligible.selectExpr(
        "nullif(code, '0') AS code", "nullif(product, 'P1') AS kind", "price"
    )
    keys = ["code", "kind"]
    skew_split = groups.split_by_skew(df, keys)
    assert set(values(skew_split.crowded, *keys)) == {(None, "P0")}
    quartiles_df = distribution.describe(df, keys, "price", distribution.QUARTILES)
    expected_df = distribution.flag_outliers(df, quartiles_df, keys, "price")
    assert_same_rows(
        distribution.flag_exact_outliers(skew_split, keys, "price"), expected_df
    )


def test_municipal_facts_share_one_shuffle_and_leave_no_temp_table(spark, eligible):
    namespace = Namespace.in_scratch(spark, "test")
    bucketed = build._group_by_municipal_year(namespace, eligible)
    weekly_df = prices.aggregate_weekly(bucketed)
    for fact_df in (
        weekly_df,
        prices.aggregate_annual(weekly_df, bucketed, DEFAULT_SETTINGS),
        prices.flag_price_outliers(bucketed),
    ):
        assert sum(collect_shuffle_metrics(fact_df)) < ROWS / 20
    assert namespace.tables() == {}


def test_bucketed_municipal_facts_include_skewed_groups(spark, eligible, monkeypatch):
    outliers_df = prices.flag_price_outliers(eligible)
    monkeypatch.setattr(groups, "CROWDED_ROWS", ROWS // 10)
    bucketed = build._group_by_municipal_year(
        Namespace.in_scratch(spark, "test"), eligible
    )
    assert 0 < bucketed.crowded.count() < ROWS
    assert_same_rows(
        prices.aggregate_weekly(bucketed), prices.aggregate_weekly(eligible)
    )
    assert_same_rows(
        *(
            prices.aggregate_annual(
                prices.aggregate_weekly(source), source, DEFAULT_SETTINGS
            )
            for source in (bucketed, eligible)
        )
    )
    assert_same_rows(prices.flag_price_outliers(bucketed), outliers_df)


def test_published_low_cardinality_decimal_uses_about_one_byte_per_row(spark):
    amounts_df = spark.range(ROWS, numPartitions=1).selectExpr(
        "CAST(pmod(hash(id), 250) / 37 AS decimal(20,3)) AS price"
    )
    (path,) = (
        Namespace.in_scratch(spark, "test").publish("amounts", amounts_df).inputFiles()
    )
    with storage.open_file(path) as file:
        assert file.size() < 1.3 * ROWS


def test_write_by_year_avoids_sort_and_keeps_null_dates(spark):
    df = spark.range(4).selectExpr(
        "id", "make_date(nullif(2021 + int(id), 2021), 12, 1) AS month_start"
    )
    table = "conform_seller_volumes"
    published_df = build._write_by_year(
        Namespace.in_scratch(spark, "test"), table, df, DEFAULT_SETTINGS
    )
    assert "Sort" not in get_last_write_plan(spark, table)
    assert values(published_df, "id", build.PARTITION_YEAR) == [
        (0, None),
        (1, 2022),
        (2, 2023),
        (3, 2024),
    ]


def test_deduplication_partition_size_does_not_grow_with_input(spark, monkeypatch):
    monkeypatch.setattr(
        workload,
        "SOURCE_BYTES_PER_PARTITION",
        8 * ROWS // spark.sparkContext.defaultParallelism,
    )
    constant_columns = (*observations.DEDUP_KEY[1:], *observations.SURVIVOR_ORDER)
    max_partition_sizes = []
    for row_count in (ROWS, 4 * ROWS):
        df = spark.range(row_count, numPartitions=1).selectExpr(
            "md5(string(id)) AS tax_id", *(f"0 {name}" for name in constant_columns)
        )
        survivors_df = observations.select_survivors(
            scratch.materialize(df), DEFAULT_SETTINGS
        )
        max_partition_sizes.append(
            survivors_df.selectExpr("spark_partition_id()")
            .toPandas()
            .value_counts()
            .max()
        )
    assert max_partition_sizes[1] < 1.3 * max_partition_sizes[0]


def test_large_dimension_lookup_avoids_shuffle_when_few_keys_are_used(spark):
    dim_df = spark.range(ROWS).selectExpr(
        "nullif(id, 0) AS key", "md5(string(id)) AS code"
    )
    fact_df = spark.range(ROWS, numPartitions=4).selectExpr(
        "nullif(id % 20 - 1, 0) AS key"
    )
    with settings_changed(spark, {"spark.sql.autoBroadcastJoinThreshold": "32k"}):
        joined_df = joins.dimension_lookup(fact_df, dim_df, ["key"])
        assert collect_shuffle_metrics(joined_df) == []
    assert_same_rows(joined_df, joins.lookup_join(fact_df, dim_df, ["key"]))


def test_false_positive_duplicates_stay_rare_when_bitmap_fills(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BITMAP_WORDS", 25)
    df = spark.range(ROWS, numPartitions=4).selectExpr(
        "if(id < 200, id DIV 2, id) AS key", "id AS size"
    )
    assert (
        max(collect_shuffle_metrics(repeats.flag_survivors(df, ["key"], ["size"])))
        < 200 + ROWS / 100
    )


@pytest.fixture
def resolved(eligible):
    """Return the ``eligible`` observations with the extra columns needed as input to deduplication."""
    return eligible.selectExpr(
        "*", "TRUE AS is_main", "'a.csv' AS source_file", "'A' AS brand"
    )


def test_annual_outlet_count_reuses_deduplication_partitioning(resolved):
    survivors_df = observations.select_survivors(resolved, DEFAULT_SETTINGS)
    annual_df = prices.aggregate_annual(
        prices.aggregate_weekly(survivors_df), survivors_df, DEFAULT_SETTINGS
    )
    assert sum(collect_shuffle_metrics(annual_df)) < 3.1 * ROWS


def test_municipality_lookup_without_broadcast_does_not_replicate_dimension(spark):
    municipalities_df = spark.range(ROWS).selectExpr(
        "'SP' AS state", "string(id) AS folded_name", "string(id) AS code"
    )
    df = spark.range(ROWS, numPartitions=4).selectExpr(
        "'SP' AS state", "string(id) AS municipality"
    )
    with settings_changed(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = observations.with_municipality_code(df, municipalities_df)
        assert sum(collect_shuffle_metrics(joined_df)) < 2.1 * ROWS
    assert_same_rows(
        joined_df.select("municipality", "code"),
        municipalities_df.select("folded_name", "code"),
    )


def test_products_are_colocated_by_municipality_and_week_with_many_partitions(
    eligible, monkeypatch
):
    monkeypatch.setattr(workload, "small_partition_count", lambda df: 64)
    weekly_df = prices.aggregate_weekly(eligible)
    partition_assignments = weekly_df.selectExpr(
        "code", "week_start", "spark_partition_id()"
    ).collect()
    assert len(set(partition_assignments)) == len(
        {row[:2] for row in partition_assignments}
    )
    assert_same_rows(
        weekly_df,
        prices.aggregate_weekly(
            groups.split_by_skew(
                prices.select_municipal_columns(eligible), prices.MUNICIPAL_YEAR_KEY
            )
        ),
    )


def test_dimension_lookup_broadcasts_despite_many_unmatched_keys(spark):
    dim_df = spark.range(ROWS).selectExpr(
        "md5(string(nullif(id, 0))) AS key", "nullif(id, 2) AS code"
    )
    fact_df = spark.range(ROWS, numPartitions=4).selectExpr(
        "md5(string(if(id % 2 = 0, nullif(id % 20, 0), -id))) AS key"
    )
    with settings_changed(spark, {"spark.sql.autoBroadcastJoinThreshold": "32k"}):
        joined_df = joins.dimension_lookup(fact_df, dim_df, ["key"])
        assert collect_shuffle_metrics(joined_df) == []
    assert_same_rows(joined_df, joins.lookup_join(fact_df, dim_df, ["key"]))


@pytest.fixture
def few_main_prices(tmp_path):
    """Write synthetic raw tables where one price in fifty is for ethanol, a main product only in the sales feed."""
    rules = [
        ("PRECOS", "ETANOL", "E", "0"),
        ("PRECOS", "DIESEL", "D", "0"),
        ("VENDAS_MUNICIPAIS", "ETANOL", "E", "1"),
    ]
    rule_columns = (
        "fonte",
        "produto_origem_normalizado",
        "produto_analitico",
        "usar_analise_principal",
    )
    sales_row = {
        "ano": "2023",
        "uf": "AA",
        "codigo_ibge": "1000001",
        "municipio": "Alfa",
        "produto": "ETANOL",
    }
    survey_rows = [
        {
            "estado_sigla": "AA",
            "municipio": "ALFA",
            "cnpj_da_revenda": str(n),
            "produto": "DIESEL" if n % 50 else "ETANOL",
            "data_da_coleta": f"2023-03-{1 + n % 31:02}",
            "valor_de_venda": f"4,{n % 97:02}",
        }
        for n in range(ROWS)
    ]
    return write_raw_tables(
        tmp_path,
        product_map=[dict(zip(rule_columns, rule, strict=True)) for rule in rules],
        municipal_ethanol=[sales_row | {"vendas": "100"}],
        price_survey=survey_rows,
    )


@pytest.mark.parametrize("places_fit_broadcast", [True, False])
def test_municipal_mart_shuffles_only_main_products(
    spark, few_main_prices, monkeypatch, places_fit_broadcast
):
    # Mimic a large table, which would not be repartitioned.
    monkeypatch.setattr("forecourt.model.tables.spread", lambda df: df)
    monkeypatch.setattr(joins, "fits_broadcast", lambda df: places_fit_broadcast)
    model = open_model(spark, few_main_prices)
    for df in (model.municipal_year_mart, coverage.comparable_municipalities(model)):
        assert max(collect_shuffle_metrics(df)) == ROWS // 50
        assert values(df, "product", "outlets") == [("E", ROWS // 50)]
    expected_df = marts.build_municipal_year_mart(
        model.mapped_sales, model.annual_prices, model.dim_product
    )
    assert_same_rows(model.municipal_year_mart, expected_df)


@pytest.mark.parametrize("table", ["conform_prices", "annual_prices"])
def test_municipal_mart_reuses_materialized_prices(spark, few_main_prices, table):
    lazy_model, model = (open_model(spark, few_main_prices) for _ in range(2))
    model.use_stored(table, scratch.materialize(getattr(lazy_model, table)))
    assert not any(
        "price_survey" in path for path in model.municipal_year_mart.inputFiles()
    )
    assert_same_rows(model.municipal_year_mart, lazy_model.municipal_year_mart)
