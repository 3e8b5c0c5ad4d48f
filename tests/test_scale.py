"""Test the physical plan properties that let jobs scale to large and skewed inputs."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit, spark_partition_id

from forecourt.model import tables
from forecourt.model.tables import MODEL_TABLES
from forecourt.operators import joins, ranking, repeats
from forecourt.queries import incremental, model, quality, reports
from forecourt.reports.suite import DEFAULT_FOCUS, STANDARD_REPORTS
from forecourt.runtime import scratch, workload
from forecourt.sources import parquet
from tests.helpers import get_executed_plan, settings_changed, values

ROWS = 600_000

# Simulate cluster-scale execution: disable automatic broadcast joins and use tiny partitions.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame in which one third of the rows share a hot key."""
    with settings_changed(spark, LARGE_SCALE_CONF):
        yield spark.range(ROWS, numPartitions=24).selectExpr(
            "if(id % 3 = 0, 0, id) AS key", "id + 1 AS size"
        )


def largest_task_share(df: DataFrame) -> float:
    partition_ids = (
        df.select("*", spark_partition_id().alias("task")).toArrow()["task"].to_pandas()
    )
    assert len(partition_ids) == ROWS
    return partition_ids.value_counts(normalize=True).max()


def test_deduplication_distributes_identical_rows_across_partitions(skewed):
    duplicates_df = skewed.withColumn("size", lit(1))
    assert (
        largest_task_share(repeats.flag_survivors(duplicates_df, ["key"], ["size"]))
        < 0.1
    )


def test_dimension_lookup_salts_hot_key_when_too_large_to_broadcast(spark, skewed):
    with settings_changed(spark, {"spark.sql.adaptive.skewJoin.enabled": "false"}):
        joined_df = joins.dimension_lookup(
            skewed, spark.range(3).selectExpr("id AS key", "id + 10 AS code"), ["key"]
        )
        assert largest_task_share(joined_df) < 0.1
        assert dict(joined_df.where("code > 0").groupBy("code").count().collect()) == {
            10: ROWS // 3,
            11: 1,
            12: 1,
        }


def test_group_stats_join_salts_hot_key(spark, skewed):
    with settings_changed(spark, {"spark.sql.adaptive.skewJoin.enabled": "false"}):
        joined_df = joins.attach_group_stats(skewed, ["key"], members=count("size"))
        assert largest_task_share(joined_df) < 0.1
        assert dict(joined_df.groupBy("members").count().collect()) == {
            1: ROWS * 2 // 3,
            ROWS // 3: ROWS // 3,
        }
        assert largest_task_share(repeats.flag_duplicates(skewed, ["key"])) < 0.1


def test_group_stats_join_matches_hot_keys_beyond_salted_key_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 2)
    monkeypatch.setattr(joins, "SALTED_KEYS", 3)
    df = spark.range(100, numPartitions=7).selectExpr("nullif(id % 10, 0) AS key")
    assert (
        values(joins.attach_group_stats(df, ["key"], members=count("*")), "members")
        == [10] * 100
    )


def test_aqe_splits_skewed_partition_in_lookup_join(skewed):
    assert (
        largest_task_share(
            joins.lookup_join(skewed, skewed.groupBy("key").count(), ["key"])
        )
        < 0.1
    )


def test_ranking_distributes_hot_key_across_partitions(skewed):
    assert (
        largest_task_share(ranking.rank_by_measure(skewed, ["key"], "size", "size"))
        < 0.1
    )
    assert (
        largest_task_share(
            ranking.rank_by_measure(
                skewed.withColumn("tied", lit(1)), ["key"], "tied", "size"
            )
        )
        < 0.1
    )


def test_first_per_key_applies_window_group_limit_before_shuffle(skewed):
    plan = get_executed_plan(ranking.first_per_key(skewed, ["key"]))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit .*Partial", plan)


def test_only_inputs_with_few_partitions_are_repartitioned(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(1000, numPartitions=parallelism)
    assert workload.spread(partitioned_df) is partitioned_df
    assert (
        2 * workload.spread(partitioned_df.coalesce(1)).rdd.getNumPartitions()
        >= parallelism
    )


def test_model_and_reports_avoid_python_udfs_single_partitions_and_unbounded_broadcasts(
    spark, small_data
):
    with settings_changed(spark, LARGE_SCALE_CONF):
        lazy_model = model.open_model(spark, small_data)
        report_dfs = {
            report.name: report.derive(lazy_model, DEFAULT_FOCUS)
            for report in STANDARD_REPORTS
        }
        for name, df in (lazy_model.tables(MODEL_TABLES) | report_dfs).items():
            plan = get_executed_plan(df)
            assert not re.findall(
                "Python|InArrow|InPandas|Cartesian|NestedLoop|SinglePartition", plan
            ), name
            for broadcast_child in re.findall(r"BroadcastExchange.*\n(.*)", plan):
                assert (
                    f"TakeOrderedAndProject(limit={joins.SALTED_KEYS},"
                    in broadcast_child
                ), name


@pytest.mark.parametrize(
    "query", [model.municipal_year_mart, model.price_outliers, model.state_month_mart]
)
def test_prices_are_scanned_once_across_plan_branches(spark, small_data, query):
    df = query(spark, small_data)
    df.collect()
    scans = re.findall(r"FileScan parquet \[(estado_sigla.*?)\]", get_executed_plan(df))
    assert len(scans) == 1 and "nome_da_rua" not in scans[0]


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (model.conform_prices, "price_survey"),
        (quality.check_price_rules, "price_survey"),
        (incremental.incremental_price_refresh, "price_survey"),
        (model.seller_net_volume, "seller_volumes"),
        (model.state_month_mart, "seller_volumes"),
    ],
)
def test_large_feed_records_are_read_once(spark, small_data, monkeypatch, query, table):
    records_read = spark.sparkContext.accumulator(0)
    original_read_table = parquet.read_table

    def count_records(batches):
        for batch in batches:
            records_read.add(len(batch))
            yield batch

    def read_table_with_counter(session, data_dir, name):
        df = original_read_table(session, data_dir, name)
        return df.mapInArrow(count_records, df.schema) if name == table else df

    monkeypatch.setattr(parquet, "read_table", read_table_with_counter)
    # Skip repartitioning, as for a large table: the shuffle added for a small table would hide repeated reads.
    monkeypatch.setattr(tables, "spread", lambda df: df)
    query(spark, small_data).collect()
    assert records_read.value == original_read_table(spark, small_data, table).count()


def test_report_year_filter_is_applied_before_deduplication_shuffle(spark, small_data):
    plan = get_executed_plan(reports.indicator_extremes(spark, small_data))
    assert re.search(
        r"(?s)Exchange hashpartitioning\(tax_id.*year\(obs_date#\d+\) = 2024", plan
    )


def test_batch_filter_is_pushed_down_to_scan(spark, small_data):
    assert "EqualTo(lote_id," in get_executed_plan(model.dim_outlet(spark, small_data))


def test_materialize_writes_to_shared_checkpoint_directory(spark):
    (file_path,) = scratch.materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get(scratch.CHECKPOINT_SETTING) in file_path
