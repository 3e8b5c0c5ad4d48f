"""Tests that incremental and streaming jobs match the batch result regardless of arrival order or restarts."""

import random
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from forecourt.model import registry
from forecourt.model.settings import ModelSettings
from forecourt.plans.outlet_history import OutletTable
from forecourt.plans.price_refresh import MonthlyPriceFact
from forecourt.queries.model import open_model
from forecourt.runtime import scratch, storage
from forecourt.runtime.literals import create_local_dataframe
from forecourt.sources import feeds
from forecourt.sources.parquet import open_batch
from forecourt.sources.versions import KeyedTable
from forecourt.streaming.concentration import MarketConcentration
from forecourt.streaming.intake import PriceIngestion
from forecourt.streaming.job import stream_feed
from forecourt.streaming.weekly import WeeklyPrices
from tests.helpers import assert_same_rows, make_raw_table, run_reference_sql, values


@pytest.fixture(scope="module")
def lookups(spark, awkward_data):
    model = open_model(spark, awkward_data)
    return scratch.materialize(model.dim_municipality), scratch.materialize(
        model.product_rules
    )


def make_price_row(day: str, price: str, source_file: str = "b.csv") -> dict:
    base_row = {
        "estado_sigla": "AA",
        "municipio": "São João",
        "cnpj_da_revenda": "1",
        "produto": "ETANOL",
    }
    return base_row | {
        "data_da_coleta": day,
        "valor_de_venda": price,
        "arquivo_origem": source_file,
    }


def make_declaration_row(period: str, seller: str, litres: str) -> dict:
    return {
        "periodo": period,
        "uf_destino": "AA",
        "produto": "Álcool",
        "vendedor": seller,
        "qtd_produto_liquido": litres,
    }


def test_keyed_table_upserts_deletes_and_compacts(spark, tmp_path):
    rng, expected = random.Random(1), {}
    table = KeyedTable(spark, str(tmp_path), ["key"], compact_after=3)
    for batch_id in range(7):
        changed_keys = rng.sample(range(8), 4)
        updates_df = create_local_dataframe(
            spark, [(key, batch_id) for key in changed_keys[:3]], "key int, value int"
        )
        expected |= dict.fromkeys(changed_keys, batch_id)
        del expected[changed_keys[3]]
        table.upsert(
            batch_id,
            updates_df,
            create_local_dataframe(spark, [(key,) for key in changed_keys], "key int"),
        )
        table.upsert(batch_id, updates_df.selectExpr("key", "-1 AS value"))
        assert_same_rows(table.read(), expected.items())


@pytest.mark.parametrize(
    ("name", "feed", "make_job", "last_table"),
    [
        (
            "stream_price_intake",
            feeds.PRICE_SURVEY,
            lambda job_dir, _, rules_df: PriceIngestion(job_dir, rules_df),
            "tallies",
        ),
        ("stream_weekly_prices", feeds.PRICE_SURVEY, WeeklyPrices, "weeks"),
        (
            "stream_market_concentration",
            feeds.SELLER_VOLUMES,
            lambda job_dir, _, rules_df: MarketConcentration(job_dir, rules_df),
            "markets",
        ),
    ],
)
def test_stream_matches_batch_after_out_of_order_data_and_crash(
    spark,
    awkward_data,
    lookups,
    tmp_path,
    monkeypatch,
    name,
    feed,
    make_job,
    last_table,
):
    source_table = pq.read_table(f"{awkward_data}/{feed.table}.parquet")
    shuffled_indices = random.Random(3).sample(
        range(len(source_table)), len(source_table)
    )
    (input_dir := tmp_path / "arrivals").mkdir()

    def write_and_process(*parts: int):
        for part in parts:
            pq.write_table(
                source_table.take(shuffled_indices[part::3]),
                input_dir / f"{part}.parquet",
            )
        return make_job(str(tmp_path / "job"), *lookups).catch_up(
            stream_feed(spark, feed, input_dir, files_per_batch=1)
        )

    def fail_before_last_commit(uri, document, write_json=storage.write_json):
        if f"/job/{last_table}/" in uri:
            raise OSError("stopped")
        write_json(uri, document)

    initial_df = write_and_process()
    assert (
        initial_df.collect() == [] and initial_df.dtypes == write_and_process(0).dtypes
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(storage, "write_json", fail_before_last_commit)
        write_and_process(1, 2)
    expected = run_reference_sql(awkward_data, name)
    assert_same_rows(write_and_process().select(*expected.columns), expected.fetchall())


def test_late_row_replaces_survivor_and_can_delete_weekly_aggregate(
    spark, lookups, tmp_path
):
    job = WeeklyPrices(str(tmp_path), *lookups)
    batches = [
        [
            make_price_row("02/01/2023", "4,10"),
            make_price_row("09/01/2023", "4,20"),
            make_price_row("16/01/2023", "4,30"),
        ],
        [
            make_price_row("02/01/2023", "0", "a.csv"),
            make_price_row("09/01/2023", "9,00", "a.csv"),
            make_price_row("16/01/2023", "4,30"),
        ],
        [make_price_row("not a day", "1")],
    ]
    for batch_id, rows in enumerate(batches):
        job.apply(
            job.prepare(spark.createDataFrame(make_raw_table("price_survey", rows))),
            batch_id,
        )
    assert values(job.result(), "week_start", "median_price") == [
        (date(2023, 1, 9), 9),
        (date(2023, 1, 16), Decimal("4.3")),
    ]
    assert values(job.weeks.changed_keys(1), "week_start") == [
        date(2023, 1, 2),
        date(2023, 1, 9),
    ]


def corrupt_files(directory: Path, pattern: str) -> None:
    """Corrupt the files matching ``pattern`` so that any attempt to read them fails."""
    assert [path.write_bytes(b"unreadable") for path in directory.glob(pattern)]


def test_late_row_reads_only_its_month_or_week_partition(spark, lookups, tmp_path):
    initial_df, late_df = (
        spark.createDataFrame(make_raw_table("price_survey", rows))
        for rows in (
            [make_price_row("02/01/2023", "4"), make_price_row("06/02/2023", "5")],
            [make_price_row("03/01/2023", "3")],
        )
    )
    fact = MonthlyPriceFact(str(tmp_path), *lookups)
    stream = WeeklyPrices(str(tmp_path), *lookups)
    fact.apply("a", initial_df)
    stream.apply(stream.prepare(initial_df), 0)
    corrupt_files(tmp_path, "loads/*/month_start=2023-02-01/*.parquet")
    corrupt_files(tmp_path, "journal/*/week_start=2023-02-06/*.parquet")
    fact.apply("b", late_df)
    stream.apply(stream.prepare(late_df), 1)
    assert (
        values(fact.read(), "median_price")
        == values(stream.result(), "median_price")
        == [3, 5]
    )


def test_late_declaration_reads_only_its_month_partition(spark, lookups, tmp_path):
    job = MarketConcentration(str(tmp_path), lookups[1])
    on_time_rows = [
        make_declaration_row("2023/01", "A", "1"),
        make_declaration_row("2023/02", "A", "1"),
    ]
    for batch_id, rows in enumerate(
        [on_time_rows, [make_declaration_row("2023/01", "B", "1")]]
    ):
        job.apply(
            job.prepare(spark.createDataFrame(make_raw_table("seller_volumes", rows))),
            batch_id,
        )
        corrupt_files(tmp_path, "balances/changes/*/month_start=2023-02-01/*.parquet")
    assert values(job.result(), "month_start", "sellers") == [
        (date(2023, 1, 1), 2),
        (date(2023, 2, 1), 1),
    ]


def test_stream_respects_prefer_valid_prices_setting(spark, lookups, tmp_path):
    job = WeeklyPrices(str(tmp_path), *lookups, ModelSettings(prefer_valid_prices=True))
    for batch_id, row in enumerate(
        [make_price_row("02/01/2023", "4"), make_price_row("02/01/2023", "0", "a.csv")]
    ):
        job.apply(
            job.prepare(spark.createDataFrame(make_raw_table("price_survey", [row]))),
            batch_id,
        )
    assert values(job.result(), "median_price") == [4]


def test_negative_adjustment_removes_seller_or_entire_market(spark, lookups, tmp_path):
    job = MarketConcentration(str(tmp_path / "job"), lookups[1])
    (input_dir := tmp_path / "arrivals").mkdir()

    def write_and_process(name: str, *rows: dict) -> list:
        pq.write_table(
            make_raw_table("seller_volumes", rows), input_dir / f"{name}.parquet"
        )
        return values(
            job.catch_up(stream_feed(spark, feeds.SELLER_VOLUMES, input_dir)),
            "month_start",
            "sellers",
            "leader_key",
        )

    initial_result = write_and_process(
        "a",
        make_declaration_row("2023/01", "A", "70"),
        make_declaration_row("2023/01", "B", "30"),
        make_declaration_row("2023/02", "A", "5"),
    )
    assert initial_result == [(date(2023, 1, 1), 2, "A"), (date(2023, 2, 1), 1, "A")]
    assert write_and_process(
        "b",
        make_declaration_row("2023/01", "A", "-70"),
        make_declaration_row("2023/02", "A", "-6"),
    ) == [(date(2023, 1, 1), 1, "B")]


def test_load_overwrites_only_affected_month_partitions(spark, lookups, tmp_path):
    fact = MonthlyPriceFact(str(tmp_path), *lookups)
    loads = {
        "2022-2": [make_price_row("not a day", "1")],
        "2023-1": [make_price_row(f"02/0{month}/2023", "4,10") for month in (1, 2, 3)],
        "2023-2": [
            make_price_row("02/01/2023", "0", "a.csv"),
            make_price_row("02/02/2023", "9,00", "a.csv"),
        ],
    }

    def apply_load(load_id: str) -> list:
        fact.apply(
            load_id,
            spark.createDataFrame(make_raw_table("price_survey", loads[load_id])),
        )
        return values(
            fact.read(), "month_start", "median_price", "observations", "refreshed_by"
        )

    def list_march_files() -> list[Path]:
        return sorted(tmp_path.glob("fact/month_start=2023-03-01/*"))

    assert apply_load("2022-2") == []
    assert len(apply_load("2023-1")) == 3
    original_march_files = list_march_files()
    expected = [
        (date(2023, 2, 1), 9, 1, "2023-2"),
        (date(2023, 3, 1), Decimal("4.1"), 1, "2023-1"),
    ]
    assert apply_load("2023-2") == expected
    assert list_march_files() == original_march_files != []
    assert apply_load("2023-1") == expected


def test_outlet_merge_resumes_and_is_idempotent(spark, awkward_data, tmp_path):
    raw_batch = open_batch(spark, awkward_data)
    oldest_snapshot_df = registry.deduplicate_outlets(
        registry.parse_registry(
            open_batch(spark, awkward_data, "b9").rows(feeds.OUTLET_REGISTRY)
        )
    )
    OutletTable(spark, str(tmp_path)).merge("b9", oldest_snapshot_df)

    resumed_table = OutletTable(spark, str(tmp_path))
    resumed_table.catch_up(raw_batch)
    resumed_table.merge("b9", oldest_snapshot_df)
    assert resumed_table.merged_batches() == ["b9", "b2", "b3"]
    assert_same_rows(
        resumed_table.catch_up(raw_batch),
        run_reference_sql(awkward_data, "upsert_outlets").fetchall(),
    )
