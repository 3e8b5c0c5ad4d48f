"""Tests of landing-zone jobs against per-file reference implementations, on the sample and edge-case zones."""

import json
import random
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from forecourt.landing import audits
from forecourt.plans import deliveries
from forecourt.queries import landing, sql
from forecourt.runtime.literals import create_local_dataframe
from forecourt.sources import feeds, files
from forecourt.sources.namespace import Namespace
from forecourt.sources.parquet import read_table
from tests.awkward_zone import write_edge_case_landing_zone
from tests.helpers import assert_same_rows, get_executed_plan, settings_changed, values


@pytest.fixture(scope="module")
def awkward_zone(tmp_path_factory):
    return write_edge_case_landing_zone(tmp_path_factory.mktemp("zone"))


@pytest.fixture(scope="module", params=["medium_data", "awkward_zone"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_landing_tables(spark, data_dir):
    return read_table(spark, data_dir, "expected_files"), files.from_table(
        read_table(spark, data_dir, "landing_files")
    )


def test_file_manifest_distinguishes_failure_statuses(spark, awkward_zone):
    failed_df = landing.file_manifest(spark, awkward_zone).filter(
        "status != 'verified'"
    )
    assert values(failed_df, "delivery_id", "status", "size_bytes", "sha256") == [
        (8, "empty", 0, None),
        (9, "unavailable", None, None),
        (10, "missing", None, None),
        (11, "not_a_file", None, None),
    ]


def audit_documents(spark, documents):
    rows = [
        (f"{index:05}.json", False, document.encode())
        for index, document in enumerate(documents)
    ]
    landing_files = files.from_table(
        create_local_dataframe(
            spark, rows, "relative_path string, is_dir boolean, content binary"
        )
    )
    return [
        tuple(row)[1:]
        for row in sorted(audits.audit_json_files(landing_files).collect())
    ]


def test_json_audit_handles_deep_nesting(spark):
    nested_json = (
        '{"data": [{"a": '
        + "[" * 20_000
        + "]" * 20_000
        + '}, "'
        + r"long\n" * 50_000
        + '"]}'
    )
    assert audit_documents(spark, [nested_json, nested_json[:-1]]) == [
        ("object", ["data"], 2, ["a"]),
        ("invalid", None, None, None),
    ]


def test_file_content_is_not_shuffled(spark, awkward_zone):
    with settings_changed(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        downstream_plan, _, upstream_plan = get_executed_plan(
            landing.archive_members(spark, awkward_zone)
        ).partition("MapInArrow")
    assert (
        "content" not in downstream_plan
        and "content" in upstream_plan
        and "Exchange" not in upstream_plan
    )


def test_fast_inspection_skips_csv_record_counts(spark, awkward_zone):
    full_df, fast_df = (
        landing.inspect_landing_zone(spark, awkward_zone, fast)
        for fast in (False, True)
    )
    assert_same_rows(fast_df.drop("record_count"), full_df.drop("record_count"))
    assert set(values(fast_df.filter("format != 'json'"), "record_count")) == {None}


def test_shuffling_large_archive_blocks_preserves_records(
    spark, awkward_zone, monkeypatch
):
    unshuffled_df = landing.ingest_price_archives(spark, awkward_zone)
    monkeypatch.setattr(deliveries, "LARGE_FILE_BYTES", 0)
    assert_same_rows(landing.ingest_price_archives(spark, awkward_zone), unshuffled_df)


def test_load_archives_recovers_from_partial_write_and_is_idempotent(
    spark, awkward_zone, monkeypatch
):
    namespace = Namespace.in_scratch(spark, "test")

    def append_one_row_then_fail(table, df):
        Namespace.append(namespace, table, df.limit(1))
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(namespace, "append", append_one_row_then_fail)
        deliveries.load_archives(
            namespace, feeds.PRICE_SURVEY, *read_landing_tables(spark, awkward_zone)
        )
    count_after_retry = deliveries.load_archives(
        namespace, feeds.PRICE_SURVEY, *read_landing_tables(spark, awkward_zone)
    ).count()
    loaded_df = deliveries.load_archives(
        namespace, feeds.PRICE_SURVEY, *read_landing_tables(spark, awkward_zone)
    )
    assert (
        loaded_df.count()
        == count_after_retry
        == landing.ingest_price_archives(spark, awkward_zone).count()
    )
    ((batch_id, *lineage),) = values(
        loaded_df.filter("lote_id_ = 'x'"), "lote_id", "fonte_carga", "arquivo_origem"
    )
    assert re.fullmatch(r"carga_\w+_1", batch_id) and lineage == [
        "precos_2023_1",
        "d1/p.zip!/x\\A.CSV",
    ]
