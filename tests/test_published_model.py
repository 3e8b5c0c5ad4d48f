"""Test the published model and its downstream jobs against the reference SQL."""

import pytest

from forecourt.model.tables import MODEL_TABLES
from forecourt.plans import build
from forecourt.quality import domains
from forecourt.queries import publishing, quality, sql
from forecourt.runtime.literals import create_local_dataframe
from forecourt.sources.feeds import COLUMN_DICTIONARY
from forecourt.sources.namespace import Namespace
from forecourt.sources.parquet import open_batch
from tests.helpers import assert_same_rows, connect, run_reference_sql, values

DICTIONARY_COLUMNS = ", ".join(f"{name} string" for name in COLUMN_DICTIONARY.columns)


@pytest.fixture(scope="module", params=["small_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def namespace(spark, data_dir):
    namespace = Namespace.in_scratch(spark, "test")
    build.publish_model(open_batch(spark, data_dir), namespace)
    return namespace


def row_count(data_dir: str, query_name: str) -> int:
    return len(run_reference_sql(data_dir, query_name))


def test_published_tables_match_reference_sql(namespace, data_dir):
    for table_name, df in build.read_published_model(namespace).tables().items():
        assert_same_rows(df, run_reference_sql(data_dir, table_name).fetchall())


def test_domain_checks_report_drift(spark, namespace, data_dir):
    violation_filters = {
        ("conform_prices", "price", "Acima de zero"): "price <= 0",
        (
            "conform_prices",
            "product",
            "lista de regras",
        ): "product NOT IN (SELECT product FROM product_rules)",
        ("conform_prices", "obs_date", "dentro do recorte"): "false",
        ("conform_seller_volumes", "state", "duas letras"): "NOT state_valid",
        ("reconcile_volumes", "year", "dentro do recorte"): "false",
        ("reconcile_volumes", "status", "quatro rótulos"): "false",
        ("market_concentration", "hhi", "até 100"): "hhi > 100",
    }
    unchecked_statuses = {
        ("dim_state", "region", "cinco nomes"): "untestable",
        ("gone", "state", "duas letras"): "stale_entry",
    }
    entries = [
        (table, column, None, domain, None, None)
        for table, column, domain in (*violation_filters, *unchecked_statuses)
    ]
    model = build.read_published_model(namespace)
    report_df = domains.check_domains(
        model.tables(),
        create_local_dataframe(spark, entries, DICTIONARY_COLUMNS),
        model.dim_product,
        domains.get_domain_predicates(model.settings),
    )
    actual = {
        (row.table_name, row.column_name, row.expected_domain): (
            row.status,
            row.violations,
        )
        for row in report_df.collect()
    }
    for key, condition in violation_filters.items():
        violation_count = len(run_reference_sql(data_dir, key[0]).filter(condition))
        assert actual.pop(key) == (
            "drift" if violation_count else "ok",
            violation_count,
        )
    for key, status in unchecked_statuses.items():
        assert actual.pop(key) == (status, None)
    assert set(actual.values()) == {("undocumented", None)}


def test_sample_dictionary_has_no_untestable_domains(spark, small_data):
    statuses = set(
        values(publishing.check_expected_domains(spark, small_data), "status")
    )
    assert statuses == {"ok", "drift", "undocumented", "stale_entry"}


def test_catalog_report_returns_profiles_of_selected_columns(spark, small_data):
    report_df = quality.catalog_report(
        spark, small_data, "conform_prices", ["price", "code"]
    )
    profile = run_reference_sql(small_data, "profile_columns")
    expected = profile.filter(
        "table_name = 'conform_prices' AND column_name IN ('price', 'code')"
    )
    assert_same_rows(report_df.select(*profile.columns), expected.fetchall())
    assert [row.expected_domain for row in report_df.collect()] == [
        "7 algarismos",
        "acima de zero",
    ]


def test_rebuild_of_earlier_batch_matches_reference_sql(spark, small_data):
    (earliest_batch_id,) = (
        run_reference_sql(small_data, "registry_batches")
        .order("number")
        .select("batch_id")
        .fetchall()[0]
    )
    conn = connect(small_data)
    conn.execute(
        f"CREATE TABLE current_batch AS SELECT '{earliest_batch_id}' AS lote_id"
    )
    sql_overrides = {
        "2022 AND 2024": "2023 AND 2023",
        "2022-01-01": "2023-01-01",
        "2024-12-31": "2023-12-31",
        "3 AND weeks >= 4": "5 AND weeks >= 8",
    }
    expected = []
    for table in MODEL_TABLES:
        for query_name in (*sql.get_dependencies(table), table):
            query_body = sql.read_query_body(query_name)
            for default, override in sql_overrides.items():
                query_body = query_body.replace(default, override)
            conn.execute(f"CREATE TABLE IF NOT EXISTS {query_name} AS\n{query_body}")
        relation = conn.table(table)
        covered_count = (
            len(relation.filter("enough_coverage"))
            if "enough_coverage" in relation.columns
            else None
        )
        expected.append((table, len(relation), covered_count, earliest_batch_id))
    assert_same_rows(publishing.rebuild_chosen_batch(spark, small_data), expected)
