"""Jobs over a published model. Each first publishes the current batch in ``data_dir`` to a new namespace."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.model.settings import ModelSettings
from forecourt.plans import audit, build, export, refresh
from forecourt.quality import domains
from forecourt.sources.batches import list_committed_batch_ids
from forecourt.sources.feeds import COLUMN_DICTIONARY, OUTLET_REGISTRY
from forecourt.sources.namespace import Namespace
from forecourt.sources.parquet import open_batch, read_table

STRICT_SINGLE_YEAR = ModelSettings(
    first_year=2023, last_year=2023, min_outlets=5, min_weeks=8
)


def _get_published_namespace(spark: SparkSession, data_dir: str) -> Namespace:
    namespace = Namespace.in_scratch(spark, "model")
    build.publish_model(open_batch(spark, data_dir), namespace)
    return namespace


def _read_column_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return COLUMN_DICTIONARY.apply_contract(
        read_table(spark, data_dir, COLUMN_DICTIONARY.table)
    )


def build_market_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the full model and return the row count of each stage."""
    stage_counts = _get_published_namespace(spark, data_dir).read(
        build.STAGE_COUNTS_TABLE
    )
    return stage_counts.select("stage", "row_count", "batch_id", "description")


def rebuild_chosen_batch(
    spark: SparkSession, data_dir: str, settings: ModelSettings = STRICT_SINGLE_YEAR
) -> DataFrame:
    """Overwrite the published model using the earliest committed batch and ``settings``; return table row counts."""
    namespace = _get_published_namespace(spark, data_dir)
    batch = open_batch(spark, data_dir)
    earliest_batch_id, *_ = list_committed_batch_ids(
        batch.history(OUTLET_REGISTRY), batch.ledger
    )
    build.publish_model(
        open_batch(spark, data_dir, earliest_batch_id), namespace, settings
    )
    return build.count_model_rows(namespace)


def run_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all data quality rules, store the results and return a summary by status."""
    return audit.audit_quality(_get_published_namespace(spark, data_dir)).select(
        "status", "rule_count", "affected", "rule_ids"
    )


def run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit a run and return its loads, stage row counts and rule results for sign-off."""
    namespace = _get_published_namespace(spark, data_dir)
    audit.audit_quality(namespace)
    return audit.run_summary(namespace)


def attribute_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the data catalog and return each model column's counts and documentation."""
    return audit.publish_catalog(
        _get_published_namespace(spark, data_dir),
        _read_column_dictionary(spark, data_dir),
    ).select(
        "table_name",
        "column_name",
        "row_count",
        "missing_count",
        "description",
        "expected_domain",
        "unit",
        "lineage",
    )


def sampled_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each model column using at most 100,000 rows per table, labelling the result as a sample."""
    return audit.profile_model(
        build.read_published_model(_get_published_namespace(spark, data_dir)),
        audit.SAMPLE_ROWS,
    )


def check_expected_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each model column against its expected domain in the column dictionary."""
    model = build.read_published_model(_get_published_namespace(spark, data_dir))
    domain_predicates = domains.get_domain_predicates(model.settings)
    return domains.check_domains(
        model.tables(),
        _read_column_dictionary(spark, data_dir),
        model.dim_product,
        domain_predicates,
    )


def run_analysis_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the standard reports and return a summary of each export."""
    return export.export_reports(_get_published_namespace(spark, data_dir))


def table_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables and views in the namespace after a model build, with their row counts."""
    return refresh.table_inventory(_get_published_namespace(spark, data_dir))
