"""Run the stages of the fuel-market pipeline."""

import argparse
import sys
from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from forecourt.landing.expected import FAILED, read_expected_files
from forecourt.model.settings import ModelSettings
from forecourt.plans import audit, build, export, ingest, prepare, refresh
from forecourt.quality.catalog import list_catalog
from forecourt.reports.suite import DEFAULT_FOCUS, ReportFocus
from forecourt.runtime.session import session_builder
from forecourt.sources import files
from forecourt.sources.batches import BatchError
from forecourt.sources.namespace import Namespace

Options = argparse.Namespace


def _run_inspect(spark: SparkSession, options: Options) -> DataFrame:
    """Write the technical manifest of everything in a landing zone."""
    manifest = prepare.inspect_landing_zone(
        files.from_folder(spark, options.raw), options.output, options.fast
    )
    return manifest.select(
        "relative_path", "format", "size_bytes", "record_count", "error"
    ).orderBy("relative_path")


def _run_prepare(spark: SparkSession, options: Options) -> DataFrame:
    """Verify the deliveries and unpack their archives."""
    results = prepare.prepare_landing_zone(
        read_expected_files(spark, options.expected), options.raw, options.metadata
    )
    if (
        failures := results.filter(results.status == FAILED)
        .orderBy("delivery_id")
        .take(options.rows)
    ):
        raise refresh.DeliveryError("; ".join(failure.error for failure in failures))
    return results


def _run_load(spark: SparkSession, options: Options) -> DataFrame:
    """Load the files in a prepared delivery's manifest as a new batch."""
    namespace = _attach_namespace(spark, options)
    folders = refresh.Folders(options.raw, options.config, options.metadata)
    batch_id = refresh.load_delivery(namespace, options.delivery, folders)
    return ingest.control_totals(ingest.open_batch(namespace, batch_id))


def _run_load_folder(spark: SparkSession, options: Options) -> DataFrame:
    """Load a folder of feed files that has no manifest, given as --raw, as a new batch."""
    namespace = _attach_namespace(spark, options)
    batch_id = ingest.load_batch(namespace, options.raw, options.config)
    return ingest.control_totals(ingest.open_batch(namespace, batch_id))


def _run_build(spark: SparkSession, options: Options) -> DataFrame:
    """Publish the model of the current batch, or of a chosen one."""
    stage_counts = build.build_model(
        _attach_namespace(spark, options), _build_settings(options), options.batch
    )
    return stage_counts.select("stage", "row_count", "batch_id")


def _run_quality(spark: SparkSession, options: Options) -> DataFrame:
    """Run the quality rules over the published model."""
    namespace = _attach_namespace(spark, options)
    audit.audit_quality(namespace)
    return audit.run_summary(namespace)


def _run_catalog(spark: SparkSession, options: Options) -> DataFrame:
    """Publish the data catalog."""
    dictionary = audit.read_dictionary(spark, options.config)
    catalog = audit.publish_catalog(
        _attach_namespace(spark, options), dictionary, options.sample
    )
    return (
        catalog.groupBy("table_name", "row_count", "profile_mode")
        .count()
        .withColumnRenamed("count", "columns")
    )


def _run_describe(spark: SparkSession, options: Options) -> DataFrame:
    """List the published catalog, optionally for one table and chosen columns."""
    return list_catalog(
        _attach_namespace(spark, options).read(audit.CATALOG),
        options.table,
        options.columns,
    )


def _run_reports(spark: SparkSession, options: Options) -> DataFrame:
    """Export the standard reports as tables of the namespace."""
    focus = ReportFocus(tuple(options.groups), options.year, options.product)
    return export.export_reports(_attach_namespace(spark, options), focus=focus)


def _run_refresh(spark: SparkSession, options: Options) -> DataFrame:
    """Prepare, load, model, audit and catalog one delivery."""
    folders = refresh.Folders(options.raw, options.config, options.metadata)
    expected_files = read_expected_files(spark, options.expected)
    return refresh.full_refresh(
        _attach_namespace(spark, options),
        expected_files,
        folders,
        _build_settings(options),
        options.start_at,
    )


def _run_tables(spark: SparkSession, options: Options) -> DataFrame:
    """List the namespace's tables with their row counts."""
    return refresh.table_inventory(_attach_namespace(spark, options))


def _attach_namespace(spark: SparkSession, options: Options) -> Namespace:
    return Namespace(spark, options.namespace, options.location).attach()


def _build_settings(options: Options) -> ModelSettings:
    return ModelSettings(
        **{field.name: getattr(options, field.name) for field in fields(ModelSettings)}
    )


_SETTINGS_OPTIONS = {
    field.name: (
        {"action": "store_true"}
        if field.type is bool
        else {"type": int, "default": field.default}
    )
    for field in fields(ModelSettings)
}
_OPTIONS = {
    "namespace": {"required": True, "help": "the schema that holds the tables"},
    "location": {
        "help": "the folder of the tables; needed without a persistent metastore"
    },
    "raw": {"required": True, "help": "the landing zone"},
    "config": {
        "required": True,
        "help": "the folder of product_map, seller_map and column_dictionary",
    },
    "metadata": {
        "required": True,
        "help": "the folder for manifests and success markers",
    },
    "expected": {
        "required": True,
        "help": "the expected files, as JSON lines or Parquet",
    },
    "output": {"required": True, "help": "a new folder for the manifest"},
    "fast": {"action": "store_true", "help": "do not count records"},
    "delivery": {
        "required": True,
        "type": int,
        "help": "the id of a prepared delivery",
    },
    "batch": {"help": "a committed batch id"},
    "sample": {"type": int, "help": "profile at most this many rows per table"},
    "table": {},
    "columns": {"nargs": "+"},
    "groups": {
        "nargs": "+",
        "default": DEFAULT_FOCUS.groups,
        "help": "the economic groups to follow",
    },
    "year": {
        "type": int,
        "default": DEFAULT_FOCUS.year,
        "help": "the year in which states are compared",
    },
    "product": {
        "default": DEFAULT_FOCUS.product,
        "help": "the product by which states are compared",
    },
    "start_at": {"choices": refresh.STAGES, "default": refresh.STAGES[0]},
    "rows": {"type": int, "default": 50, "help": "how many result rows to print"},
    **_SETTINGS_OPTIONS,
}
_STORAGE_OPTIONS = ("namespace", "location")
_COMMANDS = {
    "inspect": (_run_inspect, ("raw", "output", "fast")),
    "prepare": (_run_prepare, ("expected", "raw", "metadata")),
    "load": (_run_load, (*_STORAGE_OPTIONS, "raw", "config", "metadata", "delivery")),
    "load-folder": (_run_load_folder, (*_STORAGE_OPTIONS, "raw", "config")),
    "build": (_run_build, (*_STORAGE_OPTIONS, *_SETTINGS_OPTIONS, "batch")),
    "quality": (_run_quality, _STORAGE_OPTIONS),
    "catalog": (_run_catalog, (*_STORAGE_OPTIONS, "config", "sample")),
    "describe": (_run_describe, (*_STORAGE_OPTIONS, "table", "columns")),
    "reports": (_run_reports, (*_STORAGE_OPTIONS, "groups", "year", "product")),
    "refresh": (
        _run_refresh,
        (
            *_STORAGE_OPTIONS,
            "expected",
            "raw",
            "config",
            "metadata",
            *_SETTINGS_OPTIONS,
            "start_at",
        ),
    ),
    "tables": (_run_tables, _STORAGE_OPTIONS),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="forecourt", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for name, (handler, option_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in (*option_names, "rows"):
            subparser.add_argument(f"--{option.replace('_', '-')}", **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and print its result. Return 1 if the input or the store's state is invalid for the command."""
    options = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or session_builder().getOrCreate()
    try:
        options.run(spark, options).show(options.rows, truncate=60)
    except (BatchError, FileNotFoundError, ValueError, refresh.DeliveryError) as error:
        print(f"forecourt: {error}", file=sys.stderr)
        return 1
    return 0
