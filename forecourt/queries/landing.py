"""Landing-zone jobs over the ``landing_files`` (binary file contents) and ``expected_files`` tables."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.landing import audits, expected, screening
from forecourt.plans import deliveries, prepare
from forecourt.runtime import scratch, storage
from forecourt.sources import files
from forecourt.sources.feeds import PRICE_SURVEY, SELLER_VOLUMES
from forecourt.sources.namespace import Namespace
from forecourt.sources.parquet import read_table


def _read_landing_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.from_table(read_table(spark, data_dir, "landing_files"))


def _read_expected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "expected_files")


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the arrival status, size and hash of each expected file."""
    expected_files = _read_expected_files(spark, data_dir).select(
        "relative_path", "delivery_id", "source"
    )
    return expected.file_manifest(expected_files, _read_landing_zone(spark, data_dir))


def archive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the CSV members selected from each expected archive, or the reason the archive was rejected."""
    return expected.archive_members(
        _read_expected_files(spark, data_dir), _read_landing_zone(spark, data_dir)
    )


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and unexpected columns in each delivered feed file."""
    return expected.check_required_columns(
        _read_expected_files(spark, data_dir), _read_landing_zone(spark, data_dir)
    )


def screen_delivery_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and invalid values per typed column in each delivered feed file."""
    return screening.validate_feed_values(
        _read_expected_files(spark, data_dir), _read_landing_zone(spark, data_dir)
    )


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the encoding, delimiter, header, record count and periods of each CSV file and archive member."""
    return audits.audit_csv_files(_read_landing_zone(spark, data_dir))


def json_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the structure of each JSON document."""
    return audits.audit_json_files(_read_landing_zone(spark, data_dir))


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each source header field to its normalized column name."""
    return audits.list_header_fields(_read_landing_zone(spark, data_dir))


def repeated_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find byte-identical duplicate files in the landing zone."""
    return audits.find_duplicate_files(_read_landing_zone(spark, data_dir))


def inspect_landing_zone(
    spark: SparkSession, data_dir: str, fast: bool = False
) -> DataFrame:
    """Write the landing zone's technical manifest and return each file's format, size, hash and record count."""
    manifest = prepare.inspect_landing_zone(
        _read_landing_zone(spark, data_dir),
        scratch.new_scratch_path(spark, "manifest"),
        fast,
    )
    return manifest.select(
        "relative_path",
        "format",
        "size_bytes",
        "sha256",
        "csv_count",
        "record_count",
        "error",
    )


def prepare_landing_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and extract each delivery, write manifests and success markers, and return the validation results."""
    scratch_dir = scratch.new_scratch_path(spark, "landing")
    raw_root = storage.join(scratch_dir, "raw")
    metadata_root = storage.join(scratch_dir, "metadata")
    return prepare.prepare_landing_zone(
        _read_expected_files(spark, data_dir),
        raw_root,
        metadata_root,
        _read_landing_zone(spark, data_dir),
    )


def ingest_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare all deliveries and load them from their manifests; return the stored totals per delivery and feed.

    To exercise failure recovery, a first load is left incomplete after writing the price feed.
    """
    namespace = Namespace.in_scratch(spark, "deliveries")
    scratch_dir = scratch.new_scratch_path(spark, "landing")
    roots = storage.join(scratch_dir, "raw"), storage.join(scratch_dir, "metadata")
    landing_files = _read_landing_zone(spark, data_dir)
    prepared_files = prepare.prepared_files(
        prepare.prepare_landing_zone(
            _read_expected_files(spark, data_dir), *roots, landing_files
        ),
        *roots,
    )
    partial_load = deliveries.PreparedLoad(namespace, prepared_files, landing_files)
    if deliveries.PRICE_FEED in partial_load.feeds:
        partial_load.append(deliveries.PRICE_FEED)
    deliveries.load_prepared(namespace, prepared_files, landing_files)
    return deliveries.delivery_totals(namespace)


def ingest_price_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the price archives from all valid deliveries and return the known columns of the stored records."""
    namespace = Namespace.in_scratch(spark, "deliveries")
    return deliveries.load_archives(
        namespace,
        PRICE_SURVEY,
        _read_expected_files(spark, data_dir),
        _read_landing_zone(spark, data_dir),
    ).select(
        *deliveries.ORIGIN,
        "estado_sigla",
        "municipio",
        "revenda",
        "cnpj_da_revenda",
        "nome_da_rua",
        "numero_rua",
        "complemento",
        "bairro",
        "cep",
        "produto",
        "data_da_coleta",
        "valor_de_venda",
        "unidade_de_medida",
        "bandeira",
    )


def ingest_seller_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the Latin-1 declarations from all valid deliveries and return the known columns of the stored records."""
    namespace = Namespace.in_scratch(spark, "deliveries")
    loaded_df = deliveries.load_archives(
        namespace,
        SELLER_VOLUMES,
        _read_expected_files(spark, data_dir),
        _read_landing_zone(spark, data_dir),
    )
    return loaded_df.select("delivery_id", "relative_path", *SELLER_VOLUMES.columns)


def append_evolving_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the plain CSV files from all valid deliveries with schema evolution, and describe the stored columns."""
    namespace = Namespace.in_scratch(spark, "deliveries")
    return deliveries.load_plain_files(
        namespace,
        _read_expected_files(spark, data_dir),
        _read_landing_zone(spark, data_dir),
    )
