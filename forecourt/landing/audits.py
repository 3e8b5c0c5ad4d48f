"""Audit all files in a landing zone, including unexpected ones. ``files`` comes from ``sources.files``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    array_position,
    array_remove,
    array_size,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    isnotnull,
    isnull,
    lit,
    lower,
    posexplode,
    sort_array,
    struct,
    transform,
    trim,
    try_element_at,
    when,
    zeroifnull,
)

from forecourt.functions.delimited import split_fields, split_records
from forecourt.functions.numbers import parse_integer
from forecourt.operators.joins import attach_group_stats
from forecourt.runtime import scratch
from forecourt.sources.documents import describe_documents
from forecourt.sources.files import CONTENT_COLUMNS, has_suffix, is_readable
from forecourt.sources.members import LARGE_FILE_BYTES, final_readings, read_all_members

# Lowercase source headers of the columns that hold the period a file covers.
PERIOD_HEADER = "período"
YEAR_HEADER = "ano"

_LAYOUT_COLUMNS = ("relative_path", "member", "encoding", "delimiter", "header")
_COVERAGE_COLUMNS = ("row_count", "period_min", "period_max", "year_min", "year_max")


def audit_csv_files(files: DataFrame, fast: bool = False) -> DataFrame:
    """Return the encoding, delimiter, header, record count and period range of each CSV file and archive member.

    Corrupt archives produce no rows. ``fast`` skips record parsing and leaves counts and periods null.
    """
    return _audit_members(files, fast).filter("member IS NOT NULL")


def list_header_fields(files: DataFrame) -> DataFrame:
    """List the header fields of each CSV file and archive member with their normalized column names."""
    fields = posexplode(arrays_zip("header", "column_names"))
    return (
        final_readings(_blocks(files, headers_only=True))
        .select("relative_path", "member", fields)
        .selectExpr(
            "relative_path",
            "member",
            "pos + 1 AS ordinal",
            "col.header AS raw_name",
            "col.column_names AS column_name",
        )
    )


def audit_json_files(files: DataFrame) -> DataFrame:
    """Return each JSON document's top-level type and keys, and the size and keys of its ``data`` list."""
    return describe_documents(files.filter(is_readable() & has_suffix(".json")))


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Find non-empty files with identical content at multiple paths, which a load would double-count."""
    checksums = files.filter("NOT is_dir").select(
        "relative_path", "size_bytes", "sha256"
    )
    non_empty_files = scratch.materialize(checksums).filter("size_bytes > 0")
    with_counts = attach_group_stats(
        non_empty_files,
        ["sha256"],
        copies=count("*"),
        first_path=F.min("relative_path"),
    )
    return with_counts.filter("copies > 1")


def build_technical_manifest(files: DataFrame, fast: bool = False) -> DataFrame:
    """Return one row per file with its format, size, checksum, record count and nested CSV and JSON audit results.

    Unreadable or corrupt files have the format ``error`` and null metrics.
    """
    csv_files = (
        _audit_members(files, fast)
        .groupBy("relative_path")
        .agg(
            bool_or(isnull("member")).alias("damaged"),
            F.sum("row_count").alias("csv_records"),
            sort_array(
                collect_list(struct(*_LAYOUT_COLUMNS[1:], *_COVERAGE_COLUMNS))
            ).alias("csv_files"),
        )
    )
    error = (
        when(isnull("size_bytes"), "The file cannot be read")
        .when(col("damaged"), "The archive or one of its CSV members is damaged")
        .when(
            col("top_level_type") == "invalid",
            "The document is not well-formed UTF-8 JSON",
        )
    )
    format_by_extension = (
        when(has_suffix(f".{extension}"), extension)
        for extension in ("zip", "csv", "json")
    )
    return (
        files.filter(
            "NOT is_dir AND substring_index(relative_path, '/', -1) != '.gitkeep'"
        )
        .join(csv_files, "relative_path", "left")
        .join(audit_json_files(files), "relative_path", "left")
        .withColumn("error", error)
        .withColumn(
            "format",
            coalesce(
                when(isnotnull("error"), "error"),
                *format_by_extension,
                lit("unrecognized"),
            ),
        )
        .withColumn("csv_records", lit(None) if fast else zeroifnull("csv_records"))
        .selectExpr(
            "relative_path",
            "format",
            "if(error IS NULL, size_bytes, NULL) AS size_bytes",
            "if(error IS NULL, sha256, NULL) AS sha256",
            "if(format IN ('zip', 'csv'), coalesce(array_size(csv_files), 0L), NULL) AS csv_count",
            "if(format IN ('zip', 'csv'), csv_records, data_records) AS record_count",
            "error",
            "if(error IS NULL, csv_files, NULL) AS csv_files",
            "top_level_type",
            "top_level_keys",
            "data_sample_keys",
        )
    )


def _blocks(files: DataFrame, headers_only: bool) -> DataFrame:
    delimited_files = files.filter(
        is_readable() & (has_suffix(".csv") | has_suffix(".zip"))
    )
    sources = delimited_files.select(
        "relative_path", *CONTENT_COLUMNS, has_suffix(".zip").alias("is_archive")
    )
    return read_all_members(sources, ["relative_path"], headers_only)


def _distinct_column_values(position_col: str) -> Column:
    """Return the distinct trimmed, non-empty values of one column within a block."""

    def extract_value(record: Column) -> Column:
        return trim(
            try_element_at(split_fields(record, col("delimiter")), col(position_col))
        )

    return when(
        col(position_col) > 0,
        array_remove(array_distinct(transform("records", extract_value)), ""),
    )


def _audit_members(files: DataFrame, fast: bool) -> DataFrame:
    """Summarize each block in the task that unpacks it; blocks of large files in storage are repartitioned first."""
    is_large = isnotnull("uri") & (col("size_bytes") > LARGE_FILE_BYTES)
    large_file_blocks = _blocks(files.filter(is_large), fast).repartition(
        "relative_path", "reading", "block"
    )
    normalized_header = transform("header", lambda field: lower(trim(field)))
    blocks = (
        _blocks(files.filter(~is_large), fast)
        .union(large_file_blocks)
        .withColumns(
            {
                "records": split_records("text"),
                "period_at": array_position(normalized_header, PERIOD_HEADER).cast(
                    "int"
                ),
                "year_at": array_position(normalized_header, YEAR_HEADER).cast("int"),
            }
        )
        .withColumns(
            {
                "periods": _distinct_column_values("period_at"),
                "years": transform(_distinct_column_values("year_at"), parse_integer),
            }
        )
    )
    member_stats = blocks.groupBy(*_LAYOUT_COLUMNS, "reading").agg(
        (lit(None).cast("bigint") if fast else F.sum(array_size("records"))).alias(
            "row_count"
        ),
        F.min(array_min("periods")).alias("period_min"),
        F.max(array_max("periods")).alias("period_max"),
        F.min(array_min("years")).alias("year_min"),
        F.max(array_max("years")).alias("year_max"),
    )
    return final_readings(member_stats)
