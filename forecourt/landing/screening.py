"""Detect data type and domain drift in delivered files before they are loaded."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    expr,
    get,
    inline,
    lit,
    struct,
    transform,
    when,
)

from forecourt.functions.dates import parse_day, parse_month
from forecourt.functions.delimited import split_fields, split_records
from forecourt.functions.identifiers import (
    clean_code,
    clean_tax_id,
    is_municipality_code,
    is_state,
    is_tax_id,
)
from forecourt.functions.numbers import parse_amount, parse_integer
from forecourt.functions.text import fold
from forecourt.landing.expected import feed_files, source_encoding, with_bytes
from forecourt.sources.csv import DELIMITER
from forecourt.sources.members import read_members

# Validators for non-empty values, keyed by the column names they apply to.
VALUE_VALIDATORS: dict[tuple[str, ...], Callable[[Column], Column]] = {
    ("data_da_coleta", "datapublicacao", "datavinculacao"): lambda value: parse_day(
        value
    ).isNotNull(),
    ("periodo",): lambda value: parse_month(value).isNotNull(),
    ("ano",): lambda value: parse_integer(value).isNotNull(),
    ("cnpj", "cnpj_da_revenda"): lambda value: is_tax_id(clean_tax_id(value)),
    ("codigo_ibge",): lambda value: is_municipality_code(clean_code(value)),
    ("estado_sigla", "uf", "uf_destino"): lambda value: is_state(fold(value)),
    ("qtd_produto_liquido",): lambda value: parse_amount(value).isNotNull(),
    ("vendas",): lambda value: parse_amount(value) >= 0,
    ("valor_de_venda",): lambda value: parse_amount(value) > 0,
}


def validate_feed_values(expected: DataFrame, files: DataFrame) -> DataFrame:
    """Return row, missing and invalid counts, and the minimum invalid value, per feed file and validated column.

    Files are read the same way as during a load, even if their delivery is invalid. Only counts are shuffled.
    """
    members_with_encoding = transform(
        "members", lambda member: member.withField("encoding", source_encoding())
    )
    feeds = feed_files(expected, files).select(
        "relative_path", "is_archive", members_with_encoding.alias("members")
    )
    blocks = read_members(
        with_bytes(feeds, files), ["relative_path", "is_archive"], DELIMITER
    )

    indexed_columns = transform(
        "column_names",
        lambda name, index: struct(name.alias("column_name"), index.alias("at")),
    )
    columns_to_validate = F.filter(
        indexed_columns,
        lambda column: column["column_name"].isin(
            [name for names in VALUE_VALIDATORS for name in names]
        ),
    )
    cells = (
        blocks.select(
            "relative_path",
            expr("if(is_archive, member, '') AS member"),
            columns_to_validate.alias("tested"),
            "text",
        )
        .withColumn("record", explode_outer(split_records("text")))
        .withColumn("fields", split_fields(col("record"), lit(DELIMITER)))
        .select("relative_path", "member", "fields", inline("tested"))
        .withColumn("value", get("fields", "at"))
    )
    value = col("value")
    is_present = expr("(trim(value) != '') IS TRUE")
    checks = [
        when(col("column_name").isin(*names), validator(value))
        for names, validator in VALUE_VALIDATORS.items()
    ]
    validated_cells = cells.withColumn(
        "invalid", when(is_present & ~coalesce(*checks, lit(False)), value)
    )
    # Pre-aggregate by invalid value so the pass over all cells uses a hash aggregate; min on strings forces a sort.
    group_keys = ["relative_path", "member", "column_name"]
    counts = validated_cells.groupBy(*group_keys, "invalid").agg(
        count("fields").alias("rows"), count_if(is_present).alias("filled")
    )
    return counts.groupBy(*group_keys).agg(
        F.sum("rows").alias("row_count"),
        expr("sum(rows - filled) AS missing_count"),
        expr("sum(if(invalid IS NULL, 0, rows)) AS invalid_count"),
        F.min("invalid").alias("example"),
    )
