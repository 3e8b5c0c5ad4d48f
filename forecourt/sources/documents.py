"""Validation and structural profiling of whole JSON documents in Spark.

Spark's JSON functions accept single quotes and trailing text, and fail on deep nesting, so they cannot tell whether a
file is well-formed. Instead, each document is exploded to one row per token. Window functions compute each token's
depth and enclosing bracket, which determine the valid next tokens. The same rows provide keys and counts at any depth.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lead,
    lit,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    try_validate_utf8,
)

from forecourt.sources.files import with_content

# RFC 8259 tokens. A key includes its colon. Invalid input consumes the rest of the document and yields an empty token.
_STRING = r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_TOKEN = rf"({_STRING}(?:[ \t\r\n]*+:)?|{_NUMBER}|true|false|null|[{{}}\[\],])|[^ \t\r\n](?s:.*+)"

_TOKEN_KIND = """CASE WHEN token IN ('{', '}', '[', ']', ',') THEN token
    WHEN endswith(token, ':') THEN 'k' WHEN token != '' THEN 'v' ELSE '?' END"""
_JSON_TYPE = """CASE left(token, 1) WHEN '{' THEN 'object' WHEN '[' THEN 'array' WHEN '"' THEN 'string'
    WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' WHEN 'n' THEN 'null' ELSE 'number' END"""

# Valid kinds for the next token: "k" is a key, "v" a scalar value, and "$" the end of the document.
_ALLOWED_NEXT_KINDS = """CASE
    WHEN kind = '{' THEN 'k}'
    WHEN kind = '[' THEN 'v{[]'
    WHEN kind = ',' AND bracket.kind = '{' THEN 'k'
    WHEN kind IN (',', 'k') THEN 'v{['
    WHEN bracket.kind = '{' THEN ',}'
    WHEN bracket.kind = '[' THEN ',]'
    ELSE '$' END"""


def describe_documents(files: DataFrame) -> DataFrame:
    """Return each file's top-level JSON type (or ``invalid``) and, for objects, the keys and a ``data`` array summary.

    The summary holds the record count and the first record's keys. If ``data`` is duplicated, the last one is used.
    """
    members = (
        _add_nesting_context(_tokenize(files))
        .groupBy("relative_path", "member")
        .agg(
            expr(
                f"bool_and(contains({_ALLOWED_NEXT_KINDS}, next_kind) AND (pos > 0 OR starts_value)) AS well_formed"
            ),
            F.max("type").alias("type"),
            expr("bool_or(pos = member.pos + 1 AND kind = '[') AS is_list"),
            expr("count_if(starts_value AND depth - int(opens) = 2) AS elements"),
            expr(
                "sort_array(collect_set(key) FILTER (WHERE bracket.pos = member.pos + 2)) AS first_keys"
            ),
        )
    )
    documents = members.groupBy("relative_path").agg(
        expr("if(bool_and(well_formed), max(type), 'invalid') AS top_level_type"),
        expr("sort_array(collect_set(member.key)) AS keys"),
        expr(
            "max(struct(member.pos, is_list, elements, first_keys)) FILTER (WHERE member.key = 'data') AS data"
        ),
    )
    return documents.selectExpr(
        "relative_path",
        "top_level_type",
        "if(top_level_type = 'object', keys, NULL) AS top_level_keys",
        "if(top_level_type = 'object' AND data.is_list, data.elements, NULL) AS data_records",
        "if(top_level_type = 'object', coalesce(data.first_keys, array()), NULL) AS data_sample_keys",
    )


def _tokenize(files: DataFrame) -> DataFrame:
    """Explode each document to one row per token, or a single row if it has none. Token text is kept only for keys."""
    text = regexp_replace(
        try_validate_utf8(col("content").cast("string")), r"\A\ufeff", ""
    )
    tokens = posexplode_outer(regexp_extract_all(text, lit(_TOKEN), 1)).alias(
        "pos", "token"
    )
    return (
        with_content(files)
        .select("relative_path", tokens)
        .selectExpr(
            "relative_path",
            "pos",
            f"{_TOKEN_KIND} AS kind",
            f"if(pos = 0, {_JSON_TYPE}, NULL) AS type",
            "if(endswith(token, ':'), get(from_json('[' || btrim(token, ':') || ']', 'array<string>'), 0), NULL) AS key",
        )
    )


def _add_nesting_context(tokens: DataFrame) -> DataFrame:
    """Add the ``depth`` and the open ``bracket`` after each token, and the top-level ``member`` it belongs to."""
    document_window = Window.partitionBy("relative_path").orderBy("pos")
    depth_window = Window.partitionBy("relative_path", "depth").orderBy("pos")
    latest_key = expr(
        "last(if(kind = 'k' AND depth = 1, struct(pos, key), NULL), true)"
    )
    return (
        tokens.withColumns(
            {
                "opens": col("kind").isin("{", "["),
                "starts_value": col("kind").isin("{", "[", "v"),
            }
        )
        .withColumn(
            "depth",
            expr("sum(int(opens) - int(kind IN ('}', ']')))").over(document_window),
        )
        .withColumn("next_kind", lead("kind", 1, "$").over(document_window))
        .withColumn("member", latest_key.over(document_window))
        .withColumn(
            "bracket",
            expr("last(if(opens, struct(pos, kind), NULL), true)").over(depth_window),
        )
    )
