"""Bulk-load deliveries, one batch per delivery, from their manifests or directly from the landing zone.

Deliveries are too numerous and too small to get a partition each, so the batch id is a regular column and one append
can write many deliveries. Each attempt generates its own batch ids and writes the ledger last. Readers only see
batches in the ledger, so a failed attempt needs no cleanup: the next one loads whatever is still uncommitted.
Deliveries with an invalid file or a rejected archive are skipped entirely.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    explode_outer,
    expr,
    flatten,
    lit,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from forecourt.landing.expected import (
    ALL_KINDS,
    ARCHIVES,
    SOURCE_FEEDS,
    examine_inputs,
    of_successful_deliveries,
    source_encoding,
    with_bytes,
)
from forecourt.operators.joins import union_by_name
from forecourt.operators.profiling import profile_columns
from forecourt.runtime import scratch
from forecourt.runtime.literals import create_local_dataframe
from forecourt.runtime.parallel import in_parallel
from forecourt.runtime.workload import repartition_across_cores
from forecourt.sources import headers
from forecourt.sources.batches import (
    BatchError,
    new_batch_id,
    add_lineage_columns,
    utc_now,
    timestamp_ntz_literal,
)
from forecourt.sources.csv import DELIMITER, stored_name
from forecourt.sources.feeds import BATCH_ID, LINEAGE, LOADED_AT, SOURCE_FILE, Feed
from forecourt.sources.files import base_name
from forecourt.sources.members import LARGE_FILE_BYTES, read_members, records
from forecourt.sources.namespace import Namespace

LEDGER = "delivery_ledger"
ORIGIN = ("delivery_id", "relative_path", "member")
# The half-yearly price sources share one feed. Every other source has its own feed.
PRICE_FEED = "precos"

_RESERVED = (*ORIGIN, "source", "feed", *LINEAGE)
_LEDGER_SCHEMA = f"delivery_id bigint, feed string, files bigint, {BATCH_ID} string, {LOADED_AT} timestamp_ntz"


def get_delivery_table_name(feed: str) -> str:
    """Return the name of the table that stores a feed's deliveries."""
    return headers.column_names([f"delivered {feed}"])[0]


def read_ledger(namespace: Namespace) -> DataFrame:
    """Return one row per committed delivery and feed, with its batch id and file count."""
    return (
        namespace.read(LEDGER)
        if namespace.has(LEDGER)
        else create_local_dataframe(namespace.spark, [], _LEDGER_SCHEMA)
    )


def read_committed(namespace: Namespace, feed: str) -> DataFrame:
    """Read the feed's records that belong to committed batches."""
    feed_df = namespace.read(get_delivery_table_name(feed))
    committed_batches = read_ledger(namespace).filter(col("feed") == feed)
    return feed_df.join(committed_batches, [BATCH_ID, "feed"], "left_semi").select(
        *feed_df.drop("feed").columns
    )


class LoadAttempt:
    """A load attempt made up of any number of ``append`` calls followed by one ``commit``.

    Input DataFrames must have ``delivery_id`` and ``feed`` columns.
    """

    def __init__(self, namespace: Namespace):
        self.namespace = namespace
        self.loaded_at = utc_now()
        self._batch_id = concat_ws(
            "_", lit(new_batch_id(self.loaded_at)), "delivery_id"
        )

    def uncommitted(self, files: DataFrame) -> DataFrame:
        """Return the ``files`` whose delivery and feed are not yet in the ledger."""
        if not self.namespace.has(LEDGER):
            return files
        return scratch.materialize(
            files.join(
                read_ledger(self.namespace), ["delivery_id", "feed"], "left_anti"
            )
        )

    def append(self, feed: str, blocks: DataFrame, columns: Iterable[str]) -> None:
        """Append the records in ``blocks`` (see ``sources.members``) as strings, with lineage columns."""
        column_mapping = {name: stored_name(name, _RESERVED) for name in columns}
        records_df = records(
            blocks, column_mapping, [*ORIGIN, "source", "feed"], DELIMITER
        )
        with_source_file = records_df.withColumn(
            SOURCE_FILE, concat_ws("!/", "relative_path", "member")
        )
        with_lineage = add_lineage_columns(
            with_source_file, col("source"), self._batch_id, self.loaded_at
        )
        self.namespace.append(
            get_delivery_table_name(feed), with_lineage.drop("source")
        )

    def commit(self, files: DataFrame) -> None:
        """Record the loaded ``files`` in the ledger.

        A delivery's ledger rows are written to the same file, so they become visible atomically.
        """
        entries = files.groupBy("delivery_id", "feed").agg(
            F.sum(size("members")).alias("files")
        )
        batch_columns = {
            BATCH_ID: self._batch_id,
            LOADED_AT: timestamp_ntz_literal(self.loaded_at),
        }
        self.namespace.append(
            LEDGER, entries.withColumns(batch_columns).repartition("delivery_id")
        )


class PreparedLoad:
    """Loads the output of ``prepare.prepared_files``. Call ``append`` for each of ``feeds``, then ``commit``.

    ``files`` provides the contents of plain files when the landing zone is a table rather than a folder.
    """

    def __init__(
        self,
        namespace: Namespace,
        prepared_files: DataFrame,
        files: DataFrame | None = None,
    ):
        self._attempt = LoadAttempt(namespace)
        feed = when(col("source").startswith(PRICE_FEED), PRICE_FEED).otherwise(
            col("source")
        )
        single_member = array(
            struct(
                base_name("relative_path").alias("member"),
                source_encoding().alias("encoding"),
            )
        )
        inputs = prepared_files.withColumnRenamed("member", "unpacked").withColumns(
            {"feed": feed, "members": single_member}
        )
        self._files = self._attempt.uncommitted(
            inputs.withColumn("is_archive", lit(False))
        )
        files_to_read = repartition_across_cores(self._files, "uri")
        if files is not None:
            plain_files = with_bytes(
                self._files.filter("unpacked IS NULL").drop("uri"), files
            )
            files_to_read = union_by_name(
                [files_to_read.filter("unpacked IS NOT NULL"), plain_files]
            )
        blocks = read_members(
            files_to_read,
            ["delivery_id", "relative_path", "source", "feed", "unpacked"],
            DELIMITER,
        )
        self._blocks = scratch.materialize(
            blocks.withColumn("member", col("unpacked")), partition_by=["feed"]
        )
        feed_columns = self._blocks.select(
            _feed_name_expr(), explode_outer("column_names").alias("name")
        )
        self.feeds = dict(
            feed_columns.groupBy("feed").agg(sort_array(collect_set("name"))).collect()
        )
        self._appended: set[str] = set()

    def append(self, feed: str) -> None:
        """Append the feed's records from all uncommitted deliveries, keeping every delivered column."""
        blocks = self._blocks.withColumn("feed", _feed_name_expr()).filter(
            col("feed") == feed
        )
        self._attempt.append(feed, blocks, self.feeds[feed])
        self._appended.add(feed)

    def commit(self) -> None:
        """Commit each delivery atomically across all of its feeds."""
        if pending := sorted(self.feeds.keys() - self._appended):
            raise BatchError(f"The load still lacks {', '.join(pending)}")
        self._attempt.commit(self._files)


def load_prepared(
    namespace: Namespace, prepared_files: DataFrame, files: DataFrame | None = None
) -> None:
    """Load and commit the deliveries from ``prepare.prepared_files`` that are not yet in the ledger."""
    load = PreparedLoad(namespace, prepared_files, files)
    in_parallel(namespace.spark, load.append, load.feeds)
    load.commit()


def delivery_totals(namespace: Namespace) -> DataFrame:
    """Return the batch id and the file, row and non-null cell counts for each committed delivery and feed."""
    ledger = read_ledger(namespace)

    def compute_feed_totals(feed: str) -> DataFrame:
        df = read_committed(namespace, feed)
        non_null_count = sum(
            (count(name) for name in df.drop(*_RESERVED).columns), lit(0)
        )
        aggregations = count("*").alias("row_count"), non_null_count.alias(
            "filled_cells"
        )
        return df.groupBy(BATCH_ID, lit(feed).alias("feed")).agg(*aggregations)

    empty_df = create_local_dataframe(
        namespace.spark,
        [],
        f"{BATCH_ID} string, feed string, row_count bigint, filled_cells bigint",
    )
    totals = union_by_name(
        [
            empty_df,
            *map(compute_feed_totals, ledger.agg(collect_set("feed")).first()[0]),
        ]
    )
    return (
        ledger.join(totals, [BATCH_ID, "feed"], "left")
        .fillna(0)
        .selectExpr(
            "delivery_id",
            "feed",
            f"{BATCH_ID} AS batch_id",
            "files",
            "row_count",
            "filled_cells",
        )
    )


def load_archives(
    namespace: Namespace, feed: Feed, expected: DataFrame, files: DataFrame
) -> DataFrame:
    """Load the selected members of the feed's archives without extracting to storage, and return all committed rows.

    Each member is parsed using its own header. Columns outside the feed's schema are preserved.
    """
    attempt = LoadAttempt(namespace)
    pattern = next(
        pattern for pattern, candidate in SOURCE_FEEDS.items() if candidate is feed
    )
    inputs = _get_valid_inputs(expected, files, ARCHIVES, feed.encoding).withColumn(
        "feed", lit(feed.table)
    )
    archives = attempt.uncommitted(
        inputs.filter(col("is_archive") & col("source").rlike(pattern))
    )
    header_fields = archives.select(
        "size_bytes", explode(_column_names_expr()).alias("column_name")
    )
    delivered_columns, max_size_bytes = header_fields.agg(
        collect_set("column_name"), zeroifnull(F.max("size_bytes"))
    ).first()

    blocks = _blocks(archives, files)
    if max_size_bytes > LARGE_FILE_BYTES:
        blocks = blocks.repartition("relative_path", "member", "block")
    attempt.append(
        feed.table, blocks, dict.fromkeys([*feed.columns, *sorted(delivered_columns)])
    )
    attempt.commit(archives)
    return read_committed(namespace, feed.table)


def load_plain_files(
    namespace: Namespace, expected: DataFrame, files: DataFrame, num_loads: int = 2
) -> DataFrame:
    """Append the plain CSV files to one table per source, and return a profile of the stored columns.

    The backlog is processed in ``num_loads`` ranges of delivery ids, so a failure loses the work of only one range.
    Each load writes only the columns present in its files; the table schema evolves to include them all.
    """
    inputs = _get_valid_inputs(expected, files, ALL_KINDS, "UTF-8").withColumn(
        "feed", col("source")
    )
    csv_files = _assign_load_numbers(inputs.filter("kind = 'csv'"), num_loads)
    header_fields = csv_files.select(
        "source", "load", explode_outer(_column_names_expr()).alias("column_name")
    )
    columns_per_load = header_fields.groupBy("load", "source").agg(
        sort_array(collect_set("column_name"))
    )
    schemas: dict[int, dict[str, list[str]]] = {}
    for load_number, source, column_names in sorted(columns_per_load.collect()):
        schemas.setdefault(load_number, {})[source] = column_names

    # Scan the landing zone once; each append then reads only its own partition.
    attempt = LoadAttempt(namespace)
    pending_files = attempt.uncommitted(csv_files)
    blocks = scratch.materialize(
        _blocks(pending_files, files, "load"), partition_by=["feed", "load"]
    )

    def append_partition(partition: tuple[int, str]) -> None:
        load_number, source = partition
        partition_blocks = blocks.withColumn("feed", _feed_name_expr()).filter(
            (col("feed") == source) & (col("load") == load_number)
        )
        attempt.append(source, partition_blocks, schemas[load_number][source])

    for load_number, sources in schemas.items():
        in_parallel(
            namespace.spark,
            append_partition,
            [(load_number, source) for source in sources],
        )
        attempt.commit(pending_files.filter(col("load") == load_number))
    tables = {
        source: read_committed(namespace, source)
        for sources in schemas.values()
        for source in sources
    }
    return _describe_columns(tables, header_fields)


def _get_valid_inputs(
    expected: DataFrame, files: DataFrame, kinds: Sequence[str], encoding: str
) -> DataFrame:
    inputs = examine_inputs(
        expected, files, kinds=kinds, encoding=encoding, delimiter=DELIMITER
    )
    return of_successful_deliveries(scratch.materialize(inputs))


def _assign_load_numbers(inputs: DataFrame, num_loads: int) -> DataFrame:
    min_id, max_id = inputs.agg(
        zeroifnull(F.min("delivery_id")), zeroifnull(F.max("delivery_id"))
    ).first()
    return inputs.withColumn(
        "load",
        expr(f"(delivery_id - {min_id}) div {(max_id - min_id) // num_loads + 1}"),
    )


def _describe_columns(
    tables: Mapping[str, DataFrame], header_fields: DataFrame
) -> DataFrame:
    file_counts = header_fields.groupBy("source", "column_name").agg(
        count("*").alias("files_with_column")
    )
    if not tables:
        return file_counts.selectExpr(
            "*", "0L AS row_count", "0L AS filled_count", "0L AS distinct_count"
        )
    data_by_source = {source: df.drop(*_RESERVED) for source, df in tables.items()}
    profiles = profile_columns(data_by_source, blank_is_missing=False).selectExpr(
        "table_name AS source",
        "trim(TRAILING '_' FROM column_name) AS column_name",
        "row_count",
        "row_count - missing_count AS filled_count",
        "distinct_count",
    )
    return file_counts.join(profiles, ["source", "column_name"])


def _column_names_expr() -> Column:
    return flatten("members.column_names")


def _feed_name_expr() -> Column:
    """Return the ``feed`` partition column, restoring empty names, which Spark reads back as null."""
    return coalesce("feed", lit("")).alias("feed")


def _blocks(inputs: DataFrame, files: DataFrame, *extra_columns: str) -> DataFrame:
    passthrough_columns = [
        "delivery_id",
        "relative_path",
        "source",
        "feed",
        *extra_columns,
    ]
    return read_members(
        with_bytes(inputs.select(*passthrough_columns, "is_archive", "members"), files),
        passthrough_columns,
        DELIMITER,
    )
