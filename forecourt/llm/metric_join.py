"""Distributed Jaccard metric join (based on Silva and Reed, 2012). See ``voronoi`` for the geometry.

A region that fits in one task is joined there recursively. A larger region is partitioned in parallel into Voronoi
cells and windows, and the cells become the regions of the next level. If partitioning is ineffective, the sets are
too close together for pivots to separate, so the remaining pairs are compared in tiles that each fit in a task.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from forecourt.llm.voronoi import (
    MAX_REPLICATION_FACTOR,
    MAX_REMAINING_PAIR_RATIO,
    Cell,
    JaccardSpace,
)
from forecourt.operators.components import local_connected_components
from forecourt.operators.joins import salted_lookup, union_by_name
from forecourt.runtime import scratch

MAX_TASK_LOAD = 2_000_000
"""Maximum shingles a task holds at once. Each set adds ``_LOAD_PER_SET`` for its row of the pairwise matrices."""

_LOAD_PER_SET = 1500
_SHUFFLED_LEVELS = 16
_SHUFFLED_PIVOTS = 32
_MEMBER_COLUMNS = ("region", "node", "weight", "load", "mask", "shingles")
_CELL_DDL = """region long, node long, weight long, load long, mask long, shingles binary,
    cell int, linked_to long, parent_load long, parent_copies double"""


def join_regions(
    sets: DataFrame, space: JaccardSpace, max_load: int = MAX_TASK_LOAD
) -> DataFrame:
    """Run an exact similarity self-join within each region.

    ``sets`` has the columns ``region``, ``node``, ``weight``, ``n_shingles`` and ``shingles``. Returns ``node``, a
    ``root`` it is connected to, and ``links``. A node can have several rows. If the space is configured to find all
    links, a node's ``links`` sum to the total weight of its matches. Pairs are never shuffled.
    """
    members = sets.withColumns(
        {"load": col("n_shingles") + _LOAD_PER_SET, "mask": lit(0).cast("long")}
    )
    results = []
    for level in range(_SHUFFLED_LEVELS + 1):
        oversized = scratch.materialize(
            _find_oversized_regions(members, level, max_load)
        )
        if oversized.isEmpty():
            return union_by_name([*results, _join_in_tasks(members, space, level)])
        with_stats = salted_lookup(members, oversized, ["region"], "members")
        results.append(
            _join_in_tasks(with_stats.filter("members IS NULL"), space, level)
        )
        results.append(
            _join_in_tasks(
                _tile_regions(with_stats.filter("open AND stalled"), level),
                space,
                level + 1,
            )
        )
        members = scratch.materialize(
            _partition_regions(
                with_stats.filter("open AND NOT stalled"), space, level, max_load
            )
        )
        results.append(
            members.filter("node != linked_to").selectExpr(
                "node", "linked_to AS root", "0L AS links"
            )
        )
    return union_by_name(results)


def _mask_class_expr(level: int) -> str:
    """Return SQL for the previous level's two mask bits, which split a region's members into four classes."""
    return f"int(shiftright(mask, {2 * max(level - 1, 0)}) & 3)"


def _find_oversized_regions(members: DataFrame, level: int, max_load: int) -> DataFrame:
    """Return the regions too large for one task, flagged ``stalled`` if partitioning their parent was ineffective."""
    chunk_counts = [
        ceil(
            expr(f"sum(if({_mask_class_expr(level)} = {mask_class}, load, 0))")
            * 2
            / max_load
        )
        for mask_class in range(4)
    ]
    parent_cols = ["parent", "parent_load", "parent_copies"] if level else []
    regions = members.groupBy("region", *parent_cols).agg(
        count("*").alias("members"),
        F.sum("load").alias("region_load"),
        (bit_and("mask") == 0).alias("open"),
        array(chunk_counts).alias("chunks"),
    )
    replication, stalled = lit(1.0), lit(False)
    if level:
        load_ratio = expr("if(open, region_load / parent_load, 0)")
        parent_window = Window.partitionBy("parent")
        replication = col("parent_copies") * F.sum(load_ratio).over(parent_window)
        stalled = (
            (F.sum(load_ratio**2).over(parent_window) > MAX_REMAINING_PAIR_RATIO)
            | (replication > MAX_REPLICATION_FACTOR)
            | lit(level == _SHUFFLED_LEVELS)
        )
    region_stats = regions.withColumns(
        {"copies": replication, "stalled": stalled}
    ).drop(*parent_cols)
    return region_stats.filter((col("region_load") > max_load) & (col("members") > 2))


def _join_in_tasks(members: DataFrame, space: JaccardSpace, level: int) -> DataFrame:
    def join_region(region: pa.Table) -> pa.Table:
        region = region.sort_by("node")
        nodes = region["node"].to_numpy()
        weights = region["weight"].to_numpy()
        pairs = space.links(
            _decode_shingle_sets(region), region["mask"].to_numpy(), level
        )
        links = np.bincount(
            pairs.ravel(), weights[pairs[::-1].ravel()], len(nodes)
        ).astype(np.int64)
        roots = nodes[local_connected_components(len(nodes), pairs)]
        has_links = links > 0
        return pa.table(
            {
                "node": nodes[has_links],
                "root": roots[has_links],
                "links": links[has_links],
            }
        )

    return (
        members.select(*_MEMBER_COLUMNS)
        .groupBy("region")
        .applyInArrow(join_region, "node long, root long, links long")
    )


def _partition_regions(
    members: DataFrame, space: JaccardSpace, level: int, max_load: int
) -> DataFrame:
    """Assign members to Voronoi cells. Each region is sharded by hash, with its pivots replicated to every shard."""

    def assign_cells(shard: pa.Table) -> pa.Table:
        is_pivot = shard["is_pivot"].to_numpy()
        pivots = shard.filter(is_pivot).sort_by("node")
        rows = shard.filter(~is_pivot)
        cells = space.cells(
            _decode_shingle_sets(rows),
            rows["mask"].to_numpy(),
            _decode_shingle_sets(pivots),
            level,
        )
        return pa.concat_tables(
            map(partial(_build_cell_rows, rows, pivots["node"].to_numpy()), cells)
        )

    sample_hash = xxhash64(lit(level), "node")
    num_shards = ceil(col("region_load") / max_load)
    members = members.select(*_MEMBER_COLUMNS, "region_load", "copies")
    pivots = (
        members.groupBy("region", pmod(sample_hash, lit(_SHUFFLED_PIVOTS)))
        .agg(min_by(struct(*members.columns), sample_hash).alias("pivot"))
        .select("pivot.*")
        .select(
            "*",
            explode(sequence(lit(0), num_shards - 1)).alias("share"),
            lit(True).alias("is_pivot"),
        )
    )
    sharded = members.withColumns(
        {"share": pmod(F.hash("node"), num_shards), "is_pivot": lit(False)}
    )
    cells = (
        sharded.unionByName(pivots)
        .groupBy("region", "share")
        .applyInArrow(assign_cells, _CELL_DDL)
    )
    return cells.withColumnRenamed("region", "parent").withColumn(
        "region", xxhash64("parent", "cell")
    )


def _build_cell_rows(rows: pa.Table, pivot_nodes: np.ndarray, cell: Cell) -> pa.Table:
    member_rows = rows.take(cell.members)
    num_members = len(cell.members)
    cell_cols = {
        "mask": cell.masks,
        "cell": np.full(num_members, cell.pivot, np.int32),
        "linked_to": pa.array(
            np.full(num_members, pivot_nodes[cell.pivot]), mask=~cell.settled
        ),
        "parent_load": member_rows["region_load"],
        "parent_copies": member_rows["copies"],
    }
    return pa.table({name: member_rows[name] for name in _MEMBER_COLUMNS} | cell_cols)


def _tile_regions(members: DataFrame, level: int) -> DataFrame:
    """Split each mask class into chunks, and create a region for each chunk pair whose classes still need comparing.

    Each of the two chunks gets its own mask bit, so only cross-chunk pairs are compared.
    """
    other_chunks = "filter(sequence(0, 4 * array_max(chunks) - 1), c -> c & chunk & 3 = 0 AND c DIV 4 < chunks[int(c & 3)])"
    side_bit = f"shiftleft(CASE WHEN chunk < other THEN 1L WHEN chunk > other THEN 2L ELSE 0L END, {2 * level})"
    return (
        members.withColumn(
            "chunk",
            expr(
                f"4 * pmod(hash(node), chunks[{_mask_class_expr(level)}]) + {_mask_class_expr(level)}"
            ),
        )
        .withColumn("other", explode(expr(other_chunks)))
        .withColumn(
            "region",
            xxhash64("region", least("chunk", "other"), greatest("chunk", "other")),
        )
        .withColumn("mask", expr(f"mask | {side_bit}"))
    )


def _decode_shingle_sets(rows: pa.Table) -> list[np.ndarray]:
    return [
        np.frombuffer(shingles, np.uint64) for shingles in rows["shingles"].to_pylist()
    ]
