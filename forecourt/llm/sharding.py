"""Co-locate linked documents in equal-sized shards using balanced label propagation (Ugander and Backstrom, 2013).

Documents are initially assigned round-robin in a seeded order. In each iteration, a linked document proposes a move to
the shard with most of its neighbours. Quotas allow as many moves as can be swapped with opposite moves or fit in the
target's capacity. Unlinked documents do not affect the edge cut, so they fill the remaining slots.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    col,
    count,
    count_if,
    desc,
    expr,
    from_json,
    get,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
    xxhash64,
)

from forecourt.llm.frames import (
    digest,
    hash_bin,
    with_exclusive_prefix_sum,
    unwrap_rows,
    wrap_rows,
)
from forecourt.operators.joins import attach_group_stats, lookup_join, salted_lookup
from forecourt.runtime import scratch

# Stop after two consecutive iterations in which at most this fraction of the linked documents may move.
_CONVERGENCE_THRESHOLD = 0.001
# There is at most one flow per pair of shards. Up to this many, compute quotas in one task to avoid further shuffles.
_MAX_FLOWS_PER_TASK = 1_000_000


def text_group_key() -> Column:
    """Return a grouping key shared by identical texts, or null if the text is null."""
    return when(col("text").isNotNull(), digest("text"))


def shard_documents(
    docs: DataFrame,
    num_shards: int,
    group_key: Column | None = None,
    links: DataFrame | None = None,
    max_iterations: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Add a 0-based ``shard`` id and ``slot``, the 0-based row index within the shard in a seeded order.

    Shard row counts differ by at most one. Rows are linked if they share a non-null ``group_key`` (by default,
    identical text) or are paired in ``links``, an edge list with two ``doc_id`` columns. Each group forms a star graph
    rather than a clique. A group larger than a shard fills one shard and overflows into the others.

    Every row gets its own slot, including duplicates and rows with nulls. Links to null or unknown ids are ignored.
    """
    if num_shards < 1:
        raise ValueError("shards must be positive")
    keyed = wrap_rows(
        docs,
        doc_id=col("doc_id"),
        group=text_group_key() if group_key is None else group_key,
    )
    order_columns = {
        "row_id": monotonically_increasing_id(),
        "draw": xxhash64(lit(seed), "doc_id", "group"),
    }
    rows = scratch.materialize(keyed.withColumns(order_columns))
    nodes = scratch.materialize(_with_row_index(rows.drop("row"), "node", []))
    num_rows = nodes.count()

    edges = scratch.materialize(_build_symmetric_edges(nodes, links))
    initial_assignments = edges.groupBy("node").agg(
        count("*").alias("degree"), expr(f"int(node % {num_shards}) AS shard")
    )
    assignments = _propagate_labels(
        scratch.materialize(initial_assignments),
        edges,
        num_rows,
        num_shards,
        max_iterations,
    )

    partial_assignments = scratch.materialize(
        nodes.join(assignments, "node", "left").select("row_id", "draw", "shard")
    )
    unassigned = _with_row_index(
        partial_assignments.filter("shard IS NULL"), "turn", []
    )
    unlinked_assignments = unassigned.withColumn(
        "shard", _shard_for_free_slot(col("turn"), assignments, num_rows, num_shards)
    ).drop("turn")
    all_assignments = scratch.materialize(
        partial_assignments.filter("shard IS NOT NULL").unionByName(
            unlinked_assignments
        )
    )
    slots = _with_row_index(all_assignments, "slot", ["shard"])
    return unwrap_rows(
        rows.select("row", "row_id").join(slots, "row_id"),
        shard=col("shard"),
        slot=col("slot"),
    )


def _with_row_index(
    df: DataFrame, output_col: str, partition_keys: list[str]
) -> DataFrame:
    return with_exclusive_prefix_sum(
        df, output_col, lit(1), partition_keys, hash_bin("draw"), ["draw", "row_id"]
    )


def _build_symmetric_edges(nodes: DataFrame, links: DataFrame | None) -> DataFrame:
    """Return a (``node``, ``neighbour``) edge list containing each link in both directions."""
    grouped = nodes.filter("group IS NOT NULL").select("node", "group")
    pairs = attach_group_stats(grouped, ["group"], hub=F.min("node")).select(
        "node", "hub"
    )
    if links is not None:
        node_lookup = (
            nodes.filter("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("node"))
        )
        source_resolved = lookup_join(
            links.toDF("one", "other"),
            node_lookup.toDF("one", "node"),
            ["one"],
            "inner",
        )
        pairs = pairs.union(
            lookup_join(
                source_resolved, node_lookup.toDF("other", "hub"), ["other"], "inner"
            ).select("node", "hub")
        )
    return (
        pairs.filter("node != hub")
        .selectExpr("stack(2, node, hub, hub, node) AS (node, neighbour)")
        .distinct()
    )


def _propagate_labels(
    assignments: DataFrame,
    edges: DataFrame,
    num_rows: int,
    num_shards: int,
    max_iterations: int,
) -> DataFrame:
    """Iteratively refine the ``shard`` assignment of each linked ``node``."""
    stable_iterations = 0
    for iteration in range(max_iterations):
        proposals = scratch.materialize(
            _propose_moves(assignments, edges, follow_smaller=iteration % 2 == 0)
        )
        quotas = scratch.materialize(
            _compute_move_quotas(proposals, num_rows, num_shards)
        )
        num_linked, num_improvable, num_moves = quotas.agg(
            F.sum("wishing"), F.sum("pulled"), F.sum("quota")
        ).first()
        assignments = (
            scratch.materialize(_apply_moves(proposals, quotas))
            if num_moves
            else proposals.select(*assignments.columns)
        )
        stable_iterations = (
            stable_iterations + 1
            if not num_moves or num_moves <= _CONVERGENCE_THRESHOLD * num_linked
            else 0
        )
        if not num_improvable or stable_iterations == 2:
            break
    return assignments


def _propose_moves(
    assignments: DataFrame, edges: DataFrame, follow_smaller: bool
) -> DataFrame:
    """Add each node's ``target`` shard, its ``gain`` in uncut edges, and ``pulled`` (whether any shard is better).

    Two neighbours moving simultaneously would just swap shards. To prevent this, the target must contain a neighbour
    with a smaller node id in one iteration, and one with a larger node id in the next.
    """
    id_delta = (
        col("node") - col("neighbour")
        if follow_smaller
        else col("neighbour") - col("node")
    )
    neighbour_shards = salted_lookup(
        edges,
        assignments.withColumnRenamed("node", "neighbour"),
        ["neighbour"],
        "degree",
    )
    neighbour_counts = (
        neighbour_shards.select("node", "shard", id_delta.alias("lead"))
        .unionByName(assignments.select("node", "shard"), allowMissingColumns=True)
        .groupBy("node", "shard")
        .agg(
            count("lead").alias("votes"),
            F.max("lead").alias("lead"),
            bool_or(isnull("lead")).alias("own"),
        )
    )
    node_stats = neighbour_counts.groupBy("node").agg(
        F.sum("votes").alias("degree"),
        expr("max(shard) FILTER (WHERE own) AS shard"),
        expr("max(votes) FILTER (WHERE own) AS staying"),
        expr("max(struct(votes, lead, shard)) FILTER (WHERE lead > 0) AS best"),
        F.max("votes").alias("most"),
    )
    return node_stats.selectExpr(
        "node",
        "degree",
        "shard",
        "if(best.votes > staying, best.shard, shard) AS target",
        "best.votes - staying AS gain",
        "most > staying AS pulled",
    )


def _compute_move_quotas(
    proposals: DataFrame, num_rows: int, num_shards: int
) -> DataFrame:
    """Compute ``quota``, how many of the proposed moves (``wishing``) from ``shard`` to ``target`` are allowed.

    Opposite moves are swapped, leaving shard sizes unchanged. The rest fill the target's free slots by descending gain.
    """
    is_move = col("shard") != col("target")
    num_proposed = col("wishing")
    flows = proposals.groupBy("shard", "target").agg(
        count("*").alias("wishing"),
        count_if("pulled").alias("pulled"),
        F.max("gain").alias("gain"),
    )
    if num_shards**2 <= _MAX_FLOWS_PER_TASK:
        flows = flows.coalesce(1)
    pair_total = F.sum(num_proposed).over(
        Window.partitionBy(least("shard", "target"), greatest("shard", "target"))
    )
    flows = flows.withColumn("swapped", least(num_proposed, pair_total - num_proposed))

    target_window = Window.partitionBy("target")
    capacity = num_rows // num_shards + (col("target") < num_rows % num_shards).cast(
        "int"
    )
    free_slots = (
        capacity
        - F.sum(when(is_move, 0).otherwise(num_proposed)).over(target_window)
        - col("leaving")
    )
    unmatched = when(is_move, num_proposed - col("swapped")).otherwise(0)
    prior_demand = (
        F.sum(unmatched).over(target_window.orderBy(desc("gain"), "shard")) - unmatched
    )
    outflows = (
        flows.filter(is_move)
        .groupBy(col("shard").alias("target"))
        .agg(F.sum(num_proposed).alias("leaving"))
    )
    flows = flows.join(outflows, "target", "left").fillna({"leaving": 0})
    return flows.withColumn(
        "quota",
        col("swapped") + least(unmatched, greatest(free_slots - prior_demand, lit(0))),
    )


def _apply_moves(proposals: DataFrame, quotas: DataFrame) -> DataFrame:
    """Apply the proposed moves in descending order of gain, up to each flow's quota."""
    flow_keys = ["shard", "target"]
    bins = struct(-col("gain"), shiftright("node", 20))
    ranked = with_exclusive_prefix_sum(
        proposals.filter("shard != target"),
        "turn",
        lit(1),
        flow_keys,
        bins,
        [desc("gain"), "node"],
    )
    with_quotas = lookup_join(ranked, quotas.select(*flow_keys, "quota"), flow_keys)
    updated = with_quotas.selectExpr(
        "node", "degree", "if(turn < quota, target, shard) AS shard"
    )
    return updated.unionByName(
        proposals.filter("shard = target").select(*updated.columns)
    )


def _shard_for_free_slot(
    slot_idx: Column, assignments: DataFrame, num_rows: int, num_shards: int
) -> Column:
    """Find the shard containing free slot ``slot_idx`` by binary search over the cumulative free-slot counts."""
    shard_sizes = dict(assignments.groupBy("shard").count().collect())
    free_slots = (
        num_rows // num_shards
        + (shard < num_rows % num_shards)
        - shard_sizes.get(shard, 0)
        for shard in range(num_shards - 1)
    )
    offsets = from_json(
        lit(str(list(accumulate(free_slots, initial=0)))), "array<long>"
    )
    steps = lit([1 << bit for bit in reversed(range(num_shards.bit_length()))])
    return aggregate(
        steps,
        lit(0),
        lambda low, step: when(
            get(offsets, low + step) <= slot_idx, low + step
        ).otherwise(low),
    )
