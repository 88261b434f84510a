"""Graph traversal to any depth using iterative joins.

Each iteration multiplies the distance covered, so the number of iterations is logarithmic in the
longest path. Each iteration is materialized to shared storage, which truncates lineage and survives
executor loss. It also lets every join read both sides directly from a scan, so that adaptive query
execution can split the skewed partition of a node that a large share of the edges point to.

Node IDs are unique within a scope (`scope_cols`), such as a fiscal year; edges never cross scopes.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalake.operators.totals import group_for_lookup, union_by_name
from fiscalake.scratch import materialize_with_metrics

# Pointer-jumping joins per iteration. They all reuse one shuffle of the previous iteration's result.
_HOPS_PER_PASS = 3

# Scopes with at most this many rows are traversed within a single array value, without joins.
SMALL_SCOPE_THRESHOLD = 256

# For each of a scope's `nodes`, the 1-based position in `nodes` of its minimum valid parent.
_PARENT_POSITIONS_SQL = """
    transform(nodes, node -> int(array_position(nodes, array_min(
        filter(claims, c -> c.node = node AND c.parent <> node AND array_contains(nodes, c.parent)).parent
    ))))
"""

# Follows parents from the node at `index` for up to as many steps as there are nodes. Only a cycle hits that limit.
_WALK_TO_ROOT_SQL = """
    aggregate(parents, struct(index + 1 AS at, 0 AS depth), (walk, step) -> IF(
        parents[walk.at - 1] IS NULL, walk, struct(parents[walk.at - 1] AS at, walk.depth + 1 AS depth)
    ))
"""


def select_min_valid_parent(
    df: DataFrame, scope_cols: Sequence[str], node_col: str, parent_col: str
) -> DataFrame:
    """Return one row per node with its minimum `parent_col` value that references another existing node."""
    edges_df = df.select(
        *scope_cols,
        node_col,
        F.nullif(F.col(parent_col), F.col(node_col)).alias(parent_col),
    ).distinct()
    nodes_df = group_for_lookup(edges_df, [*scope_cols, node_col]).withColumnRenamed(
        node_col, parent_col
    )
    valid_edges_df = edges_df.join(nodes_df, [*scope_cols, parent_col], "left_semi")
    return (
        union_by_name([valid_edges_df, edges_df.drop(parent_col)])
        .groupBy(*scope_cols, node_col)
        .agg(F.min(parent_col).alias(parent_col))
    )


def trace_to_root(
    edges_df: DataFrame, scope_cols: Sequence[str], node_col: str, parent_col: str
) -> DataFrame:
    """Return each node's `root` and its `depth` below that root.

    `edges_df` must have one row per node, with `parent_col` either null or another node. Both outputs
    are null for a node whose parent chain leads into a cycle.
    """
    state_df = edges_df.select(
        *scope_cols,
        node_col,
        F.coalesce(parent_col, node_col).alias("root"),
        F.col(parent_col).isNotNull().cast("long").alias("depth"),
        F.col(parent_col).isNull().alias("settled"),
    )
    resolved_dfs, depth_limit = [], 0
    while True:
        max_depth = F.max(F.when(F.col("settled"), F.col("depth")))
        state_df, metrics = materialize_with_metrics(
            state_df, "chains", deepest=max_depth, pending=F.count_if(~F.col("settled"))
        )
        resolved_dfs.append(state_df.where("settled"))
        pending_df = state_df.where("NOT settled")
        # Depths are contiguous: if no resolved node is at the depth limit, all pending nodes lead into cycles.
        if not metrics["pending"] or metrics["deepest"] != depth_limit:
            cyclic_df = pending_df.select(*scope_cols, node_col)
            return union_by_name([*resolved_dfs, cyclic_df]).select(
                *scope_cols, node_col, "root", F.col("depth").cast("int")
            )
        # Exclude roots from the join, as they are often most of the nodes. An unmatched chain has reached its root.
        lookup_df = (
            union_by_name([state_df, *resolved_dfs[:-1]])
            .where("depth > 0")
            .toDF(*scope_cols, "root", "next_root", "further", "arrived")
        )
        state_df = pending_df
        for _ in range(_HOPS_PER_PASS):
            state_df = state_df.join(
                lookup_df, [*scope_cols, "root"], "left"
            ).selectExpr(
                *scope_cols,
                node_col,
                "coalesce(next_root, root) AS root",
                "depth + coalesce(further, 0) AS depth",
                "settled OR coalesce(arrived, true) AS settled",
            )
        depth_limit = (depth_limit + 1) * (_HOPS_PER_PASS + 1) - 1


def trace_to_root_by_scope(
    df: DataFrame,
    scope_cols: Sequence[str],
    node_col: str,
    parent_col: str,
    small_scope_threshold: int = SMALL_SCOPE_THRESHOLD,
) -> DataFrame:
    """Compute `trace_to_root` over `select_min_valid_parent`, optimized for mostly small scopes.

    Rows are first counted per scope. Small scopes are then traversed in a single aggregation, and only
    the rest use the iterative joins, which handle scopes of any size.
    """
    scope_counts_df = df.groupBy(*scope_cols).count()
    large_scopes_df, metrics = materialize_with_metrics(
        scope_counts_df.where(F.col("count") > small_scope_threshold),
        "scopes",
        scopes=F.count("*"),
    )
    if not metrics["scopes"]:
        return _trace_small_scopes(df, scope_cols, node_col, parent_col)
    small_scope_rows_df, large_scope_rows_df = (
        df.join(large_scopes_df, list(scope_cols), how)
        for how in ("left_anti", "left_semi")
    )
    roots_df = trace_to_root(
        select_min_valid_parent(large_scope_rows_df, scope_cols, node_col, parent_col),
        scope_cols,
        node_col,
        parent_col,
    )
    return roots_df.union(
        _trace_small_scopes(small_scope_rows_df, scope_cols, node_col, parent_col)
    )


def _trace_small_scopes(
    df: DataFrame, scope_cols: Sequence[str], node_col: str, parent_col: str
) -> DataFrame:
    edge = F.struct(F.col(node_col).alias("node"), F.col(parent_col).alias("parent"))
    return (
        group_for_lookup(df, scope_cols, F.collect_list(edge).alias("claims"))
        .selectExpr("*", "array_distinct(claims.node) AS nodes")
        .selectExpr(*scope_cols, "nodes", f"{_PARENT_POSITIONS_SQL} AS parents")
        .select("*", F.posexplode("nodes").alias("index", node_col))
        .selectExpr("*", f"{_WALK_TO_ROOT_SQL} AS walked")
        .selectExpr(
            *scope_cols,
            node_col,
            "IF(walked.depth < size(nodes), nodes[walked.at - 1], NULL) AS root",
            "nullif(walked.depth, size(nodes)) AS depth",
        )
    )


def ancestors(edges_df: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Return the reflexive transitive closure: one row per node and `ancestor`, including the node itself.

    Nodes may have multiple parents and may form cycles. Edges to nonexistent parents are ignored.
    """
    nodes_df = edges_df.select(node_col).distinct()
    valid_edges_df = edges_df.join(
        nodes_df.toDF(parent_col), parent_col, "left_semi"
    ).select(node_col, parent_col, F.lit(1))
    paths_df = nodes_df.select(
        node_col, F.col(node_col).alias("ancestor"), F.lit(0).alias("distance")
    ).union(valid_edges_df)
    distance_limit = 1
    while True:
        shortest_paths_df = paths_df.groupBy(node_col, "ancestor").agg(
            F.min("distance").alias("distance")
        )
        at_limit = F.col("distance") == distance_limit
        closure_df, metrics = materialize_with_metrics(
            shortest_paths_df, "ancestors", at_limit=F.count_if(at_limit)
        )
        if not metrics["at_limit"]:
            return closure_df.drop("distance")
        # Every longer path has a prefix of exactly `distance_limit` edges, so only those paths are extended.
        frontier_df = closure_df.where(at_limit).select(
            node_col, F.col("ancestor").alias("via")
        )
        extended_df = frontier_df.join(
            closure_df.withColumnRenamed(node_col, "via"), "via"
        )
        paths_df = closure_df.union(
            extended_df.select(node_col, "ancestor", F.col("distance") + distance_limit)
        )
        distance_limit *= 2


def connected_components(
    edges_df: DataFrame, scope_cols: Sequence[str], src_col: str, dst_col: str
) -> DataFrame:
    """Label each non-isolated `node` with the minimum node ID in its `component`.

    Each iteration attaches every node to its minimum lower-ID neighbour and contracts the resulting
    trees to their roots. The graph shrinks by at least half every two iterations.
    """

    def normalize_edges(left_col: str, right_col: str, df: DataFrame) -> DataFrame:
        endpoints = [
            F.greatest(left_col, right_col).alias("node"),
            F.least(left_col, right_col).alias("lower"),
        ]
        return (
            df.where(F.col(left_col) != F.col(right_col))
            .select(*scope_cols, *endpoints)
            .distinct()
        )

    contractions = []
    edges_df = normalize_edges(src_col, dst_col, edges_df)
    while True:
        edges_df, metrics = materialize_with_metrics(
            edges_df, "edges", edges=F.count("*")
        )
        if not metrics["edges"]:
            break
        nodes_df = union_by_name(
            [edges_df, edges_df.select(*scope_cols, F.col("lower").alias("node"))]
        )
        parents_df = nodes_df.groupBy(*scope_cols, "node").agg(
            F.min("lower").alias("lower")
        )
        roots_df = trace_to_root(parents_df, scope_cols, "node", "lower").drop("depth")
        contractions.append(roots_df)
        contracted_df = edges_df.join(roots_df, [*scope_cols, "node"]).join(
            roots_df.toDF(*scope_cols, "lower", "lower_root"), [*scope_cols, "lower"]
        )
        edges_df = normalize_edges("root", "lower_root", contracted_df)

    labels_df = (contractions.pop() if contractions else edges_df).toDF(
        *scope_cols, "node", "component"
    )
    for roots_df in reversed(contractions):
        joined_df = roots_df.join(
            labels_df.withColumnRenamed("node", "root"), [*scope_cols, "root"], "left"
        )
        labels_df = joined_df.select(
            *scope_cols, "node", F.coalesce("component", "root").alias("component")
        )
    return labels_df
