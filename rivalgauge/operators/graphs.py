"""Graph algorithms whose iteration count grows logarithmically with path length.

Each iteration consists of aggregations and equi-joins, and ends with a checkpoint.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, when

from rivalgauge.functions.measures import or_zero
from rivalgauge.operators.groups import join_summary
from rivalgauge.session import checkpoint_and_count


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each node with the minimum node of its connected component, as `least`.

    Each edge points from a `node` to a smaller one, `lesser`. The minimum nodes themselves are
    omitted from the result. Alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014), which never increase the edge count.
    """
    edges_df, changed_count = checkpoint_and_count(
        edges_df.select("node", "lesser").distinct(), lit(True)
    )
    while changed_count:
        relinked_df = _small_star(_large_star(edges_df.select("node", "lesser")))
        deduplicated_df = relinked_df.groupBy("node", "lesser").agg(
            bool_or("moved").alias("moved")
        )
        edges_df, changed_count = checkpoint_and_count(deduplicated_df, col("moved"))
    return edges_df.select("node", col("lesser").alias("least"))


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("lesser").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Redirect each edge from its smaller endpoint to that endpoint's minimum neighbour."""
    min_neighbours_df = _min_neighbours(edges_df).withColumnRenamed("node", "lesser")
    return join_summary(edges_df, min_neighbours_df, ["lesser"], "left").select(
        "node",
        coalesce("least", "lesser").alias("lesser"),
        col("least").isNotNull().alias("moved"),
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the minimum of those neighbours."""
    is_not_min = col("lesser") != col("least")
    return join_summary(edges_df, _min_neighbours(edges_df), ["node"]).select(
        when(is_not_min, col("lesser")).otherwise(col("node")).alias("node"),
        col("least").alias("lesser"),
        (col("moved") | is_not_min).alias("moved"),
    )


def trace_to_roots(nodes_df: DataFrame) -> DataFrame:
    """Compute the `root`, `depth` and number of `descendants` of each `node` from `parent` links.

    A node is a root if its parent is null or unknown. All three outputs are null for nodes that
    lead into a cycle.

    Uses pointer jumping: each node points to an ancestor `top` at most `max_hops` steps up, and
    `below` counts the nodes fewer than `max_hops` steps below it. Every iteration doubles
    `max_hops`, so ancestor lists are never materialized.
    """
    node_ids_df = nodes_df.select(col("node").alias("top"))
    # Join roots to themselves to avoid skew on a null join key.
    join_key = coalesce("parent", "node")
    has_parent = col("parent").isNotNull() & col("top").isNotNull()
    state_df = nodes_df.join(node_ids_df, join_key == col("top"), "left").select(
        "node",
        coalesce("top", "node").alias("top"),
        has_parent.cast("bigint").alias("depth"),
        lit(1).cast("bigint").alias("below"),
    )
    max_hops, prev_active_count = 1, None
    state_df, active_count = checkpoint_and_count(state_df, col("depth") == max_hops)
    # Depths are contiguous, so if an iteration resolves no node, the rest must lead into cycles.
    while active_count not in (0, prev_active_count):
        prev_active_count = active_count
        state_df, active_count = checkpoint_and_count(
            _pointer_jump(state_df, max_hops), col("depth") == 2 * max_hops
        )
        max_hops *= 2
    has_root = col("depth") < max_hops
    return state_df.select(
        "node",
        when(has_root, col("top")).alias("root"),
        when(has_root, col("depth").cast("int")).alias("depth"),
        when(has_root, col("below") - 1).alias("descendants"),
    )


def _pointer_jump(state_df: DataFrame, max_hops: int) -> DataFrame:
    descendant_counts_df = (
        state_df.filter(col("depth") == max_hops)
        .groupBy(col("top").alias("node"))
        .agg(F.sum("below").alias("further_below"))
    )
    ancestors_df = state_df.select("node", "top", "depth").toDF(
        "top", "next_top", "further_up"
    )
    return (
        state_df.join(descendant_counts_df, "node", "left")
        .transform(join_summary, ancestors_df, ["top"])
        .select(
            "node",
            col("next_top").alias("top"),
            (col("depth") + col("further_up")).alias("depth"),
            (col("below") + or_zero("further_below")).alias("below"),
        )
    )
