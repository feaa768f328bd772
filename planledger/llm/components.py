"""Connected components by iterative graph contraction, using only joins and aggregations."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planledger.runtime import checkpoint_with_metric, prepare_lookup_join

# A star graph contracts in two rounds under a fixed node order; reseeding the order shrinks paths geometrically.
_ROUNDS_PER_ORDER = 4


def _label_by_min_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the node that has the smallest seeded hash among itself and its neighbours."""
    left_is_min = F.xxhash64("left", F.lit(seed)) < F.xxhash64("right", F.lit(seed))
    min_node = F.when(left_is_min, F.col("left")).otherwise(F.col("right"))
    endpoints = edges.select(
        min_node.alias("first"), F.explode(F.array("left", "right")).alias("node")
    )
    return endpoints.groupBy("node").agg(
        F.min_by("first", F.xxhash64("first", F.lit(seed))).alias("component")
    )


def with_component(
    df: DataFrame,
    components: DataFrame,
    node_col: str = "node",
    output_col: str = "component",
) -> DataFrame:
    """Add the component label of `node_col` as `output_col`. An isolated node is its own component."""
    labels = components.select(
        F.col("node").alias(node_col), F.col("component").alias("_component")
    )
    return (
        df.join(labels, node_col, "left")
        .withColumn(output_col, F.coalesce("_component", node_col))
        .drop("_component")
    )


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    relabelled = with_component(
        with_component(edges, labels, "left", "left"), labels, "right", "right"
    )
    endpoints = [
        F.least("left", "right").alias("left"),
        F.greatest("left", "right").alias("right"),
    ]
    return (
        relabelled.filter(F.col("left") != F.col("right")).select(*endpoints).distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in materialised `edges` (`left`, `right`) to its `component`, labelled by a member node.

    The number of rounds is logarithmic in component size, and each round is checkpointed to the shared directory.
    High-degree nodes are partially aggregated before each shuffle and split in each join to handle skew. The result
    is prepared for lookup joins.
    """
    labels_by_round = []
    for round_number in count():
        labels_by_round.append(
            prepare_lookup_join(
                _label_by_min_neighbour(edges, round_number // _ROUNDS_PER_ORDER)
            )
        )
        edges, n_remaining = checkpoint_with_metric(
            _contract_edges(edges, labels_by_round[-1])
        )
        if not n_remaining:
            break
    components = reduce(
        lambda acc, labels: with_component(acc, labels, "component"), labels_by_round
    )
    return prepare_lookup_join(components.select("node", "component"))


def filter_cross_component_pairs(pairs: DataFrame, components: DataFrame) -> DataFrame:
    """Return the pairs (`left`, `right`) whose nodes are in different components."""
    labelled = with_component(
        with_component(pairs, components, "left", "of_left"),
        components,
        "right",
        "of_right",
    )
    return labelled.filter("of_left != of_right").select("left", "right")


def merge_components(components: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Incrementally update `components`, running contraction on `new_edges` only."""
    cross_edges, n_cross_edges = checkpoint_with_metric(
        _contract_edges(new_edges, components)
    )
    if not n_cross_edges:
        return components
    merged = connected_components(cross_edges)
    new_nodes = merged.join(components, "node", "left_anti")
    return prepare_lookup_join(
        with_component(components, merged, "component").unionByName(new_nodes)
    )
