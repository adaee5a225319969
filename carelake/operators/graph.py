"""Graph algorithms on edge lists with string node IDs. Intermediate results are written to shared scratch space."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from carelake.operators.grouping import aggregate
from carelake.operators.joins import lookup_join, union_all
from carelake.sources.scratch import materialize

CHECKPOINT_INTERVAL = 5


def connected_components(
    edges: DataFrame,
    source_col: str,
    target_col: str,
    checkpoint: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Label each `node` with its `component`, identified by the component's minimum node ID.

    The minimum nodes themselves are omitted. This alternates the large-star and small-star steps of
    Kiveris et al. (2014), which shorten paths by a constant factor per iteration. `checkpoint` materializes
    each iteration's parent links, which never outnumber the input edges.
    """
    links = checkpoint(
        edges.filter(f"{source_col} != {target_col}").selectExpr(
            f"greatest({source_col}, {target_col}) AS node",
            f"least({source_col}, {target_col}) AS parent",
        )
    )
    while True:
        observation = Observation()
        updated_links = _small_star(_large_star(links)).observe(
            observation, F.expr("count_if(moved) AS moved")
        )
        links = checkpoint(updated_links.drop("moved"))
        if not observation.get.get("moved"):
            return links.withColumnRenamed("parent", "component")


def _get_min_parents(links: DataFrame) -> DataFrame:
    return aggregate(links, ["node"], least_parent="min(parent)")


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each link's parent with that parent's minimum parent, if it has one."""
    grandparents = _get_min_parents(links).withColumnRenamed("node", "parent")
    return lookup_join(links, grandparents, "parent").selectExpr(
        "node",
        "coalesce(least_parent, parent) AS parent",
        "least_parent IS NOT NULL AS moved",
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent, and link its other parents to that minimum."""
    reparented = lookup_join(links, _get_min_parents(links), "node").selectExpr(
        "IF(parent = least_parent, node, parent) AS node",
        "least_parent AS parent",
        "moved OR parent != least_parent AS moved",
    )
    return aggregate(reparented, ["node", "parent"], moved="bool_or(moved)")


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank, returning one row per `node` with its `weight_in`, `weight_out` and `score`.

    `edges` has a `source`, a `target` and a positive `weight`; a row with a null target only declares its source
    node. Scores start equal and sum to 1. Dangling nodes (no outgoing edges) distribute their score to all nodes.
    """
    edges = materialize(
        aggregate(
            edges, ["source", "target"], weight="sum(IF(target IS NULL, 0, weight))"
        )
    )
    endpoints = edges.selectExpr(
        "stack(2, source, 0 * weight, weight, target, weight, 0 * weight) AS (node, i, o)"
    )
    nodes = materialize(
        aggregate(
            endpoints.filter("node IS NOT NULL"),
            ["node"],
            weight_in="sum(i)",
            weight_out="sum(o)",
        )
    )
    num_nodes, num_dangling = nodes.selectExpr(
        "greatest(count(*), 1)", "count_if(weight_out = 0)"
    ).first()

    transitions = materialize(
        _build_transition_edges(edges, nodes, num_nodes, num_dangling)
    )
    initial_score = f"IF(node = 'pool', {num_dangling}, 1) / {num_nodes}"
    scores = (
        transitions.filter("node = 'pool'")
        .selectExpr("target AS node")
        .selectExpr("node", f"{initial_score} AS score")
    )
    for iteration in range(iterations):
        if iteration and iteration % CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores)
        inflows = aggregate(
            lookup_join(transitions, scores, "node", "inner"),
            ["target AS node"],
            inflow="sum(share * score)",
        )
        scores = inflows.selectExpr(
            "node", f"(1 - {damping}D) * {initial_score} + {damping}D * inflow AS score"
        )
    return nodes.join(
        scores.filter("node != 'pool'").selectExpr("substr(node, 2) AS node", "score"),
        "node",
    )


def _build_transition_edges(
    edges: DataFrame, nodes: DataFrame, num_nodes: int, num_dangling: int
) -> DataFrame:
    """Return the `share` of each `node`'s score that goes to each `target`. Real node IDs are prefixed with a colon.

    The virtual node `pool` tracks the total score of the dangling nodes: it gets a copy of their contributions
    and redistributes them to all nodes. Each iteration then needs one join and one sum, with no global aggregate.
    """
    targets = nodes.selectExpr("node AS target", "weight_out = 0 AS is_dead_end")
    sources = nodes.selectExpr("node AS source", "weight_out")
    edge_transitions = lookup_join(
        lookup_join(edges, targets, "target", "inner"), sources, "source", "inner"
    ).selectExpr(
        "':' || source AS node",
        "explode(IF(is_dead_end, array(':' || target, 'pool'), array(':' || target))) AS target",
        "weight / weight_out AS share",
    )
    pool_transitions = nodes.selectExpr(
        "'pool' AS node", "':' || node AS target", f"1 / {num_nodes} AS share"
    )
    pool_self_loop = nodes.sparkSession.sql(
        f"SELECT 'pool' AS node, 'pool' AS target, {num_dangling} / {num_nodes} AS share"
    )
    return union_all(edge_transitions, pool_transitions, pool_self_loop)
