"""Naive reference implementations used to verify the distributed algorithms."""

from collections import Counter


def reference_pagerank(
    edges: list[tuple], iterations: int, damping: float = 0.85
) -> dict[str, float]:
    """Compute PageRank over (source, target, weight) edges; a null target only adds its source as a node."""
    nodes = {node for source, target, _ in edges for node in (source, target)} - {None}
    links = [edge for edge in edges if edge[1] is not None]
    out_weights = Counter()
    for source, _, weight in links:
        out_weights[source] += weight

    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(scores[node] for node in nodes if not out_weights[node])
        new_scores = dict.fromkeys(
            nodes, (1 - damping + damping * dangling_mass) / len(nodes)
        )
        for source, target, weight in links:
            new_scores[target] += (
                damping * scores[source] * weight / out_weights[source]
            )
        scores = new_scores
    return scores
