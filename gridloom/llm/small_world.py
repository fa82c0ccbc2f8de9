"""Per-shard hierarchical navigable small world (HNSW) index for inner-product search (Malkov and Yashunin, 2018).

Nodes are numbered in random order, and layer l holds the first n / degree ** l of them, so node 0 is the entry point.
Each layer is an adjacency array with one row of neighbours per node, where -1 marks an empty slot. Searches and
insertions run in batches so that they can be vectorized with NumPy.
"""

import numpy as np

from gridloom.llm.arrays import concat_ranges, run_offsets

BATCH_SIZE = 256

_EXPANSIONS_PER_STEP = 4


def layer_shapes(num_nodes: int, degree: int) -> list[tuple[int, int]]:
    """Return (node count, neighbour slots per node) for each layer, bottom layer first."""
    shapes = [(num_nodes, 2 * degree + 1)]
    while (num_nodes := num_nodes // degree) > 1:
        shapes.append((num_nodes, degree))
    return shapes


def build(vectors: np.ndarray, degree: int, beam_width: int) -> list[np.ndarray]:
    """Build the layers. The last slot of each bottom-layer row links to the next node, so every node is reachable."""
    layers = [
        np.full(shape, -1, np.int32) for shape in layer_shapes(len(vectors), degree)
    ]
    insertion_layers = [layers[0][:, :-1], *layers[1:]]
    num_inserted = 1
    while num_inserted < len(vectors):
        new_nodes = np.arange(
            num_inserted,
            min(num_inserted + min(num_inserted // 4 + 1, BATCH_SIZE), len(vectors)),
        )
        nearest = np.zeros((len(new_nodes), 1), np.int32)
        for adjacency in reversed(insertion_layers):
            in_layer = new_nodes < len(adjacency)
            nearest = _beam_search(
                vectors,
                adjacency,
                vectors[new_nodes],
                nearest,
                beam_width if in_layer.any() else 1,
            )
            if in_layer.any():
                _insert(
                    vectors, adjacency, new_nodes[in_layer], nearest[in_layer], degree
                )
        num_inserted += len(new_nodes)
    layers[0][:, -1] = np.roll(np.arange(len(vectors)), -1)
    return layers


def search(
    vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, beam_width: int
) -> np.ndarray:
    """Return the top `beam_width` nodes per query, best first, using greedy descent and a bottom-layer beam search."""
    nearest = np.zeros((len(queries), 1), np.int32)
    for adjacency in reversed(layers):
        nearest = _beam_search(
            vectors,
            adjacency,
            queries,
            nearest,
            beam_width if adjacency is layers[0] else 1,
        )
    return nearest


def _beam_search(
    vectors: np.ndarray,
    adjacency: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam_width: int,
) -> np.ndarray:
    beam = np.full((len(queries), beam_width), -1, np.int32)
    scores = np.full(beam.shape, -np.inf)
    unexpanded = np.zeros(beam.shape, bool)
    visited = np.zeros((len(queries), len(adjacency) + 1), bool)
    visited[:, -1] = True
    active = np.arange(len(queries))
    frontier = entry_points
    while len(active):
        frontier = np.sort(frontier, axis=1)
        unvisited = ~visited[active[:, None], frontier]
        unvisited[:, 1:] &= frontier[:, 1:] != frontier[:, :-1]
        visited[active[:, None], frontier] = True
        frontier = np.sort(np.where(unvisited, frontier, -1), axis=1)[:, ::-1][
            :, : unvisited.sum(axis=1).max()
        ]

        candidate_scores = np.hstack(
            [scores[active], _score_nodes(vectors, frontier, queries[active])]
        )
        top_idx = (
            np.arange(len(active))[:, None],
            np.argsort(-candidate_scores, axis=1, kind="stable")[:, :beam_width],
        )
        nodes = np.hstack([beam[active], frontier])[top_idx]
        pending = np.hstack([unexpanded[active], frontier >= 0])[top_idx]
        expand_idx = (
            top_idx[0],
            np.argsort(~pending, axis=1, kind="stable")[:, :_EXPANSIONS_PER_STEP],
        )
        should_expand = pending[expand_idx]
        pending[expand_idx] = False
        beam[active], scores[active], unexpanded[active] = (
            nodes,
            candidate_scores[top_idx],
            pending,
        )
        frontier = np.where(
            should_expand[:, :, None], adjacency[nodes[expand_idx]], -1
        ).reshape(len(active), -1)
        active = active[should_expand[:, 0]]
        frontier = frontier[should_expand[:, 0]]
    return beam


def _score_nodes(
    vectors: np.ndarray, nodes: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    return np.where(
        nodes >= 0,
        (vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0],
        -np.inf,
    )


def _insert(
    vectors: np.ndarray,
    adjacency: np.ndarray,
    new_nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
) -> None:
    """Add bidirectional edges between new nodes and selected candidates, pruning neighbour lists that overflow."""
    neighbours = _select_diverse_neighbours(vectors, new_nodes, candidates, degree)
    adjacency[new_nodes, : neighbours.shape[1]] = neighbours
    edges = np.sort(
        (neighbours.astype(np.int64) << 32 | new_nodes[:, None])[neighbours >= 0]
    )
    offsets = run_offsets(edges >> 32)
    targets = edges[offsets[:-1]] >> 32
    counts = np.diff(offsets)
    backlinks = np.full((len(targets), counts.max()), -1, np.int32)
    backlinks[
        np.arange(len(targets)).repeat(counts),
        concat_ranges(np.zeros_like(counts), counts),
    ] = (
        edges & 0xFFFFFFFF
    )
    merged = np.sort(np.hstack([adjacency[targets], backlinks]), axis=1)[:, ::-1]
    degrees = (merged >= 0).sum(axis=1)
    max_degree = adjacency.shape[1]
    adjacency[targets] = merged[:, :max_degree]
    overflow_idx = np.argsort(degrees)[np.count_nonzero(degrees <= max_degree) :]
    for start in range(0, len(overflow_idx), BATCH_SIZE):
        batch = overflow_idx[start : start + BATCH_SIZE]
        adjacency[targets[batch]] = _select_diverse_neighbours(
            vectors, targets[batch], merged[batch, : degrees[batch].max()], max_degree
        )


def _select_diverse_neighbours(
    vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, count: int
) -> np.ndarray:
    """Select `count` neighbours per node using the HNSW diversity heuristic.

    Candidates closer to the node than to any already selected neighbour come first, followed by the nearest pruned ones.
    """
    scores = _score_nodes(vectors, candidates, vectors[nodes])
    order = np.arange(len(nodes))[:, None], np.argsort(-scores, axis=1, kind="stable")
    candidates = candidates[order]
    scores = scores[order]
    candidate_vectors = vectors.take(candidates, axis=0)
    dominates = (
        candidate_vectors @ candidate_vectors.transpose(0, 2, 1) > scores[:, None, :]
    )
    pruned = candidates < 0
    for i in range(candidates.shape[1] - 1):
        pruned[:, i + 1 :] |= dominates[:, i, i + 1 :] & ~pruned[:, i, None]
    return candidates[order[0], np.argsort(pruned, axis=1, kind="stable")[:, :count]]
