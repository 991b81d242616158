"""Batched construction and search of one shard's proximity graph (Subramanya et al., NeurIPS 2019).

A graph is stored as a matrix with one adjacency list per row, padded with ``NO_NODE``.
"""

import numpy as np

from threatlens.llm.vectors import positions_within_runs
from threatlens.operators.tasks import ships_with_task

NO_NODE = -1
BATCH_SIZE = 256

_N_ENTRY_NODES = 16
_EXPANDED_PER_STEP = 4
_PRUNE_BATCH_SIZE = 128


@ships_with_task
def beam_search(
    graph: np.ndarray,
    points: np.ndarray,
    probes: np.ndarray,
    entries: np.ndarray,
    width: int,
) -> np.ndarray:
    """Search for each probe's top ``width`` inner products and return the expanded nodes, padded with ``NO_NODE``."""
    visited = np.zeros((len(probes), len(points) + 1), bool)
    visited[:, entries] = visited[:, NO_NODE] = True
    active, expanded = np.arange(len(probes)), []
    nodes, scores = np.tile(entries, (len(probes), 1)), probes @ points[entries].T
    frontier_scores = scores.copy()

    while len(active):
        rows, candidates = np.arange(len(active)), []
        for _ in range(_EXPANDED_PER_STEP):
            best = frontier_scores.argmax(axis=1)
            node = np.where(
                frontier_scores[rows, best] > -np.inf, nodes[rows, best], NO_NODE
            )
            frontier_scores[rows, best] = -np.inf
            expanded.append(np.full(len(probes), NO_NODE))
            expanded[-1][active] = node
            neighbours = graph[node]
            neighbours[
                visited[active[:, None], neighbours] | (node == NO_NODE)[:, None]
            ] = NO_NODE
            visited[active[:, None], neighbours] = True
            candidates.append(neighbours)

        candidates = np.hstack(candidates)
        row, column = np.nonzero(candidates != NO_NODE)
        candidate_scores = np.full(candidates.shape, -np.inf, scores.dtype)
        candidate_scores[row, column] = np.einsum(
            "pd,pd->p", probes[active[row]], points[candidates[row, column]]
        )
        beam = [
            np.hstack(pair)
            for pair in (
                (nodes, candidates),
                (scores, candidate_scores),
                (frontier_scores, candidate_scores),
            )
        ]
        if beam[0].shape[1] > width:
            top_indices = np.argpartition(beam[1], -width, axis=1)[:, -width:]
            beam = [np.take_along_axis(array, top_indices, axis=1) for array in beam]
        has_frontier = (beam[2] > -np.inf).any(axis=1)
        active, nodes, scores, frontier_scores = (
            array[has_frontier] for array in (active, *beam)
        )
    return _compact_neighbours(np.column_stack(expanded))


def build_graph(
    points: np.ndarray, degree: int, width: int, alpha: float
) -> np.ndarray:
    """Build a Euclidean proximity graph by inserting the points in order, in batches of increasing size.

    A beam search finds candidate neighbours for each new point, and the selected ones also get a
    reverse edge. A node may accumulate up to 1.5 times ``degree`` edges before it is pruned.
    """
    slack_degree = degree * 3 // 2
    graph = np.full((len(points), slack_degree + BATCH_SIZE), NO_NODE, np.int32)
    # The nearest point x maximises 2 p.x - |x|^2, which is an inner product with one extra dimension.
    keys = np.column_stack([2 * points, -np.square(points).sum(axis=1)])
    probes = np.column_stack([points, np.ones(len(points), points.dtype)])

    def prune(nodes: np.ndarray, candidates: np.ndarray) -> None:
        neighbours = robust_prune(points, nodes, candidates, degree, alpha)
        graph[nodes] = NO_NODE
        graph[nodes, : neighbours.shape[1]] = neighbours

    def prune_above_degree(max_degree: int) -> None:
        overfull_nodes = np.flatnonzero(graph[:, max_degree] != NO_NODE)
        overfull_nodes = overfull_nodes[
            np.argsort((graph[overfull_nodes] != NO_NODE).sum(axis=1))
        ]
        for start in range(0, len(overfull_nodes), _PRUNE_BATCH_SIZE):
            nodes = overfull_nodes[start : start + _PRUNE_BATCH_SIZE]
            prune(nodes, _compact_neighbours(graph[nodes]))

    n_inserted = 1
    while n_inserted < len(points):
        batch = np.arange(
            n_inserted,
            min(len(points), n_inserted + min(BATCH_SIZE, 1 + n_inserted // 4)),
        )
        prune(
            batch,
            beam_search(
                graph[:, :slack_degree],
                keys,
                probes[batch],
                np.arange(min(n_inserted, _N_ENTRY_NODES)),
                width,
            ),
        )
        row, column = np.nonzero(graph[batch, :degree] != NO_NODE)
        order = np.argsort(graph[batch[row], column], kind="stable")
        sources = batch[row][order]
        targets = graph[batch[row], column][order]
        graph[
            targets,
            (graph[targets, :slack_degree] != NO_NODE).sum(axis=1)
            + positions_within_runs(targets),
        ] = sources
        prune_above_degree(slack_degree)
        n_inserted += len(batch)
    prune_above_degree(degree)
    return graph[:, :degree]


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to ``degree`` neighbours per node from the candidates, nearest first.

    A candidate is skipped if it is ``alpha`` times closer to an already selected neighbour than to the node.
    A strict pass runs before the relaxed one, so that a dense cluster cannot displace the long-range edges.
    """
    offsets = points[candidates] - points[nodes, None]
    sq_dists = np.einsum("ncd,ncd->nc", offsets, offsets)
    order = np.arange(len(nodes))[:, None], np.argsort(sq_dists, axis=1)
    candidates = candidates[order]
    offsets = offsets[order]
    sq_dists = sq_dists[order]
    pairwise_sq_dists = (
        sq_dists[:, :, None]
        + sq_dists[:, None, :]
        - 2 * offsets @ offsets.transpose(0, 2, 1)
    )

    is_available = candidates != NO_NODE
    free_slots = np.full(len(nodes), degree)
    sq_dist_to_selected = np.full_like(sq_dists, np.inf)
    for factor in (1, alpha**2):
        for i in range(candidates.shape[1]):
            is_diverse = factor * sq_dist_to_selected[:, i] > sq_dists[:, i]
            rows = np.flatnonzero(is_available[:, i] & (free_slots > 0) & is_diverse)
            is_available[rows, i] = False
            free_slots[rows] -= 1
            sq_dist_to_selected[rows, i:] = np.minimum(
                sq_dist_to_selected[rows, i:], pairwise_sq_dists[rows, i, i:]
            )
    return _compact_neighbours(np.where(is_available, NO_NODE, candidates))


def entry_nodes(graph: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """Return a mask of entry nodes: the first and the largest-norm points, plus any needed to reach all nodes."""
    is_entry = np.zeros(len(graph), bool)
    visited = np.zeros(len(graph) + 1, bool)
    visited[NO_NODE] = True
    frontier = np.union1d(
        np.arange(len(graph))[:_N_ENTRY_NODES], np.argsort(norms)[-_N_ENTRY_NODES:]
    )
    while len(frontier):
        is_entry[frontier] = True
        while len(frontier):
            visited[frontier] = True
            frontier = np.unique(graph[frontier][~visited[graph[frontier]]])
        frontier = np.flatnonzero(~visited)[:1]
    return is_entry


def _compact_neighbours(nodes: np.ndarray) -> np.ndarray:
    """Move each row's nodes to the front and drop the columns that contain only padding."""
    nodes = -np.sort(-nodes, axis=1)
    return nodes[:, (nodes != NO_NODE).any(axis=0)]
