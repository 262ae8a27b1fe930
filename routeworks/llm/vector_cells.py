"""Partition a vector space by splitting a sample's k-NN graph into balanced cells and training a classifier on them."""

from dataclasses import dataclass

import numpy as np

from routeworks.llm.words import positions_in_runs

_STRIP_ROWS = 256
_REFINEMENTS = 6
_EPOCHS = 12
_LEARNING_RATE = 0.02


def build_knn_graph(points: np.ndarray, n_neighbours: int) -> np.ndarray:
    """Return the indices of each unit vector and its `n_neighbours` nearest neighbours."""
    top_k = min(n_neighbours + 1, len(points))
    similarity_blocks = (
        points[start : start + _STRIP_ROWS] @ points.T
        for start in range(0, len(points), _STRIP_ROWS)
    )
    return np.concatenate(
        [
            np.argpartition(block, -top_k, axis=1)[:, -top_k:].copy()
            for block in similarity_blocks
        ]
    )


def assign_balanced_cells(
    points: np.ndarray, graph: np.ndarray, n_cells: int
) -> np.ndarray:
    """Assign each node to a cell so that few edges are cut and no cell exceeds an even share of the nodes.

    Each iteration diffuses cell membership two hops along the edges, then reassigns nodes subject to the size limit
    (volume-constrained threshold dynamics; Jacobs, Merkurjev and Esedoglu, 2018).
    """
    cells = _assign_balanced_cells(points @ points[:n_cells].T)
    for _ in range(_REFINEMENTS):
        cells = _assign_balanced_cells(
            _average_over_neighbours(
                compute_neighbour_fractions(cells, graph, n_cells), graph
            )
        )
    return cells


def compute_neighbour_fractions(
    cells: np.ndarray, graph: np.ndarray, n_cells: int
) -> np.ndarray:
    """Return the fraction of each node's neighbourhood that falls in each cell."""
    return _average_over_neighbours(np.eye(n_cells, dtype=np.float32)[cells], graph)


def _average_over_neighbours(memberships: np.ndarray, graph: np.ndarray) -> np.ndarray:
    return sum(memberships[neighbours] for neighbours in graph.T) / np.float32(
        graph.shape[1]
    )


def _assign_balanced_cells(affinity: np.ndarray) -> np.ndarray:
    """Greedily assign nodes to their best cell with spare capacity, accepting the highest affinities first."""
    n_nodes, n_cells = affinity.shape
    cells = np.full(n_nodes, -1)
    remaining_capacity = np.full(n_cells, -(-n_nodes // n_cells))
    while len(unassigned := np.flatnonzero(cells < 0)):
        best_cells = np.where(
            remaining_capacity > 0, affinity[unassigned], -np.inf
        ).argmax(axis=1)
        order = np.lexsort((-affinity[unassigned, best_cells], best_cells))
        accepted = order[
            positions_in_runs(best_cells[order]) < remaining_capacity[best_cells[order]]
        ]
        cells[unassigned[accepted]] = best_cells[accepted]
        remaining_capacity -= np.bincount(best_cells[accepted], minlength=n_cells)
    return cells


@dataclass(frozen=True)
class Router:
    """A softmax classifier that predicts which cells contain a unit vector's neighbours."""

    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, soft_labels: np.ndarray) -> "Router":
        """Minimise cross entropy with Adam (Kingma and Ba, 2015), using labels from `compute_neighbour_fractions`."""
        mean = points.mean(axis=0)
        scale = (points - mean).std() or 1
        features = np.column_stack(
            [(points - mean) / scale, np.ones(len(points), points.dtype)]
        )
        weights, first_moment, second_moment = np.zeros(
            (3, features.shape[1], soft_labels.shape[1]), points.dtype
        )
        rng = np.random.default_rng(0)
        n_batches = min(len(points), 32)
        batches = [
            rows
            for _ in range(_EPOCHS)
            for rows in np.array_split(rng.permutation(len(points)), n_batches)
        ]
        for step, rows in enumerate(batches, start=1):
            logits = features[rows] @ weights
            exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
            gradient = (
                features[rows].T
                @ (
                    exp_logits / exp_logits.sum(axis=1, keepdims=True)
                    - soft_labels[rows]
                )
                / len(rows)
            )
            first_moment += (gradient - first_moment) * 0.1
            second_moment += (gradient**2 - second_moment) * 0.001
            step_size = (
                _LEARNING_RATE
                * (1 - step / len(batches))
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
        return cls(weights[:-1] / scale, weights[-1] - mean @ weights[:-1] / scale)

    def logits(self, points: np.ndarray) -> np.ndarray:
        """Compute cell logits, treating dimensions missing from the points or the training sample as zero."""
        n_dims = min(points.shape[1], len(self.weights))
        return points[:, :n_dims] @ self.weights[:n_dims] + self.biases

    def ranking(self, points: np.ndarray) -> np.ndarray:
        """Rank all cells for each point by descending probability."""
        return np.argsort(-self.logits(points), axis=1, kind="stable").astype(np.int32)


def train_router(points: np.ndarray, n_cells: int, n_neighbours: int) -> Router:
    """Train a router over `n_cells` cells. `points` must be distinct unit vectors in random order."""
    if n_cells == 1:
        return Router(np.zeros((points.shape[1], 1)), np.zeros(1))
    points = points.astype(np.float32)
    graph = build_knn_graph(points, n_neighbours)
    return Router.fit(
        points,
        compute_neighbour_fractions(
            assign_balanced_cells(points, graph, n_cells), graph, n_cells
        ),
    )
