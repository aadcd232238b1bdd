"""NumPy kernels for the vector index: coarse quantization and adaptive scans of column blocks."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from threadflow.llm.arrays import concat_ranges, find_run_starts, flatten_lists

KMEANS_STEPS = 8
PAIRS_PER_BATCH = 1 << 20
# Below this fraction of remaining pairs, gathering them is cheaper than a matrix product.
SPARSE_FRACTION = 0.03


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    return flatten_lists(vectors)[0].astype(float).reshape(len(vectors), dimensions)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        (left * left).sum(axis=1)[:, None]
        + (right * right).sum(axis=1)
        - 2 * left @ right.T
    )


def row_slices(num_rows: int, values_per_row: int) -> list[slice]:
    """Split rows into slices that each produce about ``PAIRS_PER_BATCH`` values."""
    batch_size = max(PAIRS_PER_BATCH // max(values_per_row, 1), 1)
    return [
        slice(start, start + batch_size)
        for start in range(0, max(num_rows, 1), batch_size)
    ]


@dataclass(frozen=True)
class Quantizer:
    """A random rotation about the median, and each inverted list's centroid in rotated space."""

    centre: np.ndarray
    rotation: np.ndarray
    centroids: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_lists: int) -> "Quantizer":
        rng = np.random.default_rng(0)
        centre = np.median(sample, axis=0)
        rotation = np.linalg.qr(rng.normal(size=(len(centre), len(centre))))[0]
        points = (sample - centre) @ rotation
        quantizer = cls(centre, rotation, rng.permutation(points)[:num_lists].copy())
        for _ in range(KMEANS_STEPS):
            list_ids = quantizer.assign(points)
            sums = np.zeros_like(quantizer.centroids)
            np.add.at(sums, list_ids, points)
            sizes = np.bincount(list_ids, minlength=len(sums))
            quantizer.centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
        return quantizer

    def rotate(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.centre) @ self.rotation

    def assign(self, points: np.ndarray) -> np.ndarray:
        batches = row_slices(len(points), len(self.centroids))
        return np.concatenate(
            [
                squared_distances(points[batch], self.centroids).argmin(1)
                for batch in batches
            ]
        )

    def rank_lists(self, points: np.ndarray) -> np.ndarray:
        """Return all list ids for each point, sorted by ascending centroid distance."""
        return np.argsort(
            squared_distances(points, self.centroids), axis=1, kind="stable"
        )

    def probes_for(
        self, sample: np.ndarray, k: int, recall: float, num_queries: int
    ) -> int:
        """Estimate how many lists to probe to reach the target k-NN ``recall`` on the sample."""
        points = self.rotate(sample)
        k = min(k, len(sample) - 1)
        list_ids = self.assign(points)
        probe_ranks = [np.zeros(1, np.int64)]
        for batch in row_slices(min(num_queries, len(points)), len(points)):
            distances = squared_distances(points[:num_queries][batch], points)
            neighbours = np.argpartition(distances, [0, k], axis=1)[:, 1 : k + 1]
            list_ranks = np.argsort(
                self.rank_lists(points[:num_queries][batch]), axis=1
            )
            probe_ranks.append(
                np.take_along_axis(list_ranks, list_ids[neighbours], axis=1).ravel()
            )
        return (
            int(np.quantile(np.concatenate(probe_ranks), recall, method="higher")) + 1
        )


def prune_candidate_pairs(
    queries: np.ndarray, radii: np.ndarray, blocks: list[np.ndarray], confidence: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and vector indices of pairs that may lie within the query's radius.

    ``blocks`` hold consecutive rotated dimensions, one row per dimension. After a random rotation,
    d of D dimensions contribute about d / D of a squared distance, with known variance (Gao and
    Long, 2023). A pair is pruned once its partial distance exceeds that fraction of the squared
    radius by a margin set by ``confidence``.
    """
    total_dims = queries.shape[1]
    scanned_dims = 0
    pairs = None
    partial_distances = np.zeros((len(queries), blocks[0].shape[1]))
    # Allow for rounding error in the matrix products so that exact ties are not pruned.
    squared_radii = (
        radii**2 * (1 + 1e-9) + 1e-12 * (queries * queries).sum(axis=1) + 1e-300
    )
    for block in blocks:
        coordinates = queries[:, scanned_dims : scanned_dims + len(block)]
        scanned_dims = scanned_dims + len(block)
        margin = (1 + confidence * np.sqrt(1 / scanned_dims - 1 / total_dims)) ** 2
        thresholds = squared_radii * scanned_dims / total_dims * margin
        if pairs is None:
            partial_distances += squared_distances(coordinates, block.T)
            is_candidate = partial_distances <= thresholds[:, None]
            if scanned_dims == total_dims or is_candidate.mean() < SPARSE_FRACTION:
                pairs = np.array(np.nonzero(is_candidate))
                partial_distances = partial_distances[is_candidate]
        else:
            partial_distances += (
                (coordinates.T[:, pairs[0]] - block[:, pairs[1]]) ** 2
            ).sum(axis=0)
            is_candidate = partial_distances <= thresholds[pairs[0]]
            pairs = pairs[:, is_candidate]
            partial_distances = partial_distances[is_candidate]
    return pairs[0], pairs[1]


def exact_distances(
    queries: np.ndarray,
    vectors: np.ndarray,
    query_indices: np.ndarray,
    vector_indices: np.ndarray,
) -> np.ndarray:
    diffs = (
        queries[query_indices[batch]] - vectors[vector_indices[batch]]
        for batch in row_slices(len(query_indices), queries.shape[1])
    )
    return np.sqrt(np.concatenate([(diff * diff).sum(axis=1) for diff in diffs]))


def top_k_per_query(
    query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's ``k`` lowest scores, breaking ties by lowest id."""
    order = np.lexsort((ids, scores, query_indices))
    starts = find_run_starts(query_indices[order])
    return order[
        concat_ranges(starts, np.minimum(np.diff(starts, append=len(order)), k))
    ]
