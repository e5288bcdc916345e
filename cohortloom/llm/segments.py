"""Task-local top-k inner product search between a block of anchors and a block of vectors.

Over a segment of m components, dot(x, y) lies within m * std(x) * std(y) of m * mean(x) * mean(y)
(Hwang, Han and Ahn, 2012). Summing over all segments gives lower and upper bounds on the score, and
shorter segments give tighter bounds.
"""

from collections.abc import Iterator

import numpy as np

# Each level splits the previous level's segments by this fanout, down to the minimum length.
SEGMENT_FANOUT = 4
MIN_SEGMENT_LENGTH = 2

# Bounds are summed in doubles, so widen them by this fraction of the product of the two norms to
# allow for rounding error.
ROUNDING_TOLERANCE = 1e-12

# Anchors and vectors are compared in tiles of this size so that they stay in the CPU cache.
TILE_ANCHORS, TILE_VECTORS = 128, 256

LOWEST = np.iinfo(np.int64).min
HIGHEST = np.iinfo(np.int64).max


def segment_lengths(dimensions: int) -> list[int]:
    """Return the segment length for each level, from coarse to fine."""
    lengths = [MIN_SEGMENT_LENGTH]
    while lengths[0] * SEGMENT_FANOUT < dimensions:
        lengths.insert(0, lengths[0] * SEGMENT_FANOUT)
    return lengths


class SummarisedVectors:
    """Labelled vectors with the mean and standard deviation of each segment at every level.

    Both statistics are scaled by sqrt(segment length), so the bounds reduce to plain dot products.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, matrix: np.ndarray):
        self.ids = ids
        self.labels = labels
        self.matrix = matrix
        self.levels = []
        self.lengths = np.linalg.norm(matrix, axis=1)
        for length in segment_lengths(matrix.shape[1]):
            starts = np.arange(0, matrix.shape[1], length)
            sizes = np.diff(starts, append=matrix.shape[1])
            means = np.add.reduceat(matrix, starts, axis=1) / sizes
            squared_diffs = np.square(matrix - np.repeat(means, sizes, axis=1))
            deviations = np.sqrt(np.add.reduceat(squared_diffs, starts, axis=1))
            self.levels.append((means * np.sqrt(sizes), deviations))

    def tiles(self, size: int) -> Iterator[np.ndarray]:
        """Yield row indices in tiles of up to `size`, sorted by label."""
        by_label = np.argsort(self.labels, kind="stable")
        return (
            by_label[start : start + size] for start in range(0, len(by_label), size)
        )


class ScoreRangeSearch:
    """Finds the top `count` vectors in each score range of an anchor, breaking ties by lowest id.

    Score bounds have one row per anchor and one column per range. A candidate must have the anchor's
    label if `same_label` is true and a different label otherwise, and never has the anchor's id.
    Once a range holds `count` results, its lower bound is raised to the lowest of their scores.
    `scored` counts the pairs that were not pruned at any level.
    """

    def __init__(
        self,
        anchors: SummarisedVectors,
        vectors: SummarisedVectors,
        same_label: bool,
        count: int,
    ):
        self._anchors, self._vectors = anchors, vectors
        self._same_label = same_label
        self._count = count
        self.scored = 0

    def best(self, lower_bounds: np.ndarray, upper_bounds: np.ndarray) -> np.ndarray:
        """Return the top matches as rows of (anchor index, range index, vector index, score)."""
        lower_bounds, results = lower_bounds.copy(), []
        for anchors in self._anchors.tiles(TILE_ANCHORS):
            top_k = np.empty((0, 4), np.int64)
            max_scores = upper_bounds[anchors].max(axis=1)
            for vectors in self._vectors.tiles(TILE_VECTORS):
                pairs = self.open_pairs(
                    anchors, vectors, lower_bounds[anchors].min(axis=1), max_scores
                )
                if len(pairs[0]):
                    top_k = np.concatenate(
                        [top_k, self._within(*pairs, lower_bounds, upper_bounds)]
                    )
                    top_k = self._keep_best(top_k, lower_bounds)
            results.append(top_k)
        return np.concatenate(results)

    def open_pairs(
        self,
        anchors: np.ndarray,
        vectors: np.ndarray,
        min_scores: np.ndarray,
        max_scores: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate pairs whose bounds overlap the anchor's score range at every level.

        Anchors and vectors with no remaining candidate pair are pruned before the finer levels.
        """
        left, right = self._anchors, self._vectors
        is_candidate = (
            left.labels[anchors, None] == right.labels[vectors]
        ) == self._same_label
        is_candidate &= left.ids[anchors, None] != right.ids[vectors]
        margin = (
            ROUNDING_TOLERANCE * left.lengths[anchors] * right.lengths[vectors].max()
        )
        min_scores = (min_scores - margin)[:, None]
        max_scores = (max_scores + margin)[:, None]
        for (left_means, left_deviations), (right_means, right_deviations) in zip(
            left.levels, right.levels
        ):
            rows = is_candidate.any(axis=1)
            columns = is_candidate.any(axis=0)
            anchors = anchors[rows]
            vectors = vectors[columns]
            is_candidate = is_candidate[rows][:, columns]
            min_scores = min_scores[rows]
            max_scores = max_scores[rows]
            estimate = left_means[anchors] @ right_means[vectors].T
            max_error = left_deviations[anchors] @ right_deviations[vectors].T
            is_candidate &= (estimate + max_error >= min_scores) & (
                estimate - max_error <= max_scores
            )
        rows, columns = is_candidate.nonzero()
        return anchors[rows], vectors[columns]

    def _within(
        self,
        anchors: np.ndarray,
        vectors: np.ndarray,
        lower_bounds: np.ndarray,
        upper_bounds: np.ndarray,
    ) -> np.ndarray:
        """Compute exact scores and return one row per pair and range that contains its score."""
        self.scored += len(anchors)
        scores = np.vecdot(self._anchors.matrix[anchors], self._vectors.matrix[vectors])
        in_range = (lower_bounds[anchors] <= scores[:, None]) & (
            scores[:, None] <= upper_bounds[anchors]
        )
        pairs, ranges = in_range.nonzero()
        return np.stack([anchors[pairs], ranges, vectors[pairs], scores[pairs]], axis=1)

    def _keep_best(
        self, candidates: np.ndarray, lower_bounds: np.ndarray
    ) -> np.ndarray:
        anchors, ranges, vectors, scores = candidates.T
        group_ids = anchors * lower_bounds.shape[1] + ranges
        order = np.lexsort((self._vectors.ids[vectors], -scores, group_ids))
        ranks = np.arange(len(order)) - np.searchsorted(
            group_ids[order], group_ids[order]
        )
        kth_best = order[ranks == self._count - 1]
        lower_bounds[anchors[kth_best], ranges[kth_best]] = scores[kth_best]
        return candidates[order[ranks < self._count]]
