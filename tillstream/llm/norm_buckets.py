"""Exact top-k inner product search for one query block against one vector shard (LEMP; Teflioudi et al., 2015).

Vectors are scanned in buckets of similar norm, largest first. A query's current k-th best score, divided
by its norm and the bucket's maximum norm, gives the cosine threshold for that bucket. Above 1 the bucket
is skipped. Near 1 few directions qualify, and they are looked up in sorted coordinate lists. Otherwise
vectors are pruned by norm only. The remaining candidates are verified by their exact inner product.
"""

from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np

NO_SCORE = np.iinfo(np.int64).min
# Every bound is widened by this much so that rounding errors never prune a valid result.
TOLERANCE = 1e-6

_BUCKET_ROWS = (64, 512)
_LENGTH_RATIO = 0.9
_FOCUS_COORDINATES = 4
_SHARP_COSINE = 0.7
# Verifying one pair by random access costs about as much as this many cells of a dense matrix product.
_SCATTER_COST = 8


class Hits(NamedTuple):
    """Scored pairs: the query's index in its block, the vector's id, and their inner product."""

    queries: np.ndarray
    ids: np.ndarray
    scores: np.ndarray

    def take(self, selector: np.ndarray) -> "Hits":
        """Select hits by index array or boolean mask."""
        return Hits(*(column[selector] for column in self))


class Vectors:
    """Integer vectors with their ids."""

    def __init__(self, ids: np.ndarray, values: np.ndarray) -> None:
        self.ids, self.values = ids, values
        self.norms = np.linalg.norm(values.astype(np.float64), axis=1)

    @cached_property
    def directions(self) -> np.ndarray:
        """The vectors normalised to unit length; zero vectors stay zero."""
        return self.values / np.maximum(self.norms, 1)[:, None]

    def buckets(self) -> Iterator["Vectors"]:
        """Yield buckets of vectors with similar norms, sorted by descending norm."""
        order = np.lexsort((self.ids, -self.norms))
        start = 0
        while start < len(order):
            next_norms = self.norms[order[start : start + _BUCKET_ROWS[1]]]
            stop = start + max(
                _BUCKET_ROWS[0],
                int((next_norms >= _LENGTH_RATIO * next_norms[0]).sum()),
            )
            yield Vectors(self.ids[order[start:stop]], self.values[order[start:stop]])
            start = stop


class TopKSearch:
    """Finds each query's top ``k`` vectors among those that beat its threshold, ranked by score, then smaller id.

    Self-matches (same id as the query) are excluded. ``verified`` counts the inner products computed
    after each pruning strategy.
    """

    def __init__(
        self,
        queries: Vectors,
        k: int,
        threshold_scores: np.ndarray,
        threshold_ids: np.ndarray,
    ) -> None:
        self._queries, self._k = queries, k
        self._bar_scores = threshold_scores.copy()
        self._bar_ids = threshold_ids.copy()
        self._best = Hits(*np.empty((3, 0), np.int64))
        self.verified = {"length": 0, "coordinate": 0}

    def run(self, shard: Vectors) -> Hits:
        """Scan the shard's buckets, stopping early once smaller norms cannot improve any query's results."""
        for bucket in shard.buckets():
            upper_bounds = self._queries.norms * bucket.norms[0] * (1 + TOLERANCE)
            if not len(active := np.flatnonzero(upper_bounds >= self._bar_scores)):
                break
            cosines = self._bar_scores / np.maximum(upper_bounds, 1)
            selective = active[cosines[active] >= _SHARP_COSINE]
            handled = (
                self._prune_by_coordinates(bucket, selective, cosines[selective])
                if len(selective)
                else selective
            )
            if len(remaining := np.setdiff1d(active, handled, assume_unique=True)):
                self._prune_by_length(bucket, remaining)
        return self._best

    def _long_enough(self, bucket: Vectors, query_idx: np.ndarray) -> np.ndarray:
        """Count, for each query, the vectors in the bucket whose norm is large enough to reach its threshold."""
        min_norms = self._bar_scores[query_idx] / np.maximum(
            self._queries.norms[query_idx] * (1 + TOLERANCE), 1
        )
        return np.searchsorted(-bucket.norms, -min_norms, side="right")

    def _prune_by_length(self, bucket: Vectors, query_idx: np.ndarray) -> None:
        count = int(self._long_enough(bucket, query_idx).max())
        dtype = self._exact_type(bucket)
        scores = _as_scores(
            self._queries.values[query_idx].astype(dtype)
            @ bucket.values[:count].astype(dtype).T
        )
        scores[self._queries.ids[query_idx, None] == bucket.ids[:count]] = NO_SCORE
        thresholds = self._bar_scores[query_idx]
        if count > self._k and (thresholds == NO_SCORE).any():
            thresholds = np.maximum(
                thresholds, np.partition(scores, -self._k, axis=1)[:, -self._k]
            )
        rows, columns = np.nonzero(scores >= thresholds[:, None])
        self.verified["length"] += scores.size
        self._admit(Hits(query_idx[rows], bucket.ids[columns], scores[rows, columns]))

    def _prune_by_coordinates(
        self, bucket: Vectors, query_idx: np.ndarray, cosines: np.ndarray
    ) -> np.ndarray:
        """Search with coordinate pruning where it is cheaper than norm pruning, and return the queries handled.

        If a vector is within some angle of the query, their angles to any axis differ by at most that
        angle. This gives a feasible interval for each of the query's largest coordinates.
        """
        directions = self._queries.directions[query_idx]
        focus_dims = np.argsort(-np.abs(directions), axis=1)[:, :_FOCUS_COORDINATES]
        angles = np.arccos(
            np.take_along_axis(directions, focus_dims, axis=1).clip(-1, 1)
        )
        max_angles = np.arccos(cosines.clip(-1, 1))[:, None]
        lower = np.cos(np.minimum(angles + max_angles, np.pi)) - TOLERANCE
        upper = np.cos(np.maximum(angles - max_angles, 0)) + TOLERANCE

        # Store all sorted coordinate lists in one array, offset so that their value ranges don't overlap.
        order = np.argsort(bucket.directions.T, axis=1)
        sorted_coords = (
            np.take_along_axis(bucket.directions.T, order, axis=1)
            + 4 * np.arange(len(order))[:, None]
        )
        starts, stops = (
            np.searchsorted(sorted_coords.ravel(), bound + 4 * focus_dims)
            for bound in (lower, upper)
        )
        narrowest = np.arange(len(query_idx)), (stops - starts).argmin(axis=1)
        starts, counts = starts[narrowest], (stops - starts)[narrowest]
        is_cheaper = counts * _SCATTER_COST < self._long_enough(bucket, query_idx)

        counts = counts * is_cheaper
        rows = np.repeat(np.arange(len(query_idx)), counts)
        columns = order.ravel()[
            np.arange(len(rows))
            + np.repeat(starts - (counts.cumsum() - counts), counts)
        ]
        coords = bucket.directions[columns[:, None], focus_dims[rows]]
        in_bounds = ((lower[rows] <= coords) & (coords <= upper[rows])).all(axis=1)
        self._verify_pairs(bucket, query_idx[rows[in_bounds]], columns[in_bounds])
        return query_idx[is_cheaper]

    def _verify_pairs(
        self, bucket: Vectors, query_idx: np.ndarray, vector_idx: np.ndarray
    ) -> None:
        dtype = self._exact_type(bucket)
        products = np.zeros(len(query_idx), dtype)
        for query_coords, vector_coords in zip(
            self._queries.values.T, bucket.values.T, strict=True
        ):
            products += query_coords[query_idx].astype(dtype) * vector_coords[
                vector_idx
            ].astype(dtype)
        self.verified["coordinate"] += len(query_idx)
        self._admit(Hits(query_idx, bucket.ids[vector_idx], _as_scores(products)))

    def _exact_type(self, bucket: Vectors) -> type:
        """Return the fastest dtype that represents every inner product with this bucket exactly."""
        bound = self._queries.norms.max() * bucket.norms[0] * (1 + TOLERANCE)
        return np.float64 if bound < 2**53 else np.int64 if bound < 2**63 else object

    def _admit(self, hits: Hits) -> None:
        """Merge the hits into the running top-k, and raise the threshold of every query that has ``k`` results."""
        thresholds = self._bar_scores[hits.queries]
        better = (hits.scores > thresholds) | (
            (hits.scores == thresholds) & (hits.ids < self._bar_ids[hits.queries])
        )
        hits = hits.take(better & (hits.ids != self._queries.ids[hits.queries]))
        if not len(hits.ids):
            return
        merged = Hits(*map(np.concatenate, zip(self._best, hits, strict=True)))
        merged = merged.take(np.lexsort((merged.ids, -merged.scores, merged.queries)))
        ranks = np.arange(len(merged.ids)) - np.searchsorted(
            merged.queries, merged.queries
        )
        self._best, kth_best = merged.take(ranks < self._k), merged.take(
            ranks == self._k - 1
        )
        self._bar_scores[kth_best.queries], self._bar_ids[kth_best.queries] = (
            kth_best.scores,
            kth_best.ids,
        )


def _as_scores(products: np.ndarray) -> np.ndarray:
    if products.dtype == object:
        products = products.clip(NO_SCORE + 1, -(NO_SCORE + 1))
    return products.astype(np.int64)
