"""Approximate nearest neighbours by collision-counting hashing.

Every vector is projected on a set of random lines, and each line keeps its
projections sorted.  A query opens a window around its own projection on every
line and widens all windows step by step.  Vectors that fall into the windows
of enough lines are verified with their exact inner product (the query-aware
scheme of Huang et al., 2015).  Largest inner product is turned into smallest
distance by one extra coordinate that gives all vectors the same norm.

Vectors and queries are dealt into blocks.  A task searches one block of
vectors for one block of queries, and the best of all blocks are merged.

Defined results: vectors that are null, zero or hold a null or non-finite
component take no part, neither as query nor as neighbour; vectors meet only
vectors of their own length; ties go to the smaller id; rows with equal ids are
neighbours like any other, but never of a query with that id.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LINES = 96
FIRST_HALF_WIDTH, WIDEN = 0.6, 1.15
# One vector in so many is counted to find the width at which a query's windows hold enough.
SAMPLE = 8
# Queries that widen their windows together.
TOGETHER = 64
RESULT = "query_id long, vec_id long, score double"


class LineIndex:
    """Projections of a block of vectors (at most 65,535), sorted on every line."""

    def __init__(self, vectors: np.ndarray, seed: int = 7):
        longest = np.sqrt((vectors ** 2).sum(axis=1).max())
        scaled = vectors / longest
        rest = np.sqrt(np.maximum(1 - (scaled ** 2).sum(axis=1), 0))
        self.lines = np.random.default_rng(seed).standard_normal((vectors.shape[1] + 1, LINES))
        spots = np.ascontiguousarray((np.column_stack([scaled, rest]) @ self.lines).T)
        order = np.argsort(spots, axis=1)
        self.sorted = np.take_along_axis(spots, order, axis=1)
        # Place of each vector in the sorted array of each line.
        self.place = np.empty(order.shape, np.uint16)
        np.put_along_axis(self.place, order, np.arange(order.shape[1], dtype=np.uint16)[None, :], axis=1)
        self.sample = np.ascontiguousarray(self.place[:, ::SAMPLE])

    def _inside(self, places: np.ndarray, spots: np.ndarray, half: np.ndarray, threshold: float) -> np.ndarray:
        """Whether each of the vectors at ``places`` lies in a query's windows on ``threshold`` of the lines."""
        counts = np.zeros((len(spots), places.shape[1]), np.uint8)
        for place, line, spot in zip(places, self.sorted, spots.T):
            low, high = np.searchsorted(line, spot - half), np.searchsorted(line, spot + half, "right")
            # Places before the window wrap around to large numbers.
            counts += (place - low.astype(np.uint16)[:, None]) < (high - low).astype(np.uint16)[:, None]
        return counts >= threshold * LINES

    def candidates(self, queries: np.ndarray, threshold: float, least: int) -> list[np.ndarray]:
        """For each query the vectors inside its window on ``threshold`` of the lines, once there are ``least``."""
        spots = (queries / np.sqrt((queries ** 2).sum(axis=1, keepdims=True))) @ self.lines[:-1]
        half = np.full(len(queries), FIRST_HALF_WIDTH)
        found: list[np.ndarray] = [np.empty(0, np.int64)] * len(queries)
        # A sample tells how wide the windows must be; then all vectors are counted, mostly once.
        for places, step in ((self.sample, SAMPLE), (self.place, 1)):
            waiting = np.arange(len(queries))
            while len(waiting):
                inside = self._inside(places, spots[waiting], half[waiting], threshold)
                done = inside.sum(axis=1) >= min(least / step, inside.shape[1])
                if step == 1:
                    for row in np.flatnonzero(done):
                        found[waiting[row]] = np.flatnonzero(inside[row])
                waiting = waiting[~done]
                half[waiting] *= WIDEN
        return found


def _search(queries: pd.DataFrame, vectors: pd.DataFrame, k: int, threshold: float, verify: float) -> pd.DataFrame:
    if queries.empty or vectors.empty:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    ids, data = vectors["vec_id"].to_numpy(), np.stack(vectors["embedding"]).astype(np.float64)
    asked, asking = queries["query_id"].to_numpy(), np.stack(queries["embedding"]).astype(np.float64)
    index, out = LineIndex(data), []
    for start in range(0, len(asked), TOGETHER):
        part = slice(start, start + TOGETHER)
        for query_id, query, found in zip(asked[part], asking[part],
                                          index.candidates(asking[part], threshold, int(k + 1 + verify * len(ids)))):
            found = found[ids[found] != query_id]
            # Row by row, so that equal vectors get exactly equal scores.
            scores = (data[found] * query).sum(axis=1)
            if len(found) > k:
                good = scores >= np.partition(scores, -k)[-k]
                found, scores = found[good], scores[good]
            best = np.lexsort((ids[found], -scores))[:k]
            out.append((np.full(len(best), query_id), ids[found][best], scores[best]))
    return pd.DataFrame(dict(zip(["query_id", "vec_id", "score"], map(np.concatenate, zip(*out)))))


def usable(vector) -> F.Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, threshold: float = 0.7, verify: float = 0.2,
            block_rows: int = 8192, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors of largest inner product found for each query: query_id, rank from 1, vec_id, score.

    ``verify`` is the least share of a block that is verified; a larger share
    finds more of the true neighbours.
    """
    named = lambda df, name: df.filter(usable(F.col(vector_col))).select(
        F.col(id_col).cast("long").alias(name), F.col(vector_col).alias("embedding"), F.size(vector_col).alias("length"))
    data, asked = named(vectors, "vec_id"), named(queries, "query_id")
    blocks = lambda df: max(1, -(-df.count() // block_rows))
    n, m = blocks(data), blocks(asked)
    data = (data.withColumn("block", F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(n)))
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(m - 1)))))
    asked = (asked.withColumn("part", F.pmod(F.xxhash64("query_id"), F.lit(m)).cast("int"))
             .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))))
    keys = ["length", "block", "part"]
    found = asked.groupBy(*keys).cogroup(data.groupBy(*keys)).applyInPandas(
        lambda q, v: _search(q, v, k, threshold, verify), RESULT)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
