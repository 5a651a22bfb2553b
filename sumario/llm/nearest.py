"""Approximate nearest neighbours through a few stable projections.

Vectors of length 1 are projected on a few random Gaussian directions and
indexed there by a kd-tree.  The squared ratio of projected to true distance
follows a chi-square law with as many degrees of freedom as directions.  A
search takes neighbours in the order of their projected distance, computes
their true distance, and stops once the law makes it unlikely that any
neighbour not yet seen is nearer than the k-th found.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read
from .vectors import search_blocks, usable

DIRECTIONS = 8
CONFIDENCE = 0.95
NEAREST = 5
_LEAF = 64
# Leaves opened in one step; each step costs more than the points in a leaf.
_OPENED = 8


def chi_square_quantile(probability: float, degrees: int) -> float:
    """The value that a chi-square variable of even ``degrees`` stays below
    with ``probability``, by bisection of its closed form."""
    low, high = 0.0, 1000.0
    for _ in range(80):
        half = (low + high) / 4
        below = 1 - math.exp(-half) * sum(half ** i / math.factorial(i) for i in range(degrees // 2))
        low, high = ((low + high) / 2, high) if below < probability else (low, (low + high) / 2)
    return high


class KdTree:
    """Leaves of a kd-tree over a block of points, with the boxes they fill."""

    def __init__(self, points: np.ndarray, leaf: int = _LEAF):
        self.points, self.leaves, parts = points, [], [np.arange(len(points))]
        while parts:
            part = parts.pop()
            if len(part) <= leaf:
                self.leaves.append(part)
                continue
            column = points[part, np.ptp(points[part], axis=0).argmax()]
            order, middle = np.argsort(column, kind="stable"), len(part) // 2
            parts += [part[order[middle:]], part[order[:middle]]]
        self.low = np.stack([points[p].min(axis=0) for p in self.leaves])
        self.high = np.stack([points[p].max(axis=0) for p in self.leaves])

    def nearest(self, point: np.ndarray):
        """Yield (indices, squared distances) of all points, nearest first; a
        leaf is opened once its box is nearer than the points held back."""
        gaps = np.maximum(np.maximum(self.low - point, point - self.high), 0)
        reach = (gaps ** 2).sum(axis=1)
        order = np.argsort(reach, kind="stable")
        held, distances = np.empty(0, dtype=np.int64), np.empty(0)
        for place in range(0, len(order), _OPENED):
            opened = np.concatenate([self.leaves[leaf] for leaf in order[place:place + _OPENED]])
            held = np.concatenate([held, opened])
            distances = np.concatenate([distances, ((self.points[opened] - point) ** 2).sum(axis=1)])
            safe = distances <= (reach[order[place + _OPENED]] if place + _OPENED < len(order) else np.inf)
            if safe.any():
                ready = np.flatnonzero(safe)[np.argsort(distances[safe], kind="stable")]
                yield held[ready], distances[ready]
                held, distances = held[~safe], distances[~safe]


def _nearest_of_block(best: int, confidence: float, seed: int):
    def search(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> pd.DataFrame:
        def unit(rows: np.ndarray) -> np.ndarray:
            scaled = rows / np.abs(rows).max(axis=1, keepdims=True)
            return scaled / np.sqrt((scaled ** 2).sum(axis=1, keepdims=True))

        vectors, queries = unit(vectors), unit(queries)
        directions = np.random.default_rng(seed).standard_normal((vectors.shape[1], DIRECTIONS))
        tree, aims = KdTree(vectors @ directions), queries @ directions
        limit, out = chi_square_quantile(confidence, DIRECTIONS), []
        for query_id, query, aim in zip(query_ids, queries, aims):
            seen, scores = np.empty(0, dtype=np.int64), np.empty(0)
            for near, distances in tree.nearest(aim):
                near, farthest = near[ids[near] != query_id], distances[-1]
                # Summed row by row: equal vectors score the same in any block.
                seen = np.concatenate([seen, ids[near]])
                scores = np.concatenate([scores, (vectors[near] * query).sum(axis=1)])
                order = np.lexsort((seen, -scores))[:best]
                seen, scores = seen[order], scores[order]
                # Squared distance of unit vectors: 2 - 2 * cosine.
                if len(scores) == best and farthest > limit * max(2 - 2 * scores[-1], 0):
                    break
            out.append(pd.DataFrame({"query_id": query_id, "vec_id": seen, "score": scores}))
        return pd.concat(out, ignore_index=True)

    return search


def nearest_neighbours(vectors: DataFrame, query_every: int, best: int = NEAREST,
                       confidence: float = CONFIDENCE, seed: int = 11) -> DataFrame:
    """The ``best`` neighbours of largest cosine found for each query.

    ``vectors`` is (vec_id, embedding, ...); queries are the rows whose vec_id
    is divisible by ``query_every``, and no row is a neighbour of its own id.
    A neighbour is missed with a probability of at most 1 - ``confidence``,
    about.  Vectors that are NULL, empty or zero, or hold NULL or non-finite
    components, take no part.  Ties go to the smaller vec_id; with fewer
    candidates than ``best``, all are returned; repeated rows each count.
    """
    pointing = usable(vectors).where(F.exists("vector", lambda x: x != 0))
    return search_blocks(pointing, F.col("vec_id") % query_every == 0,
                         _nearest_of_block(best, confidence, seed), "double", best)


def nearest_neighbours_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 5 nearest found for every fiftieth embedding."""
    return nearest_neighbours(read(spark, source_dir, "embeddings"), query_every=50)
