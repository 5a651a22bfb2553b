"""Exact top-k search by inner product over vector-approximation files.

Each dimension is cut into a few cells, and a vector is approximated by the
numbers of its cells.  From the edges of the cells follow bounds of its inner
product with a query.  A search scans the small approximations first, then
reads exact vectors in the order of their bounds until no unread one can reach
the k-th best score found.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read
from .vectors import search_blocks, usable

CELLS = 16
BEST = 20
_QUERIES_AT_ONCE = 128
_READ_AT_ONCE = 64


class ApproximationFile:
    """Cell numbers of a block of vectors, with the edges of the cells."""

    def __init__(self, vectors: np.ndarray, cells: int = CELLS):
        # Cells of equal counts; the outer edges are the extremes.
        self.edges = np.quantile(vectors, np.linspace(0, 1, cells + 1), axis=0, method="nearest")
        self.cells = np.stack([np.clip(np.searchsorted(edge[1:-1], column, side="right"), 0, cells - 1)
                               for edge, column in zip(self.edges.T, vectors.T)], axis=1).astype(np.uint8)

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and greatest inner product of each query with each vector."""
        dimensions = np.arange(self.cells.shape[1])
        low, high = self.edges[self.cells, dimensions], self.edges[self.cells + 1, dimensions]
        up, down = np.maximum(queries, 0), np.minimum(queries, 0)
        return up @ low.T + down @ high.T, up @ high.T + down @ low.T


def _best_of_block(best: int):
    def search(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> pd.DataFrame:
        approximation = ApproximationFile(vectors)
        out = []
        # Whole numbers stay exact in floating point up to 2 ** 53.
        exact = np.abs(vectors).max() * np.abs(queries).max() * vectors.shape[1] < 2 ** 53
        whole = vectors if exact else vectors.astype(np.int64)
        for at in range(0, len(queries), _QUERIES_AT_ONCE):
            part = queries[at:at + _QUERIES_AT_ONCE]
            low, high = approximation.bounds(part)
            for query_id, query, least, most in zip(query_ids[at:], part, low, high):
                others = np.flatnonzero(ids != query_id)
                if len(others) == 0:
                    continue
                k = min(best, len(others))
                # At least k vectors reach the k-th greatest lower bound.
                floor = np.partition(least[others], len(others) - k)[len(others) - k]
                unread = others[most[others] >= floor]
                unread = unread[np.argsort(-most[unread], kind="stable")]
                read_ids, scores = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
                query = query if exact else query.astype(np.int64)
                while len(unread):
                    now, unread = unread[:_READ_AT_ONCE], unread[_READ_AT_ONCE:]
                    read_ids = np.concatenate([read_ids, ids[now]])
                    scores = np.concatenate([scores, (whole[now] @ query).astype(np.int64)])
                    order = np.lexsort((read_ids, -scores))[:k]
                    read_ids, scores = read_ids[order], scores[order]
                    if len(unread) and len(scores) == k and most[unread[0]] < scores[-1]:
                        break
                out.append(pd.DataFrame({"query_id": query_id, "vec_id": read_ids, "score": scores}))
        return pd.concat(out, ignore_index=True) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    return search


def exact_topk(vectors: DataFrame, query_every: int, best: int = BEST, scale: int = 64) -> DataFrame:
    """The ``best`` highest inner products for each query, exactly.

    ``vectors`` (vec_id, embedding, ...) count as whole numbers: each component
    is floor(``scale`` * x).  Queries are the rows whose vec_id is divisible by
    ``query_every``, and no row is a result of a query with its own id.
    Vectors that are NULL or empty or hold NULL or non-finite components take
    no part.  Ties go to the smaller vec_id; with fewer candidates than
    ``best``, all are returned; repeated rows each count.
    """
    whole = usable(vectors).withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))
    return search_blocks(whole, F.col("vec_id") % query_every == 0, _best_of_block(best), "bigint", best)


def exact_topk_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 highest inner products of every twentieth embedding."""
    return exact_topk(read(spark, source_dir, "embeddings"), query_every=20)
