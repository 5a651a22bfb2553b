"""Meet a set of query vectors with all vectors, block by block."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import stored

# Rows of a block: with 1,000 dimensions, a block of vectors takes 64 MB.
VECTOR_BLOCK = 8192
QUERY_BLOCK = 1024

# What a search returns for a pair of blocks.
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], pd.DataFrame]


def usable(vectors: DataFrame, *keep: str, column: str = "embedding") -> DataFrame:
    """(vec_id, vector) and the columns to ``keep`` of the vectors that are
    neither NULL nor empty and hold only finite components, in double precision."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (vectors.where(F.col("vec_id").isNotNull() & (F.size(column) > 0) & finite)
            .select("vec_id", F.col(column).cast("array<double>").alias("vector"), *keep))


def _matrix(rows: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(rows), width))
    for at, row in enumerate(rows):
        out[at, :len(row)] = row
    return out


def search_blocks(vectors: DataFrame, is_query: Column, search: Search, score_type: str, best: int) -> DataFrame:
    """The ``best`` highest-scoring vectors for each query among ``vectors``
    (vec_id, vector), as (query_id, rank, vec_id, score); ties go to the
    smaller vec_id.

    Vectors and queries are dealt into blocks of a bounded number of rows.  A
    task meets one block of each, so neither side is ever held whole.
    ``search`` gets ids and matrix of the queries and of the vectors, and
    returns query_id, vec_id and score of at least the best of that pair of
    blocks.  Shorter vectors count as if filled with zeros.
    """
    vectors = stored(vectors, "vectors")
    count, queries = vectors.agg(F.count("*"), F.coalesce(F.count_if(is_query), F.lit(0))).first()
    # Hashed blocks vary in size; three quarters full on average leaves room.
    vector_blocks = max(1, -(-count * 4 // (3 * VECTOR_BLOCK)))
    query_blocks = max(1, -(-queries * 4 // (3 * QUERY_BLOCK)))

    def numbers(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    def dealt(blocks: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")

    one = vectors.withColumn("v", dealt(vector_blocks)).withColumn("q", numbers(query_blocks))
    other = vectors.where(is_query).withColumn("q", dealt(query_blocks)).withColumn("v", numbers(vector_blocks))

    def meet(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        width = max(left["vector"].map(len).max(), right["vector"].map(len).max())
        # In the order of their ids, so that reruns agree to the last bit.
        left, right = left.sort_values("vec_id"), right.sort_values("vec_id")
        return search(right["vec_id"].to_numpy(), _matrix(right["vector"], width),
                      left["vec_id"].to_numpy(), _matrix(left["vector"], width))

    found = one.groupBy("v", "q").cogroup(other.groupBy("v", "q")).applyInPandas(
        meet, f"query_id bigint, vec_id bigint, score {score_type}")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
            .select("query_id", "rank", "vec_id", "score"))
