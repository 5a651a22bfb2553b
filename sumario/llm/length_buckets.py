"""Pack documents into padded batches with the least padding.

All documents of a batch are padded to the upper length of their bucket.  The
bucket boundaries come from dynamic programming over the histogram of all
lengths, which finds the boundaries with the least padding overall.  Inside a
bucket, batches hold as many rows as the token budget allows.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read, running_total, stored

BUCKETS = 16
TOKEN_BUDGET = 65_536

# Words, and single marks between them: close to what tokenizers cut before
# they merge or split further.
TOKEN = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]"


def token_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(TOKEN)), F.lit(0)).cast("long")


def best_boundaries(lengths: Sequence[int], rows: Sequence[int], buckets: int) -> list[int]:
    """The upper lengths of at most ``buckets`` buckets that pad least.

    ``lengths`` are all lengths there are in rising order, with the ``rows`` of
    each.  A bucket from length i to length j pads to
    lengths[j] * (rows up to j - rows before i) tokens.  For a given i this is a
    straight line over lengths[j], so the best i for each j lies on the lower
    edge of these lines, and one sweep a bucket finds it for every j.
    """
    before, points = [0, *accumulate(rows)], len(lengths)
    cost, choices = [0] + [None] * points, []
    for _ in range(min(buckets, points)):
        new, choice, edge, at = [None] * (points + 1), [0] * (points + 1), [], 0
        for j, length in enumerate(lengths, 1):
            if cost[j - 1] is not None:
                # Of three lines, the middle one goes if it is never the lowest.
                while len(edge) > at + 1 and ((cost[j - 1] - cost[edge[-2]]) * (before[edge[-1]] - before[edge[-2]])
                                              <= (cost[edge[-1]] - cost[edge[-2]]) * (before[j - 1] - before[edge[-2]])):
                    edge.pop()
                edge.append(j - 1)
            if not edge:
                continue
            while at + 1 < len(edge) and (cost[edge[at + 1]] - before[edge[at + 1]] * length
                                          <= cost[edge[at]] - before[edge[at]] * length):
                at += 1
            choice[j] = edge[at]
            new[j] = cost[edge[at]] + (before[j] - before[edge[at]]) * length
        cost = new
        choices.append(choice)
    found, end = [], points
    for choice in reversed(choices):
        found.append(int(lengths[end - 1]))
        end = choice[end]
    return found[::-1]


def packed(documents: DataFrame, buckets: int = BUCKETS, token_budget: int = TOKEN_BUDGET) -> DataFrame:
    """``documents`` (doc_id, text, ...) as (doc_id, n_tokens, padded_length,
    bucket, batch, place), one row for each row given.

    ``batch`` counts from 0 within a bucket and ``place`` within a batch.  Each
    batch but a bucket's last is full: one row more would exceed the budget.
    A document longer than the budget is a batch of its own and stays whole.
    NULL and empty texts have no tokens and are padded like the shortest.
    Repeated rows each take a place; an empty table gives an empty result.
    """
    lengths = stored(documents.select(
        "doc_id", token_count(F.col("text")).alias("n_tokens"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("_crc")), "lengths")
    # A row for each different length.  Documents of so many different lengths
    # have half that number squared in tokens, so it grows with the root of the corpus.
    histogram = lengths.groupBy("n_tokens").agg(F.count("*").alias("rows")).toPandas().sort_values("n_tokens")
    bounds = best_boundaries(histogram["n_tokens"].tolist(), histogram["rows"].tolist(), buckets) or [0]
    tops = F.array(*[F.lit(b).cast("long") for b in bounds])
    bucketed = (lengths.withColumn("bucket", F.size(F.filter(tops, lambda b: b < F.col("n_tokens"))))
                .withColumn("padded_length", F.element_at(tops, F.col("bucket") + 1))
                .withColumn("_one", F.lit(1)))
    per_batch = F.greatest(F.lit(1), F.floor(F.lit(token_budget) / F.greatest("padded_length", F.lit(1))))
    return (running_total(bucketed, ["bucket"], ["doc_id", "_crc", "n_tokens"], "_one", "_position")
            .select("doc_id", "n_tokens", "padded_length", "bucket",
                    F.floor(F.col("_position") / per_batch).alias("batch"),
                    (F.col("_position") % per_batch).cast("int").alias("place")))


def length_buckets_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its bucket, batch and place."""
    return packed(read(spark, source_dir, "documents"))
