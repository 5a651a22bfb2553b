"""Join documents whose sets of word 5-grams have a Jaccard similarity of 0.8
or more, pruning candidates by a Bayesian test on their MinHash values.

Equal texts form a class, and one text stands for each.  Bands of MinHash
values deal the texts into buckets; texts that share none are at 0.8 similarity
with a probability below one in a million.  Within a bucket, the values of a
pair are compared a few at a time.  A pair is dropped as soon as the posterior
probability of reaching the threshold falls below a tolerance, and the rest is
verified on the whole sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.components import connected_components
from .common import few_at_once, read, stored, whole_groups, with_row
from .words import gram_hashes, mix, word_hashes

GRAM = 5
SIMILARITY = 0.8
TOLERANCE = 1e-6
BANDS, BAND_ROWS = 28, 4
_VALUES = BANDS * BAND_ROWS
_STEP = 16
# Texts of a bucket that one task meets with as many others.
BLOCK = 256

_random = np.random.default_rng(5)
_MULTIPLY = _random.integers(0, 2 ** 32, _VALUES, dtype=np.uint32) | np.uint32(1)
_ADD = _random.integers(0, 2 ** 32, _VALUES, dtype=np.uint32)


def minhash(grams: np.ndarray) -> np.ndarray:
    """MinHash values of a set that isn't empty."""
    low, best = grams.astype(np.uint32), np.full(_VALUES, 2 ** 32 - 1, dtype=np.uint32)
    for at in range(0, len(low), 512):
        np.minimum(best, (low[at:at + 512, None] * _MULTIPLY + _ADD).min(axis=0), out=best)
    return best


def least_matches(similarity: float = SIMILARITY, tolerance: float = TOLERANCE) -> dict[int, int]:
    """For each number of compared values, the fewest matches that keep a pair.

    With a uniform prior, m matches of n give the similarity a Beta(m + 1,
    n - m + 1) posterior; its mass above the threshold is the chance of at most
    m successes in n + 1 trials at the threshold.
    """
    out = {}
    for n in range(_STEP, _VALUES + 1, _STEP):
        mass, m = 0.0, -1
        while mass < tolerance:
            m += 1
            mass += math.comb(n + 1, m) * similarity ** m * (1 - similarity) ** (n + 1 - m)
        out[n] = m
    return out


def similar_pairs(texts: list[str], blocks: np.ndarray | None, band: np.ndarray,
                  similarity: float) -> Iterator[tuple[int, int]]:
    """Pairs of ``texts`` that reach ``similarity``, where ``band`` is the first
    in which their MinHash values agree; other buckets bring the rest.  With
    ``blocks``, only pairs of different blocks."""
    sets = [np.unique(gram_hashes(word_hashes(t), GRAM)) for t in texts]
    values = np.stack([minhash(s) for s in sets])
    keep_from = least_matches(similarity)
    for a in range(len(texts) - 1):
        others = np.arange(a + 1, len(texts))
        if blocks is not None:
            others = others[blocks[others] != blocks[a]]
        # A set can't reach the threshold with one much larger or smaller.
        matches = np.zeros(len(others), dtype=int)
        for n in range(_STEP, _VALUES + 1, _STEP):
            matches += (values[others, n - _STEP:n] == values[a, n - _STEP:n]).sum(axis=1)
            keep = matches >= keep_from[n]
            others, matches = others[keep], matches[keep]
        if not len(others):
            continue
        agree = (values[others] == values[a]).reshape(len(others), BANDS, BAND_ROWS).all(axis=2)
        first = np.where(agree.any(axis=1), agree.argmax(axis=1), -1)
        for b in others[(first == band[a]) & (band[others] == band[a])]:
            shared = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
            if shared >= similarity * (len(sets[a]) + len(sets[b]) - shared) - 1e-9:
                yield a, int(b)


def _links(similarity: float):
    """Count the links of each text in the buckets of a partition, and tie the
    texts that are linked there to the first of them."""
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(batches, "task"):
            out = []
            tasks = frame["task"].to_numpy()
            starts = np.flatnonzero(np.concatenate([[True], tasks[1:] != tasks[:-1]]))
            for start, end in zip(starts, [*starts[1:], len(frame)]):
                group = frame.iloc[start:end].drop_duplicates("copy")
                copies, count, root = group["copy"].tolist(), [0] * len(group), list(range(len(group)))

                def top(x: int) -> int:
                    while root[x] != x:
                        root[x] = root[root[x]]
                        x = root[x]
                    return x

                blocks = group["part"].to_numpy() if group["across"].iloc[0] else None
                for a, b in similar_pairs(group["text"].tolist(), blocks, group["band"].to_numpy(), similarity):
                    count[a], count[b] = count[a] + 1, count[b] + 1
                    first, second = sorted((top(a), top(b)))
                    root[second] = first
                out += [(copies[x], copies[top(x)], count[x]) for x in range(len(group)) if count[x]]
            yield pd.DataFrame(out, columns=["copy", "tied_to", "links"])

    return scan


def _text_key(text: Column) -> Column:
    return F.unhex(F.md5(text.cast("binary")))


def near_duplicates(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(copy, kept_id, class_id, links) for each different text of ``documents``
    (doc_id, text, ...).

    ``copy`` identifies the text, ``kept_id`` is the least doc_id that has it,
    and ``links`` counts the other texts at ``similarity`` or more.  Texts tied
    by links, directly or through others, share a class, named by its least
    doc_id.  Texts of fewer than five words are one gram.  NULL counts as
    empty; texts without words equal nothing but their own copies.
    """
    def bands(texts: pd.Series) -> pd.Series:
        def of(text: str) -> list[int]:
            grams = gram_hashes(word_hashes(text), GRAM)
            if not len(grams):
                return []
            keys = np.arange(BANDS, dtype=np.uint64)
            for column in minhash(grams).reshape(BANDS, BAND_ROWS).T:
                keys = mix(keys * np.uint64(BANDS) + column + np.uint64(1))
            return keys.view(np.int64)
        return pd.Series([of(t) for t in texts], dtype=object)

    text = F.coalesce("text", F.lit(""))
    sketches = stored(few_at_once(documents).select("doc_id", _text_key(text).alias("copy"),
                                       F.pandas_udf(bands, "array<bigint>")(text).alias("bands")), "sketches")
    texts = stored(sketches.groupBy("copy").agg(F.min("doc_id").alias("kept_id"), F.first("bands").alias("bands")),
                   "texts")
    entries = texts.select("copy", "kept_id", F.posexplode("bands").alias("band", "bucket"))
    mark = F.xxhash64("copy")
    # Of buckets with the same texts, the first holds all their first meetings.
    buckets = (entries.groupBy("bucket").agg(
        F.count("*").alias("size"), F.bit_xor(mark).alias("mark"), F.min("band").alias("band"),
        F.bit_xor(F.xxhash64(mark, F.lit(1))).alias("mark2"))
        .where("size > 1")
        .groupBy("size", "mark", "mark2").agg(F.min(F.struct("band", "bucket")).alias("b"))
        .select("size", "b.bucket"))
    parts = F.ceil(F.col("size") / BLOCK).cast("int")
    part = F.pmod(F.xxhash64("copy", F.lit(2)), parts).cast("int")
    # A bucket of many parts is met pair by pair of parts, each in a task.
    members = stored(
        entries.join(buckets, "bucket").withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .select("copy", "kept_id", "band", "part", (F.col("part") != F.col("other")).alias("across"),
                F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other")).alias("task")), "members")
    named = documents.select(_text_key(text).alias("copy"), F.struct(F.col("doc_id").alias("kept_id")).alias("_id"),
                             text.alias("text"))
    meetings = (members.withColumn("_id", F.struct("kept_id")).drop("kept_id")
                .join(named, ["copy", "_id"])
                .select("task", "copy", "band", "part", "across", "text"))
    # The rows of a task that meets two parts come from both, so 'across' is the same.
    links = stored(meetings.repartition("task").sortWithinPartitions("task", "copy")
                   .mapInPandas(_links(similarity), "copy binary, tied_to binary, links bigint"), "links")
    linked = links.groupBy("copy").agg(F.sum("links").alias("links"))
    groups = connected_components(linked.select(F.col("copy").alias("id")),
                                  links.select(F.col("copy").alias("src"), F.col("tied_to").alias("dst")))
    found = linked.join(groups.withColumnRenamed("id", "copy"), "copy").join(texts.select("copy", "kept_id"), "copy")
    names = found.groupBy("component").agg(F.min("kept_id").alias("class_id"))
    named_links = stored(found.join(names, "component").select("copy", "class_id", "links"), "classes")
    # Stored, so that a join with the documents can split a text with very many copies.
    return stored(texts.select("copy", "kept_id").join(named_links, "copy", "left")
                  .select("copy", "kept_id", F.coalesce("class_id", "kept_id").alias("class_id"),
                          F.coalesce("links", F.lit(0)).alias("links")), "near-duplicates")


def one_of_each_class(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``documents`` without near duplicates: of each class, one row with its
    least doc_id stays, with all its columns."""
    kept = (near_duplicates(documents, similarity)
            .where(F.col("kept_id").eqNullSafe(F.col("class_id"))).select("copy", F.struct("kept_id").alias("_id")))
    return (with_row(documents, "doc_id", "text").select(
        _text_key(F.coalesce("text", F.lit(""))).alias("copy"), F.struct(F.col("doc_id").alias("kept_id")).alias("_id"), "_row")
            .join(kept, ["copy", "_id"]).dropDuplicates(["copy", "_id"]).select("_row.*"))


def ngram_join_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its class and the number of other texts it is linked to."""
    documents = read(spark, source_dir, "documents").select("doc_id", "text")
    keyed = documents.select("doc_id", _text_key(F.coalesce("text", F.lit(""))).alias("copy"))
    return keyed.join(near_duplicates(documents), "copy").select("doc_id", "class_id", F.col("kept_id").alias("copy_of"), "links")
