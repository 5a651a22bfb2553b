"""Mine hard negatives: vectors of other labels that score almost as high with
an anchor as one of its own label.

Vectors are rotated at random and kept as one bit per dimension, the sign,
beside how far the vector goes along that code and how much of it is left over.
Counting bits that a code shares with those of an anchor gives the anchor's
product with the code.  What the code leaves over is at right angles to it, so
by the Cauchy-Schwarz inequality it adds no more than the product of what is
left of both.  This interval holds for certain: vectors whose interval can't
matter are dropped, and the others are scored in whole numbers.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import stored
from .vectors import usable

POSITIVES, NEGATIVES = 5, 3
# A negative scores from 50 to 95 percent of the positive.
LOW, HIGH = 50, 95
SCALE = 256
# Bytes of the vectors in a block, and its most rows.
_BLOCK_BYTES, _BLOCK_ROWS = 1 << 25, 8192
# Bits of an anchor's rounded components.
_PLANES = 8


def rotation(width: int, seed: int = 17) -> np.ndarray:
    """A random rotation of ``width`` dimensions."""
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((width, width)))[0]


def _packed(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as rows of 64-bit words."""
    short = -bits.shape[-1] % 64
    return np.packbits(np.pad(bits, [(0, 0)] * (bits.ndim - 1) + [(0, short)]), axis=-1).view(np.uint64)


class Codes:
    """One-bit codes of vectors, with their length along the code and beside it."""

    def __init__(self, vectors: np.ndarray, turn: np.ndarray):
        turned = vectors @ turn
        self.words = _packed(turned > 0)
        self.along = np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1])
        self.length = np.sqrt((turned ** 2).sum(axis=1))
        self.beside = np.sqrt(np.maximum(self.length ** 2 - self.along ** 2, 0))

    def bounds(self, query: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and greatest product that each vector can have with ``query``."""
        turned = query @ turn
        width, low = len(turned), turned.min()
        step = max((turned.max() - low) / (2 ** _PLANES - 1), 1e-300)
        levels = np.rint((turned - low) / step).astype(np.int64)
        planes = _packed((levels >> np.arange(_PLANES)[:, None]) & 1 > 0)
        shared = sum(np.bitwise_count(self.words & plane).sum(axis=1, dtype=np.int64) << place
                     for place, plane in enumerate(planes))
        ones = np.bitwise_count(self.words).sum(axis=1, dtype=np.int64)
        # With the code as a vector of length 1; rounding adds half a step each.
        met = (2 * (low * ones + step * shared) - low * width - step * levels.sum()) / np.sqrt(width)
        off, length = step / 2 * np.sqrt(width), np.sqrt((turned ** 2).sum())
        left = np.sqrt(np.maximum(length ** 2 - np.maximum(np.abs(met) - off, 0) ** 2, 0))
        # A little more for the rounding of floating-point numbers.
        reach = self.along * off + self.beside * left + 1e-9 * length * self.length
        return self.along * met - reach, self.along * met + reach


class _Block:
    """A block of vectors with their codes, read back from one stored row."""

    def __init__(self, row: pd.Series, width: int):
        self.ids, self.labels = (np.frombuffer(row[c], np.int64) for c in ("ids", "labels"))
        whole = np.frombuffer(row["whole"], np.int64 if len(row["whole"]) == 8 * width * len(self.ids) else np.int32)
        self.whole = whole.reshape(-1, width)
        self.codes = Codes.__new__(Codes)
        self.codes.words = np.frombuffer(row["words"], np.uint64).reshape(len(self.ids), -1)
        self.codes.along, self.codes.length, self.codes.beside = np.frombuffer(row["lengths"]).reshape(3, -1)
        # Whole numbers stay exact in floating point up to 2 ** 53.
        self.exact = self.whole.astype(np.float64) if np.abs(self.whole).max() ** 2.0 * width < 2 ** 51 else None

    def scores(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        if self.exact is not None and np.abs(query).max() * np.abs(self.exact).max() * len(query) < 2 ** 53:
            return (self.exact[rows] @ query.astype(np.float64)).astype(np.int64)
        return self.whole[rows].astype(np.int64) @ query

    def best(self, rows: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
        return np.lexsort((self.ids[rows], -scores))[:count]


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), dtype=np.int64)
    for at, vector in enumerate(vectors):
        out[at, :len(vector)] = vector
    return out


def _kth(values: np.ndarray, count: int) -> float:
    """The ``count``-th greatest value; with fewer, none is too small."""
    return np.partition(values, len(values) - count)[len(values) - count] if len(values) >= count else -np.inf


def positives_in(block: _Block, anchor: int, label: int, query: np.ndarray, turn: np.ndarray,
                 count: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and scores of the ``count`` best of the anchor's label in a block."""
    rows = np.flatnonzero((block.labels == label) & (block.ids != anchor))
    low, high = (bound[rows] for bound in block.codes.bounds(query, turn))
    rows = rows[high >= _kth(low, count)]
    scores = block.scores(rows, query)
    best = block.best(rows, scores, count)
    return rows[best], scores[best]


def negatives_in(block: _Block, label: int, query: np.ndarray, turn: np.ndarray, bands: list[tuple[int, int]],
                 count: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Rows and scores of the ``count`` best of other labels within each band."""
    others = np.flatnonzero(block.labels != label)
    low, high = (bound[others] for bound in block.codes.bounds(query, turn))
    needed = np.zeros(len(others), dtype=bool)
    for least, most in bands:
        # Those that are in the band for certain set how much the others need.
        sure = low[(low >= least) & (high <= most)]
        needed |= (high >= max(least, _kth(sure, count))) & (low <= most)
    rows, out = others[needed], []
    scores = block.scores(rows, query)
    for least, most in bands:
        fit = (scores >= least) & (scores <= most)
        best = block.best(rows[fit], scores[fit], count)
        out.append((rows[fit][best], scores[fit][best]))
    return out


def hard_negatives(vectors: DataFrame, anchor_every: int, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   low: int = LOW, high: int = HIGH, scale: int = SCALE) -> DataFrame:
    """Hard negatives from ``vectors`` (vec_id, embedding, label, ...) as
    (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Components count as floor(``scale`` * x), and scores are inner products.
    Anchors are the rows whose vec_id is divisible by ``anchor_every``.  The
    positives of an anchor are the ``positives`` best of its label, itself
    aside; for each, the ``negatives`` best of other labels are returned that
    score from ``low`` to ``high`` percent of it.  Ties go to the smaller
    vec_id, and where there are fewer, all are returned.  Rows without a
    vec_id or label take no part, nor do vectors that are NULL or empty or hold
    NULL or non-finite components.  Rows that share a vec_id count once, with
    the least label and vector.  Shorter vectors count as if filled with zeros.
    """
    whole = F.transform("vector", lambda x: F.floor(x * scale).cast("bigint"))
    rows = stored(usable(vectors, "label").where("label is not null")
                  .groupBy("vec_id").agg(F.min(F.struct(F.col("label").cast("bigint").alias("label"), whole.alias("vector"))).alias("r"))
                  .select("vec_id", "r.*"), "labelled")
    is_anchor = F.col("vec_id") % anchor_every == 0
    width, count, anchors = rows.agg(F.max(F.size("vector")), F.count("*"), F.count_if(is_anchor)).first()
    width = width or 1
    # Hashed blocks vary in size; three quarters full on average leaves room.
    room = max(1, min(_BLOCK_ROWS, _BLOCK_BYTES // (8 * width)) * 3 // 4)
    blocks, anchor_blocks = max(1, -(-count // room)), max(1, -(-anchors // room))

    def dealt(count: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")

    def numbers(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        matrix = _matrix(frame["vector"], width)
        codes = Codes(matrix.astype(np.float64), rotation(width))
        small = np.abs(matrix).max() < 2 ** 31
        return pd.DataFrame({
            "v": [frame["v"].iloc[0]], "ids": [frame["vec_id"].to_numpy(np.int64).tobytes()],
            "labels": [frame["label"].to_numpy(np.int64).tobytes()],
            "whole": [(matrix.astype(np.int32) if small else matrix).tobytes()], "words": [codes.words.tobytes()],
            "lengths": [np.stack([codes.along, codes.length, codes.beside]).tobytes()]})

    index = stored(rows.withColumn("v", dealt(blocks)).groupBy("v").applyInPandas(
        pack, "v int, ids binary, labels binary, whole binary, words binary, lengths binary"), "codes")

    def met(asked: DataFrame, search, schema: str) -> DataFrame:
        """Run ``search`` on each block with each block of anchors."""
        def meet(block: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
            names = [column.split()[0] for column in schema.split(", ")]
            found, turn = [], rotation(width)
            if len(block) and len(anchors):
                held = _Block(block.iloc[0], width)
                for anchor, query in zip(anchors.itertuples(index=False), _matrix(anchors["vector"], width)):
                    found += search(held, anchor, query, turn)
            return pd.DataFrame({name: np.concatenate([part[at] for part in found]) if found else []
                                 for at, name in enumerate(names)})

        one = index.withColumn("q", numbers(anchor_blocks)).groupBy("v", "q")
        other = asked.withColumn("q", dealt(anchor_blocks)).withColumn("v", numbers(blocks)).groupBy("v", "q")
        return one.cogroup(other).applyInPandas(meet, schema)

    def find_positives(block: _Block, anchor, query: np.ndarray, turn: np.ndarray) -> list[tuple]:
        at, scores = positives_in(block, anchor.vec_id, anchor.label, query, turn, positives)
        return [(np.full(len(at), anchor.vec_id), block.ids[at], scores)]

    def find_negatives(block: _Block, anchor, query: np.ndarray, turn: np.ndarray) -> list[tuple]:
        targets = [int(score) for score in anchor.targets]
        bands = [(-(-low * score // 100), high * score // 100) for score in targets]
        return [(np.full(len(at), anchor.vec_id), np.full(len(at), target), block.ids[at], scores) for target, (at, scores)
                in zip(targets, negatives_in(block, anchor.label, query, turn, bands, negatives))]

    chosen = rows.where(is_anchor)
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    pairs = stored(met(chosen, find_positives, "anchor_id bigint, positive_id bigint, positive_score bigint")
                   .withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives).drop("place"), "positives")
    targets = pairs.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("positive_score").alias("targets"))
    found = met(chosen.join(targets, "vec_id"), find_negatives,
                "anchor_id bigint, positive_score bigint, negative_id bigint, negative_score bigint")
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (pairs.join(found, ["anchor_id", "positive_score"]).withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
