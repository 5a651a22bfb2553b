"""Score the quality of documents with two classifiers that teach each other.

One classifier sees the text content only, the other only what is known about
the page: source, language, sizes and layout.  Both start from labelled
documents.  In each round, either one scores all unlabelled documents and labels
those it is surest of for the other, so each learns what its own view can't
show.  Their scores are calibrated on labels held out, then averaged.

The features of all documents are stored once.  The driver only receives the
labelled rows that the classifiers start from and each round's surest documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import read, stored, with_row

# Most labelled rows that the classifiers start from.
LABELLED_ROWS = 4000
ROUNDS = 4
# Documents that each classifier labels for the other in a round, and how sure
# it must be of them, as a logit.
PER_ROUND = 200
SURE_FROM = 2.0
KEEP_FROM = 0.5

_CONTENT = 256


def content_features(text: str) -> np.ndarray:
    """Shares of hashed byte trigrams, and how evenly they are spread."""
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
    if len(raw) < 3:
        return np.zeros(_CONTENT + 2, dtype=np.float32)
    grams = (raw[:-2] * np.uint32(0x9E3779B1) ^ raw[1:-1] * np.uint32(0x85EBCA6B)
             ^ raw[2:] * np.uint32(0xC2B2AE35)) * np.uint32(0x27D4EB2F)
    share = np.bincount(grams >> np.uint32(24), minlength=_CONTENT) / len(grams)
    entropy = -(share[share > 0] * np.log(share[share > 0])).sum()
    return np.concatenate([np.sqrt(share), [entropy, np.sqrt((share ** 2).sum())]]).astype(np.float32)


def page_features(text: str, lang: str | None, source: str | None) -> np.ndarray:
    """Source, language, sizes and layout of a page."""
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    size = max(len(raw), 1)
    spaces, lines = np.count_nonzero(raw == 32), np.count_nonzero(raw == 10) + 1
    letters = np.count_nonzero(((raw | 32) >= 97) & ((raw | 32) <= 122) | (raw > 127))
    upper = np.count_nonzero((raw >= 65) & (raw <= 90))
    digits = np.count_nonzero((raw >= 48) & (raw <= 57))
    marks = size - letters - digits - spaces - lines + 1
    layout = [np.log1p(size), np.log1p(lines), np.log1p(size / lines), np.log1p(size / (spaces + lines)),
              upper / size, digits / size, marks / size, len(zlib.compress(raw, 1)) / (size + 64)]
    places = np.zeros(48)
    places[zlib.crc32((lang or "").encode()) % 16] = 1
    places[16 + zlib.crc32((source or "").encode()) % 32] = 1
    return np.concatenate([layout, places]).astype(np.float32)


def fit(features: np.ndarray, labels: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression, the last for the constant, by Newton's
    method."""
    rows = np.column_stack([features, np.ones(len(features), dtype=features.dtype)])
    weights, ridge = np.zeros(rows.shape[1]), np.eye(rows.shape[1]) * penalty
    ridge[-1, -1] = 1e-6
    for _ in range(12):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (labels - chance) - ridge @ weights
        spread = np.sqrt(chance * (1 - chance)).astype(rows.dtype)[:, None] * rows
        step = np.linalg.solve(spread.T @ spread + ridge, slope)
        weights += step
        if np.abs(step).max() < 1e-4:
            break
    return weights


class View:
    """One view's classifier: scaled features, weights and calibration."""

    def __init__(self, features: np.ndarray):
        self.mean, self.scale = features.mean(axis=0), features.std(axis=0) + 1e-3
        self.weights, self.calibration = np.zeros(features.shape[1] + 1), np.array([1.0, 0.0])

    def train(self, features: np.ndarray, labels: np.ndarray) -> None:
        self.weights = fit((features - self.mean) / self.scale, labels)

    def logit(self, features: np.ndarray) -> np.ndarray:
        return (features - self.mean) / self.scale @ self.weights[:-1] + self.weights[-1]

    def calibrate(self, features: np.ndarray, labels: np.ndarray) -> None:
        self.calibration = fit(self.logit(features)[:, None], labels)

    def score(self, features: np.ndarray) -> np.ndarray:
        return self.logit(features) * self.calibration[0] + self.calibration[1]


def matrix(rows: pd.Series) -> np.ndarray:
    """Features that came as bytes, which take the driver a fraction of lists."""
    return np.frombuffer(b"".join(rows), dtype=np.float32).reshape(len(rows), -1)


def co_train(content: np.ndarray, page: np.ndarray, labels: np.ndarray,
             surest: Callable[[tuple[View, View], list[np.ndarray], tuple[int, int]], pd.DataFrame],
             rounds: int = ROUNDS, per_round: int = PER_ROUND) -> tuple[View, View]:
    """Fit both views on rows with ``labels`` 1 (good) or 0 (bad), and on what
    they teach each other.

    ``surest(views, known, counts)`` finds the next lessons among the unlabelled
    documents: for each pupil (0 or 1), those that the other view is surest are
    bad and good, at most ``counts`` of each, none of them ``known`` to the pupil.
    """
    held = np.arange(len(labels)) % 4 == 0
    views = (View(content), View(page))
    features, given = [content[~held], page[~held]], [labels[~held], labels[~held]]
    known = [np.array([], dtype=np.int64)] * 2
    # As many of each kind as the labels have, so the balance stays.
    fine = round(per_round * labels[~held].mean())
    for round_no in range(rounds + 1):
        for view, rows, own in zip(views, features, given):
            view.train(rows, own)
        if round_no == rounds:
            break
        lessons = surest(views, known, (per_round - fine, fine))
        for pupil, rows in lessons.groupby("pupil"):
            features[pupil] = np.concatenate([features[pupil], matrix(rows["features"])])
            given[pupil] = np.concatenate([given[pupil], rows["label"]])
            known[pupil] = np.concatenate([known[pupil], rows["doc_id"]])
    for view, rows in zip(views, (content, page)):
        view.calibrate(rows[held], labels[held])
    return views


def _features(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Store the features of every document that has an id and a text, each id
    once, with its quality where it is labelled."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({
                "doc_id": batch["doc_id"],
                "content": [content_features(t).tobytes() for t in batch["text"]],
                "page": [page_features(*row).tobytes() for row in zip(batch["text"], batch["lang"], batch["source"])]})

    marked = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").cast("double").alias("quality"))
    both = (documents.where("doc_id is not null and text is not null").select("doc_id", "text", "lang", "source")
            .mapInPandas(scan, "doc_id bigint, content binary, page binary")
            # Of rows that share an id, always the same one.
            .groupBy("doc_id").agg(F.min(F.struct("content", "page")).alias("_row")).select("doc_id", "_row.*"))
    return stored(both.join(marked, "doc_id", "left"), "features")


def _surest(unlabelled: DataFrame, views: tuple[View, View], known: list[np.ndarray],
            counts: tuple[int, int]) -> pd.DataFrame:
    """The next lessons of ``co_train``, found among all ``unlabelled`` rows.
    Each task hands on no more of a batch than could be chosen."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            logits = [view.logit(matrix(batch[name])) for view, name in zip(views, ("content", "page"))]
            for pupil in (0, 1):
                free = ~np.isin(ids, known[pupil])
                for label, sure in enumerate((-logits[1 - pupil], logits[1 - pupil])):
                    rows = np.flatnonzero(free & (sure > SURE_FROM))
                    rows = rows[np.lexsort((ids[rows], -sure[rows]))][:counts[label]]
                    yield pd.DataFrame({"pupil": pupil, "label": float(label), "sure": sure[rows], "doc_id": ids[rows]})

    best = Window.partitionBy("pupil", "label").orderBy(F.desc("sure"), "doc_id")
    chosen = (unlabelled.select("doc_id", "content", "page")
              .mapInPandas(scan, "pupil int, label double, sure double, doc_id bigint")
              .withColumn("_place", F.row_number().over(best)).where(F.col("_place") <= max(counts))
              .where(F.col("_place") <= F.when(F.col("label") == 0, counts[0]).otherwise(counts[1])))
    # At most twice the sum of ``counts``.
    return (unlabelled.join(F.broadcast(chosen), "doc_id")
            .select("pupil", "label", "doc_id", F.when(F.col("pupil") == 0, F.col("content")).otherwise(F.col("page")).alias("features"))
            .toPandas().sort_values(["pupil", "label", "doc_id"]))


def scored(documents: DataFrame, labels: DataFrame, keep_from: float = KEEP_FROM, seed: int = 3) -> DataFrame:
    """Add ``content_score``, ``page_score``, ``score`` (chances that a document
    is good) and ``keep`` to ``documents`` (doc_id, text, lang, source, ...).

    ``labels`` (doc_id, quality 1 or 0, ...) may cover some documents; of
    several labels of one, the lowest counts.  A text that is NULL or has no
    characters scores 0.  A NULL language or source is a value of its own.
    Without labels of both kinds nothing can be learned: scores are NULL and
    everything is kept.  Repeated rows score alike.  An extra column named like
    an added one is replaced.
    """
    documents = documents.drop("content_score", "page_score", "score", "keep")
    features = _features(documents, labels)
    drawn = F.xxhash64(F.lit(seed), "doc_id").alias("_drawn")
    chosen = features.where("quality is not null").select("doc_id", drawn).orderBy("_drawn", "doc_id").limit(LABELLED_ROWS)
    # In the order of a hash, so that any part of the rows is like the rest.
    rows = features.join(F.broadcast(chosen), "doc_id").toPandas().sort_values(["_drawn", "doc_id"])
    known = rows["quality"]
    if known.iloc[::4].nunique() < 2 or known.drop(known.index[::4]).nunique() < 2:
        empty = F.lit(None).cast("double")
        return documents.withColumns({"content_score": empty, "page_score": empty, "score": empty, "keep": F.lit(True)})
    content, page = co_train(matrix(rows.pop("content")), matrix(rows.pop("page")), known.to_numpy(),
                             partial(_surest, features.where("quality is null")))

    def score(texts: pd.Series, langs: pd.Series, sources: pd.Series) -> pd.DataFrame:
        logits = np.array([(content.score(content_features(text)), page.score(page_features(text, lang, source)))
                           if text else (-np.inf, -np.inf) for text, lang, source in zip(texts, langs, sources)]
                          ).reshape(-1, 2)
        both = np.column_stack([logits, logits.mean(axis=1)])
        return pd.DataFrame(1 / (1 + np.exp(-np.maximum(both, -700))) * (both > -np.inf),
                            columns=["content_score", "page_score", "score"])

    scores = F.pandas_udf(score, "content_score double, page_score double, score double")
    return (documents.withColumn("_scores", scores("text", "lang", "source"))
            .select(*documents.columns, "_scores.*").withColumn("keep", F.col("score") >= keep_from))


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` that are kept, with all their columns."""
    return (scored(with_row(documents, "doc_id", "text", "lang", "source"), labels)
            .where("keep").select("_row.*"))


def quality_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its scores and whether it is kept."""
    documents = read(spark, source_dir, "documents")
    return scored(documents, read(spark, source_dir, "labels")).select(
        "doc_id", "content_score", "page_score", "score", "keep")
