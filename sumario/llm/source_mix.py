"""Mix sources to target weights, repeating none beyond a number of epochs.

Each source gets a share of the budget by its weight.  A source whose share
exceeds ``max_epochs`` times its words is clamped there, and what it can't use
is dealt to the others by weight, until none is above its cap.  Within a
source every document is then taken as often as the target holds the source
whole, and a seeded choice of documents once more for the fraction left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import bounded_broadcast
from .common import block_of, read, running_total, stored, with_row, word_count

WEIGHTS = (5, 2, 1)
BUDGET = 1.5
MAX_EPOCHS = 2


def source_targets(sources: DataFrame, budget: float = BUDGET, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """``sources`` (source, source_size, weight) with ``target``, the words to take.

    Clamping in turn ends where every source has min(cap, level * weight) for
    one level.  Sorted by cap / weight, the clamped sources come first, so the
    level follows from running sums over one row per source.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    rising = Window.orderBy(F.col("cap") / F.col("weight"), "place")
    before = rising.rowsBetween(Window.unboundedPreceding, -1)
    onward = rising.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy()) * F.lit(float(budget))
    level = ((F.col("budget") - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / F.sum("weight").over(onward))
    # The first source that its share doesn't fill sets the level of all after it.
    first_open = F.first(F.when(F.col("cap") >= F.col("level") * F.col("weight"), F.col("level")),
                         ignorenulls=True).over(
        rising.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return (sources.withColumn("cap", cap).withColumn("budget", total).withColumn("level", level)
            .withColumn("level", first_open)
            .withColumn("target", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), "cap")))
            .drop("cap", "budget", "level"))


_ORDER = ["_draw", "doc_id", "crc"]


def _drawn(documents: DataFrame, seed: int) -> DataFrame:
    """Add a checksum of the text and the seeded draw that orders a source."""
    return (documents.withColumn("crc", F.crc32(F.coalesce("text", F.lit("")).cast("binary")))
            .withColumn("_draw", F.xxhash64(F.lit(seed), "doc_id", "crc")))


def mixed(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, budget: float = BUDGET,
          max_epochs: int = MAX_EPOCHS, seed: int = 17) -> DataFrame:
    """``documents`` (doc_id, text, source, ...) as rows of (doc_id, source,
    size, source_size, target, whole, extra, turn), where ``turn`` orders the
    documents of a source.

    A document is taken ``whole`` times in full and then for ``extra`` of its
    words, which is its size, 0, or in one document of each source a part.
    Sizes count words; a NULL text has none.  Sources come in code-point order
    with NULL as the last one, and take the weights in turn.  Repeated rows
    count each time, and an empty table gives an empty mix.  The choice depends
    on ``seed`` and the rows only, so a rerun takes the same words.
    """
    sized = stored(_drawn(documents.select("doc_id", "text", "source"), seed).select(
        "doc_id", "source", "crc", "_draw", word_count(F.col("text")).alias("size")), "sizes")
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    sources = (sized.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("place", F.row_number().over(ordered) - 1)
               .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                  (F.col("place") % len(weights) + 1).cast("int"))))
    shares = F.col("target") / F.greatest("source_size", F.lit(1))
    planned = (source_targets(sources, budget, max_epochs)
               .withColumn("whole", F.floor(shares + 1e-12))
               .withColumn("rest", F.greatest(F.round("target") - F.col("whole") * F.col("source_size"), F.lit(0)))
               .select(F.struct("source").alias("_source"), "source_size", "target", "whole",
                       F.col("rest").cast("long").alias("rest")))
    drawn = running_total(sized, ["source"], _ORDER, "size", "_before")
    return (drawn.withColumn("_source", F.struct("source"))
            .join(bounded_broadcast(stored(planned, "targets")), "_source")
            .withColumn("extra", F.greatest(F.least(F.col("rest") - F.col("_before"), "size"), F.lit(0)))
            .select("doc_id", "source", "size", "source_size", "target", "whole", "extra",
                    F.struct(block_of(_ORDER).alias("block"), "_draw").alias("turn")))


def repeated(documents: DataFrame, seed: int = 17, **settings) -> DataFrame:
    """The mix itself: ``documents`` with each row as often as it is taken.

    Texts stay whole here: the one document of a source that ``mixed`` takes in
    part comes once more if at least half of it is taken.  The settings are
    those of ``mixed``.
    """
    # The last turn taken once more tells all that come before it, so the texts
    # needn't be shuffled to meet their numbers.
    more = (F.col("extra") > 0) & (F.col("extra") * 2 >= F.col("size"))
    plan = stored(mixed(documents, seed=seed, **settings).groupBy(F.struct("source").alias("_source"))
                  .agg(F.first("whole").alias("_whole"), F.max(F.when(more, F.col("turn"))).alias("_last")), "mix-plan")
    turn = F.struct(block_of(_ORDER).alias("block"), "_draw")
    times = F.col("_whole") + F.coalesce(turn <= F.col("_last"), F.lit(False)).cast("int")
    return (_drawn(with_row(documents, "doc_id", "text", "source"), seed).withColumn("_source", F.struct("source"))
            .join(bounded_broadcast(plan), "_source")
            .withColumn("_copy", F.explode(F.array_repeat(F.lit(0), times.cast("int"))))
            .select("_row.*"))


def source_mix_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the words that the mix takes from it."""
    taken = F.col("whole") * F.col("size") + F.col("extra")
    return mixed(read(spark, source_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"), "source", "whole", "extra")
