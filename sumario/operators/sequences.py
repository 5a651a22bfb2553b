"""Orders in which filing types follow each other within a case.

Whether a case holds a sequence needs no sorted list of its rows.  ``a, b`` is
held when some b comes after the first a, and ``a, b, c`` when some c comes
after the first such b.  So the first and last row of each type are enough, and
the first b after the first a.  All are minima and maxima, which Spark combines
before it shuffles.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import is_text_date

MIN_SHARE = 0.01


def filing_sequences(hist: DataFrame, ties: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """Sequences of two or three filing types that at least ``min_share`` of a
    database's cases hold, with or without other rows between.

    Only rows with a type label and a valid filing day count, and cases with at
    least two of them.  They are ordered by day, then row id.  Copies of a row
    share its place, so they change nothing.
    """
    labels = ties.where("dscr is not null").select("db", "tiesid", F.col("dscr").alias("tipo"))
    # Day and row id as one number, which aggregates faster than a pair.
    place = F.col("febo").cast("decimal(8,0)") * F.lit(Decimal(10 ** 20)) + F.col("histid")
    rows = (hist.where(is_text_date("febo")).join(labels, ["db", "tiesid"])
            .select("db", "causid", "tipo", place.alias("place")))
    types = rows.groupBy("db", "causid", "tipo").agg(F.min("place").alias("first"), F.max("place").alias("last"))
    cases = (types.groupBy("db", "causid")
             .agg(F.collect_list(F.struct("tipo", "first", "last")).alias("types"),
                  F.min("first").alias("_from"), F.max("last").alias("_to"))
             .where("_from < _to").select("db", "causid", "types"))

    # Grouped by a struct, so the join isn't bound to keep a case in one task
    # and a case with very many rows is split.
    pairs = (rows.join(cases, ["db", "causid"])
             .select(F.struct("db", "causid").alias("case"), F.col("tipo").alias("second"), "place",
                     F.explode(F.filter("types", lambda t: t.first < F.col("place"))).alias("t"))
             .groupBy("case", F.col("t.tipo").alias("start"), "second").agg(F.min("place").alias("place"))
             .select("case.*", "start", "second", "place"))
    two = F.array("start", "second")
    thirds = F.transform(F.filter("types", lambda t: t.last > F.col("place")), lambda t: F.array("start", "second", t.tipo))
    held = (pairs.join(cases, ["db", "causid"])
            .select("db", F.explode(F.concat(F.array(two), thirds)).alias("sequence"))
            .groupBy("db", "sequence").agg(F.count(F.lit(1)).alias("cases")))
    # One row per database of the server.
    totals = F.broadcast(cases.groupBy("db").agg(F.count(F.lit(1)).alias("_all")))
    return (held.join(totals, "db").withColumn("share", F.col("cases") / F.col("_all"))
            .where(F.col("share") >= min_share).select("db", "sequence", "cases", "share"))
