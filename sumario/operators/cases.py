"""How cases move: their backlog per year, the time to a ruling, transfers
between units, and the periods of each status.

A case is a (db, causid) of the history.  Only rows with a valid filing day
count.  Each report groups the history by case once; what follows works on one
row per case, or per stay in a unit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import as_date, is_text_date, text_to_date

# Filing type that rules on a case, in lower case and without outer space.
RULING_TYPE = "sentencia"


def _dated(hist: DataFrame) -> DataFrame:
    return hist.where(is_text_date("febo")).select("db", "causid", "tiesid", text_to_date("febo").alias("day"))


def _ruled_cases(rows: DataFrame, ties: DataFrame) -> DataFrame:
    """Each case with its first day, that of its first ruling, and its last."""
    label = F.lower(F.regexp_replace("dscr", r"^\s+|\s+$", ""))
    rulings = ties.where(label == RULING_TYPE).select("db", "tiesid", F.lit(True).alias("_ruling"))
    return (rows.join(rulings, ["db", "tiesid"], "left").groupBy("db", "causid")
            .agg(F.min("day").alias("opened"), F.min(F.when(F.col("_ruling"), F.col("day"))).alias("ruled"),
                 F.max("day").alias("last")))


def case_backlog(hist: DataFrame, ties: DataFrame) -> DataFrame:
    """Per database and year: cases opened, ruled on and left pending, and the
    median days from opening to ruling.

    A case opens on its first day and is ruled on the first day of a ruling.
    The cases are counted by (year opened, year ruled, days) first, a table
    bounded by the calendar, so the windows over a database stay small.
    """
    cases = _ruled_cases(_dated(hist), ties)
    counts = (cases.groupBy("db", F.year("opened").alias("y_opened"), F.year("ruled").alias("y_ruled"),
                            F.datediff("ruled", "opened").alias("days")).agg(F.count("*").alias("n")))
    none, no_days = F.lit(0).cast("long"), F.lit(None).cast("int")
    events = counts.select("db", F.explode(F.array(
        F.struct(F.col("y_opened").alias("anio"), F.col("n").alias("opened"), none.alias("ruled"), no_days.alias("days")),
        F.struct(F.col("y_ruled").alias("anio"), none.alias("opened"), F.col("n").alias("ruled"), F.col("days")))).alias("e"))
    yearly = (events.select("db", "e.*").where("anio is not null")
              .groupBy("db", "anio", "days").agg(F.sum("opened").alias("opened"), F.sum("ruled").alias("ruled")))
    year = Window.partitionBy("db", "anio")
    upto = year.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    half = F.col("days").isNotNull() & (F.col("_upto") * 2 >= F.col("_all"))
    totals = (yearly.withColumn("_upto", F.sum("ruled").over(upto)).withColumn("_all", F.sum("ruled").over(year))
              .groupBy("db", "anio").agg(F.sum("opened").alias("opened"), F.sum("ruled").alias("ruled"),
                                         F.min(F.when(half, F.col("days"))).alias("median_days")))
    so_far = Window.partitionBy("db").orderBy("anio").rowsBetween(Window.unboundedPreceding, 0)
    return totals.select("db", "anio", "opened", "ruled",
                         F.sum(F.col("opened") - F.col("ruled")).over(so_far).alias("pending"), "median_days")


def time_to_ruling(hist: DataFrame, ties: DataFrame, as_of) -> DataFrame:
    """The share of a database's cases still without a ruling after so many
    days, for each number of days after which one was ruled (a Kaplan-Meier
    curve).

    Pending cases count as long as they have been open, up to the last day of
    their database that is not after ``as_of``.  Cases are counted by opening
    day and duration first, so the windows over a database are bounded by the
    calendar.
    """
    cases = _ruled_cases(_dated(hist).where(F.col("day") <= F.lit(as_date(as_of))), ties)
    counts = (cases.groupBy("db", "opened", F.datediff("ruled", "opened").alias("ruled_after"))
              .agg(F.count(F.lit(1)).alias("n"), F.max("last").alias("last")))
    open_for = F.datediff(F.max("last").over(Window.partitionBy("db")), "opened")
    times = (counts.withColumn("days", F.coalesce("ruled_after", open_for)).groupBy("db", "days")
             .agg(F.sum("n").alias("n"), F.coalesce(F.sum(F.when(F.col("ruled_after").isNotNull(), F.col("n"))), F.lit(0)).alias("ruled")))
    by_days = Window.partitionBy("db").orderBy("days")
    return (times.withColumn("at_risk", F.sum("n").over(Window.partitionBy("db").orderBy(F.desc("days")))).where("ruled > 0")
            .withColumn("pending_share", F.product(1 - F.col("ruled") / F.col("at_risk")).over(by_days))
            .select("db", "days", "at_risk", "ruled", "pending_share"))


def unit_transfers(hist: DataFrame, juzg: DataFrame) -> DataFrame:
    """Transfers between units: how many, of how many cases, and the mean days
    of the stay that each one ends.

    A case's rows are read in order of day and row id.  The first row of each
    stay is kept, so a transfer is a kept row with another before it.  Copies
    of a row follow each other in one unit and change nothing, so they need no
    de-duplication.
    """
    units = juzg.where("dscr is not null").select("db", "juzgid", F.col("dscr").alias("unit"))
    rows = (hist.where(is_text_date("febo")).select("db", "causid", "histid", "juzgid", "febo")
            .join(units, ["db", "juzgid"]))
    order = Window.partitionBy("db", "causid").orderBy("febo", "histid")
    before = F.lag("unit").over(order)
    stays = rows.withColumn("_before", before).where("_before is null or _before != unit")
    day = text_to_date("febo")
    # Sorted and dealt as before, so this window needs no further shuffle.
    moves = (stays.withColumn("_since", F.lag("febo").over(order)).where("_before is not null")
             .select("db", "causid", F.col("_before").alias("from_unit"), F.col("unit").alias("to_unit"),
                     F.datediff(day, text_to_date("_since")).alias("days")))
    # Counted per case first: a distinct count would shuffle every transfer.
    per_case = (moves.groupBy("db", "from_unit", "to_unit", "causid")
                .agg(F.count("*").alias("n"), F.sum("days").alias("days")))
    return (per_case.groupBy("db", "from_unit", "to_unit")
            .agg(F.sum("n").alias("transfers"), F.count("*").alias("cases"),
                 (F.sum("days") / F.sum("n")).alias("mean_days")))


def status_periods(hist: DataFrame, esta: DataFrame) -> DataFrame:
    """One row per case and unbroken run of days with the same status:
    ``valid_from`` and ``valid_to`` are its first and last day, the latter NULL
    for the status that the case still has.

    A day's last row, by row id, gives the status from that day on; rows without
    a status label don't count.  Only those last rows are sorted, at most one
    for each day of the calendar, however many rows a case has.
    """
    labels = esta.where("dscr is not null").select("db", "estaid", F.col("dscr").alias("estado"))
    days = (hist.where(is_text_date("febo")).select("db", "causid", "histid", "estaid", text_to_date("febo").alias("valid_from"))
            .join(labels, ["db", "estaid"])
            .groupBy("db", "causid", "valid_from").agg(F.max_by("estado", "histid").alias("estado")))
    by_day = Window.partitionBy("db", "causid").orderBy("valid_from")
    runs = (days.withColumn("_before", F.lag("estado").over(by_day))
            .where("_before is null or _before != estado"))
    return runs.select("db", "causid", "estado", "valid_from",
                       F.date_sub(F.lead("valid_from").over(by_day), 1).alias("valid_to"))
