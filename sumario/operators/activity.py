"""Activity profiles of the case history and the hearings.

Counts per database and day, weekday, hour or case.  Every profile is a
grouped aggregation whose keys include more than the database, or whose
partial aggregates are combined map-side, so a database with a third of all
rows does not end up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import (as_date, is_text_date, is_weekend, iso_weekday, next_weekday,
                               previous_weekday, text_to_date, weekdays_before)


def _used_days(hist: DataFrame) -> DataFrame:
    """History rows with a valid ``febo``, as (db, day, ...)."""
    return hist.where(is_text_date("febo")).withColumn("day", text_to_date("febo"))


def daily_activity(hist: DataFrame) -> DataFrame:
    return (_used_days(hist).groupBy("db", "day")
            .agg(F.count(F.lit(1)).alias("rows")))


def filings_by_weekday(hist: DataFrame) -> DataFrame:
    counts = (_used_days(hist).groupBy("db", iso_weekday("day").cast("int").alias("weekday"))
              .agg(F.count(F.lit(1)).alias("rows")))
    total = F.sum("rows").over(Window.partitionBy("db"))
    return counts.select("db", "weekday", "rows", (F.col("rows") / total).alias("share"))


def weekend_filings(hist: DataFrame) -> DataFrame:
    out = (_used_days(hist).groupBy("db")
           .agg(F.count(F.lit(1)).alias("rows"),
                F.count(F.when(is_weekend("day"), 1)).alias("weekend_rows")))
    return out.withColumn("weekend_share", F.col("weekend_rows") / F.col("rows"))


def activity_gaps(hist: DataFrame, min_weekdays: int = 5) -> DataFrame:
    """Runs of at least ``min_weekdays`` weekdays without activity.

    Only weekdays break or form a run; weekend activity does not split one.
    The runs lie between consecutive active weekdays, and between the first
    and last active day (which may fall on a weekend) and the nearest active
    weekday.  Each database's active days are distinct calendar days, so the
    window over them is bounded by the calendar, not by the row count.
    """
    days = _used_days(hist).select("db", "day").distinct()
    per_db = Window.partitionBy("db")
    # The first and last active days join the active weekdays as run ends.
    points = (days.withColumn("_first", F.min("day").over(per_db))
              .withColumn("_last", F.max("day").over(per_db))
              .where(~is_weekend("day") | (F.col("day") == F.col("_first"))
                     | (F.col("day") == F.col("_last")))
              .select("db", "day"))
    w = Window.partitionBy("db").orderBy("day")
    pairs = points.withColumn("_next", F.lead("day").over(w)).where(F.col("_next").isNotNull())
    length = weekdays_before(F.col("_next")) - weekdays_before(F.date_add("day", 1))
    gaps = pairs.withColumn("weekdays", length.cast("int")).where(
        (F.col("weekdays") >= min_weekdays) & (F.col("weekdays") > 0))
    return gaps.select("db", next_weekday("day").alias("gap_start"),
                       previous_weekday("_next").alias("gap_end"), "weekdays")


def weekly_activity(hist: DataFrame, as_of) -> DataFrame:
    """Rows per database and week, without gaps from its first week to the last
    that ended before ``as_of``."""
    monday = F.trunc("day", "week")
    counts = _used_days(hist).groupBy("db", monday.alias("week_start")).agg(F.count(F.lit(1)).alias("rows"))
    last = F.date_sub(F.trunc(F.lit(as_date(as_of)), "week"), 7)
    order = Window.partitionBy("db").orderBy("week_start")
    # Each week also stands for the empty ones up to the next with rows.
    upto = F.least(F.coalesce(F.date_sub(F.lead("week_start").over(order), 7), last), last)
    return (counts.where(F.col("week_start") <= last).withColumn("_upto", upto)
            .select("db", "rows", F.posexplode(F.expr("sequence(week_start, _upto, interval 7 days)"))
                    .alias("_empty", "week_start"))
            .select("db", "week_start", F.when(F.col("_empty") == 0, F.col("rows")).otherwise(0).alias("rows")))


def activity_anomalies(hist: DataFrame, as_of, min_expected: int = 10, weeks: int = 8) -> DataFrame:
    """Weeks with less than half or more than twice the rows expected, which is
    the median of the ``weeks`` before.

    Rows are counted per week first, so the windows over a database are bounded
    by the calendar.
    """
    filled, order = weekly_activity(hist, as_of), Window.partitionBy("db").orderBy("week_start")
    earlier = F.array_sort(F.collect_list("rows").over(order.rowsBetween(-weeks, -1)))
    middle = (F.get("_earlier", F.lit((weeks - 1) // 2)) + F.get("_earlier", F.lit(weeks // 2))) / 2
    judged = (filled.withColumn("_earlier", earlier).where(F.size("_earlier") == weeks)
              .withColumn("expected", middle).where(F.col("expected") >= min_expected))
    kind = (F.when(F.col("rows") * 2 < F.col("expected"), "low")
             .when(F.col("rows") > F.col("expected") * 2, "high"))
    return (judged.withColumn("kind", kind).where("kind is not null")
            .select("db", "week_start", "rows", "expected", "kind"))


def case_activity_summary(hist: DataFrame, juzg: DataFrame) -> DataFrame:
    """Per case: distinct entries, first and last valid day, distinct units."""
    labelled = (hist.select("db", "causid", "histid", "juzgid", "febo")
                .join(juzg.select("db", "juzgid", F.col("dscr").alias("_unit")),
                      ["db", "juzgid"], "left"))
    day = text_to_date("febo")
    return (labelled.groupBy("db", "causid")
            .agg(F.countDistinct("histid").alias("entries"),
                 F.min(day).alias("first_day"), F.max(day).alias("last_day"),
                 # A case meets few units; a second distinct count would copy every row.
                 F.size(F.collect_set("_unit")).cast("long").alias("units")))


def busiest_cases(hist: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` cases with most distinct entries per database.

    Entries are counted per (db, causid) first; the ranking then runs on one
    row per case, and Spark applies the rank limit per partition before the
    shuffle by database, so a busy database sends only its local top rows.
    """
    cases = (hist.groupBy("db", "causid")
             .agg(F.countDistinct("histid").alias("entries"), F.max("febo").alias("last_febo")))
    w = Window.partitionBy("db").orderBy(F.col("entries").desc(), F.col("causid").asc())
    ranked = cases.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("db", F.col("rank").cast("int"), "causid", "entries", "last_febo")


def distinct_cases_per_unit(hist: DataFrame, juzg: DataFrame) -> DataFrame:
    labelled = (hist.select("db", "juzgid", "causid")
                .join(juzg.select("db", "juzgid", F.col("dscr").alias("unidad")),
                      ["db", "juzgid"], "left"))
    return (labelled.groupBy("db", "unidad")
            .agg(F.countDistinct("causid").alias("cases"), F.count(F.lit(1)).alias("rows")))


def filing_lags(hist: DataFrame) -> DataFrame:
    """(db, lag) of rows whose first and third dates are valid and ordered."""
    used = hist.where(is_text_date("febo") & is_text_date("fefi"))
    lag = F.datediff(text_to_date("fefi"), text_to_date("febo"))
    return used.select("db", lag.alias("lag")).where(F.col("lag") >= 0)


def filing_lag_stats(hist: DataFrame) -> DataFrame:
    """Rows, mean, exact discrete median and 90th percentile, and maximum lag.

    Percentiles come from the frequency table of (db, lag): the p-quantile is
    the smallest lag whose running count reaches ceil(p * rows), compared in
    integers.  Distinct lags are bounded by the calendar.
    """
    freq = filing_lags(hist).groupBy("db", "lag").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("db").orderBy("lag").rowsBetween(Window.unboundedPreceding, 0)
    run = (freq.withColumn("cum", F.sum("n").over(w))
               .withColumn("rows", F.sum("n").over(Window.partitionBy("db"))))
    # cum >= ceil(q * rows)  <=>  cum * den >= num * rows for q = num / den
    p50 = F.min(F.when(F.col("cum") * 2 >= F.col("rows"), F.col("lag")))
    p90 = F.min(F.when(F.col("cum") * 10 >= F.col("rows") * 9, F.col("lag")))
    return (run.groupBy("db")
            .agg(F.first("rows").alias("rows"),
                 (F.sum(F.col("lag") * F.col("n")) / F.sum("n")).alias("mean_days"),
                 p50.cast("int").alias("p50_days"), p90.cast("int").alias("p90_days"),
                 F.max("lag").cast("int").alias("max_days")))


# ---------------------------------------------------------------- hearings

def hearings_per_day(audiencias: DataFrame) -> DataFrame:
    timed = audiencias.where(F.col("created_at").isNotNull())
    return (timed.groupBy("db", F.to_date("created_at").alias("day"))
            .agg(F.countDistinct("audiid").alias("hearings")))


def hearing_hour_profile(audiencias: DataFrame) -> DataFrame:
    hearings = (audiencias.where(F.col("created_at").isNotNull())
                .select("db", "audiid", "created_at").distinct())
    counts = (hearings.groupBy("db", F.hour("created_at").cast("int").alias("hour"))
              .agg(F.count(F.lit(1)).alias("hearings")))
    total = F.sum("hearings").over(Window.partitionBy("db"))
    return counts.select("db", "hour", "hearings", (F.col("hearings") / total).alias("share"))


def hearings_per_case(audiencias: DataFrame) -> DataFrame:
    per_case = (audiencias.groupBy("db", "causid")
                .agg(F.countDistinct("audiid").alias("hearings")))
    return per_case.groupBy("db", "hearings").agg(F.count(F.lit(1)).alias("cases"))


def hearings_by_type(audiencias: DataFrame) -> DataFrame:
    """Distinct hearings per database and harmonized hearing type.

    Type labels differ in case and spacing.  Hearings are counted per label as
    stored; only those few counts are normalized and summed, since the copies
    of a hearing share one type.  A NULL type forms its own group.
    """
    from ..functions.text import normal_form

    counts = (audiencias.groupBy("db", "tipo")
              .agg(F.countDistinct("audiid").alias("hearings"), F.count(F.lit(1)).alias("rows")))
    return (counts.withColumn("tipo_normal", normal_form("tipo")).groupBy("db", "tipo_normal")
            .agg(F.sort_array(F.collect_set("tipo")).alias("labels"),
                 F.sum("hearings").alias("hearings"), F.sum("rows").alias("rows")))
