"""How many hearings of recent weeks there will be once late deliveries are in.

Hearings arrive week by week, some of them late.  For every week of hearings,
the counts known one, two and more weeks later form a triangle.  How much
earlier weeks still grew from one column to the next is what recent weeks are
expected to grow by.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _weeks_between(later: str, earlier: str):
    return (F.datediff(later, earlier) / 7).cast("int")


def hearings_nowcast(deliveries: DataFrame) -> DataFrame:
    """Delivered and expected hearings per database, week of hearings and week
    in which they were known, for every week since the deliveries began.

    A hearing counts from its first delivery on, in the week of its
    ``created_at``; without one it is left out.  An estimate uses only what had
    arrived by its ``known_week``, so later deliveries never change it.  The
    triangle has a row for each pair of weeks, whatever the number of hearings.
    """
    hearings = (deliveries.groupBy("db", "audiid")
                .agg(F.min(F.struct("delivered_on", "created_at")).alias("first"))
                .select("db", F.to_date(F.trunc("first.created_at", "week")).alias("week_start"),
                        F.trunc("first.delivered_on", "week").alias("arrived")))
    # All that was known before the first week after its own counts with it.
    lag = F.greatest(_weeks_between("arrived", "week_start"), F.lit(1))
    counts = (hearings.where("week_start is not null").groupBy("db", "week_start", lag.alias("lag"))
              .agg(F.count(F.lit(1)).alias("new")))
    first, last = deliveries.agg(F.min("delivered_on"), F.max("delivered_on")).first()
    start, end = F.date_sub(F.trunc(F.lit(first), "week"), 7), F.trunc(F.lit(last), "week")
    week = F.explode(F.sequence(start, F.date_sub(end, 7), F.expr("interval 7 days"))).alias("week_start")
    triangle = (deliveries.select("db").distinct().select("db", week)
                .select("db", "week_start", F.explode(F.sequence(F.lit(1), (F.datediff(end, "week_start") / 7).cast("int"))).alias("lag")))
    by_lag = Window.partitionBy("db", "week_start").orderBy("lag")
    earlier_weeks = Window.partitionBy("db", "lag").orderBy("week_start").rowsBetween(Window.unboundedPreceding, -1)
    longer_lags = Window.partitionBy("db", "known_week").orderBy(F.desc("lag"))
    known = triangle.join(counts, ["db", "week_start", "lag"], "left").withColumn(
        "delivered", F.coalesce(F.sum("new").over(by_lag), F.lit(0)))
    before, after = F.sum("delivered").over(earlier_weeks), F.sum("_next").over(earlier_weeks)
    return (known.withColumn("_next", F.lead("delivered").over(by_lag))
            .withColumn("_factor", F.when(before > 0, after / before).otherwise(1.0))
            .withColumn("known_week", F.expr("date_add(week_start, 7 * lag)"))
            .withColumn("expected", F.col("delivered") * F.product("_factor").over(longer_lags))
            .select("db", "week_start", "known_week", "delivered", "expected"))
