"""Counts for publication, without those that could point to single persons.

Small counts are hidden.  A single hidden count could still be found by taking
the shown ones from the published sum, so another is hidden with it, or the sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MIN_COUNT = 5
_GROUP = ["db", "anio", "cuatrimestre", "tipo_escrito"]


def released(filings: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """``filings`` (db, unidad, anio, cuatrimestre, tipo_escrito, total) by unit,
    and the sum of each group of units with a NULL ``unidad``.  ``total`` is NULL
    where it is hidden.

    Hidden are the counts below ``min_count``.  If a group has only one of them,
    or they add up to less than ``min_count``, its smallest other count is hidden
    too (of equal ones, that of the first unit), or the sum if there is no other.
    """
    small = F.col("total") < min_count
    group = Window.partitionBy(*_GROUP)
    # Small counts come first, so the next in order is the smallest one shown.
    order = group.orderBy("total", "unidad")
    hidden, hidden_sum = F.count(F.when(small, 1)).over(group), F.sum(F.when(small, F.col("total"))).over(group)
    counts = (filings.withColumns({"_hidden": hidden, "_units": F.count(F.lit(1)).over(group), "_sum": F.sum("total").over(group),
                                   "_place": F.row_number().over(order),
                                   "_more": F.coalesce((hidden == 1) | (hidden_sum < min_count), F.lit(False))}))
    shown = F.col("_place") > F.col("_hidden") + F.col("_more").cast("int")
    sum_shown = ~F.col("_more") | (F.col("_units") > F.col("_hidden"))
    unit = F.struct("unidad", F.when(shown, F.col("total")).alias("total"))
    whole = F.struct(F.lit(None).cast("string").alias("unidad"), F.when(sum_shown, F.col("_sum")).alias("total"))
    # The first row of a group brings the sum's along.
    rows = F.when(F.col("_place") == 1, F.array(unit, whole)).otherwise(F.array(unit))
    return (counts.select(*_GROUP, F.explode(rows).alias("_row"))
            .select("db", "_row.unidad", "anio", "cuatrimestre", "tipo_escrito", "_row.total"))
