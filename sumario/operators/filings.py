"""Incoming-filings reports.

An incoming filing is a case-history row whose filing type is one of the
'Escritos Ingre...dos' labels, dated 2019 or later, in a court unit that is not
a prosecutor's office.  The parameterized report counts them per requested unit
and splits them at the unit's system cutover; the fleet reports count them for
every unit of every reported database.

Lookup ids are local to a database, so every join is on ``(db, id)``.  Lookups
and parameter rows are small and broadcast, so each report scans the case
history once and shuffles only partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import (as_date, cutover_label, four_month_period, is_text_date,
                               text_to_date, year_text)
from ..functions.scope import in_report
from ..functions.text import normal_form
from ..sources.tables import bounded_broadcast
from .common import for_databases, names, real_databases, report_databases

# Filing-type labels that count as incoming filings (ILIKE, anchored).
INCOMING_TYPE_PATTERN = "Escritos Ingre%dos%"
# Unit labels left out of every report: prosecutors' offices (ILIKE).
EXCLUDED_UNIT_PATTERN = "%fisc%"
# First year reported; compared with the text date as text, which pushes down.
FIRST_YEAR = "2019"

REPORT_KEYS = ["db", "unidad", "anio", "cuatrimestre", "tipo_escrito", "estado", "sistema"]


# ---------------------------------------------------------------- lookups

def incoming_types(ties: DataFrame) -> DataFrame:
    """(db, tiesid, tipo_escrito) of the filing types counted as incoming."""
    return (ties.where(F.col("dscr").ilike(INCOMING_TYPE_PATTERN))
                .select("db", "tiesid", F.col("dscr").alias("tipo_escrito")))


def reported_units(juzg: DataFrame) -> DataFrame:
    """(db, juzgid, unidad) of the units that reports may show."""
    return (juzg.where(F.col("dscr").isNotNull()
                       & ~F.col("dscr").ilike(EXCLUDED_UNIT_PATTERN))
                .select("db", "juzgid", F.col("dscr").alias("unidad")))


def status_labels(esta: DataFrame) -> DataFrame:
    return esta.select("db", "estaid", F.col("dscr").alias("estado"))


# ---------------------------------------------------------------- parameters

def parameter_reasons(params: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every parameter row with ``reason``: the first rule it breaks, or NULL.

    Values are compared exactly as stored.  A key given twice rejects every
    copy, because the report would otherwise count its rows twice.
    """
    known = real_databases(catalog).select(F.col("db").alias("_known"))
    key_copies = F.count(F.lit(1)).over(Window.partitionBy("db", "unidad"))
    flagged = (params.join(bounded_broadcast(known), params["db"] == known["_known"], "left")
                     .withColumn("_copies", key_copies))
    reason = (F.when(F.col("db").isNull() | F.col("_known").isNull(), "unknown_db")
               .when(~in_report("db"), "excluded_db")
               .when(F.col("unidad").isNull() | (F.col("unidad") == ""), "missing_unit")
               .when(F.col("_copies") > 1, "duplicate_key")
               .when(~is_text_date("fecha_implementacion"), "bad_cutover"))
    return flagged.select("db", "unidad", "fecha_implementacion", reason.alias("reason"))


def filings_report_rejects(params: DataFrame, catalog: DataFrame) -> DataFrame:
    """Parameter rows the report must not run, each with its first reason."""
    return parameter_reasons(params, catalog).where(F.col("reason").isNotNull())


def accepted_parameters(params: DataFrame, catalog: DataFrame) -> DataFrame:
    """Parameter rows the report runs: (db, unidad, fecha_implementacion)."""
    return (parameter_reasons(params, catalog).where(F.col("reason").isNull())
            .drop("reason"))


# ---------------------------------------------------------------- row level

def requested_filings(hist: DataFrame, ties: DataFrame, esta: DataFrame,
                      juzg: DataFrame, accepted: DataFrame) -> DataFrame:
    """Counted history rows of the accepted parameter rows.

    Columns: db, unidad, febo, tipo_escrito, estado, sistema.  Each history row
    matches at most one parameter row, because accepted keys are unique and a
    unit id has one label.
    """
    units = (reported_units(juzg)
             .join(accepted.select("db", "unidad", "fecha_implementacion"), ["db", "unidad"]))
    # At most one row per unit lookup row; broadcast once its size is checked.
    units = bounded_broadcast(units)
    dbs = names(accepted)
    rows = for_databases(hist, dbs).where(F.col("febo") >= F.lit(FIRST_YEAR))
    joined = (rows.select("db", "juzgid", "tiesid", "estaid", "febo")
                  .join(units, ["db", "juzgid"])
                  .join(incoming_types(ties), ["db", "tiesid"])
                  .join(status_labels(esta), ["db", "estaid"], "left"))
    return joined.select(
        "db", "unidad", "febo", "tipo_escrito", "estado",
        cutover_label("febo", "fecha_implementacion").alias("sistema"))


def fleet_filings(hist: DataFrame, ties: DataFrame, juzg: DataFrame,
                  catalog: DataFrame) -> DataFrame:
    """Incoming filings of every unit of every reported database.

    Columns: db, unidad, febo, tipo_escrito, estaid, causid.
    """
    dbs = names(report_databases(catalog))
    rows = for_databases(hist, dbs).where(F.col("febo") >= F.lit(FIRST_YEAR))
    return (rows.select("db", "juzgid", "tiesid", "estaid", "febo", "causid")
                .join(reported_units(juzg), ["db", "juzgid"])
                .join(incoming_types(ties), ["db", "tiesid"])
                .select("db", "unidad", "febo", "tipo_escrito", "estaid", "causid"))


def _periods(df: DataFrame) -> DataFrame:
    return (df.withColumn("anio", year_text("febo"))
              .withColumn("cuatrimestre", four_month_period("febo")))


# ---------------------------------------------------------------- reports

def filings_report(hist, ties, esta, juzg, accepted) -> DataFrame:
    """Filings per requested unit, year, four-month period, type, status and
    system.  One aggregation; partial counts are combined map-side."""
    rows = _periods(requested_filings(hist, ties, esta, juzg, accepted))
    return rows.groupBy(*REPORT_KEYS).agg(F.count(F.lit(1)).alias("total"))


def daily_filings(hist, ties, esta, juzg, accepted) -> DataFrame:
    """First level of the report: counts per filing day as stored."""
    rows = requested_filings(hist, ties, esta, juzg, accepted)
    return (rows.groupBy("db", "unidad", F.col("febo").alias("dia"), "tipo_escrito",
                         "estado", "sistema")
                .agg(F.count(F.lit(1)).alias("total")))


def cutover_before_after(hist, ties, esta, juzg, accepted) -> DataFrame:
    """Per requested unit and system: filings, first and last day, active days."""
    rows = requested_filings(hist, ties, esta, juzg, accepted)
    return (rows.groupBy("db", "unidad", "sistema")
                .agg(F.count(F.lit(1)).alias("total"),
                     F.min("febo").alias("first_dia"),
                     F.max("febo").alias("last_dia"),
                     F.countDistinct("febo").alias("active_days")))


def fleet_filings_by_period(hist, ties, juzg, catalog) -> DataFrame:
    rows = _periods(fleet_filings(hist, ties, juzg, catalog))
    return (rows.groupBy("db", "unidad", "anio", "cuatrimestre", "tipo_escrito")
                .agg(F.count(F.lit(1)).alias("total")))


def filings_cube(hist, ties, juzg, esta, catalog) -> DataFrame:
    """Filings and the cases behind them at every level: the whole fleet, a
    database or a unit (``place``), each for all time, a year or a four-month
    period (``time``), with or without the status (``by_status``).

    Columns that a level doesn't group by are NULL; a missing status is a group
    of its own where ``by_status`` is true.  The history is read once.  In every
    group that a case belongs to, one of its rows is marked as its first.  Marks
    add up, so the cases of all levels come from one table of counts, and no row
    of a case is copied for each level.
    """
    places = {"db": [], "unit": ["unidad"]}
    times = {"all": [], "year": ["anio"], "period": ["anio", "cuatrimestre"]}
    labels = ["unidad", "anio", "cuatrimestre", "estado"]
    levels = {(p, t, s): places[p] + times[t] + ["estado"] * s for p in places for t in times for s in (False, True)}
    # The columns of each level begin one of these orders, so four sorts do for all.
    orders = [labels, ["anio", "cuatrimestre", "estado", "unidad"], ["estado", "anio", "unidad", "cuatrimestre"],
              ["unidad", "estado", "anio", "cuatrimestre"]]

    rows = (_periods(fleet_filings(hist, ties, juzg, catalog))
            .join(esta.select("db", "estaid", F.col("dscr").alias("estado")), ["db", "estaid"], "left")
            .groupBy("db", "causid", *labels).agg(F.count(F.lit(1)).alias("n"))
            .repartition("db", "causid"))
    marks = {}
    for order in orders:
        last = F.lag(F.struct(*order)).over(Window.partitionBy("db", "causid").orderBy(*order))
        rows = rows.withColumn("_last", last)
        first, firsts = F.col("_last").isNull(), {}
        for k in range(len(order) + 1):
            if k:
                first = first | ~F.col(order[k - 1]).eqNullSafe(F.col("_last")[order[k - 1]])
            level = next((x for x, used in levels.items() if set(used) == set(order[:k])), None)
            if level and level not in marks:
                marks[level] = "_first_" + "_".join(map(str, level))
                firsts[marks[level]] = first.cast("int")
        rows = rows.withColumns(firsts)
    counts = rows.groupBy("db", *labels).agg(F.sum("n").alias("total"), *[F.sum(m).alias(m) for m in marks.values()])

    def at(place: str, time: str, by_status: bool):
        level = (place, time, by_status)
        return F.struct(F.lit(place).alias("place"), F.lit(time).alias("time"), F.lit(by_status).alias("by_status"),
                        *[(F.col(c) if c in levels[level] else F.lit(None).cast("string")).alias(c) for c in labels],
                        F.col(marks[level]).alias("cases"))

    keys = ["place", "time", "by_status", "db", *labels]
    # No case is in two databases, so those of the fleet add up.
    either = F.when(F.col("place") == "db", F.array(F.lit("db"), F.lit("fleet"))).otherwise(F.array("place"))
    return (counts.select("db", "total", F.explode(F.array(*[at(*x) for x in levels])).alias("level"))
            .select("db", "total", "level.*").withColumn("place", F.explode(either))
            .withColumn("db", F.when(F.col("place") != "fleet", F.col("db")))
            .groupBy(*keys).agg(F.sum("total").alias("total"), F.sum("cases").alias("cases")))


def monthly_filings(hist, ties, juzg, catalog) -> DataFrame:
    rows = fleet_filings(hist, ties, juzg, catalog)
    return (rows.groupBy("db", "unidad", F.left("febo", F.lit(6)).alias("mes"))
                .agg(F.count(F.lit(1)).alias("total")))


def yearly_unit_totals(hist, ties, juzg, catalog) -> DataFrame:
    rows = fleet_filings(hist, ties, juzg, catalog)
    return (rows.groupBy("db", "unidad", year_text("febo").alias("anio"))
                .agg(F.count(F.lit(1)).alias("total")))


def filings_yearly_change(hist, ties, juzg, catalog) -> DataFrame:
    """Each unit's yearly filings next to the previous year's."""
    yearly = yearly_unit_totals(hist, ties, juzg, catalog)
    four_digits = F.col("anio").rlike("^[0-9]{4}$") & (F.length("anio") == 4)
    # Among a unit's four-digit years, text order is numeric order, so the
    # preceding row is the previous year exactly when it is anio - 1.  One
    # pass over the history instead of joining the totals with themselves.
    w = Window.partitionBy("db", "unidad", "_years").orderBy("anio")
    prev_anio = F.lpad((F.col("anio").cast("int") - 1).cast("string"), 4, "0")
    out = (yearly.withColumn("_years", four_digits)
           .withColumn("previous_total",
                       F.when(F.col("_years") & (F.lag("anio").over(w) == prev_anio),
                              F.lag("total").over(w))))
    return out.select("db", "unidad", "anio", "total", "previous_total",
                      (F.col("total") - F.col("previous_total")).alias("change"))


def top_units_by_filings(hist, ties, juzg, catalog, top: int = 3) -> DataFrame:
    """The ``top`` busiest units of each database and year.

    The row_number filter lets Spark keep only a partial top-k per partition
    before the shuffle by (db, anio).
    """
    yearly = yearly_unit_totals(hist, ties, juzg, catalog)
    w = Window.partitionBy("db", "anio").orderBy(F.col("total").desc(), F.col("unidad").asc())
    ranked = yearly.withColumn("rank", F.row_number().over(w))
    return (ranked.where(F.col("rank") <= top)
                  .select("db", "anio", F.col("rank").cast("int"), "unidad", "total"))


def status_share(hist, ties, esta, juzg, catalog) -> DataFrame:
    """Share of each status among a unit's yearly filings."""
    rows = (fleet_filings(hist, ties, juzg, catalog)
            .join(status_labels(esta), ["db", "estaid"], "left"))
    counts = (rows.groupBy("db", "unidad", year_text("febo").alias("anio"), "estado")
                  .agg(F.count(F.lit(1)).alias("total")))
    year_total = F.sum("total").over(Window.partitionBy("db", "unidad", "anio"))
    return counts.select("db", "unidad", "anio", "estado", "total",
                         (F.col("total") / year_total).alias("share"))


def units_without_params(hist, ties, juzg, catalog, accepted) -> DataFrame:
    """Units with incoming filings that no accepted parameter row requests."""
    rows = fleet_filings(hist, ties, juzg, catalog)
    totals = (rows.groupBy("db", "unidad")
                  .agg(F.count(F.lit(1)).alias("total"), F.max("febo").alias("last_febo")))
    requested = bounded_broadcast(accepted.select("db", "unidad").distinct())
    return totals.join(requested, ["db", "unidad"], "left_anti")


def harmonized_unit_totals(hist, ties, juzg, catalog) -> DataFrame:
    """Filings per harmonized unit name and year across the fleet.

    The normal form is computed once per lookup row, then joined by unit id,
    so no Python runs per history row.
    """
    units = (reported_units(juzg).withColumn("normal", normal_form("unidad"))
             .select("db", "juzgid", "normal"))
    dbs = names(report_databases(catalog))
    rows = for_databases(hist, dbs).where(F.col("febo") >= F.lit(FIRST_YEAR))
    joined = (rows.select("db", "juzgid", "tiesid", "febo")
                  .join(bounded_broadcast(units), ["db", "juzgid"])
                  .join(incoming_types(ties), ["db", "tiesid"]))
    return (joined.groupBy("normal", year_text("febo").alias("anio"))
                  .agg(F.countDistinct("db").alias("databases"),
                       F.count(F.lit(1)).alias("total")))


# ---------------------------------------------------------------- trends

TREND_START_YEAR = 2019


def monthly_series(hist, ties, juzg, catalog) -> DataFrame:
    """Non-empty months per unit: (db, unidad, m, y), m counted from January 2019."""
    rows = fleet_filings(hist, ties, juzg, catalog).where(is_text_date("febo"))
    day = text_to_date("febo")
    m = (F.year(day) - TREND_START_YEAR) * 12 + F.month(day) - 1
    return (rows.groupBy("db", "unidad", m.alias("m"))
                .agg(F.count(F.lit(1)).alias("y")))


def _zero_filled_ols(series: DataFrame, keys: list[str], last: F.Column,
                     extra: dict[str, F.Column] | None = None) -> DataFrame:
    """Least-squares line through y over x = 0..last, missing x counting as 0.

    The zero-filled points never need to exist: the sums over x are closed
    forms in n = last + 1, and the sums involving y only see non-empty points.
    ``extra`` adds further aggregates of the same pass, by output name.
    """
    extra = extra or {}
    agg = series.groupBy(*keys).agg(
        F.sum("y").cast("double").alias("sy"),
        F.sum(F.col("x") * F.col("y")).cast("double").alias("sxy"),
        F.max("x").alias("max_x"),
        *[col.alias(name) for name, col in extra.items()])
    n = (last + 1).cast("double")
    sx = n * (n - 1) / 2
    sxx = (n - 1) * n * (2 * n - 1) / 6
    den = n * sxx - sx * sx
    slope = F.when(n > 1, (n * F.col("sxy") - sx * F.col("sy")) / den)
    intercept = F.when(n > 1, (F.col("sy") - slope * sx) / n).otherwise(F.col("sy"))
    return agg.select(*keys, n.cast("int").alias("n"), slope.alias("slope"),
                      intercept.alias("intercept"), *extra)


def filings_trend(hist, ties, juzg, catalog) -> DataFrame:
    """Straight-line monthly trend of incoming filings per unit."""
    series = monthly_series(hist, ties, juzg, catalog).withColumnRenamed("m", "x")
    fit = _zero_filled_ols(series, ["db", "unidad"], F.col("max_x"))
    return fit.select("db", "unidad", F.col("n").alias("months"), "slope", "intercept")


def period_number(day) -> F.Column:
    """Four-month periods counted from the first one of 2019."""
    return (F.year(day) - TREND_START_YEAR) * 3 + F.floor((F.month(day) - 1) / 4).cast("int")


def _period_names(number: F.Column) -> list[F.Column]:
    return [(F.lit(TREND_START_YEAR) + F.floor(number / 3)).cast("string").alias("anio"),
            ((number % 3) + 1).cast("string").alias("cuatrimestre")]


def _forecast(hist, ties, juzg, catalog, last: F.Column, target: F.Column) -> DataFrame:
    """Per unit with filings up to period ``last``: the line through all its
    periods up to ``last``, read at ``target`` and floored at zero, with the
    filings in ``last`` and in ``target``, and the mean of the target's season."""
    rows = fleet_filings(hist, ties, juzg, catalog).where(is_text_date("febo"))
    series = (rows.groupBy("db", "unidad", period_number(text_to_date("febo")).alias("x"))
              .agg(F.count(F.lit(1)).alias("n")).where(F.col("x") <= target)
              # The target and what lies between it and ``last`` stay out of the fit.
              .withColumn("y", F.when(F.col("x") <= last, F.col("n"))))
    fit = _zero_filled_ols(series, ["db", "unidad"], last, extra={
        "fitted": F.count("y"),
        "last_total": F.coalesce(F.sum(F.when(F.col("x") == last, F.col("n"))), F.lit(0)),
        "actual": F.coalesce(F.sum(F.when(F.col("x") == target, F.col("n"))), F.lit(0)),
        "seasonal_mean": F.coalesce(F.avg(F.when((target - F.col("x")) % 3 == 0, F.col("y"))), F.lit(0.0))})
    line = F.coalesce(F.col("intercept") + F.col("slope") * target, F.col("intercept"))
    return fit.where("fitted > 0").withColumn("forecast", F.greatest(line, F.lit(0.0)))


def filings_forecast(hist, ties, juzg, catalog, as_of) -> DataFrame:
    """Incoming filings per unit in the four-month period after that of ``as_of``.

    Fits a least-squares line over the unit's totals from the first period of
    2019 through the last one complete before ``as_of``; periods without
    filings count as zero.  Later filings, future dates included, change
    nothing.  Also returns the last complete period's total and the mean of
    the same season in earlier years, a check on the line.
    """
    current = period_number(F.lit(as_date(as_of)))
    out = _forecast(hist, ties, juzg, catalog, current - 1, current + 1)
    return out.select("db", "unidad", *_period_names(current + 1), F.col("n").alias("periods"),
                      "last_total", "seasonal_mean", "forecast")


def filings_forecast_backtest(hist, ties, juzg, catalog, as_of) -> DataFrame:
    """The forecast's error per unit in the last period complete before
    ``as_of``, which is held out of the fit."""
    held = period_number(F.lit(as_date(as_of))) - 1
    out = _forecast(hist, ties, juzg, catalog, held - 1, held)
    return out.select("db", "unidad", *_period_names(held), "actual", "forecast",
                      (F.col("forecast") - F.col("actual")).alias("error"))
