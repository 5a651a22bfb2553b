"""Freshness of the fleet: latest activity per database and a fresh or stale
verdict that allows for weekends.

A case-history database ('sae' family) is fresh when the greatest stored value
of one of its three text dates is an accepted day; a hearings database ('oga'
family) when the day of its latest hearing is.  Accepted days are the audit day
and the days of grace before it (three on Monday, two on Sunday, one
otherwise).  Maxima compare the stored text, so empty and malformed values are
values too, and a future date is never accepted.

Every maximum is one ``groupBy('db')`` with map-side partial aggregation, so a
database holding a third of all rows costs no more than any other.  Results
are left-joined from the catalog, so databases without rows still appear.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import accepted_day_texts, accepted_days, as_date
from ..functions.scope import audit_family
from .common import audit_databases, for_databases, names, real_databases

DATE_COLUMNS = ("febo", "fepf", "fefi")
ALL_CLEAR = "Todas las bases estan actualizadas"


def latest_dates(hist: DataFrame, catalog: DataFrame) -> DataFrame:
    """Greatest stored value of each text date per real database."""
    maxima = hist.groupBy("db").agg(*[F.max(c).alias(c) for c in DATE_COLUMNS])
    return real_databases(catalog).join(maxima, "db", "left")


def latest_hearing(audiencias: DataFrame, catalog: DataFrame) -> DataFrame:
    """Latest hearing time per real database (wall clock, not shifted)."""
    maxima = audiencias.groupBy("db").agg(F.max("created_at").alias("created_at"))
    return real_databases(catalog).join(maxima, "db", "left")


def _audited(catalog: DataFrame) -> DataFrame:
    return audit_databases(catalog).withColumn("family", audit_family("db"))


def freshness_audit(hist: DataFrame, audiencias: DataFrame, catalog: DataFrame,
                    as_of) -> DataFrame:
    """Latest activity and verdict for each audited database on ``as_of``."""
    day = F.lit(as_date(as_of))
    audited = _audited(catalog)
    dbs = names(audited)
    text_max = (for_databases(hist, dbs).where(~F.col("db").startswith("oga"))
                .groupBy("db").agg(*[F.max(c).alias(c) for c in DATE_COLUMNS]))
    time_max = (for_databases(audiencias, dbs).where(F.col("db").startswith("oga"))
                .groupBy("db").agg(F.max("created_at").alias("created_at")))
    joined = (audited.join(text_max, "db", "left").join(time_max, "db", "left"))
    sae = joined["family"] == "sae"
    cols = [F.when(sae, F.col(c)).alias(c) for c in DATE_COLUMNS]
    created = F.when(~sae, F.col("created_at")).alias("created_at")
    texts = accepted_day_texts(day)
    any_text = F.lit(False)
    for c in DATE_COLUMNS:
        any_text = any_text | F.coalesce(F.array_contains(texts, F.col(c)), F.lit(False))
    time_ok = F.coalesce(F.array_contains(accepted_days(day), F.to_date("created_at")),
                         F.lit(False))
    fresh = F.when(sae, any_text).otherwise(time_ok)
    return joined.select("db", "family", *cols, created, fresh.alias("is_fresh"))


def _time_text(col) -> F.Column:
    """``yyyy-MM-dd HH:mm:ss``, plus '.' and six digits when the microseconds
    are not zero; NULL becomes the word null."""
    c = F.col(col)
    micros = F.date_format(c, "SSSSSS")
    text = F.concat(F.date_format(c, "yyyy-MM-dd HH:mm:ss"),
                    F.when(micros != "000000", F.concat(F.lit("."), micros)).otherwise(""))
    return F.coalesce(text, F.lit("null"))


def _or_null(col) -> F.Column:
    return F.coalesce(F.col(col), F.lit("null"))


def stale_alerts(audit: DataFrame) -> DataFrame:
    """One worded alert per stale database of an audit."""
    stale = audit.where(~F.col("is_fresh"))
    oga = F.concat(F.lit("La base "), F.col("db"),
                   F.lit(" no está actualizada, último movimiento:  "),
                   _time_text("created_at"), F.lit(" "))
    sae = F.concat(F.lit("La base "), F.col("db"),
                   F.lit(" no está actualizada, último movimiento: febo: "), _or_null("febo"),
                   F.lit(" ,fepf: "), _or_null("fepf"), F.lit(", fefi: "), _or_null("fefi"),
                   F.lit(" "))
    msg = F.when(F.col("family") == "oga", oga).otherwise(sae)
    return stale.select("db", "family", msg.alias("message"))


def alert_digest(alerts: DataFrame) -> DataFrame:
    """All alerts in one text, 'oga' first, then by name; or the all-clear.

    One group holds at most one message per database of the catalog.
    """
    order_key = F.concat(F.when(F.col("family") == "oga", "0").otherwise("1"), F.col("db"))
    digest = (alerts.withColumn("_key", order_key)
              .agg(F.sort_array(F.collect_list(F.struct("_key", "message"))).alias("_m"))
              .select(F.array_join(F.transform("_m", lambda s: s["message"]), "")
                      .alias("message")))
    return digest.select(
        F.when(F.length("message") > 0, F.col("message")).otherwise(F.lit(ALL_CLEAR))
        .alias("message"))


# ---------------------------------------------------------------- calendar

def day_range(spark: SparkSession, from_day, to_day) -> DataFrame:
    """One row per day from ``from_day`` to ``to_day`` inclusive."""
    start, end = as_date(from_day), as_date(to_day)
    if end < start:
        raise ValueError("from_day must not be after to_day")
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("as_of"))


def freshness_calendar(hist: DataFrame, audiencias: DataFrame, catalog: DataFrame,
                       from_day, to_day) -> DataFrame:
    """Freshness verdict of every audited database on every day of a range,
    judged only by activity recorded up to that day.

    For each database and date column the distinct stored values are merged
    with one probe row per day, ordered as text; the last value at or before a
    probe is the maximum the audit would have seen that day.  This as-of
    lookup is a window over distinct values plus days, never a join of every
    day with every value.
    """
    audited = _audited(catalog)
    dbs = names(audited)
    text_values = (for_databases(hist, dbs).where(~F.col("db").startswith("oga"))
                   .select("db", F.explode(F.array(*[
                       F.struct(F.lit(c).alias("col"), F.col(c).alias("v"))
                       for c in DATE_COLUMNS])).alias("p"))
                   .select("db", "p.col", "p.v").where(F.col("v").isNotNull()))
    time_values = (for_databases(audiencias, dbs).where(F.col("db").startswith("oga"))
                   .where(F.col("created_at").isNotNull())
                   .select("db", F.lit("created_at").alias("col"),
                           F.date_format(F.to_date("created_at"), "yyyyMMdd").alias("v")))
    values = (text_values.unionByName(time_values).distinct()
              .select("db", "col", F.col("v").alias("k"), F.lit(0).alias("kind"), "v",
                      F.lit(None).cast("date").alias("as_of")))
    columns = F.when(F.col("family") == "sae",
                     F.array(*[F.lit(c) for c in DATE_COLUMNS])).otherwise(
                         F.array(F.lit("created_at")))
    start, end = as_date(from_day), as_date(to_day)
    if end < start:
        raise ValueError("from_day must not be after to_day")
    # One probe per audited database, column and day, generated per database
    # row (a bounded calendar), not by joining two tables.
    probes = (audited.select("db", F.explode(columns).alias("col"))
              .select("db", "col", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("as_of")))
    probes = probes.select("db", "col", F.date_format("as_of", "yyyyMMdd").alias("k"),
                           F.lit(1).alias("kind"), F.lit(None).cast("string").alias("v"),
                           "as_of")
    w = (Window.partitionBy("db", "col").orderBy("k", "kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    seen = (values.unionByName(probes)
            .withColumn("seen_max", F.last("v", ignorenulls=True).over(w))
            .where(F.col("kind") == 1))
    fresh_col = F.coalesce(F.array_contains(accepted_day_texts(F.col("as_of")),
                                            F.col("seen_max")), F.lit(False))
    verdict = (seen.groupBy("as_of", "db").agg(F.max(fresh_col).alias("is_fresh")))
    return (verdict.join(audited, "db")
            .select("as_of", "db", "family", F.coalesce("is_fresh", F.lit(False))
                    .alias("is_fresh")))


def stale_streaks(calendar: DataFrame, catalog: DataFrame) -> DataFrame:
    """Longest run of consecutive stale days per audited database.

    Runs are islands of consecutive days: day minus its rank within the
    database's stale days is constant along a run.
    """
    stale = calendar.where(~F.col("is_fresh")).select("db", "as_of")
    island = F.date_sub(F.col("as_of"),
                        F.row_number().over(Window.partitionBy("db").orderBy("as_of")))
    runs = (stale.withColumn("_island", island)
            .groupBy("db", "_island")
            .agg(F.count(F.lit(1)).alias("run"), F.min("as_of").alias("streak_start"),
                 F.max("as_of").alias("streak_end")))
    best = Window.partitionBy("db").orderBy(F.col("run").desc(), F.col("streak_start"))
    per_db = (runs.withColumn("_r", F.row_number().over(best))
              .withColumn("stale_days", F.sum("run").over(Window.partitionBy("db")))
              .where(F.col("_r") == 1))
    out = audit_databases(catalog).join(per_db, "db", "left")
    return out.select(
        "db", F.coalesce("stale_days", F.lit(0)).cast("int").alias("stale_days"),
        F.coalesce("run", F.lit(0)).cast("int").alias("longest_run"),
        "streak_start", "streak_end")
