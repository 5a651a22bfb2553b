"""Cheap estimates for dashboards over the whole fleet.

* Distinct cases use HyperLogLog sketches (``hll_sketch_agg``).  A sketch is
  a few kilobytes whatever the group size, partial sketches merge map-side, and
  stored sketches can be unioned later into fleet-wide figures.  At
  ``lg_k = 16`` the relative standard error is about 0.4%, and small groups are
  kept as exact coupon lists, so counts up to a few hundred come out exact.
* Cases that two units share come from theta sketches, which can be intersected
  as well as merged.  At ``lg_k = 14`` the standard error of both is below 0.8%
  of the cases in either unit.
* Lag quantiles come from the counts per database and lag, a table so small that
  they are exact.
* Frequent cases are counted exactly per (db, causid) with map-side partial
  aggregation and compared with each database's row count, which meets any
  stated error bound trivially.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import bounded_broadcast
from .activity import filing_lag_stats

HLL_LG_K = 16
THETA_LG_K = 14


def distinct_cases_approx(hist: DataFrame, juzg: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    labelled = (hist.select("db", "juzgid", "causid")
                .join(juzg.select("db", "juzgid", F.col("dscr").alias("unidad")),
                      ["db", "juzgid"], "left"))
    return (labelled.groupBy("db", "unidad")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("causid", lg_k))
                 .cast("double").alias("cases_approx")))


def filing_lag_quantiles_approx(hist: DataFrame) -> DataFrame:
    """Median and 90th-percentile lag, from the counts per database and lag."""
    return filing_lag_stats(hist).select("db", "rows", "p50_days", "p90_days")


def frequent_cases_approx(hist: DataFrame, share: float = 0.01) -> DataFrame:
    """Cases holding at least ``share`` of their database's history rows."""
    per_case = hist.groupBy("db", "causid").agg(F.count(F.lit(1)).alias("rows_approx"))
    per_db = hist.groupBy("db").agg(F.count(F.lit(1)).alias("_n"))
    # One row per database of the server, however many rows they hold.
    return (per_case.join(F.broadcast(per_db), "db")
            .where(F.col("rows_approx") >= F.col("_n") * F.lit(share))
            .select("db", "causid", "rows_approx"))


def fleet_cases_by_unit_approx(hist: DataFrame, juzg: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Distinct cases per harmonized unit name across all databases.

    One sketch per (db, normal form) is built from ``db:causid`` (case ids
    are local to a database), then sketches of the same name are unioned.
    The normal form is computed on the lookup rows only.
    """
    from ..functions.text import normal_form

    units = (juzg.where(F.col("dscr").isNotNull())
             .select("db", "juzgid", normal_form("dscr").alias("normal")))
    case_key = F.concat_ws(":", F.col("db"), F.col("causid").cast("string"))
    sketches = (hist.select("db", "juzgid", "causid").join(bounded_broadcast(units), ["db", "juzgid"])
                .groupBy("db", "normal")
                .agg(F.hll_sketch_agg(case_key, lg_k).alias("sketch"),
                     F.count(F.lit(1)).alias("rows")))
    return (sketches.groupBy("normal")
            .agg(F.count(F.lit(1)).alias("databases"),
                 F.sum("rows").cast("long").alias("rows"),
                 F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double")
                 .alias("cases_approx")))


def unit_summaries(hist: DataFrame, juzg: DataFrame, lg_k: int = THETA_LG_K) -> DataFrame:
    """(db, unit, cases): a sketch of the cases of every unit label that has
    history, at most ``2 ** lg_k`` hashes of eight bytes, however many cases."""
    units = juzg.where("dscr is not null").select("db", "juzgid", F.col("dscr").alias("unit"))
    return (hist.select("db", "juzgid", "causid").join(units, ["db", "juzgid"])
            .groupBy("db", "unit").agg(F.theta_sketch_agg("causid", lg_k).alias("cases")))


def shared_cases(summaries: DataFrame, lg_k: int = THETA_LG_K) -> DataFrame:
    """For each two units of a database, about how many cases both handled and
    how many at least one did, from their ``unit_summaries`` alone."""
    a, b = (summaries.select("db", F.col("unit").alias(f"unit_{side}"), F.col("cases").alias(f"_{side}")) for side in "ab")
    return a.join(b, "db").where("unit_a < unit_b").select(
        "db", "unit_a", "unit_b",
        F.theta_sketch_estimate(F.theta_intersection("_a", "_b")).cast("double").alias("shared_approx"),
        F.theta_sketch_estimate(F.theta_union("_a", "_b", lg_k)).cast("double").alias("either_approx"))
