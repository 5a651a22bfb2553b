"""Jobs for activity profiles, data-quality checks and estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import activity, change_points, nowcast, quality, sketches
from ..sources.tables import FLEET_TABLES, LOOKUPS, Fleet
from . import defaults


def daily_activity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.daily_activity(Fleet(spark, source_dir).hist)


def filings_by_weekday_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.filings_by_weekday(Fleet(spark, source_dir).hist)


def weekend_filings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.weekend_filings(Fleet(spark, source_dir).hist)


def activity_gaps_job(spark: SparkSession, source_dir: str,
                      min_weekdays: int = defaults.MIN_GAP_WEEKDAYS) -> DataFrame:
    return activity.activity_gaps(Fleet(spark, source_dir).hist, min_weekdays)


def activity_anomalies_job(spark: SparkSession, source_dir: str, as_of=defaults.AS_OF,
                           min_expected: int = defaults.MIN_EXPECTED_ROWS) -> DataFrame:
    return activity.activity_anomalies(Fleet(spark, source_dir).hist, as_of, min_expected)


def activity_change_points_job(spark: SparkSession, source_dir: str, as_of=defaults.AS_OF,
                               min_weeks: int = defaults.MIN_LEVEL_WEEKS) -> DataFrame:
    return change_points.activity_change_points(Fleet(spark, source_dir).hist, as_of, min_weeks)


def hearings_nowcast_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return nowcast.hearings_nowcast(Fleet(spark, source_dir).hearing_deliveries)


def case_activity_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    f = Fleet(spark, source_dir)
    return activity.case_activity_summary(f.hist, f.small("juzg"))


def busiest_cases_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.busiest_cases(Fleet(spark, source_dir).hist)


def distinct_cases_per_unit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    f = Fleet(spark, source_dir)
    return activity.distinct_cases_per_unit(f.hist, f.small("juzg"))


def filing_lag_stats_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.filing_lag_stats(Fleet(spark, source_dir).hist)


def hearings_per_day_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.hearings_per_day(Fleet(spark, source_dir).audiencias)


def hearing_hour_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.hearing_hour_profile(Fleet(spark, source_dir).audiencias)


def hearings_per_case_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.hearings_per_case(Fleet(spark, source_dir).audiencias)


def date_quality_job(spark: SparkSession, source_dir: str, as_of=defaults.AS_OF) -> DataFrame:
    return quality.date_quality(Fleet(spark, source_dir).hist, as_of)


def _lookups(f: Fleet) -> dict[str, DataFrame]:
    return {name: f.small(name) for name in LOOKUPS}


def orphan_references_job(spark: SparkSession, source_dir: str) -> DataFrame:
    f = Fleet(spark, source_dir)
    return quality.orphan_references(f.hist, _lookups(f))


def repeated_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    f = Fleet(spark, source_dir)
    return quality.repeated_rows({"hist": f.hist, "audiencias": f.audiencias})


def hearing_quality_job(spark: SparkSession, source_dir: str, as_of=defaults.AS_OF) -> DataFrame:
    return quality.hearing_quality(Fleet(spark, source_dir).audiencias, as_of)


def unknown_databases_job(spark: SparkSession, source_dir: str) -> DataFrame:
    f = Fleet(spark, source_dir)
    return quality.unknown_databases({t: f.table(t) for t in FLEET_TABLES},
                                     f.small("db_catalog"))


def duplicate_labels_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_labels(_lookups(Fleet(spark, source_dir)))


def distinct_cases_approx_job(spark: SparkSession, source_dir: str) -> DataFrame:
    f = Fleet(spark, source_dir)
    return sketches.distinct_cases_approx(f.hist, f.small("juzg"))


def filing_lag_quantiles_approx_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.filing_lag_quantiles_approx(Fleet(spark, source_dir).hist)


def frequent_cases_approx_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.frequent_cases_approx(Fleet(spark, source_dir).hist)


def fleet_cases_by_unit_approx_job(spark: SparkSession, source_dir: str) -> DataFrame:
    f = Fleet(spark, source_dir)
    return sketches.fleet_cases_by_unit_approx(f.hist, f.small("juzg"))


def hearings_by_type_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.hearings_by_type(Fleet(spark, source_dir).audiencias)
