"""Estimates stay within their stated error bounds, checked against exact
counts over whole tables."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from sumario.functions.dates import is_text_date
from sumario.operators import activity, filings, sketches
from sumario.sources.tables import Fleet


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def fleet(spark, data_dir, request):
    return Fleet(spark, os.path.join(data_dir, request.param))


def test_distinct_cases_within_bound(fleet):
    exact = {(r.db, r.unidad): (r.cases, r.rows) for r in
             activity.distinct_cases_per_unit(fleet.hist, fleet.small("juzg")).collect()}
    approx = sketches.distinct_cases_approx(fleet.hist, fleet.small("juzg")).collect()
    assert len(approx) == len(exact)
    for r in approx:
        cases, rows = exact[(r.db, r.unidad)]
        assert r.rows == rows
        if cases <= 100:
            assert r.cases_approx == cases
        else:
            assert abs(r.cases_approx - cases) <= 0.05 * cases


def test_fleet_cases_from_sketches(fleet):
    from sumario.functions.text import normal_form
    units = fleet.small("juzg").where(F.col("dscr").isNotNull()).select(
        "db", "juzgid", normal_form("dscr").alias("normal"))
    exact = {r.normal: r.n for r in fleet.hist.join(units, ["db", "juzgid"])
             .groupBy("normal").agg(F.countDistinct("db", "causid").alias("n")).collect()}
    approx = sketches.fleet_cases_by_unit_approx(fleet.hist, fleet.small("juzg")).collect()
    assert {r.normal for r in approx} == set(exact)
    for r in approx:
        assert abs(r.cases_approx - exact[r.normal]) <= 0.05 * exact[r.normal]


def test_lag_quantiles_within_rank_error(fleet):
    lags = {}
    for r in activity.filing_lags(fleet.hist).collect():
        lags.setdefault(r.db, []).append(r.lag)
    for r in sketches.filing_lag_quantiles_approx(fleet.hist).collect():
        values = np.sort(np.array(lags[r.db]))
        n = len(values)
        assert r.rows == n
        for q, got in ((0.5, r.p50_days), (0.9, r.p90_days)):
            target = math.ceil(q * n)
            ranks = np.nonzero(values == got)[0] + 1
            assert ranks.size, "estimate must be a lag of some row"
            assert min(abs(ranks - target)) <= 0.01 * n + 1e-9


def test_frequent_cases_bounds(fleet):
    per_db, per_case = {}, {}
    for r in fleet.hist.groupBy("db", "causid").count().collect():
        per_case[(r.db, r.causid)] = r["count"]
        per_db[r.db] = per_db.get(r.db, 0) + r["count"]
    got = {(r.db, r.causid): r.rows_approx
           for r in sketches.frequent_cases_approx(fleet.hist).collect()}
    for key, count in per_case.items():
        n = per_db[key[0]]
        if count >= 0.01 * n:
            assert key in got
        if count < 0.009 * n:
            assert key not in got
    for key, approx in got.items():
        assert abs(approx - per_case[key]) <= 0.001 * per_db[key[0]]


def test_forecast_matches_brute_force_fit(fleet):
    """The forecast's line equals a numpy least-squares fit over the complete
    periods before the day, empty ones counting as zero."""
    tables = (fleet.hist, fleet.small("ties"), fleet.small("juzg"), fleet.small("db_catalog"))
    series = {}
    for r in filings.fleet_filings(*tables).where(is_text_date("febo")).select("db", "unidad", "febo").collect():
        x = (int(r.febo[:4]) - 2019) * 3 + (int(r.febo[4:6]) - 1) // 4
        # 2026-12-07 lies in period 23, so 22 is the last complete one.
        if x <= 22:
            series.setdefault((r.db, r.unidad), np.zeros(23))[x] += 1
    got = filings.filings_forecast(*tables, "2026-12-07").collect()
    assert {(r.db, r.unidad) for r in got} == set(series)
    for r in got:
        slope, intercept = np.polyfit(np.arange(23), series[r.db, r.unidad], 1)
        assert math.isclose(r.forecast, max(intercept + slope * 24, 0), rel_tol=1e-6, abs_tol=1e-6)
        assert (r.anio, r.cuatrimestre, r.periods) == ("2027", "1", 23)
        assert r.last_total == series[r.db, r.unidad][22]


def test_later_filings_do_not_change_the_forecast(fleet):
    lookups = (fleet.small("ties"), fleet.small("juzg"), fleet.small("db_catalog"))
    moved = fleet.hist.unionByName(fleet.hist.where("db = 'saeciv'").withColumn("febo", F.lit("29990101")))
    plain, with_future = (sorted(map(tuple, filings.filings_forecast(h, *lookups, "2026-12-07").collect()))
                          for h in (fleet.hist, moved))
    assert plain == with_future
