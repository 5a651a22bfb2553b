"""Every report with reference SQL returns what that SQL states, on the small
scale factor and on the copy of the tables with nulls and repeated rows."""

from __future__ import annotations

import os

import pytest

from sumario.operators.sql import available, reference_sql
from sumario.plans import (bundle, cases, defaults, filings, freshness, labels, lake, manifest,
                           profiles, snapshots, streaming)

from .compare import assert_same, duckdb_with_tables

# The delivering jobs come first, so that a report delivered as a bundle is
# checked as delivered.
PLAN_MODULES = (bundle, cases, filings, freshness, profiles, snapshots, labels, lake, manifest,
                streaming)

PARAMS = dict(as_of=defaults.AS_OF, from_day=defaults.CALENDAR_FROM,
              to_day=defaults.CALENDAR_TO, min_weekdays=defaults.MIN_GAP_WEEKDAYS,
              text=defaults.MATCH_TEXT, max_distance=defaults.LABEL_MAX_DISTANCE,
              scoped_db=defaults.SCOPED_DB, min_expected=defaults.MIN_EXPECTED_ROWS)


def job(name):
    for module in PLAN_MODULES:
        fn = getattr(module, name + "_job", None)
        if fn is not None:
            return fn
    raise LookupError(name)


FOLDERS = ("sf0.001", "odd")
NAMES = available()


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_dir, folder, name):
    source = os.path.join(data_dir, folder)
    con = duckdb_with_tables(source)
    assert_same(job(name)(spark, source), con, reference_sql(name, **PARAMS), rel_tol=1e-7)
