"""Lake loads resume without doubling, merges are idempotent, and the
version copy writes a new table that changes only applied targets."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from sumario.operators import snapshots
from sumario.plans import lake, refresh
from sumario.sources.tables import SCHEMAS, Fleet


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_merge_is_idempotent_over_parts(spark, data_dir, scratch_dir):
    hist = Fleet(spark, os.path.join(data_dir, "odd")).hist
    table = scratch_dir + "/hist"
    first, second = hist.where(F.col("histid") % 2 == 0), hist.where(F.col("histid") % 2 == 1)
    lake.merge_hist(first, table)
    lake.merge_hist(first, table)           # the same batch again
    lake.merge_hist(hist, table)            # everything, overlapping the first part
    lake.merge_hist(second, table)          # a part already merged
    got = lake.read_hist_table(spark, table)
    assert got.count() == got.select("db", "histid").distinct().count()
    assert _rows(got) == _rows(hist.distinct())


def test_snapshot_load_resumes(spark, data_dir, scratch_dir):
    source = os.path.join(data_dir, "sf0.001")
    fleet = Fleet(spark, source)
    root = scratch_dir + "/lake"
    partial = lake.load_fleet_snapshot(fleet, root, tables=("hist", "juzg"))
    assert {r.table_name for r in partial.collect()} == {"hist", "juzg"}
    full = lake.load_fleet_snapshot(fleet, root)          # resumes with the rest
    again = lake.load_fleet_snapshot(fleet, root)         # nothing left to do
    assert _rows(full) == _rows(again)
    counts = {(r.db, r.table_name): r.row_count for r in full.collect()}
    real = {r.db for r in fleet.real_databases.collect()}
    assert {db for db, _ in counts} == real
    loaded = spark.read.parquet(root + "/hist")
    assert loaded.count() == fleet.hist.where(F.col("db").isin(list(real))).count()
    assert counts[("saeempty", "hist")] == 0


def test_propagation_changes_only_applied_targets(spark, data_dir):
    fleet = Fleet(spark, os.path.join(data_dir, "sf0.001"))
    outcomes = snapshots.version_request_outcomes(fleet.small("version_requests"), fleet.adju,
                                                  fleet.small("db_catalog"))
    applied = {r.target: r.new_vers for r in outcomes.where("status = 'applied'").collect()}
    assert applied
    before = {(r.db, r.row_id): tuple(r) for r in fleet.adju.collect()}
    after = {(r.db, r.row_id): tuple(r) for r in
             snapshots.propagate_version(fleet.adju, outcomes).collect()}
    assert before.keys() == after.keys()
    for key, row in after.items():
        if key[0] in applied:
            assert row[:3] == before[key][:3] and row[3] == applied[key[0]]
        else:
            assert row == before[key]


def test_propagate_job_leaves_input_untouched(spark, data_dir):
    from sumario.plans.snapshots import propagate_version_job
    source = os.path.join(data_dir, "sf0.001")
    fleet = Fleet(spark, source)
    before = _rows(fleet.adju)
    out = propagate_version_job(spark, source)
    assert out.count() == len(before)
    assert _rows(Fleet(spark, source).adju) == before


def test_changed_delivery_is_loaded_again(spark, data_dir, scratch_dir):
    fleet, folder = Fleet(spark, os.path.join(data_dir, "sf0.001")), scratch_dir + "/source"
    for name in ("db_catalog", "hist", "juzg"):
        fleet.table(name).write.parquet(f"{folder}/{name}.parquet")
    lake.load_fleet_snapshot(Fleet(spark, folder), scratch_dir + "/lake", ("hist", "juzg"))
    before = spark.read.parquet(scratch_dir + "/lake/juzg").inputFiles()
    fleet.hist.where("db = 'saeciv'").limit(50).write.mode("overwrite").parquet(f"{folder}/hist.parquet")
    counts = {(r.db, r.table_name): r.row_count for r in lake.load_fleet_snapshot(
        Fleet(spark, folder), scratch_dir + "/lake", ("hist", "juzg")).collect()}
    assert sum(n for (_, table), n in counts.items() if table == "hist") == counts["saeciv", "hist"] == 50
    assert spark.read.parquet(scratch_dir + "/lake/hist").count() == 50
    assert spark.read.parquet(scratch_dir + "/lake/juzg").inputFiles() == before


def test_refresh_follows_the_delivery(spark, scratch_dir):
    schema, root = SCHEMAS["juzg"], scratch_dir + "/lake"
    databases = spark.createDataFrame([("a",), ("b",), ("c",), ("d",)], "db string")

    def load(*rows):
        report = refresh.refresh_lake({"juzg": spark.createDataFrame(rows, schema)}, databases, root).collect()
        held = refresh.read_current(spark, root, "juzg", schema).collect()
        assert sorted(map(str, held)) == sorted(map(str, spark.createDataFrame(rows, schema).collect()))
        return {r.db: (r.status, r.rows_before, r.rows_after) for r in report}

    load(("a", 1, "x"), ("a", 1, "x"), ("b", 1, None), ("c", 1, "x"))
    # One copy less, the same rows, and no rows any more.
    assert load(("a", 1, "x"), ("b", 1, None)) == {
        "a": ("reloaded", 2, 1), "b": ("unchanged", 1, 1), "c": ("reloaded", 1, 0), "d": ("unchanged", 0, 0)}
    # A load that stopped before it was logged is never read.
    spark.createDataFrame([("a", 9, "half")], schema).write.partitionBy("db").parquet(root + "/juzg/stopped")
    assert {s for s, _, _ in load(("a", 1, "x"), ("b", 1, None)).values()} == {"unchanged"}
