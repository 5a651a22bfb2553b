"""Lookups by case give what a search of the whole history gives, and read only
a small part of it."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from sumario.plans import case_archive
from sumario.sources.tables import Fleet

from .compare import normalized


def _rows_read(frame) -> int:
    """Rows that the scan handed on."""
    frame.collect()
    plan = frame._jdf.queryExecution().executedPlan()
    while plan.children().size():
        plan = plan.children().apply(0)
    return plan.metrics().apply("numOutputRows").value()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("named", [200, 3])
def test_lookup_equals_a_full_search(spark, data_dir, scratch_dir, monkeypatch, folder, named):
    monkeypatch.setattr(case_archive, "NAMED_CASES", named)
    f = Fleet(spark, os.path.join(data_dir, folder))
    case_archive.store_by_case(f.hist, scratch_dir + "/cases")
    some = f.hist.groupBy("db").agg(F.max("causid").alias("causid"))
    # Made-up requests beside real ones: repeated, unknown, of another database, and without a value.
    odd = spark.createDataFrame([("saeciv", -1), ("nowhere", 1), ("saeciv", None), (None, 1)], "db string, causid bigint")
    requests = some.unionByName(some).unionByName(odd)
    got = case_archive.case_lookup(spark, scratch_dir + "/cases", requests, f.juzg, f.ties, f.esta)
    want = f.hist.dropDuplicates(["db", "histid"]).join(some, ["db", "causid"], "left_semi")
    for table, key, label in (("juzg", "juzgid", "unidad"), ("ties", "tiesid", "tipo"), ("esta", "estaid", "estado")):
        want = want.join(f.table(table).withColumnRenamed("dscr", label), ["db", key], "left")
    assert got.count() > 0
    assert normalized(got.collect()) == normalized(want.select(*got.columns).collect())
    assert case_archive.entries_of_cases(spark, scratch_dir + "/cases", odd.limit(0)).count() == 0


def test_lookup_reads_a_small_part(spark, data_dir, scratch_dir):
    hist = Fleet(spark, os.path.join(data_dir, "sf0.01")).hist
    case_archive.store_by_case(hist, scratch_dir + "/cases", row_group_bytes=50_000)
    case = hist.where("db = 'saeciv'").select("db", "causid").limit(1)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        read = _rows_read(case_archive.entries_of_cases(spark, scratch_dir + "/cases", case))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert 0 < read < hist.count() / 10
