"""Streams over files that arrive in batches: restarts resume from the
checkpoint, late rows are counted, and the end state equals the batch job."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from sumario.operators import activity as batch_activity
from sumario.operators import filings
from sumario.operators import freshness as batch_freshness
from sumario.sources.tables import Fleet
from sumario.streaming import activity

from .compare import normalized


def _land(df, folder, table, part):
    """Deliver ``df`` as one Parquet file ``<folder>/<table>-<part>.parquet``,
    written elsewhere first and then moved in, as a delivery would arrive."""
    staging = tempfile.mkdtemp(prefix="sumario-landing-")
    df.coalesce(1).write.mode("overwrite").parquet(staging + "/out")
    (part_file,) = glob.glob(staging + "/out/part-*.parquet")
    os.makedirs(folder, exist_ok=True)
    os.replace(part_file, f"{folder}/{table}-{part:04d}.parquet")


def _batches(df, n):
    """Split rows into n arrival batches in file order, then move a slice of
    old rows to the last batch, so they arrive late."""
    ordered = df.withColumn("_pos", F.monotonically_increasing_id())
    ranked = ordered.withColumn("_b", F.ntile(n).over(Window.orderBy("_pos")))
    late = F.col("_b") == 1
    ranked = ranked.withColumn("_b", F.when(late & (F.col("_pos") % 7 == 0), n).otherwise(F.col("_b")))
    return [ranked.where(F.col("_b") == i).drop("_pos", "_b") for i in range(1, n + 1)]


def test_daily_counts_resume_and_late_rows(spark, data_dir, scratch_dir):
    hist = Fleet(spark, os.path.join(data_dir, "odd")).hist
    land, root = scratch_dir + "/land", scratch_dir + "/daily"
    parts = _batches(hist, 3)
    _land(parts[0], land, "hist", 1)
    activity.daily_counts(spark, land, root)
    _land(parts[1], land, "hist", 2)
    _land(parts[2], land, "hist", 3)
    got = activity.daily_counts(spark, land, root)           # restart picks up the rest
    again = activity.daily_counts(spark, land, root)         # nothing new
    want = batch_activity.daily_activity(hist)
    assert normalized(got.collect()) == normalized(want.collect())
    assert normalized(again.collect()) == normalized(want.collect())


def test_dedup_never_writes_a_key_twice(spark, data_dir, scratch_dir):
    hist = Fleet(spark, os.path.join(data_dir, "odd")).hist
    land, root = scratch_dir + "/land", scratch_dir + "/dedup"
    parts = _batches(hist, 2)
    _land(parts[0], land, "hist", 1)
    activity.dedup_hist(spark, land, root)
    _land(parts[1], land, "hist", 2)
    _land(parts[0], land, "hist", 3)                          # a repeated delivery
    got = activity.dedup_hist(spark, land, root)
    assert got.count() == got.select("db", "histid").distinct().count()
    assert normalized(got.collect()) == normalized(hist.distinct().collect())


def test_latest_activity_ignores_arrival_order(spark, data_dir, scratch_dir):
    fleet = Fleet(spark, os.path.join(data_dir, "odd"))
    land, root = scratch_dir + "/land", scratch_dir + "/latest"
    for i, part in enumerate(reversed(_batches(fleet.hist, 2))):
        _land(part, land, "hist", i)
    _land(fleet.audiencias, land, "audiencias", 9)
    got = activity.latest_activity(spark, land, root)
    h = fleet.hist.groupBy("db").agg(*[F.max(c).alias(c) for c in ("febo", "fepf", "fefi")])
    a = fleet.audiencias.groupBy("db").agg(F.max("created_at").alias("created_at"))
    want = h.join(a, "db", "full")
    assert normalized(got.collect()) == normalized(want.select(*got.columns).collect())


def test_incremental_report_equals_batch_and_recomputes_on_new_params(spark, data_dir, scratch_dir):
    fleet = Fleet(spark, os.path.join(data_dir, "sf0.001"))
    lookups = {t: fleet.small(t) for t in ("ties", "esta", "juzg")}
    accepted = filings.accepted_parameters(fleet.small("unit_params"), fleet.small("db_catalog"))
    land, root = scratch_dir + "/land", scratch_dir + "/report"
    parts = _batches(fleet.hist, 3)
    _land(parts[0], land, "hist", 1)
    activity.incremental_filings_report(spark, land, lookups, accepted, root)
    _land(parts[1], land, "hist", 2)
    _land(parts[2], land, "hist", 3)
    got = activity.incremental_filings_report(spark, land, lookups, accepted, root)
    want = filings.filings_report(fleet.hist, lookups["ties"], lookups["esta"], lookups["juzg"],
                                  accepted)
    assert normalized(got.collect()) == normalized(want.select(*got.columns).collect())
    fewer = accepted.where(F.col("db") != "saeciv")
    redone = activity.incremental_filings_report(spark, land, lookups, fewer, root)
    want2 = filings.filings_report(fleet.hist, lookups["ties"], lookups["esta"], lookups["juzg"],
                                   fewer)
    assert normalized(redone.collect()) == normalized(want2.select(*redone.columns).collect())


def test_hearing_windows_drop_only_rows_beyond_lateness(spark, data_dir, scratch_dir):
    aud = Fleet(spark, os.path.join(data_dir, "sf0.001")).audiencias
    land, root = scratch_dir + "/land", scratch_dir + "/windows"
    on_time = aud.where(F.col("created_at") >= "2020-01-01")
    # The second batch repeats the first: its hearings count once.  The clock
    # that the first one set applies from the third batch on.
    for number, rows in enumerate((on_time, on_time, aud.where(F.col("created_at") < "2020-01-01")), 1):
        _land(rows, land, "audiencias", number)
        got = activity.hearing_windows(spark, land, root)
    assert aud.where(F.col("created_at") < "2020-01-01").count() > 0
    expected = on_time.select("db", "audiid").distinct().count()
    assert got.agg(F.sum("hearings")).first()[0] == expected
    assert got.count() == got.select("db", "window_start").distinct().count()


def test_streams_read_tables_stored_as_folders(spark, data_dir, scratch_dir):
    fleet = Fleet(spark, os.path.join(data_dir, "odd"))
    land = scratch_dir + "/land"
    fleet.hist.repartition(3).write.parquet(land + "/hist.parquet")
    fleet.audiencias.repartition(2).write.parquet(land + "/audiencias.parquet")
    got = activity.daily_counts(spark, land, scratch_dir + "/daily")
    assert normalized(got.collect()) == normalized(batch_activity.daily_activity(fleet.hist).collect())
    assert activity.dedup_hist(spark, land, scratch_dir + "/dedup").count() == fleet.hist.distinct().count()
    latest = activity.latest_activity(spark, land, scratch_dir + "/latest")
    assert latest.count() == fleet.hist.select("db").union(fleet.audiencias.select("db")).distinct().count()
    windows = activity.hearing_windows(spark, land, scratch_dir + "/windows")
    assert windows.agg(F.sum("hearings")).first()[0] == (
        fleet.audiencias.where("created_at is not null").select("db", "audiid").distinct().count())


def test_stale_alerts_raise_once_per_spell(spark, data_dir, scratch_dir):
    fleet = Fleet(spark, os.path.join(data_dir, "sf0.001"))
    land, root = scratch_dir + "/land", scratch_dir + "/alerts"
    _land(fleet.hist, land, "hist", 1)
    _land(fleet.audiencias, land, "audiencias", 1)
    first = activity.stale_alerts(spark, land, fleet.small("db_catalog"), root, "2026-12-07")
    again = activity.stale_alerts(spark, land, fleet.small("db_catalog"), root, "2026-12-07")
    calendar = batch_freshness.freshness_calendar(fleet.hist, fleet.audiencias, fleet.small("db_catalog"),
                                                  "2026-12-07", "2026-12-07")
    assert {r.db for r in first.collect()} == {r.db for r in calendar.where("not is_fresh").collect()}
    names = [r.db for r in first.collect()]
    assert len(names) == len(set(names)) and "saeempty" in names and "ogaempty" in names
    assert again.count() == first.count()


def test_counts_survive_a_stop_between_delete_and_move(spark, data_dir, scratch_dir):
    hist = Fleet(spark, os.path.join(data_dir, "sf0.001")).hist
    land, root = scratch_dir + "/land", scratch_dir + "/daily"
    for number, part in enumerate(_batches(hist, 3)):
        _land(part, land, "hist", number)
        activity.daily_counts(spark, land, root)
    # The last write has deleted a folder and not moved the new one in, and the
    # batch hasn't been committed.
    written = [path for path in glob.glob(f"{root}/counts/db=saeciv/turn=*")
               if spark.read.parquet(path).agg(F.max("version")).first()[0] == 2]
    assert len(written) == 1
    shutil.rmtree(written[0])
    for path in glob.glob(f"{root}/checkpoint/commits/*2*"):
        os.remove(path)
    for path in glob.glob(f"{root}/checkpoint/commits/.*2*"):
        os.remove(path)
    got = activity.daily_counts(spark, land, root)
    assert normalized(got.collect()) == normalized(batch_activity.daily_activity(hist).collect())
