"""Streaming versions of the activity jobs.

* ``latest_activity``   -- greatest history dates and hearing time per
  database; late rows never dropped, arrival order irrelevant (max is
  commutative), published in update mode whenever a maximum changes.
* ``daily_counts``      -- history rows per database and valid day; counts of
  earlier days are updated when late rows arrive.
* ``dedup_hist``        -- each (db, histid) written once, across restarts.
* ``hearing_windows``   -- hearings per database and hourly event-time window,
  with a lateness allowance after which late hearings are dropped.
* ``stale_alerts``      -- alerts raised once when a database has had no recent
  activity on the day it is judged for.
* ``incremental_filings_report`` -- the filings report kept current batch by
  batch, recomputed from scratch when the parameter rows change.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from ..functions.dates import accepted_days, as_date, is_text_date, text_to_date
from ..functions.scope import audit_family
from ..operators import filings as filings_op
from ..operators.common import audit_databases
from ..operators.freshness import DATE_COLUMNS
from ..sources.tables import SCHEMAS
from .io import (batch_log_writer, current_writer, read_batch_log, read_current, run_available,
                 stream_table)

LATEST_SCHEMA = T.StructType([
    T.StructField("db", T.StringType()), T.StructField("febo", T.StringType()),
    T.StructField("fepf", T.StringType()), T.StructField("fefi", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType())])


# ---------------------------------------------------------------- latest activity

def latest_activity_updates(hist: DataFrame, audiencias: DataFrame) -> DataFrame:
    """Streaming aggregate of the latest values per database."""
    h = hist.select("db", *DATE_COLUMNS, F.lit(None).cast("timestamp_ntz").alias("created_at"))
    a = audiencias.select("db", *[F.lit(None).cast("string").alias(c) for c in DATE_COLUMNS],
                          "created_at")
    return h.unionByName(a).groupBy("db").agg(
        *[F.max(c).alias(c) for c in DATE_COLUMNS], F.max("created_at").alias("created_at"))


def latest_activity(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Run the latest-activity stream over what has arrived; return the
    current value per database."""
    updates = latest_activity_updates(stream_table(spark, folder, "hist"),
                                      stream_table(spark, folder, "audiencias"))
    run_available(updates.writeStream.outputMode("update")
                  .foreachBatch(current_writer(f"{root}/latest", LATEST_SCHEMA, ["db"])), f"{root}/checkpoint")
    return read_current(spark, f"{root}/latest", LATEST_SCHEMA)


# ---------------------------------------------------------------- daily counts

DAILY_SCHEMA = T.StructType([T.StructField("db", T.StringType()),
                             T.StructField("day", T.DateType()),
                             T.StructField("rows", T.LongType())])


def daily_counts(spark: SparkSession, folder: str, root: str) -> DataFrame:
    hist = stream_table(spark, folder, "hist")
    counts = (hist.where(is_text_date("febo")).groupBy("db", text_to_date("febo").alias("day"))
              .agg(F.count(F.lit(1)).alias("rows")))
    run_available(counts.writeStream.outputMode("update")
                  .foreachBatch(current_writer(f"{root}/counts", DAILY_SCHEMA, ["db", "day"])), f"{root}/checkpoint")
    return read_current(spark, f"{root}/counts", DAILY_SCHEMA)


# ---------------------------------------------------------------- dedup

def dedup_hist(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Write each history entry once.  The seen keys live in the state store
    (RocksDB by default in ``build_session``), not in executor memory."""
    hist = stream_table(spark, folder, "hist").dropDuplicates(["db", "histid"])
    log = f"{root}/log"
    run_available(hist.writeStream.outputMode("append").foreachBatch(batch_log_writer(log)),
                  f"{root}/checkpoint")
    return read_batch_log(spark, log, SCHEMAS["hist"]).drop("batch_id")


# ---------------------------------------------------------------- hearing windows

WINDOW_SCHEMA = T.StructType([
    T.StructField("db", T.StringType()), T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("window_end", T.TimestampNTZType()), T.StructField("hearings", T.LongType())])


def hearing_windows(spark: SparkSession, folder: str, root: str, lateness_minutes: int = 120,
                    width: str = "1 hour", max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct hearings per database and event-time window.

    The watermark trails the latest hearing time by ``lateness_minutes``.  Rows
    of windows that ended before it are dropped.  Spark compares a batch with
    the watermark of the batch before, so a late row is dropped from the second
    batch on after the one that moved the clock.
    """
    # Copies of a hearing have the same time, so they meet in one window; its
    # ids are kept until the watermark closes it.
    counts = (stream_table(spark, folder, "audiencias", max_files_per_trigger)
              .select("db", "audiid", F.col("created_at").cast("timestamp").alias("t"))
              .where("t is not null").withWatermark("t", f"{int(lateness_minutes)} minutes")
              .groupBy("db", F.window("t", width).alias("w"))
              .agg(F.size(F.collect_set("audiid")).cast("long").alias("hearings"))
              .select("db", F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                      F.col("w.end").cast("timestamp_ntz").alias("window_end"), "hearings"))
    run_available(counts.writeStream.outputMode("update")
                  .foreachBatch(current_writer(f"{root}/windows", WINDOW_SCHEMA, ["db", "window_start"])),
                  f"{root}/checkpoint")
    return read_current(spark, f"{root}/windows", WINDOW_SCHEMA)


# ---------------------------------------------------------------- stale alerts

ACTIVITY_SCHEMA = T.StructType([T.StructField("db", T.StringType()),
                                T.StructField("day", T.DateType())])
VERDICT_SCHEMA = T.StructType([
    T.StructField("db", T.StringType()), T.StructField("family", T.StringType()),
    T.StructField("last_day", T.DateType()), T.StructField("as_of", T.DateType()),
    T.StructField("is_stale", T.BooleanType()), T.StructField("is_new", T.BooleanType())])


def activity_days(hist: DataFrame, audiencias: DataFrame) -> DataFrame:
    """(db, day) of every valid activity date of both tables, each row read once."""
    dates = F.array(*[F.when(is_text_date(c), text_to_date(c)) for c in DATE_COLUMNS])
    days = (hist.select("db", F.explode(F.array_distinct(dates)).alias("day"))
            .unionByName(audiencias.select("db", F.to_date("created_at").alias("day"))))
    return days.where("day is not null")


def stale_alerts(spark: SparkSession, folder: str, catalog: DataFrame, root: str, as_of,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Alerts for the audited databases without recent activity on ``as_of``.

    The stream keeps the days on which each database was active.  Once it has
    taken in what arrived, every database is judged by its latest day up to
    ``as_of``, as the freshness audit does.  An alert is raised when a database
    turns stale, or is stale at first sight, and not again before it was found
    fresh.  Returns all alerts raised so far.
    """
    days = (activity_days(stream_table(spark, folder, "hist", max_files_per_trigger),
                          stream_table(spark, folder, "audiencias", max_files_per_trigger))
            .groupBy("db", "day").agg(F.count(F.lit(1)).alias("rows")))
    run_available(days.writeStream.outputMode("update")
                  .foreachBatch(current_writer(f"{root}/activity", ACTIVITY_SCHEMA, ["db", "day"])),
                  f"{root}/checkpoint")
    today = F.lit(as_date(as_of))
    last = (read_current(spark, f"{root}/activity", ACTIVITY_SCHEMA).where(F.col("day") <= today)
            .groupBy("db").agg(F.max("day").alias("last_day")))
    # Verdicts are few rows, one for each database and run.
    log = f"{root}/verdicts"
    earlier = read_batch_log(spark, log, VERDICT_SCHEMA)
    before = earlier.groupBy("db").agg(F.max_by("is_stale", "batch_id").alias("was_stale"))
    run = (earlier.agg(F.max("batch_id")).first()[0] or 0) + 1
    is_stale = ~F.coalesce(F.array_contains(accepted_days(today), F.col("last_day")), F.lit(False))
    judged = (audit_databases(catalog).withColumn("family", audit_family("db"))
              .join(last, "db", "left").join(before, "db", "left")
              .withColumn("as_of", today).withColumn("is_stale", is_stale)
              .withColumn("is_new", F.col("is_stale") & ~F.coalesce("was_stale", F.lit(False))))
    batch_log_writer(log)(judged.select(*VERDICT_SCHEMA.fieldNames()), run)
    message = F.concat(F.lit("La base "), F.col("db"), F.lit(" no registra actividad desde "),
                       F.coalesce(F.date_format("last_day", "yyyy-MM-dd"), F.lit("null")))
    return (read_batch_log(spark, log, VERDICT_SCHEMA).where("is_new")
            .select("db", "family", "last_day", "as_of", message.alias("message")))


# ---------------------------------------------------------------- incremental report

REPORT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in filings_op.REPORT_KEYS]
    + [T.StructField("total", T.LongType())])


def parameters_fingerprint(accepted: DataFrame) -> str:
    """Stable digest of the accepted parameter rows (control data)."""
    rows = sorted((r.db, r.unidad, r.fecha_implementacion) for r in accepted.collect())
    return hashlib.sha1(repr(rows).encode("utf-8")).hexdigest()[:16]


def incremental_filings_report(spark: SparkSession, folder: str, lookups: dict[str, DataFrame],
                               accepted: DataFrame, root: str,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the filings report current, processing only newly arrived rows.

    Each micro-batch counts its own rows and adds them to the stored report.
    Two versions of it take turns, so a replayed batch rewrites its own from
    the one before, and no more than two are stored.  State lives under
    a folder named by the fingerprint of the parameter rows, so changed
    parameters start a new checkpoint and the report is recomputed from all
    arrived rows.
    """
    base = f"{root}/{parameters_fingerprint(accepted)}"
    versions = f"{base}/report"
    accepted_rows = accepted.collect()
    ties, esta, juzg = lookups["ties"], lookups["esta"], lookups["juzg"]

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        params = s.createDataFrame(accepted_rows, SCHEMAS["unit_params"])
        counts = filings_op.filings_report(batch, ties, esta, juzg, params)
        previous = _previous_version(s, versions, batch_id)
        merged = counts if previous is None else (
            previous.unionByName(counts).groupBy(*filings_op.REPORT_KEYS)
            .agg(F.sum("total").cast("long").alias("total")))
        (merged.withColumn("version", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").parquet(f"{versions}/turn={batch_id % 2}"))

    hist = stream_table(spark, folder, "hist", max_files_per_trigger)
    run_available(hist.writeStream.foreachBatch(on_batch), f"{base}/checkpoint")
    latest = _previous_version(spark, versions, None)
    return latest if latest is not None else spark.createDataFrame([], REPORT_SCHEMA)


def _previous_version(spark: SparkSession, versions: str, before: int | None) -> DataFrame | None:
    """The stored report of the latest version below ``before`` (any when None)."""
    full = T.StructType(REPORT_SCHEMA.fields + [T.StructField("version", T.LongType()),
                                                T.StructField("turn", T.IntegerType())])
    try:
        stored = spark.read.schema(full).parquet(versions)
    except AnalysisException:
        return None
    found = stored.where(F.col("version") < before) if before is not None else stored
    top = found.agg(F.max("version")).first()[0]
    if top is None:
        return None
    # By its folder, so that the other version may be overwritten meanwhile.
    return stored.where((F.col("turn") == top % 2) & (F.col("version") == top)).select(*REPORT_SCHEMA.fieldNames())
