"""Loading the fleet into a lake partitioned by database, and keeping the
case history there without duplicates.

* ``load_fleet_snapshot`` copies each fleet table, partitioned by ``db``,
  replacing a database's partition whole, and records each finished
  (database, table) load in a log, so a restart skips what is done.
* ``merge_hist`` inserts history rows whose (db, histid) is new and keeps
  existing ones.  It appends the anti-join of the batch against the table in
  one job: rerunning a batch, or any part of it, after a stop finds nothing
  new to add, so no row is ever written twice.
* ``curate_hist`` builds the typed, labelled, de-duplicated history table.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from ..functions.dates import text_to_date
from ..operators.common import for_databases, names, rebalanced_for_write
from ..session import job_dir, new_run_id, run_dir
from ..sources.tables import FLEET_TABLES, SCHEMAS, Fleet, table_path

MAX_RECORDS_PER_FILE = 5_000_000
MAX_CONCURRENT_LOADS = 3
LOG_SCHEMA = T.StructType([
    T.StructField("db", T.StringType()), T.StructField("table_name", T.StringType()),
    T.StructField("row_count", T.LongType()), T.StructField("delivery", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("loaded_at", T.TimestampType())])


def read_or_none(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def delivery_of(spark: SparkSession, path: str) -> str:
    """A name for the files at ``path`` as they are now: another size, time or
    file gives another name.  Only the listing is read."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
             .select(F.xxhash64("path", "length", "modificationTime").alias("file")))
    count, first, second = files.agg(F.count("*"), F.bit_xor("file"), F.bit_xor(F.xxhash64("file"))).first()
    return f"{count}-{first}-{second}"


def load_fleet_snapshot(fleet: Fleet, lake_root: str,
                        tables: tuple[str, ...] = FLEET_TABLES) -> DataFrame:
    """Load every real database's rows of ``tables`` into ``lake_root``.

    Rows of names absent from the catalog, or of templates, are not loaded.
    Loads are logged with the files they were taken from.  A table whose files
    are the same is not loaded again but for databases that a stopped run left
    out; one whose files changed is replaced whole.
    Returns (db, table_name, row_count) for every real database and table.
    """
    spark = fleet.spark
    log_path = f"{lake_root}/_load_log"
    logged = f"{log_path}/*"
    real = fleet.real_databases
    all_dbs = names(real)
    log = read_or_none(spark, logged, LOG_SCHEMA)
    deliveries = {t: delivery_of(spark, table_path(fleet.source_dir, t)) for t in tables}
    last = Window.partitionBy("table_name").orderBy(F.desc("loaded_at"), F.desc("run_id"))
    # Only what was loaded since the table last changed is still there.
    done = set() if log is None else {
        (r.db, r.table_name) for r in log.withColumn("_last", F.first("delivery").over(last))
        .where(F.col("delivery") == F.col("_last")).select("db", "table_name", "delivery").distinct().collect()
        if deliveries.get(r.table_name) == r.delivery}
    run = new_run_id()

    def load(table: str) -> None:
        pending = [db for db in all_dbs if (db, table) not in done]
        if not pending:
            return
        target = f"{lake_root}/{table}"
        rows = rebalanced_for_write(fleet.table(table).where(F.col("db").isin(pending)), "db")
        mode = "static" if len(pending) == len(all_dbs) else "dynamic"
        (rows.write.mode("overwrite").option("partitionOverwriteMode", mode)
         .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
         .partitionBy("db").parquet(target))
        loaded = read_or_none(spark, target, SCHEMAS[table])
        counts = (loaded.where(F.col("db").isin(pending)).groupBy("db")
                  .agg(F.count(F.lit(1)).alias("row_count")))
        entries = (real.where(F.col("db").isin(pending)).join(counts, "db", "left")
                   .select("db", F.lit(table).alias("table_name"),
                           F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
                           F.lit(deliveries[table]).alias("delivery"), F.lit(run).alias("run_id"),
                           F.lit(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
                           .cast("timestamp").alias("loaded_at")))
        # One log folder per run and table: loads running side by side never
        # append to the same folder.
        entries.write.parquet(f"{log_path}/{run}-{table}")

    # The tables are independent: load a few at once.
    with ThreadPoolExecutor(max_workers=MAX_CONCURRENT_LOADS) as pool:
        list(pool.map(load, tables))
    log = read_or_none(spark, logged, LOG_SCHEMA)
    if log is None:
        log = spark.createDataFrame([], LOG_SCHEMA)
    latest = Window.partitionBy("db", "table_name").orderBy(F.col("loaded_at").desc(),
                                                            F.col("run_id").desc())
    current = (log.withColumn("_r", F.row_number().over(latest)).where(F.col("_r") == 1)
               .where(F.col("table_name").isin(list(tables))))
    return current.join(real, "db").select("db", "table_name", "row_count")


def merge_hist(batch: DataFrame, table_path: str) -> None:
    """Merge one batch of history rows into the table at ``table_path``.

    The table is partitioned by ``db``: the anti-join reads only the key
    columns of the partitions the batch touches (the batch's databases reach
    the scan as a partition filter), and the write groups each database's new
    rows into few files, splitting a hot database over several tasks.
    """
    spark = batch.sparkSession
    fresh = batch.dropDuplicates(["db", "histid"])
    if _exists(spark, table_path):
        dbs = names(batch)
        existing = for_databases(spark.read.schema(SCHEMAS["hist"]).parquet(table_path), dbs)
        fresh = fresh.join(existing.select("db", "histid"), ["db", "histid"], "left_anti")
    (rebalanced_for_write(fresh, "db").write.mode("append")
     .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
     .partitionBy("db").parquet(table_path))


def read_hist_table(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.schema(SCHEMAS["hist"]).parquet(table_path).select(
        *SCHEMAS["hist"].fieldNames())


def curate_hist(hist: DataFrame, juzg: DataFrame, ties: DataFrame, esta: DataFrame) -> DataFrame:
    """One row per (db, histid), labels attached, valid text dates as dates."""
    entries = hist.dropDuplicates(["db", "histid"])
    labelled = (entries
                .join(juzg.select("db", "juzgid", F.col("dscr").alias("unidad")), ["db", "juzgid"], "left")
                .join(ties.select("db", "tiesid", F.col("dscr").alias("tipo")), ["db", "tiesid"], "left")
                .join(esta.select("db", "estaid", F.col("dscr").alias("estado")), ["db", "estaid"], "left"))
    return labelled.select(
        "db", "histid", "causid", "unidad", "tipo", "estado",
        text_to_date("febo").alias("febo_date"), text_to_date("fepf").alias("fepf_date"),
        text_to_date("fefi").alias("fefi_date"), "obse")


# ---------------------------------------------------------------- jobs

def fleet_snapshot_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the folder's fleet into its lake; a rerun resumes and adds nothing."""
    lake = job_dir(spark, "fleet_snapshot_load", source_dir)
    return load_fleet_snapshot(Fleet(spark, source_dir), lake)


def hist_upsert_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the folder's history into its lake table; reruns change nothing."""
    table = job_dir(spark, "hist_upsert", source_dir) + "/hist"
    merge_hist(Fleet(spark, source_dir).hist, table)
    return read_hist_table(spark, table)


def hist_curated_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the curated history partitioned by ``db`` and return it."""
    f = Fleet(spark, source_dir)
    curated = curate_hist(f.hist, f.small("juzg"), f.small("ties"), f.small("esta"))
    path = run_dir(spark, "hist_curated", source_dir) + "/hist_curated"
    (rebalanced_for_write(curated, "db").write.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
     .partitionBy("db").parquet(path))
    schema = curated.schema
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
