"""Streaming sources and idempotent batch sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from ..sources.tables import SCHEMAS

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_table(spark: SparkSession, folder: str, table: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of one table arriving in ``folder``, with the table's
    declared schema.  A table is a file ``<table>.parquet``, a folder of that
    name with part files, or several of either, named ``<table>-*.parquet``.
    Files are picked up once each, in arrival order."""
    # Stateful streams keep what they have seen on disk, not in executor memory.
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{str(folder).rstrip('/')}/{table}{{,-*}}.parquet")


def batch_log_writer(path: str):
    """``foreachBatch`` function writing each micro-batch to
    ``<path>/batch_id=<id>``; a replayed batch replaces its own partition."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def read_batch_log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows of a batch log, with ``batch_id``; empty when nothing arrived."""
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    try:
        return spark.read.schema(full).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], full)


def _versions(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """All stored rows of a current table, with their version and its turn."""
    full = T.StructType([*schema.fields, T.StructField("version", T.LongType()), T.StructField("turn", T.IntegerType())])
    try:
        return spark.read.schema(full).parquet(path)
    except AnalysisException:
        return None


def _latest(stored: DataFrame) -> DataFrame:
    """(db, version, turn) of the latest version of each database."""
    return stored.groupBy("db").agg(F.max(F.struct("version", "turn")).alias("v")).select("db", "v.*")


def read_current(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table that ``current_writer`` keeps; empty when nothing arrived."""
    stored = _versions(spark, path, schema)
    if stored is None:
        return spark.createDataFrame([], schema)
    return stored.join(_latest(stored), ["db", "version", "turn"]).select(*schema.fieldNames())


def current_writer(path: str, schema: T.StructType, keys: list[str]):
    """``foreachBatch`` function that keeps one current row for each key.

    A batch rewrites the databases it has news of.  Each has two folders that
    take turns: a batch reads the latest version before its own and replaces
    the other one, so a stop in the middle of a write loses nothing.  Updates
    are whole values, not increments, so a replayed batch changes nothing.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        news = batch.select(*schema.fieldNames()).persist()
        # One name for each database of the fleet.
        touched = [r.db for r in news.select("db").distinct().collect()]
        if touched:
            rows, turns, stored = news, {}, _versions(spark, path, schema)
            if stored is not None:
                before = stored.where(F.col("db").isin(touched) & (F.col("version") < batch_id))
                latest = _latest(before).collect()
                turns = {r.db: r.turn for r in latest}
                # The values of a version are the same in all rows, so Parquet skips the older files.
                held = before.where(F.col("version") >= min((r.version for r in latest), default=0)).join(
                    F.broadcast(spark.createDataFrame(latest, _latest(before).schema)), ["db", "version", "turn"])
                rows = held.select(*schema.fieldNames()).join(news, keys, "left_anti").unionByName(news)
            turn = F.when(F.col("db").isin([db for db, last in turns.items() if last == 0]), 1).otherwise(0)
            (rows.withColumn("version", F.lit(batch_id).cast("long")).withColumn("turn", turn)
             .repartition("db").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("db", "turn").parquet(path))
        news.unpersist()
    return write


def run_available(query_builder, checkpoint: str):
    """Start a query over the data available now, wait for it, return it."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query
