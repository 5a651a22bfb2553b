"""Alerts for databases that miss deliveries.

Other databases' rows show that a delivery came, so a silent one is noticed
without a row of its own.  The stream keeps which database came with which
delivery, a few rows each time, and logs every alert with the batch that raised
it: a batch that is replayed after a stop replaces its own entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .io import read_batch_log, run_available, stream_table

PRESENCE_SCHEMA = T.StructType([T.StructField("db", T.StringType()), T.StructField("delivered_on", T.DateType())])
ALERT_SCHEMA = T.StructType([T.StructField("db", T.StringType()), T.StructField("last_delivery", T.DateType()),
                             T.StructField("raised_on", T.DateType())])
MISSED = 2


def silences(presence: DataFrame, missed: int = MISSED) -> DataFrame:
    """Runs of at least ``missed`` deliveries without a database that came
    before, as (db, last_delivery, raised_on, resumed_on).

    ``presence`` (db, delivered_on) may repeat rows.  ``raised_on`` is the
    delivery that completes the silence, and ``resumed_on`` the one that ends
    it, NULL while it lasts.
    """
    came = presence.distinct()
    # One row for each delivery there has been.
    ahead = Window.orderBy("delivered_on")
    days = came.select("delivered_on").distinct().select(
        "delivered_on", F.lead("delivered_on", missed).over(ahead).alias("raised_on"))
    following = F.lead("delivered_on").over(Window.partitionBy("db").orderBy("delivered_on"))
    return (came.withColumn("resumed_on", following).join(days, "delivered_on")
            .where(F.col("raised_on").isNotNull() & (F.col("resumed_on").isNull() | (F.col("resumed_on") > F.col("raised_on"))))
            .select("db", F.col("delivered_on").alias("last_delivery"), "raised_on", "resumed_on"))


def silence_alerts(spark: SparkSession, folder: str, root: str, missed: int = MISSED,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in the deliveries that arrived in ``folder`` and return all alerts
    so far, each with the delivery in which its database came back, if it did.

    Deliveries arrive in order, each within one batch.  An alert is raised once
    for each silence, in the batch that completes it.
    """
    presence, alerts = f"{root}/presence", f"{root}/alerts"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        # A few rows: the databases of each delivery in the batch.
        batch.select(*PRESENCE_SCHEMA.fieldNames()).distinct().coalesce(1).write.mode("overwrite").parquet(
            f"{presence}/batch_id={batch_id}")
        known = read_batch_log(session, presence, PRESENCE_SCHEMA).where(F.col("batch_id") <= batch_id)
        new = known.where(F.col("batch_id") == batch_id).select(F.col("delivered_on").alias("raised_on")).distinct()
        (silences(known, missed).join(new, "raised_on", "left_semi").select(*ALERT_SCHEMA.fieldNames())
         .coalesce(1).write.mode("overwrite").parquet(f"{alerts}/batch_id={batch_id}"))

    run_available(stream_table(spark, folder, "hearing_deliveries", max_files_per_trigger)
                  .writeStream.foreachBatch(on_batch), f"{root}/checkpoint")
    ends = silences(read_batch_log(spark, presence, PRESENCE_SCHEMA), missed).select("db", "raised_on", "resumed_on")
    return read_batch_log(spark, alerts, ALERT_SCHEMA).drop("batch_id").join(ends, ["db", "raised_on"], "left").select(
        "db", "last_delivery", "raised_on", "resumed_on")
