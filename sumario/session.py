"""Session construction and the shared work folder.

Jobs that write (lake tables, exports, streaming sinks and checkpoints) place
their output under one shared folder.  On a cluster that folder is the one the
cluster names in ``spark.checkpoint.dir``; a local session without that setting
gets a fresh temporary folder, which is only acceptable on a single machine.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
OUTPUT_CONF = "spark.sumario.output.dir"

# Settings every session of the library should run with.  Adaptive execution
# re-plans joins and coalesces shuffle partitions from runtime statistics and
# splits skewed join partitions; dynamic partition overwrite lets a job replace
# only the database partitions it produced.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "sumario", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the library's defaults; explicit ``conf`` wins."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, registering it with the context.

    The folder comes from ``spark.checkpoint.dir``.  Only a local session may
    fall back to a new temporary folder when the setting is missing.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; a cluster needs a shared folder")
        configured = tempfile.mkdtemp(prefix="sumario-checkpoint-")
        spark.conf.set(CHECKPOINT_CONF, configured)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables and exports."""
    explicit = spark.conf.get(OUTPUT_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    return ensure_checkpoint_dir(spark).rstrip("/") + "/sumario"


def source_key(source_dir: str) -> str:
    """Short stable name for an input folder, so reruns over the same input
    find the same output and checkpoint folders."""
    normal = os.path.normpath(str(source_dir))
    return hashlib.sha1(normal.encode("utf-8")).hexdigest()[:12]


def job_dir(spark: SparkSession, job: str, source_dir: str) -> str:
    """Stable output folder of one job over one input folder."""
    return f"{output_root(spark)}/{job}/{source_key(source_dir)}"


def new_run_id() -> str:
    """Unique, time-ordered name of one job run."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


def run_dir(spark: SparkSession, job: str, source_dir: str) -> str:
    """Fresh output folder for one run of a job, so a delivery never replaces
    files that an earlier run wrote."""
    return f"{job_dir(spark, job, source_dir)}/runs/{new_run_id()}"
