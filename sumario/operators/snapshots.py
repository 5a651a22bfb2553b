"""Snapshot databases and their version labels.

Snapshots of one system share a family: the name up to and including its first
'_' (``civ_202301``, ``civ_202302``, ...).  Names order as text, so ``fam_10``
comes before ``fam_9``.  The version label of a snapshot lives in every row of
its ``adju`` table; a request copies a donor's label onto all rows of a target,
the donor defaulting to the previous snapshot of the family.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.scope import contains_text, snapshot_family
from ..sources.tables import bounded_broadcast
from .common import real_databases


def databases_matching_text(catalog: DataFrame, text: str) -> DataFrame:
    """Real databases whose name contains ``text`` (loose matching)."""
    if not text:
        raise ValueError("text must be a non-empty string")
    return (real_databases(catalog).where(contains_text("db", text))
            .select("db", (F.col("db") == F.lit(text)).alias("exact")))


def previous_snapshot(catalog: DataFrame) -> DataFrame:
    """Each snapshot name with its predecessor in the family, by text order.

    A name starting with a family necessarily has that family (its first '_'
    is the family's), so a lag over the family partition is exact.
    """
    snaps = (real_databases(catalog).where(F.instr("db", "_") > 0)
             .withColumn("family", snapshot_family("db")))
    w = Window.partitionBy("family").orderBy("db")
    return snaps.select("db", "family", F.lag("db").over(w).alias("previous_db"))


def current_version(adju: DataFrame) -> DataFrame:
    """Version label per database and whether its table is uniform."""
    return adju.groupBy("db").agg(
        F.min("vers").alias("vers"),
        F.countDistinct("vers").alias("distinct_versions"),
        F.count(F.when(F.col("vers").isNull(), 1)).alias("null_rows"),
        F.count(F.lit(1)).alias("total_rows"))


def _versions_once(adju: DataFrame) -> DataFrame:
    """``current_version`` materialized in the shared checkpoint folder.

    The result has one row per database and is read several times by the
    callers; checkpointing it scans the version table once instead of once
    per use, and cuts the lineage."""
    from ..session import ensure_checkpoint_dir

    ensure_checkpoint_dir(adju.sparkSession)
    return current_version(adju).checkpoint()


def snapshot_version_changes(catalog: DataFrame, adju: DataFrame) -> DataFrame:
    versions = _versions_once(adju).select("db", "vers")
    prev = versions.select(F.col("db").alias("previous_db"), F.col("vers").alias("previous_vers"))
    out = (previous_snapshot(catalog).join(versions, "db", "left")
           .join(prev, "previous_db", "left"))
    a, b = F.col("vers"), F.col("previous_vers")
    changed = (a.isNull() != b.isNull()) | (a.isNotNull() & b.isNotNull() & (a != b))
    return out.select("db", "family", "previous_db", "vers", "previous_vers",
                      F.coalesce(changed, F.lit(False)).alias("changed"))


def version_request_outcomes(requests: DataFrame, adju: DataFrame,
                             catalog: DataFrame) -> DataFrame:
    """Resolve each request to its donor and label, or the reason it fails.

    Donor values are read from ``adju`` as it is, before any request applies.
    The default donor is found by an as-of lookup: requests and snapshots are
    ordered together by name within the family, and the last snapshot
    strictly before a request's target is its previous snapshot.
    """
    versions = _versions_once(adju)
    snaps = (real_databases(catalog).join(versions.select("db"), "db")
             .withColumn("family", snapshot_family("db")))
    req = requests.withColumn("_dup", F.count(F.lit(1)).over(Window.partitionBy("target")))
    named = F.col("donor").isNotNull() & (F.col("donor") != "")
    targets = (req.select("request_id", F.col("target").alias("name"),
                          snapshot_family("target").alias("family"),
                          F.lit(1).alias("kind"), F.lit(None).cast("string").alias("snap"))
               .where(F.col("family") != ""))
    members = snaps.select(F.lit(None).cast("long").alias("request_id"),
                           F.col("db").alias("name"), "family", F.lit(0).alias("kind"),
                           F.col("db").alias("snap"))
    # Targets sort before a snapshot of the same name, so 'strictly before'.
    w = (Window.partitionBy("family").orderBy("name", F.col("kind").desc())
         .rowsBetween(Window.unboundedPreceding, -1))
    previous = (targets.unionByName(members)
                .withColumn("previous", F.last("snap", ignorenulls=True).over(w))
                .where(F.col("kind") == 1).select("request_id", "previous"))
    snap_names = snaps.select(F.col("db").alias("_snap"))
    resolved = (req.join(previous, "request_id", "left")
                .withColumn("donor_db", F.when(named, F.col("donor")).otherwise(F.col("previous")))
                .join(snap_names.withColumnRenamed("_snap", "_target_ok"),
                      F.col("target") == F.col("_target_ok"), "left")
                .join(snap_names.withColumnRenamed("_snap", "_donor_ok"),
                      F.col("donor_db") == F.col("_donor_ok"), "left")
                .join(versions.select(F.col("db").alias("_vdb"),
                                      F.col("vers").alias("_donor_vers"),
                                      F.col("distinct_versions").alias("_donor_versions")),
                      F.col("donor_db") == F.col("_vdb"), "left"))
    status = (F.when(F.col("_target_ok").isNull(), "unknown_target")
               .when(F.col("_dup") > 1, "duplicate_target")
               .when(~named & F.col("previous").isNull(), "no_previous_snapshot")
               .when(named & F.col("_donor_ok").isNull(), "unknown_donor")
               .when(F.coalesce(F.col("_donor_versions"), F.lit(0)) != 1,
                     "ambiguous_donor_version")
               .otherwise("applied"))
    return resolved.select(
        "request_id", "target", "donor_db",
        F.when(status == "applied", F.col("_donor_vers")).alias("new_vers"),
        status.alias("status"))


def propagate_version(adju: DataFrame, outcomes: DataFrame) -> DataFrame:
    """``adju`` with ``vers`` replaced on every row of each applied target.

    Targets are unique among applied requests, so the join never multiplies
    rows; other databases and columns pass through unchanged.
    """
    applied = bounded_broadcast(outcomes.where(F.col("status") == "applied")
                          .select(F.col("target").alias("db"), F.col("new_vers").alias("_new")))
    out = adju.join(applied, "db", "left")
    return out.select("db", "row_id", "modulo",
                      F.when(F.col("_new").isNotNull(), F.col("_new"))
                      .otherwise(F.col("vers")).alias("vers"))
