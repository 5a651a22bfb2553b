"""Shards of near-equal bytes over a fixed number of virtual slots.

Every record hashes to one of some thousand slots, for ever.  A small map says
which shard holds which slot.  Rebalancing, or adding a shard, edits the map
and leaves the hash alone, so only the records of the moved slots move.  Each
edit is a new version of the map; the versions are kept in one table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..plans.lake import read_or_none
from ..session import job_dir, new_run_id
from .common import read, running_total, stored

SLOTS = 4096
SHARDS = 8
TOLERANCE = 0.001


def virtual_slot(key: str, slots: int = SLOTS) -> Column:
    """The slot of a record: decided by its key alone; NULL keys share one."""
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def first_map(spark: SparkSession, shards: int = SHARDS, slots: int = SLOTS) -> DataFrame:
    """Version 1 of a map: the slots dealt to the shards in turn."""
    slot = F.col("id").cast("int")
    return spark.range(slots).select(F.lit(1).alias("version"), slot.alias("virtual_slot"),
                                     (slot % shards).alias("shard"))


def rebalanced(slot_map: DataFrame, slot_bytes: DataFrame, shards: int = SHARDS, tolerance: float = TOLERANCE) -> DataFrame:
    """The next version of ``slot_map`` (version, virtual_slot, shard), with
    near-equal bytes in each of ``shards`` shards.

    ``slot_bytes`` (virtual_slot, bytes) may lack empty slots.  A shard keeps
    its largest slots up to an equal share and a ``tolerance`` more, so nothing
    moves while the shards are near equal, and at least the largest.  The slots beyond it, and those of
    shards that no longer exist, go one by one, largest first, to the shard
    that then has least.  Both tables hold one row per slot, so a single task
    can hold them at any volume of data.
    """
    sized = (slot_map.join(slot_bytes, "virtual_slot", "left")
             .withColumn("bytes", F.coalesce("bytes", F.lit(0)).cast("double")))
    largest_first = Window.partitionBy("shard").orderBy(F.desc("bytes"), "virtual_slot")
    share = F.sum("bytes").over(Window.partitionBy()) / shards
    earlier = F.coalesce(F.sum("bytes").over(largest_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    # A slot larger than a share stays too, if the shard has no other.
    kept = ((F.col("shard") < shards)
            & ((earlier == 0) | (earlier + F.col("bytes") <= F.col("share") * (1 + tolerance))))
    marked = sized.withColumn("share", share).withColumn("kept", kept)
    all_slots = marked.agg(
        F.max("version").alias("version"),
        F.collect_list(F.when(F.col("kept"), F.struct("virtual_slot", "shard", "bytes"))).alias("kept"),
        F.sort_array(F.collect_list(F.when(~F.col("kept"), F.struct((-F.col("bytes")).alias("less"), "virtual_slot"))))
        .alias("moved"))
    numbers = F.sequence(F.lit(0), F.lit(shards - 1))
    loads = F.transform(numbers, lambda s: F.aggregate(
        F.filter("kept", lambda k: k["shard"] == s), F.lit(0.0), lambda total, k: total + k["bytes"]))
    start = F.struct(loads.alias("loads"), F.array().cast("array<int>").alias("to"))

    def place(state: Column, slot: Column) -> Column:
        least = F.array_position(state["loads"], F.array_min(state["loads"])).cast("int") - 1
        return F.struct(
            F.transform(state["loads"], lambda load, s: F.when(s == least, load - slot["less"]).otherwise(load))
            .alias("loads"),
            F.concat(state["to"], F.array(least)).alias("to"))

    placed = F.aggregate("moved", start, place, lambda state: state["to"])
    again = F.zip_with("moved", placed, lambda slot, to: F.struct(slot["virtual_slot"], to.alias("shard")))
    stay = F.transform("kept", lambda k: F.struct(k["virtual_slot"], k["shard"]))
    return (all_slots.where(F.col("version").isNotNull())
            .select((F.col("version") + 1).alias("version"), F.explode(F.concat(stay, again)).alias("s"))
            .select("version", F.col("s.virtual_slot").alias("virtual_slot"), F.col("s.shard").alias("shard")))


def sharded(documents: DataFrame, slot_map: DataFrame | None = None, shards: int = SHARDS,
            slots: int = SLOTS) -> tuple[DataFrame, DataFrame]:
    """Put ``documents`` (doc_id, text, ...) into shards of near-equal bytes.

    Returns the placed records (doc_id, size, text_crc32, virtual_slot, shard)
    and the table of map versions, ending with the one in force.  The size is
    the text's UTF-8 bytes plus 1.  A NULL text has none and the checksum of an
    empty one; records without a key share a slot; repeated rows count each
    time; an empty table gives an empty result and an evenly dealt map.
    """
    spark = documents.sparkSession
    text = F.coalesce("text", F.lit("")).cast("binary")
    records = stored(documents.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        virtual_slot("doc_id", slots).alias("virtual_slot")), "records")
    versions = first_map(spark, shards, slots) if slot_map is None else slot_map
    latest = versions.where(F.col("version") == F.lit(versions.agg(F.max("version")).first()[0]))
    slot_bytes = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"))
    versions = stored(versions.unionByName(rebalanced(latest, slot_bytes, shards)), "slot-map")
    in_force = versions.where(F.col("version") == F.lit(versions.agg(F.max("version")).first()[0]))
    # One row per slot: a fixed number, whatever the volume of data.
    return records.join(F.broadcast(in_force.drop("version")), "virtual_slot"), versions


def byte_shards_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its shard and its place (``slot``) in that shard.

    The map is kept in a folder for each source, and the next run goes on from
    its last version.
    """
    maps, schema = job_dir(spark, "slot_maps", source_dir), "version int, virtual_slot int, shard int"
    kept = read_or_none(spark, maps + "/*", schema)
    placed, versions = sharded(read(spark, source_dir, "documents"), kept)
    latest, before = (v.where(F.col("version") == F.lit(v.agg(F.max("version")).first()[0])).drop("version") if v is not None else None
                      for v in (versions, kept))
    if before is None or latest.exceptAll(before).count():
        # One file, so that a version shows as a whole or not at all.
        (versions.withColumn("_last", F.max("version").over(Window.partitionBy())).where("version = _last").drop("_last")
         .coalesce(1).write.parquet(f"{maps}/{new_run_id()}"))
    numbered = running_total(placed.withColumn("_one", F.lit(1)), ["shard"],
                             ["doc_id", "text_crc32", "size"], "_one", "slot")
    return numbered.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                           F.col("slot").cast("long").alias("slot"),
                           F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
