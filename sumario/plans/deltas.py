"""What changed between two deliveries of the case history, found through a
hash tree over ranges of keys.

A delivery is stored in ranges of neighbouring ids, with a digest of each range
beside the rows.  Two deliveries are compared from the top: databases with the
same digests are left out, then ranges, and only the rows of ranges that differ
are read and compared.  The changes bring copies of the earlier delivery up to
the later one.

A stored delivery is a table of loads.  An update writes the ranges it touches
to a new load and then logs them; readers take each range from its last logged
load.  So an update that stops half-way is never seen, and can run again.

Every step deals whole ranges to tasks, which a range's bounded number of ids
allows.  A task then has all rows of an id and all that goes into a folder, so
rows move between tasks once to be compared or merged, and not again to be
written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.tables import SCHEMAS, bounded_broadcast
from .lake import MAX_RECORDS_PER_FILE, read_or_none
from .refresh import contents

KEYS = ["db", "histid"]
# Ids of a range: some hundred megabytes of case history.
RANGE_IDS = 1 << 20
RANGE = ["db", "key_range"]
# Up to so many ranges are named in the scan itself, which then skips all other
# folders; more are joined.
NAMED_RANGES = 10_000
_RANGE_TYPES = [T.StructField("db", T.StringType()), T.StructField("key_range", T.LongType())]
LOG_SCHEMA = T.StructType([*_RANGE_TYPES, T.StructField("load", T.StringType()),
                           T.StructField("row_count", T.LongType()), T.StructField("content", T.StringType())])
_ROW_SCHEMA = T.StructType([f for f in SCHEMAS["hist"].fields if f.name != "db"]
                           + [T.StructField("load", T.StringType()), *_RANGE_TYPES])
_VALUES = [c for c in SCHEMAS["hist"].fieldNames() if c not in KEYS]


def stored_ranges(spark: SparkSession, path: str) -> DataFrame:
    """The last log entry of each range of a stored delivery."""
    log = read_or_none(spark, f"{path}/log/*", LOG_SCHEMA)
    log = spark.createDataFrame([], LOG_SCHEMA) if log is None else log
    return (log.withColumn("_place", F.row_number().over(Window.partitionBy(*RANGE).orderBy(F.desc("load"))))
            .where("_place = 1").drop("_place"))


def _by_range(rows: DataFrame, range_ids: int = RANGE_IDS) -> DataFrame:
    """``rows`` with their ``key_range``, the rows of a range in one task."""
    return rows.withColumn("key_range", F.floor(F.col("histid") / range_ids)).repartition(*RANGE)


def _add_load(spark: SparkSession, path: str, ranged: DataFrame, touched: DataFrame | None = None) -> None:
    """Store rows, dealt by range, as a new load; ``touched`` ranges without rows are empty from now on."""
    last = stored_ranges(spark, path).agg(F.max("load")).first()[0]
    # Numbered, so that names sort by age; a stopped run may have used the number.
    load = f"{int(last.split('-')[0]) + 1 if last else 1:08d}-{uuid.uuid4().hex[:8]}"
    (ranged.write.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).option("compression", "zstd")
     .partitionBy(*RANGE).parquet(f"{path}/rows/load={load}"))
    held = _rows(spark, path)
    entries = spark.createDataFrame([], LOG_SCHEMA).drop("load") if held is None else contents(
        held.where(F.col("load") == load).select("key_range", *SCHEMAS["hist"].fieldNames()), *RANGE)
    if touched is not None:
        entries = touched.select(*RANGE).distinct().join(entries, RANGE, "left").withColumns(
            {"row_count": F.coalesce("row_count", F.lit(0)), "content": F.coalesce("content", F.lit(""))})
    entries.withColumn("load", F.lit(load)).select(*LOG_SCHEMA.fieldNames()).coalesce(1).write.parquet(f"{path}/log/{load}")


def _rows(spark: SparkSession, path: str) -> DataFrame | None:
    return read_or_none(spark, f"{path}/rows", _ROW_SCHEMA)


def store_delivery(hist: DataFrame, path: str, range_ids: int = RANGE_IDS) -> None:
    """Store ``hist`` at ``path``, each (db, histid) once."""
    _add_load(hist.sparkSession, path, _by_range(hist, range_ids).dropDuplicates([*RANGE, "histid"]))


def read_delivery(spark: SparkSession, path: str, ranges: DataFrame | None = None) -> DataFrame:
    """The rows of a stored delivery, or of some of its ``ranges`` (db,
    key_range) only."""
    columns, rows = SCHEMAS["hist"].fieldNames(), _rows(spark, path)
    if rows is None:
        return spark.createDataFrame([], SCHEMAS["hist"])
    wanted = stored_ranges(spark, path).where("row_count > 0").select(*RANGE, "load")
    if ranges is not None:
        wanted = wanted.join(ranges.select(*RANGE), RANGE, "left_semi")
    folder = F.concat_ws("/", "load", "db", F.col("key_range").cast("string"))
    folders = [r[0] for r in wanted.select(folder).limit(NAMED_RANGES + 1).collect()]
    if len(folders) <= NAMED_RANGES:
        return rows.where(folder.isin(folders)).select(*columns)
    return rows.join(bounded_broadcast(wanted), [*RANGE, "load"]).select(*columns)


def differing_ranges(spark: SparkSession, before: str, after: str) -> DataFrame:
    """(db, key_range) of the ranges whose rows differ between two stored
    deliveries; only their logs are read."""
    def both(by: list[str], tables: list[DataFrame]) -> DataFrame:
        old, new = (t.select(*by, F.col("content").alias(name)) for t, name in zip(tables, ("_old", "_new")))
        return old.join(new, by, "full").where(~F.col("_old").eqNullSafe(F.col("_new"))).select(*by)

    leaves = [stored_ranges(spark, path).where("row_count > 0") for path in (before, after)]
    tops = [t.groupBy("db").agg(F.bit_xor(F.xxhash64("key_range", "content")).alias("content")) for t in leaves]
    changed = both(["db"], tops)
    return both(RANGE, [t.join(changed, "db", "left_semi") for t in leaves])


def _by_id(ranged: DataFrame, *columns: str) -> DataFrame:
    """One row for each id of rows dealt by range, with the value that each of ``columns`` has."""
    return ranged.groupBy(*RANGE, "histid").agg(*[F.first(c, ignorenulls=True).alias(c) for c in columns])


def delivery_diff(spark: SparkSession, before: str, after: str) -> DataFrame:
    """The rows that differ between two stored deliveries, as (db, histid,
    change, changed_columns, row).

    ``change`` is 'inserted', 'deleted' or 'changed'; ``changed_columns`` names
    the columns whose value changed, and is empty for the others; ``row`` holds
    the new values, and is NULL for deleted rows.
    """
    ranges = differing_ranges(spark, before, after).checkpoint()
    old, new = (read_delivery(spark, path, ranges).select(*KEYS, F.struct(*_VALUES).alias(name))
                for path, name in ((before, "_old"), (after, "row")))
    both = _by_id(_by_range(old.unionByName(new, allowMissingColumns=True)), "_old", "row")

    def differs(column: str) -> Column:
        return F.when(~F.col(f"_old.{column}").eqNullSafe(F.col(f"row.{column}")), F.lit(column))

    both = both.withColumn("_differing", F.array_compact(F.array(*map(differs, sorted(_VALUES)))))
    change = (F.when(F.col("_old").isNull(), "inserted").when(F.col("row").isNull(), "deleted")
               .when(F.size("_differing") > 0, "changed"))
    return (both.withColumn("change", change).where("change is not null")
            .withColumn("changed_columns", F.when(F.col("change") == "changed", F.col("_differing"))
                        .otherwise(F.array().cast("array<string>")))
            .select(*KEYS, "change", "changed_columns", "row"))


def apply_changes(changes: DataFrame, path: str, range_ids: int = RANGE_IDS) -> None:
    """Bring the stored delivery at ``path`` up to date with ``changes``, as
    ``delivery_diff`` gives them; only ranges with changes are written.
    Applying the same changes again leaves the same rows."""
    spark = changes.sparkSession
    touched = changes.select("db", F.floor(F.col("histid") / range_ids).alias("key_range")).distinct().checkpoint()
    held = read_delivery(spark, path, touched).select(*KEYS, F.struct(*_VALUES).alias("_old"))
    merged = _by_id(_by_range(held.unionByName(changes.select(*KEYS, "change", "row"), allowMissingColumns=True), range_ids),
                    "_old", "change", "row")
    rows = (merged.where("change is null or change <> 'deleted'")
            .select(*RANGE, "histid", F.coalesce("row", "_old").alias("row")).select(*RANGE, "histid", "row.*"))
    _add_load(spark, path, rows, touched)
