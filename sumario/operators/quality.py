"""Data-quality profiles of the fleet tables.

Each profile is a single grouped aggregation with conditional counts, so the
classes of a column are counted in one pass over the table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import as_date, is_text_date, is_weekend, text_to_date
from ..sources.tables import FLEET_TABLES, LOOKUPS, bounded_broadcast
from .common import real_databases

DATE_COLUMNS = ("febo", "fepf", "fefi")


def date_quality(hist: DataFrame, as_of) -> DataFrame:
    """Per database and date column: NULL, empty, malformed, future and valid
    values.  Each value is in exactly one class; ``rows`` is their sum.  All
    columns are counted in one pass; only the counts are turned into rows."""
    day = F.lit(as_date(as_of))

    def classes(c: str) -> dict:
        v, valid, parsed = F.col(c), is_text_date(c), text_to_date(c)
        return {"null_count": v.isNull(), "empty_count": v == "",
                "malformed_count": v.isNotNull() & (v != "") & ~valid,
                "future_count": valid & (parsed > day), "valid_count": valid & (parsed <= day)}

    counts = hist.groupBy("db").agg(F.count(F.lit(1)).alias("rows"), *[
        F.struct(F.lit(c).alias("column_name"), *[F.count_if(test).alias(name) for name, test in classes(c).items()])
        .alias(c) for c in DATE_COLUMNS])
    return (counts.select("db", "rows", F.explode(F.array(*DATE_COLUMNS)).alias("c"))
            .select("db", "c.column_name", "rows", *[f"c.{name}" for name in classes("febo")]))


def orphan_references(hist: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """Per database and id column: NULL ids, rows whose id has no lookup row in
    the same database, and the number of such distinct ids.

    ``lookups`` maps 'juzg', 'ties' and 'esta' to their tables.  Rows are
    counted per combination of ids first, so only those counts are turned into
    rows and meet the lookups.
    """
    counts = hist.groupBy("db", *LOOKUPS.values()).agg(F.count(F.lit(1)).alias("_n"))
    ids = (counts.select("db", "_n", F.explode(F.array(*[
        F.struct(F.lit(c).alias("id_column"), F.col(c).alias("id")) for c in LOOKUPS.values()])).alias("p"))
        .groupBy("db", "p.id_column", "p.id").agg(F.sum("_n").alias("_n")))
    known = reduce(DataFrame.unionByName, [
        lookups[table].select("db", F.lit(c).alias("id_column"), F.col(c).alias("id"))
        for table, c in LOOKUPS.items()]).distinct().withColumn("_known", F.lit(True))
    orphan = F.col("id").isNotNull() & F.col("_known").isNull()
    none = F.lit(0).cast("long")
    return (ids.join(known, ["db", "id_column", "id"], "left").groupBy("db", "id_column").agg(
        F.sum(F.when(F.col("id").isNull(), F.col("_n")).otherwise(none)).alias("null_ids"),
        F.sum(F.when(orphan, F.col("_n")).otherwise(none)).alias("orphan_rows"),
        F.count_if(orphan).alias("orphan_ids")))


ROW_IDS = {"hist": "histid", "audiencias": "audiid"}


def repeated_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and database: rows, distinct rows and extra copies.  Rows with
    the same id in a database are copies, so only the ids are shuffled, and a
    busy database is spread over many of them."""
    parts = []
    for name, df in tables.items():
        copies = df.groupBy("db", ROW_IDS[name]).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(copies.groupBy("db").agg(
            F.sum("_n").cast("long").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"))
            .select(F.lit(name).alias("table_name"), "db", "rows", "distinct_rows"))
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("extra_copies", F.col("rows") - F.col("distinct_rows"))


def hearing_quality(audiencias: DataFrame, as_of) -> DataFrame:
    day = F.lit(as_date(as_of))
    t = F.col("created_at")
    return audiencias.groupBy("db").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("audiid").alias("hearings"),
        F.count(F.when(t.isNull(), 1)).alias("null_times"),
        F.count(F.when(F.to_date(t) > day, 1)).alias("future_times"),
        F.count(F.when(is_weekend(F.to_date(t)), 1)).alias("weekend_times"))


def unknown_databases(tables: dict[str, DataFrame], catalog: DataFrame) -> DataFrame:
    """Rows per table and ``db`` whose database is not a real catalog name.

    Counts are taken per (table, db) first; only those few rows meet the
    catalog in the anti-join.
    """
    counts = reduce(DataFrame.unionByName, [
        tables[name].groupBy("db").agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("table_name"), "db", "rows")
        for name in FLEET_TABLES if name in tables])
    known = bounded_broadcast(real_databases(catalog))
    return counts.join(known, counts["db"].eqNullSafe(known["db"]), "left_anti")


def duplicate_labels(lookups: dict[str, DataFrame]) -> DataFrame:
    """Labels that one database's lookup gives to two or more ids."""
    parts = []
    for table, id_col in LOOKUPS.items():
        df = lookups[table].where(F.col("dscr").isNotNull())
        parts.append(df.groupBy("db", "dscr").agg(
            F.sort_array(F.collect_set(F.col(id_col))).alias("ids"))
            .select(F.lit(table).alias("lookup"), "db", "dscr", "ids"))
    out = reduce(DataFrame.unionByName, parts)
    return out.where(F.size("ids") >= 2)
