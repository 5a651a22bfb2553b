"""All entries of given cases, from a case history arranged by case.

The history is sorted by database and case before it is stored, so the entries
of a case lie together in one or two files, and most files can be ruled out by
the range of cases they hold.  Bloom filters of the case ids rule out the parts
of files whose range fits by chance.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import SCHEMAS, bounded_broadcast
from .lake import MAX_RECORDS_PER_FILE

# Up to so many cases are named in the scan itself, which then skips what can't
# hold them; more are joined.
NAMED_CASES = 200
# Rows that a file is read or skipped by: a few megabytes each.
ROW_GROUP_BYTES = 8 << 20


def store_by_case(hist: DataFrame, path: str, row_group_bytes: int = ROW_GROUP_BYTES) -> None:
    """Store ``hist`` sorted by case, each (db, histid) once.  Entry ids are
    part of the order, so a case with very many entries is spread over tasks."""
    order = ["db", "causid", "histid"]
    (hist.dropDuplicates(["db", "histid"]).repartitionByRange(*order).sortWithinPartitions(*order)
     .write.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).option("parquet.block.size", row_group_bytes)
     .option("parquet.bloom.filter.enabled#causid", "true").parquet(path))


def entries_of_cases(spark: SparkSession, path: str, requests: DataFrame) -> DataFrame:
    """The stored entries of the cases in ``requests`` (db, causid).  Unknown
    and repeated requests add nothing."""
    stored = spark.read.schema(SCHEMAS["hist"]).parquet(path)
    asked = requests.select("db", "causid").where("db is not null and causid is not null").distinct()
    cases = asked.limit(NAMED_CASES + 1).collect()
    if len(cases) > NAMED_CASES:
        return stored.join(bounded_broadcast(asked), ["db", "causid"], "left_semi").select(*stored.columns)
    named = [(F.col("db") == r.db) & (F.col("causid") == r.causid) for r in cases]
    return stored.where(reduce(or_, named, F.lit(False)))


def case_lookup(spark: SparkSession, path: str, requests: DataFrame, juzg: DataFrame, ties: DataFrame,
                esta: DataFrame) -> DataFrame:
    """The entries of the requested cases with their unit, type and status
    labels, NULL where an id is missing or unknown."""
    found = entries_of_cases(spark, path, requests)
    for lookup, key, label in ((juzg, "juzgid", "unidad"), (ties, "tiesid", "tipo"), (esta, "estaid", "estado")):
        found = found.join(lookup.select("db", key, F.col("dscr").alias(label)), ["db", key], "left")
    return found.select("db", "causid", "histid", "febo", "unidad", "tipo", "estado", "obse")
