"""Small helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.scope import in_audit, in_report


def real_databases(catalog: DataFrame) -> DataFrame:
    """Catalog names that are not templates, one row each."""
    return catalog.where(~F.coalesce(F.col("is_template"), F.lit(True))).select("db")


def report_databases(catalog: DataFrame) -> DataFrame:
    return real_databases(catalog).where(in_report("db"))


def audit_databases(catalog: DataFrame) -> DataFrame:
    return real_databases(catalog).where(in_audit("db"))


def names(df: DataFrame, column: str = "db") -> list:
    """Distinct values of a control-table column, for partition pruning.

    Only used on catalog-sized frames (a server's database list)."""
    return sorted(r[0] for r in df.select(column).distinct().collect() if r[0] is not None)


def for_databases(df: DataFrame, dbs: list, column: str = "db") -> DataFrame:
    """Keep rows of the listed databases; the IN list reaches the Parquet scan
    and prunes ``db`` partitions of a partitioned lake table."""
    return df.where(F.col(column).isin(list(dbs)))


def rebalanced_for_write(df: DataFrame, *columns: str) -> DataFrame:
    """Group rows of the same output partition into few write tasks.

    A partitioned write otherwise opens one file per task and partition value,
    which on thousands of tasks is a flood of small files.  The rebalance hint
    shuffles on ``columns``; adaptive execution then splits a partition value
    that holds many rows (a hot database) into tasks of the advisory size and
    merges small ones, so no task gets a whole hot value."""
    return df.hint("rebalance", *columns)
