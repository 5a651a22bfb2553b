"""Reading the fleet straight from its PostgreSQL servers over JDBC.

These readers are for deployments where the fleet has not been copied to the
lake yet.  They need the PostgreSQL JDBC driver on the Spark classpath; the
caller passes the connection properties (user, password, driver).  Every
table is tagged with the database it came from, so the operators of this
package work on the result unchanged.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CATALOG_QUERY = "SELECT datname AS db, datistemplate AS is_template FROM pg_database"
VIEWS_QUERY = ("SELECT schemaname, viewname, viewowner, definition FROM pg_views "
               "WHERE schemaname NOT IN ('pg_catalog', 'information_schema')")


def read_query(spark: SparkSession, url: str, query: str, properties: dict) -> DataFrame:
    """Run a query on the server and read its rows (pushes the whole query)."""
    return spark.read.format("jdbc").options(url=url, query=query, **properties).load()


def list_databases(spark: SparkSession, url: str, properties: dict) -> DataFrame:
    """The server's database list, shaped like the ``db_catalog`` table."""
    return read_query(spark, url, CATALOG_QUERY, properties)


def list_views(spark: SparkSession, url: str, properties: dict) -> DataFrame:
    """User views of one database, shaped like the ``view_catalog`` table."""
    return read_query(spark, url, VIEWS_QUERY, properties)


def read_table(spark: SparkSession, url: str, table: str, properties: dict,
               partition_column: str | None = None, lower_bound: int | None = None,
               upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read one relation; with a numeric ``partition_column`` and bounds, the
    read is split into ``num_partitions`` range queries run in parallel
    (``num_partitions`` also caps the connections opened)."""
    reader = spark.read.format("jdbc").options(url=url, dbtable=table, **properties)
    if partition_column:
        reader = reader.options(partitionColumn=partition_column, lowerBound=str(lower_bound),
                                upperBound=str(upper_bound), numPartitions=str(num_partitions))
    return reader.load()


def read_fleet_table(spark: SparkSession, url_of: Callable[[str], str], table: str,
                     dbs: list[str], properties: dict, **partitioning) -> DataFrame:
    """The same table read from many databases, each row tagged with ``db``.

    ``url_of`` maps a database name to its JDBC URL.
    """
    parts = [read_table(spark, url_of(db), table, properties, **partitioning)
             .select(F.lit(db).alias("db"), "*") for db in dbs]
    if not parts:
        raise ValueError("no databases to read")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
