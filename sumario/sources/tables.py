"""Declared schemas of the fleet tables and a loader for a folder of them.

Each table of a folder is one Parquet dataset named ``<table>.parquet``.  Tables
are always read with their declared schema, so a file that drifted fails fast
instead of changing the types of every report downstream.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, L, I = T.StringType(), T.LongType(), T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


SCHEMAS: dict[str, T.StructType] = {
    # The server's database list.
    "db_catalog": _schema(("db", S), ("is_template", T.BooleanType())),
    # Case history of the 'sae' databases; dates are yyyyMMdd text.
    "hist": _schema(("db", S), ("histid", L), ("causid", L), ("juzgid", I),
                    ("tiesid", I), ("estaid", I), ("febo", S), ("fepf", S),
                    ("fefi", S), ("obse", S)),
    # Lookups, local to a database: court units, filing types, statuses.
    "juzg": _schema(("db", S), ("juzgid", I), ("dscr", S)),
    "ties": _schema(("db", S), ("tiesid", I), ("dscr", S)),
    "esta": _schema(("db", S), ("estaid", I), ("dscr", S)),
    # Hearings of the 'oga' databases, wall-clock times without zone.
    "audiencias": _schema(("db", S), ("audiid", L), ("causid", L), ("tipo", S),
                          ("created_at", T.TimestampNTZType())),
    # Hearings as they came in, delivery by delivery.
    "hearing_deliveries": _schema(("db", S), ("audiid", L), ("causid", L),
                                  ("created_at", T.TimestampNTZType()), ("delivered_on", T.DateType())),
    # Version table of the snapshot databases.
    "adju": _schema(("db", S), ("row_id", L), ("modulo", S), ("vers", S)),
    # Control tables.
    "unit_params": _schema(("db", S), ("unidad", S), ("fecha_implementacion", S)),
    "query_manifest": _schema(("query", S), ("db", S), ("nombre", S)),
    "view_catalog": _schema(("schemaname", S), ("viewname", S), ("viewowner", S),
                            ("definition", S)),
    "version_requests": _schema(("request_id", L), ("target", S), ("donor", S)),
}

# Tables that hold rows of individual databases, in load order.
FLEET_TABLES = ("hist", "juzg", "ties", "esta", "audiencias", "adju")

# Lookup tables with their id column.
LOOKUPS = {"juzg": "juzgid", "ties": "tiesid", "esta": "estaid"}


def table_path(source_dir: str, name: str) -> str:
    return f"{str(source_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one table of a folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))


class Fleet:
    """The tables of one folder, read lazily and at most once per instance.

    ``small(name)`` returns a lookup or control table marked for broadcast once
    its size has been checked against ``broadcast_bytes``; a table above
    the bound is returned unmarked and joins against it shuffle instead.
    """

    def __init__(self, spark: SparkSession, source_dir: str,
                 broadcast_bytes: int | None = None):
        from ..session import ensure_checkpoint_dir

        ensure_checkpoint_dir(spark)
        self.spark = spark
        self.source_dir = source_dir
        self.broadcast_bytes = BROADCAST_BYTES if broadcast_bytes is None else broadcast_bytes
        self._tables: dict[str, DataFrame] = {}
        self._small: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.source_dir, name)
        return self._tables[name]

    def small(self, name: str) -> DataFrame:
        if name not in self._small:
            self._small[name] = bounded_broadcast(self.table(name), self.broadcast_bytes)
        return self._small[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)

    @cached_property
    def real_databases(self) -> DataFrame:
        """Non-template catalog names, one row each."""
        catalog = self.small("db_catalog")
        return catalog.where(~F.coalesce(F.col("is_template"), F.lit(True))).select("db")


# Largest lookup or control table shipped whole to every executor.
BROADCAST_BYTES = 100_000_000


def bounded_broadcast(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast when its values take at most ``max_bytes``.

    They are measured each time, by an action on the small side only, so a
    table that has grown since is noticed.  Above the bound the frame is
    returned as it is and the planner falls back to a shuffle join.
    """
    # Text by its length, and eight bytes a value for numbers and offsets.
    row = sum((F.coalesce(F.octet_length(F.col(f"`{c}`").cast("string")), F.lit(0)) for c in df.columns),
              F.lit(8 * len(df.columns))).cast("long")
    return F.broadcast(df) if (df.agg(F.sum(row)).first()[0] or 0) <= max_bytes else df
