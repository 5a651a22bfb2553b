"""Helpers that several corpus operators share."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir

TEXTS_AT_ONCE = 500
# A word is a run of characters other than ASCII white space.
SPACES = " \t\n\x0b\x0c\r"
WORD = f"[^{SPACES}]+"


def read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{str(source_dir).rstrip('/')}/{table}.parquet")


def with_row(documents: DataFrame, *columns: str) -> DataFrame:
    """``columns`` beside the whole row as ``_row``, which extra columns of any
    name can't disturb."""
    return documents.select(*columns, F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("_row"))


def few_at_once(documents: DataFrame) -> DataFrame:
    """``documents``, of which the session from now on hands a few hundred at a
    time to Python: texts are long, and workers share an executor's memory."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    conf = documents.sparkSession.conf
    conf.set(key, min(int(conf.get(key)), TEXTS_AT_ONCE) if int(conf.get(key)) > 0 else TEXTS_AT_ONCE)
    return documents


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder beside the shared checkpoints and read
    it back, so later steps neither recompute it nor depend on executors that
    may be lost."""
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/corpus/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def block_of(order: Sequence[str], blocks: int = 1024) -> Column:
    return F.pmod(F.xxhash64(*order), F.lit(blocks)).cast("int")


def running_total(rows: DataFrame, group: Sequence[str], order: Sequence[str], value: str,
                  into: str, blocks: int = 1024) -> DataFrame:
    """Add ``into``: the total of ``value`` over the rows that come earlier in
    the same group.

    The rows of a group are dealt into ``blocks`` by a hash of the ``order``
    columns and come in the order of their block, then of ``order``.  Only the
    block totals are summed across a group, so a group that holds most of the
    table is still handled by many tasks.  NULL is a group of its own.  Rows
    equal in all ``order`` columns may swap places.
    """
    keys = [f"_key{i}" for i in range(len(group))] + ["_block"]
    # A struct compares equal to itself when it holds NULL, a bare column doesn't.
    dealt = rows.withColumns(
        {f"_key{i}": F.struct(F.col(g)) for i, g in enumerate(group)}
        | {"_block": block_of(order, blocks)})
    totals = dealt.groupBy(*keys).agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(*keys[:-1]).orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (dealt.withColumn("_within", F.coalesce(F.sum(value).over(within), F.lit(0)))
            .join(offsets, keys)
            .withColumn(into, F.col("_offset") + F.col("_within"))
            .drop(*keys, "_within", "_offset"))


def whole_groups(batches: Iterable[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Regroup the batches of a partition that is sorted by ``key``, so that no
    key is spread over two of the frames."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        keys = batch[key].to_numpy()
        if held and held[-1][key].iloc[-1] != keys[0]:
            yield pd.concat(held, ignore_index=True)
            held = []
        cut = len(keys) - int((keys[::-1] != keys[-1]).argmax()) if (keys != keys[-1]).any() else 0
        if cut:
            yield pd.concat([*held, batch.iloc[:cut]], ignore_index=True)
            held = []
        held.append(batch.iloc[cut:])
    if held:
        yield pd.concat(held, ignore_index=True)
