"""Delivering the filings report as a bundle.

Layout of a delivery folder:

* ``rejects``   -- parameter rows not run, each with its reason (';' CSV);
* ``members``   -- one ';' UTF-8 CSV with header per requested (db, unidad),
  written in one job partitioned by ``member_db`` and ``member_unit``
  (header-only files for members without rows);
* ``merged``    -- every report row (Parquet, typed) and ``merged_csv``;
* ``metadata``  -- the accepted parameter rows behind the results;
* ``index``     -- one row per member (name, display label, row count).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import filings as op
from ..operators.common import rebalanced_for_write
from ..session import run_dir
from ..sources.csv_files import SEPARATOR, UTF8, csv_ready, write_csv
from ..sources.tables import Fleet

LABEL_LENGTH = 31


def deliver_filings_report(fleet: Fleet, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Run the filings report and write its bundle; returns (report, index)."""
    spark = fleet.spark
    reasons = op.parameter_reasons(fleet.small("unit_params"), fleet.small("db_catalog"))
    write_csv(reasons.where(F.col("reason").isNotNull()), f"{out_dir}/rejects", single_file=True)
    accepted = reasons.where(F.col("reason").isNull()).drop("reason")
    accepted.write.parquet(f"{out_dir}/metadata_parquet")
    accepted = spark.read.parquet(f"{out_dir}/metadata_parquet")
    write_csv(accepted, f"{out_dir}/metadata", single_file=True)

    report = op.filings_report(fleet.hist, fleet.small("ties"), fleet.small("esta"),
                               fleet.small("juzg"), accepted)
    report.write.parquet(f"{out_dir}/merged")
    report = spark.read.parquet(f"{out_dir}/merged")
    write_csv(report, f"{out_dir}/merged_csv")

    members = report.select(F.col("db").alias("member_db"), F.col("unidad").alias("member_unit"),
                            "*")
    (rebalanced_for_write(csv_ready(members), "member_db", "member_unit").write
     .partitionBy("member_db", "member_unit")
     .options(sep=SEPARATOR, header="true", quote='"', escape='"', encoding=UTF8,
              ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
     .csv(f"{out_dir}/members"))

    counts = report.groupBy("db", "unidad").agg(F.count(F.lit(1)).alias("row_count"))
    per_member = (accepted.select("db", "unidad").join(counts, ["db", "unidad"], "left")
                  .select("db", "unidad", F.concat_ws("/", "db", "unidad").alias("name"),
                          F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count")))
    _write_header_only_members(per_member.where(F.col("row_count") == 0), report.columns,
                               f"{out_dir}/members")
    # Accepted (db, unidad) pairs are unique, so the members' counts add up to
    # the merged result and their number is the metadata's row count.
    totals = per_member.agg(F.sum("row_count").alias("merged"), F.count(F.lit(1)).alias("metadata"))
    totals = totals.select(F.inline(F.array(
        F.struct(F.lit("merged").alias("name"), F.coalesce("merged", F.lit(0)).cast("long").alias("row_count")),
        F.struct(F.lit("metadata").alias("name"), F.col("metadata").cast("long").alias("row_count")))))
    index = (per_member.select("name", "row_count").unionByName(totals)
             .select("name", F.substring("name", 1, LABEL_LENGTH).alias("label"), "row_count"))
    index.write.parquet(f"{out_dir}/index")
    return report, spark.read.parquet(f"{out_dir}/index")


def _write_header_only_members(empty: DataFrame, columns: list[str], members_dir: str) -> None:
    """Give every member without rows its CSV file holding just the header, in
    one job: each empty member contributes one line, the header text, written
    unquoted into its own partition folder beside the other members."""
    header = SEPARATOR.join(columns)
    lines = empty.select(F.col("db").alias("member_db"), F.col("unidad").alias("member_unit"),
                         F.lit(header).alias("line"))
    (rebalanced_for_write(lines, "member_db", "member_unit").write.mode("append")
     .partitionBy("member_db", "member_unit")
     .options(header="false", quote="", encoding=UTF8).csv(members_dir))


def filings_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The filings report, delivered as a bundle; returns the report rows."""
    report, _ = deliver_filings_report(Fleet(spark, source_dir),
                                       run_dir(spark, "filings_report", source_dir))
    return report


def report_bundle_index_job(spark: SparkSession, source_dir: str) -> DataFrame:
    _, index = deliver_filings_report(Fleet(spark, source_dir),
                                      run_dir(spark, "report_bundle_index", source_dir))
    return index
