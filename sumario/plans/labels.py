"""Jobs harmonizing lookup labels across the fleet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import filings, labels
from ..sources.tables import LOOKUPS, Fleet
from . import defaults


def label_variants_job(spark: SparkSession, source_dir: str) -> DataFrame:
    f = Fleet(spark, source_dir)
    return labels.label_variants({t: f.small(t) for t in LOOKUPS})


def unit_label_groups_job(spark: SparkSession, source_dir: str,
                          max_distance: int = defaults.LABEL_MAX_DISTANCE) -> DataFrame:
    f = Fleet(spark, source_dir)
    return labels.unit_label_groups({t: f.small(t) for t in LOOKUPS}, max_distance)


def param_unit_match_job(spark: SparkSession, source_dir: str) -> DataFrame:
    f = Fleet(spark, source_dir)
    accepted = filings.accepted_parameters(f.small("unit_params"), f.small("db_catalog"))
    return labels.param_unit_match(accepted, f.small("juzg"))
