"""Harmonizing lookup labels across the fleet.

The same unit, type or status is spelled differently across databases (case,
accents, spacing, the odd typo).  ``label_variants`` groups spellings with the
same normal form; ``unit_label_groups`` also links normal forms within a small
edit distance and groups them into connected components.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import normal_form
from ..sources.tables import LOOKUPS
from .components import connected_components


def lookup_labels(lookups: dict[str, DataFrame]) -> DataFrame:
    """(lookup, db, dscr) of every non-NULL label of the three lookups."""
    return reduce(DataFrame.unionByName, [
        lookups[t].where(F.col("dscr").isNotNull())
        .select(F.lit(t).alias("lookup"), "db", "dscr") for t in LOOKUPS])


def with_normal_form(labels: DataFrame) -> DataFrame:
    """Add ``normal``, computed once per distinct label."""
    distinct = labels.select("dscr").distinct().withColumn("normal", normal_form("dscr"))
    return labels.join(distinct, "dscr")


def label_variants(lookups: dict[str, DataFrame]) -> DataFrame:
    labelled = with_normal_form(lookup_labels(lookups))
    return (labelled.groupBy("lookup", "normal")
            .agg(F.sort_array(F.collect_set("dscr")).alias("labels"),
                 F.countDistinct("db").alias("databases"))
            .withColumn("variants", F.size("labels").cast("long")))


def param_unit_match(accepted: DataFrame, juzg: DataFrame) -> DataFrame:
    """Each accepted parameter row with an exact-match flag and the labels of
    its database that differ from ``unidad`` only in case, accents or spacing."""
    units = with_normal_form(juzg.where(F.col("dscr").isNotNull()).select("db", "dscr"))
    params = accepted.withColumn("_normal", normal_form("unidad"))
    exact = (units.select("db", F.col("dscr").alias("unidad"), F.lit(True).alias("_found"))
             .distinct())
    near = (params.select("db", "unidad", "_normal")
            .join(units, (params["db"] == units["db"]) & (params["_normal"] == units["normal"])
                  & (params["unidad"] != units["dscr"]))
            .groupBy(params["db"], params["unidad"])
            .agg(F.sort_array(F.collect_set(units["dscr"])).alias("near_matches")))
    out = (params.join(exact, ["db", "unidad"], "left")
           .join(near, ["db", "unidad"], "left"))
    return out.select("db", "unidad", "fecha_implementacion",
                      F.coalesce("_found", F.lit(False)).alias("found"),
                      F.coalesce("near_matches", F.array().cast("array<string>"))
                      .alias("near_matches"))


def _drop_one(s: F.Column) -> F.Column:
    """Every string obtained from ``s`` by deleting exactly one code point."""
    n = F.length(s)
    dropped = F.transform(F.sequence(F.lit(1), n),
                          lambda i: F.concat(F.substr(s, F.lit(1), i - 1), F.substr(s, i + 1, n)))
    return F.when(n > 0, dropped).otherwise(F.array().cast("array<string>"))


def _deletion_variants(col: str, max_deletions: int) -> F.Column:
    """``col`` and every string obtained from it by deleting up to
    ``max_deletions`` code points, without repeats."""
    current = F.array(F.col(col))
    out = current
    for _ in range(max_deletions):
        current = F.array_distinct(F.flatten(F.transform(current, _drop_one)))
        out = F.concat(out, current)
    return F.array_distinct(out)


def label_edges(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Pairs (lookup, a, b) of normal forms that link them into one group.

    Two strings within k edits (insertions, deletions, substitutions) share a
    string reachable from each by at most k deletions, so grouping on shared
    deletion variants finds every such pair without comparing all pairs of
    labels.  When a group's variant is itself a label, every member is within
    k edits of it (delete back to it), so the group is linked as a star around
    that label and its members are not paired; the links between them would
    not change the groups.  Only the members of the other groups are paired,
    and those pairs are checked with ``levenshtein``.
    """
    variants = nodes.select("lookup", "normal",
                            F.explode(_deletion_variants("normal", max_distance)).alias("v"))
    anchors = nodes.select("lookup", F.col("normal").alias("v"), F.lit(True).alias("_anchor"))
    tagged = variants.join(anchors, ["lookup", "v"], "left")
    stars = (tagged.where(F.col("_anchor") & (F.col("normal") != F.col("v")))
             .select("lookup", F.least("v", "normal").alias("a"),
                     F.greatest("v", "normal").alias("b")))
    free = tagged.where(F.col("_anchor").isNull())
    left = free.select("lookup", "v", F.col("normal").alias("a"))
    right = free.select("lookup", "v", F.col("normal").alias("b"))
    checked = (left.join(right, ["lookup", "v"]).where(F.col("a") < F.col("b"))
               .select("lookup", "a", "b").distinct()
               .where(F.levenshtein("a", "b") <= max_distance))
    return stars.unionByName(checked).distinct()


def unit_label_groups(lookups: dict[str, DataFrame], max_distance: int = 2) -> DataFrame:
    """Connected components of normal forms linked by small edit distances."""
    # Materialized once: the normal forms come from a Python UDF and feed
    # both the pair search and every round of the component search.
    nodes = (with_normal_form(lookup_labels(lookups)).select("lookup", "normal")
             .distinct().checkpoint())
    edges = label_edges(nodes, max_distance)
    components = connected_components(
        nodes.select(F.struct("lookup", "normal").alias("id")),
        edges.select(F.struct("lookup", F.col("a").alias("normal")).alias("src"),
                     F.struct("lookup", F.col("b").alias("normal")).alias("dst")))
    sized = components.select(F.col("id.lookup").alias("lookup"),
                              F.col("id.normal").alias("normal"),
                              F.col("component.normal").alias("group_id"))
    sizes = sized.groupBy("lookup", "group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return sized.join(sizes, ["lookup", "group_id"]).select(
        "lookup", "normal", "group_id", "group_size")
