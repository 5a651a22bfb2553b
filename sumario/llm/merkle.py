"""A Merkle manifest of a dataset: one digest for all rows, a proof for each.

Every row is a leaf.  The leaves of a group, in the order of their ids, are
folded pair by pair into a subroot, and the subroots into the root.  The proof
of a row holds the siblings on its way up, so anyone with the root can check a
single row.

The trees are processed forward in time: nodes are numbered so that children
come before their parents, and a node sends its digest ahead, addressed to its
parent, through a queue ordered by these numbers.  A reversed sweep hands down
the proofs.  The queue is external: between passes, Spark's sorted shuffle holds
the digests and deals them out in blocks of neighbours, so a task holds the few
thousand nodes below one ancestor, and each pass leaves that ancestor only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from heapq import heappop, heappush

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import stored

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
# Levels that one pass climbs: its blocks hold 4,096 nodes.
LEVELS = 12
# Where a node stands among its siblings in a step of a proof.
_SELF = "*"


def leaf_digest(*values: Column) -> Column:
    """The digest of a row: SHA-256, in lower-case hexadecimal, of each value
    as its length in bytes, a colon and its text, or a hyphen for NULL."""
    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, values)), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof; the row is unaltered if
    it equals the manifest's."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.replace(step, F.lit(_SELF), digest), 256))


def siblings(proof: Column) -> Column:
    """All siblings of a proof in one text, level by level."""
    return F.replace(F.array_join(proof, ""), F.lit(_SELF), F.lit(""))


def climbed(digests: Sequence[str], levels: int) -> tuple[str, list[list[str]]]:
    """The digest ``levels`` above neighbouring nodes, and the steps that lead
    there from each of them."""
    if levels == 0:
        return digests[0], [[]]
    # Messages: the level and number of the node addressed, the sender's number
    # and digest.  In this order, a node has all its messages when its turn comes.
    queue, families = [(1, place >> 1, place, digest) for place, digest in enumerate(digests)], []
    while queue:
        level, node, *first = heappop(queue)
        children = [first]
        while queue and queue[0][:2] == (level, node):
            children.append(heappop(queue)[2:])
        digest = hashlib.sha256("".join(child for _, child in children).encode()).hexdigest()
        families.append((level, node, children))
        if level < levels:
            heappush(queue, (level + 1, node >> 1, node, digest))
    proofs = {(levels, 0): []}
    for level, node, children in reversed(families):
        above, parts = proofs.pop((level, node)), [child for _, child in children]
        for at, (place, _) in enumerate(children):
            proofs[level - 1, place] = ["".join([*parts[:at], _SELF, *parts[at + 1:]]), *above]
    return digest, [proofs[0, place] for place in range(len(digests))]


def _blocks(nodes: int, levels: int) -> int:
    return (nodes + (1 << levels) - 1) >> levels


def _climb(levels: int):
    """Climb one block of a tree: a row for each node with its proof so far,
    and one for the ancestor."""
    def climb(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        size, first = int(rows["size"].iloc[0]), int(rows["place"].iloc[0])
        top, proofs = climbed(rows["digest"].tolist(), min((size - 1).bit_length(), levels))
        return pd.DataFrame({"tree": rows["tree"].iloc[0], "place": [*rows["place"], first >> levels],
                             "digest": [None] * len(rows) + [top], "proof": [*proofs, None], "size": _blocks(size, levels)})

    return climb


def _numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Store ``rows`` (tree, ...) with ``place``, from 0 in each tree in the
    given order, and ``size``, the rows of the tree.

    Rows are sorted across tasks; only the counts per task and tree are summed
    up, so a tree that holds most rows is numbered by many tasks.
    """
    # Equal rows may stand in any order; their number lets them be split.
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = ["tree", *order, "_number"]
    ordered = stored(rows.withColumn("_number", F.monotonically_increasing_id())
                     .repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
                     .drop("_number").withColumn("_at", F.monotonically_increasing_id())
                     .withColumn("_part", F.shiftright("_at", 33)), "ordered")
    runs = ordered.groupBy("tree", "_part").agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = runs.select("tree", "_part", F.sum("_rows").over(tree).alias("size"),
                          (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_offset"))
    return (ordered.join(offsets, ["tree", "_part"]).withColumn("place", F.col("_at") + F.col("_offset"))
            .drop("_at", "_part", "_offset"))


def _folded(nodes: DataFrame, levels: int) -> tuple[DataFrame, DataFrame]:
    """Fold the trees of ``nodes`` (tree, place, size, digest): the root of each
    as (tree, digest), and (tree, place, proof) of each node."""
    passes, largest = [], nodes.agg(F.max("size")).first()[0] or 0
    while True:
        block = F.shiftright("place", levels)
        done = stored(nodes.select("tree", "place", "size", "digest").groupBy("tree", block).applyInPandas(
            _climb(levels), "tree string, place bigint, digest string, proof array<string>, size bigint"), "nodes")
        passes.append(done.where("proof is not null").select("tree", "place", "proof"))
        nodes = done.where("proof is null")
        if largest <= 1 << levels:
            break
        largest = _blocks(largest, levels)
    proofs = passes.pop()
    while passes:
        above = proofs.select("tree", F.col("place").alias("_block"), F.col("proof").alias("_above"))
        proofs = (passes.pop().withColumn("_block", F.shiftright("place", levels)).join(above, ["tree", "_block"])
                  .select("tree", "place", F.concat("proof", "_above").alias("proof")))
    return nodes.select("tree", "digest"), proofs


def merkle_manifest(documents: DataFrame, columns: Sequence[str] = COLUMNS, group: str = "lang",
                    order: str = "doc_id", keep: Sequence[str] = ("doc_id",), levels: int = LEVELS) -> DataFrame:
    """The manifest of ``documents``: one row for each, with the columns to
    ``keep``, its ``leaf``, the ``subroot`` of its ``group``, the ``root`` of
    the whole table and its ``proof``.

    Leaves cover ``columns``, other columns don't count.  Groups come in the
    order of their UTF-8 bytes, NULL first, and the leaves of a group by
    ``order``, NULL first, then by digest.  Two neighbours make a node; the last
    one of an odd number makes a node alone.  A step of a proof holds the
    sibling beside a ``*`` that marks the node's own place.  A pass over the
    trees climbs ``levels``; the result doesn't depend on it.  Repeated rows are
    leaves each; an empty table has no rows and no root.
    """
    rows = documents.select(
        # A mark before the name keeps NULL apart from any text, and first.
        F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit("-")).alias("tree"),
        F.col(f"`{order}`").alias("_order"), leaf_digest(*[F.col(f"`{c}`") for c in columns]).alias("digest"),
        F.struct(*[F.col(f"`{c}`") for c in keep]).alias("_row"))
    leaves = _numbered(rows, ["_order", "digest"])
    subroots, proofs = _folded(leaves, levels)
    tops = _numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("_group"), "digest"), ["_group"])
    root, group_proofs = _folded(tops, levels)
    groups = (tops.join(group_proofs, ["tree", "place"]).join(root.withColumnRenamed("digest", "root"), "tree")
              .select(F.col("_group").alias("tree"), F.col("digest").alias("subroot"), "root", F.col("proof").alias("_above")))
    return (leaves.join(proofs, ["tree", "place"]).join(groups, "tree")
            .select("_row.*", F.col("digest").alias("leaf"), "subroot", "root", F.concat("proof", "_above").alias("proof")))
