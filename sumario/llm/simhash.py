"""Near duplicates by SimHash, found by joining binary tries with themselves.

A fingerprint is a path through a binary trie.  Two nodes of one depth are
visited together: their children pair up, a pair that turns different ways has
one more differing bit, and a pair beyond its error budget is dropped with all
that hangs below it.

The budget grows with the depth.  Read two fingerprints of 8 bytes as rings: if
they differ in at most k bits, then from some byte on, every run of n bytes
differs in at most n * k / 8 of them.  So each fingerprint enters 8 tries, one
for each byte to start from.  With 4 errors or so the first byte must be equal,
which also cuts the tries into parts that tasks handle by themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.components import connected_components
from .common import read, stored, whole_groups

SHINGLE = 4
SEED = 42
ERRORS = 4
_BYTES, _BITS = 8, 64
# Hashes whose bits are counted at once, and pairs of nodes visited at once.
_HASHES_AT_ONCE = 1 << 16
_NODES_AT_ONCE = 1 << 19
# Nodes with no more pairs of leaves than this are compared leaf by leaf.
_FEW = 64
# Parts of a trie with more leaves are cut once more, by their second byte.
PART = 1 << 18


def fingerprint(text: bytes | None, shingle: int = SHINGLE) -> int:
    """The SimHash of a UTF-8 text: a bit is 1 if it is set in the hashes of
    more than half of the shingles.  Only the letters A to Z are lower-cased."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    line, lengths = b" ".join(words), np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts, last = (ends - lengths).tolist(), min(shingle, len(words)) - 1
    ends, counts = ends[last:].tolist(), np.zeros(_BITS, dtype=np.int64)
    for at in range(0, len(ends), _HASHES_AT_ONCE):
        some = ends[at:at + _HASHES_AT_ONCE]
        hashes = np.array([xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in zip(starts[at:], some)], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, _BITS)
        counts += np.add.reduce(bits, axis=0, dtype=np.uint32)
    return int(np.packbits(counts * 2 > len(ends), bitorder="little").view("<i8")[0])


def _tied(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``roots`` (the least member of each leaf's group), with the groups of
    each ``a`` and ``b`` made one."""
    while True:
        one, other = roots[a], roots[b]
        apart = one != other
        if not apart.any():
            return roots
        a, b, one, other = a[apart], b[apart], one[apart], other[apart]
        np.minimum.at(roots, np.maximum(one, other), np.minimum(one, other))
        while not np.array_equal(above := roots[roots], roots):
            roots = above


def _near_leaves(leaves: np.ndarray, nodes: np.ndarray, errors: int) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of leaves below pairs of nodes that differ in few enough bits."""
    a, a_end, b, b_end, _ = nodes
    width = b_end - b
    count = (a_end - a) * width
    at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    width = np.repeat(width, count)
    one, other = np.repeat(a, count) + at // width, np.repeat(b, count) + at % width
    near = np.bitwise_count(leaves[one] ^ leaves[other]) <= errors
    return one[near], other[near]


def trie_groups(leaves: np.ndarray, nodes: np.ndarray, depth: int, errors: int = ERRORS) -> np.ndarray:
    """For each of ``leaves``, sorted 64-bit values, the first one that hangs
    together with it by links of at most ``errors`` differing bits.

    ``nodes`` are the pairs to start from, at ``depth``: columns of start and
    end of the leaves of one node, those of the other, and the bits in which
    the two differ.
    """
    roots, left = np.arange(len(leaves)), [(depth, nodes)]
    while left:
        depth, nodes = left.pop()
        if nodes.shape[1] > _NODES_AT_ONCE // 4:
            # In a dense group most pairs hang together already.
            edges = np.cumsum(np.diff(roots, prepend=0) != 0)
            a, a_end, b, b_end, _ = nodes
            whole = (edges[a] == edges[a_end - 1]) & (edges[b] == edges[b_end - 1]) & (roots[a] == roots[b])
            nodes = nodes[:, ~whole]
        if (count := nodes.shape[1]) > _NODES_AT_ONCE:
            left += [(depth, nodes[:, count // 2:]), (depth, nodes[:, :count // 2])]
            continue
        few = (nodes[1] - nodes[0]) * (nodes[3] - nodes[2]) <= _FEW
        roots = _tied(roots, *_near_leaves(leaves, nodes[:, few], errors))
        a, a_end, b, b_end, spent = nodes = nodes[:, ~few]
        if not nodes.shape[1]:
            continue
        low = np.uint64(_BITS - 1 - depth)
        a_cut, b_cut = (np.searchsorted(leaves, ((leaves[start] >> low) | np.uint64(1)) << low) for start in (a, b))
        # Leaves that all have a 0 here end before the place of the first 1.
        a_cut, b_cut = np.clip(a_cut, a, a_end), np.clip(b_cut, b, b_end)
        new = a != b
        children = np.concatenate([
            np.stack([a, a_cut, b, b_cut, spent]), np.stack([a_cut, a_end, b_cut, b_end, spent]),
            np.stack([a, a_cut, b_cut, b_end, spent + 1]),
            np.stack([a_cut, a_end, b, b_cut, spent + 1])[:, new]], axis=1)
        depth += 1
        budget = -(-depth // _BYTES) * errors // _BYTES
        kept = (children[0] < children[1]) & (children[2] < children[3]) & (children[4] <= budget)
        left.append((depth, children[:, kept]))
    return roots


def _links(errors: int):
    """Tie the fingerprints in each part of a trie to the first of their group."""
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(batches, "part"):
            parts, turned = frame["part"].to_numpy(), frame["turned"].to_numpy().view(np.uint64)
            starts, out = np.flatnonzero(np.diff(parts, prepend=parts[0] - 1)), []
            kinds = frame[["turn", "one", "other"]].to_numpy()[starts].tolist()
            for start, end, (turn, one, other) in zip(starts, [*starts[1:], len(parts)], kinds):
                leaves = np.sort(turned[start:end])
                whole, depth = len(leaves), _BYTES
                nodes = [0, whole, 0, whole, 0]
                if one >= 0:
                    # A part that meets two values of the second byte.
                    depth, cut = 2 * _BYTES, whole
                    if one != other:
                        cut = int(np.searchsorted((leaves >> np.uint64(48)) & np.uint64(255), np.uint64(other)))
                    nodes = [0, cut, *((cut, whole, 1) if one != other else (0, whole, 0))]
                if nodes[0] == nodes[1] or nodes[2] == nodes[3]:
                    continue
                roots = trie_groups(leaves, np.array(nodes)[:, None], depth, errors)
                tied = np.flatnonzero(roots != np.arange(whole))
                back, rest = np.uint64(8 * turn), np.uint64((64 - 8 * turn) % 64)
                a, b = ((v >> back) | (v << rest) for v in (leaves[tied], leaves[roots[tied]]))
                out.append(pd.DataFrame({"src": a.view(np.int64), "dst": b.view(np.int64)}))
            yield pd.concat(out, ignore_index=True) if out else pd.DataFrame({"src": [], "dst": []})

    return scan


def near_fingerprints(prints: DataFrame, errors: int = ERRORS, part: int = PART) -> DataFrame:
    """Links (src, dst) that tie together all ``prints`` (fingerprint), each
    different, that differ in at most ``errors`` bits.  No pair within reach is
    left untied, but pairs already tied through others have no link."""
    if not 0 <= errors < _BYTES:
        raise ValueError(f"errors must be from 0 to {_BYTES - 1}")
    turn = F.explode(F.sequence(F.lit(0), F.lit(_BYTES - 1))).alias("turn")
    turned = F.expr("shiftleft(fingerprint, 8 * turn) | if(turn = 0, 0L, shiftrightunsigned(fingerprint, 64 - 8 * turn))")
    entries = (prints.select("fingerprint", turn).select("turn", turned.alias("turned"))
               .withColumn("head", F.shiftrightunsigned("turned", 56).cast("int")))
    # 2,048 rows at most, whatever the volume of data.
    large = entries.groupBy("turn", "head").count().where(F.col("count") > part).select("turn", "head", F.lit(True).alias("large"))
    second = F.shiftrightunsigned("turned", 48).bitwiseAND(255).cast("int")

    def met(flip: Column) -> Column:
        other = second.bitwiseXOR(flip)
        return F.struct(F.least(second, other).alias("one"), F.greatest(second, other).alias("other"))

    flips = F.array(*[F.lit(n) for n in (0, *(1 << bit for bit in range(_BYTES)))])
    whole = F.array(F.struct(F.lit(-1).alias("one"), F.lit(-1).alias("other")))
    dealt = (entries.join(F.broadcast(large), ["turn", "head"], "left")
             .withColumn("met", F.explode(F.when(F.col("large"), F.transform(flips, met)).otherwise(whole)))
             .select("turn", "turned", "met.*", F.xxhash64("turn", "head", "met").alias("part")))
    return (dealt.repartition("part").sortWithinPartitions("part")
            .mapInPandas(_links(errors), "src bigint, dst bigint"))


def simhash_groups(documents: DataFrame, shingle: int = SHINGLE, errors: int = ERRORS) -> DataFrame:
    """``documents`` (doc_id, text, ...) as (doc_id, fingerprint, component_id),
    one row for each row given.

    Documents whose fingerprints differ in at most ``errors`` bits are linked,
    and ``component_id`` is the least doc_id that links reach.  A text with
    fewer words than a shingle is one; NULL and texts without words have
    fingerprint zero and are linked like any others.  Rows without a doc_id
    take part and name no component unless all of it lacks one.
    """
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text, shingle) for text in texts], dtype="int64")

    marked = stored(documents.select("doc_id", F.pandas_udf(of, "bigint")(F.col("text").cast("binary"))
                                     .alias("fingerprint")), "fingerprints")
    different = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "different")
    links = near_fingerprints(different.select("fingerprint"), errors)
    groups = connected_components(different.select(F.col("fingerprint").alias("id")), links)
    grouped = different.join(groups.withColumnRenamed("id", "fingerprint"), "fingerprint")
    names = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    # Stored, so that a fingerprint with very many copies is split in the join.
    classes = stored(grouped.join(names, "component").select("fingerprint", "component_id"), "components")
    return marked.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def simhash_groups_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and its component."""
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return simhash_groups(read(spark, source_dir, "documents")).withColumn("fingerprint", digits)
