"""Groups of near-identical labels against a brute force: every pair of
normal forms compared by edit distance, groups joined with union-find."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import types as T

from sumario.operators import labels
from sumario.operators.components import connected_components


def _levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def _brute_groups(normals: list[str], k: int) -> dict[str, str]:
    parent = {n: n for n in normals}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in itertools.combinations(normals, 2):
        if _levenshtein(a, b) <= k:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    members: dict[str, list[str]] = {}
    for n in normals:
        members.setdefault(find(n), []).append(n)
    return {n: min(members[find(n)]) for n in normals}


# Made-up unit labels: near spellings, very short labels (they share the
# empty deletion variant), chains linked only through a middle label, and
# labels that share a variant without being close.
LABELS = ["juzgado civil 1", "juzgado civil 2", "juzgado civl 1", "juzgado civil 10",
          "a", "b", "ab", "xy", "xyz", "abcd", "abdc", "cdab",
          "familia", "famila", "fmila", "mila", "camara", "camaras", "carama",
          "ñandu", "nandu", "ñandú"]


@pytest.mark.parametrize("k", [1, 2])
def test_groups_match_brute_force(spark, k):
    schema = T.StructType([T.StructField("db", T.StringType()),
                           T.StructField("juzgid", T.IntegerType()),
                           T.StructField("dscr", T.StringType())])
    juzg = spark.createDataFrame([("d1", i, s) for i, s in enumerate(LABELS)] + [("d2", 99, None)],
                                 schema)
    empty = spark.createDataFrame([], schema)
    got = labels.unit_label_groups({"juzg": juzg, "ties": empty, "esta": empty}, max_distance=k)
    rows = got.collect()
    normals = sorted({r.normal for r in rows})
    want = _brute_groups(normals, k)
    assert {r.normal: r.group_id for r in rows} == want
    sizes = {}
    for g in want.values():
        sizes[g] = sizes.get(g, 0) + 1
    assert all(r.group_size == sizes[r.group_id] for r in rows)


def test_components_of_a_path_and_isolated_vertices(spark):
    vertices = spark.createDataFrame([(i,) for i in range(10)], "id int")
    edges = spark.createDataFrame([(i, i + 1) for i in range(5)] + [(8, 7)], "src int, dst int")
    got = {r.id: r.component for r in connected_components(vertices, edges).collect()}
    assert got == {0: 0, 1: 0, 2: 0, 3: 0, 4: 0, 5: 0, 6: 6, 7: 7, 8: 7, 9: 9}
