"""Connected components of a graph held as DataFrames.

Every round re-hangs the edges on smaller ids: first each larger neighbour of a
vertex on the least one around it, then the vertex itself and its smaller
neighbours.  Trees get flatter by halves, so the number of rounds grows with
the logarithm of the longest chain.  It ends when the edges are stars around
the least id of each component, which no round changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _hung_on_least(edges: DataFrame, larger: bool) -> DataFrame:
    """Edges (src > dst), re-hung: for each vertex, its larger neighbours, or
    else itself and its smaller ones, on the least of itself and those around."""
    if larger:
        around = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        least = around.groupBy("src").agg(F.least("src", F.min("dst")).alias("least"))
        hung = around.where("dst > src").join(least, "src").select(F.col("dst").alias("src"), F.col("least").alias("dst"))
    else:
        least = edges.groupBy("src").agg(F.min("dst").alias("least"))
        hung = (edges.join(least, "src").where("dst > least")
                .select(F.col("dst").alias("src"), F.col("least").alias("dst"))
                .unionByName(least.select("src", F.col("least").alias("dst"))))
    return hung.where("src != dst").distinct()


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``vertices(id)`` and ``edges(src, dst)`` -> ``(id, component)`` where
    ``component`` is the least id of the vertex's component.  Edges are taken
    as undirected; ids may be of any orderable type."""
    # Checkpoints in the shared folder cut the lineage of each round.
    links = (edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
             .where("src != dst").distinct().checkpoint())
    state = None
    while True:
        mark = F.xxhash64("src", "dst")
        now = links.agg(F.count("*"), F.bit_xor(mark), F.bit_xor(F.xxhash64(mark, F.lit(1)))).first()
        if now == state or now[0] == 0:
            break
        state = now
        links = _hung_on_least(_hung_on_least(links, larger=True), larger=False).checkpoint()
    return (vertices.select("id").distinct().join(links, F.col("id") == F.col("src"), "left")
            .select("id", F.coalesce("dst", "id").alias("component")))
