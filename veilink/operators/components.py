"""Connected components of a large graph with alternating star contractions.

The large-star / small-star method (Kiveris et al., "Connected Components in
MapReduce and Beyond", SoCC 2014) needs O(log^2 n) rounds of joins and
aggregations and never gathers a component in one task.  A round takes the
smallest neighbour per node (partially aggregated before the shuffle) and
joins it back to the edges.  Those minima are stored first: both sides of the
join are then shuffled for it alone, so that adaptive execution can split the
edges of a hub over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veilink.sources.storage import stored


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _with_lowest(edges: DataFrame) -> DataFrame:
    """Each edge with ``mn``, the smallest neighbour of its ``u``."""
    low = edges.groupBy("u").agg(F.min("v").alias("mn"))
    return edges.join(stored(low, "component_minima"), "u")


def _large_star(edges: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the smallest of its neighbourhood."""
    larger = _with_lowest(_both_ways(edges)).where(F.col("v") > F.col("u"))
    return larger.select(F.col("v").alias("u"), F.least("u", "mn").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Links a node and its smaller neighbours to the smallest of them; edges run from larger to smaller."""
    found = _with_lowest(edges)
    spokes = found.where(F.col("v") != F.col("mn")).select(F.col("v").alias("u"), F.col("mn").alias("v"))
    return spokes.unionByName(found.select("u", F.col("mn").alias("v"))).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("h")).first()
    return row["n"], row["h"]


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every endpoint of ``edges`` (columns ``u``, ``v``).

    The component is named by its smallest node in the column type's order
    (code-point order for strings).  Rounds go on until one changes nothing;
    then every node is linked to its component's name alone.
    """
    given = stored(edges.select("u", "v"), "component_edges")
    links = given.where(F.col("u") != F.col("v"))
    links = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    last = None
    while True:
        links = stored(_small_star(stored(_large_star(links), "component_edges")), "component_edges")
        now = _fingerprint(links)
        if now == last or not now[0]:
            break
        last = now
    nodes = given.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    named = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.join(named, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
