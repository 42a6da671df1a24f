"""Connected components of a link table, computed without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every linked node: columns ``node``, ``component``.

    ``links`` has long columns ``a`` and ``b``; direction and repeats do not
    matter. Each pass points all larger neighbours of a node, then all its
    neighbours, to the smallest one (large star and small star), so long
    chains shrink by half and every group ends as one star around its smallest
    node. Groups of any size stay rows of a table; no pass gathers a group.
    """
    star = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                       .where("a <> b").distinct())
    while not _all_stars(star):
        both = star.unionByName(star.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _point_to_least(both, star_of_larger=True)
        star = materialize(_point_to_least(large, star_of_larger=False).distinct())
    return star.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        star.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _all_stars(links: DataFrame) -> bool:
    """Whether each node with a link to a smaller one has just that link, so every group is a star around its smallest node."""
    ends = links.select(F.inline(F.array(
        F.struct(F.col("a").alias("node"), F.lit(True).alias("larger")),
        F.struct(F.col("b").alias("node"), F.lit(False).alias("larger")))))
    return ends.groupBy("node").agg(F.count("*").alias("n"), F.bool_or("larger").alias("points")).where(
        "points and n > 1").isEmpty()


def _point_to_least(links: DataFrame, star_of_larger: bool) -> DataFrame:
    """Link the neighbours of each node to the least among them and the node itself."""
    least = links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    joined = links.join(least, "a")
    if star_of_larger:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    # Here every link points from a larger to a smaller node.
    return joined.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
        least.select("a", F.col("m").alias("b"))).where("a <> b")
