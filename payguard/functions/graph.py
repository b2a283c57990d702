"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payguard.session import materialize


def _stars(links: DataFrame) -> DataFrame:
    """One large-star and one small-star step over links (a, b) with a > b.

    Large star: every node hands its larger neighbours to the smallest node it knows.  Small star:
    every node hands its smaller neighbours, and itself, to the smallest of them.  Both keep the
    components as they are; repeated, they end in one star around each component's smallest node.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    least = large.groupBy("a").agg(F.min("b").alias("m"))
    small = large.join(least, "a").select(F.explode(F.array(
        F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("link"))
    return small.select("link.*").filter("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Smallest node of each node's component: (node, root), for nodes that are not roots.

    `links` has columns a and b of one type in any direction; null ends and loops are ignored.
    """
    links = materialize(links.filter("a is not null and b is not null and a != b")
                        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state, links = now, materialize(_stars(links))
