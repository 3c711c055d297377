"""Connected components of a link table, by alternating star contractions.

Every pass hangs the larger neighbours of each node under its smallest one
(large star) and then the smaller ones (small star). The passes end when the
links no longer change; each node then hangs directly under the smallest
node of its component. The number of passes grows with the logarithm of the
number of links. Nothing is collected but a row count and a checksum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnlake.llm.scratch import Scratch


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first())


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``links`` has two columns of one orderable type, in any direction and
    number; rows with a null or with twice the same node link nothing.

    Returns ``node`` and ``component`` (the smallest node reachable) for every
    node that has a link and is not itself the smallest of its component.
    """
    a, b = (F.col(name) for name in links.columns)
    links = scratch.keep(links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
                         .distinct(), "links")
    before, now = None, _fingerprint(links)
    while now != before:
        # Minima are written before they are joined: both join sides then are
        # plain shuffles, of which Spark splits the partitions of a hub node.
        both = links.union(links.select("low", "node")).toDF("node", "other")
        lowest = scratch.keep(both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root")), "lowest")
        large = scratch.keep(both.where("other > node").join(lowest, "node")
                             .select(F.col("other").alias("node"), F.col("root").alias("low")).distinct(), "large")
        roots = scratch.keep(large.groupBy("node").agg(F.min("low").alias("root")), "roots")
        small = (large.join(roots, "node").where("low != root").select("low", "root")
                 .union(roots.select("node", "root")).toDF("node", "low").distinct())
        after = scratch.keep(small, "links")
        scratch.drop(links, lowest, large, roots)
        links, before, now = after, now, _fingerprint(after)
    return links.withColumnRenamed("low", "component")
