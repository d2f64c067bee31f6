"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.storage import Scratch


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node of its component for every node of ``edges`` (a, b) that is not the smallest.

    Alternating large-star and small-star steps hang every node under smaller
    ones until each component is one star. That takes about as many rounds as
    the logarithm of the longest path. Each round is written down, so a lost
    executor never repeats earlier ones.
    """
    scratch = Scratch(edges.sparkSession, "components")

    def with_smallest(pairs: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
        least = scratch.save(pairs.groupBy("a").agg(F.min("b").alias("least")), name)
        return pairs.join(least, "a"), least

    current = scratch.save(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                           .where("a != b").distinct(), "links-0")
    mark = F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))
    state, n = tuple(current.agg(F.count("*"), mark).first()), 0
    while True:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hung, _ = with_smallest(both, f"large-{n}")
        large = scratch.save(hung.where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
                             .distinct(), f"hung-{n}")
        hung, least = with_smallest(large, f"small-{n}")
        small = (hung.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .unionByName(least.withColumnRenamed("least", "b")).distinct())
        n += 1
        current = scratch.save(small, f"links-{n}")
        scratch.release(f"links-{n - 1}", f"large-{n - 1}", f"hung-{n - 1}", f"small-{n - 1}")
        before, state = state, tuple(current.agg(F.count("*"), mark).first())
        if state == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
