"""Connected components of a table of links, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.storage import stored


def _signature(links: DataFrame) -> tuple[int, int]:
    total = F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))
    return tuple(links.agg(F.count("*"), total).first())


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` of every linked node: the smallest node it reaches.

    ``links`` has two columns of node ids. Each round hangs larger neighbours,
    then smaller ones, below the smallest neighbour; it ends when only stars
    are left, after a number of rounds that grows with the logarithm of the
    longest chain. Every round starts from a stored table.
    """
    a, b = (F.col(c) for c in links.columns)
    pairs = stored(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high > low").distinct(), "links")
    before = _signature(pairs)
    while True:
        both = pairs.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
            pairs.select(F.col("low").alias("node"), F.col("high").alias("other"))
        )
        least = both.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least"))
        large = both.join(least, "node").where("other > node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()
        center = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(center, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        pairs = stored(small.unionByName(center.select("high", F.col("least").alias("low"))).distinct(), "links")
        after = _signature(pairs)
        if after == before:
            break
        before = after
    return pairs.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        pairs.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    )
