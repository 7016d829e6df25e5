"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shoplake.llm.frames import stored


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """`id` and `component` (the smallest id that links reach) for every id of the links `a`, `b`.

    Alternating star operations: each id hands its larger neighbours, then its
    smaller ones, to the smallest id it knows, until every id points straight at
    its component's smallest. The number of rounds grows with the logarithm of the
    longest chain. Each round is stored, and no neighbourhood is held in memory.
    """
    edges = stored(spark, links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        # Smaller neighbours and the id itself go to the smallest neighbour.
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        small = (edges.join(least, "a").select(F.explode(F.array(
                    F.struct(F.col("b").alias("a"), F.col("least").alias("b")),
                    F.struct("a", F.col("least").alias("b")))).alias("x")).select("x.*").where("a <> b").distinct())
        small = stored(spark, small)
        # Larger neighbours go to the smallest of the neighbourhood.
        both = small.unionAll(small.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .where("a <> b").distinct())
        edges = stored(spark, large)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.count_distinct("a")).first()
        if state == before or state[0] == 0:
            break
        before = state
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionAll(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
