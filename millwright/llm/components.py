"""Connected components of a link table, without collecting links or nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from millwright.llm.frames import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked id to the smallest id that its links reach.

    ``links`` has the columns ``a`` and ``b``; repeated, reversed and self
    links are fine, links with a null end are dropped. In each round every node
    takes the smallest id among itself and its neighbours, links between equal
    ids vanish, and the rest go on. The number of nodes falls by a constant
    factor, so the rounds grow with the logarithm of the input.
    """
    pairs = links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    pairs = stored(pairs, "component-links")
    labels = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct().withColumn("component", F.col("id"))
    while not pairs.isEmpty():
        ends = pairs.select("a", "b").union(pairs.select("b", "a"))
        nearest = ends.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("label"))
        nearest = stored(nearest, "component-steps")
        labels = labels.join(nearest, F.col("component") == F.col("node"), "left")
        labels = stored(labels.select("id", F.coalesce("label", "component").alias("component")), "component-labels")
        first, second = nearest.toDF("a", "x"), nearest.toDF("b", "y")
        moved = pairs.join(first, "a").join(second, "b").where("x != y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
        pairs = stored(moved.distinct(), "component-links")
    return labels
