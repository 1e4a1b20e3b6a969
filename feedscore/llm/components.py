"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscore.session import shared_dir


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(id, root) for every end of ``links`` (a, b): root is the smallest id it is joined to.

    Every round takes the smallest root among a node's neighbours, then that root's own root,
    so long chains halve. State is checkpointed to the shared folder after each round.
    """
    shared_dir(spark)
    both = links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct().checkpoint()
    state = both.groupBy("a").agg(F.min("b").alias("low")).select(
        F.col("a").alias("id"), F.least("a", "low").alias("root")).checkpoint()
    while True:
        near = (both.join(state, F.col("b") == F.col("id")).groupBy("a").agg(F.min("root").alias("low")))
        lower = state.join(near, F.col("id") == F.col("a")).select(
            "id", F.col("root").alias("old"), F.least("root", "low").alias("root"))
        roots = state.select(F.col("id").alias("root"), F.col("root").alias("top"))
        new = lower.join(roots, "root", "left").select(
            "id", "old", F.least("root", F.coalesce("top", "root")).alias("root")).checkpoint()
        state = new.select("id", "root")
        if new.where("root != old").isEmpty():
            return state
