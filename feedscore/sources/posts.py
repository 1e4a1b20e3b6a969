"""Labelled posts: one row per post, with the keyed and the random train/test split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAIN_SHARE = 0.7
SPLIT_SEED = 11


def distinct_posts(posts: DataFrame) -> DataFrame:
    """One row per post_id; rows that repeat a post_id are exact copies."""
    return posts.dropDuplicates(["post_id"])


def keyed_side(post_id: Column | str = "post_id") -> Column:
    """``train`` when post_id mod 10 < 7, else ``test``: repeatable and order-free."""
    c = F.col(post_id) if isinstance(post_id, str) else post_id
    return F.when(F.pmod(c, F.lit(10)) < 7, "train").otherwise("test")


def usable_posts(posts: DataFrame) -> DataFrame:
    """Distinct posts with a label and a text (the text may be empty)."""
    return distinct_posts(posts).where(F.col("label").isNotNull() & F.col("text").isNotNull())


def keyed_split(posts: DataFrame) -> DataFrame:
    """Usable posts with their keyed ``side``."""
    return usable_posts(posts).withColumn("side", keyed_side())


def random_side(key: list[str], seed: int = SPLIT_SEED,
                weights: tuple[float, float] = (TRAIN_SHARE, 1 - TRAIN_SHARE)) -> Column:
    """A seeded pseudo-random side per row, drawn from a hash of the row key.

    Each row is an independent Bernoulli draw with the train weight, like ``randomSplit``,
    but the draw depends only on the key and the seed: a recomputed partition (after a lost
    executor, or a second action) gives every row the same side again, whatever the
    partitioning.
    """
    train_weight = weights[0] / (weights[0] + weights[1])
    u = F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in key]), F.lit(1 << 53)) / float(1 << 53)
    return F.when(u < train_weight, "train").otherwise("test")


def random_split(posts: DataFrame, seed: int = SPLIT_SEED,
                 weights: tuple[float, float] = (TRAIN_SHARE, 1 - TRAIN_SHARE)) -> DataFrame:
    """Usable posts with a random ``side`` drawn with the given seed and weights."""
    return usable_posts(posts).withColumn("side", random_side(["post_id"], seed, weights))
