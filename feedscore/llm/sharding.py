"""Balanced shards of records by sampled splitters.

Records carry a key hash and a size. A size-weighted sample of keys gives quantile
boundaries, the boundaries cut the key space into many small ranges, and exact totals per
range decide which shard takes which range. Records with equal keys fall into one range and
stay in one shard, unless that key alone outweighs a whole shard.
"""

from __future__ import annotations

import heapq
from math import ceil

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedscore.session import fresh_dir

#: Key hashes keep 52 bits, so that a double holds them exactly.
KEY_SPACE = 1 << 52
#: Ranges per shard at least, rows per range aimed at, and ranges in all at most: the range
#: table, the only thing sent to every task, stays below 3 MB at any input size.
RANGES_PER_SHARD = 64
ROWS_PER_RANGE = 250_000
MAX_RANGES = 65_536
SAMPLES_PER_RANGE = 16


def sampled_splits(records: DataFrame, ranges: int, total: int) -> list[float]:
    """Quantile boundaries of ``key`` under the weight ``size``, from a repeatable sample.

    A record is drawn with probability proportional to its size, decided by a hash of its id,
    so a recomputed task draws the same sample. A key that spans several quantiles gets a
    range of its own.
    """
    draws = ranges * SAMPLES_PER_RANGE
    luck = F.pmod(F.xxhash64("id", "key", F.lit("splitters")), F.lit(1 << 40)) / float(1 << 40)
    drawn = records.where(luck < F.col("size") * (draws / max(total, 1))).select("key")
    keys = sorted(row.key for row in drawn.collect())
    quantiles = keys[SAMPLES_PER_RANGE // 2::SAMPLES_PER_RANGE]
    repeated = {a for a, b in zip(quantiles, quantiles[1:]) if a == b}
    inner = set(quantiles) | {key + 1 for key in repeated} | {KEY_SPACE // 2}
    return [float("-inf"), *map(float, sorted(inner)), float("inf")]


def assign_ranges(ranges: list[tuple[int, int, int, int]], shards: int) -> list[tuple]:
    """Gives every (range, piece, bytes, rows) a shard and its first slot there.

    Pieces of a range stay together unless the range outweighs a whole shard. The heaviest
    unit goes first, each to the lightest shard so far.
    """
    total = sum(r[2] for r in ranges)
    units: dict[tuple, list[tuple]] = {}
    weight: dict[int, int] = {}
    for number, _, size, _ in ranges:
        weight[number] = weight.get(number, 0) + size
    for r in ranges:
        whole = weight[r[0]] * shards <= total
        units.setdefault((r[0], -1 if whole else r[1]), []).append(r)
    load = [(0, 0, shard) for shard in range(shards)]
    out = []
    for _, unit in sorted(units.items(), key=lambda u: (-sum(r[2] for r in u[1]), u[0])):
        size, slot, shard = heapq.heappop(load)
        for number, piece, piece_size, rows in sorted(unit):
            out.append((number, piece, shard, slot))
            size, slot = size + piece_size, slot + rows
        heapq.heappush(load, (size, slot, shard))
    return out


def shard_by_size(spark: SparkSession, records: DataFrame, shards: int) -> DataFrame:
    """Puts every record into one of ``shards`` shards of near-equal total size.

    ``records`` has ``id``, ``key`` (a non-negative integer below 2**52, equal for records
    that belong together) and ``size``, and may have more columns. Adds ``shard`` and
    ``slot``, the record's gapless position in its shard. Rows that are equal in every
    column are separate records with slots of their own; null ids are ordered first. An empty
    input gives an empty result.
    """
    records.write.parquet(path := fresh_dir(spark, "shards"))
    records = spark.read.parquet(path)
    total = records.agg(F.coalesce(F.sum("size"), F.lit(0)).alias("bytes"),
                        F.count("*").alias("rows")).first()
    ranges = min(MAX_RANGES, max(shards * RANGES_PER_SHARD, ceil(total.rows / ROWS_PER_RANGE)))
    splits = sampled_splits(records, ranges, total.bytes)
    cut = Bucketizer(splits=splits, inputCol="_key", outputCol="_range")
    ranged = (cut.transform(records.withColumn("_key", F.col("key").cast("double"))).drop("_key")
              .withColumn("_range", F.col("_range").cast("int")))

    # Overfull ranges are subdivided by a hash of the id, so that no task orders one alone; one
    # that outweighs a shard gives pieces of a sixteenth of a shard, to fill several evenly.
    full = max(1_000, 2 * ceil(total.rows / ranges))
    weight = F.col("bytes") * shards / max(total.bytes, 1)
    pieces = (ranged.groupBy("_range").agg(F.count("*").alias("rows"), F.sum("size").alias("bytes"))
              .select("_range", F.greatest(F.ceil(F.col("rows") / full),
                                           F.when(weight > 1, F.ceil(weight * 16))).alias("_pieces")))
    pieced = (ranged.join(F.broadcast(pieces), "_range")
              .withColumn("_piece", F.pmod(F.xxhash64("id", "size"), F.col("_pieces"))))
    totals = pieced.groupBy("_range", "_piece").agg(F.sum("size"), F.count("*")).collect()
    placed = spark.createDataFrame(assign_ranges([tuple(r) for r in totals], shards),
                                   "_range int, _piece long, shard int, _first long")
    order = Window.partitionBy("_range", "_piece").orderBy("key", "id", "size")
    return (pieced.withColumn("_at", F.row_number().over(order) - 1)
            .join(F.broadcast(placed), ["_range", "_piece"])
            .withColumn("slot", F.col("_first") + F.col("_at"))
            .select(*records.columns, "shard", "slot"))
