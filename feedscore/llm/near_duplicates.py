"""Near-duplicate documents by Order MinHash and banded alignment.

A text is seen as its runs of five words, each labelled with how often it occurred before.
For each of several hash functions the two labelled runs of least hash are kept in the order
in which they stand in the text: texts agree on such a pair with a chance that grows with
their edit similarity. Texts that agree on two neighbouring pairs are aligned before they count
as near-duplicates. Most join their class by a few comparisons; then all texts that agree and are
still apart are settled.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedscore.llm.blocks import label_repeats, mix, shingles, text_blocks, words
from feedscore.llm.components import connected_components
from feedscore.session import fresh_dir, ship_package

#: Words per run, and the least share of their runs that near-duplicates have in common and in order.
WIDTH, SIMILARITY = 5, 0.8
#: Ordered pairs per text. Each is joined with the next to one key, as texts that share just a common
#: paragraph agree on many single pairs. Texts that differ in 5 of 200 words agree on a pair with a
#: chance of about 0.6, and on no key once in 150 cases. A power of two: the number of a key is in its low bits.
SKETCHES = 16
#: Texts compared at once, all with all. In larger groups classes are first joined by comparing single
#: texts, ``DRAWS`` times. Then only texts outside the greatest class are compared with the others, in blocks
#: of half the size. If they are still more than ``OUTSIDE`` times ``GROUP``, the texts of the group meet by
#: their rare runs instead, which parts no near-duplicates.
GROUP, DRAWS, OUTSIDE = 512, 1, 2
#: Counters that tell rare runs from frequent ones. Runs that share one count as equally frequent.
_COUNTERS = 1 << 20
#: Runs counted at once when texts of a group are compared.
_COLUMNS = 1 << 12


def order_minhash(names: np.ndarray, firsts: np.ndarray, sketches: int = SKETCHES) -> np.ndarray:
    """One row of ``sketches`` keys per text that has labelled runs ``names``."""
    full = np.flatnonzero(np.diff(firsts))
    starts, count = firsts[full], np.diff(firsts)[full]
    out = np.zeros((len(full), sketches), np.uint64)
    if not len(full):
        return out
    salts = mix(np.arange(1, 2 * sketches + 1, dtype=np.uint64)) | np.uint64(1)
    most = np.uint64(2**64 - 1)
    text = np.repeat(np.arange(len(full)), count)
    for k in range(sketches):
        order = (names ^ salts[2 * k]) * salts[2 * k + 1]
        order ^= order >> np.uint64(29)
        least = []
        for _ in range(2):
            low = np.minimum.reduceat(order, starts)
            at = np.flatnonzero(order == np.repeat(low, count))
            at = at[np.append(True, text[at][1:] != text[at][:-1])]
            least.append(at)
            order[at] = most
        # A text of one run has nothing else: the run stands for both.
        first, second = np.minimum(*least), np.maximum(*least)
        out[:, k] = mix(names[first] * np.uint64(3) + mix(names[second]))
    number = np.uint64(sketches - 1)
    return mix(out * np.uint64(3) + np.roll(out, -1, axis=1)) & ~number | np.arange(sketches, dtype=np.uint64)


def ordered_overlap(one: np.ndarray, other: np.ndarray, least: float = 0.0) -> float:
    """The share of their runs that two texts have in common and in order, or 0 if below ``least``.

    Runs that match lie within a band around the diagonal, as wide as the allowed number of
    unmatched runs; the longest rising chain in the band is the alignment.
    """
    both = len(one) + len(other)
    need = ceil(least * both / 2 - 1e-9)
    _, a, b = np.intersect1d(one, other, assume_unique=True, return_indices=True)
    near = np.abs(a - b) <= both - 2 * need
    a, b = a[near], b[near]
    if len(a) < max(need, 1):
        return 0.0
    b = b[np.argsort(a)]
    if (np.diff(b) > 0).all():
        chain = len(b)
    else:
        ends: list[int] = []
        for place in b.tolist():
            at = bisect_left(ends, place)
            ends[at:at + 1] = [place]
        chain = len(ends)
    return 2 * chain / both if chain >= need else 0.0


def labelled_runs(text: str) -> np.ndarray:
    """The labelled runs of one text."""
    data = np.frombuffer(text.encode(), np.uint8)
    _, _, hashes, firsts = words(data, np.array([0, len(data)]))
    return label_repeats(*shingles(hashes, firsts, WIDTH))


def _labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows with a text, the labelled runs of them all and where those of each text start."""
    for rows, data, offsets in text_blocks(batches):
        _, _, hashes, firsts = words(data, offsets)
        names, firsts = shingles(hashes, firsts, WIDTH)
        yield rows, label_repeats(names, firsts), firsts


def near_links(runs: list[np.ndarray], classes: list[int], similarity: float) -> list[tuple[int, int]]:
    """Pairs of ``classes`` joined by near-duplicates among some texts, given as labelled runs.

    Every two texts of different classes are compared, unless links found before join them: the
    number of common runs tells which pairs can be alike, and these are aligned.
    """
    sizes = np.array([*map(len, runs)])
    _, column, times = np.unique(np.concatenate(runs), return_inverse=True, return_counts=True)
    several = times[column] > 1
    owner = np.repeat(np.arange(len(runs)), sizes)[several]
    column = (np.cumsum(times > 1) - 1)[column[several]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(runs), len(runs)))
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        a, b = np.searchsorted(column, (low, low + _COLUMNS))
        held = np.zeros((len(runs), int(column[b - 1]) - low + 1), np.float32)
        held[owner[a:b], column[a:b] - low] = 1
        common += held @ held.T
    root, links = np.array(classes), []
    alike = common >= similarity * (sizes[:, None] + sizes) / 2 - 1e-6
    for a, b in np.argwhere(np.triu(alike & (root[:, None] != root), 1)).tolist():
        if root[a] != root[b] and ordered_overlap(runs[a], runs[b], similarity):
            links.append((classes[a], classes[b]))
            root[root == root[b]] = root[a]
    return links


def _sketched(docs: DataFrame, kept: str) -> DataFrame:
    """The long columns ``kept`` and the sketch keys of every row."""
    columns = kept.split()

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, names, firsts in _labelled(batches):
            keys = order_minhash(names, firsts).view(np.int64)
            places = np.concatenate(([0], np.cumsum(np.where(np.diff(firsts), SKETCHES, 0)))).astype(np.int32)
            yield pa.record_batch({**{c: rows.column(c) for c in columns},
                                   "keys": pa.ListArray.from_arrays(places, keys.ravel())})

    return docs.mapInArrow(sketch, ", ".join([*(f"{c} long" for c in columns), "keys array<long>"]))


def _aligned(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The (a, b) of ``pairs`` whose ``texts`` (node, text) are near-duplicates."""
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, runs = None, None
        for batch in batches:
            kept = []
            for at in range(0, batch.num_rows, 128):
                for row in batch.slice(at, 128).to_pylist():
                    if row["b"] != seen:
                        seen, runs = row["b"], labelled_runs(row["text_b"])
                    if ordered_overlap(labelled_runs(row["text_a"]), runs, similarity):
                        kept.append((row["a"], row["b"]))
            yield pa.record_batch([pa.array([k[i] for k in kept], pa.int64()) for i in (0, 1)], ["a", "b"])

    of = lambda end: texts.select(F.col("node").alias(end), F.col("text").alias(f"text_{end}"))
    return pairs.join(of("b"), "b").join(of("a"), "a").mapInArrow(align, "a long, b long")


def _open_groups(members: DataFrame, classes: DataFrame) -> DataFrame:
    """(key, node, class, n) of the groups of ``members`` (key, node) that hold several classes.

    Groups of the same ``n`` members are returned once.
    """
    here = members.join(classes, "node")
    marks = [F.bit_xor(F.xxhash64("node", F.lit(k))).alias(f"mark_{k}") for k in range(2)]
    groups = (here.groupBy("key").agg(F.count("*").alias("n"), F.min("class").alias("low"),
                                      F.max("class").alias("high"), *marks)
              .where("low != high").groupBy("n", "mark_0", "mark_1").agg(F.min("key").alias("key")))
    return here.join(groups.select("key", "n"), "key").select("key", "node", "class", "n")


def _crowds(groups: DataFrame) -> DataFrame:
    """The groups with more than ``GROUP`` texts, their greatest class and the number of texts outside it."""
    crowded = groups.where(F.col("n") > GROUP)
    greatest = (crowded.groupBy("key", "class").agg(F.count("*").alias("size"))
                .groupBy("key").agg(F.max(F.struct("size", "class")).alias("greatest")))
    return crowded.join(greatest, "key").withColumn("outside", F.col("n") - F.col("greatest.size"))


def _drawn_pairs(crowded: DataFrame, turn: int) -> DataFrame:
    """(a, b): in each group one text of every class, with one of the greatest class.

    Texts that stand in most groups are taken first: they differ least from all others.
    """
    central = F.count("*").over(Window.partitionBy("node"))
    drawn = (crowded.select("key", "node", "class", F.col("greatest.class").alias("high"), central.alias("central"))
             .groupBy("key", "class", "high")
             .agg(F.max(F.struct("central", F.xxhash64("node", F.lit(turn)), "node"))["node"].alias("a")))
    greatest = drawn.where("class = high").select("key", F.col("a").alias("b"))
    return drawn.where("class != high").select("key", "a").join(greatest, "key").select("a", "b").distinct()


def _blocks(crowded: DataFrame) -> DataFrame:
    """(key, node) of blocks in which each text outside the greatest class of its group meets all others."""
    rows, columns = (F.ceil(F.col(size) / (GROUP // 2)) for size in ("outside", "n"))
    row, column = F.pmod(F.xxhash64("node", F.lit(1)), rows), F.pmod(F.xxhash64("node"), columns)
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), count - 1))
    met = crowded.select("key", "node", every(rows).alias("row"), column.alias("column"))
    outside = (crowded.where("class != greatest.class")
               .select("key", "node", row.alias("row"), every(columns).alias("column"), column.alias("own"))
               .where("column != own").drop("own"))
    return met.union(outside).select(F.xxhash64("key", "row", "column").alias("key"), "node")


def rare_runs(names: np.ndarray, firsts: np.ndarray, counts: np.ndarray, similarity: float) -> tuple:
    """(runs, texts): for each text the rarest of its labelled runs ``names`` by the ``counts`` of all.

    Near-duplicates have at least ``similarity / (2 - similarity)`` of the runs of either in common.
    As all texts rank runs alike, the rarest common run is among the first of both once fewer than that
    share are left out. Runs that no other text has are not returned.
    """
    size, text = np.diff(firsts), np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    seen = counts[names % np.uint64(len(counts))]
    order = np.lexsort((names, seen, text))
    common = np.ceil(similarity / (2 - similarity) * size - 1e-6).astype(np.int64)
    first = np.arange(len(names)) - firsts[text] <= (size - np.maximum(common, 1))[text]
    kept = order[first & (seen[order] > 1)]
    return names[kept], text[kept]


def _sharing_rare_runs(texts: DataFrame, similarity: float) -> DataFrame:
    """(key, node) of groups of ``texts`` (node, text) in which all near-duplicates among them meet."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_COUNTERS, np.int64)
        for _, names, _ in _labelled(batches):
            total += np.bincount((names % np.uint64(_COUNTERS)).astype(np.int64), minlength=_COUNTERS)
        used = np.flatnonzero(total)
        yield pa.record_batch({"counter": used, "n": total[used]})

    # However many texts there are, no more than the counters reach the driver.
    found = (texts.mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n"))
             .select("counter", F.least("n", F.lit(2**31 - 1)).cast("int").alias("n")).toArrow())
    counts = np.zeros(_COUNTERS, np.int32)
    counts[found.column("counter").to_numpy()] = found.column("n").to_numpy()

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, names, firsts in _labelled(batches):
            runs, text = rare_runs(names, firsts, counts, similarity)
            yield pa.record_batch({"key": runs.view(np.int64), "node": rows.column("node").to_numpy()[text]})

    return texts.mapInArrow(rarest, "key long, node long")


def _remaining_links(spark: SparkSession, groups: DataFrame, classes: DataFrame, texts: DataFrame,
                     similarity: float) -> DataFrame:
    """Links (a, b) between the classes of all near-duplicates that share one of the open ``groups``."""
    def cells(groups: DataFrame, crowded: DataFrame) -> DataFrame:
        blocks = _open_groups(_blocks(crowded), classes)
        return groups.where(F.col("n") <= GROUP).union(blocks).select("key", "node", "class")

    crowded = _crowds(groups)
    met = cells(groups, crowded.where(F.col("outside") <= OUTSIDE * GROUP))
    apart = crowded.where(F.col("outside") > OUTSIDE * GROUP).select("node").distinct()
    if not apart.isEmpty():
        rare = _sharing_rare_runs(texts.join(apart, "node", "left_semi"), similarity)
        _open_groups(rare, classes).write.parquet(path := fresh_dir(spark, "near-duplicates"))
        groups = spark.read.parquet(path)
        met = met.union(cells(groups, _crowds(groups)))

    def compare(table: pa.Table) -> pa.Table:
        runs, classes = [], []
        for rows, names, firsts in _labelled(iter(table.to_batches())):
            runs += np.split(names, firsts[1:-1])
            classes += rows.column("class").to_pylist()
        links = near_links(runs, classes, similarity)
        return pa.table([pa.array([link[i] for link in links], pa.int64()) for i in (0, 1)], ["a", "b"])

    return (met.join(texts, "node").select("key", "class", "text").groupBy("key")
            .applyInArrow(compare, "a long, b long"))


def near_duplicate_classes(spark: SparkSession, docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """doc_id and class_id of every row of ``docs`` (doc_id, text).

    Equal texts, null counting as empty, and chains of near-duplicates share a class; class_id
    is the smallest doc_id in it. Texts without words are alike only when equal. Rows of null
    id take part; a class of such rows alone is named by a hash of its text. Texts that agree are
    compared until they share a class or all their pairs are settled.
    """
    ship_package(spark)
    text = F.coalesce("text", F.lit(""))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"),
                       F.xxhash64(text).alias("h1"), F.xxhash64(F.lit(1), text).alias("h2"))
    _sketched(docs, "doc_id h1 h2").write.parquet(path := fresh_dir(spark, "near-duplicates"))
    sketched = spark.read.parquet(path)
    nodes = sketched.groupBy("h1", "h2").agg(
        F.coalesce(F.min("doc_id"), F.first("h1")).alias("node"), F.first("keys").alias("keys"))
    keys = nodes.select("node", F.explode("keys").alias("key"))
    leads = (keys.groupBy("key")
             .agg(F.count("*").alias("n"), F.min(F.struct(F.xxhash64("node"), "node"))["node"].alias("lead"))
             .where("n > 1").select("key", "lead"))
    keys.join(leads, "key").write.parquet(path := fresh_dir(spark, "near-duplicates"))
    keys = spark.read.parquet(path)
    # Only texts that agree with another one are needed again: fetch them once. Their number grows
    # with the data, so they are never broadcast.
    (docs.select(F.coalesce("doc_id", "h1").alias("node"), "text")
     .join(keys.select("node").distinct().hint("merge"), "node", "left_semi")
     .write.parquet(path := fresh_dir(spark, "near-duplicates")))
    texts = spark.read.parquet(path)

    classes = keys.select("node").distinct().withColumn("class", F.col("node")).checkpoint()

    def joined(links: DataFrame) -> DataFrame:
        """``classes`` after those whose texts ``links`` (a, b) connect have become one."""
        for end in "ab":
            named = classes.select(F.col("node").alias(end), "class")
            links = links.join(named, end).drop(end).withColumnRenamed("class", end)
        roots = connected_components(spark, links)
        return classes.join(roots, F.col("class") == F.col("id"), "left").select(
            "node", F.coalesce("root", "class").alias("class")).checkpoint()

    # Most texts join their class by one comparison: with the leader they share most keys with.
    best = (keys.where("node != lead").groupBy(F.col("node").alias("a"), F.col("lead").alias("b"))
            .agg(F.count("*").alias("agreed"))
            .groupBy("a").agg(F.max(F.struct("agreed", "b")).alias("best")).select("a", "best.b"))
    classes = joined(_aligned(best, texts, similarity))
    groups = keys
    for turn in range(DRAWS + 1):
        # Classes only grow together, so a group that is settled stays so.
        _open_groups(groups.select("key", "node"), classes).write.parquet(path := fresh_dir(spark, "near-duplicates"))
        groups = spark.read.parquet(path)
        if turn == DRAWS or groups.where(F.col("n") > GROUP).isEmpty():
            break
        classes = joined(_aligned(_drawn_pairs(_crowds(groups), turn), texts, similarity))
    classes = joined(_remaining_links(spark, groups, classes, texts, similarity))

    named = nodes.select("h1", "h2", "node").join(classes, "node", "left").select(
        "h1", "h2", F.coalesce("class", "node").alias("class_id"))
    return sketched.select("doc_id", "h1", "h2").join(named, ["h1", "h2"]).select("doc_id", "class_id")
