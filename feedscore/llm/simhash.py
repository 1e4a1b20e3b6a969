"""Near-duplicates by SimHash fingerprints, found with a ring of segments.

A fingerprint is cut into one segment more than the bits that may differ, seen as a ring. If two
fingerprints differ in few enough bits, then from some segment on every chain of neighbouring
segments stays within its share of them: none in the first, one in two, two in three. The first
segment and half of the next are thus equal and serve as a key; chains then sort out candidates
before all bits are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from feedscore.llm.blocks import text_blocks
from feedscore.llm.components import connected_components
from feedscore.session import fresh_dir, ship_package

#: Words per shingle, and the seed of its hash.
WIDTH, SEED = 4, 42
#: Bits in which linked fingerprints may differ.
DISTANCE = 4
SEGMENTS = DISTANCE + 1
#: Distinct fingerprints compared in one task; a key that has more is made longer.
GROUP = 1 << 16
#: Shingles whose bits are counted at once.
_STEP = 1 << 18

_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def word_shingles(data: np.ndarray, offsets: np.ndarray, width: int = WIDTH) -> tuple:
    """(text, starts, ends, firsts): the shingles of some texts as ranges of one byte string.

    In it, words are in lower case (A to Z) and one space apart. A text of fewer words has one
    shingle, of all its words. ``firsts[i]`` is the place of text ``i``'s first shingle.
    """
    inside = ~_SEPARATOR[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside))[:len(data)]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.concatenate((inside, [False]))[1:]
    lasts = np.flatnonzero(inside & (~after | edge[1:]))
    kept = inside | before
    place = np.cumsum(kept) - 1
    text = np.where(inside, _LOWER[data], np.uint8(0x20))[kept].tobytes()
    words = np.searchsorted(starts, offsets)
    count = np.diff(words)
    number = np.where(count >= width, count - width + 1, np.minimum(count, 1))
    firsts = np.concatenate(([0], np.cumsum(number)))
    first = np.arange(firsts[-1]) + np.repeat(words[:-1] - firsts[:-1], number)
    last = np.minimum(first + width, np.repeat(words[1:], number)) - 1
    return text, place[starts[first]], place[lasts[last]] + 1, firsts


def majority_bits(hashes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """One fingerprint per text: the bits that are set in over half of its hashes."""
    total = np.zeros((len(firsts) - 1, 64), np.int64)
    owner = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    for low in range(0, len(hashes), _STEP):
        bits = np.unpackbits(hashes[low:low + _STEP].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        here = owner[low:low + _STEP]
        opens = np.flatnonzero(np.append(True, here[1:] != here[:-1]))
        total[here[opens]] += np.add.reduceat(bits, opens, axis=0, dtype=np.int32)
    return np.packbits(2 * total > np.diff(firsts)[:, None], axis=1).view(">u8").ravel().astype(np.uint64)


def simhash(docs: DataFrame) -> DataFrame:
    """(doc_id, print) of every row of ``docs``; texts without words, null ones too, have print 0."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            text, starts, ends, firsts = word_shingles(data, offsets)
            hashes = np.fromiter((xxh64_intdigest(text[a:b], SEED) for a, b in zip(starts.tolist(), ends.tolist())),
                                 np.uint64, len(starts))
            yield pa.record_batch({"doc_id": rows.column("doc_id"),
                                   "print": majority_bits(hashes, firsts).view(np.int64)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketch, "doc_id long, print long")


def _split(mask: int, parts: int) -> list[int]:
    """The set bits of ``mask`` as ``parts`` masks of neighbouring bits and near-equal size."""
    bits = [b for b in range(64) if mask >> b & 1]
    edges = [i * len(bits) // parts for i in range(parts + 1)]
    return [sum(1 << b for b in bits[a:b_]) for a, b_ in zip(edges, edges[1:])]


_WHOLE = (1 << 64) - 1
_RING = _split(_WHOLE, SEGMENTS)


def chain(start: int, length: int) -> int:
    """The mask of ``length`` neighbouring segments of the ring."""
    return sum(_RING[(start + k) % SEGMENTS] for k in range(length))


def first_keys() -> list[tuple[int, int]]:
    """(start, mask): of two segments that differ in one bit at most, the first and a half are equal."""
    return [(start, _RING[start] | half) for start in range(SEGMENTS)
            for half in _split(_RING[(start + 1) % SEGMENTS], 2)]


def longer_keys(keys: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """(start, mask, longer mask): of the bits outside a mask, one part in ``SEGMENTS`` must be equal."""
    return [(start, mask, mask | part) for start, mask in keys for part in _split(_WHOLE & ~mask, SEGMENTS) if part]


def chained_links(prints: np.ndarray, start: int) -> list[tuple[int, int]]:
    """Links that join all of ``prints`` whose chains from segment ``start`` on stay within budget.

    Every print is compared with those that no link has reached yet, so a crowd of near
    copies takes few comparisons and gives one link for each.
    """
    checks = [(np.uint64(chain(start, k)), k * DISTANCE // SEGMENTS) for k in range(2, SEGMENTS + 1)]
    links, left, reached = [], prints, []
    while len(left):
        if not reached:
            reached, left = [left[0]], left[1:]
        one = reached.pop()
        apart, near = left ^ one, np.arange(len(left))
        for mask, budget in checks:
            near = near[np.bitwise_count(apart[near] & mask) <= budget]
            if not len(near):
                break
        if len(near):
            links += [(one, other) for other in left[near]]
            reached += list(left[near])
            left = np.delete(left, near)
    return links


def _link_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("prints")
        values, places = lists.values.to_numpy().view(np.uint64), lists.offsets.to_numpy()
        found = [link for start, a, b in zip(batch.column("start").to_pylist(), places, places[1:])
                 for link in chained_links(values[a:b], start)]
        ends = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
        yield pa.record_batch({"a": ends[:, 0], "b": ends[:, 1]})


def fingerprint_links(spark: SparkSession, prints: DataFrame) -> DataFrame:
    """Links (a, b) that join all distinct ``prints`` (print) at ``DISTANCE`` or fewer differing bits.

    A key that more than ``GROUP`` prints share is made longer until it parts them. As many
    prints as a group may hold differ in 16 bits at least, so this ends after a few turns.
    """
    signed = lambda mask: mask - (mask >> 63 << 64)
    key, keys, links = ["start", "mask", "part"], first_keys(), None
    rows = prints.select("print", F.explode(F.array(*[
        F.struct(F.lit(start).alias("start"), F.lit(signed(mask)).alias("mask")) for start, mask in keys])).alias("k"))
    rows = rows.select("print", "k.*", F.col("print").bitwiseAND(F.col("k.mask")).alias("part"))
    while True:
        crowded = rows.groupBy(key).count().where(F.col("count") > GROUP).select(key)
        crowded.write.parquet(path := fresh_dir(spark, "simhash"))
        crowded = spark.read.parquet(path)
        done = crowded.isEmpty()
        groups = (rows if done else rows.join(crowded, key, "left_anti")).groupBy(key).agg(
            F.collect_list("print").alias("prints")).where(F.size("prints") > 1)
        found = groups.select("start", "prints").mapInArrow(_link_groups, "a long, b long")
        links = found if links is None else links.union(found)
        if done:
            return links
        longer = longer_keys(keys)
        keys = [(start, mask) for start, _, mask in longer]
        table = spark.createDataFrame([(s, signed(m), signed(l)) for s, m, l in longer], "start int, mask long, longer long")
        rows = (rows.join(crowded, key, "left_semi").join(F.broadcast(table), ["start", "mask"])
                .select("print", "start", F.col("longer").alias("mask"),
                        F.col("print").bitwiseAND(F.col("longer")).alias("part")))


def simhash_components(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """doc_id, print and component_id of every row of ``docs`` (doc_id, text).

    Documents whose fingerprints differ in at most four bits are linked; component_id is the
    smallest doc_id that links lead to. Equal texts have equal fingerprints and are compared
    once. Texts without words, empty and null ones have fingerprint 0 and are linked like any
    other. Rows of null id take part; where all ids are null, so is component_id. Repeated rows
    stay, other columns are ignored, an empty table gives no rows.
    """
    ship_package(spark)
    simhash(docs).write.parquet(path := fresh_dir(spark, "simhash"))
    found = spark.read.parquet(path)
    nodes = found.groupBy("print").agg(F.min("doc_id").alias("least"))
    roots = connected_components(spark, fingerprint_links(spark, nodes.select("print")))
    rooted = nodes.join(roots, F.col("print") == F.col("id"), "left").select(
        "print", "least", F.coalesce("root", "print").alias("root"))
    names = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(names, "root").select("print", "component_id")
    return found.join(named, "print").select("doc_id", "print", "component_id")
