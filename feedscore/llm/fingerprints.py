"""Document fingerprints by locally consistent parsing.

A text is cut into phrases at places that depend only on the few symbols around them, found
by deterministic coin tossing. Phrases get names, the names are parsed again, and after some
levels each name stands for a longer stretch of text. Equal substrings therefore share all
names but those at their edges, wherever they stand. The smallest names form the fingerprint.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscore.llm.blocks import BLOCK_BYTES, mix, powers, text_blocks
from feedscore.session import ship_package

#: Parsing levels; a name of the third stands for about 25 bytes.
LEVELS = 3
#: Names kept per fingerprint, eight hexadecimal digits each.
NAMES = 64
_TOSSES = 3
_BASE = 0xD6E8FEB86659FD93

#: Neighbouring documents are brought together in ranges of about so many bytes of text; the
#: number of ranges is bounded, since each names its first document on the driver.
RANGE_BYTES, MAX_RANGES = 4 << 20, 20_000


def parse_level(symbols: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names the phrases of each text's symbols; text i is ``symbols[firsts[i]:firsts[i + 1]]``."""
    if not len(symbols):
        return symbols, firsts
    opens = np.zeros(len(symbols) + 1, bool)
    opens[firsts] = True
    # A run of one symbol becomes one symbol that knows its length.
    new = opens[:-1].copy()
    new[1:] |= symbols[1:] != symbols[:-1]
    at = np.flatnonzero(new)
    length = np.diff(np.append(at, len(symbols))).astype(np.uint64)
    symbols = np.where(length > 1, mix(symbols[at] + length * np.uint64(_BASE)), symbols[at])
    firsts = np.searchsorted(at, firsts)
    opens = np.zeros(len(symbols) + 1, bool)
    opens[firsts] = True
    opens = opens[:-1]
    # Each toss keeps the lowest bit in which a label differs from the one before it.
    label = symbols
    for _ in range(_TOSSES):
        before = np.concatenate((~label[:1], label[:-1]))
        differs = np.where(opens, np.uint64(1), label ^ before)
        place = np.bitwise_count((differs & -differs) - np.uint64(1)).astype(np.uint64)
        label = (place << np.uint64(1)) | (label >> place & np.uint64(1))
    # Phrases open at the local minima of the labels.
    cut = opens.copy()
    if len(label) > 2:
        inside = (label[1:-1] < label[:-2]) & (label[1:-1] <= label[2:]) & ~opens[2:]
        cut[1:-1] |= inside & ~opens[:-2]
    at = np.flatnonzero(cut)
    size = np.diff(np.append(at, len(symbols)))
    offset = np.arange(len(symbols)) - np.repeat(at, size)
    weighted = symbols * powers("phrase", _BASE, int(size.max()) + 1)[offset]
    return mix(np.add.reduceat(weighted, at) + size.astype(np.uint64)), np.searchsorted(at, firsts)


def fingerprints(data: np.ndarray, offsets: np.ndarray) -> list[str]:
    """The fingerprint of every text of a block; empty texts have an empty one."""
    names, firsts = mix(data.astype(np.uint64) + np.uint64(1)), offsets
    for _ in range(LEVELS):
        names, firsts = parse_level(names, firsts)
    count = len(firsts) - 1
    text = np.repeat(np.arange(count, dtype=np.uint64), np.diff(firsts))
    # Text number above, name below: one sort orders both, and repeats drop out.
    keys = np.unique(text << np.uint64(32) | names >> np.uint64(32))
    firsts = np.searchsorted(keys, np.arange(count + 1, dtype=np.uint64) << np.uint64(32))
    digits = (keys & np.uint64(0xFFFFFFFF)).astype(">u4").tobytes().hex()
    return [digits[8 * a:8 * min(b, a + NAMES)] for a, b in zip(firsts.tolist(), firsts[1:].tolist())]


def likeness(one: str, other: str) -> float:
    """The estimated share of common phrases, from 0 to 1; 1 for equal fingerprints."""
    if one == other:
        return 1.0
    a, b = ({x[i:i + 8] for i in range(0, len(x), 8)} for x in (one, other))
    smallest = sorted(a | b)[:NAMES]
    return sum(name in a and name in b for name in smallest) / len(smallest)


def fingerprint_texts(texts: list[str]) -> list[str]:
    """The fingerprints of some texts, in blocks of bounded size."""
    batch = pa.record_batch({"text": pa.array(texts, pa.large_string())})
    return [x for _, data, offsets in text_blocks(iter([batch])) for x in fingerprints(data, offsets)]


def _ranges_with_next(docs: DataFrame, ranges: int) -> DataFrame:
    """Adds ``_range`` and ``_ahead``: documents by id in ranges, each range followed by a copy
    of the document that comes after it (after the last range: the very first)."""
    order = F.coalesce(F.col("doc_id").cast("double"), F.lit(float("-inf")))
    splits = docs.select(order.alias("at")).where("at > double('-infinity')").approxQuantile(
        "at", [i / ranges for i in range(1, ranges)], 0.25 / ranges) if ranges > 1 else []
    cut = Bucketizer(splits=[float("-inf"), *sorted({0.5, *splits}), float("inf")],
                     inputCol="_at", outputCol="_range")
    ranged = cut.transform(docs.withColumn("_at", order)).drop("_at")
    first = ranged.groupBy("_range").agg(F.min(F.struct(F.col("doc_id").isNotNull(), "doc_id")).alias("x"))
    opens = sorted((row._range, row.x.doc_id) for row in first.collect())
    before = [(number, id_, opens[i - 1][0]) for i, (number, id_) in enumerate(opens)]
    ahead = docs.sparkSession.createDataFrame(before, "_range double, _first long, _before double")
    return (ranged.join(F.broadcast(ahead), "_range")
            .withColumn("_to", F.explode(F.when(
                F.col("doc_id").eqNullSafe(F.col("_first")),
                F.array(F.struct(F.col("_range").alias("to"), F.lit(False).alias("ahead")),
                        F.struct(F.col("_before").alias("to"), F.lit(True).alias("ahead"))))
                .otherwise(F.array(F.struct(F.col("_range").alias("to"), F.lit(False).alias("ahead"))))))
            .select("doc_id", "text", F.col("_to.to").alias("_range"), F.col("_to.ahead").alias("_ahead")))


def _with_next(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(doc_id, text, next text) from sorted ranges, one row held at a time."""
    held = None
    for batch in batches:
        columns = [batch.column(c) for c in ("doc_id", "text", "_range", "_ahead")]
        for at in range(0, batch.num_rows, 256):
            for id_, text, number, ahead in zip(*(c.slice(at, 256).to_pylist() for c in columns)):
                if held and held[2] == number and not held[3]:
                    yield held[0], held[1], text or ""
                held = (id_, text or "", number, ahead)


def edited_fingerprints(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Fingerprints every text, and the text with its last quarter replaced by the next one's start.

    Rows are ordered by ``doc_id``, null first, rows of one id by text; after the last comes
    the first. Null texts count as empty; two empty texts are alike with 1. Returns doc_id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next. An
    empty table gives no rows.
    """
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    size = docs.agg(F.sum(F.octet_length("text")).alias("n")).first().n or 0
    ranges = min(MAX_RANGES, size // RANGE_BYTES + 1)
    near = (_ranges_with_next(docs, ranges).repartition("_range")
            .sortWithinPartitions("_range", "_ahead", "doc_id", "text"))
    schema = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
              "edited_fingerprint string, near_edited double, near_next double")
    names = [part.split()[0] for part in schema.split(", ")]

    def compare(rows: list[tuple]) -> pa.RecordBatch:
        edited = []
        for _, text, after in rows:
            tail = len(text) // 4
            edited.append(text[:len(text) - tail] + after[:tail])
        own, new = fingerprint_texts([r[1] for r in rows]), fingerprint_texts(edited)
        # The next text is the next row's, but for the last row and at the end of a range.
        following = own[1:] + fingerprint_texts([rows[-1][2]])
        for i, (row, later) in enumerate(zip(rows, rows[1:])):
            if row[2] != later[1]:
                following[i] = fingerprint_texts([row[2]])[0]
        return pa.record_batch([
            pa.array([r[0] for r in rows], pa.int64()), pa.array([len(r[1]) for r in rows], pa.int64()),
            pa.array([hashlib.sha256(x.encode()).hexdigest() for x in edited]), pa.array(own), pa.array(new),
            pa.array(map(likeness, own, new), pa.float64()),
            pa.array(map(likeness, own, following), pa.float64())], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for row in _with_next(batches):
            rows.append(row)
            size += len(row[1])
            if size > BLOCK_BYTES // 2:
                yield compare(rows)
                rows, size = [], 0
        if rows:
            yield compare(rows)

    return near.mapInArrow(run, schema)
