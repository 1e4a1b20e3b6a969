"""Benchmark items found in documents, with up to a fifth of their words edited.

An item of m words may differ in e = m // 5 words. Cut into e + 1 pieces, at least one piece
must occur unchanged in any such passage. Pieces are looked up in every document, and each
hit is checked with Myers' bit-parallel edit distance over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscore.llm.blocks import runs, text_blocks, words
from feedscore.session import ship_package

#: One edit is allowed per so many words.
WORDS_PER_EDIT = 5
#: Bytes of item text searched for at once; more items mean more passes over the documents.
ITEM_BLOCK_BYTES = 16 << 20
_TABLE_BITS = 22

MATCH_SCHEMA = "doc_id long, item_id long, item_words int, edits int, first_word int, last_word int"


def myers_distance(item: list, text: list) -> tuple[int, int]:
    """The fewest edits that turn ``item`` into a run of ``text``, and where that run ends.

    Bit i of the vectors says whether row i of the distance matrix rises or falls.
    """
    size = len(item)
    where: dict = {}
    for i, word in enumerate(item):
        where[word] = where.get(word, 0) | 1 << i
    full, top = (1 << size) - 1, 1 << size - 1
    rises, falls, now = full, 0, size
    best, end = size, 0
    for at, word in enumerate(text, 1):
        same = where.get(word, 0)
        diagonal = (((same & rises) + rises) ^ rises) | same | falls
        up, down = falls | ~(diagonal | rises) & full, rises & diagonal
        now += bool(up & top) - bool(down & top)
        up, down = up << 1 & full, down << 1 & full
        rises, falls = down | ~(diagonal | up) & full, up & diagonal
        if now < best:
            best, end = now, at
    return best, end


class PieceIndex:
    """The pieces of some benchmark items, by hash."""

    def __init__(self, items: pa.RecordBatch):
        self.ids = items.column("item_id").to_pylist()
        self.items: list[np.ndarray] = []
        found: dict[int, list] = {}
        for _, data, offsets in text_blocks(iter([items]), lower=True):
            _, _, hashes, firsts = words(data, offsets, marks=True)
            self.items += [hashes[a:b] for a, b in zip(firsts, firsts[1:])]
        for number, item in enumerate(self.items):
            if len(item):
                pieces = len(item) // WORDS_PER_EDIT + 1
                width = len(item) // pieces
                starts = np.arange(pieces) * len(item) // pieces
                for start, name in zip(starts, runs(item, width)[starts]):
                    found.setdefault(width, []).append((int(name), number, int(start)))
        #: By piece width: sorted hashes, the item and place of each, and a table of hash heads.
        self.pieces = {}
        for width, rows in found.items():
            rows.sort()
            names = np.array([r[0] for r in rows], np.uint64)
            heads = np.zeros(1 << _TABLE_BITS, bool)
            heads[names >> np.uint64(64 - _TABLE_BITS)] = True
            self.pieces[width] = (names, np.array([r[1:] for r in rows], np.int64), heads)

    def hits(self, hashes: np.ndarray) -> np.ndarray:
        """Distinct (item, supposed start of the item) for all pieces among ``hashes``."""
        out = []
        for width, (names, owners, heads) in self.pieces.items():
            here = runs(hashes, width)
            maybe = np.flatnonzero(heads[here >> np.uint64(64 - _TABLE_BITS)])
            low = np.searchsorted(names, here[maybe], "left")
            count = np.searchsorted(names, here[maybe], "right") - low
            at = np.repeat(maybe, count)
            nth = np.arange(len(at)) - np.repeat(np.cumsum(count) - count, count)
            owner = owners[np.repeat(low, count) + nth]
            out.append(np.stack((owner[:, 0], at - owner[:, 1]), axis=1))
        return np.unique(np.concatenate(out), axis=0) if out else np.zeros((0, 2), np.int64)

    def matches(self, hashes: np.ndarray, firsts: np.ndarray) -> list[tuple]:
        """(text, item, words, edits, first, last word) for every item found in a text."""
        best: dict[tuple, tuple] = {}
        for number, start in self.hits(hashes).tolist():
            item = self.items[number]
            slack = len(item) // WORDS_PER_EDIT
            # A piece may have been met across the edge of two texts: look into each text it touches.
            low = max(start, 0)
            first = int(np.searchsorted(firsts, low, "right")) - 1
            last = int(np.searchsorted(firsts, min(start + len(item), len(hashes)) - 1, "right")) - 1
            for text in range(first, last + 1):
                if best.get((text, number), (slack + 1,))[0] == 0:
                    continue
                a = max(start - slack, int(firsts[text]))
                b = min(start + len(item) + slack, int(firsts[text + 1]))
                edits, end = myers_distance(item.tolist(), hashes[a:b].tolist())
                if edits <= slack:
                    end += a - int(firsts[text])
                    found = (edits, max(0, end - len(item)), end - 1)
                    best[text, number] = min(found, best.get((text, number), found))
        return [(text, number, len(self.items[number]), *found)
                for (text, number), found in best.items()]


def item_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.RecordBatch]:
    """The benchmark's items in batches of bounded size, one at a time on the driver."""
    ids, texts, size = [], [], 0
    for row in benchmark.where("text is not null").select("item_id", "text").toLocalIterator():
        ids.append(row.item_id)
        texts.append(row.text)
        size += len(row.text)
        if size >= block_bytes:
            yield pa.record_batch({"item_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())})
            ids, texts, size = [], [], 0
    yield pa.record_batch({"item_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())})


def benchmark_matches(spark: SparkSession, docs: DataFrame, benchmark: DataFrame,
                      block_bytes: int = ITEM_BLOCK_BYTES) -> DataFrame:
    """One row per document and benchmark item that the document contains.

    Words are compared in lower case without punctuation. ``edits`` is the word edit distance
    of the closest passage, ``first_word`` and ``last_word`` its place. Null and empty texts
    hold nothing, null or wordless items match nothing, repeated rows give repeated results.
    Documents are read once per block of items and are never moved between tasks.
    """
    ship_package(spark)
    found = None
    for items in item_blocks(benchmark, block_bytes):
        index = spark.sparkContext.broadcast(PieceIndex(items))

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            pieces = index.value
            for rows, data, offsets in text_blocks(batches, lower=True):
                _, _, hashes, firsts = words(data, offsets, marks=True)
                hits = pieces.matches(hashes, firsts)
                ids = rows.column("doc_id").to_pylist() if hits else []
                columns = zip(*[(ids[t], pieces.ids[i], *rest) for t, i, *rest in hits]) if hits else [[]] * 6
                yield pa.record_batch([pa.array(c, pa.int64() if k < 2 else pa.int32())
                                       for k, c in enumerate(columns)], schema_names)

        schema_names = [part.split()[0] for part in MATCH_SCHEMA.split(", ")]
        part = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, MATCH_SCHEMA)
        found = part if found is None else found.unionByName(part)
    return found
