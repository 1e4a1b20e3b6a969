"""Ranked search of a set of queries over all documents.

Documents are reduced to the query terms they hold. Each task then ranks its documents block by
block for every query: short posting lists are added up first, term at a time, and their sums
count as one more list. This list and the long ones are read document at a time; lists whose
greatest scores together can't reach the ranks found so far are only looked into for documents
that others brought up.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedscore.llm.blocks import text_blocks, words
from feedscore.llm.decontamination import item_blocks
from feedscore.session import fresh_dir, ship_package

#: Documents returned for each query.
RANKS = 50
#: Bytes of query text searched for at once; more queries mean more passes over the documents.
QUERY_BLOCK_BYTES = 16 << 20
#: A list is short if at most one document in so many of a block is in it.
SHORT = 16
#: Groups that rank the tasks' results of one query side by side before they are ranked together.
_SIDES = 64
_TABLE_BITS = 22
#: Stands for a null doc_id while documents are ranked.
_NO_ID = 2**63 - 1

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def term_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every term, and the place of each text's first one.

    Terms are runs of ASCII letters, digits and all characters beyond ASCII; A to Z are lower-cased.
    """
    _, _, hashes, firsts = words(_LOWER[data], offsets, marks=True)
    return hashes, firsts


class Queries:
    """The terms of some queries, numbered by their place in ``names``."""

    def __init__(self, items: pa.RecordBatch):
        self.ids, self.hashes = items.column("item_id").to_pylist(), []
        for _, data, offsets in text_blocks(iter([items])):
            hashes, firsts = term_hashes(data, offsets)
            self.hashes += [np.unique(hashes[a:b]) for a, b in zip(firsts, firsts[1:])]
        self.names = np.unique(np.concatenate([*self.hashes, np.zeros(0, np.uint64)]))
        self.terms = [np.searchsorted(self.names, hashes) for hashes in self.hashes]
        self.heads = np.zeros(1 << _TABLE_BITS, bool)
        self.heads[self.names >> np.uint64(64 - _TABLE_BITS)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places in ``hashes`` that hold a query term, and its number."""
        maybe = np.flatnonzero(self.heads[hashes >> np.uint64(64 - _TABLE_BITS)])
        if not len(self.names):
            return maybe, maybe
        term = np.minimum(np.searchsorted(self.names, hashes[maybe]), len(self.names) - 1)
        same = self.names[term] == hashes[maybe]
        return maybe[same], term[same]


class Postings:
    """The documents of a block by term: ``docs`` and ``scores`` from ``places[t]`` to ``places[t + 1]``."""

    def __init__(self, count: int, terms: np.ndarray, docs: np.ndarray, scores: np.ndarray, names: int):
        order = np.argsort(terms, kind="stable")
        self.count, self.docs, self.scores = count, docs[order], scores[order]
        self.places = np.searchsorted(terms[order], np.arange(names + 1))

    def _sum(self, lists: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
        """The documents of several lists in order, each with the sum of its scores."""
        if not lists:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        docs, scores = (np.concatenate(part) for part in zip(*lists))
        # The sums stay far below 2**53, so floating-point numbers hold them exactly.
        total = np.bincount(docs, scores, self.count)
        held = np.flatnonzero(total)
        return held, total[held].astype(np.int64)

    def best(self, terms: np.ndarray, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Every document that scores ``floor`` (1 or more) or higher for ``terms``, with its score."""
        lists = [(self.docs[a:b], self.scores[a:b]) for a, b in zip(self.places[terms], self.places[terms + 1]) if a < b]
        short = [x for x in lists if len(x[0]) * SHORT <= self.count]
        lists = [self._sum(short)] + [x for x in lists if len(x[0]) * SHORT > self.count]
        lists = sorted((int(x[1].max()), i, x) for i, x in enumerate(lists) if len(x[0]))
        reach = np.cumsum([most for most, _, _ in lists])
        # Documents that are only in the first lists can't score enough.
        weak = int(np.searchsorted(reach, floor))
        docs, scores = self._sum([x for _, _, x in lists[weak:]])
        for k in range(weak - 1, -1, -1):
            open_ = scores + reach[k] >= floor
            docs, scores = docs[open_], scores[open_]
            held, gains = lists[k][2]
            at = np.minimum(np.searchsorted(held, docs), len(held) - 1)
            scores = scores + np.where(held[at] == docs, gains[at], 0)
        enough = scores >= floor
        return docs[enough], scores[enough]


def _query_terms(docs: DataFrame, queries) -> DataFrame:
    """Each document's id, number of terms, and the query terms it holds with their counts."""
    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = queries.value
        for rows, data, offsets in text_blocks(batches):
            hashes, firsts = term_hashes(data, offsets)
            at, term = found.find(hashes)
            text = np.searchsorted(firsts, at, "right") - 1
            names = max(len(found.names), 1)
            held, times = np.unique(text * names + term, return_counts=True)
            places = np.searchsorted(held, np.arange(len(firsts)) * names).astype(np.int32)
            yield pa.record_batch({
                "doc_id": rows.column("doc_id"), "n": np.diff(firsts),
                "terms": pa.ListArray.from_arrays(places, (held % names).astype(np.int32)),
                "times": pa.ListArray.from_arrays(places, times)})

    return docs.mapInArrow(reduce, "doc_id long, n long, terms array<int>, times array<long>")


def _ranked(spark: SparkSession, docs: DataFrame, items: pa.RecordBatch, ranks: int) -> DataFrame:
    """(item_id, doc_id, score) with each task's best documents for every one of ``items``."""
    found = Queries(items)
    queries = spark.sparkContext.broadcast(found)
    _query_terms(docs, queries).write.parquet(path := fresh_dir(spark, "search"))
    held = spark.read.parquet(path)
    number, length = held.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(found.names), np.int64)
    # One row per query term: as many as the queries of a block have.
    for term, df in held.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        weights[term] = math.floor(1000 * math.log((2 * number + 2) / (2 * df + 1)))
    weights = spark.sparkContext.broadcast(weights)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, weight = queries.value, weights.value
        best = [(np.zeros(0, np.int64),) * 2] * len(wanted.ids)
        for batch in batches:
            ids, n = batch.column("doc_id").to_numpy(), batch.column("n").to_numpy()
            lists = batch.column("terms")
            terms, times = lists.flatten().to_numpy(), batch.column("times").flatten().to_numpy()
            doc = np.repeat(np.arange(len(ids)), np.diff(lists.offsets.to_numpy()))
            size = 50 + 50 * n * number // max(length, 1)
            scores = weight[terms] * (1_000_000_000 * times // (1000 * times + 20 * size[doc]))
            block = Postings(len(ids), terms, doc, scores, len(weight))
            for item, (before, reached) in enumerate(best):
                floor = int(reached[-1]) if len(reached) == ranks else 1
                docs, gained = block.best(wanted.terms[item], floor)
                if len(docs):
                    before, reached = np.append(before, ids[docs]), np.append(reached, gained)
                    order = np.lexsort((before, -reached))[:ranks]
                    best[item] = before[order], reached[order]
        for item, (docs, scores) in zip(wanted.ids, best):
            yield pa.record_batch({"item_id": pa.array([item] * len(docs), pa.int64()), "doc_id": docs, "score": scores})

    return held.mapInArrow(rank, "item_id long, doc_id long, score long")


def search(spark: SparkSession, docs: DataFrame, items: DataFrame, ranks: int = RANKS,
           block_bytes: int = QUERY_BLOCK_BYTES) -> DataFrame:
    """The ``ranks`` best documents of ``docs`` (doc_id, text) for each of ``items`` (item_id, text).

    Returns item_id, rank, doc_id and score. A document scores for every query term it holds: more
    for rare terms, for terms it repeats and for short documents. Documents that score 0 aren't
    returned; equal scores rank by doc_id, null last. Null and empty texts hold no terms. Repeated
    documents are ranked each for itself, rows of one item_id are one query with the terms of all.
    Other columns are ignored; empty tables give no rows.
    """
    ship_package(spark)
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"), "text")
    items = items.groupBy("item_id").agg(F.array_join(F.collect_set("text"), " ").alias("text"))
    found = None
    for block in item_blocks(items, block_bytes):
        if found is not None and not block.num_rows:
            continue
        part = _ranked(spark, docs, block, ranks)
        found = part if found is None else found.union(part)
    order = (F.desc("score"), F.asc("doc_id"))
    side = Window.partitionBy("item_id", F.pmod(F.xxhash64("doc_id"), F.lit(_SIDES))).orderBy(*order)
    found = found.withColumn("rank", F.row_number().over(side)).where(F.col("rank") <= ranks)
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order)))
    return found.where(F.col("rank") <= ranks).select(
        "item_id", "rank", F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"), "score")
