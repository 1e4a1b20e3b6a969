"""Ranked search against a score of every document."""

import math
import random
import re

import pytest

from feedscore.llm import search

SCHEMA = "doc_id long, text string, rank string, score int"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(docs, items, ranks):
    held = [(i, terms(text)) for i, text in docs]
    number, length = sum(bool(t) for _, t in held), sum(len(t) for _, t in held)
    out = []
    for item in {i for i, _ in items}:
        scores = {}
        for term in {t for i, text in items if i == item for t in terms(text)}:
            weight = math.floor(1000 * math.log((2 * number + 2) / (2 * sum(term in t for _, t in held) + 1)))
            for at, (_, t) in enumerate(held):
                if term in t:
                    size, times = 50 + 50 * len(t) * number // length, t.count(term)
                    scores[at] = scores.get(at, 0) + weight * (10**9 * times // (1000 * times + 20 * size))
        best = sorted((-score, held[at][0] is None, held[at][0] or 0) for at, score in scores.items() if score)[:ranks]
        out += [(item, rank, None if null else doc, -score) for rank, (score, null, doc) in enumerate(best, 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("block_bytes", [1 << 24, 40])
def test_ranks_match_a_score_of_every_document(spark, monkeypatch, block_bytes):
    draw = random.Random(7)
    known = ["".join(draw.choices("aäbcdé", k=draw.randint(1, 4))) for _ in range(300)]
    prose = lambda n: " ".join(known[min(int(draw.expovariate(0.02)), 299)] for _ in range(n))
    docs = [(i, prose(draw.randint(1, 80))) for i in range(1500)]
    docs += [(2000, None), (2001, ""), (2002, "..."), (7, docs[7][1]), (None, docs[3][1]), (2003, prose(40_000))]
    docs += [(3000 + i, docs[5][1].upper() + "!") for i in range(60)]
    items = [(1, prose(12)), (2, docs[5][1]), (3, "unheard"), (4, None), (5, prose(5)), (5, prose(5)), (None, prose(4))]
    make = lambda rows: spark.createDataFrame([(*row, "a", 1) for row in rows], SCHEMA)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    try:
        found = search.search(spark, make(docs), make(items).withColumnRenamed("doc_id", "item_id"), 20, block_bytes).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(map(tuple, found), key=str) == ranked(docs, items, 20)


def test_empty_tables_give_no_ranks(spark):
    none = spark.createDataFrame([], SCHEMA)
    some = spark.createDataFrame([(1, "a b", "a", 1)], SCHEMA)
    assert search.search(spark, none, some.withColumnRenamed("doc_id", "item_id")).count() == 0
    assert search.search(spark, some, none.withColumnRenamed("doc_id", "item_id")).count() == 0
