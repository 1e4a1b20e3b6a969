"""The corpus pipeline: which documents its stages keep."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from feedscore.llm.line_dedup import drop_repeated_lines

SCHEMA = "doc_id long, text string, n_chars long, class_id string"


def lines(seed, count):
    """Made-up lines of ten words."""
    draw = random.Random(seed)
    return [" ".join("".join(draw.choices("abcdefgh", k=6)) for _ in range(10)) for _ in range(count)]


def rows(spark, texts):
    return spark.createDataFrame([(i, t, len(t or ""), "x") for i, t in texts], SCHEMA)


def test_no_copies_or_scraps_are_left(spark):
    base, other = lines(1, 20), lines(2, 12)
    near = [*base[:10], "one changed line", *base[11:]]
    edited = [line if i % 4 else line.replace(line.split()[3], "new") for i, line in enumerate(other)]
    texts = [(1, "\n".join(base)), (2, "\n".join(base)), (3, "\n".join(near)), (4, " ".join(other)), (5, " ".join(edited)),
             (5, " ".join(other)), (None, "\n".join(base)), (None, " ".join(lines(3, 9))), (None, " ".join(lines(3, 9))),
             (None, None), (6, ""), (7, "\n".join(base[:5] + lines(4, 15)))]
    docs = rows(spark, texts)
    for stage in (corpus_pipeline.remove_repeated_lines, corpus_pipeline.keep_one_near_duplicate):
        docs = stage(spark, docs, "")
        assert docs.columns == ["doc_id", "text", "n_chars", "class_id"]
    kept = sorted(((r.doc_id, r.text) for r in docs.collect()), key=lambda r: (r[0] is None, r[0] or 0))
    assert [i for i, _ in kept] == [4, 6, 7, None, None]
    # Null ids come first where passages are kept, last where one of several documents is.
    assert dict(kept)[7] == "\n".join(lines(4, 15))
    assert {t for i, t in kept if i is None} == {"\n".join(base), " ".join(lines(3, 9))}
    none = rows(spark, [(1, "x")]).where("false")
    assert corpus_pipeline.keep_one_near_duplicate(spark, corpus_pipeline.remove_repeated_lines(spark, none, ""), "").count() == 0


def test_a_window_that_overlaps_its_repeat_stays_whole(spark):
    texts = [(1, "a\na\na\na\na"), (2, "p\nq\np\nq\np\nq"), (3, "x\ny\nz\nw\nx\ny\nz")]
    found = {r.doc_id: r.text for r in drop_repeated_lines(rows(spark, texts)).collect()}
    assert found == {1: "a\na\na", 2: "p\nq\np\nq", 3: "x\ny\nz\nw"}


def test_whole_run_keeps_and_encodes_each_text_once(spark, sf001):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of vocabularies")
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = corpus_pipeline.run(spark, sf001)
    assert found.groupBy("decoded").count().where("count > 1").count() == 0
    assert 0 < found.join(docs.select("doc_id"), "doc_id", "left_semi").count() == found.count() < docs.count()
    assert found.where(F.size("ids") != F.col("n_ids")).count() == 0
