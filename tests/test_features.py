"""Hashed term counts and IDF weights against values worked out by hand."""

import math

import pytest

from feedscore.plans import training

BAD = 145380  # the hashed bucket of "bad"


@pytest.fixture(scope="module")
def posts(spark, tmp_path_factory):
    """Made-up posts: ids ending in 7, 8 or 9 are held out of training."""
    folder = str(tmp_path_factory.mktemp("posts"))
    rows = [(1, 0, "Bad bad day"), (2, 1, "day"), (3, 0, "bad"), (8, 0, "bad news bad"), (4, None, "bad"), (5, 1, None)]
    spark.createDataFrame(rows, "post_id long, label int, text string").write.parquet(f"{folder}/labelled_posts.parquet")
    return folder


def test_terms_are_counted_by_bucket(spark, posts):
    found = training.hashed_term_counts(spark, posts).where(f"bucket = {BAD}").collect()
    assert {r.post_id: r["count"] for r in found} == {1: 2, 3: 1, 8: 2}


def test_idf_counts_training_posts_only(spark, posts):
    row = training.idf_weights(spark, posts).where(f"bucket = {BAD}").first()
    assert row.doc_freq == 2 and row.idf == pytest.approx(math.log(4 / 3))


def test_weights_are_counts_times_idf(spark, posts):
    found = {(r.post_id, r.bucket): r.weight for r in training.tfidf_vectors(spark, posts).collect()}
    assert found[1, BAD] == found[8, BAD] == pytest.approx(2 * math.log(4 / 3))
    news = [w for (post, bucket), w in found.items() if post == 8 and bucket != BAD]
    assert news == [pytest.approx(math.log(4))]
