"""The sentiment model learns a separable made-up corpus and survives a save/load round trip."""

import random

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from feedscore.operators import evaluation, model

# Made-up short posts: each carries words of one sentiment plus shared filler words.
POSITIVE = ["love", "great", "happy", "wonderful", "best"]
NEGATIVE = ["hate", "awful", "sad", "terrible", "worst"]
FILLER = ["the", "day", "was", "a", "so", "today", "really"]


def corpus(n, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        label = float(i % 2)
        words = rng.sample(POSITIVE if label else NEGATIVE, 2) + rng.sample(FILLER, 3)
        rng.shuffle(words)
        rows.append((i, label, " ".join(words).upper() if i % 7 == 0 else " ".join(words)))
    return rows


@pytest.fixture(scope="module")
def split(spark):
    schema = "post_id bigint, label double, text string"
    return spark.createDataFrame(corpus(300, 1), schema), spark.createDataFrame(corpus(100, 2), schema)


@pytest.fixture(scope="module")
def fitted(split):
    return model.fit(split[0])


def test_logistic_model_learns(fitted, split):
    scored = model.score(fitted, split[1], ["post_id", "label"])
    acc = evaluation.accuracy(scored).first()
    assert acc["accuracy"] == 1.0
    assert evaluation.exact_auc(scored) == 1.0
    probs = scored.select(F.min("probability"), F.max("probability")).first()
    assert 0.0 <= probs[0] < 0.5 < probs[1] <= 1.0


def test_model_settings(fitted):
    tokenizer, hashing, idf, clf = fitted.stages
    assert hashing.getNumFeatures() == 262_144 and not hashing.getBinary()
    assert clf.getRegParam() == 0.005 and clf.getMaxIter() == 300 and clf.getTol() == 1e-6


def test_round_trip_scores_identically(fitted, split, scratch):
    path = f"{scratch}/model-{random.randrange(1 << 30)}"
    fitted.write().save(path)
    loaded = PipelineModel.load(path)
    a = model.score(fitted, split[1], ["post_id"]).collect()
    b = model.score(loaded, split[1], ["post_id"]).collect()
    assert sorted(a) == sorted(b)


def test_linear_svm_learns(split):
    # A short optimiser budget suffices on a separable corpus and keeps the test quick.
    svm = model.fit(split[0], model.SVM, max_iter=15)
    scored = model.score(svm, split[1], ["label"])
    assert "probability" not in scored.columns
    assert evaluation.accuracy(scored).first()["accuracy"] == 1.0


def test_objective_is_the_minimised_loss(fitted, split):
    value = model.objective(fitted, split[0])
    assert 0.0 < value < 0.7


def test_a_fit_reads_few_large_parts(spark, monkeypatch):
    parts = []

    class Fit:
        def fit(self, rows):
            parts.append(rows.rdd.getNumPartitions())

    monkeypatch.setattr(model, "sentiment_pipeline", lambda *_: Fit())
    rows = spark.range(100).selectExpr("id % 2 + 0D AS label", "'word' AS text").repartition(40)
    model.fit(rows)
    monkeypatch.setattr(model, "ROWS_PER_TASK", 1)
    model.fit(rows)
    assert parts == [1, spark.sparkContext.defaultParallelism]
