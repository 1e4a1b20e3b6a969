"""Hold-out metrics against their definitions."""

import random

from feedscore.operators import evaluation


def rank_auc(rows):
    pos = [s for s, y in rows if y == 1.0]
    neg = [s for s, y in rows if y == 0.0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_exact_auc_counts_ties_half(spark):
    rng = random.Random(3)
    rows = [(float(rng.randint(0, 20)), float(rng.random() < 0.4)) for _ in range(400)]
    df = spark.createDataFrame(rows, "raw_margin double, label double")
    assert abs(evaluation.exact_auc(df) - rank_auc(rows)) < 1e-12


def test_binned_auc_is_exact_with_few_distinct_scores(spark):
    rng = random.Random(4)
    rows = [(float(rng.randint(0, 50)), float(rng.random() < 0.5)) for _ in range(500)]
    df = spark.createDataFrame(rows, "raw_margin double, label double")
    got = evaluation.binned_auc(df).first()
    assert got["bins"] <= 51
    assert abs(got["auc"] - rank_auc(rows)) < 1e-12


def test_binned_auc_bounds_bins(spark):
    rng = random.Random(6)
    rows = [(rng.gauss(0, 1) + y, y) for y in [float(rng.random() < 0.5) for _ in range(3000)]]
    df = spark.createDataFrame(rows, "raw_margin double, label double")
    got = evaluation.binned_auc(df, max_bins=100).first()
    assert got["bins"] <= 100
    assert abs(got["auc"] - rank_auc(rows)) < 0.01


def test_auc_of_one_class_is_null(spark):
    df = spark.createDataFrame([(0.3, 1.0), (0.5, 1.0)], "raw_margin double, label double")
    assert evaluation.exact_auc(df) is None


def test_accuracy_and_confusion(spark):
    df = spark.createDataFrame(
        [(1.0, 1.0), (1.0, 0.0), (0.0, 0.0), (0.0, 0.0), (0.0, 1.0)], "label double, prediction double"
    )
    acc = evaluation.accuracy(df).first()
    assert (acc["test_rows"], acc["correct"]) == (5, 3)
    cells = {(r["label"], r["prediction"]): r["posts"] for r in evaluation.confusion_matrix(df).collect()}
    assert cells[(1.0, 1.0)] == 1 and cells[(0.0, 0.0)] == 2 and cells[(1.0, 0.0)] == 1
