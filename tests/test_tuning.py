"""The candidate search against plain fits of the whole model."""

import random

import pytest

from feedscore.operators import evaluation, model
from feedscore.plans import training


def test_fold_scores_equal_those_of_the_whole_model(spark):
    # Made-up posts whose words only lean towards a label, so that no score is perfect.
    draw = random.Random(3)
    rows = [(i % 5, float(i % 2), " ".join(draw.choices("abcdefgh", [3 if i % 2 else 2] * 4 + [2] * 4, k=6)))
            for i in range(200)]
    posts = spark.createDataFrame(rows, "fold int, label double, text string").persist()
    found = training._fold_scores(posts, model.LOGISTIC, 1, 4)
    assert [row[:4] for row in found] == [(reg, 1, 160, 40) for reg in training.REG_PARAM_GRID]
    whole = model.fit(posts.where("fold != 1"), model.LOGISTIC, found[0][0])
    want = evaluation.exact_auc(model.score(whole, posts.where("fold = 1"), ["label"]))
    assert found[0][4] == pytest.approx(want, abs=0.01)


def test_best_candidate_has_the_highest_mean_and_then_the_smaller_value(spark):
    folds = spark.createDataFrame(
        [(0.004, 0.5), (0.004, 0.5), (0.005, 0.75), (0.005, 0.5), (0.01, 0.5), (0.01, 0.75)], "reg_param double, auc double")
    found = {(r.reg_param, r.mean_auc, r.is_best) for r in training._mean_auc(folds).collect()}
    assert found == {(0.004, 0.5, False), (0.005, 0.625, True), (0.01, 0.625, False)}


def test_csv_tuning_averages_its_folds_and_marks_the_best(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(training, "REG_PARAM_GRID", (0.004, 0.01))
    monkeypatch.setattr(training, "FOLDS", 2)
    scores, fold_scores = [], training._fold_scores
    monkeypatch.setattr(training, "_fold_scores", lambda *args: scores.extend(part := fold_scores(*args)) or part)
    draw = random.Random(4)
    lines = [f"{i % 2},{' '.join(draw.choices('abcdefgh', [3 if i % 2 else 2] * 4 + [2] * 4, k=6))}" for i in range(120)]
    (tmp_path / "posts.csv").write_text("\n".join(["label,text", *lines, "x,not a row"]))
    found = {r.reg_param: r for r in training.tune_from_csv(spark, str(tmp_path), kind=model.LOGISTIC).collect()}
    assert sum(row[3] for row in scores) == 2 * 120
    means = {reg: sum(row[4] for row in scores if row[0] == reg) / 2 for reg in (0.004, 0.01)}
    assert {reg: r.mean_auc for reg, r in found.items()} == pytest.approx(means)
    best = max(means, key=lambda reg: (means[reg], -reg))
    assert [reg for reg, r in found.items() if r.is_best] == [best]
