"""Training files, doubted labels and monthly models, on posts made up for the tests."""

from datetime import datetime

from feedscore.plans import retraining
from feedscore.sources.labelled_csv import read_labelled_csv_lines
from feedscore.sources.labelled_csv import write_labelled_csv
from feedscore.sources.tables import load_latest_model, tables_stamp

POSTS = "post_id long, label double, content string"


def test_each_text_once_with_the_label_of_most_posts(spark, scratch):
    rows = [(1, 1.0, "good day"), (2, 1.0, "good day"), (3, 0.0, "good day"), (4, 0.0, "bad"), (5, 1.0, "so so"),
            (6, 0.0, "so so"), (7, None, "good"), (8, 1.0, ""), (9, 1.0, ' it\'s, "quoted" '), (10, 0.5, "half")]
    texts = retraining.settled_texts(spark.createDataFrame(rows, POSTS))
    assert {tuple(r) for r in texts.collect()} == {
        ("good day", 1.0, 2, 1), ("bad", 0.0, 0, 1), (' it\'s, "quoted" ', 1.0, 1, 0)}
    write_labelled_csv(texts, path := f"{scratch}/training-texts")
    found = read_labelled_csv_lines(spark, path).select("text", "label").collect()
    assert sorted(map(tuple, found)) == sorted((r.text, r.label) for r in texts.collect())


def test_a_wrong_label_is_doubted(spark):
    rows = [(i, float(i % 2), f"{'fine' if i % 2 else 'awful'} word{i}") for i in range(200)]
    rows += [(900, 0.0, "fine fine fine"), (901, 1.0, "fine fine fine"), (902, None, "fine"), (903, 1.0, "")]
    found = {r.post_id: r for r in retraining.doubted_labels(spark.createDataFrame(rows, POSTS)).collect()}
    assert set(found) == {*range(200), 900, 901}
    assert {i for i, r in found.items() if r.suspect} == {900}
    assert found[900].probability == found[901].probability
    single = retraining.doubted_labels(spark.createDataFrame(rows[:1] * 2, POSTS)).collect()
    assert [(r.probability, r.suspect) for r in single] == [(None, False)] * 2
    assert retraining.doubted_labels(spark.createDataFrame([], POSTS)).collect() == []


def test_a_new_model_serves_only_if_it_does_better(spark, scratch):
    words = {0.0: "awful", 1.0: "fine"}
    rows = [(float(i % 2), f"{words[float(i % 2)]} word{i}", datetime(2025, month, 3)) for month in (11, 12) for i in range(40)]
    # In January the words change their meaning, and February goes on like that.
    rows += [(float(i % 2), f"{words[1.0 - i % 2]} word{i}", datetime(2026, month, 3)) for month in (1, 2) for i in range(200)]
    posts = spark.createDataFrame(rows, "label double, content string, created_at timestamp")
    found = [tuple(r) for r in retraining.retrain_monthly(posts, f"{scratch}/monthly").orderBy("month_start").collect()]
    assert [r[0] for r in found] == [datetime(2025, 12, 1), datetime(2026, 1, 1), datetime(2026, 2, 1)]
    assert [r[1:3] for r in found] == [(40, 40), (80, 200), (280, 200)]
    assert [r[3:] for r in found] == [(40, None, True), (0, 0, False), (200, 0, True)]
    assert load_latest_model(spark, f"{scratch}/monthly") is not None
    assert retraining.retrain_monthly(posts.limit(0), f"{scratch}/none").collect() == []


def test_a_rewritten_table_gets_a_new_stamp(spark, scratch):
    folder = f"{scratch}/stamped"
    write = lambda rows: spark.range(rows).write.mode("append").parquet(f"{folder}/posts.parquet")
    write(3)
    first = tables_stamp(spark, folder, "posts")
    assert first == tables_stamp(spark, folder, "posts")
    write(3)
    assert first != tables_stamp(spark, folder, "posts")
