"""The labelled CSV grammar: kept lines and the reasons for dropped ones."""

import os
import uuid

from pyspark.sql import functions as F

from feedscore.sources import labelled_csv

LINES = [
    (1, "label,text"),
    (2, "1,good day"),
    (3, "0.0,\"bad, very bad\""),
    (4, "1.0,\"she said \"\"hi\"\"\""),
    (5, "x,not a number"),
    (6, "1,too,many"),
    (7, "1"),
    (8, "0,"),
    (9, ",no label"),
    (10, ""),
    (11, "1,\"unterminated"),
    (12, "1,good day"),
]


def test_kept_and_rejected_lines(spark):
    lines = spark.createDataFrame(
        [("a.csv", n, line) for n, line in LINES], "file_name string, line_no bigint, line string"
    )
    kept = {r["line_no"]: (r["label"], r["text"]) for r in labelled_csv.parse_csv_lines(lines).collect()}
    assert kept == {
        2: (1.0, "good day"),
        3: (0.0, "bad, very bad"),
        4: (1.0, 'she said "hi"'),
        12: (1.0, "good day"),
    }
    rejected = {r["line_no"]: r["reason"] for r in labelled_csv.rejected_csv_lines(lines).collect()}
    assert rejected == {
        5: "bad_label",
        6: "field_count",
        7: "field_count",
        8: "empty_text",
        9: "bad_label",
        10: "blank",
        11: "unterminated_quote",
    }


def test_reader_over_files_agrees_with_line_parser(spark, scratch, tmp_path):
    body = "label,text\n1,good day\n0,\"bad, very bad\"\nx,nope\n1,a,b\n0,\n"
    path = tmp_path / "posts.csv"
    path.write_text(body)
    rows = labelled_csv.read_labelled_csv(spark, str(path)).collect()
    assert sorted((r["label"], r["text"]) for r in rows) == [(0.0, "bad, very bad"), (1.0, "good day")]


def test_training_job_reads_the_rows_the_scan_keeps(spark, sf001):
    from feedscore.plans import csv_scan

    report = csv_scan.train_sentiment_model(spark, sf001).first()
    kept = csv_scan.labelled_csv_scan(spark, sf001).count()
    assert report["valid_rows"] == kept
    assert report["train_rows"] + report["test_rows"] == kept
    assert abs(report["test_rows"] - 0.3 * kept) <= 3 * (0.21 * kept) ** 0.5
    assert report["accuracy"] == report["correct"] / report["test_rows"]


def test_a_long_quoted_line_with_many_quotes_is_kept(spark):
    # Made-up text: 20,000 escaped quotes and commas in one field.
    line = '1,"' + 'say ""hi"", ' * 10_000 + '"'
    row = spark.createDataFrame([(line,)], "line string").select(
        labelled_csv.parse_line(F.col("line")).alias("p")).first().p
    assert (row.label, row.reason) == (1.0, None)
    assert row.text == 'say "hi", ' * 10_000


def test_landed_parts_hold_the_rows_that_the_scan_keeps(spark, scratch):
    # Made-up lines: a first line that looks like data, backslashes, quotes and spaces at the ends.
    odd = ["1,first", *(line for _, line in LINES[1:]), '0," kept \\ as ""written"" "', "1, \t end ", "0,\\", '1,a"b"c']
    rows = [("a.csv", n, line) for n, line in enumerate(odd, 1)]
    rows += [("b.csv", n, f"{n % 2},text {n}") for n in range(1, 3001)]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        path = labelled_csv.write_csv_lines(lines, os.path.join(scratch, uuid.uuid4().hex))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    parts = [name for name in os.listdir(f"{path}/file_name=b.csv") if name.endswith(".csv")]
    assert len(parts) > 3
    pairs = lambda df: sorted((r.label, r.text) for r in df.collect())
    assert pairs(labelled_csv.read_labelled_csv_lines(spark, path)) == pairs(labelled_csv.parse_csv_lines(lines))
