"""Versioned result tables and keyed splits."""

from pyspark.sql import functions as F

from feedscore.operators.sampling import cap_rows
from feedscore.sources import posts
from feedscore.sources.tables import read_latest, write_version


def test_rerun_replaces_the_visible_version(spark, scratch):
    table = f"{scratch}/versions-test"
    write_version(spark.range(3), table)
    write_version(spark.range(5), table)
    assert read_latest(spark, table).count() == 5


def test_keyed_side_is_post_id_mod_ten(spark):
    df = spark.range(100).withColumnRenamed("id", "post_id")
    sides = {r["post_id"]: r["side"] for r in df.select("post_id", posts.keyed_side().alias("side")).collect()}
    assert all(sides[i] == ("train" if i % 10 < 7 else "test") for i in range(100))


def test_cap_rows_keeps_each_row_once(spark):
    capped = cap_rows(spark.range(1000), 300)
    assert capped.count() == 300
    assert capped.select(F.count_distinct("id")).first()[0] == 300
