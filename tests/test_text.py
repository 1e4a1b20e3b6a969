"""The stream's text cleaner and the model tokenizer, on hand-built descriptions."""

import pytest
from pyspark.ml.feature import Tokenizer
from pyspark.sql import functions as F

from feedscore.functions import text

CASES = [
    # (description, word tokens after cleaning, squeezed and joined content)
    ("<p>Great <b>NEWS</b> today!</p>", ["great", "news", "today"], "great news today"),
    ("Visit http://example.com/a?b=1 now", ["visit", "now"], "visit now"),
    ("see www.example.org/page,and more", ["see", "more"], "see more"),
    ("Soooo goooood!!!", ["soooo", "goooood"], "soo good"),
    ("café naïve plain", ["plain"], "plain"),
    ("it’s fine", ["fine"], "fine"),
    ("abc123 def", ["def"], "def"),
    ("multi\nline\ttext\r\nhere", ["multi", "line", "text", "here"], "multi line text here"),
    ("<a href='x'>link</a><img src=y>", ["link"], "link"),
    ("", [], ""),
    ("12345", [], ""),
    ("@user #tag word", ["user", "tag", "word"], "user tag word"),
    ("<script>var x = 1;</script>", ["var", "x"], "var x"),
    ("open <tag without close", ["open", "tag", "without", "close"], "open tag without close"),
]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame([(d,) for d, _, _ in CASES], "description string")


def test_word_tokens(rows):
    got = {r[0]: r[1] for r in rows.select("description", text.word_tokens("description")).collect()}
    for description, tokens, _ in CASES:
        assert got[description] == tokens, description


def test_clean_text(rows):
    got = {r[0]: r[1] for r in rows.select("description", text.clean_text("description")).collect()}
    for description, _, content in CASES:
        assert got[description] == content, description


def test_strip_html_keeps_case_and_unclosed_tag(spark):
    df = spark.createDataFrame([("A<b>B</b>C <open",)], "d string")
    assert df.select(text.strip_html("d")).first()[0] == "ABC <open"


def test_strip_urls_blanks_links_with_one_space(spark):
    df = spark.createDataFrame([("X https://a.b/c Y",), ("www.q.com",)], "d string")
    assert [r[0] for r in df.select(text.strip_urls("d")).collect()] == ["x   y", " "]


def test_squeeze_cuts_only_the_first_run(spark):
    df = spark.createDataFrame([("aaabbbb",), ("hello",), ("zzz",), ("abcccdddd",)], "w string")
    got = [r[0] for r in df.select(text.squeeze("w")).collect()]
    assert got == ["aabbbb", "hello", "zz", "abccdddd"]


def test_null_description_gives_null(spark):
    df = spark.createDataFrame([(None,)], "d string")
    assert df.select(text.clean_text("d")).first()[0] is None


def test_whitespace_terms_match_ml_tokenizer(spark):
    samples = ["Hello  World", " lead", "trail  ", "", "a\tb\nc", "MiXeD Case", "   "]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(samples)], "id int, text string")
    ml = Tokenizer(inputCol="text", outputCol="words").transform(df)
    ours = ml.select("id", "words", text.whitespace_terms("text").alias("ours")).collect()
    for r in ours:
        assert r["ours"] == r["words"], samples[r["id"]]


def test_word_frequencies_count_entries_without_a_group_per_entry_and_word(spark, tmp_path):
    from feedscore.plans import feed_text

    rows = [(1, "f", "a", "good day good"), (2, "f", "a", "later"), (3, "f", "b", "day"), (4, "g", "a", None), (5, "g", "c", "")]
    spark.createDataFrame(rows, "fetch_id long, feed_url string, guid string, description string").selectExpr(
        "*", "timestamp_seconds(fetch_id) AS fetched_at", "array('x') AS links").write.parquet(f"{tmp_path}/feed_items.parquet")
    found = feed_text.corpus_word_frequencies(spark, str(tmp_path))
    assert {tuple(r) for r in found.collect()} == {("good", 2, 1), ("day", 2, 2)}
    # One shuffle brings the rows of an entry together, one the uses of a word.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Aggregate [") == 2
