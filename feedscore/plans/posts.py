"""Jobs over the labelled posts: cleaning, splits, balance and contradictions."""

from __future__ import annotations

from pyspark.ml.feature import Tokenizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedscore.functions import text
from feedscore.sources import posts as post_source
from feedscore.session import read_table

DICTIONARY_SIZE = 1000


def _posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "labelled_posts")


def cleaned_posts(posts: DataFrame) -> DataFrame:
    """Distinct posts with text, cleaned like feed descriptions (no dictionary step)."""
    distinct = post_source.distinct_posts(posts).where(F.col("text").isNotNull())
    return distinct.select("post_id", "label", text.clean_text("text").alias("content"))


def clean_labelled_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each post's text cleaned as the stream cleans feed descriptions."""
    return cleaned_posts(_posts(spark, tables_dir))


def keyed_train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable posts split 70/30 by post_id mod 10."""
    return post_source.keyed_split(_posts(spark, tables_dir)).select("post_id", "label", "side")


def random_train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable posts split 70/30 at random with seed 11."""
    return post_source.random_split(_posts(spark, tables_dir)).select("post_id", "label", "side")


def whitespace_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each usable post's raw model terms, from the model's own tokenizer stage."""
    usable = post_source.usable_posts(_posts(spark, tables_dir))
    return Tokenizer(inputCol="text", outputCol="words").transform(usable).select("post_id", "words")


def label_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per label (null included) and how many have non-empty text."""
    distinct = post_source.distinct_posts(_posts(spark, tables_dir))
    has_text = F.col("text").isNotNull() & (F.col("text") != "")
    return distinct.groupBy("label").agg(
        F.count("*").alias("posts"), F.count_if(has_text).alias("with_text")
    )


def duplicate_training_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts shared by two or more posts, with the labels they carry."""
    distinct = post_source.distinct_posts(_posts(spark, tables_dir)).where(F.col("text").isNotNull())
    grouped = distinct.groupBy("text").agg(
        F.count("*").alias("posts"),
        F.count_if(F.col("label") == 1.0).alias("positive"),
        F.count_if(F.col("label") == 0.0).alias("negative"),
        F.count_if(F.col("label").isNull()).alias("unlabelled"),
    )
    return grouped.where(F.col("posts") >= 2)


def conflicting_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned texts that occur under both labels."""
    cleaned = cleaned_posts(_posts(spark, tables_dir)).where(
        F.col("label").isNotNull() & (F.col("content") != "")
    )
    grouped = cleaned.groupBy("content").agg(
        F.count_if(F.col("label") == 1.0).alias("positive"),
        F.count_if(F.col("label") == 0.0).alias("negative"),
    )
    return grouped.where((F.col("positive") > 0) & (F.col("negative") > 0))


def build_dictionary_from_corpus(spark: SparkSession, tables_dir: str,
                                 size: int = DICTIONARY_SIZE) -> DataFrame:
    """The ``size`` most used word tokens of English posts, ranked, ties by word."""
    distinct = post_source.distinct_posts(_posts(spark, tables_dir)).where(
        (F.col("lang") == "en") & F.col("text").isNotNull()
    )
    counts = distinct.select(F.explode(text.word_tokens("text")).alias("word")).groupBy("word").agg(
        F.count("*").alias("occurrences")
    )
    # A global top-k: each partition keeps its best ``size`` rows before the final merge.
    top = counts.orderBy(F.desc("occurrences"), F.asc("word")).limit(size)
    order = Window.orderBy(F.desc("occurrences"), F.asc("word"))
    return top.select("word", "occurrences", F.row_number().over(order).alias("rank"))


# DuckDB statements of the same results, used by the tests as independent oracles.
KEYED_TRAIN_TEST_SPLIT_SQL = """
SELECT DISTINCT post_id, label, CASE WHEN post_id % 10 < 7 THEN 'train' ELSE 'test' END AS side
FROM labelled_posts WHERE label IS NOT NULL AND text IS NOT NULL
"""

LABEL_BALANCE_SQL = """
SELECT label, count(*) AS posts, count(*) FILTER (WHERE text IS NOT NULL AND text <> '') AS with_text
FROM (SELECT DISTINCT * FROM labelled_posts) GROUP BY label
"""

DUPLICATE_TRAINING_TEXTS_SQL = """
SELECT text, count(*) AS posts, count(*) FILTER (WHERE label = 1.0) AS positive,
       count(*) FILTER (WHERE label = 0.0) AS negative,
       count(*) FILTER (WHERE label IS NULL) AS unlabelled
FROM (SELECT DISTINCT * FROM labelled_posts) WHERE text IS NOT NULL
GROUP BY text HAVING count(*) >= 2
"""
