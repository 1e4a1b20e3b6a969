"""Jobs of the dictionary step: lookup, nearest words and corrected feed and post texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscore.functions import text
from feedscore.operators import entries, spelling
from feedscore.plans import feed_text
from feedscore.operators.joins import maybe_broadcast
from feedscore.session import job_dir, read_table
from feedscore.sources import dictionary as dictionary_source
from feedscore.sources import posts as post_source


def load_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The checked word list of the ``dictionary_lines`` table."""
    return dictionary_source.checked_dictionary(read_table(spark, tables_dir, "dictionary_lines"))


def correction_memory(spark: SparkSession) -> str:
    """The folder of corrections that batch jobs and streams share."""
    return job_dir(spark, "corrections")


def dictionary_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct dictionary words; an empty word list is an error."""
    return load_dictionary(spark, tables_dir)


def _described(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-null descriptions with a compact id and their squeezed tokens."""
    items = read_table(spark, tables_dir, "feed_items")
    d = items.select("description").where(F.col("description").isNotNull()).distinct()
    return d.select(
        F.sha2("description", 256).alias("desc_id"),
        "description",
        text.squeezed_tokens("description").alias("words"),
    )


def feed_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct squeezed feed words with the number of distinct descriptions holding them."""
    d = _described(spark, tables_dir)
    return (
        d.select(F.explode(F.array_distinct("words")).alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("descriptions"))
    )


def dictionary_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feed word, whether the dictionary holds it, and in how many descriptions."""
    words = feed_words(spark, tables_dir)
    dictionary = maybe_broadcast(load_dictionary(spark, tables_dir).withColumn("known", F.lit(True)))
    joined = words.join(dictionary, "word", "left")
    return joined.select("word", F.coalesce("known", F.lit(False)).alias("known"), "descriptions")


def nearest_dictionary_word(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each unknown feed word with its nearest dictionary word and their distance."""
    dictionary = load_dictionary(spark, tables_dir)
    _, unknown = spelling.split_known(feed_words(spark, tables_dir), dictionary)
    return spelling.nearest_words(unknown, dictionary)


def spell_corrected_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct description's squeezed words, corrected against the dictionary."""
    dictionary = load_dictionary(spark, tables_dir)
    d = _described(spark, tables_dir)
    fixed = spelling.correct_token_lists(d, ["desc_id"], "words", dictionary)
    return fixed.select("description", "tokens")


def corrected_entries(items: DataFrame, dictionary: DataFrame,
                      extra: tuple[str, ...] = ()) -> DataFrame:
    """Entries whose first row has a description, with ``content`` cleaned and corrected.

    ``extra`` columns of the first row are carried along.
    """
    first = entries.first_rows(items, extra).where(F.col("description").isNotNull())
    tokens = first.withColumn("words", text.squeezed_tokens("description"))
    fixed = spelling.correct_token_lists(tokens, entries.KEY, "words", dictionary,
                                         memory=correction_memory(items.sparkSession))
    return fixed.withColumn("content", F.array_join("tokens", " ")).drop("words", "tokens")


def normalize_feed_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each entry's final scoring text: cleaned, squeezed, corrected and joined."""
    items = read_table(spark, tables_dir, "feed_items")
    fixed = corrected_entries(items, load_dictionary(spark, tables_dir))
    return fixed.select(*entries.KEY, "link", "content")


def misspelling_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each unknown word of the entries with its correction, distance and use counts."""
    dictionary = load_dictionary(spark, tables_dir)
    words = feed_text.entry_word_uses(read_table(spark, tables_dir, "feed_items"))
    unknown = words.join(maybe_broadcast(dictionary), "word", "left_anti")
    counts = unknown.groupBy("word").agg(F.count("*").alias("occurrences"), F.count_if("first").alias("entries"))
    nearest = spelling.nearest_words(counts.select("word"), dictionary)
    return counts.join(nearest, "word").select("word", "correction", "distance", "occurrences", "entries")


def correction_rate_per_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed: words of its entries, how many the dictionary lacks, and their share."""
    dictionary = maybe_broadcast(load_dictionary(spark, tables_dir).withColumn("known", F.lit(True)))
    items = read_table(spark, tables_dir, "feed_items")
    first = entries.first_rows(items)
    words = first.select("feed_url", F.explode_outer(text.squeezed_tokens("description")).alias("word"))
    joined = words.join(dictionary, "word", "left")
    per_feed = joined.groupBy("feed_url").agg(
        F.count("word").alias("words"),
        F.count_if(F.col("word").isNotNull() & F.col("known").isNull()).alias("corrected"),
    )
    return per_feed.withColumn(
        "rate", F.when(F.col("words") > 0, F.col("corrected") / F.col("words"))
    )


def corrected_posts(posts: DataFrame, dictionary: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Distinct posts with text, cleaned and corrected like feed entries; ``extra`` columns are kept."""
    distinct = post_source.distinct_posts(posts).where(F.col("text").isNotNull())
    tokens = distinct.select("post_id", "label", *extra, text.squeezed_tokens("text").alias("words"))
    fixed = spelling.correct_token_lists(tokens, ["post_id"], "words", dictionary,
                                         memory=correction_memory(posts.sparkSession))
    return fixed.select("post_id", "label", *extra, F.array_join("tokens", " ").alias("content"))


def spell_correct_labelled_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each post cleaned and spell-corrected with the stream's full text chain."""
    return corrected_posts(
        read_table(spark, tables_dir, "labelled_posts"), load_dictionary(spark, tables_dir)
    )


DICTIONARY_SCAN_SQL = """
SELECT DISTINCT word FROM dictionary_lines WHERE word <> ''
"""

DICTIONARY_LOOKUP_SQL = f"""
WITH d AS (SELECT DISTINCT description FROM feed_items WHERE description IS NOT NULL),
w AS (SELECT DISTINCT description,
             unnest(list_transform({feed_text.TOKENS_SQL}, lambda w: {feed_text.squeeze_sql('w')})) AS word
      FROM d)
SELECT word, word IN (SELECT word FROM dictionary_lines) AS known, count(*) AS descriptions
FROM w GROUP BY word
"""
