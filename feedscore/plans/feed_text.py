"""Jobs over feed descriptions: the cleaner's steps, word statistics and unscorable entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscore.functions import dates, text
from feedscore.operators import entries
from feedscore.plans.feed_entries import PUB_DATE_SQL
from feedscore.session import read_table


def _descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-null descriptions of the delivered feed rows."""
    items = read_table(spark, tables_dir, "feed_items")
    return items.select("description").where(F.col("description").isNotNull()).distinct()


def strip_html_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct description with every ``<...>`` span deleted."""
    d = _descriptions(spark, tables_dir)
    return d.select("description", text.strip_html("description").alias("stripped"))


def strip_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct description lower-cased, without tags, with links blanked out."""
    d = _descriptions(spark, tables_dir)
    return d.select("description", text.strip_urls("description").alias("without_urls"))


def word_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct description's a-z word tokens, in order, duplicates kept."""
    d = _descriptions(spark, tables_dir)
    return d.select("description", text.word_tokens("description").alias("tokens"))


def squeeze_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct word token with its first run of 3+ equal letters cut to two."""
    d = _descriptions(spark, tables_dir)
    tokens = d.select(F.explode(text.word_tokens("description")).alias("token")).distinct()
    return tokens.select("token", text.squeeze("token").alias("squeezed"))


def clean_feed_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct description cleaned into squeezed lower-case words joined by spaces."""
    d = _descriptions(spark, tables_dir)
    return d.select("description", text.clean_text("description").alias("content"))


def feed_pub_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct written publication date with its UTC timestamp, or null."""
    items = read_table(spark, tables_dir, "feed_items")
    written = items.select("pub_date").where(F.col("pub_date").isNotNull()).distinct()
    return written.select("pub_date", dates.parse_pub_date("pub_date").alias("published_at"))


def entry_contents(items: DataFrame) -> DataFrame:
    """Entries with their first row's description cleaned (content null when no description)."""
    first = entries.first_rows(items)
    return first.withColumn(
        "content",
        F.when(F.col("description").isNotNull(), text.clean_text("description")),
    )


def entry_word_uses(items: DataFrame) -> DataFrame:
    """Each use of a word in the distinct entries: ``word``, and ``first``, true once per entry and word."""
    ordered = entries.first_rows(items).select(F.array_sort(text.squeezed_tokens("description")).alias("ordered"))
    return ordered.select(F.inline(text.word_uses("ordered")))


def corpus_word_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uses of each cleaned word over distinct entries, and the number of entries using it."""
    return entry_word_uses(read_table(spark, tables_dir, "feed_items")).groupBy("word").agg(
        F.count("*").alias("occurrences"), F.count_if("first").alias("entries")
    )


def dropped_feed_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and reason, the entries that cannot be scored."""
    items = read_table(spark, tables_dir, "feed_items")
    cleaned = entry_contents(items)
    reason = F.when(F.col("description").isNull(), "no_description").when(
        F.col("content") == "", "empty_content"
    )
    return (
        cleaned.select("feed_url", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .groupBy("feed_url", "reason")
        .agg(F.count("*").alias("entries"))
    )


# DuckDB statements of the same results, used by the tests as independent oracles.
# DuckDB's regexes have no back-references, so the first-run squeeze is written with
# an alternation of the 26 letter runs.
LETTER_RUN = "|".join(f"{c}{{3,}}" for c in "abcdefghijklmnopqrstuvwxyz")

STRIP_HTML_TAGS_SQL = """
SELECT description, regexp_replace(description, '<[^>]*>', '', 'g') AS stripped
FROM (SELECT DISTINCT description FROM feed_items WHERE description IS NOT NULL)
"""

STRIP_URLS_SQL = """
SELECT description,
       regexp_replace(regexp_replace(lower(description), '<[^>]*>', '', 'g'),
                      '(www\\.|https?://)[^ ]+', ' ', 'g') AS without_urls
FROM (SELECT DISTINCT description FROM feed_items WHERE description IS NOT NULL)
"""

TOKENS_SQL = """
list_filter(
  regexp_split_to_array(
    regexp_replace(regexp_replace(lower(description), '<[^>]*>', '', 'g'),
                   '(www\\.|https?://)[^ ]+', ' ', 'g'),
    '[[:punct:] \\t\\r\\n]+'),
  lambda w: regexp_full_match(w, '[a-z]+'))
"""

WORD_TOKENS_SQL = f"""
SELECT description, {TOKENS_SQL} AS tokens
FROM (SELECT DISTINCT description FROM feed_items WHERE description IS NOT NULL)
"""



def squeeze_sql(word: str) -> str:
    return f"regexp_replace({word}, '{LETTER_RUN}', left(regexp_extract({word}, '{LETTER_RUN}'), 2))"


SQUEEZE_REPEATS_SQL = f"""
SELECT token, {squeeze_sql('token')} AS squeezed
FROM (SELECT DISTINCT unnest({TOKENS_SQL}) AS token
      FROM (SELECT DISTINCT description FROM feed_items WHERE description IS NOT NULL))
"""

CLEAN_FEED_TEXT_SQL = f"""
SELECT description,
       array_to_string(list_transform({TOKENS_SQL}, lambda w: {squeeze_sql('w')}), ' ') AS content
FROM (SELECT DISTINCT description FROM feed_items WHERE description IS NOT NULL)
"""

FEED_PUB_DATES_SQL = f"""
SELECT pub_date, {PUB_DATE_SQL} AS published_at
FROM (SELECT DISTINCT pub_date FROM feed_items WHERE pub_date IS NOT NULL)
"""
