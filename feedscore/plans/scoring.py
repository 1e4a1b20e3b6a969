"""Jobs that score feed entries with the sentiment model and summarise the scores.

Two models serve them. The minimal slice trains on posts cleaned without the dictionary
and scores entries cleaned the same way. The full chain trains on spell-corrected posts
(``train_on_cleaned_posts``, which saves the model the stream loads) and scores every
entry's spell-corrected text in one batch (``backfill_feed_sentiment``); the summaries
read that batch result.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from feedscore.functions import dates, text
from feedscore.operators import entries, evaluation, model, scoring, trends
from feedscore.plans import spelling as spelling_plans
from feedscore.plans import training
from feedscore.session import job_dir, read_table
from feedscore.sources.tables import latest_version_path, load_latest_model, save_model_version, tables_stamp, write_version

TOP_ENTRIES = 3


def score_cleaned_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries cleaned without the dictionary, scored by a model trained on cleaned posts."""
    fitted = training.fitted_model(spark, tables_dir, text=training.CLEANED)
    first = entries.first_rows(read_table(spark, tables_dir, "feed_items"))
    cleaned = first.where(F.col("description").isNotNull()).withColumn(
        "content", text.clean_text("description")
    )
    return scoring.score_contents(fitted, cleaned, ["feed_url", "entry_id", "link"]).select(
        "feed_url", "entry_id", "link", "content", "probability", "sentiment"
    )


def scoring_model_path(spark: SparkSession, tables_dir: str) -> str:
    """Where the model trained on the present spell-corrected posts of ``tables_dir`` is saved."""
    stamp = tables_stamp(spark, tables_dir, "labelled_posts", "dictionary_lines")
    return job_dir(spark, "models", f"corrected-{stamp}")


def train_on_cleaned_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fits the model on spell-corrected posts, saves it for scoring, reports accuracy."""
    fitted = training.fitted_model(spark, tables_dir, text=training.CORRECTED)
    save_model_version(fitted, scoring_model_path(spark, tables_dir))
    posts = training.training_texts(spark, tables_dir, training.CORRECTED)
    test = posts.where(F.col("side") == "test")
    acc = evaluation.accuracy(model.score(fitted, test, ["label"]))
    train_rows = posts.where(F.col("side") == "train").agg(F.count("*").alias("train_rows"))
    return train_rows.crossJoin(acc)


def scoring_model(spark: SparkSession, tables_dir: str) -> PipelineModel:
    """The saved model of ``train_on_cleaned_posts``, trained and saved first if absent."""
    path = scoring_model_path(spark, tables_dir)
    found = load_latest_model(spark, path)
    if found is None:
        train_on_cleaned_posts(spark, tables_dir).collect()
        found = load_latest_model(spark, path)
    return found


def _write_scores(spark: SparkSession, tables_dir: str, table: str) -> str:
    """Scores every entry's spell-corrected text into a new version of ``table``."""
    items = read_table(spark, tables_dir, "feed_items")
    fixed = spelling_plans.corrected_entries(
        items, spelling_plans.load_dictionary(spark, tables_dir), extra=("pub_date",)
    )
    fixed = fixed.select(
        *entries.KEY, "link", "content",
        F.col("fetched_at").alias("first_fetched_at"),
        dates.parse_pub_date("pub_date").alias("published_at"),
    )
    return write_version(scoring.score_entries(
        scoring_model(spark, tables_dir), fixed, extra=("first_fetched_at", "published_at")
    ), table)


def _score_table(spark: SparkSession, tables_dir: str) -> str:
    stamp = tables_stamp(spark, tables_dir, "feed_items", "labelled_posts", "dictionary_lines")
    return job_dir(spark, "tables", f"feed_sentiment-{stamp}")


def scored_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The written scores of all entries, with their first fetch and publication time.

    They are computed first if the tables have changed since; all summaries read the same scores.
    """
    table = _score_table(spark, tables_dir)
    return spark.read.parquet(latest_version_path(spark, table) or _write_scores(spark, tables_dir, table))


def backfill_feed_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores every entry of the history in one batch and writes the result table.

    Each run writes a new complete version of the table (``sources.tables``), so a rerun
    replaces the visible result instead of appending to it.
    """
    written = _write_scores(spark, tables_dir, _score_table(spark, tables_dir))
    return spark.read.parquet(written).select(*scoring.RESULT_COLUMNS)


def feed_sentiment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed: entries scored, positive ones, their share and the mean probability."""
    scored = scored_entries(spark, tables_dir)
    per_feed = scored.groupBy("feed_url").agg(
        F.count("*").alias("entries"),
        F.count_if(F.col("sentiment") == "Positive").alias("positive"),
        F.avg("probability").alias("mean_probability"),
    )
    return per_feed.select(
        "feed_url", "entries", "positive",
        (F.col("positive") / F.col("entries")).alias("positive_share"), "mean_probability",
    )


def feed_sentiment_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and hour of first fetch: entries, positive ones and mean probability."""
    scored = scored_entries(spark, tables_dir)
    return scored.groupBy("feed_url", F.window("first_fetched_at", "1 hour").start.alias("hour_start")).agg(
        F.count("*").alias("entries"),
        F.count_if(F.col("sentiment") == "Positive").alias("positive"),
        F.avg("probability").alias("mean_probability"),
    )


def daily_sentiment_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC publication day: entries, positive ones and their share."""
    scored = scored_entries(spark, tables_dir).where(F.col("published_at").isNotNull())
    daily = scored.groupBy(F.window("published_at", "1 day").start.alias("day")).agg(
        F.count("*").alias("entries"),
        F.count_if(F.col("sentiment") == "Positive").alias("positive"),
    )
    return daily.withColumn("positive_share", F.col("positive") / F.col("entries"))


def top_positive_entries_per_feed(spark: SparkSession, tables_dir: str,
                                  k: int = TOP_ENTRIES) -> DataFrame:
    """Each feed's ``k`` most positive entries, ties by entry id.

    A ``row_number() <= k`` filter over a per-feed window lets Spark plan a partial
    window-group limit before the shuffle, so each task sends at most ``k`` rows per feed
    and a hot feed never sorts all its entries in one task.
    """
    scored = scored_entries(spark, tables_dir).select(
        "feed_url", "entry_id", "probability", "content"
    )
    order = Window.partitionBy("feed_url").orderBy(F.desc("probability"), F.asc("entry_id"))
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("feed_url", F.col("rank").cast("int").alias("rank"), "entry_id",
                         "probability", "content")


def trending_feed_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's words that rose most against the week before, and the mood of their entries.

    Words are not spell-corrected, so that new names survive.
    """
    first = entries.first_rows(read_table(spark, tables_dir, "feed_items")).where("description is not null")
    moods = scored_entries(spark, tables_dir).select(*entries.KEY, (F.col("sentiment") == "Positive").alias("positive"))
    return trends.rising_words(first.join(moods, entries.KEY, "left").select(
        F.col("fetched_at").alias("seen_at"), F.array_distinct(text.squeezed_tokens("description")).alias("words"), "positive"))


def explain_entry_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each term of an entry's text moved the model's decision; above 0 speaks for Positive."""
    scored = scored_entries(spark, tables_dir).select(*entries.KEY, "content", "probability")
    return scoring.term_contributions(scoring_model(spark, tables_dir), scored, [*entries.KEY, "probability"])
