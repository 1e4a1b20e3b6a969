"""The sentiment stream over raw feed poll documents.

Landed poll responses are parsed as they arrive with the fixed item schema of
``sources.feed_documents``; items of feeds outside the feed list are dropped by a semi join
with the list (broadcast after a size check, as a stream-static join); each entry passes
once (state per feed and entry id under the checkpoint) and is then cleaned, corrected and
scored by ``sentiment_stream``. A second query on the same source writes the unusable polls
to a quarantine folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscore.operators.joins import maybe_broadcast
from feedscore.sources import feed_documents
from feedscore.streaming import feed_stream

POLL_SCHEMA = ("poll_id BIGINT, feed_url STRING, fetched_at TIMESTAMP, http_status INT, "
               "content_type STRING, body STRING")


def poll_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet") -> DataFrame:
    """Landed poll responses as a stream of the Parquet files or tables named ``file_glob`` in ``folder``."""
    return spark.readStream.schema(POLL_SCHEMA).parquet(feed_stream.landed(folder, file_glob))


def feed_list(spark: SparkSession, feeds: str | None, sources: DataFrame) -> DataFrame:
    """The listed feed URLs: the comma-separated ``feeds``, else every active source."""
    if feeds is not None:
        urls = spark.createDataFrame([(feeds,)], "feeds STRING").select(
            F.explode(F.split("feeds", ",")).alias("feed_url")
        ).where(F.col("feed_url") != "")
    else:
        urls = sources.where(F.col("active")).select("feed_url")
    return urls.distinct()


def listed_new_entries(polls: DataFrame, listed: DataFrame) -> DataFrame:
    """Items of listed feeds from usable polls, each entry once (``new_entries`` columns)."""
    items = feed_documents.feed_items(feed_documents.parsed_polls(polls, dedupe=False))
    kept = items.join(maybe_broadcast(listed), "feed_url", "left_semi")
    rows = kept.select(
        F.col("poll_id").alias("fetch_id"), "feed_url", "fetched_at", "guid", "links",
        "title", "description", "pub_date", "author", "categories",
    )
    return feed_stream.new_entries(rows)


def quarantine(polls: DataFrame) -> DataFrame:
    """The unusable polls of the stream, each poll id once."""
    return feed_documents.document_errors(feed_documents.parsed_polls(polls))
