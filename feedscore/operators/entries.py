"""Feed entries: keys, first sightings, versions and the latest state of each entry.

A feed row is one item as delivered by one poll (``fetch_id``). The same entry recurs in
many polls, so every entry-level job first reduces rows to entries with a grouped
aggregate on ``(feed_url, entry_id)``; Spark combines map-side, so the shuffle carries at
most one row per entry and input partition, however hot a feed is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY = ["feed_url", "entry_id"]


def first_link(links: Column | str = "links") -> Column:
    """First element of the link list; null for a null or empty list."""
    c = F.col(links) if isinstance(links, str) else links
    return F.get(c, 0)


def entry_id(guid: str = "guid", links: str = "links", description: str = "description") -> Column:
    """Entry key within a feed: the guid, else the first link, else SHA-256 of the description."""
    g = F.col(guid)
    link = first_link(links)
    return (
        F.when(g.isNotNull() & (g != ""), g)
        .when(link.isNotNull() & (link != ""), link)
        .when(F.col(description).isNotNull(), F.sha2(F.col(description), 256))
    )


def with_entry_fields(items: DataFrame) -> DataFrame:
    """Adds ``entry_id`` and ``link`` to feed rows, keeping every row."""
    return items.withColumn("entry_id", entry_id()).withColumn("link", first_link())


def entry_fields(items: DataFrame) -> DataFrame:
    """One row per feed row: the entry key and the fields that scoring needs."""
    return with_entry_fields(items).select(
        "fetch_id", "feed_url", "fetched_at", "entry_id", "description", "link"
    )


def first_rows(items: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per entry, taken from its first row (earliest fetched_at, then fetch_id).

    Returns ``feed_url, entry_id, fetched_at, fetch_id, description, link`` and the
    ``extra`` columns of the first row. Rows without an entry key are not entries.
    """
    rows = with_entry_fields(items).where(F.col("entry_id").isNotNull())
    carried = ["fetched_at", "fetch_id", "description", "link", *extra]
    first = F.min(F.struct(*[F.col(c) for c in carried])).alias("first")
    return rows.groupBy(*KEY).agg(first).select(*KEY, *[F.col(f"first.{c}").alias(c) for c in carried])


def entry_summary(items: DataFrame) -> DataFrame:
    """Per entry: first and last fetch, polls, distinct versions and the latest row.

    Exact repeat rows count once. ``times_seen`` counts distinct polls and ``versions``
    distinct non-null descriptions (compared by SHA-256, so only a 64-character digest is
    shuffled for the distinct count, not the description itself). The latest row is the
    one with the greatest fetched_at, then the greatest fetch_id.
    """
    rows = with_entry_fields(items).where(F.col("entry_id").isNotNull())
    latest = F.max(
        F.struct("fetched_at", "fetch_id", "title", "description", "links", "pub_date")
    ).alias("latest")
    return rows.groupBy(*KEY).agg(
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.count_distinct("fetch_id").alias("times_seen"),
        F.count_distinct(F.sha2("description", 256)).alias("versions"),
        latest,
    ).select(
        *KEY,
        "first_fetched_at",
        "last_fetched_at",
        "times_seen",
        "versions",
        F.col("latest.title").alias("title"),
        F.col("latest.description").alias("description"),
        F.col("latest.links").alias("links"),
        F.col("latest.pub_date").alias("pub_date"),
    )


def poll_gaps(items: DataFrame) -> DataFrame:
    """Polls that share no entry with the poll before them in their feed, with both polls' times.

    Polls follow each other by time, then fetch_id; polls without entries don't count. The poll
    before is looked up within its day, and for a day's first poll in a table of each day's last
    poll, so that a feed with very many polls is spread over its days.
    """
    polls = with_entry_fields(items).groupBy("feed_url", "fetch_id").agg(
        F.min("fetched_at").alias("polled_at"), F.collect_set("entry_id").alias("ids")
    ).where(F.size("ids") > 0).select(
        "feed_url", F.floor(F.unix_micros("polled_at") / F.lit(86_400_000_000)).alias("day"),
        F.struct("polled_at", "fetch_id", "ids").alias("poll"))
    within = Window.partitionBy("feed_url", "day").orderBy("poll")
    across = Window.partitionBy("feed_url").orderBy("day")
    days = polls.groupBy("feed_url", "day").agg(F.max("poll").alias("last")).select(
        "feed_url", "day", F.lag("last").over(across).alias("day_before"))
    known = polls.withColumn("before", F.lag("poll").over(within)).join(days, ["feed_url", "day"]).withColumn(
        "before", F.coalesce("before", "day_before"))
    return known.where(F.col("before").isNotNull() & ~F.arrays_overlap("poll.ids", "before.ids")).select(
        "feed_url", "poll.fetch_id", "poll.polled_at", F.col("before.fetch_id").alias("previous_fetch_id"),
        F.col("before.polled_at").alias("previous_polled_at"))


def version_history(items: DataFrame) -> DataFrame:
    """One row per distinct non-null description an entry carried, numbered by first sight."""
    rows = with_entry_fields(items).where(
        F.col("entry_id").isNotNull() & F.col("description").isNotNull()
    )
    versions = rows.groupBy(*KEY, "description").agg(
        F.min(F.struct("fetched_at", "fetch_id")).alias("seen"),
        F.max("fetched_at").alias("last_seen_at"),
        F.count_distinct("fetch_id").alias("polls"),
    )
    order = Window.partitionBy(*KEY).orderBy(F.col("seen"), F.col("description"))
    return versions.select(
        *KEY,
        F.row_number().over(order).alias("version_no"),
        "description",
        F.col("seen.fetched_at").alias("first_seen_at"),
        "last_seen_at",
        "polls",
    )
