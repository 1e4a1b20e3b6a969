"""Jobs over delivered feed rows: entry keys, polling statistics, versions and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscore.functions import dates
from feedscore.operators import entries
from feedscore.operators.joins import join_small
from feedscore.session import read_table

LATE_AFTER_HOURS = 48


def entry_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered row with its entry key, description and first link."""
    return entries.entry_fields(read_table(spark, tables_dir, "feed_items"))

# Times in full, so that rows which differ in microseconds differ in their digest.
EXACT_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}



def entry_dedup_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed: rows, exact repeats, polls, entries, keyless rows and revised entries."""
    items = entries.with_entry_fields(read_table(spark, tables_dir, "feed_items"))
    cols = ["fetch_id", "feed_url", "fetched_at", "guid", "links", "title", "description",
            "pub_date", "author", "categories"]
    # Exact repeats: rows minus distinct rows. Rows are compared by a digest of all columns,
    # so the shuffle carries 64-character keys instead of whole descriptions.
    digest = F.sha2(F.to_json(F.struct(*cols), EXACT_TIMES), 256)
    per_feed = items.groupBy("feed_url").agg(
        F.count("*").alias("rows"),
        F.count_distinct(digest).alias("distinct_rows"),
        F.count_distinct("fetch_id").alias("polls"),
        F.count_distinct("entry_id").alias("entries"),
        F.count_if(F.col("entry_id").isNull()).alias("keyless_rows"),
    )
    revised = (
        items.where(F.col("entry_id").isNotNull())
        .groupBy(*entries.KEY)
        .agg(F.count_distinct(F.sha2("description", 256)).alias("versions"))
        .groupBy("feed_url")
        .agg(F.count_if(F.col("versions") >= 2).alias("revised_entries"))
    )
    return per_feed.join(revised, "feed_url", "left").select(
        "feed_url",
        "rows",
        (F.col("rows") - F.col("distinct_rows")).alias("exact_repeats"),
        "polls",
        "entries",
        "keyless_rows",
        F.coalesce("revised_entries", F.lit(0)).alias("revised_entries"),
    )


def entries_per_poll(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per poll: distinct rows delivered and entries that no earlier poll of the feed had."""
    items = read_table(spark, tables_dir, "feed_items")
    cols = ["fetch_id", "feed_url", "fetched_at", "guid", "links", "title", "description",
            "pub_date", "author", "categories"]
    digest = F.sha2(F.to_json(F.struct(*cols), EXACT_TIMES), 256)
    # A poll's rows share feed_url and fetched_at; min keeps the choice stable if they do not.
    polls = items.groupBy("fetch_id").agg(
        F.min("feed_url").alias("feed_url"),
        F.min("fetched_at").alias("fetched_at"),
        F.count_distinct(digest).alias("delivered"),
    )
    firsts = entries.first_rows(items).groupBy("fetch_id").agg(F.count("*").alias("new_entries"))
    return polls.join(firsts, "fetch_id", "left").select(
        "fetch_id", "feed_url", "fetched_at", "delivered",
        F.coalesce("new_entries", F.lit(0)).alias("new_entries"),
    )


def entry_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct description of each entry, with when it was seen."""
    return entries.version_history(read_table(spark, tables_dir, "feed_items"))


def _entry_lags(items: DataFrame) -> DataFrame:
    first = entries.first_rows(items, extra=("pub_date",))
    return first.select(
        *entries.KEY,
        dates.parse_pub_date("pub_date").alias("published_at"),
        F.col("fetched_at").alias("first_fetched_at"),
    ).where(F.col("published_at").isNotNull()).withColumn(
        "lag_s",
        F.unix_micros("first_fetched_at").cast("double") / 1e6
        - F.unix_micros("published_at").cast("double") / 1e6,
    )


def late_feed_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries first fetched more than 48 hours after their publication date."""
    lags = _entry_lags(read_table(spark, tables_dir, "feed_items"))
    return lags.where(F.col("lag_s") > LATE_AFTER_HOURS * 3600).select(
        *entries.KEY, "published_at", "first_fetched_at",
        (F.col("lag_s") / 3600).alias("lag_hours"),
    )


def feed_entry_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed: approximate median and 95th percentile of publication-to-fetch delay."""
    lags = _entry_lags(read_table(spark, tables_dir, "feed_items"))
    # percentile_approx combines map-side, so a hot feed does not gather its lags in one task.
    return lags.groupBy("feed_url").agg(
        F.count("*").alias("entries"),
        F.percentile_approx("lag_s", 0.5, 10000).alias("median_lag_s"),
        F.percentile_approx("lag_s", 0.95, 10000).alias("p95_lag_s"),
    )


def feed_poll_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polls that came too late: nothing of the poll before was left, so entries may be lost."""
    return entries.poll_gaps(read_table(spark, tables_dir, "feed_items"))


def subscribed_feed_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of every active subscription, once per subscription that lists their URL."""
    sources = read_table(spark, tables_dir, "feed_sources").where(F.col("active")).select(
        "feed_id", "feed_url"
    )
    items = read_table(spark, tables_dir, "feed_items").select(
        "fetch_id", "feed_url", "fetched_at", "guid", "description"
    )
    joined = join_small(items, sources, "feed_url", "inner")
    return joined.select("feed_id", "fetch_id", "feed_url", "fetched_at", "guid", "description")


# DuckDB statements of the same results, used by the tests as independent oracles.
ENTRY_ID_SQL = """
CASE WHEN guid IS NOT NULL AND guid <> '' THEN guid
     WHEN links[1] IS NOT NULL AND links[1] <> '' THEN links[1]
     WHEN description IS NOT NULL THEN sha256(description) END
"""

ENTRY_FIELDS_SQL = f"""
SELECT fetch_id, feed_url, fetched_at, {ENTRY_ID_SQL} AS entry_id, description,
       links[1] AS link
FROM feed_items
"""

ENTRY_DEDUP_STATS_SQL = f"""
WITH r AS (SELECT *, {ENTRY_ID_SQL} AS entry_id FROM feed_items),
v AS (SELECT feed_url, entry_id, count(DISTINCT description) AS versions
      FROM r WHERE entry_id IS NOT NULL GROUP BY ALL),
d AS (SELECT feed_url, count(*) AS distinct_rows
      FROM (SELECT DISTINCT fetch_id, feed_url, fetched_at, guid, links, title, description,
                            pub_date, author, categories FROM feed_items) GROUP BY ALL)
SELECT r.feed_url, count(*) AS rows, count(*) - any_value(d.distinct_rows) AS exact_repeats,
       count(DISTINCT fetch_id) AS polls, count(DISTINCT entry_id) AS entries,
       count(*) FILTER (WHERE entry_id IS NULL) AS keyless_rows,
       coalesce(any_value((SELECT count(*) FROM v WHERE v.feed_url = r.feed_url
                                                 AND versions >= 2)), 0) AS revised_entries
FROM r JOIN d USING (feed_url)
GROUP BY r.feed_url
"""

SUBSCRIBED_FEED_ENTRIES_SQL = """
SELECT s.feed_id, i.fetch_id, i.feed_url, i.fetched_at, i.guid, i.description
FROM feed_items i JOIN feed_sources s ON s.feed_url = i.feed_url AND s.active
"""


ENTRIES_PER_POLL_SQL = f"""
WITH d AS (
  SELECT fetch_id, min(feed_url) AS feed_url, min(fetched_at) AS fetched_at,
         count(*) AS delivered
  FROM (SELECT DISTINCT * FROM feed_items) GROUP BY fetch_id),
r AS (SELECT fetch_id, feed_url, fetched_at, {ENTRY_ID_SQL} AS entry_id FROM feed_items),
f AS (SELECT fetch_id, row_number() OVER (PARTITION BY feed_url, entry_id
                                          ORDER BY fetched_at, fetch_id) AS rn
      FROM r WHERE entry_id IS NOT NULL),
n AS (SELECT fetch_id, count(*) AS new_entries FROM f WHERE rn = 1 GROUP BY fetch_id)
SELECT d.fetch_id, d.feed_url, d.fetched_at, d.delivered, coalesce(n.new_entries, 0) AS new_entries
FROM d LEFT JOIN n ON d.fetch_id = n.fetch_id
"""

FEED_POLL_GAPS_SQL = f"""
WITH r AS (SELECT feed_url, fetch_id, fetched_at, {ENTRY_ID_SQL} AS entry_id FROM feed_items),
p AS (SELECT feed_url, fetch_id, min(fetched_at) AS polled_at FROM r GROUP BY ALL HAVING count(entry_id) > 0),
o AS (SELECT *, lag(fetch_id) OVER w AS previous_fetch_id, lag(polled_at) OVER w AS previous_polled_at
      FROM p WINDOW w AS (PARTITION BY feed_url ORDER BY polled_at, fetch_id))
SELECT * FROM o WHERE previous_fetch_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM r x JOIN r y ON x.feed_url = y.feed_url AND x.entry_id = y.entry_id
  WHERE x.feed_url = o.feed_url AND x.fetch_id = o.fetch_id AND y.fetch_id = o.previous_fetch_id)
"""

ENTRY_VERSION_HISTORY_SQL = f"""
WITH k AS (
  SELECT * FROM (SELECT feed_url, {ENTRY_ID_SQL} AS entry_id, description, fetched_at, fetch_id
                 FROM feed_items)
  WHERE entry_id IS NOT NULL AND description IS NOT NULL),
v AS (SELECT feed_url, entry_id, description, min(fetched_at) AS first_seen_at,
             max(fetched_at) AS last_seen_at, count(DISTINCT fetch_id) AS polls
      FROM k GROUP BY feed_url, entry_id, description),
f AS (SELECT k.feed_url, k.entry_id, k.description, min(k.fetch_id) AS first_fetch
      FROM k JOIN v ON k.feed_url = v.feed_url AND k.entry_id = v.entry_id
                   AND k.description = v.description AND k.fetched_at = v.first_seen_at
      GROUP BY k.feed_url, k.entry_id, k.description)
SELECT v.feed_url, v.entry_id,
       row_number() OVER (PARTITION BY v.feed_url, v.entry_id
                          ORDER BY v.first_seen_at, f.first_fetch, v.description) AS version_no,
       v.description, v.first_seen_at, v.last_seen_at, v.polls
FROM v JOIN f ON v.feed_url = f.feed_url AND v.entry_id = f.entry_id AND v.description = f.description
"""

# Publication dates in the accepted forms; the RFC 822 form loses its weekday and a GMT zone
# becomes +0000 before strptime.
PUB_DATE_SQL = r"""
CASE WHEN regexp_full_match(pub_date, '(?:(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun), )?\d{2} (?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) \d{4} \d{2}:\d{2}:\d{2} (?:[+-]\d{4}|GMT)')
     THEN try_strptime(regexp_replace(regexp_replace(pub_date, '^(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun), ', ''), 'GMT$', '+0000'),
                       '%d %b %Y %H:%M:%S %z')
     WHEN regexp_full_match(pub_date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
     THEN try_strptime(pub_date || '+0000', '%Y-%m-%dT%H:%M:%SZ%z') END
"""

LATE_FEED_ENTRIES_SQL = f"""
WITH r AS (SELECT feed_url, {ENTRY_ID_SQL} AS entry_id, fetched_at, fetch_id, description,
                  links[1] AS link, pub_date FROM feed_items),
f AS (SELECT *, row_number() OVER (PARTITION BY feed_url, entry_id
                                   ORDER BY fetched_at NULLS FIRST, fetch_id NULLS FIRST,
                                            description NULLS FIRST, link NULLS FIRST,
                                            pub_date NULLS FIRST) AS rn
      FROM r WHERE entry_id IS NOT NULL),
p AS (SELECT feed_url, entry_id, {PUB_DATE_SQL} AS published_at, fetched_at AS first_fetched_at
      FROM f WHERE rn = 1),
l AS (SELECT *, epoch_us(first_fetched_at) / 1e6 - epoch_us(published_at) / 1e6 AS lag_s
      FROM p WHERE published_at IS NOT NULL)
SELECT feed_url, entry_id, published_at, first_fetched_at, lag_s / 3600 AS lag_hours
FROM l WHERE lag_s > {LATE_AFTER_HOURS} * 3600
"""
