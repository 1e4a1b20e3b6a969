"""A table of the latest version of every feed entry, merged batch by batch.

Per key ``(feed_url, entry_id)`` the table keeps mergeable state: least and greatest fetch
time, the set of poll ids, the set of SHA-256 digests of its descriptions, and its latest row
(greatest fetched_at, then fetch_id). Merging a batch unions its per-key state with the
table's and aggregates again per key; min, max, set union and max-by are idempotent and
order-free, so a replayed batch changes nothing and a late row only widens the first fetch,
the polls and the versions. Each merge writes a new table version (see
``sources.tables``); a deployment with a table format that supports ``MERGE`` would update
only the touched keys instead of rewriting the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedscore.operators import entries

LATEST = ["fetched_at", "fetch_id", "title", "description", "links", "pub_date"]
COLUMNS = [
    "feed_url", "entry_id", "first_fetched_at", "last_fetched_at", "times_seen", "versions",
    "title", "description", "links", "pub_date",
]


def batch_state(items: DataFrame) -> DataFrame:
    """Per-key mergeable state of a batch of feed rows."""
    rows = entries.with_entry_fields(items).where(F.col("entry_id").isNotNull())
    return rows.groupBy(*entries.KEY).agg(
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.collect_set("fetch_id").alias("fetch_ids"),
        F.collect_set(F.sha2("description", 256)).alias("version_digests"),
        F.max(F.struct(*LATEST)).alias("latest"),
    )


def merge(table: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The table state after merging ``batch`` (raw feed rows) into ``table`` (state or None)."""
    incoming = batch_state(batch)
    if table is None:
        return incoming
    both = table.unionByName(incoming)
    return both.groupBy(*entries.KEY).agg(
        F.min("first_fetched_at").alias("first_fetched_at"),
        F.max("last_fetched_at").alias("last_fetched_at"),
        F.array_distinct(F.flatten(F.collect_list("fetch_ids"))).alias("fetch_ids"),
        F.array_distinct(F.flatten(F.collect_list("version_digests"))).alias("version_digests"),
        F.max("latest").alias("latest"),
    )


def latest_entries(state: DataFrame) -> DataFrame:
    """The visible table: one row per key in the columns of ``COLUMNS``."""
    return state.select(
        *entries.KEY, "first_fetched_at", "last_fetched_at",
        F.size("fetch_ids").cast("bigint").alias("times_seen"),
        F.size("version_digests").cast("bigint").alias("versions"),
        *[F.col(f"latest.{c}").alias(c) for c in ("title", "description", "links", "pub_date")],
    )
