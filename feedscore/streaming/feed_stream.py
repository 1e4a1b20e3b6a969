"""Structured Streaming jobs over delivered feed rows.

Feed rows arrive as Parquet files landing in a folder. Every job here keys entries by
``(feed_url, entry_id)`` (see ``operators.entries``) and keeps its state in the state store
under a checkpoint in the shared folder, so a restarted query resumes where it stopped and
a lost executor's state is rebuilt from the checkpoint:

- ``new_entries``: each entry passes once, the first time it is seen (exact
  ``dropDuplicates``; state holds every key ever seen).
- ``fresh_entries``: the same, but an entry is forgotten some time after its feed last
  delivered it (keyed state with timers), so state stays in proportion to what feeds list.
- ``first_sightings``: the earliest fetch time of each entry as a streaming ``min``
  aggregate in update mode, so a late row with an earlier time moves its entry; hourly
  counts of new entries per feed are read from its output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedscore.operators import entries
from feedscore.session import ship_package
from feedscore.streaming.entry_memory import EntryMemory

ITEM_SCHEMA = (
    "fetch_id BIGINT, feed_url STRING, fetched_at TIMESTAMP, guid STRING, links ARRAY<STRING>, "
    "title STRING, description STRING, pub_date STRING, author STRING, categories ARRAY<STRING>"
)
NEW_ENTRY_COLUMNS = ["feed_url", "entry_id", "fetch_id", "fetched_at", "link", "description"]
DEFAULT_HORIZON = "72 hours"

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
TIMED_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def landed(folder: str, file_glob: str) -> str:
    """The path of what is named ``file_glob`` in ``folder``: single files, or folders of part files.

    The braces make even a plain name a pattern: a stream takes a single file only from a pattern.
    """
    return f"{folder.rstrip('/')}/{{{file_glob}}}"


def feed_item_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                     files_per_batch: int | None = None) -> DataFrame:
    """Delivered feed rows as a stream of the Parquet files or tables named ``file_glob`` in ``folder``."""
    reader = spark.readStream.schema(ITEM_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landed(folder, file_glob))


def _keyed(items: DataFrame) -> DataFrame:
    return entries.with_entry_fields(items).where(F.col("entry_id").isNotNull())


def new_entries(items: DataFrame) -> DataFrame:
    """Each entry once, from the first of its rows to arrive; later sightings add nothing."""
    return _keyed(items).dropDuplicates(entries.KEY).select(*NEW_ENTRY_COLUMNS)


def fresh_entries(items: DataFrame, horizon: str = DEFAULT_HORIZON) -> DataFrame:
    """Each entry once, remembered until ``horizon`` after its last delivery.

    However old an entry is, it passes once as long as its feed keeps listing it. Time is the
    fetch time of the rows: a row that arrives after rows fetched more than ``horizon`` later is
    dropped as late. Needs a state store that keeps timers; ``fresh_to_parquet`` chooses it.
    """
    ship_package(items.sparkSession)
    rows = _keyed(items).select(*NEW_ENTRY_COLUMNS).where("fetched_at is not null")
    # A timer set to the last delivery goes off once the watermark, ``horizon`` behind, reaches it.
    return (rows.withWatermark("fetched_at", horizon).groupBy(*entries.KEY)
            .transformWithState(EntryMemory(), rows.schema, "Append", "EventTime"))


def fresh_to_parquet(items: DataFrame, out: str, checkpoint: str, horizon: str = DEFAULT_HORIZON,
                     available_now: bool = True, interval: str = "10 seconds") -> StreamingQuery:
    """Writes ``fresh_entries`` to ``out``; the file sink's log makes it exactly-once.

    The query keeps the state store that the session names when it starts, so the setting is put
    back at once.
    """
    conf = items.sparkSession.conf
    before = conf.get(STATE_STORE)
    conf.set(STATE_STORE, TIMED_STATE_STORE)
    try:
        return to_parquet(fresh_entries(items, horizon), out, checkpoint, available_now, interval)
    finally:
        conf.set(STATE_STORE, before)


def first_sightings(items: DataFrame) -> DataFrame:
    """Streaming ``feed_url, entry_id, first_fetched_at``; update mode emits each change."""
    return _keyed(items).groupBy(*entries.KEY).agg(F.min("fetched_at").alias("first_fetched_at"))


def hourly_new_entries(sightings: DataFrame) -> DataFrame:
    """``feed_url, window_start, new_entries`` from the rows emitted by ``first_sightings``.

    An entry emitted several times (its first fetch moved earlier) counts once, in the
    window of its least time.
    """
    current = sightings.groupBy(*entries.KEY).agg(F.min("first_fetched_at").alias("first"))
    return current.groupBy(
        "feed_url", F.window("first", "1 hour").start.alias("window_start")
    ).agg(F.count("*").alias("new_entries"))


def to_parquet(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True,
               interval: str = "10 seconds") -> StreamingQuery:
    """Appends a stream to a Parquet folder; the file sink's log makes it exactly-once."""
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start(out)


def updates_to_parquet(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True,
                       interval: str = "10 seconds") -> StreamingQuery:
    """Writes each micro-batch of an update-mode aggregate to ``out/batch_id=<id>``.

    A replayed batch overwrites its own folder, so the at-least-once ``foreachBatch`` gives
    an exactly-once result.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out.rstrip('/')}/batch_id={batch_id}")

    writer = (
        stream.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def merge_into_table(stream: DataFrame, table_dir: str, checkpoint: str,
                     available_now: bool = True, interval: str = "10 seconds") -> StreamingQuery:
    """Merges each micro-batch of raw feed rows into the latest-entries table at ``table_dir``."""
    from feedscore.operators import latest_entries
    from feedscore.sources.tables import latest_version_path, write_version

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        current = latest_version_path(spark, table_dir)
        table = spark.read.parquet(current) if current else None
        write_version(latest_entries.merge(table, batch), table_dir)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
