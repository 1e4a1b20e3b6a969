"""Entry keys, first sightings and versions on hand-built feed rows."""

from datetime import datetime

from pyspark.sql import functions as F

from feedscore.operators import entries

SCHEMA = ("fetch_id bigint, feed_url string, fetched_at timestamp, guid string, "
          "links array<string>, title string, description string, pub_date string")
T = [datetime(2026, 3, 2, h) for h in range(6)]
ROWS = [
    (1, "f1", T[0], "g1", ["http://a/1"], "t", "<p>one</p>", None),
    (2, "f1", T[1], "g1", ["http://a/1"], "t", "<p>one</p>", None),
    (2, "f1", T[1], "g1", ["http://a/1"], "t", "<p>one</p>", None),  # exact repeat
    (3, "f1", T[2], "g1", ["http://a/1"], "t (updated)", "<p>one</p><p>more</p>", None),
    (1, "f1", T[0], "", ["http://a/2", "http://x"], "t", "two", None),  # key from link
    (1, "f1", T[0], None, [], "t", "three", None),  # key from description
    (1, "f1", T[0], None, None, "t", None, None),  # no key
    (4, "f2", T[3], "g1", None, "t", "other feed", None),  # same guid, other feed
    (0, "f2", T[4], "g2", None, "t", "late", None),  # arrives out of order below
    (5, "f2", T[2], "g2", None, "t", "late", None),
]


def test_entry_id_rules(spark):
    df = entries.entry_fields(spark.createDataFrame(ROWS, SCHEMA))
    ids = [r["entry_id"] for r in df.collect()]
    assert ids[0] == "g1"
    assert ids[4] == "http://a/2"
    assert ids[5] == df.select(F.sha2(F.lit("three"), 256)).first()[0]
    assert ids[6] is None


def test_first_rows_take_earliest_fetch(spark):
    first = entries.first_rows(spark.createDataFrame(ROWS, SCHEMA)).collect()
    by_key = {(r["feed_url"], r["entry_id"]): r for r in first}
    assert len(by_key) == 5
    assert by_key[("f1", "g1")]["fetch_id"] == 1
    assert by_key[("f2", "g1")]["description"] == "other feed"
    assert by_key[("f2", "g2")]["fetch_id"] == 5


def test_version_history_numbers_versions_by_first_sight(spark):
    hist = entries.version_history(spark.createDataFrame(ROWS, SCHEMA))
    g1 = hist.where("feed_url = 'f1' AND entry_id = 'g1'").orderBy("version_no").collect()
    assert [(r["version_no"], r["description"], r["polls"]) for r in g1] == [
        (1, "<p>one</p>", 2), (2, "<p>one</p><p>more</p>", 1)
    ]


def test_latest_entries_merge_is_order_free_and_idempotent(spark):
    from feedscore.operators import latest_entries

    df = spark.createDataFrame(ROWS, SCHEMA)
    whole = latest_entries.latest_entries(latest_entries.merge(None, df))
    batches = [spark.createDataFrame(ROWS[i:i + 3], SCHEMA) for i in range(0, len(ROWS), 3)]
    state = None
    for batch in [*reversed(batches), batches[0]]:  # newest first, then a replay
        state = latest_entries.merge(state, batch)
    merged = latest_entries.latest_entries(state)
    assert sorted(whole.collect()) == sorted(merged.collect())
    g1 = merged.where("feed_url = 'f1' AND entry_id = 'g1'").first()
    assert (g1["times_seen"], g1["versions"], g1["title"]) == (3, 2, "t (updated)")
