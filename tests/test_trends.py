"""Rising words, calibrated probabilities and poll gaps against plain Python, on made-up rows."""

import math
import random
from datetime import datetime, timedelta

import pytest

from feedscore.operators import entries


def test_gaps_across_days(spark):
    polls = [(1, 0, "ab"), (2, 5, "bc"), (3, 30, "de"), (4, 80, "ex"), (5, 81, "yz"), (6, 82, ""), (7, 83, "z")]
    rows = [(p, "f", datetime(2026, 3, 2) + timedelta(hours=h), guid, None, None) for p, h, ids in polls for guid in (ids or [None])]
    items = spark.createDataFrame(rows * 2, "fetch_id long, feed_url string, fetched_at timestamp, guid string, links array<string>, description string")
    assert sorted((r.previous_fetch_id, r.fetch_id) for r in entries.poll_gaps(items).collect()) == [(2, 3), (4, 5)]
