"""The sentiment stream against the batch backfill, and the laws of its hourly counts."""

import os
import time
import uuid

import pytest

from feedscore.plans import scoring, spelling


def test_contributions_add_up_to_the_log_odds(spark, sf001):
    import math

    entries = {}
    for r in scoring.explain_entry_sentiment(spark, sf001).collect():
        assert r.uses > 0
        entries.setdefault((r.feed_url, r.entry_id, r.probability), []).append(r.contribution)
    rest = [math.log(p / (1 - p)) - sum(parts) for (_, _, p), parts in entries.items() if 0.001 < p < 0.999]
    assert rest and max(rest) - min(rest) < 1e-6
    assert len(entries) == spelling.normalize_feed_text(spark, sf001).where("content != ''").count()
