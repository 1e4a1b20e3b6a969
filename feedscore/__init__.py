"""feedscore: sentiment scoring of short texts and RSS feed entries on Spark.

The package is organised by role:

- ``functions``: column expressions (text cleaning, date parsing, result lines).
- ``sources``: readers for labelled CSV lines, word lists, feed rows and raw feed documents.
- ``operators``: DataFrame-to-DataFrame steps (entry keys, spelling correction,
  features, models, evaluation, tuning).
- ``plans``: the named jobs, each a function of ``(spark, tables_dir)`` returning a DataFrame.
- ``streaming``: Structured Streaming versions of the feed jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
