"""Row caps for bounded inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame


def cap_rows(df: DataFrame, rows: int) -> DataFrame:
    """At most ``rows`` rows of ``df``, each at most once, in no set order.

    ``limit`` collects the kept rows into one partition, so a large cap is spread out
    again before heavy work runs on it.
    """
    capped = df.limit(rows)
    parts = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    return capped.repartition(int(parts)) if rows > 10_000 else capped
