"""Removal of repeated passages by overlapping windows of three lines.

Every three consecutive non-blank lines of a document form a window. A window that occurs
more than once keeps its first occurrence, by document id and position; the lines that later
occurrences cover are removed. Where a later occurrence overlaps the first one, as in a line
repeated many times, the first one stays whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINES_PER_WINDOW = 3


def _hashed_lines(lines: Column) -> Column:
    """The non-blank lines as structs of their place and two 64-bit hashes.

    One hash alone would collide on very large corpora.
    """
    hashed = F.transform(lines, lambda line, i: F.struct(
        i.alias("i"), F.xxhash64(line).alias("a"), F.xxhash64(F.lit(1), line).alias("b"),
        (F.trim(F.translate(line, "\t\r\f\v", "    ")) != "").alias("full")))
    return F.filter(hashed, lambda line: line["full"])


def _windows(hashed: str, width: int) -> Column:
    """One struct (h1, h2, first, last) per run of ``width`` lines of the column ``hashed``."""
    def window(at: Column) -> Column:
        run = [F.get(F.col(hashed), at + k) for k in range(width)]
        return F.struct(F.xxhash64(*[x["a"] for x in run]).alias("h1"),
                        F.xxhash64(*[x["b"] for x in run]).alias("h2"),
                        run[0]["i"].alias("first"), run[-1]["i"].alias("last"))

    starts = F.when(F.size(hashed) >= width, F.sequence(F.lit(0), F.size(hashed) - width))
    return F.transform(starts, window)


def drop_repeated_lines(docs: DataFrame, width: int = LINES_PER_WINDOW) -> DataFrame:
    """``docs`` with the lines of later occurrences of repeated windows removed.

    Needs ``doc_id`` and ``text`` and keeps every row and column; only ``text`` changes.
    Adds ``removed_lines``, replacing a column of that name. Null texts stay null, texts of
    fewer than three non-blank lines stay as they are, a text that repeats earlier ones
    wholly becomes empty. Rows equal in id and text are one document and are treated alike;
    null ids come first. Texts of any length are searched whole; an empty table gives no rows.
    """
    keep = [c for c in docs.columns if c != "removed_lines"]
    rows = docs.select(F.struct(*keep).alias("row"), F.col("doc_id").alias("id"),
                       F.xxhash64("text").alias("digest"))
    windows = (
        rows.select("id", "digest", _hashed_lines(F.split("row.text", "\n")).alias("hashed"))
        .select("id", "digest", F.explode(_windows("hashed", width)).alias("w"))
        .select("id", "digest", "w.*"))
    place = F.struct("id", "digest", "first", "last")
    repeated = (windows.groupBy("h1", "h2")
                .agg(F.min(place).alias("kept"), F.max(place).alias("latest"))
                .where("kept != latest").select("h1", "h2", "kept"))
    again = F.col("kept.id").eqNullSafe(F.col("id")) & (F.col("kept.digest") == F.col("digest"))
    overlapped = F.when(again & (F.col("kept.last") >= F.col("first")), F.sequence("kept.first", "kept.last"))
    covered = (
        windows.join(repeated, ["h1", "h2"])
        .where(~place.eqNullSafe(F.col("kept")))
        .groupBy("id", "digest")
        .agg(F.flatten(F.collect_set(F.sequence("first", "last"))).alias("covered"),
             F.flatten(F.collect_set(overlapped)).alias("safe"))
        .select("id", "digest", F.array_except("covered", "safe").alias("gone")))

    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(
        F.array_join(F.transform(left, lambda i: F.get("lines", i)), "\n"))
    found = covered.select(F.col("id").alias("cut_id"), F.col("digest").alias("cut_digest"), "gone")
    return (
        rows.join(found, F.col("id").eqNullSafe(F.col("cut_id"))
                  & F.col("digest").eqNullSafe(F.col("cut_digest")), "left")
        .withColumn("lines", F.when(F.col("gone").isNotNull(), F.split("row.text", "\n")))
        .select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in keep],
                F.coalesce(F.size("gone"), F.lit(0)).alias("removed_lines")))
