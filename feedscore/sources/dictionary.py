"""The spelling dictionary: one word per line, used exactly as written."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class EmptyDictionaryError(ValueError):
    """Raised when a word list holds no usable word."""


def dictionary_words(lines: DataFrame, column: str = "word") -> DataFrame:
    """Distinct non-empty lines: no trimming, no case folding (``Good``, ``good`` and
    ``good `` are three words)."""
    return lines.select(F.col(column).alias("word")).where(
        F.col("word").isNotNull() & (F.col("word") != "")
    ).distinct()


def checked_dictionary(lines: DataFrame, column: str = "word") -> DataFrame:
    """``dictionary_words``, failing when no word remains."""
    words = dictionary_words(lines, column)
    if words.limit(1).count() == 0:
        raise EmptyDictionaryError("the dictionary holds no word")
    return words
