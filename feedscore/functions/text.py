"""Column expressions of the stream's text cleaner and of the model's tokenizer.

The cleaner turns an HTML description into plain lower-case words:

1. lower-case the text (Unicode);
2. delete every shortest ``<...>`` span, leaving nothing in its place, across line breaks;
3. replace each link (``www.``, ``http://`` or ``https://`` up to the next space) by a space;
4. split at runs of ASCII punctuation, space, tab, CR and LF;
5. keep only pieces made wholly of ``a``-``z``;
6. cut the first run of three or more equal letters in each word to two.

All steps are built-in Spark expressions, so they run inside whole-stage code generation
(array lambdas are interpreted, but stay in the JVM).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex patterns of the cleaner.
TAG = r"<[^>]*>"
URL = r"(?:www\.|https?://)[^ ]+"
SEPARATORS = r"[\p{Punct} \t\r\n]+"
WORD = r"\A[a-z]+\z"
FIRST_RUN = r"^(.*?(.)\2)\2+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_html(c: Column | str) -> Column:
    """Deletes every shortest span from ``<`` to the next ``>``; case is unchanged."""
    return F.regexp_replace(_col(c), TAG, "")


def strip_urls(c: Column | str) -> Column:
    """Lower-cases, deletes tags, then blanks out each link with one space."""
    return F.regexp_replace(strip_html(F.lower(_col(c))), URL, " ")


def word_tokens(c: Column | str) -> Column:
    """Splits the link-free text into pieces and keeps those made wholly of a-z."""
    pieces = F.split(strip_urls(c), SEPARATORS)
    return F.filter(pieces, lambda w: w.rlike(WORD))


def squeeze(c: Column | str) -> Column:
    """Cuts the first run of three or more equal letters of one word to two letters."""
    return F.regexp_replace(_col(c), FIRST_RUN, "$1")


def squeezed_tokens(c: Column | str) -> Column:
    """``word_tokens`` with each word squeezed: the words the dictionary step receives."""
    return F.transform(word_tokens(c), squeeze)


def clean_text(c: Column | str) -> Column:
    """The cleaner without spelling correction: squeezed words joined by single spaces."""
    return F.array_join(squeezed_tokens(c), " ")


def whitespace_terms(c: Column | str) -> Column:
    """The model tokenizer's terms: lower-cased and split at each single whitespace char.

    Same rule as ``pyspark.ml.feature.Tokenizer``: empty pieces between neighbouring
    whitespace and a leading one are kept, trailing ones are dropped, and ``''`` gives
    ``['']``. Use this where a column is needed outside a fitted pipeline.
    """
    parts = F.split(F.lower(_col(c)), r"[ \t\n\x0B\f\r]", -1)
    # Drop trailing empty pieces, keeping at least one element.
    last_kept = F.aggregate(
        F.sequence(F.lit(1), F.size(parts)),
        F.lit(0),
        lambda acc, i: F.when(F.element_at(parts, i) != "", i).otherwise(acc),
    )
    text = _col(c)
    return (
        F.when(text == "", F.array(F.lit("")))
        .when(last_kept == 0, F.array().cast("array<string>"))
        .otherwise(F.slice(parts, 1, last_kept))
    )


def word_uses(ordered: str) -> Column:
    """The words of the sorted array column ``ordered`` as ``(word, first)``, ``first`` once per distinct word.

    Uses of a word and rows that hold it can then be counted by one aggregate on the word alone.
    """
    return F.transform(ordered, lambda word, at: F.struct(
        word.alias("word"), ((at == 0) | (F.get(F.col(ordered), at - 1) != word)).alias("first")))
