"""Spelling correction against a dictionary: every unknown word goes to its nearest word.

The nearest word is the dictionary word with the least Levenshtein distance (insert, delete
and substitute cost 1, counted in code points), however far; ties go to the first word in
code-point order. The search is exact and made of joins:

1. Known words pass through a semi join with the dictionary (broadcast when its size is
   checked, else a shuffle join).
2. Two words within a few edits become equal once as many letters are left out of each. An
   equi-join on what is left finds them, whatever the number of words.
3. Words that have no match yet are searched with more edits, until none is left. They are compared
   with the dictionary words that have nearly the same letters and pairs of letters, which a few
   bit operations tell. ``levenshtein`` decides.

Corrections are then joined back to word occurrences by word, in order. They can be kept in a
table, so that later runs and micro-batches search only words that were never seen before.
"""

from __future__ import annotations

from math import ceil
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedscore.operators.joins import maybe_broadcast
from feedscore.session import fresh_dir
from feedscore.sources.tables import list_folders

#: Unknown words that one task searches.
WORDS_PER_TASK = 200
#: With more edits than this, or for longer words, there are too many ways to leave letters out.
PIECED_EDITS, PIECED_LETTERS = 2, 40
#: Once so few pairs of words are left, they are compared whatever their distance.
LAST_PAIRS = 50_000_000


def _sharing_pieces(unknown: DataFrame, dictionary: DataFrame, edits: int) -> DataFrame:
    """(word, name) of the words within ``edits``, found by what is left without as many letters of each."""
    def pieces(words: DataFrame) -> DataFrame:
        # Letters are left out from the end to the start, so that no choice of them comes twice.
        found = step = words.selectExpr("word", "word AS piece", "length(word) AS before")
        for _ in range(edits):
            step = step.where("before > 0").selectExpr("*", "explode(sequence(1, before)) AS at").selectExpr(
                "word", "concat(substring(piece, 1, at - 1), substring(piece, at + 1)) AS piece", "at - 1 AS before")
            found = found.union(step)
        return found.selectExpr("word", "xxhash64(piece) AS piece")

    names = pieces(dictionary).withColumnRenamed("word", "name")
    return pieces(unknown).join(names, "piece").where(F.levenshtein("word", "name", edits) >= 0).select("word", "name")


def _marks(width: int) -> str:
    """64 bits that tell which runs of ``width`` letters ``word`` has; a letter's second use has its own bit."""
    run, before = f"substring(word, at, {width})", "substring(word, 1, at)"
    use = f"at - length(replace({before}, {run}, ''))" if width == 1 else "1"
    return (f"aggregate(filter(sequence(0, length(word) - {width - 1}), at -> at > 0), 0L, "
            f"(bits, at) -> bits | shiftleft(1L, int(pmod(xxhash64({run}, {use}), 64))))")


def _marked(words: DataFrame) -> DataFrame:
    """``words`` with the marks that ``_looking_alike`` compares, unless they have them."""
    if "letters" in words.columns:
        return words
    return words.selectExpr("word", "length(word) AS size", f"{_marks(1)} AS letters", f"{_marks(2)} AS pairs")


def _looking_alike(unknown: DataFrame, dictionary: DataFrame, edits: int) -> DataFrame:
    """(word, name) of the words within ``edits``, found by comparing each with all that look alike.

    An edit takes away or adds at most one letter and two pairs of letters.
    """
    names = maybe_broadcast(_marked(dictionary).toDF("name", "name_size", "name_letters", "name_pairs"))
    lacks = [f"bit_count({one} & ~{other}) <= {edits * most}" for marks, most in (("letters", 1), ("pairs", 2))
             for one, other in ((marks, f"name_{marks}"), (f"name_{marks}", marks))]
    # The costly comparison stands last, so that it is only made where all others hold.
    alike = " AND ".join([f"abs(size - name_size) <= {edits}", *lacks, f"levenshtein(word, name, {edits}) >= 0"])
    return _marked(unknown).join(names, F.expr(alike)).select("word", "name")


def words_within(unknown: DataFrame, dictionary: DataFrame, edits: int, longest: int) -> DataFrame:
    """``(word, correction, distance)`` of the words that are at most ``edits`` from the dictionary.

    ``longest`` is the length of the longest dictionary word.
    """
    unknown = unknown.where(F.length("word") <= longest + edits)
    if edits > PIECED_EDITS:
        met = _looking_alike(unknown, dictionary, edits)
    else:
        short = F.length("word") <= PIECED_LETTERS
        met = _sharing_pieces(unknown.where(short), dictionary.where(F.length("word") <= PIECED_LETTERS + edits), edits)
        if longest + edits > PIECED_LETTERS:
            met = met.union(_looking_alike(unknown.where(~short), dictionary, edits))
    pairs = met.select(
        "word", F.struct(F.levenshtein("word", "name", edits).alias("distance"), F.col("name")).alias("found"))
    best = pairs.groupBy("word").agg(F.min("found").alias("found"))
    return best.select("word", F.col("found.name").alias("correction"), "found.distance")


def nearest_words(unknown: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``(word, correction, distance)`` for each distinct word of ``unknown``.

    ``dictionary`` holds distinct non-empty ``word`` values; without any, no word has a
    correction. Both word lists are written once to the shared folder, so that what they are
    computed from is read once.
    """
    spark = unknown.sparkSession

    def written(df: DataFrame) -> DataFrame:
        df.write.parquet(path := fresh_dir(spark, "spelling"))
        return spark.read.parquet(path)

    # Few bytes, but much work: a stated number of partitions isn't merged into one task.
    cores = spark.sparkContext.defaultParallelism
    left = written(_marked(unknown.select("word").where("word is not null").distinct().repartition(cores)))
    names = written(_marked(dictionary.select("word").repartition(cores)))
    known, longest = names.agg(F.count("*"), F.coalesce(F.max(F.length("word")), F.lit(0))).first()
    edits, found = 1, written(words_within(left, names, 1, longest))
    while longest:
        left = written(left.join(found, "word", "left_anti"))
        count, farthest = left.agg(F.count("*"), F.max(F.length("word"))).first()
        if not count:
            break
        edits += max(1, edits // 2)
        if edits > PIECED_EDITS and count * known <= LAST_PAIRS:
            edits = max(edits, longest, farthest)
        spread = left.repartition(ceil(count / WORDS_PER_TASK))
        found = found.union(written(words_within(spread, names, edits, longest)))
    return found


def remembered_corrections(unknown: DataFrame, dictionary: DataFrame, memory: str) -> DataFrame:
    """``nearest_words`` that keeps what it finds under the folder ``memory`` and looks there first.

    Each dictionary has a folder of its own, named by a digest of its words. A run adds one part
    with the words it had to search. Two runs at once may both add a word, with the same result.
    """
    spark = unknown.sparkSession
    marks = dictionary.agg(F.count("*"), F.bit_xor(F.xxhash64("word")), F.bit_xor(F.xxhash64(F.lit(1), "word"))).first()
    folder = f"{memory.rstrip('/')}/dictionary={'_'.join(str(m or 0) for m in marks)}"

    def known() -> DataFrame | None:
        parts = [path for path, complete in list_folders(spark, folder) if complete]
        return spark.read.parquet(*parts).dropDuplicates(["word"]) if parts else None

    words, before = unknown.select("word").where("word is not null").distinct(), known()
    words.write.parquet(path := fresh_dir(spark, "spelling"))
    words = spark.read.parquet(path)
    new = words if before is None else words.join(before, "word", "left_anti")
    if before is None or not new.isEmpty():
        nearest_words(new, dictionary).write.parquet(f"{folder}/part={uuid4().hex}")
    return known().join(words, "word", "left_semi").select("word", "correction", "distance")


def split_known(words: DataFrame, dictionary: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct words found in the dictionary, and those that are not (exact comparison)."""
    distinct = words.select("word").distinct()
    d = maybe_broadcast(dictionary.select("word"))
    return distinct.join(d, "word", "left_semi"), distinct.join(d, "word", "left_anti")


def corrections(words: DataFrame, dictionary: DataFrame, memory: str | None = None) -> DataFrame:
    """``(word, correction, distance)`` for every distinct word: itself at 0 when known.

    With the folder ``memory``, only words that it doesn't hold yet are searched.
    """
    known, unknown = split_known(words, dictionary)
    nearest = remembered_corrections(unknown, dictionary, memory) if memory else nearest_words(unknown, dictionary)
    return known.select("word", F.col("word").alias("correction"), F.lit(0).alias("distance")).unionByName(nearest)


def correct_token_lists(df: DataFrame, key: list[str], tokens: str, dictionary: DataFrame,
                        out: str = "tokens", memory: str | None = None) -> DataFrame:
    """Replaces every word of the ``tokens`` array by itself or its nearest dictionary word.

    Keeps order and count; rows with no token keep an empty list. ``key`` must identify
    rows uniquely; it is what the per-token rows carry, so keep it compact. ``memory`` is the
    folder of corrections found earlier.
    """
    # What ``df`` is computed from is read once; the steps below need it several times.
    df.write.parquet(path := fresh_dir(df.sparkSession, "spelling"))
    df = df.sparkSession.read.parquet(path)
    occurrences = df.select(*key, F.posexplode(tokens).alias("pos", "word"))
    fixes = corrections(occurrences.select("word"), dictionary, memory).select("word", "correction")
    # No size check here: counting the corrections would run the search twice. Adaptive
    # execution broadcasts this side at run time when its shuffle output proves small.
    fixed = occurrences.join(fixes, "word", "left")
    regrouped = fixed.groupBy(*key).agg(
        F.sort_array(F.collect_list(F.struct("pos", "correction"))).alias("_fixed")
    )
    joined = df.join(regrouped, key, "left")
    return joined.withColumn(
        out,
        F.coalesce(F.transform("_fixed", lambda s: s["correction"]), F.array().cast("array<string>")),
    ).drop("_fixed")
