"""From raw documents to token ids: filter, deduplicate, decontaminate and encode a corpus.

``run(spark, tables_dir)`` reads ``documents``, ``labels`` and ``benchmark`` below
``tables_dir`` and applies the stages in order. Each stage reads what the one before wrote,
so a lost executor costs at most the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscore.llm.decontamination import benchmark_matches
from feedscore.llm.line_dedup import drop_repeated_lines
from feedscore.llm.near_duplicates import near_duplicate_classes
from feedscore.llm.pieces import encode_documents, piece_model_file
from feedscore.llm.quality import fit_quality, quality_score
from feedscore.llm.queries import QUALITY_THRESHOLD
from feedscore.session import fresh_dir, read_table


#: The share of a document's characters that must be left after its repeated lines have gone.
REST = 0.2


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the documents whose doc_id is in ``ids``; null ids stay."""
    gone = ids.select(F.col("doc_id").alias("_gone")).distinct()
    return docs.join(gone, docs["doc_id"] == F.col("_gone"), "left_anti")


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops the documents that a classifier fitted to ``labels`` takes for junk."""
    score = quality_score(spark, fit_quality(spark, docs, read_table(spark, tables_dir, "labels")))
    return docs.where(score(F.col("text")) >= QUALITY_THRESHOLD)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Removes passages of three lines and more that occurred before.

    A document of which less than a fifth is left goes: the rest stands in earlier ones, and
    what is left is a scrap that no later stage would know for a near-duplicate.
    """
    left = drop_repeated_lines(docs.withColumn("_length", F.length("text")))
    left = left.where((F.col("removed_lines") == 0) | (F.length(F.trim("text")) >= F.greatest(REST * F.col("_length"), F.lit(1))))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast("long"))
    return left.select(docs.columns)


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with a number ``_row`` that no two rows share: doc_id, if it does for that.

    Otherwise the rows are written with new numbers, which would differ if they were counted twice.
    """
    ids = docs.groupBy("doc_id").count()
    if ids.where("doc_id is null or count > 1").isEmpty():
        return docs.withColumn("_row", F.col("doc_id"))
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path := fresh_dir(spark, "corpus", "rows"))
    return spark.read.parquet(path)


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of every group of near-duplicates: that of smallest id, null ids last.

    Of repeated rows one stays.
    """
    rows = _numbered(spark, docs)
    classes = near_duplicate_classes(spark, rows.select(F.col("_row").alias("doc_id"), "text"))
    members = classes.withColumnRenamed("doc_id", "_row").join(rows.select("_row", "doc_id"), "_row")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    several = members.groupBy("class_id").agg(F.min(order).alias("first"), F.count("*").alias("n")).where("n > 1")
    gone = members.join(several, "class_id").where("_row != first._row").select("_row")
    return rows.join(gone, "_row", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that contain an item of ``benchmark``, with up to a fifth of it edited."""
    return _without(docs, benchmark_matches(spark, docs, read_table(spark, tables_dir, "benchmark")))


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The piece ids of every document that is left, and the text they decode to."""
    return encode_documents(spark, docs, piece_model_file())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", remove_repeated_lines),
    ("near dedup", keep_one_near_duplicate),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; returns what the last one gives."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, "corpus", name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
