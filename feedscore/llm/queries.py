"""The registered jobs of this subpackage: each reads its tables and applies one operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscore.llm.decontamination import benchmark_matches
from feedscore.llm.fingerprints import edited_fingerprints
from feedscore.llm.line_dedup import drop_repeated_lines
from feedscore.llm.near_duplicates import near_duplicate_classes
from feedscore.llm.pieces import encode_documents, piece_model_file
from feedscore.llm.quality import fit_quality, quality_score
from feedscore.llm.search import search
from feedscore.llm.sharding import KEY_SPACE, shard_by_size
from feedscore.llm.simhash import simhash_components
from feedscore.llm.substrings import drop_repeated_substrings
from feedscore.llm.url_filter import PolicyRule, judge_urls
from feedscore.session import read_table

SHARDS = 8

#: Documents with at least this chance of being good are kept.
QUALITY_THRESHOLD = 0.3
#: One document in so many, by a checksum of its id, is held out from fitting.
HELD_OUT = 5

URL_POLICY = [
    PolicyRule("org", "/", "allow"),
    PolicyRule("example.org", "/es/", "block"),
    PolicyRule("example.org", "/en/1", "block"),
    PolicyRule("com", "/fr/", "allow"),
    PolicyRule("com", "/de/", "block"),
]


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of near-equal bytes, copies of a text side by side."""
    text = F.coalesce("text", F.lit(""))
    records = read_table(spark, tables_dir, "documents").select(
        F.col("doc_id").alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.pmod(F.xxhash64(text), F.lit(KEY_SPACE)).alias("key"))
    return shard_by_size(spark, records, SHARDS).select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def line_deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines of passages that an earlier document or line holds."""
    return drop_repeated_lines(read_table(spark, tables_dir, "documents"))


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A verdict for the URL of every page, by policy rule or by mined token rules."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, URL_POLICY).select(
        "page_id", "host", "path", "rule", "verdict", "learned_rule")


def fingerprinted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document and of an edited copy, and how alike they are."""
    return edited_fingerprints(spark, read_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that a document contains, exactly or with some words edited."""
    return benchmark_matches(spark, read_table(spark, tables_dir, "documents"),
                             read_table(spark, tables_dir, "benchmark"))


def _held_out():
    return F.crc32(F.col("doc_id").cast("string")) % HELD_OUT == 0


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, from labels of four fifths of the documents."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(~_held_out())
    score = quality_score(spark, fit_quality(spark, docs, labels))
    return docs.select("doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"),
                       score(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-duplicates that every document belongs to."""
    return near_duplicate_classes(spark, read_table(spark, tables_dir, "documents"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The piece ids of every document, and the text that decoding them gives."""
    return encode_documents(spark, read_table(spark, tables_dir, "documents"), piece_model_file())


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that an earlier one holds."""
    return drop_repeated_substrings(spark, read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return search(spark, read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def simhash_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document, and the component its links lead to."""
    found = simhash_components(spark, read_table(spark, tables_dir, "documents"))
    digits = F.lower(F.lpad(F.hex("print"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")
