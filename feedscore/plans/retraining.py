"""Jobs that keep the training posts clean and the serving model up to date."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscore.operators import model
from feedscore.plans import scoring, spelling
from feedscore.session import fresh_dir, job_dir, read_table
from feedscore.sources import labelled_csv
from feedscore.sources.posts import SPLIT_SEED
from feedscore.sources.tables import new_version_path, save_model_version, write_version

FOLDS = 5
# A label is suspect when a model gives it a smaller probability.
DOUBT = 0.1
# Models fitted at a time.
PARALLEL_FITS = 5
MONTHLY_SCHEMA = ("month_start TIMESTAMP, train_rows BIGINT, test_rows BIGINT, new_correct BIGINT, "
                  "serving_correct BIGINT, promoted BOOLEAN")


def _usable(rows: DataFrame) -> DataFrame:
    return rows.where("label in (0.0, 1.0) and content != ''")


def settled_texts(posts: DataFrame) -> DataFrame:
    """``text, label, positive, negative``: each distinct ``content`` with the label most of its posts have.

    Contents with equal numbers of both labels contradict themselves and are left out.
    """
    votes = _usable(posts).groupBy(F.col("content").alias("text")).agg(
        F.count_if(F.col("label") == 1.0).alias("positive"), F.count_if(F.col("label") == 0.0).alias("negative"))
    return votes.where("positive != negative").select(
        "text", F.when(F.col("positive") > F.col("negative"), 1.0).otherwise(0.0).alias("label"), "positive", "negative")


def preprocess_training_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the cleaned, spell-corrected posts as labelled CSV files, each text once with one label.

    Every run writes a new complete version of the files; training reads the newest.
    """
    texts = settled_texts(spelling.spell_correct_labelled_posts(spark, tables_dir))
    texts = spark.read.parquet(write_version(texts, job_dir(spark, "tables", "training_texts")))
    labelled_csv.write_labelled_csv(texts, new_version_path(training_csv(spark)))
    return texts


def training_csv(spark: SparkSession) -> str:
    """The folder of the versions that ``preprocess_training_csv`` writes."""
    return job_dir(spark, "csv", "training_texts")


def doubted_labels(posts: DataFrame, folds: int = FOLDS, doubt: float = DOUBT) -> DataFrame:
    """``post_id, label, content, probability, suspect``: posts scored by models that never saw their text.

    Equal contents share a fold, and a model fitted on the other folds scores it. Where these are
    empty, as with a single text, the probability is null and no label is suspect.
    """
    spark = posts.sparkSession
    fold = F.pmod(F.xxhash64(F.lit(SPLIT_SEED), "content"), F.lit(folds))
    usable = _usable(posts).select("post_id", "label", "content", F.col("content").alias("text"), fold.alias("fold"))
    usable.write.parquet(path := fresh_dir(spark, "folds"))
    usable = spark.read.parquet(path)

    def scored(number: int) -> DataFrame:
        held, others = usable.where(F.col("fold") == number), usable.where(F.col("fold") != number)
        if others.isEmpty():
            return held.select("post_id", "label", "content", F.lit(None).cast("double").alias("probability"))
        others = model.in_large_parts(others)
        try:
            fitted = model.fit_measured(others)
        finally:
            others.unpersist()
        return model.score(fitted, held, ["post_id", "label", "content"]).drop("raw_margin", "prediction")

    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        parts = list(pool.map(scored, range(folds)))
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    own = F.when(F.col("label") == 1.0, F.col("probability") < doubt).otherwise(F.col("probability") > 1 - doubt)
    return found.withColumn("suspect", F.coalesce(own, F.lit(False)))


def find_mislabelled_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts whose label a model that never saw their text is sure to be wrong, among all posts."""
    return doubted_labels(spelling.spell_correct_labelled_posts(spark, tables_dir))


def retrain_monthly(posts: DataFrame, save_to: str) -> DataFrame:
    """Fits a model before each month on all earlier ``posts`` and lets it serve if it does better.

    ``posts`` has ``label, content, created_at``. Both models score the month's posts; the new one
    takes over when it gets more labels right, or when none serves yet. The model that serves in
    the end is saved under ``save_to``. Returns one row per month but the first (``MONTHLY_SCHEMA``).
    """
    spark = posts.sparkSession
    month = F.year(utc := F.to_utc_timestamp("created_at", F.current_timezone())) * 12 + F.month(utc) - 1
    _usable(posts).select("label", F.col("content").alias("text"), month.alias("month")).write.parquet(
        path := fresh_dir(spark, "months"))
    posts = spark.read.parquet(path)
    sizes = [tuple(row) for row in posts.groupBy("month").count().orderBy("month").collect()]
    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        fitted = list(pool.map(lambda size: model.fit(posts.where(F.col("month") < size[0])), sizes[1:]))

    def correct(candidate, number: int) -> int:
        scored = model.score(candidate, posts.where(F.col("month") == number), ["label"])
        return scored.where(F.col("prediction") == F.col("label")).count()

    serving, rows, seen = None, [], 0
    for (number, count), (_, earlier), candidate in zip(sizes[1:], sizes, fitted):
        seen += earlier
        new, old = correct(candidate, number), None if serving is None else correct(serving, number)
        promoted = old is None or new > old
        serving = candidate if promoted else serving
        rows.append((number, seen, count, new, old, promoted))
    if serving is not None:
        save_model_version(serving, save_to)
    schema = MONTHLY_SCHEMA.replace("month_start TIMESTAMP", "month INT")
    start = F.make_timestamp(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1), F.lit(0),
                             F.lit(0), F.lit(0), F.lit("UTC"))
    return spark.createDataFrame(rows, schema).select(
        start.alias("month_start"), "train_rows", "test_rows", "new_correct", "serving_correct", "promoted")


def retrain_model_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retrains the sentiment model month by month; saves the best beside the one fitted on all posts."""
    posts = spelling.corrected_posts(read_table(spark, tables_dir, "labelled_posts"),
                                     spelling.load_dictionary(spark, tables_dir), extra=("created_at",))
    return retrain_monthly(posts, scoring.scoring_model_path(spark, tables_dir) + "-monthly")
