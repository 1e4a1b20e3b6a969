"""Jobs over the lines of labelled CSV files: the scan, its quarantine and the tuning cap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedscore.operators.sampling import cap_rows
from feedscore.session import fresh_dir, job_dir, read_table
from feedscore.sources.tables import write_version
from feedscore.sources import labelled_csv

TUNING_ROWS = 50_000


def labelled_csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed data lines with both values: ``file_name, line_no, label, text``."""
    return labelled_csv.parse_csv_lines(read_table(spark, tables_dir, "train_csv_lines"))


def csv_rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dropped data lines with their reason, written to the quarantine table and read back."""
    rejected = labelled_csv.rejected_csv_lines(read_table(spark, tables_dir, "train_csv_lines"))
    table = job_dir(spark, "quarantine", "csv_rejected_lines")
    return spark.read.parquet(write_version(rejected, table))


def tuning_sample(spark: SparkSession, tables_dir: str, rows: int = TUNING_ROWS) -> DataFrame:
    """At most 50,000 kept rows of the labelled CSV lines, each at most once."""
    return cap_rows(labelled_csv_scan(spark, tables_dir), rows)


def land_csv_files(spark: SparkSession, tables_dir: str) -> str:
    """Writes each CSV file's lines as CSV parts in line order; returns the folder."""
    lines = read_table(spark, tables_dir, "train_csv_lines").dropDuplicates(["file_name", "line_no"])
    return labelled_csv.write_csv_lines(lines, fresh_dir(spark, "landed_csv"))


def train_sentiment_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training job over the CSV files: fit 70/30 with seed 11, save, report accuracy."""
    from feedscore.plans.training import train_from_csv

    return train_from_csv(spark, land_csv_files(spark, tables_dir),
                          job_dir(spark, "models", "csv_sentiment_model"))


def tune_svm_regularization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tuning job over the CSV files: 5-fold search of the linear SVM's regParam."""
    from feedscore.plans.training import tune_from_csv

    return tune_from_csv(spark, land_csv_files(spark, tables_dir), rows_cap=TUNING_ROWS)
