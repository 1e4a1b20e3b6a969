"""A quality classifier: kernel ridge regression on document statistics, calibrated.

Each text is reduced to a few statistics of its characters and words. Random Fourier features
approximate a Gaussian kernel over them, every partition sums its share of the normal
equations, and isotonic regression turns the ridge scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscore.llm.blocks import text_blocks, words
from feedscore.session import fresh_dir, ship_package

#: Random features, kernel width in standard deviations, ridge penalty per row.
FEATURES, WIDTH, PENALTY = 384, 4.0, 1e-4
#: Labelled rows that the fit reads at most, drawn by a hash of their id; more would not
#: change a model of this size.
MAX_TRAINING_ROWS = 500_000
#: Tasks that sum normal equations; each sends one matrix of FEATURES squared to the driver.
FIT_TASKS = 32
#: One label in so many calibrates the scores instead of fitting the ridge.
CALIBRATION_SHARE = 4

#: Byte classes: each has its own count per text.
_CLASSES = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n",
            "\t\r", ".,;:", "!", "?", "'\"`", "()[]{}<>", "#$%&*", "@/\\|_-+=~^"]
_OTHER, _WIDE, _KINDS = len(_CLASSES), len(_CLASSES) + 1, len(_CLASSES) + 2
_CLASS_OF = np.full(256, _OTHER, np.int64)
for _number, _members in enumerate(_CLASSES):
    _CLASS_OF[[ord(c) for c in _members]] = _number
_CLASS_OF[128:] = _WIDE


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of statistics per text: shares of byte classes, lengths, and word variety."""
    count = len(offsets) - 1
    sizes = np.diff(offsets)
    owner = np.repeat(np.arange(count) * _KINDS, sizes)
    shares = np.bincount(owner + _CLASS_OF[data], minlength=count * _KINDS).reshape(count, _KINDS)
    lines = shares[:, _CLASSES.index("\n")] + 1
    shares = shares / np.maximum(sizes, 1)[:, None]
    starts, ends, hashes, firsts = words(data, offsets)
    number = np.diff(firsts)
    text = np.repeat(np.arange(count), number)
    length = (ends - starts).astype(float)
    mean = np.bincount(text, length, count) / np.maximum(number, 1)
    spread = np.bincount(text, length**2, count) / np.maximum(number, 1) - mean**2
    order = np.lexsort((hashes, text))
    new = np.ones(len(hashes), bool)
    new[1:] = (np.diff(hashes[order]) != 0) | (np.diff(text[order]) != 0)
    variety = np.bincount(text[order][new], minlength=count) / np.maximum(number, 1) ** 0.9
    closed = np.bincount(text, _CLASS_OF[data[ends - 1]] > 2, count) / np.maximum(number, 1)
    rest = [np.log1p(sizes), np.log1p(number), np.log1p(number / lines), np.log1p(mean),
            np.sqrt(np.maximum(spread, 0)), variety, closed]
    return np.column_stack([np.sqrt(shares), *rest])


@dataclass
class QualityModel:
    """A fitted classifier: plain arrays of fixed size, whatever the corpus."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    levels: np.ndarray
    chances: np.ndarray

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        """The ridge score, before calibration."""
        return fourier_features((statistics - self.mean) / self.scale) @ self.weights

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """The chance of label 1."""
        return np.clip(np.interp(self.raw(statistics), self.levels, self.chances), 0, 1)


def fourier_features(x: np.ndarray) -> np.ndarray:
    """Random cosine features of a Gaussian kernel, with a constant column; the draw is fixed."""
    draw = np.random.default_rng(20)
    directions = draw.normal(size=(x.shape[1], FEATURES - 1)) / WIDTH
    shifts = draw.uniform(0, 2 * np.pi, FEATURES - 1)
    waves = np.sqrt(2 / FEATURES) * np.cos(np.clip(x, -20, 20) @ directions + shifts)
    return np.column_stack([np.ones(len(x)), waves])


def _statistics_table(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """doc_id and statistics of every row of ``docs``, written once to the shared folder."""
    ship_package(spark)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            yield pa.record_batch({"doc_id": rows.column("doc_id"),
                                   "stats": pa.array(list(text_statistics(data, offsets)), pa.list_(pa.float64()))})

    path = fresh_dir(spark, "quality")
    (docs.select(F.col("doc_id").cast("long"), "text")
     .mapInArrow(measure, "doc_id long, stats array<double>").write.parquet(path))
    return spark.read.parquet(path)


def fit_quality(spark: SparkSession, docs: DataFrame, labels: DataFrame,
                max_rows: int = MAX_TRAINING_ROWS) -> QualityModel:
    """Fits the classifier to ``labels`` (doc_id, quality 0 or 1) of ``docs`` (doc_id, text).

    Rows without a label, id or document are left out. With no usable labels every text gets
    the score 0.5.
    """
    labels = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality")
    share = min(1.0, max_rows / max(labels.count(), 1))
    luck = F.pmod(F.xxhash64("doc_id", F.lit("quality")), F.lit(1 << 30))
    labels = labels.where(luck <= share * (1 << 30))
    # Statistics of all texts are far smaller than the labelled texts: join those instead.
    rows = (_statistics_table(spark, docs).join(labels, "doc_id")
            .withColumn("calibrates", F.pmod(F.xxhash64("doc_id"), F.lit(CALIBRATION_SHARE)) == 0))
    return fit_statistics(spark, rows)


def fit_statistics(spark: SparkSession, rows: DataFrame) -> QualityModel:
    """Fits the classifier to rows of (doc_id, stats, quality, calibrates)."""
    path = fresh_dir(spark, "quality")
    rows.coalesce(FIT_TASKS).write.parquet(path)
    rows = spark.read.parquet(path)
    fitting = rows.where("not calibrates").coalesce(FIT_TASKS)
    moments = fitting.select(F.posexplode("stats").alias("at", "x")).groupBy("at").agg(
        F.avg("x").alias("mean"), F.stddev_pop("x").alias("scale")).orderBy("at").collect()
    if not moments:
        return QualityModel(np.zeros(1), np.ones(1), np.zeros(FEATURES), np.zeros(1), np.full(1, 0.5))
    mean = np.array([m.mean for m in moments])
    scale = np.array([max(m.scale, 1e-6) for m in moments])

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 1))
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                part = batch.slice(at, 4096)
                x = np.array(part.column("stats").to_pylist())
                x = np.column_stack([fourier_features((x - mean) / scale), part.column("quality").to_numpy()])
                total += x.T @ x
        yield pa.record_batch({"total": pa.array([total.tobytes()], pa.binary())})

    total = np.zeros((FEATURES + 1, FEATURES + 1))
    for row in fitting.select("stats", "quality").mapInArrow(equations, "total binary").toLocalIterator():
        total += np.frombuffer(row.total).reshape(total.shape)
    penalty = np.eye(FEATURES) * PENALTY * max(total[0, 0], 1)
    penalty[0, 0] *= 1e-3
    weights = np.linalg.solve(total[:-1, :-1] + penalty, total[:-1, -1])
    model = QualityModel(mean, scale, weights, np.zeros(1), np.zeros(1))

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                raw = model.raw(np.array(batch.column("stats").to_pylist()))
                yield pa.record_batch({"raw": pa.array(raw), "quality": batch.column("quality")})

    held = rows.where("calibrates") if not rows.where("calibrates").isEmpty() else rows
    raw = held.select("stats", F.col("quality").cast("double")).mapInArrow(scores, "raw double, quality double")
    fitted = IsotonicRegression(featuresCol="raw", labelCol="quality").fit(
        raw.withColumn("raw", array_to_vector(F.array("raw"))))
    return QualityModel(mean, scale, weights, fitted.boundaries.toArray(), fitted.predictions.toArray())


def quality_score(spark: SparkSession, model: QualityModel) -> callable:
    """A column function that scores texts with ``model``; null and empty texts get scores too."""
    ship_package(spark)

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in texts:
            parts = [model.score(text_statistics(data, offsets)) for _, data, offsets in
                     text_blocks(iter([pa.record_batch({"text": array})]))]
            yield pa.array(np.concatenate(parts) if parts else [], pa.float64())

    def of(text: Column) -> Column:
        return score(text)

    return of
