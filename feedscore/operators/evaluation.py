"""Hold-out metrics of a scored table: accuracy, confusion counts and areas under the ROC curve.

Every metric is a distributed aggregate over the scored rows. The exact area runs through
MLlib's evaluator with binning switched off, which sorts the distinct scores across the
cluster; the binned area cuts the score range at approximate quantiles, so only at most
1,000 per-bin counts ever meet in one place.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

MAX_BINS = 1000
# Relative rank error of the quantile sketch behind the bin edges.
QUANTILE_ACCURACY = 100_000


def accuracy(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: ``test_rows``, ``correct`` and ``accuracy`` (null, not NaN, for no rows)."""
    counts = scored.agg(
        F.count("*").alias("test_rows"),
        F.count_if(F.col(prediction) == F.col(label)).alias("correct"),
    )
    return counts.select(
        "test_rows", "correct",
        F.try_divide(F.col("correct").cast("double"), F.col("test_rows")).alias("accuracy"),
    )


def confusion_matrix(scored: DataFrame, label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """One row per (label, prediction) pair of 0.0 and 1.0, zero counts included."""
    counts = scored.agg(*[
        F.count_if((F.col(label) == lab) & (F.col(prediction) == pred)).alias(f"c{int(lab)}{int(pred)}")
        for lab in (0.0, 1.0) for pred in (0.0, 1.0)
    ])
    cells = F.array(*[
        F.struct(F.lit(lab).alias("label"), F.lit(pred).alias("prediction"),
                 F.col(f"c{int(lab)}{int(pred)}").alias("posts"))
        for lab in (0.0, 1.0) for pred in (0.0, 1.0)
    ])
    return counts.select(F.inline(cells))


def class_counts(scored: DataFrame, label: str = "label") -> DataFrame:
    """One row: ``positives`` and ``negatives``."""
    return scored.agg(
        F.count_if(F.col(label) == 1.0).alias("positives"),
        F.count_if(F.col(label) == 0.0).alias("negatives"),
    )


def exact_auc(scored: DataFrame, score: str = "raw_margin", label: str = "label") -> float | None:
    """The rank statistic: P(a random positive scores above a random negative), ties half.

    MLlib's evaluator with ``numBins=0`` sorts the distinct scores and integrates the
    unbinned ROC curve, in which a tied score is one diagonal step: exactly the statistic.
    """
    counts = class_counts(scored, label).first()
    if not counts["positives"] or not counts["negatives"]:
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=score, labelCol=label, metricName="areaUnderROC", numBins=0
    )
    return float(evaluator.evaluate(scored.select(F.col(score).cast("double").alias(score), label)))


def binned_auc(scored: DataFrame, score: str = "raw_margin", label: str = "label",
               max_bins: int = MAX_BINS) -> DataFrame:
    """One row ``bins, auc``: the ROC area from at most ``max_bins`` bins of similar counts.

    With at most ``max_bins`` distinct scores each score is its own bin and the area is
    exact. Otherwise bin edges are approximate quantiles of the scores, so equal scores
    always share a bin and bins hold nearly equal numbers of rows. The ROC curve runs
    through the cumulative rates after each bin, from the highest scores down, and is
    integrated by trapezoids; a bin counts as one straight segment, like a tie.
    """
    rows = scored.select(F.col(score).cast("double").alias("s"), F.col(label).alias("y"))
    distinct = rows.agg(F.count_distinct("s").alias("d")).first()["d"]
    if distinct <= max_bins:
        binned = rows.withColumn("bin", F.col("s"))
    else:
        quantiles = [i / max_bins for i in range(1, max_bins)]
        edges = rows.agg(
            F.array_distinct(F.percentile_approx("s", quantiles, QUANTILE_ACCURACY)).alias("edges")
        )
        # Bin = number of edges below the score; the edge list has fewer than max_bins values.
        binned = rows.crossJoin(F.broadcast(edges)).withColumn(
            "bin", F.size(F.filter("edges", lambda e: e < F.col("s")))
        )
    per_bin = binned.groupBy("bin").agg(
        F.count_if(F.col("y") == 1.0).alias("pos"), F.count_if(F.col("y") == 0.0).alias("neg")
    )
    # At most max_bins rows remain, so one ordered window over them is cheap.
    down = Window.orderBy(F.desc("bin")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = Window.partitionBy()
    curve = per_bin.select(
        "pos", "neg",
        F.sum("pos").over(down).alias("tp"), F.sum("neg").over(down).alias("fp"),
        F.sum("pos").over(totals).alias("p"), F.sum("neg").over(totals).alias("n"),
    )
    area = (F.col("neg") / F.col("n")) * ((2 * F.col("tp") - F.col("pos")) / F.col("p")) / 2
    return curve.agg(
        F.count("*").cast("int").alias("bins"),
        F.when((F.max("p") > 0) & (F.max("n") > 0), F.sum(area)).alias("auc"),
    )
