"""The sentiment model: whitespace terms, hashed term counts, IDF and a linear classifier.

The four stages run as one ``pyspark.ml.Pipeline``. Feature hashing needs no vocabulary
pass, IDF needs one distributed aggregate over the training rows, and both classifiers fit
with tree-aggregated gradients, so no stage gathers rows on the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LinearSVC, LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import IDF, HashingTF, Tokenizer, VarianceThresholdSelector
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Settings of the sentiment model: hashed feature width, classifier budget and penalty.
NUM_FEATURES = 262_144
MAX_ITER = 300
TOL = 1e-6
LOGISTIC_REG_PARAM = 0.005
SVM_REG_PARAM = 0.01

# Rows that one task reads in each optimiser step, at least.
ROWS_PER_TASK = 50_000

LOGISTIC = "logistic_regression"
SVM = "linear_svc"


def classifier(kind: str = LOGISTIC, reg_param: float | None = None, max_iter: int = MAX_ITER,
               tol: float = TOL):
    """A linear classifier reading ``idf`` and ``label``, L2-penalised, with intercept."""
    if kind == LOGISTIC:
        return LogisticRegression(
            featuresCol="idf", labelCol="label",
            regParam=LOGISTIC_REG_PARAM if reg_param is None else reg_param,
            elasticNetParam=0.0, maxIter=max_iter, tol=tol,
            fitIntercept=True, standardization=True, threshold=0.5,
        )
    if kind == SVM:
        return LinearSVC(
            featuresCol="idf", labelCol="label",
            regParam=SVM_REG_PARAM if reg_param is None else reg_param,
            maxIter=max_iter, tol=tol, fitIntercept=True, standardization=True, threshold=0.0,
        )
    raise ValueError(f"unknown classifier {kind!r}")


def feature_stages(text_col: str = "text"):
    """Tokenizer, hashed term counts and IDF: ``text -> words -> tf -> idf``."""
    return [
        Tokenizer(inputCol=text_col, outputCol="words"),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=NUM_FEATURES, binary=False),
        IDF(inputCol="tf", outputCol="idf", minDocFreq=0),
    ]


def varying_features(text_col: str = "text") -> Pipeline:
    """The feature stages, then only the features that differ between training rows, as ``varying``.

    A feature without variance gets weight 0 from both classifiers, so leaving it out changes
    no fit, but makes the vectors that every optimiser step sends as short as the data allow.
    """
    selector = VarianceThresholdSelector(featuresCol="idf", outputCol="varying", varianceThreshold=0.0)
    return Pipeline(stages=[*feature_stages(text_col), selector])


def tuning_pipeline(kind: str, reg_param: float | None = None) -> Pipeline:
    """The unfitted model on varying features only: for fits that are measured, not saved."""
    return Pipeline(stages=[*varying_features().getStages(), classifier(kind, reg_param).setFeaturesCol("varying")])


def fit_measured(train: DataFrame, kind: str = LOGISTIC, reg_param: float | None = None) -> PipelineModel:
    """A model for measuring only, fitted on varying features; on all of them where none varies."""
    features = varying_features().fit(train)
    if not features.stages[-1].selectedFeatures:
        return fit(train, kind, reg_param)
    last = classifier(kind, reg_param).setFeaturesCol("varying").fit(features.transform(train))
    return PipelineModel(stages=[*features.stages, last])


def _large_parts(rows: DataFrame) -> int:
    """How many partitions the number of ``rows`` warrants, at most one per core.

    In every optimiser step each partition sends a vector as wide as the model.
    """
    return max(1, min(rows.count() // ROWS_PER_TASK, rows.sparkSession.sparkContext.defaultParallelism))


def in_large_parts(rows: DataFrame) -> DataFrame:
    """``rows`` persisted in no more partitions than their number warrants."""
    return rows.coalesce(_large_parts(rows)).persist()


def sentiment_pipeline(kind: str = LOGISTIC, reg_param: float | None = None,
                       max_iter: int = MAX_ITER, tol: float = TOL,
                       text_col: str = "text") -> Pipeline:
    """The unfitted four-stage model."""
    return Pipeline(stages=[*feature_stages(text_col), classifier(kind, reg_param, max_iter, tol)])


def fit(train: DataFrame, kind: str = LOGISTIC, reg_param: float | None = None,
        max_iter: int = MAX_ITER, tol: float = TOL, text_col: str = "text") -> PipelineModel:
    """Fits the four stages on ``train`` (``label`` and the text column).

    The training rows are persisted for the fit, since IDF and every optimiser iteration
    read them again, and released afterwards.
    """
    cached = train.persist()
    try:
        return sentiment_pipeline(kind, reg_param, max_iter, tol, text_col).fit(cached.coalesce(_large_parts(cached)))
    finally:
        cached.unpersist()


def positive_probability(probability: Column | str = "probability") -> Column:
    """Element 1 of the probability vector: the probability of class 1."""
    c = F.col(probability) if isinstance(probability, str) else probability
    return vector_to_array(c)[1]


def raw_margin(raw: Column | str = "rawPrediction") -> Column:
    """The margin ``w.x + b``: element 1 of the raw prediction of either classifier."""
    c = F.col(raw) if isinstance(raw, str) else raw
    return vector_to_array(c)[1]


def sentiment(probability: Column | str) -> Column:
    """``Positive`` when the probability exceeds 0.5, else ``Negative`` (0.5 is negative)."""
    c = F.col(probability) if isinstance(probability, str) else probability
    return F.when(c > 0.5, "Positive").otherwise("Negative")


def score(model: PipelineModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``raw_margin``, ``probability`` (of class 1, when the model has
    one) and ``prediction``."""
    scored = model.transform(rows)
    cols = [*keep, raw_margin().alias("raw_margin")]
    if "probability" in scored.columns:
        cols.append(positive_probability().alias("probability"))
    return scored.select(*cols, "prediction")


def objective(model: PipelineModel, train: DataFrame) -> float:
    """The penalised training loss that the classifier minimises, evaluated at the fit.

    Loss per row: logistic ``log(1 + exp(-y m))`` or hinge ``max(0, 1 - y m)`` with
    ``y = 2 label - 1`` and ``m`` the margin; penalty ``reg/2 * sum_j (w_j s_j)^2`` with
    ``s_j`` the standard deviation of feature j over the training rows. The mean loss and
    the standard deviations are distributed aggregates; only the feature-sized vectors of
    weights and deviations reach the driver.
    """
    last = model.stages[-1]
    features = PipelineModel(stages=model.stages[:-1]).transform(train)
    scored = last.transform(features)
    z = -(F.col("label") * 2 - 1) * raw_margin()
    if isinstance(last, LogisticRegressionModel):
        # log(1 + exp(z)), written so that a large z cannot overflow.
        loss = F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z)))
    else:
        loss = F.greatest(F.lit(0.0), 1 + z)
    mean_loss = scored.agg(F.avg(loss)).first()[0]
    std = features.select(Summarizer.std(F.col("idf")).alias("s")).first()["s"].toArray()
    w = last.coefficients.toArray()
    penalty = 0.5 * last.getRegParam() * float(((w * std) ** 2).sum())
    return float(mean_loss) + penalty


def nonzero_coefficients(model: PipelineModel) -> int:
    """Number of nonzero classifier weights."""
    return int(model.stages[-1].coefficients.numNonzeros())
