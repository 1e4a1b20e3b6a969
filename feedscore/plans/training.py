"""Jobs that build, inspect and evaluate the sentiment model on the labelled posts.

The model reads raw post text: whitespace terms, 262,144 hashed term counts, IDF weights
fitted on the training side, then a linear classifier. Posts are split by key
(``post_id mod 10 < 7`` trains), so every job here sees the same sides whatever the
partitioning, and a lost executor recomputes the same rows.

Fitting is the costly step (one distributed gradient pass per optimiser iteration), so each
model is saved under a name made of its settings and the state of its tables, and reused until
these change.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType)

from feedscore.operators import evaluation, model
from feedscore.session import fresh_dir, job_dir, read_table
from feedscore.sources import posts as post_source
from feedscore.sources.tables import load_latest_model, save_model_version, tables_stamp

# The regularization candidates of the tuning search, in grid order.
REG_PARAM_GRID = (0.004, 0.005, 0.007, 0.01)
FOLDS = 5
TOP_TERMS = 20
TUNING_PARALLELISM = 4
FOLD_SCHEMA = "reg_param DOUBLE, fold INT, train_rows BIGINT, test_rows BIGINT, auc DOUBLE"


def _sided_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable posts (label and text present) with their keyed side."""
    return post_source.keyed_split(read_table(spark, tables_dir, "labelled_posts")).select(
        "post_id", "label", "text", "side"
    )


def _side(spark: SparkSession, tables_dir: str, side: str) -> DataFrame:
    return _sided_posts(spark, tables_dir).where(F.col("side") == side)


RAW = "raw"
CLEANED = "cleaned"
CORRECTED = "corrected"


def training_texts(spark: SparkSession, tables_dir: str, text: str = RAW) -> DataFrame:
    """``post_id, label, text, side`` of the posts a model learns from.

    ``raw`` uses the post text as written. ``cleaned`` uses the stream's cleaner without
    the dictionary and ``corrected`` the full chain with spelling correction; both leave
    out posts whose cleaned text is empty, as scoring leaves out such entries.
    """
    if text == RAW:
        return _sided_posts(spark, tables_dir)
    from feedscore.plans import posts as post_plans
    from feedscore.plans import spelling as spelling_plans

    posts = read_table(spark, tables_dir, "labelled_posts")
    if text == CLEANED:
        content = post_plans.cleaned_posts(posts)
    elif text == CORRECTED:
        content = spelling_plans.corrected_posts(posts, spelling_plans.load_dictionary(spark, tables_dir))
    else:
        raise ValueError(f"unknown training text {text!r}")
    return content.where(F.col("label").isNotNull() & (F.col("content") != "")).select(
        "post_id", "label", F.col("content").alias("text"), post_source.keyed_side().alias("side")
    )


def fitted_model(spark: SparkSession, tables_dir: str, kind: str = model.LOGISTIC,
                 reg_param: float | None = None, text: str = RAW) -> PipelineModel:
    """The model fitted on the training side of ``tables_dir``, saved and fitted anew only when the tables change."""
    stamp = tables_stamp(spark, tables_dir, "labelled_posts", *["dictionary_lines"] * (text == CORRECTED))
    settings = (kind, reg_param, text, model.NUM_FEATURES, model.MAX_ITER, model.TOL)
    path = model_path(spark, "-".join(["fitted", *map(str, settings), stamp]))
    found = load_latest_model(spark, path)
    if found is None:
        found = model.fit(training_texts(spark, tables_dir, text).where(F.col("side") == "train"), kind, reg_param)
        save_model_version(found, path)
    return found


def sparse_entries(vector: Column | str, index: str = "bucket", value: str = "value") -> Column:
    """The nonzero entries of a sparse ML vector as ``array<struct<index, value>>``.

    The vector's storage form is read through its JSON rendering, so the entries are
    unpacked inside the JVM without densifying 262,144 slots.
    """
    c = F.col(vector) if isinstance(vector, str) else vector
    parsed = F.from_json(
        F.to_json(F.struct(c.alias("v"))),
        "struct<v:struct<indices:array<int>,values:array<double>>>",
    )
    return F.arrays_zip(parsed["v"]["indices"].alias(index), parsed["v"]["values"].alias(value))


def _term_counts(posts: DataFrame) -> DataFrame:
    """``post_id, bucket, count`` of the model's hashed term counts."""
    tokenizer, hashing = model.feature_stages()[:2]
    counted = hashing.transform(tokenizer.transform(posts))
    return counted.select("post_id", F.inline(sparse_entries("tf", "bucket", "count")))


def hashed_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each usable post's whitespace terms counted into 262,144 hashed buckets."""
    return _term_counts(_sided_posts(spark, tables_dir))


def _idf_weights(train: DataFrame) -> DataFrame:
    """``bucket, doc_freq, idf`` over the training documents, ``ln((N+1)/(df+1))``.

    Each post contributes one row per bucket it holds; the counts combine map-side, so the
    shuffle carries at most one row per bucket and task, whatever the corpus size.
    """
    docs = train.agg(F.count("*").alias("n"))
    freq = _term_counts(train).groupBy("bucket").agg(F.count("*").alias("doc_freq"))
    return freq.crossJoin(F.broadcast(docs)).select(
        "bucket", "doc_freq",
        F.log((F.col("n") + 1) / (F.col("doc_freq") + 1)).alias("idf"),
    )


def idf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inverse document frequency of every bucket that occurs in a training post."""
    return _idf_weights(_side(spark, tables_dir, "train"))


def tfidf_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable post's hashed counts weighted by the training IDF.

    The IDF table has at most one row per hashed bucket (262,144), a fixed bound, so it is
    broadcast; a bucket no training post holds gets ``ln(N + 1)``.
    """
    posts = _sided_posts(spark, tables_dir)
    train = posts.where(F.col("side") == "train")
    docs = train.agg(F.count("*").alias("n"))
    idf = _idf_weights(train).select("bucket", "idf")
    counts = _term_counts(posts)
    weighted = counts.join(F.broadcast(idf), "bucket", "left").crossJoin(F.broadcast(docs))
    return weighted.select(
        "post_id", "bucket",
        (F.col("count") * F.coalesce("idf", F.log(F.col("n") + 1.0))).alias("weight"),
    )


def _fit_report(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    train = _side(spark, tables_dir, "train")
    fitted = fitted_model(spark, tables_dir, kind)
    schema = StructType([
        StructField("train_rows", LongType()), StructField("objective", DoubleType()),
        StructField("intercept", DoubleType()), StructField("nonzero_coefficients", LongType()),
    ])
    row = (train.count(), model.objective(fitted, train), float(fitted.stages[-1].intercept),
           model.nonzero_coefficients(fitted))
    return spark.createDataFrame([row], schema)


def fit_logistic_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fits the logistic model on the training side; reports the objective it reached."""
    return _fit_report(spark, tables_dir, model.LOGISTIC)


def fit_linear_svm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fits the linear SVM on the training side; reports the objective it reached."""
    return _fit_report(spark, tables_dir, model.SVM)


def _scored_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    fitted = fitted_model(spark, tables_dir)
    return model.score(fitted, _side(spark, tables_dir, "test"), ["post_id", "label"])


def score_holdout_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test-side posts with margin, probability of class 1 and predicted class."""
    return _scored_holdout(spark, tables_dir)


def holdout_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of test posts whose predicted class equals their label."""
    return evaluation.accuracy(_scored_holdout(spark, tables_dir))


def confusion_matrix_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test posts counted by true label and predicted class, zero cells included."""
    return evaluation.confusion_matrix(_scored_holdout(spark, tables_dir))


def holdout_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact area under the ROC curve of the test posts' margins."""
    scored = _scored_holdout(spark, tables_dir).persist()
    try:
        counts = evaluation.class_counts(scored).first()
        auc = evaluation.exact_auc(scored)
    finally:
        scored.unpersist()
    schema = "positives BIGINT, negatives BIGINT, auc DOUBLE"
    return spark.createDataFrame([(counts["positives"], counts["negatives"], auc)], schema)


def binned_holdout_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area under the ROC curve of the test posts from at most 1,000 score bins."""
    return evaluation.binned_auc(_scored_holdout(spark, tables_dir))


def model_path(spark: SparkSession, name: str = "sentiment") -> str:
    """Folder of a saved model under the cluster's shared folder."""
    return job_dir(spark, "models", name)


def model_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saves the fitted model as the new current version, loads it, and scores with both."""
    fitted = fitted_model(spark, tables_dir)
    path = model_path(spark, "round_trip")
    save_model_version(fitted, path)
    loaded = load_latest_model(spark, path)
    test = _side(spark, tables_dir, "test").select("post_id", "text")
    before = fitted.transform(test).select(
        "post_id", "text", model.positive_probability().alias("probability_before")
    )
    after = loaded.transform(before).select(
        "post_id", "probability_before", model.positive_probability().alias("probability_after")
    )
    return after


def _java_double(x: float) -> str:
    """A double written the way the JVM prints it (``0.005``, ``1.0E-6``, ``300.0``)."""
    if x == 0:
        return "0.0"
    if 1e-3 <= abs(x) < 1e7:
        text = repr(float(x))
        return text if "." in text else text + ".0"
    mantissa, exponent = f"{x:.15e}".split("e")
    mantissa = mantissa.rstrip("0")
    if mantissa.endswith("."):
        mantissa += "0"
    return f"{mantissa}E{int(exponent)}"


def _param_text(value) -> str:
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, float):
        return _java_double(value)
    return str(value)


def _params(stage, names: list[str]) -> str:
    return ";".join(f"{n}={_param_text(stage.getOrDefault(n))}" for n in sorted(names))


def fitted_model_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fitted model's four stages with their columns and settings."""
    tok, hashing, idf, clf = fitted_model(spark, tables_dir).stages
    rows = [
        (1, "tokenizer", tok.getInputCol(), tok.getOutputCol(), ""),
        (2, "hashing_tf", hashing.getInputCol(), hashing.getOutputCol(),
         _params(hashing, ["binary", "numFeatures"])),
        (3, "idf", idf.getInputCol(), idf.getOutputCol(), _params(idf, ["minDocFreq"])),
        (4, "logistic_regression", clf.getFeaturesCol(), clf.getPredictionCol(),
         _params(clf, ["elasticNetParam", "fitIntercept", "labelCol", "maxIter", "regParam",
                       "standardization", "threshold", "tol"])),
    ]
    schema = StructType([
        StructField("stage", IntegerType()), StructField("kind", StringType()),
        StructField("input_col", StringType()), StructField("output_col", StringType()),
        StructField("params", StringType()),
    ])
    return spark.createDataFrame(rows, schema)


def _extreme_buckets(weights: np.ndarray, k: int) -> list[tuple[int, float, str]]:
    """The ``k`` largest and ``k`` smallest weights; ties at the cut go to the smaller bucket."""
    idx = np.arange(weights.size)
    top = np.lexsort((idx, -weights))[:k]
    bottom = [i for i in np.lexsort((idx, weights)) if i not in set(top)][:k]
    rows = [(int(i), float(weights[i]), "positive") for i in top]
    rows += [(int(i), float(weights[i]), "negative") for i in bottom]
    return rows


def top_weighted_terms(spark: SparkSession, tables_dir: str, k: int = TOP_TERMS) -> DataFrame:
    """The buckets with the largest and smallest weights, with the training words in them."""
    fitted = fitted_model(spark, tables_dir)
    chosen = _extreme_buckets(fitted.stages[-1].coefficients.toArray(), k)
    picked = spark.createDataFrame(chosen, "bucket INT, coefficient DOUBLE, direction STRING")
    tokenizer, hashing = model.feature_stages()[:2]
    terms = (
        tokenizer.transform(_side(spark, tables_dir, "train"))
        .select(F.explode("words").alias("term"))
        .distinct()
    )
    single = HashingTF(inputCol="one", outputCol="tf", numFeatures=hashing.getNumFeatures())
    buckets = single.transform(terms.withColumn("one", F.array("term"))).select(
        "term", F.inline(sparse_entries("tf", "bucket", "count"))
    )
    words = buckets.join(F.broadcast(picked.select("bucket")), "bucket").groupBy("bucket").agg(
        F.array_sort(F.collect_set("term")).alias("words")
    )
    return picked.join(words, "bucket", "left").select(
        "bucket", "coefficient", "direction",
        F.coalesce("words", F.array().cast("array<string>")).alias("words"),
    )


def _fold_scores(posts: DataFrame, kind: str, fold: int, parallelism: int) -> list[tuple]:
    """``(reg_param, fold, train_rows, test_rows, auc)`` of every candidate on one fold.

    The candidates share the fold's features, which are computed once.
    """
    train = posts.where(F.col("fold") != fold)
    features = model.varying_features().fit(train)
    known, held = (model.in_large_parts(features.transform(side).select("label", F.col("varying").alias("idf")))
                   for side in (train, posts.where(F.col("fold") == fold)))

    def auc(reg: float) -> float | None:
        return evaluation.exact_auc(model.score(model.classifier(kind, reg).fit(known), held, ["label"]))

    try:
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            scores = list(pool.map(auc, REG_PARAM_GRID))
        return [(reg, fold, known.count(), held.count(), score) for reg, score in zip(REG_PARAM_GRID, scores)]
    finally:
        known.unpersist()
        held.unpersist()


def _cross_validate(spark: SparkSession, tables_dir: str, kind: str,
                    parallelism: int = TUNING_PARALLELISM) -> DataFrame:
    """One row per candidate and keyed fold (``post_id mod 5``) with the fold's exact AUC.

    Folds run one after another, the fits of a fold ``parallelism`` at a time.
    """
    posts = _sided_posts(spark, tables_dir).withColumn(
        "fold", F.pmod(F.col("post_id"), F.lit(FOLDS)).cast("int")
    ).persist()
    try:
        rows = [row for fold in range(FOLDS) for row in _fold_scores(posts, kind, fold, parallelism)]
    finally:
        posts.unpersist()
    return spark.createDataFrame(rows, FOLD_SCHEMA)


def cross_validated_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fold's AUC for each linear-SVM candidate."""
    return _cross_validate(spark, tables_dir, model.SVM)


def _mean_auc(folds: DataFrame) -> DataFrame:
    """``reg_param, mean_auc, is_best``: best is the highest mean, ties to the smaller value."""
    means = folds.groupBy("reg_param").agg(F.avg("auc").alias("mean_auc"))
    best = means.orderBy(F.desc_nulls_last("mean_auc"), F.asc("reg_param")).limit(1).select(
        F.col("reg_param").alias("best")
    )
    return means.crossJoin(best).select(
        "reg_param", "mean_auc", (F.col("reg_param") == F.col("best")).alias("is_best")
    )


def tune_logistic_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean cross-validated AUC of each logistic-regression candidate, with the best marked."""
    return _mean_auc(_cross_validate(spark, tables_dir, model.LOGISTIC))


def best_svm_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best linear-SVM candidate, refitted on all posts (not saved)."""
    ranked = _mean_auc(cross_validated_auc(spark, tables_dir)).where("is_best").first()
    posts = model.in_large_parts(_sided_posts(spark, tables_dir))
    try:
        refit = model.tuning_pipeline(model.SVM, ranked["reg_param"]).fit(posts)
    finally:
        posts.unpersist()
    clf = refit.stages[-1]
    row = (float(ranked["reg_param"]), ranked["mean_auc"], int(clf.getMaxIter()), float(clf.getTol()))
    return spark.createDataFrame([row], "reg_param DOUBLE, mean_auc DOUBLE, max_iter INT, tol DOUBLE")


def train_from_csv(spark: SparkSession, csv_path: str, save_to: str,
                   seed: int = post_source.SPLIT_SEED) -> DataFrame:
    """The training job: reads labelled CSV files, fits the model 70/30, saves it, reports.

    The model becomes the new current version under ``save_to`` (see
    ``sources.tables.save_model_version``).

    Lines are kept by the labelled CSV grammar (``sources.labelled_csv``), the same rule as
    the line-table scan; text is used as read. The rows are split with ``randomSplit`` at the given seed over
    the persisted input, so both sides come from one read of the files.
    """
    from feedscore.sources.labelled_csv import read_labelled_csv_lines

    rows = read_labelled_csv_lines(spark, csv_path).select("label", "text").persist()
    try:
        train, test = rows.randomSplit([0.7, 0.3], seed=seed)
        fitted = model.fit(train)
        save_model_version(fitted, save_to)
        acc = evaluation.accuracy(model.score(fitted, test, ["label"])).first()
        report = (rows.count(), train.count(), acc["test_rows"], acc["correct"], acc["accuracy"])
    finally:
        rows.unpersist()
    schema = ("valid_rows BIGINT, train_rows BIGINT, test_rows BIGINT, correct BIGINT, "
              "accuracy DOUBLE")
    return spark.createDataFrame([report], schema)


def tune_from_csv(spark: SparkSession, csv_path: str, rows_cap: int = 50_000,
                  kind: str = model.SVM, parallelism: int = TUNING_PARALLELISM) -> DataFrame:
    """The tuning job: 5-fold search over the candidates on at most ``rows_cap`` CSV rows.

    Every row is dealt to one of five folds at random, with a fixed seed, and written with its
    fold, so that lost executors can't deal it anew. The candidates of a fold share its features.
    The best candidate, by mean AUC, is refitted on all rows. Returns each candidate's mean AUC.
    """
    from feedscore.operators.sampling import cap_rows
    from feedscore.sources.labelled_csv import read_labelled_csv_lines

    rows = cap_rows(read_labelled_csv_lines(spark, csv_path).select("label", "text"), rows_cap)
    fold = F.floor(F.rand(post_source.SPLIT_SEED) * FOLDS).cast("int")
    rows.withColumn("fold", fold).write.parquet(path := fresh_dir(spark, "tuning"))
    rows = spark.read.parquet(path)
    # The rows are few and each optimiser step is a short job: the folds run side by side.
    with ThreadPoolExecutor(FOLDS) as pool:
        folds = pool.map(lambda number: _fold_scores(rows, kind, number, parallelism), range(FOLDS))
        scores = [row for fold in folds for row in fold]
    ranked = _mean_auc(spark.createDataFrame(scores, FOLD_SCHEMA)).collect()
    best = next(row["reg_param"] for row in ranked if row["is_best"])
    known = model.in_large_parts(rows.select("label", "text"))
    try:
        refit = model.tuning_pipeline(kind, best).fit(known).stages[-1]
    finally:
        known.unpersist()
    print(f"best regParam={refit.getRegParam()} maxIter={refit.getMaxIter()} tol={refit.getTol()}")
    return spark.createDataFrame(
        [(*row, int(refit.getMaxIter()), float(refit.getTol())) for row in ranked],
        "reg_param DOUBLE, mean_auc DOUBLE, is_best BOOLEAN, max_iter INT, tol DOUBLE")
