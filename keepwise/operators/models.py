"""Cancellation models with MLlib: the baseline logistic regression, the challenger search,
batch scoring, dataset splits and classifier evaluation.

The four features are the health features; the label is ``churned_30d``.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keepwise.functions import as_date, stable_hash
from keepwise.operators.features import FEATURES
from keepwise.operators.ordering import global_row_number
from keepwise.operators.scoring import normalize_predictions

LABEL = "churned_30d"
PROB_CLIP = 1e-15


def model_input(df: DataFrame) -> DataFrame:
    cols = [F.col(f).cast("double").alias(f) for f in FEATURES]
    extra = [c for c in df.columns if c not in FEATURES]
    return df.select(*extra, *cols)


def feature_stages() -> list:
    imputed = [f"{f}_imputed" for f in FEATURES]
    return [
        Imputer(inputCols=list(FEATURES), outputCols=imputed, strategy="mean"),
        VectorAssembler(inputCols=imputed, outputCol="features", handleInvalid="keep"),
    ]


def train_baseline(training: DataFrame, path: str | None = None, max_iter: int = 1000,
                   tol: float = 1e-10) -> PipelineModel:
    """Unpenalised logistic regression of the label on the four features.

    A NULL feature is replaced by that feature's mean over the training rows.
    With no penalty, standardisation does not move the optimum, and MLlib
    reports coefficients on the original feature scale.  With ``path`` the
    fitted model replaces any model saved there.
    """
    data = model_input(training).withColumn("label", F.col(LABEL).cast("double"))
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.0, elasticNetParam=0.0,
                            maxIter=max_iter, tol=tol, standardization=True)
    model = Pipeline(stages=[*feature_stages(), lr]).fit(data)
    if path:
        model.write().overwrite().save(path)
    return model


def coefficient_table(model: PipelineModel) -> DataFrame:
    """The fitted logistic regression as rows of (term, coefficient): intercept first."""
    lr = model.stages[-1]
    spark = SparkSession.getActiveSession()
    rows = [("intercept", float(lr.intercept))] + [
        (name, float(c)) for name, c in zip(FEATURES, lr.coefficients.toArray())
    ]
    return spark.createDataFrame(rows, "term string, coefficient double")


def cancel_probability(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Apply a fitted pipeline and add ``predicted_prob`` = P(label = 1)."""
    out = model.transform(model_input(df))
    return out.withColumn("predicted_prob", vector_to_array("probability")[1])


def score_customers(model: PipelineModel, features: DataFrame, as_of: str | dt.date | None = None) -> DataFrame:
    """Batch-score feature rows; ``mrr_at_risk`` = probability * MRR.

    Rows keep their own ``snapshot_date`` unless ``as_of`` is given.
    """
    scored = cancel_probability(model, features)
    snap = F.lit(as_date(as_of)) if as_of is not None else F.col("snapshot_date")
    return scored.select(
        snap.alias("snapshot_date"),
        "customer_id",
        F.col("predicted_prob"),
        F.col("monthly_mrr"),
        (F.col("predicted_prob") * F.col("monthly_mrr")).alias("mrr_at_risk"),
    )


def split_dataset(df: DataFrame, fractions: Sequence[float] = (0.7, 0.15, 0.15), salt: str = "split") -> DataFrame:
    """Assign every row to train, validation or test by a salted hash of its customer id.

    The assignment depends only on the id, so it is stable under repartitioning
    and across reruns.
    """
    if abs(sum(fractions) - 1.0) > 1e-9 or len(fractions) not in (2, 3):
        raise ValueError("fractions must be 2 or 3 values summing to 1")
    bucket = stable_hash(F.concat(F.col("customer_id"), F.lit(":" + salt))) % 100
    split = F.when(bucket < round(100 * fractions[0]), "train")
    if len(fractions) == 3:
        split = split.when(bucket < round(100 * (fractions[0] + fractions[1])), "validation").otherwise("test")
    else:
        split = split.otherwise("test")
    return df.withColumn("split", split)


def evaluate_classifier(
    labelled: DataFrame, label: str = LABEL, prob: str = "predicted_prob", threshold: float = 0.5,
    by: Sequence[str] = (),
) -> DataFrame:
    """ROC AUC, log loss, precision, recall, accuracy and F1 in one row, or one for each value of ``by``.

    AUC is the tie-aware rank-sum: per distinct score the positives and
    negatives are counted, the negatives below each score come from a
    distributed running sum, and AUC = sum(pos * (neg_below + neg_equal / 2)) /
    (P * N).  Every other metric is also read from the per-score counts, so the
    rows are aggregated once.  Probabilities are clipped to [1e-15, 1 - 1e-15]
    for the log loss; a zero denominator gives NULL.
    """
    rows = labelled.where(F.col(prob).isNotNull() & F.col(label).isNotNull())
    per_score = rows.groupBy(*by, F.col(prob).cast("double").alias("p")).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) != 1).alias("neg"),
    )
    ranked = global_row_number(per_score, [F.col("p").asc()], by, weight=F.col("neg"), out="neg_cum")
    p = F.least(F.greatest(F.col("p"), F.lit(PROB_CLIP)), F.lit(1 - PROB_CLIP))
    predicted = F.col("p") >= threshold
    agg = ranked.groupBy(*by).agg(
        F.sum(F.col("pos") * (F.col("neg_cum_before") + F.col("neg") / 2.0)).alias("_auc_num"),
        F.sum("pos").alias("_pos"),
        F.sum("neg").alias("_neg"),
        F.sum(F.col("pos") * -F.log(p) + F.col("neg") * -F.log(1 - p)).alias("_loss"),
        F.sum(F.when(predicted, F.col("pos")).otherwise(0)).alias("_tp"),
        F.sum(F.when(predicted, F.col("neg")).otherwise(0)).alias("_fp"),
        F.sum(F.when(~predicted, F.col("pos")).otherwise(0)).alias("_fn"),
        F.sum(F.when(~predicted, F.col("neg")).otherwise(0)).alias("_tn"),
    )

    def ratio(num: Column, den: Column) -> Column:
        return F.try_divide(num.cast("double"), F.nullif(den, F.lit(0)).cast("double"))

    tp, fp, fn, tn = (F.col(c) for c in ("_tp", "_fp", "_fn", "_tn"))
    n = F.col("_pos") + F.col("_neg")
    precision = ratio(tp, tp + fp)
    recall = ratio(tp, tp + fn)
    return agg.select(
        *by,
        ratio(F.col("_auc_num"), F.col("_pos") * F.col("_neg")).alias("roc_auc"),
        ratio(F.col("_loss"), n).alias("log_loss"),
        precision.alias("precision"),
        recall.alias("recall"),
        ratio(tp + tn, n).alias("accuracy"),
        F.try_divide(2 * precision * recall, F.nullif(precision + recall, F.lit(0.0))).alias("f1_score"),
    )


def score_held_out(model: PipelineModel, training: DataFrame) -> DataFrame:
    """``test_rows, auc, log_loss, precision, recall`` of a model on the test split."""
    rows = cancel_probability(model, split_dataset(training).where("split = 'test'"))
    size = rows.agg(F.count("*").alias("test_rows"))
    return size.join(evaluate_classifier(rows).withColumnRenamed("roc_auc", "auc")).select(
        "test_rows", "auc", "log_loss", "precision", "recall")


def calibrate_scores(predictions: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Scores of ``as_of`` corrected to the cancellation rates that such scores had in earlier snapshots.

    The correction is the never-decreasing function of the score that fits the earlier labels best, a
    straight line between neighbouring scores.  It is fitted to one row for each distinct
    score.  Without earlier scores, or for a NULL score, ``calibrated_prob`` is NULL.
    """
    day = F.lit(as_date(as_of))
    rows = normalize_predictions(predictions)
    labels = predictions.select("snapshot_date", "customer_id", F.col(LABEL).cast("double").alias("label")).dropDuplicates(["snapshot_date", "customer_id"])
    earlier = (rows.where((F.col("snapshot_date") < day) & F.col("predicted_prob").isNotNull()).join(labels, ["snapshot_date", "customer_id"])
               .groupBy("predicted_prob").agg(F.avg("label").alias("label"), F.count("label").cast("double").alias("weight")).where("weight > 0"))
    earlier = earlier.persist()
    scored = rows.where(F.col("snapshot_date") == day)
    known = scored.where("predicted_prob is not null")
    unknown = scored.where("predicted_prob is null").withColumn("calibrated_prob", F.lit(None).cast("double"))
    if earlier.isEmpty():
        known = known.withColumn("calibrated_prob", F.lit(None).cast("double"))
    else:
        curve = IsotonicRegression(featuresCol="predicted_prob", labelCol="label", weightCol="weight", predictionCol="calibrated_prob")
        known = curve.fit(earlier).transform(known)
    earlier.unpersist()
    return known.unionByName(unknown).select(
        "snapshot_date", "customer_id", "predicted_prob", "calibrated_prob", "monthly_mrr",
        (F.col("calibrated_prob") * F.col("monthly_mrr")).alias("calibrated_mrr_at_risk"))


def train_held_out_baseline(training: DataFrame) -> tuple[PipelineModel, DataFrame]:
    """The baseline fitted without the test split, and the rows that it was fitted on."""
    fitted = split_dataset(training).where("split <> 'test'").drop("split")
    return train_baseline(fitted), fitted


def default_candidates(seed: int = 7) -> list[tuple[str, object]]:
    """Challenger search space: gradient-boosted trees with early stopping and a random forest."""
    common = {"featuresCol": "features", "labelCol": "label", "seed": seed}
    return [
        ("gbt_depth3", GBTClassifier(maxDepth=3, maxIter=30, stepSize=0.1, validationIndicatorCol="is_validation",
                                     **common)),
        ("gbt_depth5", GBTClassifier(maxDepth=5, maxIter=30, stepSize=0.1, validationIndicatorCol="is_validation",
                                     **common)),
        ("rf_depth6", RandomForestClassifier(numTrees=50, maxDepth=6, **common)),
    ]


def train_challenger(
    training: DataFrame,
    candidates: Sequence[tuple[str, object]] | None = None,
    path: str | None = None,
    fractions: Sequence[float] = (0.7, 0.15, 0.15),
    budget_seconds: float = 3600.0,
) -> tuple[PipelineModel, DataFrame]:
    """Search candidate models on the four features, maximising validation ROC AUC.

    Rows are split by customer id; missing features are filled with means of the train rows,
    and every candidate is fitted on these rows
    (boosted trees also watch the validation rows to stop early), the best
    validation AUC wins and its test AUC is reported.  Once ``budget_seconds`` are
    spent no further candidate is begun; those left out are on the leaderboard
    without figures.  Returns the winning pipeline and the leaderboard.
    """
    data = split_dataset(model_input(training), fractions).withColumn("label", F.col(LABEL).cast("double"))
    data = data.withColumn("is_validation", F.col("split") == "validation")
    prepare = Pipeline(stages=feature_stages()).fit(data.where("split = 'train'"))
    prepared = prepare.transform(data)
    board = []
    best = None
    began = time.monotonic()
    for name, estimator in candidates or default_candidates():
        if best and time.monotonic() - began > budget_seconds:
            board.append((name, None, None))
            continue
        uses_validation = estimator.hasParam("validationIndicatorCol") and estimator.isSet("validationIndicatorCol")
        fitted = estimator.fit(prepared.where("split <> 'test'" if uses_validation else "split = 'train'"))
        model = PipelineModel([*prepare.stages, fitted])
        scored = cancel_probability(model, data.drop("features"))
        aucs = {
            split: evaluate_classifier(scored.where(F.col("split") == split), label="label").first()["roc_auc"]
            for split in ("validation", "test")
        }
        board.append((name, aucs["validation"], aucs["test"]))
        if best is None or (aucs["validation"] or 0.0) > (best[1] or 0.0):
            best = (name, aucs["validation"], model)
    chosen = best[2]
    if path:
        chosen.write().overwrite().save(path)
    spark = training.sparkSession
    leaderboard = spark.createDataFrame(
        [(n, v, t, n == best[0]) for n, v, t in board],
        "candidate string, validation_auc double, test_auc double, selected boolean",
    )
    return chosen, leaderboard
