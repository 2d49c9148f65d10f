"""Models, classifier evaluation and evaluation-document parsing."""

import datetime as dt
import json
import math
import random

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from keepwise.operators import models


def test_evaluate_classifier_worked_example(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.6), (1, 0.6), (1, 0.9)], "churned_30d long, predicted_prob double")
    row = models.evaluate_classifier(df).first()
    assert row.roc_auc == pytest.approx(0.875)
    assert row.precision == pytest.approx(2 / 3) and row.recall == 1.0
    assert row.accuracy == pytest.approx(0.75) and row.f1_score == pytest.approx(0.8)
    expected_loss = -(math.log(0.9) + math.log(0.4) + math.log(0.6) + math.log(0.9)) / 4
    assert row.log_loss == pytest.approx(expected_loss)


def test_auc_matches_mllib_with_ties(spark):
    rng = random.Random(3)
    rows = [(int(rng.random() < 0.3), round(rng.random(), 1)) for _ in range(500)]
    df = spark.createDataFrame(rows, "churned_30d long, predicted_prob double")
    ours = models.evaluate_classifier(df).first().roc_auc
    mllib = BinaryClassificationEvaluator(rawPredictionCol="predicted_prob", labelCol="label",
                                          metricName="areaUnderROC", numBins=0).evaluate(
        df.withColumn("label", F.col("churned_30d").cast("double")))
    assert ours == pytest.approx(mllib, abs=1e-9)


def test_no_positives_gives_null_ratios(spark):
    df = spark.createDataFrame([(0, 0.2), (0, 0.7)], "churned_30d long, predicted_prob double")
    row = models.evaluate_classifier(df).first()
    assert row.roc_auc is None and row.recall is None and row.precision == 0.0


def planted_training(spark, n=4000, seed=11):
    """Made-up training rows drawn from a known logistic model."""
    rng = random.Random(seed)
    coef = (-1.0, 0.02, -1.5, 0.6, 0.01)
    rows = []
    for i in range(n):
        x = (rng.uniform(20, 120), rng.uniform(-1, 1), float(rng.randint(0, 4)), rng.uniform(0, 100))
        z = coef[0] + sum(c * v for c, v in zip(coef[1:], x))
        y = int(rng.random() < 1 / (1 + math.exp(-z)))
        rows.append(("2024-06-30", f"C{i:05d}", x[0], x[1], int(x[2]), x[3], y))
    df = spark.createDataFrame(
        rows, "snapshot_date string, customer_id string, monthly_mrr double, usage_drop_pct double, "
              "failed_invoices_90d long, avg_resolution_hours_30d double, churned_30d long")
    return df.withColumn("snapshot_date", F.to_date("snapshot_date")), coef


def test_baseline_recovers_planted_coefficients_and_reloads(spark, workdir):
    training, coef = planted_training(spark)
    path = f"{workdir}/baseline"
    model = models.train_baseline(training, path)
    table = {r.term: r.coefficient for r in models.coefficient_table(model).collect()}
    assert list(table) == ["intercept", "monthly_mrr", "usage_drop_pct", "failed_invoices_90d",
                           "avg_resolution_hours_30d"]
    for got, want in zip(table.values(), coef):
        assert got == pytest.approx(want, abs=0.35)
    reloaded = PipelineModel.load(path)
    a = models.score_customers(model, training).orderBy("customer_id").limit(20).collect()
    b = models.score_customers(reloaded, training).orderBy("customer_id").limit(20).collect()
    assert [r.predicted_prob for r in a] == pytest.approx([r.predicted_prob for r in b])


def test_baseline_imputes_missing_features(spark):
    training, _ = planted_training(spark, n=600)
    holes = training.withColumn("monthly_mrr", F.when(F.col("customer_id").endswith("7"), None)
                                .otherwise(F.col("monthly_mrr")))
    model = models.train_baseline(holes)
    scored = models.score_customers(model, holes)
    assert scored.where(F.col("predicted_prob").isNull()).count() == 0


def test_challenger_beats_chance_on_held_out_rows(spark):
    training, _ = planted_training(spark, n=1500)
    _, board = models.train_challenger(training)
    rows = board.collect()
    assert sum(r.selected for r in rows) == 1
    chosen = next(r for r in rows if r.selected)
    assert chosen.validation_auc == max(r.validation_auc for r in rows)
    assert chosen.test_auc > 0.6


def test_split_is_stable_and_covers_all(spark):
    df = spark.range(3000).select(F.format_string("C%05d", "id").alias("customer_id"))
    a = models.split_dataset(df).groupBy("split").count().collect()
    b = models.split_dataset(df.repartition(7)).groupBy("split").count().collect()
    assert sorted(a) == sorted(b)
    counts = {r.split: r["count"] for r in a}
    assert abs(counts["train"] / 3000 - 0.7) < 0.05 and sum(counts.values()) == 3000


# Made-up evaluation documents in the styles different tools emit.
DOCS = [
    ("m1", {"createTime": "2024-01-01T00:00:00Z", "metrics": {"auRoc": {"doubleValue": 0.8}, "recall": 0.0}}),
    ("m1", {"create_time": "2024-02-01T10:00:00.5Z", "metrics": {"au_roc": 0.7, "logLoss": 0.4,
                                                                 "precisionAtThreshold": {"value": {"numberValue": 0.3}},
                                                                 "confidenceMetrics": [{"recall": 0.1},
                                                                                       {"recall": 0.2},
                                                                                       {"recall": 0.3}]}}),
    ("m2", {"createTime": "2024-03-01T00:00:00Z", "metrics": {"receiverOperatingCharacteristic": 0.65,
                                                             "log-loss": {"floatValue": "0.5"}}}),
    ("m2", "{not json"),
]


def test_baseline_reaches_the_likelihood_optimum_on_real_rows(spark):
    """Newton's method on the collected sf0.01 training rows gives the same coefficients."""
    import numpy as np

    from keepwise.plans import catalog
    from tests.conftest import data_dir

    training = catalog.training_set(spark, data_dir("sf0.01"))
    got = {r.term: r.coefficient for r in models.coefficient_table(models.train_baseline(training)).collect()}
    rows = training.select("monthly_mrr", "usage_drop_pct", "failed_invoices_90d", "avg_resolution_hours_30d",
                           "churned_30d").collect()
    x = np.array([[np.nan if v is None else float(v) for v in r[:4]] for r in rows])
    y = np.array([float(r[4]) for r in rows])
    means = np.nanmean(x, axis=0)
    x = np.where(np.isnan(x), means, x)
    design = np.column_stack([np.ones(len(x)), x])
    beta = np.zeros(design.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-design @ beta))
        grad = design.T @ (y - p)
        hess = design.T @ (design * (p * (1 - p))[:, None])
        step = np.linalg.solve(hess, grad)
        beta += step
        if np.max(np.abs(step)) < 1e-12:
            break
    want = dict(zip(["intercept", "monthly_mrr", "usage_drop_pct", "failed_invoices_90d",
                     "avg_resolution_hours_30d"], beta))
    for term, value in want.items():
        assert got[term] == pytest.approx(value, rel=1e-4, abs=1e-6), term


def test_calibrated_scores_follow_the_best_rising_fit(spark):
    rng = random.Random(6)
    before, now = dt.date(2024, 6, 23), dt.date(2024, 6, 30)
    fitted = [(0.1, 0), (0.2, 1), (0.3, 0), (0.4, 1)]
    schema = "snapshot_date date, customer_id string, monthly_mrr double, churned_30d long, predicted_churned_30d struct<classes: array<string>, scores: array<double>>"

    def calibrated(fitted, asked):
        rows = [(before, f"f{i}", 1.0, label, (["0", "1"], [1 - p, p])) for i, (p, label) in enumerate(fitted)] * 2  # copies count once
        rows += [(now, f"a{i}", 10.0, 1, (["0", "1"], [0.0, p])) for i, p in enumerate(asked)]
        found = {r.customer_id: r for r in models.calibrate_scores(spark.createDataFrame(rows, schema), now).collect()}
        assert len(found) == len(asked) and all(
            r.calibrated_mrr_at_risk == (None if r.calibrated_prob is None else 10 * r.calibrated_prob) for r in found.values())
        return [found[f"a{i}"].calibrated_prob for i in range(len(asked))]

    assert calibrated(fitted, [0.0, 0.1, 0.2, 0.25, 0.35, 0.9, None]) == pytest.approx([0, 0, 0.5, 0.5, 0.75, 1, None])
    assert calibrated([], [0.5, None]) == [None, None]
    many = [(round(rng.random(), 1), rng.randrange(2)) for _ in range(200)]
    scores = sorted({p for p, _ in many})

    def mean(low, high):
        labels = [label for p, label in many if low <= p <= high]
        return sum(labels) / len(labels)

    # The least-squares rising fit at s is the greatest, over starts, of the least mean up to any end.
    best = [max(min(mean(a, b) for b in scores if b >= s) for a in scores if a <= s) for s in scores]
    assert calibrated(many, scores) == pytest.approx(best)
