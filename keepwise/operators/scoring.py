"""Scores: map batch predictions to the score schema.

A score row is ``snapshot_date, customer_id, predicted_prob,
monthly_mrr, mrr_at_risk`` with ``mrr_at_risk = probability * monthly_mrr``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keepwise.functions import as_date

SCORE_COLUMNS = ("snapshot_date", "customer_id", "predicted_prob", "monthly_mrr", "mrr_at_risk")

#: Where the batch prediction table holds the probability: the score of its second class.
PROBABILITY_FIELD = "get(predicted_churned_30d.scores, 1)"


def normalize_predictions(predictions: DataFrame, probability: Column | None = None) -> DataFrame:
    """Map a prediction table to the score schema, one row per snapshot and customer.

    ``predictions`` has ``snapshot_date, customer_id, monthly_mrr`` and a field with
    the probability of cancellation, by default
    ``PROBABILITY_FIELD``; a table without it
    is an error.  Repeated rows of one customer and snapshot are copies and are
    kept once.
    """
    out = predictions.select(
        F.col("snapshot_date").cast("date"),
        F.col("customer_id").cast("string"),
        (F.expr(PROBABILITY_FIELD) if probability is None else probability).cast("double").alias("predicted_prob"),
        F.col("monthly_mrr").cast("double"),
    )
    out = out.dropDuplicates(["snapshot_date", "customer_id"])
    return out.withColumn("mrr_at_risk", F.col("predicted_prob") * F.col("monthly_mrr"))


def scores_at(scores: DataFrame, as_of: str | dt.date) -> DataFrame:
    return scores.where(F.col("snapshot_date") == F.lit(as_date(as_of)))


def labelled_predictions(predictions: DataFrame, as_of: str | dt.date, label: str = "churned_30d") -> DataFrame:
    """The scores of one snapshot with their label column, copies kept once."""
    rows = scores_at(predictions, as_of).dropDuplicates(["snapshot_date", "customer_id"])
    return rows.select(
        "snapshot_date", "customer_id", F.expr(PROBABILITY_FIELD).cast("double").alias("predicted_prob"), F.col(label).cast("long"))
