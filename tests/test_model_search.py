"""The halving search against a full search, and its odd inputs."""

import pytest
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.sql import functions as F

from keepwise.operators import models
from keepwise.operators.model_search import in_sample, search_by_halving
from tests.test_models_and_documents import planted_training


def small_space():
    """Eight quick candidates, most of them too coarse to be any good."""
    trees = [(f"rf_{trees}_{depth}", RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=3))
             for trees in (1, 10) for depth in (1, 2, 4)]
    return [("lr_strong", LogisticRegression(regParam=50.0, elasticNetParam=1.0)), *trees, ("lr", LogisticRegression())]


def test_halving_finds_a_model_as_good_as_the_full_search_in_half_its_rows(spark):
    training, _ = planted_training(spark)
    training = training.persist()
    _, halved = search_by_halving(training, small_space(), smallest_sample=200)
    rows = halved.collect()
    full = search_by_halving(training, small_space(), smallest_sample=1_000_000)[1].collect()
    chosen = next(r for r in rows if r.selected)
    assert sum(r.selected for r in rows) == 1 and len(rows) == 8
    assert chosen.validation_auc > max(r.validation_auc for r in full) - 0.01
    assert chosen.test_auc > 0.6
    assert sorted(r.rounds for r in rows) == [1, 1, 1, 1, 2, 2, 3, 4]
    assert {r.rounds for r in full} == {1}
    assert sum(r.fitted_rows for r in rows) < 0.55 * sum(r.fitted_rows for r in full)


def test_samples_grow_by_nesting(spark):
    ids = spark.range(20000).select(F.format_string("C%05d", "id").alias("customer_id"))
    quarter, half, both, every = ids.agg(
        F.count_if(in_sample(0.25)), F.count_if(in_sample(0.5)),
        F.count_if(in_sample(0.25) & in_sample(0.5)), F.count_if(in_sample(1.0))).first()
    assert both == quarter and abs(quarter / 20000 - 0.25) < 0.02 and abs(half / 20000 - 0.5) < 0.02
    assert every == 20000


def test_one_valued_labels_keep_the_first_candidate(spark):
    training, _ = planted_training(spark, n=300)
    same = training.withColumn(models.LABEL, F.lit(0))
    _, board = search_by_halving(same, small_space()[-3:])
    chosen = board.where("selected").first()
    assert chosen.candidate == "rf_10_2" and chosen.validation_auc is None and chosen.test_auc is None


def test_no_labelled_rows_is_an_error(spark):
    training, _ = planted_training(spark, n=50)
    with pytest.raises(ValueError, match="no labelled"):
        search_by_halving(training.withColumn(models.LABEL, F.lit(None).cast("int")))
