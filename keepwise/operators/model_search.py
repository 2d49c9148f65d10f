"""Search over many challenger models by successive halving.

A full search fits every candidate on all training rows.  Here all candidates meet
on a small sample first; the better half goes on to a sample twice as large that
contains the one before, until the last one is fitted on every row.  With 16
candidates this fits 5/16 of the rows that the full search would.
"""

from __future__ import annotations

from collections.abc import Sequence
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keepwise.functions import stable_hash
from keepwise.operators.models import LABEL, evaluate_classifier, feature_stages, model_input, score_held_out, split_dataset

HASH_VALUES = 100_000_000

#: Marks the label as two-valued, also in a sample that holds only one of the values.
TWO_VALUED = {"ml_attr": {"type": "binary", "name": "label"}}

LEADERBOARD = ("candidate string, rounds int, fitted_rows long, validation_auc double, test_auc double, "
               "selected boolean")


def search_space(seed: int = 7) -> list[tuple[str, object]]:
    """16 candidates: logistic regressions, random forests and boosted trees of several sizes."""
    found: list[tuple[str, object]] = [
        (f"lr_penalty{penalty}", LogisticRegression(regParam=penalty)) for penalty in (0.0, 0.1)]
    found += [(f"rf_trees{trees}_depth{depth}", RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed))
              for trees in (20, 50) for depth in (3, 5, 7)]
    found += [(f"gbt_depth{depth}_step{step}", GBTClassifier(maxDepth=depth, stepSize=step, maxIter=20, seed=seed))
              for depth in (2, 3, 4, 5) for step in (0.1, 0.3)]
    return found


def in_sample(share: float, key: Column | str = "customer_id") -> Column:
    """True for about ``share`` of all keys; a larger share contains every smaller one."""
    key = F.col(key) if isinstance(key, str) else key
    return stable_hash(F.concat(key, F.lit(":sample"))) < round(share * HASH_VALUES)


def search_by_halving(
    training: DataFrame,
    candidates: Sequence[tuple[str, object]] | None = None,
    smallest_sample: int = 2000,
    parallelism: int = 4,
    path: str | None = None,
) -> tuple[PipelineModel, DataFrame]:
    """The model that survives the halving, and how far every candidate came.

    Customers are split as in ``train_challenger``.  Each round fits the remaining
    candidates on its sample of the train rows, ``parallelism`` at a time, and
    compares them by ROC AUC over all validation rows; equal candidates keep their
    order, and one without an AUC comes last.  No sample is smaller than
    ``smallest_sample`` rows; while that keeps the sample from growing, nothing is fitted
    again, so on a small table one round over all of its rows decides.
    Rows without a label or customer id are left out.  The leaderboard has the rounds
    each candidate took part in, the rows it was fitted on over all rounds, its last
    validation AUC and, for the chosen model, the AUC on the test rows.
    """
    remaining = list(candidates or search_space())
    data = split_dataset(model_input(training.where(F.col(LABEL).isNotNull() & F.col("customer_id").isNotNull())))
    train = data.where("split = 'train'")
    rounds = (len(remaining) - 1).bit_length() + 1
    rows = train.count()
    if not rows:
        raise ValueError("no labelled training rows")
    shares = [min(1.0, max(0.5 ** (rounds - 1 - r), smallest_sample / rows)) for r in range(rounds)]
    sizes = train.agg(*[F.count_if(in_sample(share)) for share in shares]).first()

    prepare = Pipeline(stages=feature_stages()).fit(train)
    ready = prepare.transform(data).select(
        "customer_id", "split", "features", F.col(LABEL).cast("double").alias("label", metadata=TWO_VALUED))
    board: dict[str, tuple] = {}
    with ThreadPool(parallelism) as pool:
        for before, share, size in zip([0.0, *shares], shares, sizes):
            if share > before:
                sample = ready.where((F.col("split") == "train") & in_sample(share)).persist()
                fit = inheritable_thread_target(training.sparkSession)(lambda candidate: candidate[1].fit(sample))
                fitted = dict(zip([name for name, _ in remaining], pool.map(fit, remaining, chunksize=1)))
                sample.unpersist()
                aucs = validation_aucs(fitted, ready.where("split = 'validation'"))
                for name in fitted:
                    _, rounds_before, rows_before, _ = board.get(name, (name, 0, 0, None))
                    board[name] = (name, rounds_before + 1, rows_before + size, aucs.get(name))
            remaining.sort(key=lambda candidate: -(aucs.get(candidate[0]) or 0.0))
            chosen = remaining[0][0]
            remaining = remaining[:-(-len(remaining) // 2)]

    model = PipelineModel([*prepare.stages, fitted[chosen]])
    if path:
        model.write().overwrite().save(path)
    test_auc = score_held_out(model, training.where(F.col(LABEL).isNotNull())).first()["auc"]
    ranked = sorted(board.values(), key=lambda row: (-row[1], -(row[3] or 0.0)))
    return model, training.sparkSession.createDataFrame(
        [(*row, test_auc if row[0] == chosen else None, row[0] == chosen) for row in ranked], LEADERBOARD)


def validation_aucs(fitted: dict[str, object], rows: DataFrame) -> dict[str, float | None]:
    """Every model's ROC AUC on the same rows, which are read once for all models."""
    scored = rows
    for i, model in enumerate(fitted.values()):
        own = {model.probabilityCol: f"p{i}", model.rawPredictionCol: f"raw{i}", model.predictionCol: f"label{i}"}
        scored = model.copy(own).transform(scored)
    each = F.explode(F.array(*[
        F.struct(F.lit(name).alias("candidate"), vector_to_array(f"p{i}")[1].alias("p")) for i, name in enumerate(fitted)]))
    scores = scored.select("label", each.alias("s")).select("label", "s.candidate", "s.p")
    measured = evaluate_classifier(scores, label="label", prob="p", by=["candidate"])
    return {row.candidate: row.roc_auc for row in measured.select("candidate", "roc_auc").collect()}
