"""Model monitoring: score statistics, decile profiles, top-decile quality and the champion."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keepwise.functions import as_date, timestamp_literal
from keepwise.operators.ordering import global_row_number, latest_per_key

# Model names compared by the champion selection.
BASELINE_MODEL = "churn_logreg_baseline"
CHALLENGER_MODEL = "churn_tabular_challenger"
DECILES = 10
METRICS = ("auc", "log_loss", "precision", "recall")


def score_stats_by_day(scores: DataFrame) -> DataFrame:
    """Row count, mean and sample standard deviation of the probability per snapshot."""
    return scores.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("scored_customers"),
        F.avg("predicted_prob").alias("avg_score"),
        F.stddev_samp("predicted_prob").alias("std_score"),
    )


def _profile_tail(prob: Column) -> list[Column]:
    return [
        F.avg(prob).alias("avg_prob"),
        F.stddev_samp(prob).alias("std_prob"),
        F.count(F.lit(1)).alias("scored_customers"),
    ]


def score_distribution(scores: DataFrame, as_of: str | dt.date, accuracy: int = 10_000) -> DataFrame:
    """Approximate decile boundaries (min to max) of one snapshot's probabilities.

    Uses ``percentile_approx``, a mergeable sketch, so the profile is a plain
    distributed aggregate.  The first and last boundaries are the exact
    minimum and maximum.  No drift test is applied.
    """
    prob = F.col("predicted_prob")
    inner = F.percentile_approx(prob, [i / DECILES for i in range(1, DECILES)], accuracy)
    deciles = F.concat(F.array(F.min(prob)), inner, F.array(F.max(prob)))
    return scores.agg(
        F.when(F.count(prob) > 0, deciles).alias("prob_deciles"),
        *_profile_tail(prob),
    ).select(F.lit(as_date(as_of)).alias("snapshot_date"), "*")


def score_distribution_exact(scores: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Exact decile boundaries: element q is the smallest v with at least q*m values <= v.

    Probabilities are numbered in ascending order (NULL last) with the
    distributed ``global_row_number``; element i/10 is the value at position
    max(1, ceil(i*m/10)) among the m non-NULL values, in integer arithmetic.
    One global aggregate then reads the boundaries and the summary statistics.
    """
    prob = F.col("predicted_prob")
    values = scores.select(prob.alias("v"), "customer_id")
    # Equal values may be a large share of the rows; the customer id spreads them over ranges.
    numbered = global_row_number(values, [F.col("v").asc_nulls_last(), F.col("customer_id").asc_nulls_last()],
                                 out="pos")
    m = numbered.select(F.count("v")).scalar()
    targets = [F.greatest(F.lit(1), F.floor((F.lit(i) * m + (DECILES - 1)) / DECILES)) for i in range(DECILES + 1)]
    v = F.col("v")
    deciles = F.array(*[F.max(F.when((F.col("pos") == t) & v.isNotNull(), v)) for t in targets])
    return numbered.agg(
        F.when(F.count(v) > 0, deciles).alias("prob_deciles"),
        *_profile_tail(v),
    ).select(F.lit(as_date(as_of)).alias("snapshot_date"), "*")


def top_decile_quality(
    scores: DataFrame, training: DataFrame, as_of: str | dt.date, buckets: int = DECILES
) -> DataFrame:
    """Precision and recall of the highest-scored tenth against each customer's latest label.

    The top tile holds the first ceil(n/buckets) rows by probability
    descending (NULL last, ties by customer id), as in ``ntile``.  A zero
    denominator gives NULL.
    """
    labels = latest_per_key(training.select("customer_id", "snapshot_date", "churned_30d"),
                            ["customer_id"], ["snapshot_date"]).drop("snapshot_date")
    scored = scores.select("customer_id", "predicted_prob").join(labels, "customer_id", "inner")
    numbered = global_row_number(
        scored,
        [F.col("predicted_prob").desc_nulls_last(), F.col("customer_id").asc_nulls_last()],
        out="_pos",
    )
    n = numbered.select(F.count(F.lit(1))).scalar()
    top = F.col("_pos") <= F.floor((n + (buckets - 1)) / buckets)
    agg = numbered.agg(
        F.count(F.lit(1)).alias("scored_customers"),
        F.count_if(top).alias("customers_in_top10pct"),
        F.count_if(top & (F.col("churned_30d") == 1)).alias("canceled_in_top10pct"),
        F.coalesce(F.sum("churned_30d"), F.lit(0)).cast("long").alias("all_canceled"),
    )
    return agg.select(
        F.lit(as_date(as_of)).alias("snapshot_date"),
        "scored_customers",
        "customers_in_top10pct",
        "canceled_in_top10pct",
        "all_canceled",
        F.try_divide(F.col("canceled_in_top10pct").cast("double"),
                     F.nullif(F.col("customers_in_top10pct"), F.lit(0)).cast("double")).alias("precision_at_10"),
        F.try_divide(F.col("canceled_in_top10pct").cast("double"),
                     F.nullif(F.col("all_canceled"), F.lit(0)).cast("double")).alias("recall_at_10"),
    )


def pick_champion(
    log: DataFrame,
    run_ts: str | dt.datetime,
    baseline: str = BASELINE_MODEL,
    challenger: str = CHALLENGER_MODEL,
) -> DataFrame:
    """Champion between the newest baseline and challenger rows of the metrics log.

    A lone model wins; with both, the challenger needs a strictly higher AUC,
    so ties and NULL AUC go to the baseline.  Neither model gives no row.  The
    newest rows are found with ``max_by`` in one global aggregate, no join.
    """
    rows = log.where(F.col("model_name").isin(baseline, challenger))
    metrics = F.struct(*[F.col(m).cast("double").alias(m) for m in METRICS])

    def newest(name: str) -> Column:
        mine = F.col("model_name") == name
        return F.max_by(F.when(mine, metrics), F.when(mine, F.col("run_ts")))

    both = rows.agg(newest(baseline).alias("b"), newest(challenger).alias("c"))
    challenger_wins = F.col("b").isNull() | F.coalesce(F.col("c.auc") > F.col("b.auc"), F.lit(False))
    name = F.when(F.col("c").isNull(), F.lit(baseline)).when(challenger_wins, F.lit(challenger)).otherwise(
        F.lit(baseline)
    )
    return both.where(F.col("b").isNotNull() | F.col("c").isNotNull()).select(
        timestamp_literal(run_ts).alias("selected_at"),
        name.alias("champion_model_name"),
        *[F.col(f"b.{m}").alias(f"baseline_{m}") for m in METRICS],
        *[F.col(f"c.{m}").alias(f"challenger_{m}") for m in METRICS],
    )


def latest_model_report(champion: DataFrame, top_decile: DataFrame) -> DataFrame:
    """Newest champion row beside the newest top-decile row; no row when both are missing.

    Both inputs are stacked and read by one global ``max_by`` aggregate, so
    the two sides are never joined.
    """
    champ_cols = ["selected_at", "champion_model_name", "baseline_auc", "challenger_auc"]
    quality_cols = ["snapshot_date", "precision_at_10", "recall_at_10"]
    stacked = champion.select(
        F.struct(*champ_cols).alias("ch"), F.col("selected_at").alias("_ch_at"),
        F.lit(None).cast("struct<snapshot_date: date, precision_at_10: double, recall_at_10: double>").alias("tq"),
        F.lit(None).cast("date").alias("_tq_at"),
    ).unionByName(
        top_decile.select(
            F.lit(None).cast(
                "struct<selected_at: timestamp, champion_model_name: string, baseline_auc: double, "
                "challenger_auc: double>"
            ).alias("ch"),
            F.lit(None).cast("timestamp").alias("_ch_at"),
            F.struct(*quality_cols).alias("tq"), F.col("snapshot_date").alias("_tq_at"),
        )
    )
    newest = stacked.agg(
        F.max_by("ch", F.when(F.col("ch").isNotNull(), F.col("_ch_at"))).alias("ch"),
        F.max_by("tq", F.when(F.col("tq").isNotNull(), F.col("_tq_at"))).alias("tq"),
    )
    return newest.where(F.col("ch").isNotNull() | F.col("tq").isNotNull()).select(
        *[F.col(f"ch.{c}").alias(c) for c in champ_cols],
        *[F.col(f"tq.{c}").alias(c) for c in quality_cols],
    )


#: Size of the quantile sketches: ranks are right to within 0.7 % of the scores with 99 % certainty.
QUANTILE_SKETCH_SIZE = 400
DECILE_RANKS = tuple(i / 10 for i in range(11))


def score_sketches(scores: DataFrame) -> DataFrame:
    """A quantile sketch of each snapshot's scores: ``snapshot_date, scores``.  Sketches of several snapshots can be joined."""
    return scores.where("predicted_prob is not null").groupBy("snapshot_date").agg(
        F.kll_sketch_agg_double("predicted_prob", QUANTILE_SKETCH_SIZE).alias("scores"))


def period_deciles(sketches: DataFrame, periods: Sequence[str] = ("month", "quarter")) -> DataFrame:
    """Decile boundaries, from minimum to maximum, of all scores of each month and quarter, from the sketches alone."""
    rows = sketches.select("scores", F.explode(F.array(*[
        F.struct(F.lit(p).alias("period"), F.trunc("snapshot_date", p).alias("period_start")) for p in periods])).alias("of"))
    joined = rows.groupBy("of.period", "of.period_start").agg(F.kll_merge_agg_double("scores").alias("scores"))
    return joined.select("period", "period_start", F.kll_sketch_get_n_double("scores").alias("scored_rows"), F.kll_sketch_get_quantile_double(
        "scores", F.array(*map(F.lit, DECILE_RANKS))).alias("prob_deciles"))


def score_drift(scores: DataFrame) -> DataFrame:
    """Distance between each snapshot's scores and those of the snapshot before.

    ``max_gap`` is the largest difference between the shares of scores up to any
    value, ``mean_shift`` the difference of the means; both are NULL when either
    snapshot has no score.  Distinct scores are put in order over many tasks, and shares are
    summed as whole numbers: each score weighs as much as the other snapshot has rows.
    """
    days = scores.groupBy("snapshot_date").agg(F.count("predicted_prob").alias("n"), F.avg("predicted_prob").alias("mean"))
    by_day = Window.orderBy("snapshot_date")
    pairs = days.select(
        "snapshot_date", "n", "mean", F.lag("snapshot_date").over(by_day).alias("previous_date"),
        F.lag("n").over(by_day).alias("previous_n"), F.lag("mean").over(by_day).alias("previous_mean"),
    ).where("previous_date is not null")
    counts = scores.where("predicted_prob is not null").groupBy("snapshot_date", "predicted_prob").count()
    steps = pairs.join(counts, "snapshot_date").select(
        "snapshot_date", "predicted_prob", (F.col("count") * F.col("previous_n")).alias("step"))
    earlier = pairs.join(counts.withColumnRenamed("snapshot_date", "previous_date"), "previous_date").select(
        "snapshot_date", "predicted_prob", (-F.col("count") * F.col("n")).alias("step"))
    moves = steps.union(earlier).groupBy("snapshot_date", "predicted_prob").agg(F.sum("step").alias("step"))
    running = global_row_number(moves, [F.col("predicted_prob")], ["snapshot_date"], weight=F.col("step"), out="gap")
    gaps = running.groupBy("snapshot_date").agg(F.max(F.abs("gap")).alias("gap"))
    both = (F.col("n") > 0) & (F.col("previous_n") > 0)
    return pairs.join(gaps, "snapshot_date", "left").select(
        "snapshot_date", "previous_date", F.when(both, F.col("gap") / (F.col("n") * F.col("previous_n"))).alias("max_gap"),
        (F.col("mean") - F.col("previous_mean")).alias("mean_shift"))
