"""Active customers, usage declines, snapshot histories and table differences."""

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from keepwise.operators.activity import active_customers, daily_activity, usage_decline_start
from keepwise.operators.table_history import snapshot_history, table_difference
from keepwise.plans import jobs
from keepwise.sources.warehouse import Warehouse

AS_OF = dt.date(2024, 6, 30)


def test_sketches_answer_every_period_within_five_percent(spark):
    rng = random.Random(1)
    usage = {(f"c{int(rng.paretovariate(0.4)) % 9000}", AS_OF - dt.timedelta(days=rng.randrange(70))) for _ in range(30_000)}
    tiers = {f"c{i}": ("basic", "pro")[i % 2] for i in range(8000)}
    found = active_customers(daily_activity(
        spark.createDataFrame(list(usage), "customer_id string, usage_date date"),
        spark.createDataFrame(list(tiers.items()), "customer_id string, plan_tier string"))).collect()
    starts = {"day": lambda d: d, "week": lambda d: d - dt.timedelta(days=d.weekday()), "month": lambda d: d.replace(day=1)}
    exact = {}
    for customer, day in usage:
        for period, start in starts.items():
            for tier in (tiers.get(customer), "all"):
                exact.setdefault((period, start(day), tier), set()).add(customer)
    assert {(r.period, r.period_start, r.plan_tier) for r in found} == exact.keys()
    for r in found:
        n = len(exact[r.period, r.period_start, r.plan_tier])
        assert abs(r.active_customers - n) <= -(-n // 20)


def test_planted_declines_are_dated(spark):
    def days(customer, *counts):
        return [(customer, AS_OF - dt.timedelta(days=len(counts) - 1 - i), n) for i, n in enumerate(counts) if n]

    rows = days("steps", *[3] * 20, *[1] * 20) + days("flat", *[2] * 60) + days("short", *[9] * 13, *[1] * 14)
    rows += days("silent", *[4] * 30, *[0] * 30) + days("early", *[50] * 3, *[1] * 57) + days("thirty", *[10] * 20, *[7] * 20)
    rows += days("long ago", 900, *[0] * 179, *[1] * 20)
    for factor in (1, 2):
        usage = spark.createDataFrame([(c, d, n * factor) for c, d, n in rows], "customer_id string, usage_date date, usage_events long")
        found = {r.customer_id: r for r in usage_decline_start(usage, AS_OF).collect()}
        dates = {c: (AS_OF - r.decline_date).days + 1 for c, r in found.items()}
        # "early" falls on the first day that leaves 14 before it; a fall by exactly 30 percent does not count
        assert dates == {"steps": 20, "silent": 30, "early": 46}
        assert (found["steps"].mean_before, found["steps"].mean_after) == (3 * factor, factor)


def test_history_replays_every_snapshot_and_grows_by_the_newest(spark, workdir):
    rng = random.Random(2)
    dates = [dt.date(2024, 5, 5) + dt.timedelta(days=7 * i) for i in range(6)]
    rows = {(d, f"c{i}"): (rng.choice([20.0, 30.0, None]), rng.choice([0, 0, 0, 1])) for d in dates for i in range(40) if rng.random() < 0.8}
    snapshots = spark.createDataFrame([(d, c, *v) for (d, c), v in rows.items()] * 2, "snapshot_date date, customer_id string, monthly_mrr double, canceled long")
    whole = sorted(map(str, snapshot_history(snapshots).collect()))
    wh = Warehouse(spark, workdir)
    for last in (0, 2, 5, 5):
        history = jobs.publish_snapshot_history(snapshots.where(F.col("snapshot_date") <= F.lit(dates[last])), wh)
    assert sorted(map(str, history.collect())) == whole
    replayed = Counter((d, r.customer_id, r.monthly_mrr, r.canceled) for r in history.collect() for d in dates if r.valid_from <= d <= r.valid_to)
    assert replayed == Counter((d, c, *v) for (d, c), v in rows.items())
    # Intervals: 20, 20, absent, 20 on four dates.
    small = spark.createDataFrame([(d, "a", 20.0, 0) for d in (dates[0], dates[1], dates[3])] + [(dates[2], "b", 1.0, 0)], snapshots.schema)
    assert sorted((r.valid_from, r.valid_to) for r in snapshot_history(small).where("customer_id = 'a'").collect()) == [(dates[0], dates[1]), (dates[3], dates[3])]


def test_difference_equals_a_full_comparison(spark):
    rng = random.Random(3)
    one = [(rng.choice(["a", "b", None]), rng.randrange(300)) for _ in range(2000)]
    other = [r for r in one if rng.random() < 0.99] + [("c", 1), (None, 5), (None, None), (None, None)]
    published, rebuilt = (spark.createDataFrame(rows, "k string, n int") for rows in (one, other))
    before, after = Counter(one), Counter(other)
    expected = {(*row, before[row], after[row]) for row in before.keys() | after.keys() if before[row] != after[row]}
    assert {tuple(r) for r in table_difference(published, rebuilt).collect()} == expected
    assert {(*r[:2], r[3], r[2]) for r in table_difference(rebuilt, published).collect()} == expected
    assert table_difference(published, published.repartition(7)).count() == 0
