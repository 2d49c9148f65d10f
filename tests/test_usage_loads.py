"""Incremental usage loads against one rebuild from all messages."""

import datetime as dt
import json
import os
import random

import pytest
from pyspark.sql import functions as F

from keepwise.plans import usage_loads
from keepwise.sources.warehouse import Warehouse

DAY = dt.datetime(2024, 3, 1)


def made_up_messages(spark, n=400, days=6):
    """Messages over some days, with late events, redelivered copies and broken values; all of it is made up."""
    rng = random.Random(n)
    rows = []
    for i in range(n):
        published = DAY + dt.timedelta(seconds=rng.randrange(days * 86_400))
        happened = published - dt.timedelta(days=rng.choice([0, 0, 0, 0, 1, 3, 40]))
        value = json.dumps({"event_id": f"PE{i}", "customer_id": rng.choice(["a", "a", "b", "c", None]), "event_ts": f"{happened:%Y-%m-%d %H:%M:%S}"})
        rows += [(f"m{i}", published, value if i % 17 else value[:-9])] * (2 if i % 5 == 0 else 1)
    return spark.createDataFrame(rows, "message_id string, publish_ts timestamp, value string")


def table(wh):
    return {(r.customer_id, r.usage_date): r.usage_events for r in usage_loads.read_usage_days(wh).collect()}


def files(wh):
    found = {}
    for folder, _, names in os.walk(wh.path(*usage_loads.TABLE)):
        found |= {os.path.join(folder, name): os.path.getmtime(os.path.join(folder, name)) for name in names if name.startswith("part-")}
    return found


def test_loads_day_by_day_equal_a_rebuild_and_leave_other_days_alone(spark, workdir):
    messages = made_up_messages(spark)
    whole, steps = Warehouse(spark, f"{workdir}/whole"), Warehouse(spark, f"{workdir}/steps")
    expected = sorted(usage_loads.load_usage_messages(messages, whole).collect())
    assert len(expected) == 6 and sum(r.messages for r in expected) == 400 and any(r.late_events for r in expected)
    for end in (2, 3, 6):
        before = files(steps)
        journal = usage_loads.load_usage_messages(messages.where(F.col("publish_ts") < F.lit(DAY + dt.timedelta(days=end))), steps)
        after = files(steps)
        if before:
            new = {r.usage_date for r in steps.read(*usage_loads.COUNTS).select("usage_date").distinct().collect()}
            changed = {path.split("usage_date=")[1][:10] for path in before.keys() ^ after.keys()}
            assert changed == {str(day) for day in new} and any(before.get(path) == time for path, time in after.items())
    assert sorted(journal.collect()) == expected and table(steps) == table(whole)
    stored = files(steps)
    assert sorted(usage_loads.load_usage_messages(messages, steps).collect()) == expected and files(steps) == stored


@pytest.mark.parametrize("step", ["_event_counts", "_rewrite_touched_days", "_journal_rows"])
def test_interrupted_loads_count_nothing_twice(spark, workdir, monkeypatch, step):
    messages = made_up_messages(spark, 150)
    whole, steps = Warehouse(spark, f"{workdir}/whole"), Warehouse(spark, f"{workdir}/steps")
    expected = sorted(usage_loads.load_usage_messages(messages, whole).collect())
    usage_loads.load_usage_messages(messages.where(F.col("publish_ts") < F.lit(DAY + dt.timedelta(days=1))), steps)

    def fail(*_):
        raise RuntimeError("lost")

    with monkeypatch.context() as broken:
        broken.setattr(usage_loads, step, fail)
        with pytest.raises(RuntimeError, match="lost"):
            usage_loads.load_usage_messages(messages.where(F.col("publish_ts") < F.lit(DAY + dt.timedelta(days=3))), steps)
    assert sorted(usage_loads.load_usage_messages(messages, steps).collect()) == expected and table(steps) == table(whole)


def test_an_empty_feed_gives_an_empty_journal(spark, workdir):
    empty = spark.createDataFrame([], "message_id string, publish_ts timestamp, value string")
    assert usage_loads.load_usage_messages(empty, Warehouse(spark, workdir)).count() == 0
