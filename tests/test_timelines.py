"""Joins along time against comparing everything with everything."""

import random
from collections import Counter

import pytest

from keepwise.operators.timelines import newest_before, overlapping_pairs


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_newest_earlier_row_is_found_across_partitions(spark, partitions):
    rng = random.Random(partitions)
    # "b" has most rows and few states, so its last state must cross several partitions.
    events = [(rng.choice("abbbbbbbcd") if i % 50 else None, rng.randrange(200), i % 90) for i in range(900)] + [("e", 5, 0)] * 3
    states = [(k, t, t * 10 + ord(k)) for k, times in {"a": range(0, 200, 7), "b": (3, 150), "c": (), "d": (199,), "f": (1,)}.items() for t in times]
    states += [("b", 3, 9999), ("b", 3, 9999), (None, 1, 1), ("a", None, 1)]

    def newest(key, time):
        found = [(t, v) for k, t, v in states if k is not None and k == key and t is not None and t < time]
        return max(found, default=None)

    kept = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        found = newest_before(spark.createDataFrame(events, "who string, at int, state int").withColumnRenamed("state", "n"),
                              spark.createDataFrame(states, "who string, since int, value int"), "who", "at", "since").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", kept)
    assert Counter((r.who, r.at, r.n, r.state and (r.state.since, r.state.value)) for r in found) == Counter(
        (k, t, n, newest(k, t)) for k, t, n in events)


def test_spans_that_share_time_meet_once(spark):
    rng = random.Random(4)
    hour = 3_600_000_000
    spans = []
    for i in range(700):
        begins = rng.randrange(0, 40_000) * hour // 4
        length = rng.choice([0, -5, 1, hour // 4, hour, 20 * hour, 900 * hour]) if i % 60 else 40_000 * hour
        spans.append((rng.choice("aaaaab"), i, begins, begins + length))
    expected = Counter()
    for key, one, begins, ends in spans:
        for other, two, later, last in spans:
            if key == other and (begins, one) < (later, two) and later < ends and later < last and begins < ends:
                expected[one, two] += 1
    pairs = overlapping_pairs(spark.createDataFrame(spans, "who string, id int, begins long, ends long"), "who")
    assert Counter((r.first.id, r.second.id) for r in pairs.collect()) == expected and expected


def test_all_spans_of_one_busy_key_find_their_neighbours(spark):
    hour = 3_600_000_000
    spans = spark.range(20_000).selectExpr("'a' who", "id", f"id * {hour} begins", f"id * {hour} + {hour * 3 // 2} ends")
    pairs = overlapping_pairs(spans, "who")
    assert pairs.count() == pairs.where("second.id = first.id + 1").count() == 19_999
