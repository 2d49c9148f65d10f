"""Usage sessions: any order of arrival, restarts and late events against sessions of the sorted events."""

import datetime as dt
import json
import random

import pytest

from keepwise.streaming.sessions import read_late_events, read_usage_sessions, sessions_of, stream_usage_sessions
from keepwise.streaming.usage import read_message_stream

DAY = dt.datetime(2024, 5, 1)


def made_up_events(n):
    """(message_id, publish_ts, customer, event_ts) over four days, some late and some dated ahead."""
    rng = random.Random(n)
    rows = []
    for i in range(n):
        at = DAY + dt.timedelta(minutes=rng.randrange(4 * 1440))
        late = rng.choice([0, 5, 300, 1440, 1441, 6000, -1])
        rows.append((f"m{i}", at + dt.timedelta(minutes=late), rng.choice("aaaab"), at))
    return rows


def plain_sessions(events):
    found = {}
    for customer, at in sorted(events):
        sessions = found.setdefault(customer, [])
        if sessions and at - sessions[-1][1] < dt.timedelta(minutes=30):
            sessions[-1] = (sessions[-1][0], at, sessions[-1][2] + 1)
        else:
            sessions.append((at, at, 1))
    return sorted((customer, *session) for customer, sessions in found.items() for session in sessions)


def run(spark, source, path):
    stream_usage_sessions(read_message_stream(spark, source, max_files_per_trigger=1), f"{path}/out", f"{path}/progress",
                          redelivered_within="30 days").awaitTermination()
    return sorted(tuple(r) for r in read_usage_sessions(spark, f"{path}/out").select(
        "customer_id", "session_start", "session_end", "events").collect())


@pytest.mark.parametrize("in_order", [True, False])
def test_batches_and_restarts_give_the_sessions_of_sorted_events(spark, workdir, in_order):
    rows = made_up_events(260)
    on_time = [(c, at) for _, published, c, at in rows if at <= published <= at + dt.timedelta(hours=24)]
    rows += rows[::9]  # redelivered
    rows.sort(key=lambda r: r[1])
    size = len(rows) // 4 + 1
    parts = [rows[i * size:(i + 1) * size] if in_order else rows[i::4][::-1] for i in range(4)]
    source = f"{workdir}/in"
    for part, messages in enumerate(parts):
        values = [(i, published, json.dumps({"event_id": "e", "customer_id": c, "event_ts": f"{at:%Y-%m-%d %H:%M:%S}"}))
                  for i, published, c, at in messages]
        spark.createDataFrame(values, "message_id string, publish_ts timestamp, value string").coalesce(1).write.mode("append").parquet(
            f"{source}/usage_messages.parquet")
        if part == 1:
            run(spark, source, workdir)  # stops here and goes on later
    assert run(spark, source, workdir) == plain_sessions(on_time) == run(spark, source, workdir)
    assert read_late_events(spark, f"{workdir}/out").count() == 260 - len(on_time)
    closed = spark.read.parquet(f"{workdir}/out/sessions").count()
    assert closed > 0


def test_half_an_hour_apart_is_another_session(spark):
    minutes = [0, 29, 59, 60, 1439, 1441, 1500]  # the third comes exactly 30 minutes later; one session crosses midnight
    events = [("a", DAY + dt.timedelta(minutes=m)) for m in minutes] + [("A", DAY)]
    found = sessions_of(spark.createDataFrame(events, "customer_id string, event_ts timestamp")).collect()
    assert sorted((r.customer_id, r.session_start, r.session_end, r.events) for r in found) == plain_sessions(events)
    assert len(found) == 5
