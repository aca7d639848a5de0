"""Gap sessions against a brute-force sessionization in plain Python."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from tripflow.operators.sessions import gap_sessions


def brute_sessions(rows, gap):
    by_key = {}
    for k, t in rows:
        by_key.setdefault(k, []).append(t)
    out = set()
    for k, ts in by_key.items():
        ts.sort()
        start = last = ts[0]
        n = 1
        for t in ts[1:]:
            if (t - last) > gap:
                out.add((k, start, last + gap, n))
                start, n = t, 0
            last = t
            n += 1
        out.add((k, start, last + gap, n))
    return out


def test_sessions_match_brute_force_with_hot_key(spark):
    rng = random.Random(7)
    base = datetime(2024, 6, 1)
    rows = []
    # key 1 is hot: one event every 0-400 seconds, so it spans many slices
    t = base
    for _ in range(3000):
        t += timedelta(seconds=rng.randint(0, 400))
        rows.append((1, t))
    for k in [2, 3, None]:
        for _ in range(200):
            rows.append((k, base + timedelta(seconds=rng.randint(0, 86400))))
    # exactly one gap apart joins, one second more splits
    rows += [(4, base), (4, base + timedelta(minutes=5)), (4, base + timedelta(minutes=10, seconds=1))]
    df = spark.createDataFrame(rows, "zone int, ts timestamp_ntz").repartition(5)
    got = gap_sessions(df, "zone", "ts", 300).collect()
    got = {(r["zone"], r["window_start"], r["window_end"], r["trip_count"]) for r in got}
    assert got == brute_sessions(rows, timedelta(minutes=5))


def test_sessions_single_event_and_duplicates(spark):
    t = datetime(2024, 6, 1, 12)
    rows = [(7, t), (7, t), (8, t)]
    df = spark.createDataFrame(rows, "zone int, ts timestamp_ntz")
    got = {(r[0], r[1], r[2], r[3]) for r in gap_sessions(df, "zone", "ts", 300).collect()}
    assert got == {(7, t, t + timedelta(minutes=5), 2), (8, t, t + timedelta(minutes=5), 1)}


def test_every_event_is_counted_once_over_many_tasks(spark):
    # zone 0 holds half of the events; the result is used twice in one query
    events = spark.range(400_000, numPartitions=12).selectExpr(
        "cast(if(id % 2 = 0, 0, id % 97) as int) AS zone",
        "TIMESTAMP_NTZ'2024-06-01 00:00:00' + make_dt_interval(0, 0, 0, pmod(xxhash64(id), 20000000)) AS ts")
    sessions = gap_sessions(events, "zone", "ts", 300)
    both = sessions.unionByName(sessions)
    assert both.selectExpr("sum(trip_count)").first()[0] == 800_000
