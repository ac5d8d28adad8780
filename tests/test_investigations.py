"""Questions about incidents, unusual days, silences, percentiles and overlaps, each against a
plain Python version. All records are made up for the tests."""

import collections
import datetime as dt
import random
import statistics

import pytest
from pyspark.sql import functions as F

from logfold.operators import overlaps, percentiles, rollups, trends

DDL = ("id bigint, timestamp timestamp_ntz, service string, level string, endpoint string, "
       "response_time_ms int, status_code int, message string, ingestion_time timestamp_ntz, log_date date")
START = dt.datetime(2024, 3, 1)


@pytest.fixture(scope="module")
def records():
    """Bursts of records over forty days, with ties, repeated records and odd names."""
    rng = random.Random(8)
    rows = []
    for service, size in (("cart", 900), ("search", 300), ("", 40), ("Cart", 3)):
        for _ in range(size // 3):
            at = START + dt.timedelta(minutes=30 * rng.randrange(40 * 48))
            for _ in range(3):
                at += dt.timedelta(minutes=rng.choice([0, 1, 29, 30, 31]), seconds=rng.choice([0, 0, 1]))
                rows.append((at, service, rng.choice(["ERROR", "INFO", "error"]), rng.choice([None, "", "/a", "/b", f"/u/{rng.randrange(50)}"]),
                             rng.choice([None, 3, 40, 5000, 4999, 7000, rng.randrange(9000)])))
    rows += rows[:30]
    return [(i, at, s, level, e, ms, 200, "m", None, at.date()) for i, (at, s, level, e, ms) in enumerate(rows)]


@pytest.fixture(scope="module")
def staging(spark, records):
    return spark.createDataFrame(records, DDL).repartition(5).persist()


def incidents_of(records):
    """(service, first, last, errors, endpoints) of each stretch of errors."""
    times = collections.defaultdict(list)
    for r in records:
        if r[3] == "ERROR":
            times[r[2]].append((r[1], r[4]))
    found = []
    for service, errors in times.items():
        errors.sort(key=lambda e: e[0])
        part = [errors[0]]
        for error in [*errors[1:], (dt.datetime.max, None)]:
            if error[0] - part[-1][0] > dt.timedelta(minutes=30):
                found.append((service, part[0][0], part[-1][0], len(part), len({e for _, e in part} - {None})))
                part = []
            part.append(error)
    return found


def test_incidents(staging, records):
    got = [(r.service, r.started_at, r.ended_at, r.error_count, r.endpoints) for r in trends.error_incidents(staging).collect()]
    assert sorted(got) == sorted(incidents_of(records))


def test_precursors(staging, records):
    want = set()
    for service, start, _, errors, _ in incidents_of(records):
        slow = [r for r in records if r[2] == service and (r[5] or 0) >= 5000 and r[1] < start]
        last = max(slow, key=lambda r: (r[1], r[5], -r[0]), default=None)
        lead = int((start - last[1]).total_seconds()) if last else None
        want.add((service, start, errors, *((last[0], last[1], last[4], last[5]) if last else (None,) * 4), lead))
    assert set(map(tuple, trends.incident_precursors(staging).collect())) == want


def test_unusual_days(staging, records):
    errors = collections.Counter()
    for r in records:
        errors[r[2], r[9]] += r[3] == "ERROR"
    want = set()
    for (service, day), n in errors.items():
        peers = [m for (s, d), m in errors.items() if s == service and d.weekday() == day.weekday()]
        typical = statistics.median(peers)
        spread = statistics.median(abs(m - typical) for m in peers)
        if len(peers) < 4:
            want.add((service, day, "little_history", n, None, None))
        elif n > typical + 3 * max(spread, 1):
            want.add((service, day, "unusual", n, typical, spread))
    got = set(map(tuple, trends.unusual_error_days(rollups.service_health(staging)).collect()))
    assert got == want and {w[2] for w in want} == {"little_history", "unusual"}


def test_silences(staging, records):
    as_of = START + dt.timedelta(days=38)
    times = collections.defaultdict(list)
    for r in records:
        if r[1] < as_of:
            times[r[2]].append(r[1])
    want = set()
    for service, seen in times.items():
        seen.sort()
        for last, following in zip(seen, [*seen[1:], None]):
            silent = (following or as_of) - last
            if silent > dt.timedelta(hours=24):
                want.add((service, last, following, int(silent.total_seconds())))
    assert set(map(tuple, trends.silent_services(staging, as_of).collect())) == want and len(want) > 5


def test_percentiles_of_any_period(spark, staging, records):
    many = [(10_000 + i, START + dt.timedelta(minutes=i % 20_000), "x", "INFO", "/many", (i * 7919) % 60_000, 200, "m", None,
             (START + dt.timedelta(minutes=i % 20_000)).date()) for i in range(60_000)]
    sketches = percentiles.latency_sketches(staging.unionByName(spark.createDataFrame(many, DDL))).checkpoint()
    first, last = dt.date(2024, 3, 3), dt.date(2024, 3, 20)
    times = collections.defaultdict(list)
    for r in [*records, *many]:
        if first <= r[9] <= last and r[4] is not None and r[5] is not None:
            times[r[4]].append(r[5])
    rows = percentiles.latency_percentiles(sketches, first, last).collect()
    assert {r.endpoint: r.requests for r in rows} == {e: len(t) for e, t in times.items()}
    for r in rows:
        t = times[r.endpoint]
        for value, share in ((r.p50, 0.5), (r.p95, 0.95), (r.p99, 0.99)):
            assert value in t
            assert sum(x <= value for x in t) >= (share - 0.005) * len(t)
            assert sum(x < value for x in t) <= (share + 0.005) * len(t)
    assert percentiles.latency_percentiles(sketches, last, first).count() == 0


def test_shared_endpoints(staging, records):
    first, last = dt.date(2024, 3, 3), dt.date(2024, 3, 20)
    sets = collections.defaultdict(set)
    for r in records:
        if first <= r[9] <= last and r[3] == "ERROR" and r[4] is not None:
            sets[r[2]].add(r[4])
    want = {(a, b, len(sets[a]), len(sets[b]), len(sets[a] & sets[b])) for a in sets for b in sets if a < b}
    got = overlaps.shared_error_endpoints(overlaps.error_endpoints(staging), first, last)
    assert set(map(tuple, got.collect())) == want and len(want) > 2
