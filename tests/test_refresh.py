"""Upserts, full and incremental refresh, purge and restart behaviour.

All staging rows here are made up for the tests.
"""

import datetime as dt
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from logfold.operators.rollups import endpoint_latency
from logfold.operators.trends import error_incidents
from logfold.operators.upsert import upsert
from logfold.plans import flows, refresh, summaries
from logfold.sources import warehouse as warehouse_module
from logfold.sources.warehouse import Warehouse

NOW = dt.datetime(2024, 3, 10)
D = dt.datetime
STAGING_DDL = (
    "id bigint, timestamp timestamp_ntz, service string, level string, endpoint string, "
    "response_time_ms int, status_code int, message string, ingestion_time timestamp_ntz"
)
ROWS = [
    (1, D(2024, 3, 1, 8), "cart", "INFO", "/items", 100, 200),
    (2, D(2024, 3, 1, 9), "cart", "ERROR", "/items", 400, 200),
    (3, D(2024, 3, 1, 23, 30), "cart", "ERROR", "/items/7", 900, 500),
    (4, D(2024, 3, 2), "cart", "error", "/items", 50, 300),
    (5, D(2024, 3, 9, 10), "search", "ERROR", "", 20, None),
]


def _staging(spark, rows=ROWS):
    return spark.createDataFrame([r + ("m", NOW) for r in rows], STAGING_DDL)


def test_upsert_replaces_adds_and_keeps(spark):
    stored = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    fresh = spark.createDataFrame([("a", 9), ("c", 3)], "k string, v int")
    assert sorted(tuple(r) for r in upsert(stored, fresh, ["k"]).collect()) == [("a", 9), ("b", 2), ("c", 3)]


def test_refresh_twice_changes_only_last_updated(spark, scratch):
    wh = Warehouse(spark, scratch)
    flows.import_tables(wh, staging=_staging(spark))
    written = {r.rollup: r.rows_written for r in refresh.refresh_rollups(wh, NOW).collect()}
    assert written == {"daily_error_counts": 2, "endpoint_latency": 3, "service_health": 3}
    first = {n: sorted(map(tuple, wh.rollup(n).collect())) for n in ("daily_error_counts", "service_health")}
    refresh.refresh_rollups(wh, NOW + dt.timedelta(days=1))
    second = {n: sorted(map(tuple, wh.rollup(n).collect())) for n in ("daily_error_counts", "service_health")}
    assert first == second
    assert {r.last_updated for r in wh.rollup("endpoint_latency").collect()} == {NOW + dt.timedelta(days=1)}


def test_appending_twice_doubles_counts_and_keeps_means(spark, scratch):
    wh = Warehouse(spark, scratch)
    flows.append_staging(wh, _staging(spark))
    flows.append_staging(wh, _staging(spark))
    assert wh.staging().count() == 2 * len(ROWS)
    refresh.refresh_rollups(wh, NOW)
    health = {(r.service, r.log_date.day): (r.total_requests, r.avg_response_time_ms)
              for r in wh.rollup("service_health").collect()}
    assert health[("cart", 1)] == (6, 1400 / 3)


def test_purge_keeps_rollup_history(spark, scratch):
    wh = Warehouse(spark, scratch)
    flows.import_tables(wh, staging=_staging(spark))
    latency = flows.refresh_after_purge(wh, dt.date(2024, 3, 2), NOW)
    assert {r.log_date for r in wh.staging().collect()} == {dt.date(2024, 3, 2), dt.date(2024, 3, 9)}
    got = {r.endpoint: (r.avg_response_time_ms, r.request_count) for r in latency.collect()}
    assert got == {"/items": (50.0, 1), "/items/7": (900.0, 1), "": (20.0, 1)}
    days = {(r.log_date, r.service) for r in wh.rollup("daily_error_counts").collect()}
    assert (dt.date(2024, 3, 1), "cart") in days


def test_stored_only_rows_survive_refresh(spark, scratch):
    wh = Warehouse(spark, scratch)
    stored = spark.createDataFrame([("/retired", 5.0, 3, None)],
                                   "endpoint string, avg_response_time_ms double, "
                                   "request_count bigint, last_updated timestamp_ntz")
    flows.import_tables(wh, staging=_staging(spark), latency=stored)
    refresh.refresh_rollups(wh, NOW)
    got = {r.endpoint: r.last_updated for r in wh.rollup("endpoint_latency").collect()}
    assert got["/retired"] is None and got["/items"] == NOW


def test_incremental_error_refresh_equals_full_refresh(spark, scratch):
    wh = Warehouse(spark, scratch)
    flows.import_tables(wh, staging=_staging(spark, ROWS[:3]))
    refresh.refresh_rollup(wh, "daily_error_counts", NOW)
    new = _staging(spark, [(10, D(2024, 3, 1, 12), "cart", "ERROR", None, None, None),
                           (11, D(2024, 2, 20), "late", "ERROR", None, None, None)])
    new = new.withColumn("log_date", F.col("timestamp").cast("date"))
    wh.append_staging(new, "extra")
    got = sorted(map(tuple, refresh.refresh_errors_incrementally(wh, new).collect()))
    assert got == [(dt.date(2024, 2, 20), "late", 1), (dt.date(2024, 3, 1), "cart", 3)]


def test_adopted_staging_is_read_in_place(spark, scratch):
    base = f"{scratch}/existing_staging"
    _staging(spark).write.parquet(base)
    wh = Warehouse(spark, f"{scratch}/wh")
    flows.adopt_tables(wh, base)
    assert wh.staging().count() == len(ROWS)
    assert wh.max_staging_id() == 5
    flows.append_staging(wh, _staging(spark, [(9, D(2024, 3, 3), "mail", "ERROR", None, None, None)]))
    assert wh.staging().count() == len(ROWS) + 1
    assert Warehouse(spark, f"{scratch}/wh").max_staging_id() == 9
    written = {r.rollup: r.rows_written for r in refresh.refresh_rollups(wh, NOW).collect()}
    assert written["daily_error_counts"] == 3
    try:
        refresh.purge_staging_before(wh, dt.date(2024, 3, 2))
        raise AssertionError("purging an adopted table must fail")
    except ValueError:
        pass


def _rollup_files(folder, name):
    return {str(p.relative_to(folder)): p.stat().st_mtime_ns for p in Path(folder, name).rglob("*.parquet")}


def test_incremental_refresh_writes_touched_months_only(spark, scratch):
    wh = Warehouse(spark, scratch)
    flows.import_tables(wh, staging=_staging(spark))
    refresh.refresh_rollups(wh, NOW)
    before = {name: _rollup_files(scratch, name) for name in ("daily_error_counts", "service_health")}
    flows.append_staging(wh, _staging(spark, [(9, D(2024, 4, 9), "mail", "ERROR", None, None, None)]))
    refresh.refresh_new_loads(wh, NOW)
    for name, files in before.items():
        after = _rollup_files(scratch, name)
        assert files.items() <= after.items()
        assert {Path(p).parent.name for p in after.keys() - files.keys()} == {"part=2024-04"}
    health = {(r.service, r.log_date.day): r.total_requests for r in wh.rollup("service_health").collect()}
    assert health == {("cart", 1): 3, ("cart", 2): 1, ("search", 9): 1, ("mail", 9): 1}


def test_an_unlisted_rollup_version_is_not_read(spark, scratch, monkeypatch):
    wh = Warehouse(spark, scratch)
    flows.import_tables(wh, staging=_staging(spark))
    refresh.refresh_rollups(wh, NOW)
    before = sorted(map(tuple, wh.rollup("daily_error_counts").collect()))

    def stop(*_):
        raise OSError("stopped")

    other = Warehouse(spark, scratch)
    monkeypatch.setattr("logfold.sources.warehouse.add_commit", stop)
    fresh = spark.createDataFrame([(dt.date(2024, 3, 1), "cart", 99)], "log_date date, service string, error_count bigint")
    with pytest.raises(OSError):
        other.merge_rollup("daily_error_counts", fresh)
    assert sorted(map(tuple, wh.rollup("daily_error_counts").collect())) == before


def test_two_merges_at_once_both_count(spark, scratch, monkeypatch):
    wh, other = Warehouse(spark, scratch), Warehouse(spark, scratch)
    ddl = "log_date date, service string, error_count bigint"
    late = spark.createDataFrame([(dt.date(2024, 3, 1), "second", 2)], ddl)
    commit = warehouse_module.add_commit

    def overtaken(*args):
        monkeypatch.setattr(warehouse_module, "add_commit", commit)
        other.merge_rollup("daily_error_counts", late)
        return commit(*args)

    monkeypatch.setattr(warehouse_module, "add_commit", overtaken)
    wh.merge_rollup("daily_error_counts", spark.createDataFrame([(dt.date(2024, 3, 1), "first", 1)], ddl))
    assert sorted(r.service for r in wh.rollup("daily_error_counts").collect()) == ["first", "second"]


def _assert_current(wh):
    """What refreshes after loads keep equals a computation over all of staging."""
    staging = wh.staging()
    latency = {r[:3] for r in map(tuple, endpoint_latency(staging, NOW).collect())}
    assert latency <= {r[:3] for r in map(tuple, wh.rollup("endpoint_latency").collect())}
    assert set(map(tuple, wh.rollup("error_incidents").collect())) == {
        (r.service, r.started_at, r.ended_at, r.error_count, r.endpoints) for r in error_incidents(staging).collect()}


def test_latency_and_incidents_are_kept_from_summaries(spark, scratch, monkeypatch):
    rng = random.Random(2)
    wh = Warehouse(spark, scratch)

    def rows(first, day):
        return [(first + i, D(2024, 3, day) + dt.timedelta(minutes=rng.randrange(2000)), rng.choice(["cart", "search"]),
                 rng.choice(["ERROR", "ERROR", "INFO"]), rng.choice(["/a", "/b", "", None]), rng.choice([None, 5, 70, 900]), 200)
                for i in range(40)]

    read = []
    staging_of = Warehouse.staging_with_load_id

    def reading(self):
        read.append(1)
        return staging_of(self)

    for n, day in enumerate([1, 5, 3, 1]):  # late loads join and extend incidents
        flows.append_staging(wh, _staging(spark, rows(100 * n, day)))
        refresh.refresh_new_loads(wh, NOW)
        _assert_current(wh)
    slots = summaries.summaries(wh, "error_slots").count()
    monkeypatch.setattr(Warehouse, "staging_with_load_id", reading)
    assert summaries.summaries(wh, "latency_sums").count() and slots and not read
    monkeypatch.undo()
    refresh.purge_staging_before(wh, dt.date(2024, 3, 3))
    flows.append_staging(wh, _staging(spark, rows(500, 1)))  # days before the cutoff come back
    refresh.refresh_new_loads(wh, NOW)
    latency = {tuple(r)[:3] for r in endpoint_latency(wh.staging(), NOW).collect()}
    assert latency == {tuple(r)[:3] for r in wh.rollup("endpoint_latency").collect()}


def test_removing_double_loads_keeps_the_lowest_id(spark, scratch):
    base = f"{scratch}/existing_staging"
    _staging(spark).write.parquet(base)
    wh = Warehouse(spark, f"{scratch}/wh")
    flows.adopt_tables(wh, base)
    flows.append_staging(wh, _staging(spark, [(r[0] + 10, *r[1:]) for r in ROWS[1:]]
                                      + [(20, *ROWS[4][1:4], None, *ROWS[4][5:])]))
    for _ in range(2):
        flows.remove_double_loads(wh, NOW)
        assert sorted(r.id for r in wh.staging().collect()) == [1, 2, 3, 4, 5, 20]
    errors = {(r.service, r.log_date.day): r.error_count for r in wh.rollup("daily_error_counts").collect()}
    assert errors == {("cart", 1): 2, ("search", 9): 2}


def test_created_tables_are_empty(spark, scratch):
    wh = Warehouse(spark, scratch)
    for _ in range(2):
        wh.create_tables()
    assert wh.staging().count() == wh.rollup("service_health").count() == wh.table("quarantine").count() == 0
