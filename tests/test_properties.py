"""Rollups against brute-force Python over generated staging rows, and laws on
the given tables. Generated rows are made up for the tests."""

import datetime as dt
from collections import defaultdict

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from logfold.operators.rollups import daily_error_counts, endpoint_latency, service_health
from logfold.plans import jobs
from logfold.sources.tables import read_staging

NOW = dt.datetime(2025, 11, 4)
DDL = ("id bigint, timestamp timestamp_ntz, service string, level string, endpoint string, "
       "response_time_ms int, status_code int, message string, ingestion_time timestamp_ntz")

rows_strategy = st.lists(st.tuples(
    st.datetimes(min_value=dt.datetime(2025, 9, 1), max_value=dt.datetime(2025, 9, 4)),
    st.sampled_from(["checkout-api", "Checkout-API", "checkout-api ", "", "zahlung-dienst"]),
    st.sampled_from(["ERROR", "error", "Error", "ERROR ", "INFO", "info", "DEBUG", "WARN", ""]),
    st.one_of(st.none(), st.sampled_from(["/a", "/a/", "/A", "", "/accounts/7"])),
    st.one_of(st.none(), st.integers(0, 600000)),
    st.one_of(st.none(), st.sampled_from([0, 199, 200, 299, 300, 500, 999])),
), min_size=1, max_size=60)


def brute_force(rows):
    health = defaultdict(lambda: [0, 0, 0, 0, 0])
    latency = defaultdict(lambda: [0, 0])
    for ts, service, level, endpoint, ms, status in rows:
        h = health[(service, ts.date())]
        h[0] += 1
        h[1] += level == "ERROR"
        h[2] += level in ("INFO", "DEBUG") or (status is not None and 200 <= status <= 299)
        if ms is not None:
            h[3] += ms
            h[4] += 1
            if endpoint is not None:
                latency[endpoint][0] += ms
                latency[endpoint][1] += 1
    health_rows = {k: (v[0], v[1], v[2], v[3] / v[4] if v[4] else None) for k, v in health.items()}
    latency_rows = {k: (v[0] / v[1], v[1]) for k, v in latency.items()}
    return health_rows, latency_rows


@settings(max_examples=25, deadline=None)
@given(rows_strategy)
def test_rollups_equal_brute_force(spark, rows):
    staging = spark.createDataFrame(
        [(i, ts.replace(microsecond=0), s, lv, e, ms, st_, "m", NOW)
         for i, (ts, s, lv, e, ms, st_) in enumerate(rows)], DDL)
    rows = [(ts.replace(microsecond=0), s, lv, e, ms, st_) for ts, s, lv, e, ms, st_ in rows]
    health, latency = brute_force(rows)
    got_health = {(r.service, r.log_date): (r.total_requests, r.error_count, r.success_count,
                                            r.avg_response_time_ms)
                  for r in service_health(staging).collect()}
    assert got_health == health
    got_errors = {(r.service, r.log_date): r.error_count for r in daily_error_counts(staging).collect()}
    assert got_errors == {k: v[1] for k, v in health.items() if v[1] > 0}
    got_latency = {r.endpoint: (r.avg_response_time_ms, r.request_count)
                   for r in endpoint_latency(staging, NOW).collect()}
    assert got_latency == latency


def test_laws_on_given_tables(spark, data_dir):
    folder = f"{data_dir}/odd"
    staging = read_staging(spark, folder)
    health = service_health(staging)
    assert health.agg(F.sum("total_requests")).first()[0] == staging.count()
    assert health.where((F.col("error_count") > F.col("total_requests")) |
                        (F.col("success_count") > F.col("total_requests"))).count() == 0
    errors = daily_error_counts(staging)
    assert errors.agg(F.sum("error_count")).first()[0] == staging.where(F.col("level") == "ERROR").count()
    report = jobs.ingest_report(spark, folder)
    assert report.where(F.col("found") != F.col("skipped") + F.col("rejected") + F.col("loaded")).count() == 0
    assert report.count() == spark.read.parquet(f"{folder}/load_requests.parquet").count()
