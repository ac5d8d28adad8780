"""Rollups and the questions answered from them, on small made-up staging rows."""

import datetime as dt

import pytest

from logfold.operators import queries as Q
from logfold.operators.rollups import daily_error_counts, endpoint_latency, service_health

NOW = dt.datetime(2024, 3, 10)
D = dt.datetime

ROWS = [
    (1, D(2024, 3, 1, 8), "cart", "INFO", "/items", 100, 200),
    (2, D(2024, 3, 1, 8), "cart", "INFO", "/items", 100, 200),
    (3, D(2024, 3, 1, 9), "cart", "ERROR", "/items", 400, 200),
    (4, D(2024, 3, 1, 23, 30), "cart", "ERROR", "/items/7", 900, 500),
    (5, D(2024, 3, 1, 23, 59, 59), "cart", "WARN", "/items", None, None),
    (6, D(2024, 3, 2), "cart", "error", "/items", 50, 300),
    (7, D(2024, 3, 2), "search", "DEBUG", None, 30, 503),
    (8, D(2024, 3, 2, 10), "search", "WARN", "/q", 70, 299),
    (9, D(2024, 3, 3, 10), "mail", "FATAL", None, None, 199),
    (10, D(2024, 3, 9, 10), "search", "ERROR", "", 20, None),
    (11, D(2024, 3, 9, 11), "Search ", "ERROR", "/Q", 5, 200),
]


@pytest.fixture()
def staging(spark):
    return spark.createDataFrame(
        [r + ("m", NOW) for r in ROWS],
        "id bigint, timestamp timestamp_ntz, service string, level string, endpoint string, "
        "response_time_ms int, status_code int, message string, ingestion_time timestamp_ntz",
    )


def test_service_health(spark, staging):
    got = {(r.service, r.log_date): tuple(r)[2:] for r in service_health(staging).collect()}
    assert got == {
        ("cart", dt.date(2024, 3, 1)): (5, 2, 3, 375.0),
        ("cart", dt.date(2024, 3, 2)): (1, 0, 0, 50.0),
        ("search", dt.date(2024, 3, 2)): (2, 0, 2, 50.0),
        ("mail", dt.date(2024, 3, 3)): (1, 0, 0, None),
        ("search", dt.date(2024, 3, 9)): (1, 1, 0, 20.0),
        ("Search ", dt.date(2024, 3, 9)): (1, 1, 1, 5.0),
    }


def test_daily_error_counts_is_health_with_errors(spark, staging):
    got = sorted(tuple(r) for r in daily_error_counts(staging).collect())
    assert got == [(dt.date(2024, 3, 1), "cart", 2), (dt.date(2024, 3, 9), "Search ", 1),
                   (dt.date(2024, 3, 9), "search", 1)]


def test_endpoint_latency(spark, staging):
    got = {r.endpoint: (r.avg_response_time_ms, r.request_count, r.last_updated)
           for r in endpoint_latency(staging, NOW).collect()}
    assert got == {"/items/7": (900.0, 1, NOW), "/items": (162.5, 4, NOW), "/q": (70.0, 1, NOW),
                   "": (20.0, 1, NOW), "/Q": (5.0, 1, NOW)}


def test_top_error_services_window_and_ties(spark, staging):
    errors = daily_error_counts(staging)
    got = [tuple(r) for r in Q.top_error_services(errors, dt.date(2024, 3, 8)).collect()]
    assert got == [("cart", 2), ("Search ", 1), ("search", 1)]
    got = [tuple(r) for r in Q.top_error_services(errors, dt.date(2024, 3, 9), k=1).collect()]
    assert got == [("Search ", 1)]


def test_health_rates_zero_requests(spark):
    health = spark.createDataFrame(
        [("a", dt.date(2024, 3, 1), 0, 0, 0, None), ("b", dt.date(2024, 3, 1), 160, 23, 100, 1.5),
         ("c", dt.date(2024, 3, 1), 3, 1, 2, 2.0), ("d", dt.date(2024, 3, 2), 1, 1, 0, 1.0)],
        "service string, log_date date, total_requests bigint, error_count bigint, "
        "success_count bigint, avg_response_time_ms double")
    day = dt.date(2024, 3, 1)
    metrics = [(r.service, r.error_rate_percent) for r in Q.health_metrics(health, log_date=day).collect()]
    assert metrics == [("c", 33.33), ("b", 14.37), ("a", 0.0)]
    report = [(r.service, r.error_rate_percent) for r in Q.health_report(health, as_of=day).collect()]
    assert report == [("a", None), ("c", 33.33), ("b", 14.37)]
    only_b = Q.health_metrics(health, service="b", log_date=day).collect()
    assert [r.service for r in only_b] == ["b"]


def test_error_and_latency_filters(spark, staging):
    errors = daily_error_counts(staging)
    rows = Q.error_metrics(errors, service="", start_date=dt.date(2024, 3, 1),
                           end_date=dt.date(2024, 3, 9)).collect()
    assert [(r.log_date.day, r.service) for r in rows] == [(9, "Search "), (9, "search"), (1, "cart")]
    assert Q.error_metrics(errors, start_date=dt.date(2024, 3, 9), end_date=dt.date(2024, 3, 1)).count() == 0
    latency = endpoint_latency(staging, NOW)
    rows = Q.latency_metrics(latency, min_requests=2).collect()
    assert [r.endpoint for r in rows] == ["/items"]
    assert [r.endpoint for r in Q.latency_metrics(latency, endpoint="/q").collect()] == ["/q"]
    assert [r.endpoint for r in Q.latency_report(latency).collect()] == ["/items/7", "/items", "/q", "", "/Q"]
    assert Q.slowest_endpoints(latency).count() == 0
    assert [r.endpoint for r in Q.slowest_endpoints(latency, min_requests=1, k=2).collect()] == ["/items/7", "/items"]


def test_top_k_plans_without_a_full_sort(spark, staging):
    plan = Q.slowest_endpoints(endpoint_latency(staging, NOW))._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
