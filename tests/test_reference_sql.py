"""Jobs compared with their reference SQL (run by DuckDB) over the given tables."""

import datetime as dt

import duckdb
import pytest

from logfold.plans import jobs, sql as S

TABLES = ["raw_log_files", "load_requests", "log_stream", "staging_logs",
          "rollup_errors", "rollup_latency", "rollup_health"]
NOW = dt.datetime(2025, 11, 4)
NOW_TEXT = "2025-11-04 00:00:00"

CASES = {
    "daily_error_counts": (lambda sp, d: jobs.daily_error_counts(sp, d), S.DAILY_ERROR_COUNTS, {}),
    "endpoint_latency": (lambda sp, d: jobs.endpoint_latency(sp, d, now=NOW), S.ENDPOINT_LATENCY,
                         {"now": NOW_TEXT}),
    "service_health": (lambda sp, d: jobs.service_health(sp, d), S.SERVICE_HEALTH, {}),
    "error_metrics": (lambda sp, d: jobs.error_metrics(sp, d, "checkout-api", dt.date(2025, 7, 20),
                                                       dt.date(2025, 9, 2)),
                      S.ERROR_METRICS, {"service": "'checkout-api'", "start_date": "2025-07-20",
                                        "end_date": "2025-09-02"}),
    "error_report": (jobs.error_report, S.ERROR_REPORT, {}),
    "latency_metrics": (lambda sp, d: jobs.latency_metrics(sp, d, 20), S.LATENCY_METRICS,
                        {"min_requests": 20}),
    "latency_report": (jobs.latency_report, S.LATENCY_REPORT, {}),
    "health_metrics": (lambda sp, d: jobs.health_metrics(sp, d, log_date=dt.date(2025, 8, 3)),
                       S.HEALTH_METRICS, {"log_date": "2025-08-03"}),
    "health_report": (lambda sp, d: jobs.health_report(sp, d, as_of=dt.date(2025, 8, 3)),
                      S.HEALTH_REPORT, {"as_of": "2025-08-03"}),
    "top_error_services": (lambda sp, d: jobs.top_error_services(sp, d, dt.date(2025, 9, 1), 3, 4),
                           S.TOP_ERROR_SERVICES, {"as_of": "2025-09-01", "days": 3, "k": 4}),
    "slowest_endpoints": (jobs.slowest_endpoints, S.SLOWEST_ENDPOINTS, {"min_requests": 10, "k": 10}),
    "weekly_top_error_services": (
        lambda sp, d: jobs.weekly_top_error_services(sp, d, dt.date(2025, 10, 1)),
        S.WEEKLY_TOP_ERROR_SERVICES, {"as_of": "2025-10-01", "days": 7, "k": 5}),
    "slowest_endpoints_from_staging": (
        lambda sp, d: jobs.slowest_endpoints_from_staging(sp, d, 5, 7),
        S.SLOWEST_ENDPOINTS_FROM_STAGING, {"now": NOW_TEXT, "min_requests": 5, "k": 7}),
    "health_report_from_staging": (
        lambda sp, d: jobs.health_report_from_staging(sp, d, dt.date(2025, 9, 20)),
        S.HEALTH_REPORT_FROM_STAGING, {"as_of": "2025-09-20"}),
    "error_incidents": (jobs.error_incidents, S.ERROR_INCIDENTS, {}),
    "error_patterns": (jobs.error_patterns, S.ERROR_PATTERNS, {}),
    "latency_regressions": (lambda sp, d: jobs.latency_regressions(sp, d, dt.date(2025, 10, 12)),
                            S.LATENCY_REGRESSIONS, {"as_of": "2025-10-12"}),
    "audit_rollups": (jobs.audit_rollups, S.AUDITED_ROLLUPS, {}),
}


def _canon(rows, ordered):
    out = [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows]
    return out if ordered else sorted(out, key=repr)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_dir, scale, name):
    folder = f"{data_dir}/{scale}"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    job, query, params = CASES[name]
    expected = con.execute(query.format(**params)).fetchall()
    got = [tuple(r) for r in job(spark, folder).collect()]
    ordered = query.strip().splitlines()[-1].startswith("ORDER BY")
    assert _canon(got, ordered) == _canon(expected, ordered)
