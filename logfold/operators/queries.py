"""Operational questions answered from the stored rollups.

Each function adds filters, a computed column and an ordering to a rollup
DataFrame and returns it unevaluated. Optional arguments that are None or
the empty string apply no filter. Every ordering ends with the key in
ascending order, so ties, and the cut of a top-k, are deterministic. The
top-k functions end in ``orderBy().limit()``, which Spark plans as a
per-partition top-k without a full sort.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F


def utc_today() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date()


def _given(value) -> bool:
    return value is not None and value != ""


def _rate(errors: Column, total: Column) -> Column:
    return F.round(errors.cast("double") / total.cast("double") * 100.0, 2)


def error_metrics(errors: DataFrame, service: str | None = None,
                  start_date: dt.date | None = None,
                  end_date: dt.date | None = None) -> DataFrame:
    """Daily error counts for an optional service and inclusive date range,
    newest day first, then most errors."""
    out = errors.select("log_date", "service", "error_count")
    if _given(service):
        out = out.where(F.col("service") == F.lit(service))
    if _given(start_date):
        out = out.where(F.col("log_date") >= F.lit(start_date))
    if _given(end_date):
        out = out.where(F.col("log_date") <= F.lit(end_date))
    return out.orderBy(F.desc("log_date"), F.desc("error_count"), F.asc("service"))


def error_report(errors: DataFrame) -> DataFrame:
    """Every daily error count, newest day first, then most errors."""
    return error_metrics(errors)


def latency_metrics(latency: DataFrame, min_requests: int = 1,
                    endpoint: str | None = None) -> DataFrame:
    """Endpoints with at least ``min_requests`` requests, slowest first."""
    out = latency.select(
        "endpoint", "avg_response_time_ms", "request_count", "last_updated"
    ).where(F.col("request_count") >= F.lit(int(min_requests)))
    if _given(endpoint):
        out = out.where(F.col("endpoint") == F.lit(endpoint))
    return out.orderBy(F.desc("avg_response_time_ms"), F.asc("endpoint"))


def latency_report(latency: DataFrame) -> DataFrame:
    """Every endpoint latency row, slowest first."""
    return latency.select(
        "endpoint", "avg_response_time_ms", "request_count", "last_updated"
    ).orderBy(F.desc("avg_response_time_ms"), F.asc("endpoint"))


_HEALTH_COLUMNS = [
    "service", "log_date", "total_requests", "error_count", "success_count",
    "avg_response_time_ms",
]


def health_metrics(health: DataFrame, service: str | None = None,
                   log_date: dt.date | None = None) -> DataFrame:
    """One day's service health, worst error rate first.

    The rate divides by one when a row has no requests, so such a row
    reports its error count times 100. ``log_date`` defaults to today (UTC).
    """
    day = log_date if _given(log_date) else utc_today()
    out = health.select(*_HEALTH_COLUMNS).where(F.col("log_date") == F.lit(day))
    if _given(service):
        out = out.where(F.col("service") == F.lit(service))
    total = F.when(F.col("total_requests") == 0, F.lit(1)).otherwise(F.col("total_requests"))
    return out.withColumn("error_rate_percent", _rate(F.col("error_count"), total)).orderBy(
        F.desc("error_rate_percent"), F.asc("service")
    )


def health_report(health: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """One day's service health, highest error rate first.

    The rate is null for a row with no requests and sorts first.
    """
    day = as_of if _given(as_of) else utc_today()
    total = F.when(F.col("total_requests") != 0, F.col("total_requests"))
    return (
        health.select(*_HEALTH_COLUMNS)
        .where(F.col("log_date") == F.lit(day))
        .withColumn("error_rate_percent", _rate(F.col("error_count"), total))
        .orderBy(F.desc_nulls_first("error_rate_percent"), F.asc("service"))
    )


def top_error_services(errors: DataFrame, as_of: dt.date | None = None,
                       days: int = 7, k: int = 5) -> DataFrame:
    """The ``k`` services with the most errors on or after ``as_of - days``.

    The window has no upper bound, so later dates count too.
    """
    day = as_of if _given(as_of) else utc_today()
    since = F.date_sub(F.lit(day), int(days))
    return (
        errors.where(F.col("log_date") >= since)
        .groupBy("service")
        .agg(F.sum("error_count").cast("bigint").alias("total_errors"))
        .orderBy(F.desc("total_errors"), F.asc("service"))
        .limit(int(k))
    )


def slowest_endpoints(latency: DataFrame, min_requests: int = 10, k: int = 10) -> DataFrame:
    """The ``k`` slowest endpoints among those with at least ``min_requests``."""
    return (
        latency.where(F.col("request_count") >= F.lit(int(min_requests)))
        .select("endpoint", "avg_response_time_ms", "request_count")
        .orderBy(F.desc("avg_response_time_ms"), F.asc("endpoint"))
        .limit(int(k))
    )
