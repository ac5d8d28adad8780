"""The three summaries kept over the staging table.

Each is one ``groupBy().agg()``: Spark runs a partial aggregate in every scan
task and shuffles only one row per group per task, so a hot service or
endpoint is absorbed map-side. Only the columns a rollup needs are read, and
filters on ``log_date`` prune staging partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F

from logfold.schemas import (
    ERROR_LEVEL, SUCCESS_LEVELS, SUCCESS_STATUS_MAX, SUCCESS_STATUS_MIN,
)


def log_date(ts: Column) -> Column:
    """Calendar date of a wall-clock timestamp, independent of the session zone."""
    return ts.cast("date")


def with_log_date(staging: DataFrame) -> DataFrame:
    """Staging rows with ``log_date``, derived from ``timestamp`` when absent."""
    if "log_date" in staging.columns:
        return staging
    return staging.withColumn("log_date", log_date(F.col("timestamp")))


def is_error(level: Column) -> Column:
    return F.coalesce(level == ERROR_LEVEL, F.lit(False))


def is_success(level: Column, status: Column) -> Column:
    by_level = level.isin(*SUCCESS_LEVELS)
    by_status = status.between(SUCCESS_STATUS_MIN, SUCCESS_STATUS_MAX)
    return F.coalesce(by_level, F.lit(False)) | F.coalesce(by_status, F.lit(False))


def daily_error_counts(staging: DataFrame) -> DataFrame:
    """Records at level exactly ERROR per (log_date, service)."""
    s = with_log_date(staging)
    return (
        s.where(F.col("level") == ERROR_LEVEL)
        .groupBy("log_date", "service")
        .agg(F.count(F.lit(1)).alias("error_count"))
    )


def endpoint_latency(staging: DataFrame, now: dt.datetime) -> DataFrame:
    """All-time mean latency and request count per endpoint, stamped with ``now``."""
    return (
        staging.where(F.col("endpoint").isNotNull() & F.col("response_time_ms").isNotNull())
        .groupBy("endpoint")
        .agg(
            F.avg("response_time_ms").alias("avg_response_time_ms"),
            F.count(F.lit(1)).alias("request_count"),
        )
        .withColumn("last_updated", F.lit(now).cast("timestamp_ntz"))
    )


def latency_sums(staging: DataFrame, *by: str) -> DataFrame:
    """Sum and number of response times per day and endpoint, which can be added up."""
    timed = with_log_date(staging).where("endpoint IS NOT NULL AND response_time_ms IS NOT NULL")
    return timed.groupBy(*by, "log_date", "endpoint").agg(
        F.sum("response_time_ms").alias("total_ms"), F.count(F.lit(1)).alias("requests"))


def latency_from_sums(sums: DataFrame, now: dt.datetime) -> DataFrame:
    """The rows of :func:`endpoint_latency`, from the sums of all days."""
    return sums.groupBy("endpoint").agg(
        (F.sum("total_ms").cast("double") / F.sum("requests")).alias("avg_response_time_ms"),
        F.sum("requests").alias("request_count"),
    ).withColumn("last_updated", F.lit(now).cast("timestamp_ntz"))


def service_health(staging: DataFrame) -> DataFrame:
    """Per (service, log_date): total, error and success counts and mean latency."""
    s = with_log_date(staging)
    return s.groupBy("service", "log_date").agg(
        F.count(F.lit(1)).alias("total_requests"),
        F.count_if(is_error(F.col("level"))).alias("error_count"),
        F.count_if(is_success(F.col("level"), F.col("status_code"))).alias("success_count"),
        F.avg("response_time_ms").alias("avg_response_time_ms"),
    )
