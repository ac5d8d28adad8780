"""Endpoints on which several services had errors, from stored daily set sketches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from logfold.schemas import ERROR_LEVEL

#: Sketches are exact up to 2 to this power endpoints, and within 3 % beyond.
LOG_ENTRIES = 14


def error_endpoints(staging: DataFrame, *by: str) -> DataFrame:
    """The set of endpoints on which each service had errors, per day, as a sketch.

    A letter before each endpoint lets the empty one count as well."""
    errors = staging.where((F.col("level") == ERROR_LEVEL) & F.col("endpoint").isNotNull())
    return errors.groupBy(*by, "log_date", "service").agg(
        F.theta_sketch_agg(F.concat(F.lit("="), "endpoint"), LOG_ENTRIES).alias("endpoints"))


def shared_error_endpoints(sketches: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """For any two services with errors from `start` to `end`: how many endpoints each of
    them and both of them had errors on. One small row per service is compared."""
    days = sketches.where(F.col("log_date").between(F.lit(start), F.lit(end)))
    sets = days.groupBy("service").agg(F.theta_union_agg("endpoints", LOG_ENTRIES).alias("set")).checkpoint()
    one, other = (sets.select(F.col("service").alias(f"service_{x}"), F.col("set").alias(f"set_{x}")) for x in "ab")
    return one.join(other, F.col("service_a") < F.col("service_b")).select(
        "service_a", "service_b", F.theta_sketch_estimate("set_a").alias("endpoints_a"),
        F.theta_sketch_estimate("set_b").alias("endpoints_b"),
        F.theta_sketch_estimate(F.theta_intersection("set_a", "set_b")).alias("shared"))
