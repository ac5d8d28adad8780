"""Questions over staged records that the rollups can't answer: which errors belong
together, which faults recur, and which endpoints became slower.

Each one aggregates before it shuffles or orders anything, so a service or endpoint that
holds most records costs no task more than the others.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from logfold.operators.rollups import log_date
from logfold.schemas import ERROR_LEVEL


GAP_MINUTES = 30


def error_slots(staging: DataFrame, *by: str, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """First, last and number of errors per service, endpoint and window of `gap_minutes`.

    Errors in one window always belong to the same incident."""
    slot = F.window("timestamp", f"{gap_minutes} minutes").start.alias("slot")
    return (
        staging.where(F.col("level") == ERROR_LEVEL)
        .groupBy(*by, log_date(F.col("timestamp")).alias("log_date"), "service", slot, "endpoint")
        .agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.count("*").alias("errors"))
    )


def incidents_of_slots(counted: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Incidents from the slots of any number of loads. Only one row per service and
    window is put in order to find the longer pauses."""
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))
    slots = counted.groupBy("service", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy("service").orderBy("slot")
    before = F.lag("last").over(in_order)
    starts = slots.withColumn("start", F.when(before.isNull() | (F.col("first") > before + gap), F.col("first")))
    incident = F.last("start", ignorenulls=True).over(in_order).alias("started_at")
    return (
        counted.join(starts.select("service", "slot", incident), ["service", "slot"])
        .groupBy("service", "started_at")
        .agg(F.max("last").alias("ended_at"), F.sum("errors").alias("error_count"),
             F.count_distinct("endpoint").alias("endpoints"))
    )


def error_incidents(staging: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Stretches of a service's errors that are at most ``gap_minutes`` apart."""
    return incidents_of_slots(error_slots(staging, gap_minutes=gap_minutes), gap_minutes)


def incident_precursors(staging: DataFrame, slow_ms: int = 5000) -> DataFrame:
    """Each incident with the last request of the same service before it that took at least
    ``slow_ms``; of several at one time the slowest, then the one with the lowest id.

    At most one incident starts in each window of half an hour. So each window keeps two slow
    requests, its last one and the last before the start, and only windows are put in order."""
    incidents = error_incidents(staging)
    starts = incidents.select("service", F.window("started_at", f"{GAP_MINUTES} minutes").start.alias("slot"),
                              "started_at", "error_count")
    request = F.struct(F.col("timestamp").alias("at"), F.col("response_time_ms").alias("ms"),
                       (-F.col("id")).alias("less"), "endpoint")
    slow = staging.where(F.col("response_time_ms") >= slow_ms).select(
        "service", F.window("timestamp", f"{GAP_MINUTES} minutes").start.alias("slot"), request.alias("slow"))
    kept = (slow.join(starts.drop("error_count"), ["service", "slot"], "left").groupBy("service", "slot")
            .agg(F.max("slow").alias("last"), F.max(F.when(F.col("slow.at") < F.col("started_at"), F.col("slow"))).alias("before")))
    earlier = Window.partitionBy("service").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    found = (starts.join(kept, ["service", "slot"], "full")
             .withColumn("slow", F.coalesce("before", F.last("last", ignorenulls=True).over(earlier)))
             .where("started_at IS NOT NULL"))
    lead = F.timestamp_diff("SECOND", "slow.at", "started_at")
    return found.select("service", "started_at", "error_count", (-F.col("slow.less")).alias("slow_id"),
                        F.col("slow.at").alias("slow_at"), F.col("slow.endpoint").alias("slow_endpoint"),
                        F.col("slow.ms").alias("slow_ms"), lead.alias("lead_seconds"))


def error_patterns(staging: DataFrame) -> DataFrame:
    """Error messages per service that differ only in their numbers.

    A pattern is a message's first line with ``#`` for each run of digits."""
    first_line = F.split("message", "[\n\r]", 2)[0]
    day = log_date(F.col("timestamp"))
    return (
        staging.where((F.col("level") == ERROR_LEVEL) & F.col("message").isNotNull())
        .groupBy("service", F.regexp_replace(first_line, "[0-9]+", "#").alias("pattern"), day.alias("day"))
        .agg(F.count("*").alias("errors"), F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
        .groupBy("service", "pattern")
        .agg(F.sum("errors").alias("error_count"), F.min("first").alias("first_seen"),
             F.max("last").alias("last_seen"), F.count("*").alias("days"))
    )


def latency_regressions(staging: DataFrame, as_of: dt.date, days: int = 7,
                        min_requests: int = 10) -> DataFrame:
    """Endpoints with their 95th percentile of response times in the ``days`` up to
    ``as_of`` and in as many days before, those that slowed down most first.

    The percentile is a time that occurred. Endpoints need ``min_requests`` timed
    requests in each period.
    """
    end = as_of + dt.timedelta(days=1)
    middle, start = end - dt.timedelta(days=days), end - dt.timedelta(days=2 * days)
    at, time = F.col("timestamp"), F.col("response_time_ms")
    timed = staging.where((at >= F.lit(start)) & (at < F.lit(end)) & F.col("endpoint").isNotNull() & time.isNotNull())
    recent = timed.select("endpoint", F.when(at < F.lit(middle), time).alias("earlier"),
                          F.when(at >= F.lit(middle), time).alias("recent"))
    p95 = "CAST(percentile_disc(0.95) WITHIN GROUP (ORDER BY {}) AS int)"
    return (
        recent.groupBy("endpoint")
        .agg(F.count("earlier").alias("requests_before"), F.count("recent").alias("requests_after"),
             F.expr(p95.format("earlier")).alias("p95_before"), F.expr(p95.format("recent")).alias("p95_after"))
        .where((F.col("requests_before") >= min_requests) & (F.col("requests_after") >= min_requests))
        .withColumn("p95_change", F.col("p95_after").cast("bigint") - F.col("p95_before"))
        .orderBy(F.desc("p95_change"), "endpoint")
    )


def unusual_error_days(health: DataFrame, least_peers: int = 4, times: int = 3) -> DataFrame:
    """Days on which a service had far more errors than it usually has on that weekday, from
    the rows of service health.

    Usual is the median of all its days of that weekday, and far more is beyond ``times``
    their median distance from it (at least 1). Days with fewer than ``least_peers`` such days
    are listed as ``little_history``."""
    days = health.select("service", "log_date", "error_count", F.weekday("log_date").alias("weekday"))
    key = ["service", "weekday"]
    usual = days.groupBy(key).agg(F.count("*").alias("peers"), F.median("error_count").alias("typical"))
    days = days.join(usual, key).withColumn("distance", F.abs(F.col("error_count") - F.col("typical")))
    days = days.join(days.groupBy(key).agg(F.median("distance").alias("spread")), key)
    known = F.col("peers") >= least_peers
    far = F.col("error_count") > F.col("typical") + times * F.greatest("spread", F.lit(1.0))
    verdict = F.when(~known, "little_history").when(far, "unusual")
    return days.select("service", "log_date", verdict.alias("verdict"), "error_count", F.when(known, F.col("typical")).alias("typical"),
                       F.when(known, F.col("spread")).alias("spread")).where("verdict IS NOT NULL")


def silent_services(staging: DataFrame, as_of: dt.datetime, hours: int = 24) -> DataFrame:
    """Stretches of more than ``hours`` without any record of a service, up to ``as_of``.

    Records of one hour are never that far apart, so each hour is first reduced to its first
    and last record. ``next_seen`` is null for a service that is still silent."""
    before = staging.where(F.col("timestamp") < F.lit(as_of))
    seen = before.groupBy("service", F.date_trunc("hour", F.col("timestamp").cast("timestamp_ntz")).alias("hour")).agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    following = F.lead("first").over(Window.partitionBy("service").orderBy("first"))
    until = F.coalesce("next_seen", F.lit(as_of).cast("timestamp_ntz"))
    return (seen.select("service", F.col("last").alias("last_seen"), following.alias("next_seen"))
            .where(until > F.col("last_seen") + F.make_dt_interval(hours=F.lit(hours)))
            .withColumn("silent_seconds", F.timestamp_diff("SECOND", "last_seen", until)))
