"""Runnable jobs over a folder of log tables (see :mod:`logfold.sources.tables`).

Each function takes a SparkSession and the folder, reads only the tables it
needs with their declared schemas, and returns a DataFrame. Read-only jobs
answer questions; the jobs that write take a :class:`Warehouse` as well.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame, SparkSession, functions as F

from logfold.operators import queries, rollups, trends
from logfold.operators.audit import out_of_date
from logfold.operators.joins import join_small
from logfold.functions.records import service_text
from logfold.plans import ingest as ing
from logfold.sources.tables import read_staging, read_table

# -- rollups and reports computed from staged records --------------------------


def daily_error_counts(spark: SparkSession, folder: str) -> DataFrame:
    """ERROR records per calendar day and service over all staged records."""
    return rollups.daily_error_counts(read_staging(spark, folder))


def endpoint_latency(spark: SparkSession, folder: str,
                     now: dt.datetime | None = None) -> DataFrame:
    """All-time latency per endpoint over all staged records."""
    return rollups.endpoint_latency(read_staging(spark, folder), now or _utc_now())


def service_health(spark: SparkSession, folder: str) -> DataFrame:
    """Per service and day: totals, errors, successes and mean latency."""
    return rollups.service_health(read_staging(spark, folder))


def weekly_top_error_services(spark: SparkSession, folder: str,
                              as_of: dt.date | None = None, days: int = 7,
                              k: int = 5) -> DataFrame:
    """The services with the most ERROR records in the week before ``as_of``."""
    errors = rollups.daily_error_counts(read_staging(spark, folder))
    return queries.top_error_services(errors, as_of, days, k)


def slowest_endpoints_from_staging(spark: SparkSession, folder: str,
                                   min_requests: int = 10, k: int = 10) -> DataFrame:
    """The slowest endpoints with enough timed requests, from staged records."""
    latency = rollups.endpoint_latency(read_staging(spark, folder), _utc_now())
    return queries.slowest_endpoints(latency, min_requests, k)


def health_report_from_staging(spark: SparkSession, folder: str,
                               as_of: dt.date | None = None) -> DataFrame:
    """One day's health per service with its error rate, from staged records."""
    health = rollups.service_health(read_staging(spark, folder))
    return queries.health_report(health, as_of)


def error_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Each service's stretches of errors without a pause of more than half an hour."""
    return trends.error_incidents(read_staging(spark, folder))


def incident_precursors(spark: SparkSession, folder: str, slow_ms: int = 5000) -> DataFrame:
    """Each error incident with the last very slow request of its service before it."""
    return trends.incident_precursors(read_staging(spark, folder), slow_ms)


def unusual_error_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which a service had far more errors than usual on that weekday."""
    return trends.unusual_error_days(rollups.service_health(read_staging(spark, folder)))


def silent_services(spark: SparkSession, folder: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Stretches of more than a day in which a service delivered no records."""
    return trends.silent_services(read_staging(spark, folder), as_of or _utc_now())


def error_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Error messages per service that differ only in their numbers."""
    return trends.error_patterns(read_staging(spark, folder))


def latency_regressions(spark: SparkSession, folder: str, as_of: dt.date | None = None) -> DataFrame:
    """Endpoints' slow requests in the week up to ``as_of`` and in the week before."""
    return trends.latency_regressions(read_staging(spark, folder), as_of or _utc_now().date())


def audit_rollups(spark: SparkSession, folder: str) -> DataFrame:
    """Keys of the stored rollups that are missing or no longer match staging."""
    staging = read_staging(spark, folder)
    fresh = {"daily_error_counts": (rollups.daily_error_counts(staging), "rollup_errors"),
             "endpoint_latency": (rollups.endpoint_latency(staging, _utc_now()), "rollup_latency"),
             "service_health": (rollups.service_health(staging), "rollup_health")}
    found = [out_of_date(name, rows, read_table(spark, folder, table)) for name, (rows, table) in fresh.items()]
    return functools.reduce(DataFrame.unionByName, found)


# -- questions answered from the stored rollups --------------------------------


def error_metrics(spark: SparkSession, folder: str, service: str | None = None,
                  start_date: dt.date | None = None,
                  end_date: dt.date | None = None) -> DataFrame:
    return queries.error_metrics(read_table(spark, folder, "rollup_errors"),
                                 service, start_date, end_date)


def error_report(spark: SparkSession, folder: str) -> DataFrame:
    return queries.error_report(read_table(spark, folder, "rollup_errors"))


def latency_metrics(spark: SparkSession, folder: str, min_requests: int = 1,
                    endpoint: str | None = None) -> DataFrame:
    return queries.latency_metrics(read_table(spark, folder, "rollup_latency"),
                                   min_requests, endpoint)


def latency_report(spark: SparkSession, folder: str) -> DataFrame:
    return queries.latency_report(read_table(spark, folder, "rollup_latency"))


def health_metrics(spark: SparkSession, folder: str, service: str | None = None,
                   log_date: dt.date | None = None) -> DataFrame:
    return queries.health_metrics(read_table(spark, folder, "rollup_health"),
                                  service, log_date)


def health_report(spark: SparkSession, folder: str,
                  as_of: dt.date | None = None) -> DataFrame:
    return queries.health_report(read_table(spark, folder, "rollup_health"), as_of)


def top_error_services(spark: SparkSession, folder: str, as_of: dt.date | None = None,
                       days: int = 7, k: int = 5) -> DataFrame:
    return queries.top_error_services(read_table(spark, folder, "rollup_errors"),
                                      as_of, days, k)


def slowest_endpoints(spark: SparkSession, folder: str, min_requests: int = 10,
                      k: int = 10) -> DataFrame:
    return queries.slowest_endpoints(read_table(spark, folder, "rollup_latency"),
                                     min_requests, k)


# -- inspecting delivered files without loading them ---------------------------


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_log_files").select("file_id", "body")


def check_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Status and element count of the file behind every load request."""
    requests = read_table(spark, folder, "load_requests")
    files = read_table(spark, folder, "raw_log_files")
    resolved = ing.resolve_requests(requests, files)
    chosen = resolved.where(F.col("file_id").isNotNull()).select("file_id").distinct()
    bodies = join_small(files.select("file_id", "body"), chosen, "file_id", "left_semi")
    summaries = ing.file_summaries(ing.scan_files(bodies))
    return ing.check_files(resolved, summaries, key="file_id")


def read_json_logs(spark: SparkSession, folder: str) -> DataFrame:
    """One row per element of every readable file, with its kind and source text."""
    scan = ing.scan_files(_files(spark, folder))
    return scan.where(F.col("position").isNotNull()).select(
        "file_id", "position", "kind", "element"
    )


def require_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each element is an object carrying the three required keys."""
    el = ing.classify_elements(ing.scan_files(_files(spark, folder)))
    return el.select("file_id", "position", "has_required")


def normalize_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """The normalized time of every object element that has a timestamp key."""
    el = ing.classify_elements(ing.scan_files(_files(spark, folder)))
    with_key = (F.col("kind") == "object") & F.col("fields.timestamp").isNotNull()
    return el.where(with_key).select("file_id", "position", "timestamp_text", "log_time")


def enforce_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Kept records that break a staging constraint, with the first reason."""
    el = ing.classify_elements(ing.scan_files(_files(spark, folder)))
    return el.where(F.col("violation").isNotNull()).select(
        "file_id", "position", F.col("violation").alias("reason")
    )


def project_log_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Typed staging fields of every acceptable record, each judged alone."""
    el = ing.classify_elements(ing.scan_files(_files(spark, folder)))
    return ing.project_records(el, keys=("file_id",))


def quarantine_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every element of a readable file that would not reach staging, with the reason."""
    el = ing.classify_elements(ing.scan_files(_files(spark, folder))).checkpoint()
    return ing.quarantine(el, "file_id").select("file_id", "position", "reason", "element")


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Elements that would not reach staging, counted per reason, service and the day
    their file was received."""
    el = ing.classify_elements(ing.scan_files(_files(spark, folder)))
    narrow = el.select("file_id", service_text(F.col("fields")).alias("service"), "skip_reason", "violation")
    counts = ing.quarantine(narrow.checkpoint(), "file_id").groupBy("file_id", "reason", "service").count()
    received = read_table(spark, folder, "raw_log_files").select(
        "file_id", F.col("received_at").cast("date").alias("day"))
    return counts.join(received, "file_id").groupBy("reason", "service", "day").agg(
        F.sum("count").alias("elements"))


def ingest_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per load request: the file's final status and found/skipped/rejected/loaded."""
    requests = read_table(spark, folder, "load_requests")
    files = read_table(spark, folder, "raw_log_files")
    resolved = ing.resolve_requests(requests, files).persist()
    scanned = ing.classify_scan(ing.scan_requests(resolved, files)).checkpoint()
    classified = scanned.where(F.col("position").isNotNull())
    return ing.ingest_report(
        ing.check_files(resolved, ing.file_summaries(scanned)),
        ing.per_file_counts(classified, "request_id"),
    )


def _utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def validate_stream_records(spark: SparkSession, folder: str) -> DataFrame:
    """Status of every distinct stream message, judged alone, with its time."""
    from logfold.streaming.messages import validate_messages

    judged = validate_messages(read_table(spark, folder, "log_stream"))
    return judged.select("shard", "seq", "status", "log_time").dropDuplicates(["shard", "seq"])
