"""Loading raw JSON log files into staging.

A file is the unit of failure. A requested path that matches no delivered
file is ``missing``; a body that is not one strict JSON array is
``unreadable``; both load nothing and never stop the other files. Within a
readable file, elements that are not objects, lack a required key or carry an
unparseable timestamp are skipped and counted. The remaining *kept* records
must satisfy the staging constraints: by default one breach rejects the whole
file (``on_violation="reject_file"``); ``"skip_row"`` drops only the
offending records.

Plan shape: the request list (small) is resolved to one delivered file per
path with an aggregate over ``(path, file_id)`` only, then broadcast (after a
size check) into the scan of the file bodies, so bodies never shuffle. Each
body is tokenized where it is read, the element rows are checkpointed once,
classified by column rules and checkpointed once, and the report, the loaded
rows and the quarantine all read that checkpoint.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import functools

from pyspark.sql import DataFrame, functions as F

from logfold.functions.records import (
    constraint_reason, has_required, log_time, projected_fields, timestamp_text,
)
from logfold.operators.ids import stamp_rows
from logfold.operators.joins import join_small
from logfold.schemas import STAGING_COLUMNS
from logfold.sources.json_scan import scan_arrays
from logfold.sources.warehouse import Warehouse, new_load_id

ON_VIOLATION = ("reject_file", "skip_row")


# -- file-level steps ---------------------------------------------------------


def resolve_requests(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Each request with the delivered file for its path (null when missing).

    Rows of ``files`` sharing a path share a body, so the lowest file_id
    stands for the path. Only ``(path, file_id)`` is shuffled here.
    """
    chosen = files.groupBy("path").agg(F.min("file_id").alias("file_id"))
    return requests.select("request_id", "path").join(chosen, "path", "left")


def spread(df: DataFrame, key: str) -> DataFrame:
    """Hash-partition ``df`` on ``key`` when it has fewer partitions than the
    cluster has cores (a few large input files), so tokenizing runs in parallel.
    Inputs that already arrive in many partitions are left as they are."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, key)
    return df


def scan_files(files: DataFrame, keys=("file_id",)) -> DataFrame:
    """Tokenize each file body: one summary row per file plus one row per element."""
    return scan_arrays(spread(files, keys[0]), list(keys), "body")


def scan_requests(resolved: DataFrame, files: DataFrame) -> DataFrame:
    """Tokenize the body of every resolved request, keyed by request and file.

    A path requested twice is tokenized twice, so each request's rows stay in
    the task that read its body.
    """
    wanted = resolved.where(F.col("file_id").isNotNull()).select("request_id", "file_id")
    bodies = join_small(bodies_in_range(files, wanted), wanted, "file_id")
    return scan_files(bodies, keys=("request_id", "file_id"))


def bodies_in_range(files: DataFrame, wanted: DataFrame) -> DataFrame:
    """File bodies restricted to the id range of the wanted files.

    Delivery ids grow with time, so a load of recent deliveries touches a narrow
    range; the range filter reaches the Parquet scan and skips row groups by
    their statistics instead of reading every body ever delivered.
    """
    lo, hi = wanted.agg(F.min("file_id"), F.max("file_id")).first()
    out = files.select("file_id", "body")
    if lo is None:
        return out.where(F.lit(False))
    return out.where(F.col("file_id").between(int(lo), int(hi)))


def file_summaries(scan: DataFrame) -> DataFrame:
    """The one summary row per tokenized file: keys, ``readable`` and ``elements``."""
    return scan.where(F.col("position").isNull()).select(
        *[c for c in scan.columns if c.endswith("_id")], "readable", "elements"
    )


def check_files(resolved: DataFrame, summaries: DataFrame, key: str = "request_id") -> DataFrame:
    """Status ``missing``, ``unreadable`` or ``ok`` and the element count per request."""
    out = resolved.join(summaries.select(key, "readable", "elements"), key, "left")
    status = (
        F.when(F.col("file_id").isNull(), "missing")
        .when(F.col("readable"), "ok")
        .otherwise("unreadable")
    )
    return out.select(
        "request_id", "path", status.alias("status"),
        F.when(F.col("readable"), F.col("elements")).cast("bigint").alias("elements"),
    )


# -- element-level steps ------------------------------------------------------


def classify_elements(scan: DataFrame) -> DataFrame:
    """Element rows of a scan with the outcome of each rule (see :func:`classify_scan`)."""
    return classify_scan(scan).where(F.col("position").isNotNull())


def classify_scan(scan: DataFrame) -> DataFrame:
    """Scan rows (file summaries and elements) with the outcome of each rule.

    Adds ``has_required``, ``timestamp_text``, ``log_time``, ``kept`` (passes
    the key and timestamp checks), ``violation`` (the first constraint a kept
    record breaks) and ``skip_reason`` (why an element never reaches the
    constraint checks, or its violation).
    """
    el = (
        scan.withColumn("has_required", has_required(F.col("kind"), F.col("fields")))
        .withColumn("timestamp_text", timestamp_text(F.col("fields")))
        .withColumn("log_time", log_time(F.col("fields")))
    )
    # One reason column decides everything else, so the timestamp is parsed
    # once for it (and once for ``log_time``) rather than again per flag.
    breach = constraint_reason(F.col("fields"))
    reason = (
        F.when(F.col("kind") != "object", "not_object")
        .when(~F.col("has_required"), "missing_field")
        .when(F.col("log_time").isNull(), "bad_timestamp")
        .when(breach.isNotNull(), "constraint")
    )
    el = el.withColumn("skip_reason", reason)
    el = el.withColumn(
        "kept", F.col("has_required") & F.coalesce(F.col("skip_reason") == "constraint", F.lit(True))
    )
    return el.withColumn(
        "violation", F.when(F.col("skip_reason") == "constraint", constraint_reason(F.col("fields")))
    )


def project_records(classified: DataFrame, keys=("file_id",)) -> DataFrame:
    """Typed staging fields of every kept record that breaks no constraint."""
    ok = classified.where(F.col("kept") & F.col("violation").isNull())
    return ok.select(
        *keys, "position", *projected_fields(F.col("fields"), F.col("log_time"))
    )


def violating_keys(classified: DataFrame, key: str) -> DataFrame:
    """Distinct files (or requests) with at least one kept record breaking a constraint."""
    return classified.where(F.col("violation").isNotNull()).select(key).distinct()


def per_file_counts(classified: DataFrame, key: str) -> DataFrame:
    return classified.groupBy(key).agg(
        F.count_if(~F.col("kept")).alias("skipped"),
        F.count_if(F.col("kept")).alias("kept_records"),
        F.count_if(F.col("violation").isNotNull()).alias("violations"),
    )


def ingest_report(checked: DataFrame, counts: DataFrame, on_violation: str = "reject_file") -> DataFrame:
    """Per request: status and the counts found = skipped + rejected + loaded."""
    r = checked.join(counts, "request_id", "left")
    readable = F.col("status") == "ok"
    violations = F.coalesce(F.col("violations"), F.lit(0))
    kept_n = F.coalesce(F.col("kept_records"), F.lit(0))
    status = (
        F.when(~readable, F.col("status"))
        .when(violations > 0, "violated")
        .otherwise("loaded")
    )
    if on_violation == "reject_file":
        rejected = F.when(readable & (violations > 0), kept_n).otherwise(0)
    else:
        rejected = F.when(readable, violations).otherwise(0)
    loaded = F.when(readable, kept_n - rejected).otherwise(0)
    return r.select(
        "request_id", "path", status.alias("status"),
        F.when(readable, F.col("elements")).otherwise(0).cast("bigint").alias("found"),
        F.when(readable, F.coalesce(F.col("skipped"), F.lit(0))).otherwise(0).cast("bigint").alias("skipped"),
        rejected.cast("bigint").alias("rejected"),
        loaded.cast("bigint").alias("loaded"),
    )


def loadable_records(classified: DataFrame, key: str, on_violation: str = "reject_file") -> DataFrame:
    """The kept, constraint-clean records that reach staging."""
    ok = classified.where(F.col("kept") & F.col("violation").isNull())
    if on_violation == "reject_file":
        ok = join_small(ok, violating_keys(classified, key), key, "left_anti")
    return ok


def quarantine(classified: DataFrame, key: str, on_violation: str = "reject_file") -> DataFrame:
    """Every element of a readable file that does not reach staging, with the reason."""
    rejected_files = violating_keys(classified, key).withColumn("_file_rejected", F.lit(True))
    c = classified
    if on_violation == "reject_file":
        c = join_small(c, rejected_files, key, "left")
        file_rejected = F.coalesce(F.col("_file_rejected"), F.lit(False))
    else:
        file_rejected = F.lit(False)
    reason = F.coalesce(F.col("skip_reason"), F.when(file_rejected, F.lit("file_rejected")))
    return c.withColumn("reason", reason).where(F.col("reason").isNotNull())


# -- the pipeline -------------------------------------------------------------


@dataclasses.dataclass
class IngestResult:
    load_id: str
    loaded: DataFrame
    report: DataFrame
    quarantine: DataFrame
    rows_loaded: int

    def plus(self, later: IngestResult) -> IngestResult:
        """Both loads' rows, under the later one's id."""
        return IngestResult(later.load_id, self.loaded.unionByName(later.loaded),
                            self.report.unionByName(later.report),
                            self.quarantine.unionByName(later.quarantine),
                            self.rows_loaded + later.rows_loaded)


def open_claims(warehouse: Warehouse) -> DataFrame:
    """Requests of loads that were stopped: request_id, path, load_id."""
    finished = warehouse.table("finished_loads").select("load_id")
    return warehouse.table("load_claims").join(finished, "load_id", "left_anti")


def ingest_logs(warehouse: Warehouse, requests: DataFrame, files: DataFrame,
                now: dt.datetime, on_violation: str = "reject_file",
                fail_if_empty: bool = True) -> IngestResult:
    """Load the requested files into staging and record the per-request report.

    A load first claims its requests, and readers see its rows once it has finished.
    After a stop, the next call finishes the stopped load under its own id, with
    the requests it had claimed, and loads the remaining ones as a new load, so each
    is loaded once. Without a stop, a repeated call loads everything again. Raises when
    no row was loaded (after writing the report).
    """
    if on_violation not in ON_VIOLATION:
        raise ValueError(f"on_violation must be one of {ON_VIOLATION}")
    # Checkpointed, not cached: the tables it was read from change below.
    claimed = open_claims(warehouse).checkpoint()
    results = []
    for row in claimed.select("load_id").distinct().collect():
        stopped = claimed.where(F.col("load_id") == row[0]).select("request_id", "path")
        results.append(_load(warehouse, stopped, files, now, on_violation, row[0]))
    pending = requests.select("request_id", "path")
    if results:
        pending = join_small(pending, claimed.select("request_id"), "request_id", "left_anti")
    pending = pending.checkpoint()
    if not results or not pending.isEmpty():
        load_id = new_load_id("ingest")
        warehouse.append_table("load_claims", pending, load_id)
        results.append(_load(warehouse, pending, files, now, on_violation, load_id))
    result = functools.reduce(IngestResult.plus, results)
    if fail_if_empty and result.rows_loaded == 0:
        raise RuntimeError(f"load {result.load_id} loaded no rows")
    return result


def _load(warehouse: Warehouse, pending: DataFrame, files: DataFrame, now: dt.datetime,
          on_violation: str, load_id: str) -> IngestResult:
    """Load the claimed requests; doing it again replaces what a stopped attempt wrote."""
    resolved = resolve_requests(pending, files).persist()
    scanned = classify_scan(scan_requests(resolved, files)).checkpoint()
    classified = scanned.where(F.col("position").isNotNull())
    report = ingest_report(
        check_files(resolved, file_summaries(scanned)),
        per_file_counts(classified, "request_id"),
        on_violation,
    ).checkpoint()
    rows_loaded = int(report.agg(F.sum("loaded")).first()[0] or 0)

    records = loadable_records(classified, "request_id", on_violation).select(
        "request_id", "position", *projected_fields(F.col("fields"), F.col("log_time"))
    )
    loaded = stamp_rows(records, warehouse.max_staging_id(), now)
    warehouse.append_staging(loaded, load_id, finish=False)
    rejects = quarantine(classified, "request_id", on_violation).select(
        "request_id", "file_id", "position", "reason", "element"
    )
    warehouse.append_table("quarantine", rejects, load_id)
    warehouse.append_table("ingest_report", report, load_id)
    warehouse.finish_load(load_id)
    cols = ["request_id", "position"] + STAGING_COLUMNS
    return IngestResult(load_id, loaded.select(*cols), report, rejects, rows_loaded)
