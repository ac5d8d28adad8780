"""End-to-end batch flows over a :class:`Warehouse`.

These compose the ingest and refresh plans into the jobs a team schedules:
adopt existing tables, append rows, load requested files and refresh, purge
old staging days, and update the error rollup incrementally after a load.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from logfold.operators.rollups import with_log_date
from logfold.plans.ingest import IngestResult, ingest_logs
from logfold.plans.refresh import (
    purge_staging_before, refresh_errors_incrementally, refresh_rollups,
)
from logfold.schemas import RECORD_FIELDS
from logfold.sources.warehouse import Warehouse, new_load_id


def import_tables(warehouse: Warehouse, staging: DataFrame | None = None,
                  errors: DataFrame | None = None, latency: DataFrame | None = None,
                  health: DataFrame | None = None) -> None:
    """Adopt existing tables: staged rows are appended under one import load,
    and each given rollup is merged into the stored one."""
    if staging is not None:
        warehouse.append_staging(with_log_date(staging), new_load_id("import"))
    for name, df in (("daily_error_counts", errors), ("endpoint_latency", latency),
                     ("service_health", health)):
        if df is not None:
            warehouse.merge_rollup(name, df)


def adopt_tables(warehouse: Warehouse, staging_path: str, errors: DataFrame | None = None,
                 latency: DataFrame | None = None, health: DataFrame | None = None) -> None:
    """Adopt an existing staging table in place (no copy) and import the given rollups."""
    warehouse.adopt_staging(staging_path)
    import_tables(warehouse, errors=errors, latency=latency, health=health)


def append_staging(warehouse: Warehouse, rows: DataFrame) -> str:
    """Append staging rows (with ``log_date`` derived when absent) as a new load.

    Nothing is deduplicated: appending the same rows again stores them twice.
    Returns the load id.
    """
    load_id = new_load_id("append")
    warehouse.append_staging(with_log_date(rows), load_id)
    return load_id


def ingest_then_refresh(warehouse: Warehouse, requests: DataFrame, files: DataFrame,
                        now: dt.datetime) -> tuple[IngestResult, DataFrame]:
    """Load the requested files, then refresh all three rollups.

    Returns the ingest result and the per-rollup row counts.
    """
    result = ingest_logs(warehouse, requests, files, now)
    written = refresh_rollups(warehouse, now)
    return result, written


def refresh_after_purge(warehouse: Warehouse, cutoff: dt.date, now: dt.datetime) -> DataFrame:
    """Refresh, purge staging days before ``cutoff``, refresh again.

    Rollup keys whose staging rows were purged keep their last values, because
    a refresh never deletes. Returns the latency rollup as finally stored.
    """
    refresh_rollups(warehouse, now)
    purge_staging_before(warehouse, cutoff)
    refresh_rollups(warehouse, now)
    return warehouse.rollup("endpoint_latency")


def ingest_and_update_errors(warehouse: Warehouse, requests: DataFrame, files: DataFrame,
                             now: dt.datetime) -> DataFrame:
    """Load the requested files, then update the daily error rollup from the
    new rows only (full counts for the keys they touch). Returns the rollup."""
    result = ingest_logs(warehouse, requests, files, now)
    return refresh_errors_incrementally(warehouse, result.loaded)


def remove_double_loads(warehouse: Warehouse, now: dt.datetime) -> None:
    """Keep one staged row of each repeated record, then refresh the rollups.

    Records repeat each other when all seven log fields are equal, whenever they were
    loaded; the row with the lowest id stays. The kept rows are written as a new load
    that replaces all earlier ones in one step, so a stop loses nothing. Old files are
    left for the storage's own clean-up.
    """
    loads = [r[0] for r in warehouse.live_loads().collect()]
    rows = warehouse.staging_with_load_id().where(F.col("load_id").isin(loads))
    kept = rows.groupBy(*RECORD_FIELDS).agg(F.min(F.struct("id", "ingestion_time")).alias("first"))
    load_id = new_load_id("cleanup")
    warehouse.append_staging(with_log_date(kept.select("first.*", *RECORD_FIELDS)).checkpoint(),
                             load_id, finish=False)
    warehouse.finish_load(load_id, replaces=loads)
    refresh_rollups(warehouse, now)


def quarantine_files(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Judge each delivered file alone and write every element that would not
    reach staging, with its reason, to the quarantine table. Returns the
    quarantined rows (file_id, position, reason, element)."""
    from logfold.plans import ingest as ing

    scanned = ing.classify_scan(ing.scan_files(files.select("file_id", "body"))).checkpoint()
    classified = scanned.where(F.col("position").isNotNull())
    rejects = ing.quarantine(classified, "file_id").select(
        F.lit(None).cast("bigint").alias("request_id"), "file_id", "position", "reason", "element"
    )
    load_id = new_load_id("quarantine")
    warehouse.append_table("quarantine", rejects, load_id)
    return warehouse.table("quarantine").where(F.col("load_id") == load_id).select(
        "file_id", "position", "reason", "element"
    )
