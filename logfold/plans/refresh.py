"""Keeping the three rollups current.

A full refresh recomputes each rollup from all of staging and merges it into
the stored table (fresh keys replace stored ones, nothing is deleted). The
daily error rollup is the error-bearing subset of service health, so one
staging scan feeds both; latency needs a second scan of two columns.

An incremental refresh after a load recomputes only the keys the new rows
touch, reading only the staging days they fall on (partition pruning), and
gives the same table as a full refresh. All-time latency and error incidents are
kept from stored summaries of the loads, so no old staging row is read for them.
"""

from __future__ import annotations

import datetime as dt
import functools
import hashlib

from pyspark.sql import DataFrame, functions as F

from logfold.operators.joins import join_small
from logfold.operators.rollups import (
    daily_error_counts, endpoint_latency, latency_from_sums, service_health,
)
from logfold.operators.trends import GAP_MINUTES, incidents_of_slots
from logfold.plans.summaries import forget_days_before, summaries
from logfold.sources.warehouse import ROLLUP_TABLES, Warehouse, new_load_id, rollup_part


def errors_from_health(health: DataFrame) -> DataFrame:
    """Daily error counts derived from service health (the rows with errors)."""
    return health.where(F.col("error_count") > 0).select("log_date", "service", "error_count")


def refresh_rollups(warehouse: Warehouse, now: dt.datetime) -> DataFrame:
    """Recompute all three rollups from staging and merge each into its table.

    The rollups are written in the order daily_error_counts, endpoint_latency,
    service_health, each committed on its own. All three are attempted; if any
    failed, the error is raised afterwards. Returns ``(rollup, rows_written)``
    where rows_written counts the fresh aggregate.
    """
    loads = new_loads(warehouse)
    staging = warehouse.staging()

    @functools.cache
    def health() -> DataFrame:
        return service_health(staging).checkpoint()

    fresh = {
        "daily_error_counts": lambda: errors_from_health(health()),
        "endpoint_latency": lambda: endpoint_latency(staging, now),
        "service_health": health,
    }
    written, failures = [], []
    for name in ROLLUP_TABLES:
        try:
            rows = fresh[name]().checkpoint()
            warehouse.merge_rollup(name, rows)
            written.append((name, rows.count()))
        except Exception as exc:
            failures.append((name, exc))
    if failures:
        names = ", ".join(n for n, _ in failures)
        raise RuntimeError(f"refresh failed for {names}") from failures[0][1]
    mark_summarized(warehouse, loads)
    spark = warehouse.spark
    return spark.createDataFrame(written, "rollup string, rows_written bigint")


def new_loads(warehouse: Warehouse) -> list[str]:
    """The finished loads (one small row each) that the rollups don't include yet."""
    known = warehouse.table("summarized_loads").select(F.col("summarized").alias("load_id"))
    loads = warehouse.table("finished_loads").select("load_id").join(known, "load_id", "left_anti")
    return [r[0] for r in loads.collect()]


def mark_summarized(warehouse: Warehouse, loads: list[str]) -> None:
    if loads:
        rows = warehouse.spark.createDataFrame([(x,) for x in loads], "summarized string")
        warehouse.append_table("summarized_loads", rows, new_load_id("summary"))


def refresh_new_loads(warehouse: Warehouse, now: dt.datetime) -> None:
    """Bring all rollups up to date with the loads they don't include yet.

    Every key that those loads touch gets its full values over all of staging, so
    loads may come from streams and batches in any order, and doing it again after
    a stop changes nothing."""
    loads = new_loads(warehouse)
    if loads:
        rows = warehouse.staging_with_load_id().where(F.col("load_id").isin(loads))
        refresh_day_rollups_for(warehouse, rows)
        refresh_latency_for(warehouse, loads, now)
        refresh_incidents_for(warehouse, loads)
        mark_summarized(warehouse, loads)


def refresh_rollup(warehouse: Warehouse, name: str, now: dt.datetime) -> int:
    """Recompute one rollup from all of staging and merge it into its table.

    Returns the number of rows in the fresh aggregate.
    """
    compute = {
        "daily_error_counts": lambda s: daily_error_counts(s),
        "endpoint_latency": lambda s: endpoint_latency(s, now),
        "service_health": lambda s: service_health(s),
    }[name]
    fresh = compute(warehouse.staging()).checkpoint()
    warehouse.merge_rollup(name, fresh)
    return fresh.count()


def on_days(staging: DataFrame, days: list[dt.date]) -> DataFrame:
    """Rows of the given days. The range of times also prunes a table without day folders."""
    end = max(days) + dt.timedelta(days=1)
    return staging.where(F.col("log_date").isin(days)).where(
        (F.col("timestamp") >= F.lit(min(days))) & (F.col("timestamp") < F.lit(end)))


def touched_error_keys(new_rows: DataFrame) -> DataFrame:
    return new_rows.where(F.col("level") == "ERROR").select("log_date", "service").distinct()


def refresh_errors_incrementally(warehouse: Warehouse, new_rows: DataFrame) -> DataFrame:
    """Update the daily error rollup for the keys that ``new_rows`` (already in
    staging) touch, with their full counts over all of staging.

    Only the staging days of the touched keys are read. Returns the merged
    rollup as written.
    """
    touched = touched_error_keys(new_rows).checkpoint()
    days = [r[0] for r in touched.select("log_date").distinct().collect()]
    if not days:
        return warehouse.rollup("daily_error_counts")
    staging = on_days(warehouse.staging(), days)
    staging = join_small(staging, touched, ["log_date", "service"], "left_semi")
    fresh = daily_error_counts(staging).checkpoint()
    warehouse.merge_rollup("daily_error_counts", fresh)
    return warehouse.rollup("daily_error_counts")


def refresh_day_rollups_for(warehouse: Warehouse, new_rows: DataFrame) -> None:
    """Update error and health rollups for the (service, day) keys of ``new_rows``."""
    keys = new_rows.select("log_date", "service").distinct().checkpoint()
    days = [r[0] for r in keys.select("log_date").distinct().collect()]
    if not days:
        return
    staging = on_days(warehouse.staging(), days)
    staging = join_small(staging, keys, ["log_date", "service"], "left_semi")
    health = service_health(staging).checkpoint()
    errors = errors_from_health(health)
    for name, fresh in (("daily_error_counts", errors), ("service_health", health)):
        warehouse.merge_rollup(name, fresh)


def refresh_latency_for(warehouse: Warehouse, loads: list[str], now: dt.datetime) -> None:
    """Update the latency rollup for the endpoints that the given loads touch, from the
    stored sums of all loads."""
    sums = summaries(warehouse, "latency_sums")
    touched = sums.where(F.col("load_id").isin(loads)).select("endpoint").distinct().checkpoint()
    fresh = latency_from_sums(join_small(sums, touched, "endpoint", "left_semi"), now)
    warehouse.merge_rollup("endpoint_latency", fresh.checkpoint())


def refresh_incidents_for(warehouse: Warehouse, loads: list[str]) -> None:
    """Update the stored error incidents that errors of the given loads belong to or join.

    Per service, the stretch from the first to the last incident near a new error is worked
    out again from the stored slots of all loads; incidents outside it stay as they are."""
    gap = F.make_dt_interval(mins=F.lit(GAP_MINUTES))
    slots = summaries(warehouse, "error_slots")
    new = slots.where(F.col("load_id").isin(loads)).groupBy("service").agg(
        F.min("first").alias("first_new"), F.max("last").alias("last_new")).checkpoint()
    touched = [r[0] for r in new.select(rollup_part("error_incidents")).distinct().collect()]

    def rewrite(stored: DataFrame) -> DataFrame:
        near = (F.col("ended_at") >= F.col("first_new") - gap) & (F.col("started_at") <= F.col("last_new") + gap)
        spans = (new.join(stored, "service", "left").groupBy("service", "first_new", "last_new")
                 .agg(F.min(F.when(near, F.col("started_at"))).alias("start"), F.max(F.when(near, F.col("ended_at"))).alias("end"))
                 .select("service", F.least("start", "first_new").alias("start"), F.greatest("end", "last_new").alias("end"))
                 .checkpoint())
        again = join_small(slots, spans, "service").where("first >= start AND last <= end")
        others = stored.join(F.broadcast(spans), "service", "left").where(
            "start IS NULL OR started_at < start OR started_at > end").select(stored.columns)
        return others.unionByName(incidents_of_slots(again).select(stored.columns))

    warehouse.rewrite_rollup("error_incidents", touched, rewrite)


def _staging_table_name(warehouse: Warehouse) -> str:
    digest = hashlib.sha1(warehouse.root.encode()).hexdigest()[:12]
    return f"logfold_staging_{digest}"


def purge_staging_before(warehouse: Warehouse, cutoff: dt.date) -> list[dt.date]:
    """Delete every staging row dated before ``cutoff``; returns the purged days.

    Each purged day is cleared by a static partition overwrite through a
    catalog table over the staging folder, so Spark removes the day's files.
    Merged days leave staging first; their files stay, unread.
    """
    if warehouse.adopted_path() is not None:
        raise ValueError("an adopted staging table cannot be purged; import it instead")
    forget_days_before(warehouse, cutoff)
    staging = warehouse.staging_with_load_id()
    days = sorted(
        r[0] for r in staging.where(F.col("log_date") < F.lit(cutoff))
        .select("log_date").distinct().collect()
    )
    if not days:
        return []
    number, layout = warehouse.staging_layout()
    merged = {day: place | {"version": None} for day, place in layout["days"].items()
              if place["version"] and day < cutoff.isoformat()}
    if merged and not warehouse.commit_layout(number + 1, layout | {"days": layout["days"] | merged}):
        raise RuntimeError("another job moved days of staging; purge again")
    spark = warehouse.spark
    name = _staging_table_name(warehouse)
    columns = ", ".join(f"`{c}` {t}" for c, t in staging.dtypes)
    data_cols = [c for c, _ in staging.dtypes if c not in ("log_date", "load_id")]
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
        f"OPTIONS (partitionOverwriteMode 'static') "
        f"PARTITIONED BY (log_date, load_id) LOCATION '{warehouse.path('staging_logs')}'"
    )
    empty_cols = ", ".join(
        f"CAST(NULL AS {t}) AS `{c}`" for c, t in staging.dtypes if c in data_cols + ["load_id"]
    )
    for day in days:
        spark.sql(
            f"INSERT OVERWRITE TABLE {name} PARTITION (log_date = DATE'{day.isoformat()}', load_id) "
            f"SELECT {empty_cols} WHERE false"
        )
    spark.catalog.refreshByPath(warehouse.path("staging_logs"))
    return days

