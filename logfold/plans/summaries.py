"""Small summaries of each load that can be added up, so that questions about any set of
loads and days never read staging again.

Each summary is stored once per load, when it is first asked for. Loads that a clean-up
replaced are left out when summaries are read, and a purge removes its days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from logfold.operators import overlaps, percentiles
from logfold.operators.rollups import latency_sums
from logfold.operators.trends import error_slots
from logfold.sources.warehouse import Warehouse

SUMMARIES = {"latency_sums": latency_sums, "latency_sketches": percentiles.latency_sketches,
             "error_slots": error_slots, "error_endpoints": overlaps.error_endpoints}


def summaries(warehouse: Warehouse, name: str) -> DataFrame:
    """One kind of summary for all live loads. Staging is read only for loads without it."""
    known = warehouse.table(name).select("load_id").distinct()
    missing = [r[0] for r in warehouse.live_loads().join(known, "load_id", "left_anti").collect()]
    if missing:
        rows = warehouse.staging_with_load_id().where(F.col("load_id").isin(missing))
        warehouse.replace_loads(name, SUMMARIES[name](rows, "load_id"), missing)
    live = F.broadcast(warehouse.live_loads())
    return warehouse.table(name).where("log_date IS NOT NULL").join(live, "load_id", "left_semi")


def forget_days_before(warehouse: Warehouse, cutoff: dt.date) -> None:
    """Remove the days before `cutoff` from all stored summaries."""
    for name in SUMMARIES:
        stored = warehouse.table(name)
        old = F.col("log_date") < F.lit(cutoff)
        loads = [r[0] for r in stored.where(old).select("load_id").distinct().collect()]
        if loads:
            kept = stored.where(F.col("load_id").isin(loads) & ~old)
            warehouse.replace_loads(name, kept.checkpoint(), loads)


def latency_percentiles(warehouse: Warehouse, start: dt.date, end: dt.date) -> DataFrame:
    """Each endpoint's median, 95th and 99th percentile latency from `start` to `end`."""
    return percentiles.latency_percentiles(summaries(warehouse, "latency_sketches"), start, end)


def shared_error_endpoints(warehouse: Warehouse, start: dt.date, end: dt.date) -> DataFrame:
    """For any two services the endpoints on which both had errors from `start` to `end`."""
    return overlaps.shared_error_endpoints(summaries(warehouse, "error_endpoints"), start, end)
