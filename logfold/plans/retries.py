"""A second chance for elements that a load set aside, once the rules have changed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from logfold.functions.records import constraint_reason, has_required, log_time, projected_fields
from logfold.operators.ids import dense_ids
from logfold.schemas import STAGING_COLUMNS, TextLimits
from logfold.sources.json_scan import scan_values
from logfold.sources.warehouse import Warehouse, new_load_id

REJECT_KEYS = ["load_id", "request_id", "position"]


def set_aside(warehouse: Warehouse) -> DataFrame:
    """Elements of requested files that neither their load nor a later retry has staged."""
    finished = warehouse.table("finished_loads").select("load_id")
    retried = warehouse.table("retried_rejects").join(finished, "load_id", "left_semi")
    retried = retried.select(F.col("rejected_by").alias("load_id"), "request_id", "position")
    rejects = warehouse.table("quarantine").where("request_id IS NOT NULL")
    return rejects.join(finished, "load_id", "left_semi").join(retried, REJECT_KEYS, "left_anti")


def retry_rejects(warehouse: Warehouse, now: dt.datetime, limits: TextLimits) -> DataFrame:
    """Judge each element that was set aside again, alone and under the given text limits,
    and load those that are now valid.

    The others stay set aside. Each element is loaded once, also after a stop: a retry counts
    only when it has finished. Two retries must not run at the same time. Returns the loaded
    rows with their request, position and the reason for which they had been left out; without
    any, nothing is written."""
    judged = scan_values(set_aside(warehouse), [*REJECT_KEYS, "reason"], "element")
    judged = judged.withColumn("log_time", log_time(F.col("fields")))
    valid = judged.where(has_required(F.col("kind"), F.col("fields")) & F.col("log_time").isNotNull()
                         & constraint_reason(F.col("fields"), limits).isNull())
    rows = valid.select(F.col("load_id").alias("rejected_by"), "request_id", "position", "reason",
                        *projected_fields(F.col("fields"), F.col("log_time"))).checkpoint()
    rows = (dense_ids(rows, warehouse.max_staging_id())
            .withColumn("ingestion_time", F.lit(now).cast("timestamp_ntz"))
            .withColumn("log_date", F.col("timestamp").cast("date")).checkpoint())
    if not rows.isEmpty():
        load_id = new_load_id("retry")
        warehouse.append_staging(rows, load_id, finish=False)
        warehouse.append_table("retried_rejects", rows.select("rejected_by", "request_id", "position", "id"), load_id)
        warehouse.finish_load(load_id)
    return rows.select("request_id", "position", "reason", *STAGING_COLUMNS)
