"""Loading log files as they land, with Structured Streaming.

The input is a stream of delivered files with ``file_id``, ``path``, ``body``
and ``received_at`` (for example a growing Parquet or Delta table of
deliveries, read with ``readStream``). Each micro-batch is loaded with the
same file-level rules as batch ingestion: unreadable files and files with any
constraint breach load nothing. Every delivery is its own load unit, so a
redelivered file (new ``file_id``, same path) loads again, as a repeated
request would. Ids continue staging's ids and increase in (file_id,
position) order within a batch. The checkpoint records which input files
were consumed, a delivery already reported by an earlier batch is skipped,
so a restart neither loses nor repeats a delivery, and each batch writes
under its own load id so a retried batch replaces its output.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming import StreamingQuery

from logfold.functions.records import projected_fields
from logfold.operators.ids import stamp_rows
from logfold.operators.joins import join_small
from logfold.plans import ingest as ing
from logfold.schemas import STAGING_COLUMNS
from logfold.sources.warehouse import Warehouse
from logfold.streaming.progress import batch_load_id


def unseen_deliveries(warehouse: Warehouse, files: DataFrame, load_id: str) -> DataFrame:
    """Deliveries whose file_id no earlier batch has reported.

    The checkpoint already keeps an input file from being read twice; this also
    keeps a delivery that reappears in another input file from loading again.
    The current batch's own earlier attempt is ignored, so a retry redoes it.
    """
    done = (warehouse.table("landing_report").where(F.col("load_id") != load_id)
            .select("file_id"))
    return join_small(files.dropDuplicates(["file_id"]), done, "file_id", "left_anti")


class LandingBatchWriter:
    """The ``foreachBatch`` sink for delivered files."""

    def __init__(self, warehouse: Warehouse, name: str, checkpoint: str):
        self.warehouse = warehouse
        self.name = name
        self.checkpoint = checkpoint

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        wh = self.warehouse
        load_id = batch_load_id(wh, self.name, self.checkpoint, batch_id)
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        files = unseen_deliveries(wh, batch.select("file_id", "path", "body"), load_id).checkpoint()
        scan = ing.classify_scan(ing.scan_files(files.select("file_id", "body"))).checkpoint()
        classified = scan.where(F.col("position").isNotNull())
        records = ing.loadable_records(classified, "file_id").select(
            "file_id", "position", *projected_fields(F.col("fields"), F.col("log_time"))
        )
        stamped = stamp_rows(records, wh.max_staging_id(), now, order_col="file_id").checkpoint()
        wh.append_staging(stamped.select(*STAGING_COLUMNS), load_id, finish=False)
        wh.append_table("landing_loaded", stamped.select("file_id", "position", "id"), load_id)
        summaries = ing.file_summaries(scan)
        checked = (
            files.select("file_id", "path")
            .join(summaries.select("file_id", "readable", "elements"), "file_id", "left")
            .select(
                "file_id", "path",
                F.when(F.col("readable"), "ok").otherwise("unreadable").alias("status"),
                F.when(F.col("readable"), F.col("elements")).alias("elements"),
            )
        )
        report = ing.ingest_report(
            checked.withColumnRenamed("file_id", "request_id"),
            ing.per_file_counts(classified, "file_id").withColumnRenamed("file_id", "request_id"),
        ).withColumnRenamed("request_id", "file_id")
        wh.append_table("landing_report", report, load_id)
        wh.finish_load(load_id)


def start_landing_watch(deliveries: DataFrame, warehouse: Warehouse, checkpoint: str,
                        name: str = "landing", available_now: bool = True) -> StreamingQuery:
    """Start loading a stream of delivered files into the warehouse."""
    writer = deliveries.writeStream.foreachBatch(LandingBatchWriter(warehouse, name, checkpoint))
    writer = writer.option("checkpointLocation", checkpoint).queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def landing_loaded_rows(warehouse: Warehouse) -> DataFrame:
    """Every staged row loaded from landed files, with its (file_id, position)."""
    loaded = warehouse.table("landing_loaded").select("file_id", "position", "id")
    return loaded.join(warehouse.staging(), "id").select(
        "file_id", "position", *STAGING_COLUMNS
    )


def rejected_deliveries(warehouse: Warehouse) -> DataFrame:
    """Delivered files that loaded nothing, with their status."""
    return warehouse.table("landing_report").where(F.col("status") != "loaded")
