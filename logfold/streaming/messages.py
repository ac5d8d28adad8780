"""Consuming the log message stream into staging with Structured Streaming.

Messages carry ``shard``, ``seq`` (offset within the shard), ``arrived_at``
(broker append time), ``producer`` and ``payload`` (one JSON object) — the
shape of a Kafka topic after renaming ``partition``, ``offset``,
``timestamp``, ``key`` and ``value``. Any streaming or batch DataFrame with
those columns can be consumed.

* Each (shard, seq) counts once, in whatever order messages arrive. A batch
  drops its own repeats, then an anti join removes keys that earlier batches
  already stored (``stream_loaded`` and ``stream_rejects``). That lookup reads
  only the key columns, restricted to the batch's shards and sequence range
  so Parquet statistics skip most files. No watermark is involved, so neither
  a late message nor a late copy is ever dropped for lateness, and a record
  arriving days after its own timestamp lands on its own day.
* Every message is judged alone; rejected ones go to ``stream_rejects`` with
  their status.
* Each micro-batch is written under a load id of its own, so a batch re-run after a
  failure replaces its own output, and the checkpoint makes a restart neither lose
  nor repeat a message.
* After each batch the rollup keys that new loads touch get their full values over
  all of staging (:func:`logfold.plans.refresh.refresh_new_loads`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming import StreamingQuery

from logfold.functions.records import (
    constraint_reason, has_required, log_time, projected_fields,
)
from logfold.operators.ids import dense_ids
from logfold.operators.joins import join_small
from logfold.streaming.progress import batch_load_id
from logfold.plans.refresh import refresh_new_loads
from logfold.schemas import STAGING_COLUMNS
from logfold.sources.json_scan import scan_values
from logfold.sources.warehouse import Warehouse

STREAM_STATUSES = ["accepted", "not_object", "missing_field", "bad_timestamp", "constraint"]


def validate_messages(messages: DataFrame) -> DataFrame:
    """Judge each message alone: ``status`` and ``log_time``, plus the parsed fields.

    ``status`` is ``not_object`` unless the payload is exactly one JSON object,
    then ``missing_field``, ``bad_timestamp``, ``constraint`` or ``accepted``.
    ``log_time`` is kept only for ``accepted`` and ``constraint`` messages.
    Works on batch and streaming DataFrames alike.
    """
    parsed = scan_values(messages, ["shard", "seq"], "payload")
    parsed = parsed.withColumn("_time", log_time(F.col("fields")))
    is_object = F.coalesce(F.col("kind") == "object", F.lit(False))
    status = (
        F.when(~is_object, "not_object")
        .when(~has_required(F.col("kind"), F.col("fields")), "missing_field")
        .when(F.col("_time").isNull(), "bad_timestamp")
        .when(constraint_reason(F.col("fields")).isNotNull(), "constraint")
        .otherwise("accepted")
    )
    parsed = parsed.withColumn("status", status)
    keep_time = F.col("status").isin("accepted", "constraint")
    return parsed.withColumn("log_time", F.when(keep_time, F.col("_time"))).drop("_time")


def typed_messages(validated: DataFrame) -> DataFrame:
    """Status and typed staging fields of each judged message, keyed by (shard, seq).

    They take about half the room of the parsed fields, and a batch that stores them
    doesn't convert its messages again for each table that it writes."""
    return validated.select("shard", "seq", "status", *projected_fields(F.col("fields"), F.col("log_time")))


def accepted_rows(validated: DataFrame) -> DataFrame:
    """Typed staging fields of accepted messages, keyed by (shard, seq)."""
    return staging_rows(typed_messages(validated))


def staging_rows(typed: DataFrame) -> DataFrame:
    """The accepted ones of :func:`typed_messages`, with their ``log_date``."""
    ok = typed.where(F.col("status") == "accepted").drop("status")
    return ok.withColumn("log_date", F.col("timestamp").cast("date"))


def seen_keys(warehouse: Warehouse, except_load: str) -> DataFrame:
    """(shard, seq) of every message earlier loads stored, loaded or rejected."""
    loaded = warehouse.table("stream_loaded").select("shard", "seq", "load_id")
    rejected = warehouse.table("stream_rejects").select("shard", "seq", "load_id")
    both = loaded.unionByName(rejected)
    return both.where(F.col("load_id") != except_load).select("shard", "seq")


def unseen_messages(warehouse: Warehouse, messages: DataFrame, load_id: str) -> DataFrame:
    """Messages whose (shard, seq) no earlier load has stored.

    The stored keys are read only within the batch's shards and sequence
    range; the current load's own earlier attempt is ignored, so a retried
    batch processes the same messages again.
    """
    lo, hi, shards = messages.agg(
        F.min("seq"), F.max("seq"), F.collect_set("shard")
    ).first()
    if lo is None:
        return messages
    seen = seen_keys(warehouse, load_id).where(
        F.col("seq").between(int(lo), int(hi)) & F.col("shard").isin(list(shards))
    )
    return join_small(messages, seen, ["shard", "seq"], "left_anti")


class StreamBatchWriter:
    """The ``foreachBatch`` sink: append, set aside rejects, update rollups."""

    def __init__(self, warehouse: Warehouse, name: str, checkpoint: str, rollups: bool = True):
        self.warehouse = warehouse
        self.name = name
        self.checkpoint = checkpoint
        self.rollups = rollups

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        wh = self.warehouse
        load_id = batch_load_id(wh, self.name, self.checkpoint, batch_id)
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        batch = batch.dropDuplicates(["shard", "seq"]).checkpoint()
        batch = unseen_messages(wh, batch, load_id).checkpoint()
        judged = typed_messages(validate_messages(batch)).checkpoint()
        accepted = staging_rows(judged)
        stamped = dense_ids(accepted, wh.max_staging_id()).withColumn(
            "ingestion_time", F.lit(now).cast("timestamp_ntz")
        )
        wh.append_staging(stamped.select(*STAGING_COLUMNS), load_id, finish=False)
        wh.append_table("stream_loaded", stamped.select("shard", "seq", "id"), load_id)
        rejects = judged.where(F.col("status") != "accepted").join(
            batch.select("shard", "seq", "payload"), ["shard", "seq"]
        ).select("shard", "seq", "status", "payload")
        wh.append_table("stream_rejects", rejects, load_id)
        wh.finish_load(load_id)
        if self.rollups:
            refresh_new_loads(wh, now)


def start_stream_ingest(messages: DataFrame, warehouse: Warehouse, checkpoint: str,
                        name: str = "stream", rollups: bool = True,
                        available_now: bool = True) -> StreamingQuery:
    """Start consuming ``messages`` (a streaming DataFrame) into the warehouse.

    ``checkpoint`` (on shared storage) records the source progress, so a
    restart resumes where the last completed batch ended. With
    ``available_now`` the query processes what is available and stops.
    """
    writer = messages.writeStream.foreachBatch(StreamBatchWriter(warehouse, name, checkpoint, rollups))
    writer = writer.option("checkpointLocation", checkpoint).queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stream_loaded_rows(warehouse: Warehouse) -> DataFrame:
    """Every staged row the message stream loaded, with its (shard, seq)."""
    loaded = warehouse.table("stream_loaded").select("shard", "seq", "id")
    return loaded.join(warehouse.staging(), "id").select("shard", "seq", *STAGING_COLUMNS)
