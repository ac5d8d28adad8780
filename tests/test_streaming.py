"""Structured Streaming consumers: once per message or delivery, restarts, late records.

All messages and files here are made up for the tests.
"""

import datetime as dt
import json


from logfold.plans import flows, refresh
from logfold.sources.tables import TABLE_DDL
from logfold.sources.warehouse import Warehouse
from logfold.streaming.landing import landing_loaded_rows, rejected_deliveries, start_landing_watch
from logfold.streaming.messages import (
    start_stream_ingest, stream_loaded_rows, typed_messages, validate_messages,
)

D = dt.datetime


def _msg(shard, seq, arrived, **record):
    payload = record.pop("payload", None) or json.dumps(record)
    return (shard, seq, arrived, record.get("service"), payload)


def _rec(ts, service="cart", level="INFO", **extra):
    return dict(timestamp=ts, service=service, level=level, **extra)


def _write(spark, folder, rows):
    spark.createDataFrame(rows, TABLE_DDL["log_stream"]).coalesce(1).write.mode("append").parquet(folder)


def test_validate_messages_statuses(spark):
    rows = [
        _msg(0, 0, D(2025, 9, 1), **_rec("2025-09-01T10:00:00Z")),
        _msg(0, 1, D(2025, 9, 1), payload="[1, 2]"),
        _msg(0, 2, D(2025, 9, 1), payload='{"timestamp": "2025-09-01"'),
        _msg(0, 3, D(2025, 9, 1), payload=json.dumps({"service": "x", "level": "INFO"})),
        _msg(0, 4, D(2025, 9, 1), **_rec("yesterday")),
        _msg(0, 5, D(2025, 9, 1), **_rec("2025-09-01", response_time_ms="slow")),
    ]
    df = spark.createDataFrame(rows, TABLE_DDL["log_stream"])
    got = {r.seq: (r.status, r.log_time) for r in validate_messages(df).collect()}
    assert got == {0: ("accepted", D(2025, 9, 1, 10)), 1: ("not_object", None), 2: ("not_object", None),
                   3: ("missing_field", None), 4: ("bad_timestamp", None),
                   5: ("constraint", D(2025, 9, 1))}


def test_typed_messages_hold_no_parsed_fields(spark):
    rows = [
        _msg(0, 0, D(2025, 9, 1), **_rec("2025-09-01T10:00:00Z", endpoint="/a", response_time_ms=30)),
        _msg(0, 1, D(2025, 9, 1), **_rec("2025-09-01", response_time_ms=2**40)),
        _msg(0, 2, D(2025, 9, 1), payload="[1, 2]"),
    ]
    typed = typed_messages(validate_messages(spark.createDataFrame(rows, TABLE_DDL["log_stream"])))
    assert {tuple(r) for r in typed.collect()} == {
        (0, 0, "accepted", D(2025, 9, 1, 10), "cart", "INFO", "/a", 30, None, None),
        (0, 1, "constraint", D(2025, 9, 1), "cart", "INFO", None, None, None, None),
        (0, 2, "not_object", None, None, None, None, None, None, None),
    }


def test_stream_counts_each_message_once_across_batches_and_restarts(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    staging = spark.createDataFrame(
        [(100, D(2025, 9, 1, 9), "cart", "ERROR", "/a", 10, 500, "m", None)],
        ", ".join(TABLE_DDL["staging_logs"].split(", ")))
    flows.import_tables(wh, staging=staging)
    refresh.refresh_rollups(wh, D(2025, 11, 4))
    source_dir = f"{scratch}/messages"
    m1 = _msg(0, 0, D(2025, 9, 2), **_rec("2025-09-02T10:00:00Z", level="ERROR", endpoint="/a",
                                         response_time_ms=30))
    m2 = _msg(1, 0, D(2025, 9, 2), **_rec("2025-09-02T11:00:00Z"))
    late = _msg(0, 1, D(2025, 9, 5), **_rec("2025-09-01T23:00:00-05:00", level="ERROR"))
    _write(spark, source_dir, [m1, m2, m1])
    _write(spark, source_dir, [m2, late, _msg(1, 1, D(2025, 9, 5), payload="oops")])
    source = (spark.readStream.schema(TABLE_DDL["log_stream"])
              .option("maxFilesPerTrigger", 1).parquet(source_dir))
    checkpoint = f"{scratch}/checkpoint"
    start_stream_ingest(source, wh, checkpoint, name="t1").awaitTermination()
    start_stream_ingest(source, wh, checkpoint, name="t1").awaitTermination()
    loaded = stream_loaded_rows(wh).collect()
    assert sorted((r.shard, r.seq) for r in loaded) == [(0, 0), (0, 1), (1, 0)]
    assert min(r.id for r in loaded) > 100 and len({r.id for r in loaded}) == 3
    assert {r.log_date for r in loaded if r.seq == 1} == {dt.date(2025, 9, 1)}
    assert [r.status for r in wh.table("stream_rejects").collect()] == ["not_object"]
    errors = {(r.log_date, r.service): r.error_count for r in wh.rollup("daily_error_counts").collect()}
    assert errors == {(dt.date(2025, 9, 1), "cart"): 2, (dt.date(2025, 9, 2), "cart"): 1}
    latency = {r.endpoint: (r.avg_response_time_ms, r.request_count)
               for r in wh.rollup("endpoint_latency").collect()}
    assert latency == {"/a": (20.0, 2)}
    _write(spark, source_dir, [late, _msg(2, 0, D(2025, 9, 6), **_rec("2025-09-06"))])
    start_stream_ingest(source, wh, checkpoint, name="t1").awaitTermination()
    assert sorted((r.shard, r.seq) for r in stream_loaded_rows(wh).collect()) == [
        (0, 0), (0, 1), (1, 0), (2, 0)]


def test_messages_arriving_out_of_order_are_all_loaded(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    source_dir = f"{scratch}/messages"
    newer = [_msg(0, s, D(2025, 10, 20, 0, s), **_rec("2025-10-20T10:00:00Z")) for s in range(10, 13)]
    older = [_msg(1, s, D(2025, 9, 1, 0, s), **_rec("2025-09-01T10:00:00Z")) for s in range(0, 3)]
    _write(spark, source_dir, newer)
    _write(spark, source_dir, older + [newer[0]])
    source = (spark.readStream.schema(TABLE_DDL["log_stream"])
              .option("maxFilesPerTrigger", 1).parquet(source_dir))
    start_stream_ingest(source, wh, f"{scratch}/checkpoint", name="t2").awaitTermination()
    keys = sorted((r.shard, r.seq) for r in stream_loaded_rows(wh).collect())
    assert keys == [(0, 10), (0, 11), (0, 12), (1, 0), (1, 1), (1, 2)]


def test_landing_watch_loads_each_delivery_once(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    good = json.dumps([_rec("2025-09-01T10:00:00Z"), 7, _rec("2025-09-01T11:00:00Z")])
    bad = json.dumps([_rec("2025-09-01T10:00:00Z"), _rec("2025-09-01", service=None)])
    ddl = TABLE_DDL["raw_log_files"]
    folder = f"{scratch}/deliveries"
    spark.createDataFrame([(1, "p/a.json", good, D(2025, 9, 1)), (2, "p/b.json", bad, D(2025, 9, 1))],
                          ddl).coalesce(1).write.parquet(folder)
    source = spark.readStream.schema(ddl).option("maxFilesPerTrigger", 1).parquet(folder)
    checkpoint = f"{scratch}/checkpoint"
    start_landing_watch(source, wh, checkpoint).awaitTermination()
    spark.createDataFrame([(3, "p/a.json", good, D(2025, 9, 2))], ddl).coalesce(1).write.mode(
        "append").parquet(folder)
    start_landing_watch(source, wh, checkpoint).awaitTermination()
    spark.createDataFrame([(1, "p/a.json", good, D(2025, 9, 1))], ddl).coalesce(1).write.mode(
        "append").parquet(folder)
    start_landing_watch(source, wh, checkpoint).awaitTermination()
    rows = landing_loaded_rows(wh).collect()
    assert sorted((r.file_id, r.position) for r in rows) == [(1, 0), (1, 2), (3, 0), (3, 2)]
    ids = [r.id for r in sorted(rows, key=lambda r: (r.file_id, r.position))]
    assert ids == sorted(ids) and len(set(ids)) == 4
    assert [(r.file_id, r.status) for r in rejected_deliveries(wh).collect()] == [(2, "violated")]
