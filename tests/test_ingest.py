"""Loading files: per-record rules, file statuses, counts, ids and restarts.

All log records here are made up for the tests.
"""

import datetime as dt
import json

import pytest

from logfold.plans import ingest as ing
from logfold.sources.warehouse import Warehouse

NOW = dt.datetime(2025, 11, 4)
VALID = {"timestamp": "2025-09-01T10:00:00Z", "service": "cart", "level": "INFO",
         "endpoint": "/items", "response_time_ms": 12, "status_code": 200, "message": "ok"}


def _file(records):
    return json.dumps(records)


def _load(spark, wh, bodies, on_violation="reject_file", requests=None):
    files = spark.createDataFrame(
        [(i + 1, f"landing/f{i + 1}.json", b, NOW) for i, b in enumerate(bodies)],
        "file_id bigint, path string, body string, received_at timestamp_ntz")
    if requests is None:
        requests = [(i + 1, f"landing/f{i + 1}.json") for i in range(len(bodies))]
    req = spark.createDataFrame([(r, p, NOW) for r, p in requests],
                                "request_id bigint, path string, requested_at timestamp_ntz")
    return ing.ingest_logs(wh, req, files, NOW, on_violation=on_violation, fail_if_empty=False)


SECOND_RECORD_CASES = [
    ({"timestamp": "2025-09-01", "service": "cart", "level": "INFO"}, 2),
    (dict(VALID, trace_id="x", host="h"), 2),
    (dict(VALID, service=""), 2),
    ({k: v for k, v in VALID.items() if k != "timestamp"}, 1),
    ({k: v for k, v in VALID.items() if k != "service"}, 1),
    ({k: v for k, v in VALID.items() if k != "level"}, 1),
    (dict(VALID, timestamp=None), 1),
    (dict(VALID, timestamp=20250901), 1),
    (dict(VALID, timestamp="not a time"), 1),
    (dict(VALID, timestamp="not a time", service=None), 1),
    (dict(VALID, service=None), 0),
    (dict(VALID, level=None), 0),
    (dict(VALID, service="s" * 51), 0),
    (dict(VALID, service="é" * 50), 2),
    (dict(VALID, level="l" * 11), 0),
    (dict(VALID, endpoint="/" * 101), 0),
    (dict(VALID, response_time_ms="slow"), 0),
    (dict(VALID, response_time_ms=1.5), 0),
    (dict(VALID, response_time_ms=3000000000), 0),
    (dict(VALID, response_time_ms=-2147483648), 2),
    (dict(VALID, status_code="n/a"), 0),
    (dict(VALID, message={"nested": True}), 0),
    (dict(VALID, endpoint=None, response_time_ms=None), 2),
    (7, 1),
    (None, 1),
    ("a string", 1),
    ([1, 2], 1),
]


def test_second_record_cases(spark, scratch):
    wh = Warehouse(spark, scratch)
    bodies = [_file([VALID, second]) for second, _ in SECOND_RECORD_CASES]
    result = _load(spark, wh, bodies)
    report = {r.request_id: r for r in result.report.collect()}
    for i, (second, expected) in enumerate(SECOND_RECORD_CASES):
        r = report[i + 1]
        assert r.loaded == expected, (second, r)
        assert r.found == r.skipped + r.rejected + r.loaded


def test_skip_row_keeps_the_rest_of_the_file(spark, scratch):
    wh = Warehouse(spark, scratch)
    bodies = [_file([VALID, second]) for second, _ in SECOND_RECORD_CASES]
    result = _load(spark, wh, bodies, on_violation="skip_row")
    report = {r.request_id: r for r in result.report.collect()}
    for i, (second, expected) in enumerate(SECOND_RECORD_CASES):
        assert report[i + 1].loaded == (1 if expected == 0 else expected), second


FILE_CASES = [
    (_file([VALID]), "loaded", 1),
    (json.dumps([VALID], indent=2), "loaded", 1),
    ("[]", "loaded", 0),
    (json.dumps(VALID), "unreadable", 0),
    ("42", "unreadable", 0),
    (_file([VALID])[:-3], "unreadable", 0),
    ("[{'timestamp': '2025-09-01'}]", "unreadable", 0),
    (json.dumps(VALID) + "\n" + json.dumps(VALID), "unreadable", 0),
    (_file([VALID]) + " trailing", "unreadable", 0),
    ("﻿" + _file([VALID]), "unreadable", 0),
    ("", "unreadable", 0),
]


def test_file_statuses_and_missing_paths(spark, scratch):
    wh = Warehouse(spark, scratch)
    bodies = [b for b, _, _ in FILE_CASES]
    requests = [(i + 1, f"landing/f{i + 1}.json") for i in range(len(bodies))]
    requests.append((100, "landing/missing.json.tmp"))
    result = _load(spark, wh, bodies, requests=requests)
    report = {r.request_id: r for r in result.report.collect()}
    for i, (_, status, loaded) in enumerate(FILE_CASES):
        assert (report[i + 1].status, report[i + 1].loaded) == (status, loaded), FILE_CASES[i][0]
    assert report[100].status == "missing" and report[100].found == 0


def test_ids_continue_staging_and_increase_in_request_then_array_order(spark, scratch):
    wh = Warehouse(spark, scratch)
    first = _load(spark, wh, [_file([VALID] * 3), _file([VALID, 7, VALID])])
    ids1 = [r.id for r in first.loaded.orderBy("request_id", "position").collect()]
    assert ids1 == sorted(ids1) and len(set(ids1)) == len(ids1) == 5
    second = _load(spark, wh, [_file([VALID] * 2)], requests=[(10, "landing/f1.json")])
    ids2 = [r.id for r in second.loaded.collect()]
    assert min(ids2) > max(ids1)
    assert wh.staging().count() == 7


def test_repeated_load_doubles_every_count(spark, scratch):
    wh = Warehouse(spark, scratch)
    reqs = [(1, "landing/f1.json"), (2, "landing/f1.json")]
    assert _load(spark, wh, [_file([VALID] * 2)], requests=reqs).rows_loaded == 4
    assert _load(spark, wh, [_file([VALID] * 2)], requests=reqs).rows_loaded == 4
    assert wh.staging().count() == 8 and wh.staging().select("id").distinct().count() == 8


@pytest.mark.parametrize("stop_at", ["load_claims", "staging_loads", "quarantine", "ingest_report"])
def test_stopped_load_shows_nothing_and_is_finished_once(spark, scratch, monkeypatch, stop_at):
    wh = Warehouse(spark, scratch)
    write = Warehouse.append_table

    def stop(self, name, rows, load_id):
        write(self, name, rows, load_id)
        if name == stop_at:
            raise KeyboardInterrupt

    monkeypatch.setattr(Warehouse, "append_table", stop)
    reqs = [(1, "landing/f1.json"), (2, "landing/f1.json")]
    with pytest.raises(KeyboardInterrupt):
        _load(spark, wh, [_file([VALID] * 2)], requests=reqs)
    monkeypatch.undo()
    assert wh.staging().count() == 0
    result = _load(spark, wh, [_file([VALID] * 2)], requests=reqs + [(3, "landing/f1.json")])
    assert result.rows_loaded == 6 and wh.staging().count() == 6


def test_odd_values_neither_end_a_load_nor_drop_a_file(spark, scratch):
    """Made up: values that break a number parser, a recursive reader or a time pattern."""
    wh = Warehouse(spark, scratch)
    body = json.dumps([VALID, dict(VALID, timestamp="2024-03-01T10:00:00\n"),
                       dict(VALID, timestamp="|" * 30_000), dict(VALID, extra="LONG"), dict(VALID, extra="DEEP")])
    body = body.replace('"LONG"', "9" * 5_000).replace('"DEEP"', "[" * 20_000 + "]" * 20_000)
    files = spark.createDataFrame([(1, "p", body, NOW)],
                                  "file_id bigint, path string, body string, received_at timestamp_ntz")
    req = spark.createDataFrame([(1, "p", NOW), (10**15, "p", NOW)],
                                "request_id bigint, path string, requested_at timestamp_ntz")
    assert ing.ingest_logs(wh, req, files, NOW).rows_loaded == 6


def test_empty_load_fails_the_run(spark, scratch):
    wh = Warehouse(spark, scratch)
    files = spark.createDataFrame([(1, "p", "[]", NOW)],
                                  "file_id bigint, path string, body string, received_at timestamp_ntz")
    req = spark.createDataFrame([(1, "p", NOW)], "request_id bigint, path string, requested_at timestamp_ntz")
    with pytest.raises(RuntimeError):
        ing.ingest_logs(wh, req, files, NOW)


def test_quarantine_reasons(spark, scratch):
    wh = Warehouse(spark, scratch)
    bad = dict(VALID, service=None)
    result = _load(spark, wh, [_file([VALID, 7, {"service": "x"}, dict(VALID, timestamp="x"), bad])])
    reasons = {r.position: r.reason for r in result.quarantine.collect()}
    assert reasons == {0: "file_rejected", 1: "not_object", 2: "missing_field",
                       3: "bad_timestamp", 4: "constraint"}


def test_loaded_fields_are_typed_and_exact(spark, scratch):
    wh = Warehouse(spark, scratch)
    rec = dict(VALID, service=" Cart ", timestamp="2025-09-01T23:30:00-05:00",
               response_time_ms=None, Level="x")
    result = _load(spark, wh, [_file([rec])])
    row = result.loaded.first()
    assert row.service == " Cart " and row.response_time_ms is None
    assert row.timestamp == dt.datetime(2025, 9, 1, 23, 30) and row.log_date == dt.date(2025, 9, 1)
    assert row.ingestion_time == NOW
