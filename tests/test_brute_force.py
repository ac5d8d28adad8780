"""File and message jobs against an independent brute-force reading of the
given tables with the standard library alone."""

import datetime as dt
import json

import pytest

from logfold.plans import jobs

MISSING = object()


def _time(value):
    if not isinstance(value, str):
        return None
    try:
        parsed = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    except ValueError:
        return None
    return parsed.replace(tzinfo=None, microsecond=0)


def _int_ok(value):
    return value is None or (type(value) is int and -2**31 <= value < 2**31)


def _violation(o):
    if o["service"] is None:
        return "null_service"
    if o["level"] is None:
        return "null_level"
    for k in ("service", "level", "endpoint", "message"):
        if o.get(k) is not None and not isinstance(o[k], str):
            return "bad_type"
    for k, n, reason in (("service", 50, "long_service"), ("level", 10, "long_level"),
                         ("endpoint", 100, "long_endpoint")):
        if isinstance(o.get(k), str) and len(o[k]) > n:
            return reason
    if not _int_ok(o.get("response_time_ms")):
        return "bad_response_time"
    if not _int_ok(o.get("status_code")):
        return "bad_status_code"
    return None


def _judge(element):
    """(reason or None, projected record or None) for one decoded element."""
    if not isinstance(element, dict):
        return "not_object", None
    if not all(k in element for k in ("timestamp", "service", "level")):
        return "missing_field", None
    t = _time(element["timestamp"])
    if t is None:
        return "bad_timestamp", None
    if _violation(element):
        return "constraint", None
    return None, (t, element["service"], element["level"], element.get("endpoint"),
                  element.get("response_time_ms"), element.get("status_code"), element.get("message"))


def _files(spark, folder):
    out = {}
    for r in spark.read.parquet(f"{folder}/raw_log_files.parquet").collect():
        try:
            value = json.loads(r.body)
        except Exception:
            value = None
        out[r.file_id] = (r.path, value if isinstance(value, list) else None)
    return out


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def odd(request, data_dir):
    """A folder of the given tables: the dirty copy, and one scale of the clean ones."""
    return f"{data_dir}/{request.param}"


def test_ingest_report_and_quarantine(spark, odd):
    files = _files(spark, odd)
    judged = {}
    for fid, (_, elements) in files.items():
        if elements is not None:
            judged[fid] = [_judge(e) for e in elements]
    by_path = {}
    for fid, (path, _) in sorted(files.items()):
        by_path.setdefault(path, fid)
    expected = {}
    for r in spark.read.parquet(f"{odd}/load_requests.parquet").collect():
        fid = by_path.get(r.path)
        if fid is None:
            expected[r.request_id] = ("missing", 0, 0, 0, 0)
        elif fid not in judged:
            expected[r.request_id] = ("unreadable", 0, 0, 0, 0)
        else:
            j = judged[fid]
            skipped = sum(1 for reason, _ in j if reason in ("not_object", "missing_field", "bad_timestamp"))
            kept = len(j) - skipped
            violated = any(reason == "constraint" for reason, _ in j)
            expected[r.request_id] = ("violated" if violated else "loaded", len(j), skipped,
                                      kept if violated else 0, 0 if violated else kept)
    got = {r.request_id: (r.status, r.found, r.skipped, r.rejected, r.loaded)
           for r in jobs.ingest_report(spark, odd).collect()}
    assert got == expected

    quarantined = {}
    for fid, j in judged.items():
        violated = any(reason == "constraint" for reason, _ in j)
        for pos, (reason, _) in enumerate(j):
            if reason or violated:
                quarantined[(fid, pos)] = reason or "file_rejected"
    got = {(r.file_id, r.position): r.reason for r in jobs.quarantine_rejects(spark, odd).collect()}
    assert got == quarantined


def test_project_log_fields(spark, odd):
    expected = {}
    for fid, (_, elements) in _files(spark, odd).items():
        for pos, e in enumerate(elements or []):
            reason, record = _judge(e)
            if record is not None:
                expected[(fid, pos)] = record
    got = {(r.file_id, r.position): tuple(r)[2:] for r in jobs.project_log_fields(spark, odd).collect()}
    assert got.keys() == expected.keys()
    assert got == expected


def test_validate_stream_records(spark, odd):
    expected = {}
    for r in spark.read.parquet(f"{odd}/log_stream.parquet").collect():
        try:
            o = json.loads(r.payload)
        except Exception:
            o = MISSING
        if not isinstance(o, dict):
            expected[(r.shard, r.seq)] = ("not_object", None)
            continue
        reason, record = _judge(o)
        status = reason or "accepted"
        t = _time(o["timestamp"]) if status in ("accepted", "constraint") else None
        expected[(r.shard, r.seq)] = (status, t)
    got = {(r.shard, r.seq): (r.status, r.log_time) for r in jobs.validate_stream_records(spark, odd).collect()}
    assert got == expected


def test_check_log_files(spark, odd):
    files = _files(spark, odd)
    by_path = {}
    for fid, (path, _) in sorted(files.items()):
        by_path.setdefault(path, fid)
    expected = {}
    for r in spark.read.parquet(f"{odd}/load_requests.parquet").collect():
        fid = by_path.get(r.path)
        if fid is None:
            expected[r.request_id] = ("missing", None)
        elif files[fid][1] is None:
            expected[r.request_id] = ("unreadable", None)
        else:
            expected[r.request_id] = ("ok", len(files[fid][1]))
    got = {r.request_id: (r.status, r.elements) for r in jobs.check_log_files(spark, odd).collect()}
    assert got == expected


def test_element_rules(spark, odd):
    required, times, breaches = {}, {}, {}
    for fid, (_, elements) in _files(spark, odd).items():
        for pos, e in enumerate(elements or []):
            is_obj = isinstance(e, dict)
            required[(fid, pos)] = is_obj and all(k in e for k in ("timestamp", "service", "level"))
            if is_obj and "timestamp" in e:
                text = e["timestamp"] if isinstance(e["timestamp"], str) else None
                times[(fid, pos)] = (text, _time(text))
            if required[(fid, pos)] and _time(e["timestamp"]) is not None and _violation(e):
                breaches[(fid, pos)] = _violation(e)
    got = {(r.file_id, r.position): r.has_required for r in jobs.require_fields(spark, odd).collect()}
    assert got == required
    got = {(r.file_id, r.position): (r.timestamp_text, r.log_time)
           for r in jobs.normalize_timestamps(spark, odd).collect()}
    assert got == times
    got = {(r.file_id, r.position): r.reason for r in jobs.enforce_constraints(spark, odd).collect()}
    assert got == breaches
