"""The JSON tokenizer: strict grammar, exact element text, field kinds.

The documents here are made up for the tests; many are malformed on purpose.
"""

import json

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from logfold.sources import json_scan
from logfold.sources.json_scan import parse_value, record_fields, scan_arrays, split_array


@pytest.mark.parametrize("text", [
    "[]", " [ ] ", "[1]", '[{"a": 1}, 2, "x", null, true, [3]]', '\n[\n {"a":1}\n]\n',
    "[NaN, Infinity, -Infinity]", '[{"a": 1, "a": 2}]',
])
def test_readable_arrays(text):
    parts = split_array(text)
    assert parts is not None
    assert [v for v, _ in parts] == json.loads(text) or "NaN" in text


@pytest.mark.parametrize("text", [
    "", "{}", "7", '{"a": 1}', "[1,]", "[1", "[1] x", "[1][2]", "['a']", "﻿[1]",
    '{"a":1}\n{"a":2}', "[1 2]", '["\x01"]', "[01]", "null",
])
def test_unreadable_documents(text):
    assert split_array(text) is None


def test_element_text_is_exact_source():
    body = '[ {"k" : "v\\u00e9",\n  "n": 1.50} ,7,"s" ]'
    parts = split_array(body)
    assert [src for _, src in parts] == ['{"k" : "v\\u00e9",\n  "n": 1.50}', "7", '"s"']


def test_duplicate_key_last_wins_and_kinds():
    ok, value = parse_value('{"service": "a", "service": "b", "status_code": 12.5, '
                            '"level": null, "message": {"x": 1}, "response_time_ms": 3000000000}')
    assert ok
    f = record_fields(value)
    assert f["service"] == {"kind": "string", "text": "b"}
    assert f["level"] == {"kind": "null", "text": None}
    assert f["message"]["kind"] == "object"
    assert f["status_code"] == {"kind": "number", "text": "12.5"}
    assert f["response_time_ms"] == {"kind": "number", "text": "3000000000"}
    assert f["timestamp"] is None


@pytest.mark.parametrize("text,ok", [
    ('{"a": 1}', True), (' {"a": 1} ', True), ('[{"a": 1}]', True), ("", False),
    ('{"a": 1', False), ('{"a": 1} x', False), ("plain text", False),
])
def test_parse_value(text, ok):
    assert parse_value(text)[0] is ok


def _brute_force(body):
    """What the file holds according to the standard library alone."""
    try:
        value = json.loads(body)
    except Exception:
        return None
    return value if isinstance(value, list) else None


def test_scan_matches_standard_library_on_delivered_files(spark, data_dir):
    files = spark.read.parquet(f"{data_dir}/odd/raw_log_files.parquet").select("file_id", "body")
    scan = scan_arrays(files, ["file_id"], "body").collect()
    bodies = {r.file_id: r.body for r in files.collect()}
    summaries = {r.file_id: r for r in scan if r.position is None}
    elements = {}
    for r in scan:
        if r.position is not None:
            elements.setdefault(r.file_id, []).append(r)
    assert set(summaries) == set(bodies)
    for fid, body in bodies.items():
        expected = _brute_force(body)
        got = summaries[fid]
        assert got.readable is (expected is not None), fid
        if expected is None:
            assert fid not in elements
            continue
        rows = sorted(elements.get(fid, []), key=lambda r: r.position)
        assert got.elements == len(expected) == len(rows)
        offset = 0
        for r, value in zip(rows, expected):
            assert json.loads(r.element) == value or r.element.startswith(("N", "-I", "I"))
            offset = body.index(r.element, offset) + len(r.element)
            kind = {dict: "object", list: "array", str: "string", bool: "boolean",
                    type(None): "null"}.get(type(value), "number")
            assert r.kind == kind


def test_lone_surrogate_escape_is_replaced_not_fatal(spark):
    body = '[{"timestamp": "2025-09-01", "service": "a\\ud800b", "level": "INFO"}]'
    files = spark.createDataFrame([(1, body)], "file_id bigint, body string")
    rows = scan_arrays(files, ["file_id"], "body").where(F.col("position").isNotNull()).collect()
    assert rows[0].fields.service.text == "a�b"
    assert rows[0].element == body[1:-1]


def test_rows_of_large_files_come_in_small_batches():
    schema = pa.schema([("file_id", pa.int64()), ("readable", pa.bool_()), ("elements", pa.int64()),
                        ("position", pa.int32()), ("kind", pa.string()), ("element", pa.string()),
                        ("fields", json_scan._FIELDS_ARROW)])
    bodies = [json.dumps(list(range(15_000))), None, json.dumps(["x" * 3_000_000] * 3)]
    files = pa.RecordBatch.from_pydict({"file_id": [1, 2, 3], "body": bodies})
    batches = list(json_scan.array_rows([files], ["file_id"], "body", schema))
    assert max(len(b) for b in batches) <= 2_000 and max(b.nbytes for b in batches) < 8_000_000
    rows = [(r["file_id"], r["elements"], r["position"]) for b in batches for r in b.to_pylist()]
    assert rows == [(1, 15_000, p) for p in (None, *range(15_000))] + [
        (2, None, None)] + [(3, 3, p) for p in (None, 0, 1, 2)]
