"""Strict JSON tokenizing of raw log text, as an Arrow-batched Spark operator.

Spark's JSON reader cannot do what loading log files needs: it accepts single
quotes and trailing text, reads only the first line of JSON Lines, cannot tell
an absent key from a null one, and re-serializes nested values instead of
returning their source text. This module is the one place where Python runs
per row: a small tokenizer built on the standard library's strict JSON scanner
(RFC 8259 plus NaN and Infinity; duplicate keys keep the last value). It only
splits text into elements and reports each of the seven log fields as its JSON
kind and text. Every rule about what those fields mean is a Spark column
expression elsewhere.

The scan runs through ``mapInArrow``, so each task tokenizes its own files and
nothing passes through the driver. A file is the unit of work: one array cannot
be split, so a single file must fit in a task's memory. Keep Arrow input
batches small when files are large (``spark.sql.execution.arrow.maxBytesPerBatch``).
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, types as T

from logfold.schemas import RECORD_FIELDS

# Ship this module's helpers with the tokenizing function, so executors need
# no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WHITESPACE = re.compile(r"[ \t\n\r]*")
# A JSON escape such as "\ud800" decodes to a lone surrogate, which no UTF-8
# string (and so no Spark string) can hold.
_LONE_SURROGATE = re.compile("[\ud800-\udfff]")


def new_scanner():
    """The standard library's strict JSON value scanner (C-accelerated)."""
    return json.JSONDecoder().scan_once


class LongNumber(float):
    """An integer with more digits than Python converts; it keeps its text."""

    def __new__(cls, text: str):
        number = super().__new__(cls, "-inf" if text[0] == "-" else "inf")
        number.text = text
        return number


def _integer(text: str):
    return int(text) if len(text) < 4000 else LongNumber(text)


def scan_any(text: str, i: int):
    """As a scanner of :func:`new_scanner`, for values nested to any depth and integers
    of any length: a loop with a list of the open containers instead of recursion."""
    scalar = json.JSONDecoder(parse_int=_integer).scan_once
    containers: list[list] = []  # each with the key that its next value belongs to

    def skip(at: int) -> int:
        return _WHITESPACE.match(text, at).end()

    def read_key(at: int) -> int:
        if text[at:at + 1] != '"':
            raise StopIteration(at)
        containers[-1][1], at = json.decoder.scanstring(text, at + 1, True)
        at = skip(at)
        if text[at:at + 1] != ":":
            raise StopIteration(at)
        return skip(at + 1)

    while True:
        if text[i:i + 1] in ("{", "["):
            value = {} if text[i] == "{" else []
            i = skip(i + 1)
            if text[i:i + 1] != ("}" if isinstance(value, dict) else "]"):
                containers.append([value, None])
                if isinstance(value, dict):
                    i = read_key(i)
                continue
            i += 1
        else:
            value, i = scalar(text, i)
        while containers:
            container, key = containers[-1]
            if isinstance(container, dict):
                container[key] = value
            else:
                container.append(value)
            i = skip(i)
            if text[i:i + 1] == ",":
                i = skip(i + 1)
                if isinstance(container, dict):
                    i = read_key(i)
                break
            if text[i:i + 1] != ("}" if isinstance(container, dict) else "]"):
                raise StopIteration(i)
            value, i = containers.pop()[0], i + 1
        else:
            return value, i


# One log field as the tokenizer saw it: its JSON kind and, for strings and
# numbers, its text (decoded string, or the number's decimal form).
FIELD_TYPE = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("text", T.StringType()),
])
FIELDS_TYPE = T.StructType([T.StructField(k, FIELD_TYPE) for k in RECORD_FIELDS])

_FIELD_ARROW = pa.struct([("kind", pa.string()), ("text", pa.string())])
_FIELDS_ARROW = pa.struct([(k, _FIELD_ARROW) for k in RECORD_FIELDS])

# Flush an output batch once this many rows, or characters of their texts, have accumulated.
# A row of decoded fields takes some 3 KB of Python memory.
_FLUSH_ROWS = 2000
_FLUSH_CHARS = 4 * 2**20


def json_kind(value) -> str:
    """The JSON type name of a decoded value."""
    if isinstance(value, str):
        return "string"
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, (int, float)):
        return "number"
    if isinstance(value, dict):
        return "object"
    return "array"


def _field(value) -> dict:
    kind = json_kind(value)
    if kind == "string":
        text = _LONE_SURROGATE.sub("\ufffd", value)
    elif kind == "number":
        text = value.text if isinstance(value, LongNumber) else repr(value)
    else:
        text = None
    return {"kind": kind, "text": text}


def record_fields(value) -> dict | None:
    """The seven log fields of a decoded object; an absent key maps to None."""
    if not isinstance(value, dict):
        return None
    return {k: (_field(value[k]) if k in value else None) for k in RECORD_FIELDS}


def split_array(text: str | None, scanner=None) -> list[tuple[object, str]] | None:
    """Split a document holding exactly one JSON array into its elements.

    Returns ``[(decoded, source_text), ...]``, or None when the document is
    not one strict JSON array surrounded only by JSON white space.
    """
    if not text:
        return None
    scan = scanner or new_scanner()
    n = len(text)
    i = _WHITESPACE.match(text, 0).end()
    if i >= n or text[i] != "[":
        return None
    i = _WHITESPACE.match(text, i + 1).end()
    out: list[tuple[object, str]] = []
    try:
        if i < n and text[i] == "]":
            end = i + 1
        else:
            while True:
                value, j = scan(text, i)
                out.append((value, text[i:j]))
                k = _WHITESPACE.match(text, j).end()
                if k >= n:
                    return None
                if text[k] == ",":
                    i = _WHITESPACE.match(text, k + 1).end()
                    continue
                if text[k] != "]":
                    return None
                end = k + 1
                break
    except (StopIteration, json.JSONDecodeError):
        return None
    except (ValueError, RecursionError):
        return split_array(text, scan_any)
    if _WHITESPACE.match(text, end).end() != n:
        return None
    return out


def parse_value(text: str | None, scanner=None) -> tuple[bool, object]:
    """Parse a document holding exactly one strict JSON value."""
    if not text:
        return False, None
    scan = scanner or new_scanner()
    i = _WHITESPACE.match(text, 0).end()
    try:
        value, j = scan(text, i)
    except (StopIteration, json.JSONDecodeError):
        return False, None
    except (ValueError, RecursionError):
        return parse_value(text, scan_any)
    if _WHITESPACE.match(text, j).end() != len(text):
        return False, None
    return True, value


def _arrow_type(dt: T.DataType) -> pa.DataType:
    simple = {
        T.LongType: pa.int64(), T.IntegerType: pa.int32(), T.StringType: pa.string(),
        T.BooleanType: pa.bool_(), T.TimestampNTZType: pa.timestamp("us"),
        T.DateType: pa.date32(), T.DoubleType: pa.float64(),
    }
    for cls, at in simple.items():
        if isinstance(dt, cls):
            return at
    raise TypeError(f"no Arrow mapping for {dt}")


def scan_arrays(df: DataFrame, keys: Sequence[str], text_col: str) -> DataFrame:
    """Tokenize each row's text as one JSON array.

    The result has, for every input row, one summary row (``position`` null)
    with ``readable`` and ``elements`` (array length, null when unreadable),
    and for readable text one row per element with ``position`` (0-based),
    ``kind``, ``element`` (exact source text) and ``fields`` (the log fields
    of an object element, else null).
    """
    in_schema = df.select(*keys, text_col).schema
    key_fields = [in_schema[k] for k in keys]
    out_schema = T.StructType(key_fields + [
        T.StructField("readable", T.BooleanType()),
        T.StructField("elements", T.LongType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("kind", T.StringType()),
        T.StructField("element", T.StringType()),
        T.StructField("fields", FIELDS_TYPE),
    ])
    arrow_schema = pa.schema(
        [(f.name, _arrow_type(f.dataType)) for f in key_fields]
        + [("readable", pa.bool_()), ("elements", pa.int64()),
           ("position", pa.int32()), ("kind", pa.string()),
           ("element", pa.string()), ("fields", _FIELDS_ARROW)]
    )
    key_names = list(keys)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return array_rows(batches, key_names, text_col, arrow_schema)

    return df.select(*keys, text_col).mapInArrow(scan, out_schema)


def array_rows(batches: Iterator[pa.RecordBatch], keys: Sequence[str], text_col: str,
               schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The rows of :func:`scan_arrays`, in small batches. Only one text is decoded at a time,
    so memory depends on the largest text, not on how many there are."""
    cols = {name: [] for name in schema.names}
    chars = 0

    def flush():
        out = pa.RecordBatch.from_arrays(
            [pa.array(cols[f.name], type=f.type) for f in schema], schema=schema)
        for v in cols.values():
            v.clear()
        return out

    scanner = new_scanner()
    for batch in batches:
        key_values = [batch.column(k).to_pylist() for k in keys]
        for r, text in enumerate(batch.column(text_col)):
            parts = split_array(text.as_py(), scanner)
            n = None if parts is None else len(parts)
            for pos in range(-1, n or 0):
                value, src = (None, None) if pos < 0 else parts[pos]
                for name, values in zip(keys, key_values):
                    cols[name].append(values[r])
                cols["readable"].append(n is not None)
                cols["elements"].append(n)
                cols["position"].append(None if pos < 0 else pos)
                cols["kind"].append(None if pos < 0 else json_kind(value))
                cols["element"].append(src)
                cols["fields"].append(None if pos < 0 else record_fields(value))
                chars += len(src or "")
                if len(cols["position"]) >= _FLUSH_ROWS or chars >= _FLUSH_CHARS:
                    yield flush()
                    chars = 0
    if cols["position"]:
        yield flush()


def scan_values(df: DataFrame, keys: Sequence[str], text_col: str) -> DataFrame:
    """Tokenize each row's text as one JSON value.

    One row per input row: the keys, ``kind`` (null when the text is not one
    strict JSON value) and ``fields`` (the log fields when it is an object).
    """
    in_schema = df.select(*keys, text_col).schema
    key_fields = [in_schema[k] for k in keys]
    out_schema = T.StructType(key_fields + [
        T.StructField("kind", T.StringType()),
        T.StructField("fields", FIELDS_TYPE),
    ])
    arrow_schema = pa.schema(
        [(f.name, _arrow_type(f.dataType)) for f in key_fields]
        + [("kind", pa.string()), ("fields", _FIELDS_ARROW)]
    )
    key_names = list(keys)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = new_scanner()
        pieces = (batch.slice(at, _FLUSH_ROWS) for batch in batches
                  for at in range(0, len(batch), _FLUSH_ROWS))
        for batch in pieces:
            kinds, fields = [], []
            for text in batch.column(text_col):
                ok, value = parse_value(text.as_py(), scanner)
                kinds.append(json_kind(value) if ok else None)
                fields.append(record_fields(value) if ok else None)
            arrays = [batch.column(k) for k in key_names] + [
                pa.array(kinds, type=pa.string()),
                pa.array(fields, type=_FIELDS_ARROW),
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return df.select(*keys, text_col).mapInArrow(scan, out_schema)
