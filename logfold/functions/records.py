"""Column rules for log records: required keys, declared constraints, projection.

Each function takes the ``kind`` and ``fields`` columns produced by the JSON
tokenizer (:mod:`logfold.sources.json_scan`) and returns a Spark column, so
the rules run JVM-side on every executor.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from logfold.functions.timestamps import normalize_timestamp
from logfold.schemas import (
    INT32_MAX, INT32_MIN, REQUIRED_KEYS, TextLimits,
)

# Reasons a kept record breaks the staging constraints, in the order checked.
CONSTRAINT_REASONS = [
    "null_service", "null_level", "bad_type", "long_service", "long_level",
    "long_endpoint", "bad_response_time", "bad_status_code",
]
# Reasons an element of a readable file does not reach staging, in order.
QUARANTINE_REASONS = [
    "not_object", "missing_field", "bad_timestamp", "constraint", "file_rejected",
]


def _f(fields: Column, key: str) -> Column:
    return fields.getField(key)


def has_required(kind: Column, fields: Column) -> Column:
    """True for an object element carrying every required key, whatever its value."""
    present = [_f(fields, k).isNotNull() for k in REQUIRED_KEYS]
    cond = kind == "object"
    for p in present:
        cond = cond & p
    return F.coalesce(cond, F.lit(False))


def timestamp_text(fields: Column) -> Column:
    """The ``timestamp`` value when it is a JSON string, else null."""
    ts = _f(fields, "timestamp")
    return F.when(ts.getField("kind") == "string", ts.getField("text"))


def log_time(fields: Column) -> Column:
    """The record's normalized wall-clock time, or null when it cannot be parsed."""
    return normalize_timestamp(timestamp_text(fields))


def _is_json_null(field: Column) -> Column:
    return field.isNotNull() & (field.getField("kind") == "null")


def _is_wrong_type(field: Column, kind: str) -> Column:
    k = field.getField("kind")
    return field.isNotNull() & (k != "null") & (k != kind)


def _too_long(field: Column, limit: int) -> Column:
    return (field.getField("kind") == "string") & (F.length(field.getField("text")) > limit)


def _int32(field: Column) -> Column:
    """The value as a 32-bit integer when it is one, else null."""
    text = field.getField("text")
    is_int = (field.getField("kind") == "number") & text.rlike(r"^-?[0-9]+$")
    value = F.when(is_int, text.try_cast("long"))
    return F.when(value.between(INT32_MIN, INT32_MAX), value.cast("int"))


def _bad_int(field: Column) -> Column:
    return field.isNotNull() & (field.getField("kind") != "null") & _int32(field).isNull()


def constraint_reason(fields: Column, limits: TextLimits = TextLimits()) -> Column:
    """The first staging constraint a record breaks, or null when it breaks none."""
    service, level = _f(fields, "service"), _f(fields, "level")
    endpoint, message = _f(fields, "endpoint"), _f(fields, "message")
    rules = [
        ("null_service", _is_json_null(service)),
        ("null_level", _is_json_null(level)),
        ("bad_type", _is_wrong_type(service, "string") | _is_wrong_type(level, "string")
         | _is_wrong_type(endpoint, "string") | _is_wrong_type(message, "string")),
        ("long_service", _too_long(service, limits.service)),
        ("long_level", _too_long(level, limits.level)),
        ("long_endpoint", _too_long(endpoint, limits.endpoint)),
        ("bad_response_time", _bad_int(_f(fields, "response_time_ms"))),
        ("bad_status_code", _bad_int(_f(fields, "status_code"))),
    ]
    out = None
    for reason, cond in rules:
        out = F.when(cond, F.lit(reason)) if out is None else out.when(cond, F.lit(reason))
    return out


def _string(field: Column) -> Column:
    return F.when(field.getField("kind") == "string", field.getField("text"))


def service_text(fields: Column) -> Column:
    """The ``service`` value when it is a JSON string, else null."""
    return _string(_f(fields, "service"))


def projected_fields(fields: Column, time: Column) -> list[Column]:
    """The seven typed staging fields of a record that breaks no constraint."""
    return [
        time.alias("timestamp"),
        _string(_f(fields, "service")).alias("service"),
        _string(_f(fields, "level")).alias("level"),
        _string(_f(fields, "endpoint")).alias("endpoint"),
        _int32(_f(fields, "response_time_ms")).alias("response_time_ms"),
        _int32(_f(fields, "status_code")).alias("status_code"),
        _string(_f(fields, "message")).alias("message"),
    ]
