"""Table schemas, keys and column limits of the log warehouse.

Every table is declared here once, as a Spark DDL string, so readers never
infer a schema and writers always produce the declared column order.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import types as T

# Staging rows as loaded; log_date is the derived partition column.
STAGING_DDL = (
    "id bigint, timestamp timestamp_ntz, service string, level string, "
    "endpoint string, response_time_ms int, status_code int, message string, "
    "ingestion_time timestamp_ntz, log_date date"
)
STAGING_COLUMNS = [
    "id", "timestamp", "service", "level", "endpoint", "response_time_ms",
    "status_code", "message", "ingestion_time", "log_date",
]
# The seven fields a log record contributes to staging.
RECORD_FIELDS = [
    "timestamp", "service", "level", "endpoint", "response_time_ms",
    "status_code", "message",
]
# Keys a record must carry to be considered at all.
REQUIRED_KEYS = ["timestamp", "service", "level"]

ERRORS_DDL = "log_date date, service string, error_count bigint"
ERRORS_KEYS = ["log_date", "service"]

LATENCY_DDL = (
    "endpoint string, avg_response_time_ms double, request_count bigint, "
    "last_updated timestamp_ntz"
)
LATENCY_KEYS = ["endpoint"]

HEALTH_DDL = (
    "service string, log_date date, total_requests bigint, error_count bigint, "
    "success_count bigint, avg_response_time_ms double"
)
HEALTH_KEYS = ["service", "log_date"]

INCIDENTS_DDL = (
    "service string, started_at timestamp_ntz, ended_at timestamp_ntz, "
    "error_count bigint, endpoints bigint"
)
INCIDENTS_KEYS = ["service", "started_at"]

RAW_FILES_DDL = "file_id bigint, path string, body string, received_at timestamp_ntz"
LOAD_REQUESTS_DDL = "request_id bigint, path string, requested_at timestamp_ntz"
LOG_STREAM_DDL = (
    "shard int, seq bigint, arrived_at timestamp_ntz, producer string, payload string"
)

# Declared column limits of the staging table (characters, not bytes).
MAX_SERVICE_CHARS = 50
MAX_LEVEL_CHARS = 10
MAX_ENDPOINT_CHARS = 100


class TextLimits(NamedTuple):
    """The longest texts, in characters, that a record may have."""

    service: int = MAX_SERVICE_CHARS
    level: int = MAX_LEVEL_CHARS
    endpoint: int = MAX_ENDPOINT_CHARS


INT32_MIN = -2147483648
INT32_MAX = 2147483647

# The level that counts as an error, compared exactly.
ERROR_LEVEL = "ERROR"
# Levels that count as a success whatever the status code.
SUCCESS_LEVELS = ["INFO", "DEBUG"]
# Status codes that count as a success whatever the level (inclusive).
SUCCESS_STATUS_MIN = 200
SUCCESS_STATUS_MAX = 299

ROLLUP_DDL = {
    "daily_error_counts": ERRORS_DDL,
    "endpoint_latency": LATENCY_DDL,
    "service_health": HEALTH_DDL,
    "error_incidents": INCIDENTS_DDL,
}
ROLLUP_KEYS = {
    "daily_error_counts": ERRORS_KEYS,
    "endpoint_latency": LATENCY_KEYS,
    "service_health": HEALTH_KEYS,
    "error_incidents": INCIDENTS_KEYS,
}


def struct_of(ddl: str) -> T.StructType:
    """Parse a DDL column list into a StructType."""
    return T._parse_datatype_string(ddl)


def columns_of(ddl: str) -> list[str]:
    return [f.name for f in struct_of(ddl).fields]
