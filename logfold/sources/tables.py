"""Reading the log tables from a folder of Parquet tables, with declared schemas.

A folder holds one Parquet table per name (``<folder>/<name>.parquet``):
``raw_log_files``, ``load_requests``, ``log_stream``, ``staging_logs`` and the
stored rollups ``rollup_errors``, ``rollup_latency`` and ``rollup_health``.
Schemas are never inferred; timestamps are wall-clock ``timestamp_ntz``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from logfold import schemas

STAGING_SOURCE_DDL = ", ".join(schemas.STAGING_DDL.split(", ")[:-1])

TABLE_DDL = {
    "raw_log_files": schemas.RAW_FILES_DDL,
    "load_requests": schemas.LOAD_REQUESTS_DDL,
    "log_stream": schemas.LOG_STREAM_DDL,
    "staging_logs": STAGING_SOURCE_DDL,
    "rollup_errors": schemas.ERRORS_DDL,
    "rollup_latency": schemas.LATENCY_DDL,
    "rollup_health": schemas.HEALTH_DDL,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the folder, read with its declared schema."""
    return spark.read.schema(TABLE_DDL[name]).parquet(table_path(folder, name))


def read_staging(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's staging rows, with ``log_date`` derived from ``timestamp``."""
    df = read_table(spark, folder, "staging_logs")
    return df.withColumn("log_date", F.col("timestamp").cast("date"))
