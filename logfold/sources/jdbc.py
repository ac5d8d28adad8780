"""Staging and rollups in an external relational database, through Spark's JDBC source.

Reading splits the table on its ``id`` column into ``num_partitions`` ranges,
so executors read in parallel; the bounds come from one small aggregate query
run by the database. Writing replaces a rollup table's contents inside the
database (truncate and insert in batches), so the table's definition, keys
and grants stay as the database owner declared them. The JDBC driver for the
database must be on the classpath of the driver and every executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from logfold import schemas


def read_staging(spark: SparkSession, url: str, table: str = "staging_logs",
                 properties: dict | None = None, num_partitions: int = 64) -> DataFrame:
    """Read a staging table in parallel ranges of ``id``, with the declared columns."""
    props = dict(properties or {})
    props.setdefault("preferTimestampNTZ", "true")
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {table}) AS id_bounds",
        properties=props,
    ).first()
    columns = [c for c in schemas.STAGING_COLUMNS if c != "log_date"]
    if bounds is None or bounds[0] is None:
        df = spark.createDataFrame([], ", ".join(schemas.STAGING_DDL.split(", ")[:-1]))
    else:
        df = spark.read.jdbc(
            url, table, column="id", lowerBound=int(bounds[0]),
            upperBound=int(bounds[1]) + 1, numPartitions=num_partitions,
            properties=props,
        )
    out = df.select(*columns)
    return out.withColumn("timestamp", F.col("timestamp").cast("timestamp_ntz")).withColumn(
        "ingestion_time", F.col("ingestion_time").cast("timestamp_ntz")
    ).withColumn("log_date", F.col("timestamp").cast("date"))


def write_rollup(rows: DataFrame, url: str, table: str, properties: dict | None = None,
                 batch_size: int = 10_000, num_partitions: int = 8) -> None:
    """Replace the contents of a rollup table in the database with ``rows``."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    props.setdefault("truncate", "true")
    props.setdefault("numPartitions", str(num_partitions))
    rows.coalesce(num_partitions).write.jdbc(url, table, mode="overwrite", properties=props)
