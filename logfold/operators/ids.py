"""Surrogate ids and load times for rows entering staging.

Ids continue the staging table's ids and increase in (request, position)
order. They are computed without a global sort of the rows: each request gets a
block of ids, as many as its largest position needs, and a row's id is its block's
start plus its array position. Only the requests, one small row each, are sorted.
Ids have gaps where elements were skipped, which the table allows.

For rows with no natural order (stream messages), :func:`dense_ids` assigns
consecutive ids from per-partition counts, as ``zipWithIndex`` does.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from logfold.operators.joins import join_small


def stamp_rows(records: DataFrame, max_id: int, now: dt.datetime,
               order_col: str = "request_id", position_col: str = "position") -> DataFrame:
    """Add ``id`` (above ``max_id``, increasing in (order_col, position) order),
    ``ingestion_time`` (= ``now``) and ``log_date`` to staging records."""
    earlier = Window.orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    blocks = records.groupBy(order_col).agg((F.max(position_col) + 1).alias("_size")).select(
        order_col, F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_start")).checkpoint()
    records = join_small(records, blocks, order_col)
    ids = (F.lit(int(max_id) + 1) + F.col("_start") + F.col(position_col)).cast("bigint")
    return (
        records.withColumn("id", ids)
        .withColumn("ingestion_time", F.lit(now).cast("timestamp_ntz"))
        .withColumn("log_date", F.col("timestamp").cast("date"))
        .drop("_start")
    )


def dense_ids(rows: DataFrame, max_id: int) -> DataFrame:
    """Add consecutive ids ``max_id + 1 ..`` to a persisted or checkpointed DataFrame.

    Counts rows per partition (one small row per partition reaches the
    driver), turns the counts into offsets, and numbers rows within each
    partition from ``monotonically_increasing_id``. ``rows`` must evaluate the
    same way twice, so persist or checkpoint it first.
    """
    tagged = rows.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mono", F.monotonically_increasing_id()
    )
    counts = sorted(
        (r[0], r[1]) for r in tagged.groupBy("_pid").count().collect()
    )
    offsets, running = [], int(max_id) + 1
    for pid, n in counts:
        offsets.append((pid, running))
        running += n
    spark = rows.sparkSession
    starts = F.broadcast(spark.createDataFrame(offsets, "_pid int, _start bigint"))
    local = F.col("_mono") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (
        tagged.join(starts, "_pid", "left")
        .withColumn("id", (F.col("_start") + local).cast("bigint"))
        .drop("_pid", "_mono", "_start")
    )
