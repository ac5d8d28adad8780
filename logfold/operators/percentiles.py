"""Latency percentiles over any range of days, from stored daily sketches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

#: Sketch size; the rank of a percentile is off by less than half a percentage point.
SKETCH_SIZE = 2000
PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def latency_sketches(staging: DataFrame, *by: str) -> DataFrame:
    """A quantile sketch of the response times of each endpoint and day, which takes some
    kilobytes however many requests there were."""
    timed = staging.where("endpoint IS NOT NULL AND response_time_ms IS NOT NULL")
    return timed.groupBy(*by, "log_date", "endpoint").agg(
        F.count("*").alias("requests"),
        F.kll_sketch_agg_bigint(F.col("response_time_ms").cast("bigint"), SKETCH_SIZE).alias("sketch"))


def latency_percentiles(sketches: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Each endpoint's requests, median, 95th and 99th percentile from `start` to `end`."""
    merged = (sketches.where(F.col("log_date").between(F.lit(start), F.lit(end))).groupBy("endpoint")
              .agg(F.sum("requests").alias("requests"), F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch")))
    return merged.select("endpoint", "requests", *(
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(share)).cast("int").alias(name)
        for name, share in PERCENTILES.items()))
