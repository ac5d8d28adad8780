"""Batches of documents of similar length, padded as little as possible.

The histogram of all token counts decides the buckets: dynamic programming picks the
padded lengths that waste the fewest tokens. Within each bucket, documents are numbered
in a seeded random order and cut into batches that fill a token budget.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from logfold.llm.storage import read_table, stored
from logfold.llm.tokens import count_tokens, vocabulary_text

BUCKETS = 16
BATCH_TOKENS = 32_768
MULTIPLE = 8
ROWS_PER_SHARE = 100_000


def best_lengths(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """The at most `buckets` padded lengths, ascending, that minimise total padding.

    `least[k, j]` is the smallest padded size of the `j` shortest lengths in `k` buckets."""
    order = np.argsort(lengths)
    lengths, counts = np.asarray(lengths, float)[order], np.asarray(counts, float)[order]
    m, before = len(lengths), np.concatenate([[0], np.cumsum(counts)])
    buckets = min(buckets, m)
    least = np.full((buckets + 1, m + 1), np.inf)
    least[0, 0] = 0
    cut = np.zeros((buckets + 1, m + 1), int)
    for j in range(1, m + 1):
        sizes = least[:-1, :j] + lengths[j - 1] * (before[j] - before[:j])
        cut[1:, j] = sizes.argmin(axis=1)
        least[1:, j] = sizes.min(axis=1)
    found, j = [], m
    for k in range(buckets, 0, -1):
        found.append(int(lengths[j - 1]))
        j = cut[k, j]
    return found[::-1]


def pack(sizes: DataFrame, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS,
         multiple: int = MULTIPLE, seed: int = 0) -> DataFrame:
    """Assign rows of (doc_id, n_tokens) to batches: doc_id, n_tokens, bucket,
    padded_length, batch, slot.

    Lengths are padded to a multiple of `multiple`, so the histogram has at most
    `batch_tokens / multiple` entries. `bucket`, `batch` and `slot` count from 0, batches
    within their bucket; padded_length times the rows of a batch never exceeds
    `batch_tokens`. A document longer than that is kept whole: it fills a batch of its own
    in the last bucket, padded to its own length. Null counts are taken as 0; repeated
    rows each get a place."""
    rows = stored(sizes.select("doc_id", F.coalesce("n_tokens", F.lit(0)).alias("n_tokens")).withColumns({
        "padded": F.greatest(F.ceil(F.col("n_tokens") / multiple), F.lit(1)) * multiple,
        "draw": F.xxhash64("doc_id", F.monotonically_increasing_id(), F.lit(seed))}), "lengths")
    histogram = rows.where(F.col("padded") <= batch_tokens).groupBy("padded").count().toPandas()
    lengths = best_lengths(histogram["padded"].to_numpy(), histogram["count"].to_numpy(), buckets)

    bucket, padded = F.lit(len(lengths)), F.col("padded")
    for i, length in reversed(list(enumerate(lengths))):
        bucket = F.when(F.col("padded") <= length, i).otherwise(bucket)
        padded = F.when(F.col("padded") <= length, length).otherwise(padded)
    shares = math.ceil(max(1, rows.count()) / ROWS_PER_SHARE)
    placed = rows.select("doc_id", "n_tokens", "draw", bucket.alias("bucket"),
                         padded.cast("long").alias("padded_length"),
                         F.pmod("draw", F.lit(shares)).alias("share"))
    # A bucket may hold most rows: each of its shares is numbered alone, from where the one before ends.
    earlier = Window.partitionBy("bucket").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("bucket", "share").count().select(
        "bucket", "share", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"))
    number = F.row_number().over(Window.partitionBy("bucket", "share").orderBy("draw", "doc_id")) - 1
    room = F.greatest(F.floor(F.lit(batch_tokens) / F.col("padded_length")), F.lit(1))
    return (placed.withColumn("number", number).join(starts, ["bucket", "share"])
            .withColumn("number", F.col("number") + F.col("start"))
            .select("doc_id", "n_tokens", "bucket", "padded_length",
                    F.floor(F.col("number") / room).alias("batch"), (F.col("number") % room).alias("slot")))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    return pack(count_tokens(read_table(spark, folder, "documents"), vocabulary_text()))
