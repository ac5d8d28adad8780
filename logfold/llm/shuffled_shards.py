"""A random order of all documents, cut into shards of equal row counts.

Pass one scatters the documents into buckets that fit in memory, by a seeded hash, with a
task for each. Pass two applies a Fisher-Yates shuffle to each bucket and writes it. Bucket
after bucket, that is a uniformly random order of the whole table, and shards are equal
slices of it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from logfold.llm.storage import free_name, new_folder, read_table

SHARDS = 16
BUCKET_BYTES = 48 * 2**20


def write_shuffled(docs: DataFrame, path: str, shards: int = SHARDS, seed: int = 0,
                   bucket_bytes: int = BUCKET_BYTES) -> None:
    """Write `docs` to `path` as Parquet, one folder for each value of `shard`, with a
    gapless `slot` from 0 in each shard; the row counts of shards differ by one at most.

    The order depends on the seed and the rows, not on how they are stored. Columns of
    `docs` named shard or slot are replaced; a null text has no bytes."""
    docs = docs.drop("shard", "slot")
    number, start = free_name(docs, "bucket"), free_name(docs, "start")
    n_bytes, n_rows = docs.agg(F.sum(F.octet_length("text")), F.count("*")).first()
    buckets = math.ceil(max(1, n_bytes or 0) / bucket_bytes)
    bucket = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(buckets)).cast("int")
    earlier = Window.orderBy(number).rowsBetween(Window.unboundedPreceding, -1)
    starts = docs.groupBy(bucket.alias(number)).count().select(  # a row for each bucket
        number, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias(start))

    def shuffle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [batch for batch in batches if len(batch)]
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        key, first_place = table[number][0].as_py(), table[start][0].as_py()
        table = table.drop_columns([number, start])
        table = table.take(np.lexsort([pc.rank(table[c], "ascending", tiebreaker="dense").to_numpy()
                                       for c in ("text", "doc_id")]))
        table = table.take(np.random.default_rng([seed, key]).permutation(len(table)))
        place = np.arange(first_place, first_place + len(table))
        shard = place * shards // n_rows
        first = -(-shard * n_rows // shards)
        table = table.append_column("shard", pa.array(shard)).append_column("slot", pa.array(place - first))
        yield from table.to_batches(max_chunksize=10_000)

    schema = StructType([*docs.schema.fields, StructField("shard", LongType()), StructField("slot", LongType())])
    (docs.withColumn(number, bucket).join(F.broadcast(starts), number).repartitionById(buckets, F.col(number))
     .mapInArrow(shuffle, schema).write.partitionBy("shard").parquet(path))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where the written shards hold each document, and what they hold of it."""
    docs = read_table(spark, folder, "documents").drop("shard", "slot")
    path = new_folder(spark, "shards")
    write_shuffled(docs, path)
    return spark.read.schema(StructType([*docs.schema.fields, StructField("slot", LongType()),
                                         StructField("shard", LongType())])).parquet(path).select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), F.col("shard").cast("int"), "slot",
        F.lit(None).cast("int").alias("grown_shard"))
