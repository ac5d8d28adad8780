"""Exact duplicates, with very frequent texts resolved before the shuffle.

Each text becomes a SHA-256 digest. A Misra-Gries pass over the digests nominates
those that may make up a noticeable share of all rows, an exact count verifies them,
and their few winners are broadcast, so rows of a huge group never meet in one task.
All other digests take an ordinary shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from logfold.llm.storage import free_name, read_table, stored
from logfold.operators.joins import join_small

SHARE = 0.001


def fold_case(text: Column) -> Column:
    """Lower-case A-Z only. `lower` does just that to a text without other letters."""
    text = F.coalesce(text, F.lit(""))
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def frequent_values(df: DataFrame, column: str, share: float) -> DataFrame:
    """Values of a binary column that may hold at least `share` of all rows: every such
    value is returned, and at most 2 / share values are.

    Each task keeps Misra-Gries counters, which fall short of the true counts by less
    than half of `share` of the rows it read; so do their sums over all tasks."""
    counters = int(np.ceil(2 / share))

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: dict[bytes, int] = {}
        for batch in batches:
            for pair in batch.column(0).value_counts().to_pylist():
                kept[pair["values"]] = kept.get(pair["values"], 0) + pair["counts"]
            if len(kept) > counters:
                spent = np.partition(np.fromiter(kept.values(), np.int64), -counters - 1)[-counters - 1]
                kept = {value: int(n - spent) for value, n in kept.items() if n > spent}
        yield pa.RecordBatch.from_arrays(
            [pa.array(kept.keys(), pa.binary()), pa.array(kept.values(), pa.int64())], [column, "n"])

    least = df.count() * share / 2
    return (df.select(column).mapInArrow(summarize, f"{column} binary, n long")
            .groupBy(column).agg(F.sum("n").alias("n")).where(F.col("n") >= least).select(column))


def find_copies(docs: DataFrame, share: float = SHARE) -> DataFrame:
    """One row per row of `docs`: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are identical after lower-casing A-Z; null counts as
    empty. Of equal texts the row with the largest doc_id stays (null ids come last;
    of rows that repeat an id, one stays). No other column of `docs` is read."""
    rows = stored(docs.select(
        "doc_id", F.monotonically_increasing_id().alias("row"),
        F.unhex(F.sha2(fold_case(F.col("text")).cast("binary"), 256)).alias("digest")), "digests")
    winner = [F.count("*").alias("group_size"), F.max(F.struct("doc_id", "row")).alias("keep")]
    nominated = frequent_values(rows, "digest", share)
    heavy = stored(rows.join(F.broadcast(nominated), "digest").groupBy("digest").agg(*winner)
                   .where(F.col("group_size") >= rows.count() * share), "frequent-digests")
    light = rows.join(F.broadcast(heavy), "digest", "left_anti")
    judged = rows.join(F.broadcast(heavy), "digest").unionByName(
        light.join(light.groupBy("digest").agg(*winner), "digest"))
    return judged.select("doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
                         (F.col("row") == F.col("keep.row")).alias("kept"),
                         F.lower(F.hex("digest")).alias("text_sha256"))


def drop_copies(docs: DataFrame, share: float = SHARE) -> DataFrame:
    """`docs` without the rows that `find_copies` drops, with all their columns.

    Null and empty texts are copies of each other. Of rows equal in id and text one stays."""
    no_id, key, digest = (free_name(docs, name) for name in ("no_id", "id_key", "digest"))
    ids = {key: F.coalesce("doc_id", F.lit(-1)), no_id: F.col("doc_id").isNull()}
    judged = find_copies(docs, share).withColumns(ids).groupBy(key, no_id, F.unhex("text_sha256").alias(digest))
    judged = stored(judged.agg(F.max("kept").alias("stays"), F.count("*").alias("n")), "judged")
    marked = docs.withColumns(ids | {digest: F.unhex(F.sha2(fold_case(F.col("text")).cast("binary"), 256))})
    place = [key, no_id, digest]
    single = join_small(marked, judged.where("NOT stays OR n > 1").select(place), place, "left_anti")
    repeated = join_small(marked, judged.where("stays AND n > 1").select(place), place, "left_semi")
    return single.unionByName(repeated.dropDuplicates(place)).select(docs.columns)


def copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    return find_copies(read_table(spark, folder, "documents"))
