"""From raw documents to training batches: drop bad documents, exact and near copies, mix
sources to their target shares, and pack what is left.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written before the
next one reads it. All but the last return the columns of `docs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logfold.llm.exact_copies import drop_copies
from logfold.llm.length_buckets import pack
from logfold.llm.near_copies import drop_near_copies
from logfold.llm.quality import keep_good
from logfold.llm.source_mix import sample
from logfold.llm.storage import read_table, stored
from logfold.llm.tokens import count_tokens, vocabulary_text


def drop_bad_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return keep_good(docs, read_table(spark, folder, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return sample(docs)


def pack_batches(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return pack(count_tokens(docs, vocabulary_text()))


STAGES = [
    ("quality classifier", drop_bad_documents),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_batches),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to `<folder>/documents.parquet`."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
