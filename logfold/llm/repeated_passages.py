"""Remove passages that an earlier document already holds.

A byte goes when it lies in a run of 50 bytes that also starts in a document with a smaller
doc_id. Every run of 50 bytes contains an anchor, the 26 bytes with the smallest hash, so
equal runs have equal anchors. Neighbouring runs with one anchor make a span. Spans that
occur in an earlier document are removed as a whole; that settles the inside of a repeated
passage with a row for about every 13 bytes. Where an anchor has different spans around it,
at the edges of passages, the first document with each span sends all its single runs, and
those are compared.

A passage may stand in very many documents. Rows that a document of the same batch already
proves repeated are marked where they are made and spread over all tasks, so only one
document of each batch speaks for a passage where it is compared with the others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import ArrayType, LongType

from logfold.llm.id_ranges import NO_ID, id_key
from logfold.llm.storage import read_table, stored

RUN = 50
ANCHOR = 26
BASE = 0x9E3779B97F4A7C15
BYTES = np.random.default_rng(5).integers(0, 2**64, 256, np.uint64, endpoint=False)
LONGEST = 32
#: Lists of runs are broadcast up to this size in memory; beyond it, texts are shuffled.
BROADCAST_BYTES = 2**20
RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def joined(left: np.ndarray, right: np.ndarray, n_left: int, n_right: int) -> np.ndarray:
    """Hashes of n_left + n_right bytes from those of the first and the last ones."""
    right = right[n_left:]
    return left[:len(right)] * np.uint64(pow(BASE, n_right, 2**64)) + right


def run_hashes(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """For each run of 50 bytes its hash and its anchor's hash."""
    one = BYTES[np.frombuffer(raw, np.uint8)]
    two = joined(one, one, 1, 1)
    four = joined(two, two, 2, 2)
    eight = joined(four, four, 4, 4)
    n24 = joined(joined(eight, eight, 8, 8), eight, 16, 8)
    n26 = joined(n24, two, 24, 2)
    least = mixed(n26)
    for step in (1, 2, 4, 8, RUN - ANCHOR + 1 - 16):
        least = np.minimum(least[:-step], least[step:])
    return mixed(joined(n26, n24, 26, 24)), least


def spans(raw: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A key for each span, its first run and its number of further runs. The upper half
    of a key tells the anchor and the lower half the span's bytes."""
    if len(raw) < RUN:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    runs, anchors = run_hashes(raw)
    starts = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
    sizes = np.diff(np.append(starts, len(runs)))
    if sizes.max() > LONGEST:  # text that repeats itself
        pieces = -(-sizes // LONGEST)
        first = np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts = np.repeat(starts, pieces) + (np.arange(pieces.sum()) - first) * LONGEST
        sizes = np.diff(np.append(starts, len(runs)))
    more = sizes - 1
    whole = mixed(runs[starts] * np.uint64(3) + runs[starts + more] * np.uint64(BASE) + more.astype(np.uint64))
    key = (anchors[starts] << np.uint64(32)) ^ (whole >> np.uint64(32))
    return key.view(np.int64), starts, more


def merged(ranges: np.ndarray) -> np.ndarray:
    """Sorted ranges (rows of first and last) without overlaps or gaps of nothing."""
    if not len(ranges):
        return ranges.reshape(0, 2)
    ranges = ranges[np.argsort(ranges[:, 0], kind="stable")]
    last = np.maximum.accumulate(ranges[:, 1])
    new = np.concatenate([[True], ranges[1:, 0] > last[:-1] + 1])
    return np.stack([ranges[new, 0], last[np.append(np.flatnonzero(new)[1:] - 1, len(ranges) - 1)]], axis=1)


@F.arrow_udf(ArrayType(LongType()))
def merge_places(places: pa.Array) -> pa.Array:
    """Places (first run * LONGEST + further runs) as merged ranges of runs, one after another."""
    lists = [np.array(x, np.int64) for x in places.to_pylist()]
    return pa.array([merged(np.stack([x // LONGEST, x // LONGEST + x % LONGEST], axis=1)).ravel() for x in lists],
                    pa.list_(pa.int64()))


def repeated_here(key: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Whether a smaller doc has the same key in these arrays."""
    order = np.lexsort((doc, key))
    keys, docs = key[order], doc[order]
    new = np.append(True, keys[1:] != keys[:-1])[:len(keys)]
    late = np.zeros(len(keys), bool)
    late[order] = docs > docs[new][np.cumsum(new) - 1]
    return late


#: Whether `emit` marked a row, and its place without the mark.
MARKED = "place < 0"
PLACE = "greatest(place, ~place)"


def compared_by(column: Column) -> Column:
    """`column`, but for marked rows, which need no comparing, a value of their own."""
    return F.when(F.expr(MARKED), F.xxhash64("doc", "place")).otherwise(column)


def emit(docs: DataFrame, ranges: bool) -> DataFrame:
    """key, doc and place of all spans, or of the single runs in the `runs` of each row.

    The place is inverted, and so negative, where an earlier document of the batch has the key."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                keys, places, docs_, ids = [], [], [], part.column(0).to_pylist()
                for i, text in enumerate(part.column(1).cast(pa.binary()).to_pylist()):
                    if ranges:
                        at = np.concatenate([np.arange(a, b + 1) for a, b in
                                             np.array(part.column(2)[i].as_py()).reshape(-1, 2)])
                        key, more = run_hashes(text)[0][at].view(np.int64), 0
                    else:
                        key, at, more = spans(text or b"")
                    keys.append(key)
                    places.append(at * LONGEST + more)
                    docs_.append(np.full(len(key), ids[i], np.int64))
                key, doc, place = (np.concatenate(x) for x in (keys, docs_, places))
                place = np.where(repeated_here(key, doc), ~place, place)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (key, doc, place)], ["key", "doc", "place"])

    return docs.mapInArrow(read, "key long, doc long, place long")


def with_runs(docs: DataFrame, runs: DataFrame, how: str) -> DataFrame:
    """Join texts with lists of runs, which grow with the texts.

    Shuffled lists are hashed, since sorting would spill the texts."""
    n_bytes = runs.agg(F.sum(40 + 8 * F.size("runs"))).first()[0] or 0
    return docs.join(runs.hint("broadcast" if n_bytes <= BROADCAST_BYTES else "shuffle_hash"), "doc", how)


def removed_runs(docs: DataFrame) -> DataFrame:
    """doc and `runs`, the merged ranges of its runs that an earlier document holds."""
    by_anchor, by_key = Window.partitionBy("anchor"), Window.partitionBy("anchor", "key")
    judged = (emit(docs, False).withColumn("anchor", compared_by(F.shiftright("key", 32)))
              .withColumns({"first": F.min("doc").over(by_key), "some": F.min("key").over(by_anchor),
                            "other": F.max("key").over(by_anchor), "from": F.min("doc").over(by_anchor),
                            "to": F.max("doc").over(by_anchor)})
              .withColumn("gone", F.expr(MARKED) | (F.col("first") < F.col("doc")))
              .where("gone OR (some <> other AND from <> to)"))
    ranges = stored(judged.groupBy("doc", "gone")
                    .agg(merge_places(F.collect_list(F.expr(PLACE))).alias("runs")), "ranges")
    edges = with_runs(docs, ranges.where("NOT gone").select("doc", "runs"), "inner").select("doc", "text", "runs")
    first = F.min("doc").over(Window.partitionBy("run"))
    late = (emit(edges, True).withColumn("run", compared_by(F.col("key"))).withColumn("first", first)
            .where(F.expr(MARKED) | (F.col("first") < F.col("doc"))).groupBy("doc")
            .agg(merge_places(F.collect_list(F.expr(PLACE))).alias("runs")))
    both = ranges.where("gone").select("doc", "runs").unionByName(late)
    return stored(both.groupBy("doc").agg(F.flatten(F.collect_list("runs")).alias("runs")), "removed-runs")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """One row per row of `docs`: doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept.

    Runs are judged on the texts as given, in UTF-8; `kept` holds the bytes that stay. A
    null text is empty. A null doc_id counts as the smallest; rows that repeat an id
    should have the same text, since what is removed from one is removed from all."""
    keyed = docs.select(id_key().alias("doc"), F.coalesce("text", F.lit("")).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, runs in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist(),
                                       batch.column(2).to_pylist()):
                ranges = np.array(runs or [], np.int64).reshape(-1, 2) + [0, RUN - 1]
                ranges = np.minimum(merged(ranges), len(text) - 1)
                edges = [0, *(ranges + [0, 1]).ravel().tolist(), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append((None if doc == NO_ID else doc, len(text), len(text) - len(kept), len(ranges),
                             hashlib.sha256(kept).hexdigest(), kept))
            kinds = [pa.int64()] * 4 + [pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(zip(*rows), kinds)],
                                             [c.split()[0] for c in RESULT.split(", ")] + ["kept"])

    return with_runs(keyed, removed_runs(keyed), "left").select("doc", "text", "runs").mapInArrow(
        cut, RESULT + ", kept binary")


def repeats_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    return remove_repeats(read_table(spark, folder, "documents")).drop("kept")
