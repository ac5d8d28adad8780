"""Token ids in binary files that are read by document key in constant time.

Documents are encoded in ascending order of doc_id and written to files of a bounded size.
A file holds, as little-endian arrays:

    header       8 unsigned 64-bit: magic, documents, keys, ids, levels, words, bytes an id, 0
    ids          unsigned, of 2 bytes if all of them fit and else 4, all documents one after another
    (padding to a multiple of 8 bytes)
    ends         unsigned 64-bit, where each document's ids end
    sizes        unsigned 64-bit, bits in each level of the hash index
    bits         unsigned 64-bit, the levels' bits
    ranks        unsigned 64-bit, set bits before each word of `bits`
    first, rows, fingerprint   unsigned 32-bit for each key: its first document, how many
                 documents share it, and a check value that exposes absent keys

The index is a minimal perfect hash: each level hashes the keys that are left to a bit
array and sets the bits that only one key hits. The number of set bits before a key's bit
is its place in `first`, `rows` and `fingerprint`. Keys themselves aren't stored.
"""

from __future__ import annotations

import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from logfold.llm.id_ranges import NO_ID, IdRanges, id_key
from logfold.llm.storage import new_folder, read_table, stored
from logfold.llm.tokens import encoder, vocabulary_text

MAGIC = int.from_bytes(b"TOKENIDX", "little")
END = 0
FILES = "file string, first_key long, n_docs long, n_ids long"


def hashed(keys: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit mix of unsigned 64-bit keys, another one for each seed."""
    x = keys + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Maps each of n distinct keys to another number from 0 to n - 1."""

    def __init__(self, sizes: np.ndarray, bits: np.ndarray, ranks: np.ndarray):
        self.sizes, self.bits, self.ranks = sizes, bits, ranks

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        sizes, levels, left = [], [], keys.astype(np.uint64)
        while len(left):
            size = -(-2 * len(left) // 64) * 64
            at = (hashed(left, len(sizes)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            sizes.append(size)
            levels.append(np.packbits(alone, bitorder="little"))
            left = left[~alone[at]]
        flat = np.concatenate([np.zeros(0, np.uint8), *levels])
        ones = np.unpackbits(flat).reshape(-1, 64).sum(axis=1, dtype=np.uint64)
        return cls(np.array(sizes, np.uint64), flat.view("<u8"), np.cumsum(ones, dtype=np.uint64) - ones)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number; an absent key gets -1 or the number of some other key."""
        keys, found, start = keys.astype(np.uint64), np.full(len(keys), -1, np.int64), 0
        open_ = np.arange(len(keys))
        for level, size in enumerate(self.sizes):
            at = hashed(keys[open_], level) % size + np.uint64(start)
            word, bit = (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
            there = (self.bits[word] >> bit) & np.uint64(1) == 1
            below = self.bits[word] & ((np.uint64(1) << bit) - np.uint64(1))
            rank = self.ranks[word] + np.bitwise_count(below)
            found[open_[there]] = rank[there].astype(np.int64)
            open_, start = open_[~there], start + int(size)
        return found


def write_file(path: str, keys: np.ndarray, texts_ids: list[bytes]) -> None:
    """One file of documents, whose keys ascend; documents with equal keys are neighbours."""
    distinct, first, rows = np.unique(keys, return_index=True, return_counts=True)
    index = PerfectHash.of(distinct.view(np.uint64))
    place = index.find(distinct.view(np.uint64))
    table = np.zeros((3, len(distinct)), "<u4")
    table[:, place] = [first, rows, hashed(distinct.view(np.uint64), 1000) >> np.uint64(32)]
    ids = np.frombuffer(b"".join(texts_ids), "<u4")
    width = 2 if ids.max(initial=0) < 2**16 else 4
    payload = ids.astype(f"<u{width}").tobytes()
    ends = np.cumsum([len(x) // 4 for x in texts_ids]).astype("<u8")
    header = [MAGIC, len(keys), len(distinct), len(ids), len(index.sizes), len(index.bits), width, 0]
    system, name = fs.FileSystem.from_uri(path)
    with system.open_output_stream(name) as out:
        for part in (np.array(header, "<u8"), payload, b"\0" * (-len(payload) % 8), ends,
                     index.sizes, index.bits, index.ranks, table):
            out.write(part if isinstance(part, bytes) else part.tobytes())


class TokenFile:
    """Reads a file's index once, and then only the ids asked for."""

    def __init__(self, path: str):
        system, name = fs.FileSystem.from_uri(path)
        self.file = system.open_input_file(name)
        head = np.frombuffer(self.file.read_at(64, 0), "<u8").astype(np.int64)
        if head[0] != MAGIC:
            raise ValueError(f"{path} is no token file")
        _, docs, keys, self.n_ids, levels, words, self.width = (int(x) for x in head[:7])
        start = 64 + -(-self.n_ids * self.width // 8) * 8
        parts = np.cumsum([0, docs, levels, words, words])
        numbers = np.frombuffer(self.file.read_at(int(parts[-1]) * 8, start), "<u8")
        self.ends, sizes, bits, ranks = (numbers[a:b] for a, b in zip(parts, parts[1:]))
        self.index = PerfectHash(sizes, bits, ranks)
        self.table = np.frombuffer(self.file.read_at(12 * keys, start + int(parts[-1]) * 8), "<u4").reshape(3, keys)

    def documents(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each key its first document and the number of its documents, 0 if it is absent."""
        place = self.index.find(keys.view(np.uint64))
        if not self.table.size:
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
        first, rows, check = self.table[:, np.maximum(place, 0)].astype(np.int64)
        right = (place >= 0) & (check == (hashed(keys.view(np.uint64), 1000) >> np.uint64(32)).astype(np.int64))
        return first, np.where(right, rows, 0)

    def ids(self, document: int) -> tuple[int, bytes]:
        """Where a document's ids start in the file, and the ids in 4 bytes each."""
        start = int(self.ends[document - 1]) if document else 0
        stored = self.file.read_at((int(self.ends[document]) - start) * self.width, 64 + start * self.width)
        return start, np.frombuffer(stored, f"<u{self.width}").astype("<u4").tobytes()


def write_tokens(docs: DataFrame, vocabulary: str, folder: str) -> DataFrame:
    """Write all documents' token ids, each with the end id 0 after it, to files in
    `folder`, and return the list of files: file, first_key, n_docs, n_ids.

    `folder` must be one that every executor can write to. A null text has no ids but the
    end; a null doc_id comes first and can be looked up as null. A task that is run again
    writes a new file, and only files in the list count."""
    ranges = IdRanges.of(docs)

    def write(table: pa.Table) -> pa.Table:
        table = table.sort_by([("key", "ascending"), ("text", "ascending")])
        keys, encode = table["key"].to_numpy(), encoder(vocabulary).encode
        end = END.to_bytes(4, "little")
        ids = [encode(text) + end for chunk in table["text"].chunks for text in chunk.to_pylist()]
        path = f"{folder}/ids-{uuid.uuid4().hex}.bin"
        write_file(path, keys, ids)
        return pa.table({"file": [path], "first_key": [int(keys[0])], "n_docs": [len(ids)],
                         "n_ids": [sum(map(len, ids)) // 4]})

    system, name = fs.FileSystem.from_uri(folder)
    system.create_dir(name)
    return stored(docs.select(id_key().alias("key"), F.coalesce("text", F.lit("")).alias("text"))
                  .withColumn("range", ranges.number(F.col("key")))
                  .groupBy("range").applyInArrow(write, FILES), "token-files")


def read_tokens(files: DataFrame, wanted: DataFrame) -> DataFrame:
    """Look up the `doc_id` of each row of `wanted`: doc_id, start, n_tokens, ids_crc32,
    file. `start` counts the ids of all documents before it, in all files.

    An id that several documents share gives a row for each of them, however often it is
    asked for; an absent id gives none."""
    before = Window.orderBy("first_key").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("first_key", "file", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("before"))
    ranges = IdRanges([r["first_key"] for r in files.select("first_key").collect()])  # one for each file
    numbered = files.withColumn("range", ranges.number(F.col("first_key")))

    def look_up(table: pa.Table) -> pa.Table:
        keys = np.unique(table["key"].to_numpy())
        path, start = table["file"][0].as_py(), table["before"][0].as_py()
        tokens, rows = TokenFile(path), []
        for key, first, n in zip(keys.tolist(), *tokens.documents(keys)):
            for document in range(first, first + n):
                at, ids = tokens.ids(document)
                rows.append((None if key == NO_ID else key, start + at, len(ids) // 4, zlib.crc32(ids), path))
        columns = [list(c) for c in zip(*rows)] or [[]] * 5
        kinds = [pa.int64()] * 4 + [pa.string()]
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)],
                        names=["doc_id", "start", "n_tokens", "ids_crc32", "file"])

    return (wanted.select(id_key().alias("key")).withColumn("range", ranges.number(F.col("key")))
            .join(F.broadcast(numbered), "range").groupBy("range")
            .applyInArrow(look_up, "doc_id long, start long, n_tokens long, ids_crc32 long, file string"))


def tokens_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_table(spark, folder, "documents")
    return read_tokens(write_tokens(docs, vocabulary_text(), new_folder(spark, "tokens")), docs)
