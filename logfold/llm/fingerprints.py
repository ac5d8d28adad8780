"""Fingerprints that add up: the sum of vectors hashed from a text's paragraphs.

A fingerprint has two parts, both sums modulo powers of two. The first adds a wide vector
for each paragraph, so two texts agree in it when they hold the same paragraphs in any
order. The second adds 1 or -1 to one of many counters for each run of 16 characters, and
the cosine between the counters of two texts estimates the cosine between their counts of
runs, whatever the length of the texts. Short paragraphs also count runs of 4 characters,
since half of a short text has few runs of 16. Adding a paragraph adds its vector, and deleting one
subtracts it; the rest of the text isn't needed.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from logfold.llm.id_ranges import IdRanges, id_key
from logfold.llm.storage import read_table

LETTER = re.compile(r"\w")
LANES = 8
COUNTERS = 256
RUN = 16
#: Paragraphs of fewer characters than SHORT also count runs of SHORT_RUN.
SHORT, SHORT_RUN = 48, 4
BASE = 0x9E3779B97F4A7C15


def run_hashes(lines: list[str], run: int) -> np.ndarray:
    """A hash for each run of `run` characters within a line; a shorter line is one run."""
    if not lines:
        return np.zeros(0, np.uint64)
    lines = [line.ljust(run, "\0") for line in lines]
    hashes = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    size = 1
    while size < run:
        step = min(size, run - size)
        hashes = hashes[:-step] * np.uint64(pow(BASE, step, 2**64)) + hashes[step:]
        size += step
    within = np.ones(len(hashes), bool)
    ends = np.cumsum([len(line) for line in lines[:-1]], dtype=np.int64)
    within[(ends[:, None] - np.arange(1, run)).ravel()] = False
    hashes = hashes[within]
    for shift in (32, 29):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes


def hashes_of(paragraphs: Iterable[str]) -> np.ndarray:
    """Hashes of all runs, spaces and tabs left out.

    Short paragraphs without a letter or digit have none: lines such as a closing bracket
    are too common to tell texts apart."""
    lines = [p.replace(" ", "").replace("\t", "") for p in paragraphs]
    lines = [line for line in lines if len(line) >= RUN or LETTER.search(line)]
    short = [line for line in lines if len(line) < SHORT]
    return np.concatenate([run_hashes(lines, RUN), run_hashes(short, SHORT_RUN)])


class Fingerprint:
    """`wide`: 8 sums modulo 2**64. `counters`: 256 sums modulo 2**32."""

    def __init__(self, wide: np.ndarray | None = None, counters: np.ndarray | None = None):
        self.wide = np.zeros(LANES, np.uint64) if wide is None else wide
        self.counters = np.zeros(COUNTERS, np.uint32) if counters is None else counters

    @classmethod
    def of(cls, text: str | None) -> Fingerprint:
        """The fingerprint of a text's lines; null is taken as the empty text."""
        return cls.of_paragraphs((text or "").split("\n"))

    @classmethod
    def of_paragraphs(cls, paragraphs: Iterable[str]) -> Fingerprint:
        paragraphs = list(paragraphs)
        vectors = b"".join(hashlib.blake2b(p.encode("utf-8", "surrogatepass")).digest() for p in paragraphs)
        wide = np.frombuffer(vectors, "<u8").reshape(-1, LANES).sum(axis=0, dtype=np.uint64)
        # The highest bit is the sign, the next ones name the counter.
        cells = np.bincount((hashes_of(paragraphs) >> np.uint64(55)).astype(np.int64), minlength=2 * COUNTERS)
        return cls(wide, (cells[:COUNTERS] - cells[COUNTERS:]).astype(np.uint32))

    def __add__(self, other: Fingerprint) -> Fingerprint:
        return Fingerprint(self.wide + other.wide, self.counters + other.counters)

    def __sub__(self, other: Fingerprint) -> Fingerprint:
        return Fingerprint(self.wide - other.wide, self.counters - other.counters)

    def hex(self) -> str:
        return self.wide.astype("<u8").tobytes().hex() + self.counters.astype("<u4").tobytes().hex()

    def likeness(self, other: Fingerprint) -> float:
        """0 to 1: about the share of the runs that the texts have in common. Texts without
        any in common get 0.03 on average, as estimates are off by about 0.06."""
        if (self.wide == other.wide).all():
            return 1.0
        one, two = (x.counters.view(np.int32).astype(float) for x in (self, other))
        return float(min(1.0, max(0.0, one @ two / max(1.0, np.sqrt((one @ one) * (two @ two))))))


def half_replaced(text: str, following: str) -> str:
    """`text` with its last half replaced by as much of the start of `following`."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
          "edited_fingerprint string, near_edited double, near_next double")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each text and an edited version, in which the next document by
    ascending doc_id (after the last: the first) replaces the last half; with the
    fingerprint's likeness to those of the edited text and of the next document.

    Null texts count as empty. Null ids come first; rows that repeat an id follow each
    other in the order of their texts."""
    ranges = IdRanges.of(docs)
    last = len(ranges.firsts) - 1
    key = id_key()
    # The first document of a range also goes to the range before it, as a successor only.
    before = F.when(F.col("range") == 0, last).otherwise(F.col("range") - 1)
    own = F.struct("range", F.lit(False).alias("extra"))
    copies = F.when(F.col("starts"), F.array(own, F.struct(before.alias("range"), F.lit(True).alias("extra")))
                    ).otherwise(F.array(own))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("extra", "ascending"), ("key", "ascending"), ("text", "ascending")])
        texts, extra = table["text"].to_pylist(), table["extra"].to_pylist()
        own = extra.index(True)
        texts = texts[:own + 1]
        prints = [Fingerprint.of(t) for t in texts]
        rows = []
        for i in range(own):
            edited = half_replaced(texts[i], texts[i + 1])
            other = Fingerprint.of(edited)
            rows.append((len(texts[i]), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
                         prints[i].hex(), other.hex(), prints[i].likeness(other), prints[i].likeness(prints[i + 1])))
        columns = [list(c) for c in zip(*rows)] or [[]] * 6
        kinds = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
        return pa.table([table["doc_id"].combine_chunks()[:own], *map(pa.array, columns, kinds)],
                        names=[c.split()[0] for c in RESULT.split(", ")])

    return (docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), key.alias("key"))
            .withColumns({"range": ranges.number(F.col("key")), "starts": ranges.starts(F.col("key"))})
            .withColumn("copy", F.explode(copies)).select("doc_id", "text", "key", "copy.*")
            .groupBy("range").applyInArrow(compare, RESULT))


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    return compare_with_edits(read_table(spark, folder, "documents"))
