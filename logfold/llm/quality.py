"""A factorisation machine that tells good documents from bad ones.

Features are hashed words, statistics of the text's structure and its length. Besides a
weight, each feature has a short vector, and the product of two features' vectors weighs
their occurring together. The sum over all pairs equals half of the difference between
the squared sum and the sum of squares, so a text is scored in time linear in its features.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from logfold.llm.storage import read_table

WORDS = 2**16
STEPS = 16
FACTORS = 8
#: At most about so many labelled rows are used to learn from.
MOST_LABELS = 20_000
FOLDS = 5
CUT = 0.3
#: The kind of each byte: 0 other, 1 lower case, 2 upper case, 3 digit, 4 space, 5 line end, 6 sign, 7 non-ASCII.
KINDS = np.zeros(256, np.uint8)
for kind, members in enumerate((range(97, 123), range(65, 91), range(48, 58), (32, 9), (10,),
                                (*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)),
                                range(128, 256)), 1):
    KINDS[list(members)] = kind
STATISTICS = 12


def steps(shares: list[float]) -> list[int]:
    """Numbers from 0 to 1 as STEPS steps, finer near 0."""
    return [min(STEPS - 1, int(np.sqrt(min(1.0, max(0.0, s))) * STEPS)) for s in shares]


def features(text: str | None, words: dict[str, int]) -> np.ndarray:
    """The numbers of a text's features: STATISTICS of structure, then distinct words."""
    text = text or ""
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    n, kinds = max(1, len(raw)), np.bincount(KINDS[raw], minlength=8)
    found, lines = text.split(), text.split("\n")
    distinct = set(found)
    w, letters = max(1, len(found)), max(1, kinds[1] + kinds[2] + kinds[7])
    shares = [kinds[2] / letters, kinds[3] / n, kinds[6] / n, kinds[7] / n, kinds[0] / n, kinds[4] / n,
              len(distinct) / w, len(set(lines)) / len(lines), n / w / 40, len(lines) / w,
              np.log2(n) / 24, np.log2(w) / 20]
    structure = [WORDS + i * STEPS + s for i, s in enumerate(steps(shares))]
    for word in distinct:
        if word not in words:
            if len(words) > 500_000:
                words.clear()
            words[word] = zlib.crc32(word.encode("utf-8", "surrogatepass")) % WORDS
    return np.array(structure + [words.get(x, 0) for x in distinct], np.int32)


class FactorisationMachine:
    def __init__(self, seed: int = 0):
        size = WORDS + STATISTICS * STEPS
        self.bias = 0.0
        self.weights = np.zeros(size, np.float32)
        self.vectors = np.random.default_rng(seed).normal(0, 0.05, (size, FACTORS)).astype(np.float32)

    @staticmethod
    def _values(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All rows' features, their values, and where each row starts. The words of a text
        share the weight of one structural statistic."""
        sizes = np.array([len(r) for r in rows])
        values = np.concatenate([np.concatenate([np.ones(STATISTICS, np.float32), np.full(
            n - STATISTICS, 1 / np.sqrt(max(1, n - STATISTICS)), np.float32)]) for n in sizes])
        return np.concatenate(rows), values, np.cumsum(sizes) - sizes

    def _margins(self, at: np.ndarray, x: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        scaled = self.vectors[at] * x[:, None]
        sums = np.add.reduceat(scaled, starts)
        squares = np.add.reduceat(np.einsum("ij,ij->i", scaled, scaled), starts)
        linear = np.add.reduceat(self.weights[at] * x, starts)
        return self.bias + linear + 0.5 * ((sums ** 2).sum(axis=1) - squares), sums

    def score(self, rows: list[np.ndarray]) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        if not rows:
            return np.zeros(0)
        return 1 / (1 + np.exp(-np.clip(self._margins(*self._values(rows))[0].astype(float), -30, 30)))

    def fit(self, rows: list[np.ndarray], labels: np.ndarray, passes: int = 12, batch: int = 128,
            rate: float = 0.1, decay: float = 1e-4, seed: int = 0) -> FactorisationMachine:
        """Adagrad on the logistic loss, with the rows in a seeded order. Small sets are
        passed over more often, so that each fit makes a few hundred steps at least."""
        if not rows:
            return self
        rng, share = np.random.default_rng(seed), float(np.clip(labels.mean(), 0.01, 0.99))
        self.bias = float(np.log(share / (1 - share)))
        spent_w, spent_v = np.full_like(self.weights, 1e-2), np.full_like(self.vectors, 1e-2)
        for _ in range(max(passes, -(-400 * batch // len(rows)) if len(rows) > batch else 100)):
            for part in np.array_split(rng.permutation(len(rows)), -(-len(rows) // batch)):
                at, x, starts = self._values([rows[i] for i in part])
                margin, sums = self._margins(at, x, starts)
                error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[part]).astype(np.float32)
                sizes = np.diff(np.append(starts, len(at)))
                slope = np.repeat(error, sizes) * x / len(part) * 8
                distinct, where = np.unique(at, return_inverse=True)
                step_w = np.bincount(where, slope, len(distinct)) + decay * self.weights[distinct]
                pull = slope[:, None] * (np.repeat(sums, sizes, axis=0) - self.vectors[at] * x[:, None])
                step_v = np.stack([np.bincount(where, pull[:, f], len(distinct)) for f in range(FACTORS)], 1)
                step_v += decay * self.vectors[distinct]
                spent_w[distinct] += step_w ** 2
                spent_v[distinct] += step_v ** 2
                self.weights[distinct] -= rate * step_w / np.sqrt(spent_w[distinct])
                self.vectors[distinct] -= rate * 0.3 * step_v / np.sqrt(spent_v[distinct])
        return self


def held_out() -> F.Column:
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % FOLDS == 0


def learn(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELS) -> FactorisationMachine:
    """Fit to the labelled documents outside the held-out fold, about `most` of them at
    most, drawn by a hash of doc_id. Null and repeated labels are left out or used once."""
    usable = labels.select("doc_id", "quality").where("quality IN (0, 1) AND doc_id IS NOT NULL").where(~held_out())
    part = min(1.0, most / max(1, usable.count()))
    drawn = usable.where(F.pmod(F.xxhash64("doc_id", F.lit(17)), F.lit(2**30)) < part * 2**30)
    drawn = drawn.groupBy("doc_id").agg(F.min("quality").alias("quality"))

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[str, int] = {}
        for batch in batches:
            found = [features(t, words).tobytes() for t in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.binary())],
                                             ["doc_id", "quality", "found"])

    rows = (docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
            .select(F.col("doc_id").cast("long"), F.col("quality").cast("int"), "text")
            .mapInArrow(featurize, "doc_id long, quality int, found binary").toArrow()
            .sort_by([("doc_id", "ascending"), ("found", "ascending")]))
    return FactorisationMachine().fit([np.frombuffer(x, np.int32) for x in rows["found"].to_pylist()],
                                      rows["quality"].to_numpy())


def scorer(spark: SparkSession, model: FactorisationMachine) -> Callable[[F.Column], F.Column]:
    """A function that turns a column of texts into their scores; null counts as empty."""
    sent = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words: dict[str, int] = {}
        for part in parts:
            scores = [sent.value.score([features(t, words) for t in part.slice(i, 256).to_pylist()])
                      for i in range(0, len(part), 256)]
            yield pa.array(np.concatenate([np.zeros(0), *scores]), pa.float64())

    return score


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of `docs`, with all their columns, that the classifier doesn't reject."""
    score = scorer(docs.sparkSession, learn(docs, labels))
    return docs.where(score(F.col("text")) >= CUT)


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_table(spark, folder, "documents")
    score = scorer(spark, learn(docs, read_table(spark, folder, "labels")))
    return docs.select("doc_id", held_out().alias("held_out"), score(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= CUT).cast("int"))
