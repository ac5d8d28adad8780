"""Stretches of a text in which the same words come round again and again, such as a
generator caught in a loop or a menu copied many times.

A run is a stretch of consecutive words with smallest period q (words q apart are equal)
that has at least 6 words and 4 periods and can't be extended. Runs are found on a grammar:
as in Re-Pair, the most frequent pairs of neighbouring symbols are replaced by new symbols,
until one symbol is left of each stretch. The words that a symbol stands for are examined
once, for runs across the place where its two halves meet, and the runs found are carried
over to every place where the symbol occurs. Each run crosses the middle of some symbol
that holds it whole; pieces of it found in smaller symbols are merged into it.

Only words that belong to a repeated group of four in their text are compressed, since a run
consists of such words alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

LEAST_WORDS = 6
LEAST_PERIODS = 4
GAPS = r"[\x20\x09-\x0D]+"
#: Texts are examined in portions of so many, to bound memory.
PORTION = 2000
SEED = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit hash of whole numbers."""
    x = (x.astype(np.uint64) + SEED) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each value's number, equal for equal values, and how often each number occurs."""
    numbers = pa.array(values).dictionary_encode().indices.to_numpy()
    return numbers, np.bincount(numbers)


class Stretches:
    """Word numbers of several stretches, one after another, with hashes of all their parts."""

    def __init__(self, words: np.ndarray):
        self.words = words
        powers = np.full(len(words) + 1, SEED)
        powers[0] = 1
        self.powers = np.multiply.accumulate(powers)
        sums = np.cumsum(mixed(words) * self.powers[:-1], dtype=np.uint64)
        self.sums = np.concatenate([np.zeros(1, np.uint64), sums])

    def equal(self, a: np.ndarray, b: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Whether `size` words from `a` on equal those from `b` on, where a <= b."""
        one, other = self.sums[a + size] - self.sums[a], self.sums[b + size] - self.sums[b]
        return one * self.powers[b - a] == other

    def alike(self, a: np.ndarray, b: np.ndarray, most: np.ndarray, backwards: bool = False) -> np.ndarray:
        """How many words from `a` and `b` on (or before them) are equal, up to `most`."""
        low, high = np.zeros(len(a), np.int64), most.copy()
        while np.any(low < high):
            middle = (low + high + 1) // 2
            back = middle if backwards else 0
            same = self.equal(a - back, b - back, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def crossing(self, start: np.ndarray, middle: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
        """Runs between `start` and `end` that cross `middle`: which entry, start, end, period.

        A run with four periods has two on one side of the middle, so it is enough to try
        each period there."""
        most = (end - start) // LEAST_PERIODS
        entry = np.repeat(np.arange(len(start)), most)
        period = np.arange(len(entry)) - np.repeat(np.cumsum(most) - most, most) + 1
        found = []
        for side in (0, -2):
            first = middle[entry] + side * period
            fits = (first >= start[entry]) & (first + 2 * period <= end[entry])
            e, q, first = entry[fits], period[fits], first[fits]
            twice = self.equal(first, first + q, q)
            e, q, first = e[twice], q[twice], first[twice]
            before = self.alike(first, first + q, first - start[e], backwards=True)
            after = self.alike(first, first + q, end[e] - first - q)
            found.append((e, first - before, first + q + after, q))
        e, s, t, q = (np.concatenate(x) for x in zip(*found))
        long = t - s >= np.maximum(LEAST_WORDS, LEAST_PERIODS * q)
        return e[long], s[long], t[long], q[long]


def chosen_pairs(pair: np.ndarray, there: np.ndarray, attempt: int) -> np.ndarray:
    """Which pairs of neighbours to replace in this pass; no two of them overlap.

    `pair` numbers the symbol pairs at each place, and `there` says whether there is one. Of
    overlapping pairs the more frequent one is replaced (ties are drawn). When none occurs
    twice any more, neighbours are joined two by two."""
    often = np.bincount(pair[there], minlength=pair.max() + 1)
    block = np.flatnonzero(np.concatenate([[True], (pair[1:] != pair[:-1]) | ~there[1:] | ~there[:-1]]))
    repeats = often.max() > 1
    if repeats:
        rank = (often.astype(np.uint64) << np.uint64(32)) | (mixed(np.arange(len(often)) + attempt) >> np.uint64(32))
        rank = np.where(there & (often[pair] > 1), rank[pair], 0)[block]
        wins = (rank > 0) & (rank > np.append(rank[1:], 0)) & (rank > np.append(0, rank[:-1]))
    else:
        block = np.flatnonzero(np.concatenate([[True], there[1:] != there[:-1]]))
        wins = there[block]
    offset = np.arange(len(pair)) - np.repeat(block, np.diff(np.append(block, len(pair))))
    return np.repeat(wins, np.diff(np.append(block, len(pair)))) & (offset % 2 == 0)


def runs_in(words: np.ndarray, stretch: np.ndarray) -> np.ndarray:
    """Rows (start, end, period) of all runs; `stretch` numbers the stretch of each word."""
    texts = Stretches(words)
    symbol, start, size = words.astype(np.int64), np.arange(len(words)), np.ones(len(words), np.int64)
    symbols, attempt, found = int(words.max(initial=0)) + 1, 0, [np.zeros((0, 3), np.int64)]
    while len(symbol) > 1:
        there = stretch[start[:-1]] == stretch[start[1:]]
        if not there.any():
            break
        pair, _ = numbered(np.where(there, symbol[:-1] * symbols + symbol[1:], -1))
        left = np.flatnonzero(chosen_pairs(pair, there, attempt))
        attempt += 1
        _, first, rule = np.unique(pair[left], return_index=True, return_inverse=True)
        at, whole = start[left], size[left] + size[left + 1]
        entry, s, e, q = texts.crossing(at[first], at[first] + size[left][first], at[first] + whole[first])
        # Carry each rule's runs over to all places of the rule.
        order = np.argsort(rule, kind="stable")
        places, before = np.bincount(rule, minlength=len(first)), np.searchsorted(rule[order], np.arange(len(first)))
        n = places[entry]
        which = np.repeat(np.arange(len(entry)), n)
        nth = np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n)
        moved = at[order[before[entry[which]] + nth]] - at[first][entry[which]]
        found.append(np.stack([s[which] + moved, e[which] + moved, q[which]], axis=1))
        symbol[left], size[left] = symbols + rule, whole
        symbols += len(first)
        stays = np.ones(len(symbol), bool)
        stays[left + 1] = False
        symbol, start, size = symbol[stays], start[stays], size[stays]
    return merged(texts, np.concatenate(found))


def merged(texts: Stretches, runs: np.ndarray) -> np.ndarray:
    """The maximal runs among `runs`, each with its smallest period, by start and period."""
    start, end, period = runs[np.lexsort((-runs[:, 1], runs[:, 0], runs[:, 2]))].T
    far = end + period * (len(texts.words) + 1)  # ascends from period to period
    reached = np.maximum.accumulate(np.append(0, far))[:-1]
    start, end, period = start[far > reached], end[far > reached], period[far > reached]
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    smallest = np.ones(len(start), bool)
    smallest[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    runs = np.stack([start, end, period], axis=1)[smallest]
    w = texts.words
    real = [np.array_equal(w[s:e - q], w[s + q:e]) for s, e, q in runs]
    runs = runs[np.array(real, bool)]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def repeated_words(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that may belong to a run, and the number of each one's stretch."""
    none = np.zeros(0, np.int64)
    if len(words) < LEAST_WORDS:
        return none, none
    group = mixed(text[:-3])
    for i in range(4):
        group = mixed(group ^ words[i:len(words) - 3 + i].astype(np.uint64))
    number, often = numbered(group)
    often = np.where(text[:-3] == text[3:], often[number], 0)
    covered = np.zeros(len(words), bool)
    for i in range(4):
        covered[i:len(words) - 3 + i] |= often > 1
    place = np.flatnonzero(covered)
    if not len(place):
        return none, none
    stretch = np.cumsum(np.append(True, (np.diff(place) > 1) | (np.diff(text[place]) != 0))) - 1
    # Four periods hold some group of four three times.
    most = np.zeros(stretch[-1] + 1, np.int64)
    np.maximum.at(most, stretch, np.append(often, [0, 0, 0])[place])
    wanted = most[stretch] > 2
    return place[wanted], stretch[wanted]


def examine(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """For each text its runs, and its words without the repetitions, joined by spaces."""
    split = pc.split_pattern_regex(pc.fill_null(texts, ""), GAPS)
    words, text = pc.list_flatten(split), pc.list_parent_indices(split).to_numpy()
    filled = pc.not_equal(words, "")
    words, text = words.filter(filled), text[filled.to_numpy(zero_copy_only=False)]
    first = np.searchsorted(text, np.arange(len(texts) + 1))
    number = words.dictionary_encode().indices.to_numpy()
    place, stretch = repeated_words(number, text)
    start, end, period = runs_in(number[place], stretch).T
    start, end = place[start], place[end - 1] + 1
    dropped = np.zeros(len(words) + 1, np.int64)
    np.add.at(dropped, start + period, 1)
    np.add.at(dropped, end, -1)
    kept = np.cumsum(dropped)[:-1] == 0
    sizes = np.append(0, np.cumsum(kept))[first]
    rest = pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), words.filter(pa.array(kept)))
    owner = text[start]
    runs = pa.StructArray.from_arrays(
        [pa.array(x, pa.int64()) for x in (start - first[owner], end - start, period)], ["start", "length", "period"])
    of_text = np.searchsorted(owner, np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(pa.array(of_text, pa.int32()), runs), pc.binary_join(rest, " ")


def find_runs(docs: DataFrame) -> DataFrame:
    """One row per row of `docs`: doc_id, runs, collapsed.

    `runs` lists the start (counting words from 0), length and period of each run in order.
    `collapsed` is the text with each run cut to its first period and single spaces between
    words. Null and empty texts have no runs and an empty `collapsed`. Rows that repeat an id
    are each examined; other columns are not read."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), PORTION):
                part = batch.slice(at, PORTION)
                yield pa.RecordBatch.from_arrays([part.column(0), *examine(part.column(1))],
                                                 ["doc_id", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        find, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def describe_runs(docs: DataFrame) -> DataFrame:
    """Per document: how many runs it has, its longest run, and digests of all runs and of
    the collapsed text. Of equally long runs the first counts, then that of smallest period."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = find_runs(docs).withColumn("longest", longest)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        "longest.length", (-F.col("longest.period")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
