"""Spelling variants: each word of a corpus is led back to the much more frequent word that it
differs from in one letter.

Two words are near if one letter was inserted, deleted or replaced. All near pairs come from
composing the minimised acceptor of the vocabulary with a one-edit transducer and the same
acceptor: both copies read equal letters up to the edit, and what follows it must be accepted
from both states reached. States are shared by all words with the same endings, so each
common ending is worked out once.

The initial states are spread over all tasks. One stands for all words with the same first
half, and handles the edits behind it; edits in the first half are found by the acceptor of
the reversed words, whose initial states stand for the same second half.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from logfold.llm.exact_copies import fold_case
from logfold.llm.storage import stored

LEAST_LETTERS = 5
LEAST_COUNT = 3
#: A word's form must be at least this many times as frequent as the word.
TIMES = 2
NO_LETTERS = "[^a-zÀ-ÿ]+"
#: A task starts a new acceptor when the last one has so many states.
MOST_STATES = 200_000


class Acceptor:
    """A minimised acceptor of word endings with any number of initial states."""

    def __init__(self) -> None:
        self.states: list[tuple[bool, tuple[tuple[str, int], ...]]] = []
        self.known: dict[tuple, int] = {}
        self.shared: dict[tuple[int, int], list[str]] = {}

    def state(self, endings: Sequence[str]) -> int:
        """The state that accepts just these distinct, sorted endings."""
        final = not endings[0]
        arcs, first = [], int(final)
        while first < len(endings):
            letter, last = endings[first][0], first + 1
            while last < len(endings) and endings[last][0] == letter:
                last += 1
            arcs.append((letter, self.state([e[1:] for e in endings[first:last]])))
            first = last
        signature = (final, tuple(arcs))
        if signature not in self.known:
            self.known[signature] = len(self.states)
            self.states.append(signature)
        return self.known[signature]

    def common(self, p: int, q: int) -> list[str]:
        """The endings that both states accept."""
        pair = (p, q) if p < q else (q, p)
        if pair not in self.shared:
            (final_p, arcs_p), (final_q, arcs_q) = self.states[p], self.states[q]
            endings = [""] if final_p and final_q else []
            there = dict(arcs_q)
            for letter, state in arcs_p:
                if letter in there:
                    endings += [letter + rest for rest in self.common(state, there[letter])]
            self.shared[pair] = endings
        return self.shared[pair]

    def near(self, p: int, read: str = "") -> Iterator[tuple[str, str]]:
        """Pairs of accepted endings that are one edit apart, some of them more than once."""
        _, arcs = self.states[p]
        for i, (letter, state) in enumerate(arcs):
            for other, other_state in arcs[i + 1:]:
                for rest in self.common(state, other_state):
                    yield f"{read}{letter}{rest}", f"{read}{other}{rest}"
            for rest in self.common(p, state):
                yield read + rest, f"{read}{letter}{rest}"
            yield from self.near(state, read + letter)


def word_counts(docs: DataFrame) -> DataFrame:
    """word and n, for words of enough letters that occur often enough in all texts together.
    Only A-Z are lower-cased."""
    words = docs.select(F.explode(F.split(fold_case(F.col("text")), NO_LETTERS)).alias("word"))
    return (words.where(F.char_length("word") >= LEAST_LETTERS).groupBy("word")
            .agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_COUNT))


def initial_states(vocabulary: DataFrame) -> DataFrame:
    """Each word under the initial states that it belongs to: half, backward, shorter, ending, n.

    `shorter` is the length of the shorter word of the pairs looked for, so each word has a
    state as the shorter word (or one of two equally long ones) and one as the longer."""
    size = F.char_length("word")
    one = vocabulary.select("word", "n", F.explode(F.array(size, size - 1)).alias("shorter"))
    one = one.where(F.col("shorter") >= LEAST_LETTERS).withColumn("head", F.floor(F.col("shorter") / 2).cast("int"))
    tail = F.col("shorter") - F.col("head")

    def state(backward: bool, word: Column, kept: Column) -> Column:
        return F.struct(F.lit(backward).alias("backward"), F.substring(word, F.lit(1), kept).alias("half"),
                        F.substring(word, kept + 1, size).alias("ending"))

    states = F.array(state(False, F.col("word"), F.col("head")), state(True, F.reverse("word"), tail))
    return one.select("n", "shorter", F.explode(states).alias("state")).select("state.*", "shorter", "n")


def near_pairs(vocabulary: DataFrame) -> DataFrame:
    """word, other, other_n: every word with each of its near words and that one's count."""

    def compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acceptor, state, endings, out = Acceptor(), None, {}, ([], [], [])

        def pairs() -> None:
            (backward, half, shorter), head = state, state[2] // 2
            for pair in set(acceptor.near(acceptor.state(list(endings)))):
                if min(map(len, pair)) + len(half) == shorter:
                    a, b = (half + ending for ending in pair)
                    if backward:
                        a, b = a[::-1], b[::-1]
                        if a[:head] == b[:head]:  # found forwards
                            continue
                    for column, values in zip(out, ((a, b), (b, a), (endings[pair[1]], endings[pair[0]]))):
                        column.extend(values)

        def batch_of_pairs() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(out, (pa.string(), pa.string(), pa.int64()))],
                ["word", "other", "other_n"])
            for column in out:
                column.clear()
            return batch

        for batch in batches:
            columns = [batch.column(name).to_pylist() for name in ("backward", "half", "shorter", "ending", "n")]
            for *key, ending, n in zip(*columns):
                if key != state:
                    if len(endings) > 1:
                        pairs()
                    if len(acceptor.states) > MOST_STATES:
                        acceptor = Acceptor()
                    state, endings = key, {}
                endings[ending] = n
            if len(out[0]) > 10_000:
                yield batch_of_pairs()
        if len(endings) > 1:
            pairs()
        yield batch_of_pairs()

    state = ["backward", "shorter", "half"]
    return (initial_states(vocabulary).repartition(*state).sortWithinPartitions(*state, "ending")
            .mapInArrow(compose, "word string, other string, other_n long"))


def last_forms(forms: DataFrame) -> DataFrame:
    """word and root: where following `form` from word to word ends. Each pass doubles the
    steps taken, and counts at least double with each step, so few passes are needed."""
    roots = stored(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "roots")
    while not roots.where("moved").isEmpty():
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(further, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.isnotnull("further").alias("moved")), "roots")
    return roots.select("word", "root")


def find_variants(docs: DataFrame) -> DataFrame:
    """One row per word: word, form, root, n, n_near, form_n.

    `form` is the most frequent near word (of equally frequent ones the first in code-point
    order) if it occurs at least twice as often as the word, and else null. `root` is where
    following the forms ends. Null and empty texts have no words; repeated rows count each
    time; only `text` is read."""
    vocabulary = stored(word_counts(docs), "vocabulary")
    best = near_pairs(vocabulary).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best"))
    found = vocabulary.join(best, "word", "left").withColumn("form_n", -F.col("best.less"))
    frequent = F.col("form_n") >= TIMES * F.col("n")
    found = stored(found.select(
        "word", F.when(frequent, F.col("best.other")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, F.col("form_n")).alias("form_n")), "forms")
    roots = last_forms(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
