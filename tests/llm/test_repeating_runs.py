"""Runs of words against brute force, on made-up texts."""

import hashlib
import random
import re

from logfold.llm.repeating_runs import describe_runs, find_runs


def brute_force(words):
    """(start, length, period) of all runs, and the words that stay."""
    n, found = len(words), []
    for q in range(1, n // 4 + 1):
        i = 0
        while i < n - q:
            start = i
            while i < n - q and words[i] == words[i + q]:
                i += 1
            end = i + q
            smaller = any(all(words[k] == words[k + p] for k in range(start, end - p)) for p in range(1, q))
            if end - start >= max(6, 4 * q) and not smaller:
                found.append((start, end - start, q))
            i += i == start or i < n - q
    gone = {k for start, length, q in found for k in range(start + q, start + length)}
    return sorted(found, key=lambda r: (r[0], r[2])), [w for k, w in enumerate(words) if k not in gone]


def made_up_texts():
    rng = random.Random(11)
    texts = [None, "", " \n\t", "one", "é é é é é é", " a " * 9000, "a b " * 3 + "c", "a b " * 4]
    for _ in range(800):
        words = [rng.choice("abcdefghijklmnopqrst"[:rng.choice([1, 2, 3, 20])]) for _ in range(rng.randint(0, 50))]
        for _ in range(rng.randint(0, 3) if words else 0):
            at = rng.randrange(len(words))
            words[at:at] = words[at:at + rng.randint(1, 8)] * rng.randint(2, 7)
        texts.append(rng.choice([" ", "  ", "\n", "\x0b"]).join(words))
    return texts + texts[-5:]


def test_runs_equal_brute_force(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, runs string, start int")
    want = {}
    for i, text in enumerate(texts):
        if i != 5:
            runs, kept = brute_force(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
            want[i] = runs, " ".join(kept)
    want[5] = [(0, 9000, 1)], "a"
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in find_runs(docs.repartition(3)).collect()}
    assert got == want and sum(len(runs) for runs, _ in want.values()) > 500
    for row in describe_runs(docs).collect():
        runs, kept = want[row.doc_id]
        longest = min(runs, key=lambda r: (-r[1], r[0], r[2])) if runs else (None,) * 3
        assert tuple(row)[1:5] == (len(runs), *longest)
        assert row.exponent_milli == (1000 * longest[1] // longest[2] if runs else None)
        assert row.runs_sha256 == hashlib.sha256("".join("%d,%d,%d\n" % r for r in runs).encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(kept.encode()).hexdigest()
    assert describe_runs(docs.limit(0)).count() == 0
