"""Spelling variants against brute force, on made-up words."""

import collections
import random
import re
import string

from logfold.llm.spelling_variants import find_variants


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(texts):
    lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    count = collections.Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", (t or "").translate(lower)))
    count = {w: n for w, n in count.items() if n >= 3 and len(w) >= 5}
    form, near = {}, {}
    for word, n in count.items():
        near[word] = [w for w in count if one_edit_apart(word, w)]
        best = min(near[word], key=lambda w: (-count[w], w), default=None)
        if best and count[best] >= 2 * n:
            form[word] = best
    rows = set()
    for word, n in count.items():
        root = word
        while root in form:
            root = form[root]
        rows.add((word, form.get(word), root, n, len(near[word]), count.get(form.get(word))))
    return rows


def test_variants_equal_brute_force(spark):
    rng = random.Random(4)
    base = ["".join(rng.choices("abcé", k=rng.randint(4, 9))) for _ in range(60)]
    words = []
    for word in base:
        for _ in range(rng.randint(1, 6)):
            words += [word] * rng.choice([1, 3, 4, 8, 20, 50])
            at, letter = rng.randrange(len(word)), rng.choice("abcé")
            word = rng.choice([word[:at] + word[at + 1:], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1:]])
    rng.shuffle(words)
    words = [rng.choice([w, w.upper().replace("É", "é")]) for w in words]
    texts = [None, "", "12 -- 3", "aaaaa" * 200 + " ", *(rng.choice([" ", "-", "\n", "7"]).join(words[i:i + 40]) for i in range(0, len(words), 40))]
    texts += texts[4:6]
    docs = spark.createDataFrame([(i % 9, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, word string, n int")
    want = brute_force(texts)
    rows = find_variants(docs.repartition(3)).collect()
    assert {tuple(r) for r in rows} == want and len(rows) == len(want)
    assert len({r[2] for r in want if r[2] not in (r[0], r[1])}) > 1  # some forms have forms of their own
    assert find_variants(docs.limit(0)).count() == 0
