"""Each operator against a brute-force version, on made-up documents with odd rows."""

import collections
import hashlib
import itertools
import random
import string
import zlib
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from logfold.llm import (exact_copies, fingerprints, length_buckets, near_copies, quality,
                         repeated_passages, shuffled_shards, source_mix, token_store)
from logfold.llm.storage import new_folder
from logfold.llm.tokens import Encoder, vocabulary_text

DDL = "doc_id long, text string, lang string, source string, shard string, slot long, n long, value string"


def made_up_texts():
    """Random words with exact and near copies, shared passages, and null, blank and long texts."""
    rng = random.Random(3)
    words = ["".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9))) for _ in range(300)]
    base = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(40)]
    near = [" ".join(w if rng.random() > 0.02 else "changed" for w in base[i % 3].split()) for i in range(60)]
    passage = " ".join(rng.choices(words, k=20))
    return [*base, *near, *(t.upper() for t in base[:5]), *(f"{t}\n{passage} é" for t in base[5:15]), "ab " * 400,
            None, "", "", " \t", "one two", "One two", "wide  gap\n\n x", " ".join(rng.choices(words, k=9000))]


TEXTS = made_up_texts()
IDS = [7 * i + 3 for i in range(len(TEXTS))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(d, t, None if d % 5 == 0 else "en", None if d % 11 == 0 else f"s{d % 3 % 2}", "x", 1, None, "v")
            for d, t in zip(IDS, TEXTS)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, DDL).repartition(5)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DDL)


def fold(text):
    return (text or "").translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))


@pytest.mark.parametrize("share", [0.001, 0.02])
def test_exact_copies(docs, none, share):
    groups = collections.defaultdict(list)
    for d, t in zip(IDS, TEXTS):
        groups[fold(t)].append(d)
    want = {(d, max(g), len(g), d == max(g), hashlib.sha256(t.encode()).hexdigest())
            for t, g in groups.items() for d in g}
    assert {tuple(r) for r in exact_copies.find_copies(docs, share).collect()} == want
    docs = docs.withColumn("digest", F.lit(1)).withColumn("_id", F.lit("x"))
    kept = exact_copies.drop_copies(docs.unionByName(docs))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(map(max, groups.values()))
    assert exact_copies.find_copies(none).count() == 0


def test_near_copies(docs, none, monkeypatch):
    monkeypatch.setattr(near_copies, "SHORT_LIST", 8)  # so that the exact way for long lists has work
    sets = []
    for text in TEXTS:
        words = near_copies.WORDS.findall(fold(text))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    lowest = dict(zip(IDS, IDS))
    for _ in IDS:
        before = dict(lowest)
        for (a, s), (b, t) in itertools.combinations(zip(IDS, sets), 2):
            if s and t and 100 * len(s & t) >= 75 * len(s | t):
                lowest[a] = lowest[b] = min(lowest[a], lowest[b])
        if lowest == before:
            break
    want = {(d, len(s), lowest[d], lowest[d] == d) for d, s in zip(IDS, sets)}
    assert {tuple(r) for r in near_copies.find_near_copies(docs).collect()} == want
    kept = near_copies.drop_near_copies(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {w[0] for w in want if w[3]}
    assert near_copies.find_near_copies(none).count() == 0


@pytest.mark.parametrize("broadcast_bytes", [repeated_passages.BROADCAST_BYTES, 0])
def test_repeated_passages(docs, none, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(repeated_passages, "BROADCAST_BYTES", broadcast_bytes)
    seen, want = set(), set()
    for d, text in zip(IDS, TEXTS):
        raw = (text or "").encode()
        runs, gone = [raw[i:i + 50] for i in range(len(raw) - 49)], bytearray(len(raw))
        for i, run in enumerate(runs):
            if run in seen:
                gone[i:i + 50] = b"\1" * 50
        seen.update(runs)
        spans = len([1 for x, y in zip(b"\0" + gone, gone) if y and not x])
        kept = bytes(c for c, g in zip(raw, gone) if not g)
        want.add((d, len(raw), sum(gone), spans, hashlib.sha256(kept).hexdigest(), kept))
    got = {(*r[:5], bytes(r.kept)) for r in repeated_passages.remove_repeats(docs).collect()}
    assert got == want and repeated_passages.remove_repeats(none).count() == 0


def test_long_lists_of_runs_are_joined_without_sorting_texts(docs, monkeypatch, capsys):
    monkeypatch.setattr(repeated_passages, "BROADCAST_BYTES", 0)
    repeated_passages.remove_repeats(docs).explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_common_passages_are_spread():
    keys, docs = np.array([5, 9, 5, 5, 5, 2]), np.array([4, 1, 3, 3, 8, 7])
    assert repeated_passages.repeated_here(keys, docs).tolist() == [True, False, False, False, True, False]
    assert not len(repeated_passages.repeated_here(keys[:0], docs[:0]))


def test_best_lengths_are_optimal():
    rng = np.random.default_rng(0)
    for _ in range(20):
        lengths, counts = rng.choice(60, 7, replace=False) + 1, rng.integers(1, 20, 7)
        cost = lambda tops: sum(c * min(t for t in tops if t >= n) for n, c in zip(lengths, counts))
        least = min(cost((*x, lengths.max())) for x in itertools.combinations(lengths, 2))
        assert cost(length_buckets.best_lengths(lengths, counts, 3)) == least


def test_packing_places_each_document_once(spark, monkeypatch):
    monkeypatch.setattr(length_buckets, "ROWS_PER_SHARE", 50)
    sizes = spark.createDataFrame([(i, i % 90) for i in range(400)] + [(400, 5_000), (401, None), (401, 8)],
                                  "doc_id long, n_tokens long")
    rows = length_buckets.pack(sizes, buckets=4, batch_tokens=512).collect()
    assert len(rows) == 403 and all(r.padded_length >= r.n_tokens for r in rows)
    batches = collections.defaultdict(list)
    for r in rows:
        batches[r.bucket, r.batch].append(r)
    for batch in batches.values():
        assert sorted(r.slot for r in batch) == list(range(len(batch)))
        assert len(batch) == 1 or len(batch) * batch[0].padded_length <= 512
    assert length_buckets.pack(sizes.where("false")).count() == 0


def test_raking_meets_all_targets(spark, docs, none):
    cells = spark.createDataFrame([(s, t, float(1 + 7 * i + 3 * j * j)) for i, s in enumerate("abc")
                                   for j, t in enumerate("xyz")], "source string, topic string, tokens double")
    targets = {"source": {"a": 0.5, "b": 0.3, "c": 0.2}, "topic": {"x": 0.1, "y": 0.1, "z": 0.8}}
    frames = {m: spark.createDataFrame(list(t.items()), f"{m} string, target double") for m, t in targets.items()}
    rows = source_mix.rake(cells, frames).collect()
    for margin, target in targets.items():
        for name, share in target.items():
            assert sum(r.weight for r in rows if r[margin] == name) == pytest.approx(share, abs=1e-3)
    drawn = source_mix.sample(docs)
    assert drawn.columns == docs.columns and 0 < drawn.count() < docs.count()
    assert source_mix.sample(none).count() == 0


def test_drawn_tokens_meet_all_targets(spark):
    """Made-up counts in which some combinations are far too scarce for their targets."""
    sizes = {(s, t, x): 10 + 900 * i * i + 300 * i * j + 5_000 * k * k for i, s in enumerate("abcd")
             for j, t in enumerate(("de", "en", "fr")) for k, x in enumerate(("note", "list", "article"))}
    cells = spark.createDataFrame([(*c, n) for c, n in sizes.items()], "source string, lang string, topic string, tokens long")
    targets = {m: source_mix.even_targets(cells, m, e) for m, e in source_mix.EVENNESS.items()}
    wanted = [(m, name, share) for m, target in targets.items() for name, share in target.collect()]
    raked = source_mix.rake(cells, targets)
    for share in (0.7, 0.05):
        rows = source_mix.draw_probabilities(raked, share).collect()
        assert len(rows) == len(sizes) and all(0 < r.probability <= 1 for r in rows)
        drawn = sum(r.tokens * r.probability for r in rows)
        for margin, name, part in wanted:
            got = sum(r.tokens * r.probability for r in rows if r[margin] == name) / drawn
            assert got == pytest.approx(part, abs=3e-3)
    assert drawn == pytest.approx(0.05 * sum(sizes.values()), rel=0.01)


def test_shuffled_shards(spark, docs, none):
    orders = []
    for seed in (1, 1, 2):
        path = new_folder(spark, "shards")
        shuffled_shards.write_shuffled(docs, path, shards=7, seed=seed, bucket_bytes=9_000)
        rows = spark.read.parquet(path).collect()
        assert collections.Counter((r.doc_id, r.text) for r in rows) == collections.Counter(zip(IDS, TEXTS))
        slots = collections.defaultdict(list)
        for r in rows:
            slots[r.shard].append(r.slot)
        assert all(sorted(x) == list(range(len(x))) for x in slots.values())
        assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1 and len(slots) == 7
        orders.append(sorted((r.shard, r.slot, r.doc_id) for r in rows))
    assert orders[0] == orders[1] != orders[2]
    shuffled_shards.write_shuffled(none, new_folder(spark, "shards"))


def test_registered_shards(spark, docs, scratch):
    docs.withColumns({"bucket": F.lit(1), "start": F.lit("x")}).write.parquet(f"{scratch}/documents.parquet")
    want = {(d, len((t or "").encode()) + 1, zlib.crc32((t or "").encode()), "rows") for d, t in zip(IDS, TEXTS)}
    rows = shuffled_shards.shard_documents(spark, scratch).collect()
    assert {tuple(r)[:4] for r in rows} == want and len(rows) == len(TEXTS)
    assert {r.grown_shard for r in rows} == {None} and {r.shard for r in rows} == set(range(16))


def test_fingerprints(docs, none, monkeypatch):
    one, other = fingerprints.Fingerprint.of("a b.\nc\nd"), fingerprints.Fingerprint.of("d\na b.\nc")
    assert one.hex() == other.hex() and one.likeness(other) == 1
    assert (one - fingerprints.Fingerprint.of("c")).hex() == fingerprints.Fingerprint.of("d\na b.").hex()
    texts = [t or "" for t in TEXTS]
    edited = [t[:len(t) - len(t) // 2] + n[:len(t) // 2] for t, n in zip(texts, texts[1:] + texts[:1])]
    want = {(d, len(t), hashlib.sha256(e.encode()).hexdigest(), fingerprints.Fingerprint.of(t).hex(),
             fingerprints.Fingerprint.of(e).hex()) for d, t, e in zip(IDS, texts, edited)}
    small = fingerprints.IdRanges.of(docs, 5_000)
    assert len(small.firsts) > 3
    monkeypatch.setattr(fingerprints.IdRanges, "of", lambda docs: small)
    assert {tuple(r)[:5] for r in fingerprints.compare_with_edits(docs).collect()} == want
    monkeypatch.undo()
    assert fingerprints.compare_with_edits(none).count() == 0


@pytest.mark.parametrize("form", ["prose", "one line", "no spaces", "code"])
def test_likeness_holds_at_any_length(form):
    """The texts are made up of random words or characters."""
    rng = random.Random(5)
    words = ["".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9))) for _ in range(3_000)]
    signs = [chr(c) for c in range(0x4E00, 0x5A00)]

    def text(sentences):
        if form == "no spaces":
            return "".join(rng.choices(signs, k=12 * sentences))
        parts = [" ".join(rng.choices(words, k=12)) for _ in range(sentences)]
        return {"prose": ". ", "one line": " ", "code": ";\n    }\n"}[form].join(parts)

    for sentences in (10, 36, 147, 310, 600, 5_000):
        one, other = text(sentences), text(sentences)
        whole, edited = map(fingerprints.Fingerprint.of, (one, fingerprints.half_replaced(one, other)))
        assert whole.likeness(edited) == pytest.approx(0.5, abs=0.2)
        assert whole.likeness(fingerprints.Fingerprint.of(other)) < 0.25


@pytest.mark.parametrize("length", [10, 15, 20, 30, 40, 60, 80])
def test_likeness_holds_for_short_texts(length):
    """The words are made up at random."""
    rng = random.Random(length)
    texts = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=length)) for _ in range(100)]
    prints = [fingerprints.Fingerprint.of(t) for t in texts]
    near = [one.likeness(fingerprints.Fingerprint.of(fingerprints.half_replaced(a, b)))
            for one, a, b in zip(prints, texts, texts[1:])]
    apart = [one.likeness(other) for one, other in zip(prints, prints[1:])]
    assert sorted(near)[50] > 0.15 and sum(n > a for n, a in zip(near, apart)) >= 90


def test_token_files(spark, docs, none, monkeypatch):
    encoder, start, want = Encoder(vocabulary_text()), 0, set()
    for d, t in zip(IDS, TEXTS):
        ids = encoder.whole(t or "") + b"\0\0\0\0"
        want.add((d, start, len(ids) // 4, token_store.zlib.crc32(ids)))
        start += len(ids) // 4
    small = token_store.IdRanges.of(docs, 5_000)
    monkeypatch.setattr(token_store.IdRanges, "of", lambda docs: small)
    files = token_store.write_tokens(docs, vocabulary_text(), new_folder(spark, "tokens"))
    absent = spark.range(1, 900, 7).withColumnRenamed("id", "doc_id")
    assert files.count() > 3 and token_store.read_tokens(files, absent).count() == 0
    assert {tuple(r)[:4] for r in token_store.read_tokens(files, docs).collect()} == want
    monkeypatch.undo()
    assert token_store.write_tokens(none, vocabulary_text(), new_folder(spark, "tokens")).count() == 0


def test_perfect_hash_is_minimal():
    keys = np.random.default_rng(0).integers(0, 2**63, 5_000).astype(np.uint64)
    assert sorted(token_store.PerfectHash.of(keys).find(keys)) == list(range(5_000))


def test_factorisation_machine(spark, docs, none):
    model, rng = quality.FactorisationMachine(), np.random.default_rng(0)
    row = np.append(np.arange(12) * 16 + quality.WORDS, rng.integers(0, quality.WORDS, 9)).astype(np.int32)
    x = np.append(np.ones(12), np.full(9, 1 / 3))
    pairs = sum(model.vectors[a] @ model.vectors[b] * x[i] * x[j]
                for (i, a), (j, b) in itertools.combinations(enumerate(row), 2))
    assert model.score([row])[0] == pytest.approx(1 / (1 + np.exp(-pairs)), abs=1e-5)
    rows = [(i, f"plain words number {i} here" if i % 3 else f"###$$$ !!! {i} %%%", i % 3 > 0) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, good boolean")
    labels = table.selectExpr("doc_id", "CAST(good AS INT) AS quality")
    judged = quality.keep_good(table, labels)
    assert {r.doc_id for r in judged.collect()} == {i for i, _, good in rows if good}
    assert quality.keep_good(docs, labels.where("false")).count() == docs.count()
    assert quality.keep_good(none, labels).count() == 0


def test_encoder_equals_the_library_around_white_space():
    encoder = Encoder(vocabulary_text())
    for text in ("", " ", "  ", "a", " a b", "a  b", "a b ", "a b  ", "a\n b", "a \nb", "a b\n", "a b\n c d",
                 "a b \n", "a\tb c", "\na b c", "a <|endoftext|> b", "it's é ü2  z", "don't stop, Ünal #42 now"):
        assert encoder.encode(text) == encoder.whole(text), text


def test_encoder_equals_the_library_on_uncommon_letters():
    encoder = Encoder(vocabulary_text())
    for text in ("½ cup", "x² y³", "a½b 1½", "Ⅷ_a", "名前 です", "“a”–b… ‘s", "a\x1cb", "a\x85 b", "a　 b", "'S 's's"):
        assert encoder.encode(text) == encoder.whole(text), text


def test_encoder_merges_each_piece_once():
    encoder, merged = Encoder(vocabulary_text()), []
    model = encoder.model
    encoder.model = SimpleNamespace(tokenize=lambda piece: merged.append(piece) or model.tokenize(piece))
    text = "a word, one word. that word!\nThis word\nis the word; my word's end"
    assert encoder.encode(text) == encoder.whole(text)
    assert len(merged) == len(set(merged))
