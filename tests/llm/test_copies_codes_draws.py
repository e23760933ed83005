"""Fingerprint groups, vector codes and resampling against brute force.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ferrodata.llm import resampling, simhash, vector_codes


def words(seed: int, n: int) -> list[str]:
    return [f"w{x}" for x in np.random.default_rng(seed).integers(0, 5000, n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, chains of near copies, odd texts, repeated rows, and columns that clash with the results'."""
    base = words(1, 400)
    rows = [(1, " ".join(base)), (2, " ".join(base).upper()), (7, None), (8, ""), (9, " \t"), (10, "two Words"),
            (11, "TWO\twords"), (12, "a b c"), (13, "é" * 40 + " Ünique text"), (14, "x-y " * 9000),
            (None, " ".join(base)), (1, " ".join(base))]
    changed = list(base)
    for i in range(20, 60):
        changed[7 * i % 400] = f"new{i}"
        rows.append((i, " ".join(changed)))
    return spark.createDataFrame(
        [(i, t, "x", 9, 9, "c", 1) for i, t in rows],
        "doc_id long, text string, bits string, n_words long, rank long, component_id string, node long")


def plain_fingerprint(text: str | None) -> int:
    found = (text or "").encode().lower().split()
    runs = [b" ".join(found[k:k + 3]) for k in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_all_pairs(bits: dict[int, int], most: int) -> dict[int, int]:
    group = {i: i for i in bits}
    changed = True
    while changed:
        changed = False
        for a in bits:
            for b in bits:
                if (bits[a] ^ bits[b]).bit_count() <= most and group[b] < group[a]:
                    group[a] = group[b]
                    changed = True
    return group


def test_near_copies_match_brute_force(docs, monkeypatch):
    monkeypatch.setattr(simhash, "TEXT_BYTES_AT_ONCE", 50)
    bits = {r.doc_id: plain_fingerprint(r.text) for r in docs.collect() if r.doc_id is not None}
    want = groups_by_all_pairs(bits, 2)
    assert len(set(want.values())) < len(set(bits.values()))
    got = simhash.near_copies(docs).collect()
    assert len(got) == docs.count()
    for r in got:
        if r.doc_id is None:
            assert r.component_id is None
        else:
            assert (r.bits % (1 << 64), r.component_id) == (bits[r.doc_id], want[r.doc_id])


@pytest.mark.parametrize("most", [0, 2, 3])
def test_crowded_fingerprints_match_brute_force(spark, monkeypatch, most):
    """Many fingerprints around a few centres, compared in small steps."""
    monkeypatch.setattr(simhash, "PAIRS_AT_ONCE", 50)
    rng = np.random.default_rng(most)
    centres = rng.integers(0, 2**64, 4, np.uint64)
    bits = {i: int(centres[i % 4]) for i in range(300)}
    for i in bits:
        for place in rng.integers(0, 64, rng.integers(0, 7)):
            bits[i] ^= 1 << int(place)
    masks = simhash.meeting_masks(most)
    rows = [(i, m, b & mask, b) for i, b in bits.items() for m, mask in enumerate(masks)]
    blocks = sorted({(m, key) for _, m, key, _ in rows})
    links = {i: {i} for i in bits}
    for block in blocks:
        here = [(i, b) for i, m, key, b in rows if (m, key) == block]
        first = simhash.near_groups(np.array([b for _, b in here], np.uint64), np.zeros(len(here), int), most)
        for (i, _), k in zip(here, first):
            links[i].add(here[k][0])
            links[here[k][0]].add(i)
    group = {i: i for i in bits}
    for _ in bits:
        group = {i: min(group[j] for j in links[i]) for i in bits}
    assert group == groups_by_all_pairs(bits, most)


def plain_codes(vectors: list[list[int]], parts: int, entries: int, rounds: int):
    width = len(vectors[0]) // parts
    pieces = [[v[p * width:(p + 1) * width] for v in vectors] for p in range(parts)]
    books = [[list(x) for x in piece[:entries]] for piece in pieces]

    def nearest(x, book):
        return min((sum((a - b) ** 2 for a, b in zip(x, e)), k) for k, e in enumerate(book))

    for _ in range(rounds):
        for piece, book in zip(pieces, books):
            chosen = [nearest(x, book)[1] for x in piece]
            for k in range(len(book)):
                mine = [x for x, c in zip(piece, chosen) if c == k]
                if mine:
                    book[k] = [sum(column) // len(mine) for column in zip(*mine)]
    found = [[nearest(x, book) for x in piece] for piece, book in zip(pieces, books)]
    return ([bytes(f[i][1] for f in found) for i in range(len(vectors))],
            [sum(f[i][0] for f in found) for i in range(len(vectors))], books)


@pytest.mark.parametrize("grid,entries", [(3, 12), (4000, 40)])
def test_vector_codes_match_brute_force(spark, monkeypatch, grid, entries):
    """A coarse grid gives many ties and repeated vectors; a fine one gives bounds to skip by."""
    monkeypatch.setattr(vector_codes, "CLOSEST", 6)
    monkeypatch.setattr(vector_codes, "LEAST_CLOSEST", 2)
    whole = np.random.default_rng(grid).integers(-grid, grid, (400, 8)).tolist()
    rows = [(i, [x / 1024 + 0.0001 for x in v], i % 3 or None, "z") for i, v in enumerate(whole)]
    odd = [(900, None, 1, "z"), (901, [None] * 8, 1, "z"), (902, [float("nan")] * 8, 1, "z"),
           (903, [float("inf")] * 8, None, "z"), (904, [], 1, "z"), (905, [0.5] * 3, 1, "z")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int, code string")
    coded, books = vector_codes.encode_vectors(table.repartition(3), parts=4, entries=entries)
    codes, errors, want = plain_codes(whole, 4, entries, 4)
    got = {r.vec_id: r for r in vector_codes.with_label_error(coded).collect()}
    assert books.tolist() == want
    assert {i: (bytes(r.code), r.error) for i, r in got.items()} == dict(enumerate(zip(codes, errors)))
    for label in (None, 1, 2):
        assert {r.label_error for i, r in got.items() if (i % 3 or None) == label} == {
            sum(e for i, e in enumerate(errors) if (i % 3 or None) == label)}
    numbers = ",".join(str(x) for book in want for entry in book for x in entry)
    assert vector_codes.codebook_digest(books) == hashlib.sha256(numbers.encode()).hexdigest()


def test_bounds_spare_most_distances():
    rng = np.random.default_rng(1)
    entries = rng.integers(-2000, 2000, (64, 4))
    vectors = entries[rng.integers(0, 64, 3000)] + rng.integers(-150, 150, (3000, 4))
    known, _ = vector_codes.measure_all(vectors, entries, 8)
    later = entries + rng.integers(-20, 20, entries.shape)
    moved = np.sqrt(((later - entries) ** 2).sum(1))
    bounds, best, depth = vector_codes.measure_uncertain(vectors, later, moved, known)
    want = vector_codes.squared_distances(vectors, later)
    assert (bounds.closest[:, 0] == want.argmin(1)).all() and (best == want.min(1)).all()
    assert (depth == 1).mean() > 0.8
    assert (bounds.lower <= np.sqrt(np.take_along_axis(want, bounds.closest, 1)) + 1e-6).all()


def test_vector_codes_of_uneven_long_and_missing_vectors(spark):
    schema = "vec_id long, embedding array<float>, label string"
    coded, books = vector_codes.encode_vectors(spark.createDataFrame([], schema))
    assert coded.count() == 0 and books.size == 0
    uneven = [(1, [1.0, 2.0, 3.0, 4.0, 5.0], None), (2, [1e30, -1e30, 0.0, 0.0, 0.0], "a"), (None, [0.0] * 5, "a"),
              (1, [1.0, 2.0, 3.0, 4.0, 5.0], None)]
    coded, books = vector_codes.encode_vectors(spark.createDataFrame(uneven, schema), rounds=0)
    assert books.shape == (4, 4, 2) and books[0, 2].tolist() == [8192 * 1024, -8192 * 1024]
    assert sorted((r.vec_id or 0, r.error) for r in coded.collect()) == [(0, 0), (1, 0), (1, 0), (2, 0)]


def plain_features(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return found, found + [f"{a} {b}" for a, b in zip(found, found[1:])]


def test_resampling_matches_brute_force(docs, spark, monkeypatch):
    monkeypatch.setattr(resampling, "TEXT_BYTES_AT_ONCE", 2000)
    target = spark.createDataFrame([("w1 W2, new20 new21!",), (None,), (" ".join(words(1, 50)),)], "text string")
    bucket = lambda f: zlib.crc32(f.encode()) % 10_000
    raw, wanted = [0] * 10_000, [0] * 10_000
    for counts, table in ((raw, docs), (wanted, target)):
        for r in table.collect():
            for f in plain_features(r.text)[1]:
                counts[bucket(f)] += 1
    gain = [math.floor(1000 * math.log((t + 1) * (sum(raw) + 10_000) / ((s + 1) * (sum(wanted) + 10_000))))
            for s, t in zip(raw, wanted)]
    want = []
    for r in docs.collect():
        found, features = plain_features(r.text)
        weight = sum(gain[bucket(f)] for f in features) // len(features) if features else 0
        h = int(hashlib.sha256(f"7:{r.doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))) if r.doc_id is not None else None
        want.append([r.doc_id, len(features), weight, score, len(found) >= 20 and r.doc_id is not None])
    able = sorted((-s, i) for i, _, _, s, ok in want if ok)
    drawn = able[:len(able) * 25 // 100]
    got = resampling.resample(docs, target).collect()
    plain = lambda rows: sorted(rows, key=str)
    assert plain((r.doc_id, r.n_features, r.weight, r.score) for r in got) == plain(tuple(w[:4]) for w in want)
    ranked = sorted((r.rank, -r.score, r.doc_id) for r in got if r["rank"] is not None)
    assert ranked == [(k + 1, s, i) for k, (s, i) in enumerate(drawn)]


def test_draws_take_longer_features_and_prefer_the_target(spark):
    rows = [(i, " ".join(words(i, 60) if i % 2 else ["good", "plain", "words"] * 20)) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = resampling.resample(table, spark.createDataFrame([("good plain words " * 9000,)], "text string"), longest=3)
    assert got.agg(F.max("n_features")).first()[0] == 60 + 59 + 58
    assert got.where("rank is not null").count() == 50
    assert got.where("rank is not null and doc_id % 2 = 0").count() > 40


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_copies(none).count() == 0
    assert resampling.resample(none, none).count() == 0


def test_token_pieces_match_the_tokenizer(spark):
    """Ids, cuts and checksums, also of a text with very long white space."""
    from tokenizers import Tokenizer

    from ferrodata.llm import packing

    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    texts = {1: "Some plain words, and été!\n", 2: None, 3: " " * 1_000_000 + "end", 4: "a b " * 3000, 5: "x<|endoftext|>y"}
    got = packing.token_pieces(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), vocabulary)
    tokenizer = Tokenizer.from_file(f"{vocabulary}.json")
    want = []
    for doc, text in texts.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        ends = range(len(ids), 0, -2048)
        for piece, end in enumerate(sorted(ends)):
            start = max(0, end - 2048)
            want.append((doc, piece, start, end - start, zlib.crc32(np.array(ids[start:end], "<u4").tobytes())))
    assert sorted(map(tuple, got.collect())) == want


def test_likeness_of_a_sentence_repeated_very_often(spark):
    from ferrodata.llm.fingerprints import fingerprint, likeness

    long = "This sentence comes again and again.\n" * 40_000
    row = spark.createDataFrame([(long, long[:len(long) * 3 // 4] + "Something else is said here. " * 12_000)], "a string, b string")
    assert row.select(likeness(fingerprint("a"), fingerprint("b")).alias("like")).first().like > 0.6
