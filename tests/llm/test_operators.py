"""Corpus operators against brute force, round trips and held-out accuracy.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ferrodata.llm import fingerprints, language, mixing, neighbours, packing, preferences, quality, toxicity
from ferrodata.llm.components import connected_components
from ferrodata.llm.repeated_passages import remove_repeated_passages
from ferrodata.llm.similar_documents import similar_groups

DOCS = "doc_id long, text string, lang string, source string, n_words long"


def words(seed: int, n: int) -> list[str]:
    return [f"w{x}" for x in np.random.default_rng(seed).integers(0, 5000, n)]


@pytest.fixture(scope="module")
def docs(spark):
    base, passage = words(1, 120), words(2, 20)
    rows = [(1, " ".join(base)), (2, " ".join(base)), (3, " ".join(base[:110] + words(3, 10))),
            (4, " ".join(words(4, 60) + passage)), (5, " ".join(passage + words(5, 60))), (6, None), (7, ""),
            (8, "two words"), (9, "TWO\twords"), (10, "a " * 3000), (None, " ".join(base)), (1, " ".join(base)),
            (11, " ".join(base[:60] + words(6, 60)))]
    return spark.createDataFrame([(i, t, None, "abc"[k % 3] if k % 4 else None, 9) for k, (i, t) in enumerate(rows)], DOCS)


def test_repeated_passages_match_brute_force(docs):
    seen, want = {}, {}
    rows = sorted({(r.doc_id, r.text or "") for r in docs.collect() if r.doc_id is not None})
    for i, text in rows:
        found = text.split()
        windows = [tuple(found[k:k + 13]) for k in range(len(found) - 12)]
        gone = {j for k, w in enumerate(windows) if seen.get(w, i) < i for j in range(k, k + 13)}
        for w in windows:
            seen.setdefault(w, i)
        want[i] = (len(found), len(gone), " ".join(w for j, w in enumerate(found) if j not in gone))
    got = remove_repeated_passages(docs).collect()
    assert len(got) == docs.count()
    for r in got:
        if r.doc_id is None:
            assert r.n_removed == 0
        else:
            assert (r.n_words, r.n_removed, r.kept_text) == want[r.doc_id]


def assert_groups_match_brute_force(docs):
    sets = {}
    for r in docs.where("doc_id is not null").collect():
        found = (r.text or "").lower().split()
        sets[r.doc_id] = {tuple(found[k:k + 5]) for k in range(max(1, len(found) - 4))} if found else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = similar_groups(docs).collect()
    assert len(got) == docs.count()
    for r in got:
        assert r.component_id == (None if r.doc_id is None else group[r.doc_id])
        assert r.doc_id is None or r.n_shingles == len(sets[r.doc_id])


def test_similar_groups_match_brute_force(docs):
    assert_groups_match_brute_force(docs)


def test_near_copies_of_different_length_with_different_hubs(spark):
    texts = []
    for k in range(0, 60, 10):
        short, origin = words(100 + k, 165), words(101 + k, 400)
        # The longer copy quotes a passage of `origin`, whose own near copies lack that passage.
        texts += [short, short + words(102 + k, 9) + origin[:30], origin]
        texts += [origin[30:] + words(103 + k + n, 10) for n in range(4)]
    rows = [(i, " ".join(text)) for i, text in enumerate(texts)]
    assert_groups_match_brute_force(spark.createDataFrame(rows, "doc_id long, text string"))


def test_components_of_a_long_chain(spark):
    links = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == dict.fromkeys(range(61), 0)


def test_fingerprints_add_up(spark):
    rows = [("one line here\nand another", "and another\none line here", "one line here", "and another"), ("", None, "", "")]
    df = spark.createDataFrame(rows, "text string, turned string, first string, second string")
    print_ = fingerprints.fingerprint
    got = df.select(print_("text").alias("a"), print_("turned").alias("b"),
                    fingerprints.inserted(print_("first"), print_("second")).alias("c"),
                    fingerprints.deleted(print_("text"), print_("second")).alias("d"), print_("first").alias("e"),
                    fingerprints.likeness(print_("text"), print_("first")).alias("near")).collect()
    assert all(r.a == r.b == r.c and r.d == r.e for r in got)
    assert 0.3 < got[0].near < 1 and got[1].near == 1


def test_best_packing_of_a_hard_case():
    counts = np.bincount([60] * 3 + [40] * 2 + [35, 30, 25, 25, 20, 5], minlength=101)
    found = packing.complete_bins(counts, 100)
    used = np.bincount([x for filling, n in found for x in filling * n], minlength=101)
    assert (used == counts).all() and all(sum(f) <= 100 for f, _ in found)
    assert sum(n for _, n in found) == -(-int((np.arange(101) * counts).sum()) // 100)


def fewest_bins(items: list[int], room: int) -> int:
    """By trying every order of filling: for each subset, the fewest bins and the least in the last one."""
    best = [(0, room)] + [(len(items) + 1, 0)] * (2 ** len(items) - 1)
    for have, (bins, last) in enumerate(best):
        for i, item in enumerate(items):
            if not have >> i & 1:
                more = (bins, last + item) if last + item <= room else (bins + 1, item)
                best[have | 1 << i] = min(best[have | 1 << i], more)
    return best[-1][0]


def test_packings_of_few_pieces_are_the_best():
    random = np.random.default_rng(7)
    cases = [random.integers(5, 60, random.integers(2, 10)).tolist() for _ in range(150)]
    for items in [[15, 17, 18, 21, 25, 30, 30, 44], [100], [1], *cases]:
        found = packing.complete_bins(np.bincount(items, minlength=101), 100)
        assert sorted(x for filling, n in found for x in filling * n) == sorted(items)
        assert all(sum(filling) <= 100 for filling, _ in found)
        assert sum(n for _, n in found) == fewest_bins(items, 100)


def test_packing_has_no_gaps(spark):
    lengths = np.random.default_rng(3).integers(1, 101, 500)
    pieces = spark.createDataFrame([(i % 300, 0, int(n), 5) for i, n in enumerate(lengths)],
                                   "doc_id long, piece int, length long, offset int")
    ends = {}
    rows = packing.pack(pieces, 100).orderBy("sequence_id", "offset").collect()
    for r in rows:
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert len(rows) == 500 and max(ends.values()) <= 100
    assert packing.pack(pieces.limit(0), 100).count() == 0


def test_targets_stop_at_three_passes():
    assert mixing.targets([10, 1000], [5, 2]) == [30, 980]
    assert mixing.targets([0, 0], [5, 2]) == [0, 0]


def test_permutations_and_shards_cover_everything():
    for size in (1, 2, 7, 1000):
        found = mixing.permuted(np.arange(size), np.full(size, size), np.full(size, 3))
        assert sorted(found.tolist()) == list(range(size))
    totals = np.array([70, 0, 25])
    held = [mixing.shard_counts(k, 10, 10, totals, 1) for k in range(10)]
    assert (sum(h for _, h in held) == totals).all()
    assert all((b == sum(h for _, h in held[:k])).all() for k, (b, _) in enumerate(held) if k)


def test_draws_from_billions_of_slots_keep_shares():
    held = np.array([3_000_000_000, 1_000_000_000, 0, 5])
    draws = [mixing.drawn(held, 2_000_000_000, np.random.default_rng(k)) for k in range(20)]
    assert all(d.sum() == 2_000_000_000 and (d >= 0).all() and (d <= held).all() for d in draws)
    assert len({d[0] for d in draws}) > 1 and all(abs(d[0] - 1_500_000_000) < 200_000 for d in draws)


def test_mix_meets_targets(docs):
    sizes, pieces = mixing.mix_sources(docs, block_words=8)
    taken = {r.doc_id: r.n for r in pieces.groupBy("doc_id").agg(F.sum("words").alias("n")).collect()}
    total = sum(r["size"] for r in sizes.collect())
    assert sizes.count() == docs.count() and abs(sum(taken.values()) - total) < 60
    assert all(taken.get(r.doc_id, 0) <= 3 * r["size"] * (2 if r.doc_id == 1 else 1) for r in sizes.collect())


def test_neighbours_of_odd_vectors(spark):
    random = np.random.default_rng(4)
    table = random.standard_normal((300, 8))
    table[50] = table[51]
    rows = [(i, v.tolist()) for i, v in enumerate(table)]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (904, [1.0, 2.0]), (None, [1.0] * 8)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    hit = 0
    found = neighbours.nearest_vectors(df, df.where("vec_id % 100 = 0"), 5).toPandas()
    assert sorted(found.query_id.unique()) == [0, 100, 200]
    for query, part in found.groupby("query_id"):
        distance = np.sqrt(((table - table[query])**2).sum(1))
        distance[query] = np.inf
        hit += len(set(part.vec_id) & set(np.argsort(distance)[:5]))
        assert np.allclose(part.score, distance[part.vec_id])
    assert hit >= 14


def test_neighbour_index_verifies_a_small_share():
    table = np.random.default_rng(8).standard_normal((12_000, 64))
    index = neighbours.CollisionIndex(table)
    hit = verified = 0
    for query in range(20):
        rows, distance = index.search(table[query], 11)
        true = np.sqrt(((table - table[query]) ** 2).sum(1))
        assert np.allclose(distance, true[rows])
        hit += np.isin(np.argsort(true)[1:11], rows).sum()
        verified += len(rows)
    assert hit >= 180 and verified < 0.2 * 20 * len(table)


def test_preference_pair(spark):
    # A made-up conversation.
    start = [(1, 0, "user", "Hi", 1), (1, 1, "assistant", "Hello", 1), (1, 2, "user", None, 1)]
    kind = "pair_id long, turn long, role string, text string, prompt int"
    chosen = spark.createDataFrame(start + [(1, 3, "assistant", "Good", 1), (2, 0, "user", "x", 1)], kind)
    rejected = spark.createDataFrame(start + [(1, 3, "assistant", "Bad", 1), (1, 3, "assistant", "Bad", 1), (2, 0, "user", "x", 1)], kind)
    rows = {r.pair_id: r for r in preferences.format_preferences(chosen, rejected).collect()}
    pair = rows[1]
    assert pair.prompt_turns == 3 and pair.prompt.count("<|im_start|>") == 3
    assert [pair.rejected_completion[a:b] for a, b in pair.rejected_mask] == ["Bad<|im_end|>"]
    assert [pair.chosen_completion[a:b] for a, b in pair.chosen_mask] == ["Good<|im_end|>"]
    assert rows[2].chosen_completion == rows[2].rejected_completion == ""


def test_segments_join_only_when_it_pays():
    scores = np.array([5.0, 5.0, 5.0])
    assert toxicity.segments(np.array([0, 3, 90]), scores, 0.3) == [(0, 3, pytest.approx(9.4)), (90, 90, pytest.approx(5))]


def best_segments(scores: np.ndarray, first: int = 0) -> list[tuple[int, int, float]]:
    """The segment with the largest sum, and the same again on either side of it."""
    sums = np.append(0, np.cumsum(scores))
    gain, a, b = max(((sums[b] - sums[a], a, b) for b in range(len(sums)) for a in range(b)), default=(0, 0, 0))
    if gain <= 0:
        return []
    return [*best_segments(scores[:a], first), (first + a, first + b - 1, pytest.approx(gain)),
            *best_segments(scores[b:], first + b)]


def test_segments_match_brute_force():
    random = np.random.default_rng(9)
    for _ in range(50):
        places = np.sort(random.choice(40, 9, replace=False))
        every = np.full(40, -0.4)
        every[places] = random.uniform(0.1, 4, 9)
        assert toxicity.segments(places, every[places], 0.4) == best_segments(every)


def test_toxic_terms_are_weighed_by_the_words_of_clean_texts(spark):
    # Made-up texts: 100 short toxic ones, and 200 clean ones of 2,000 words, 10 of them with the term.
    rows = [(i, "the sun blargh", 1) for i in range(100)]
    rows += [(i, "the sun " * 1000 + "blargh" * (i < 110), 0) for i in range(100, 300)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(df, df)
    want = toxicity._decay(np.array([10 / 400_010]), model.scores, toxicity.WORD_COST)
    assert len(model.terms) == 1 and model.decay == pytest.approx(want, rel=0.01)


def test_classifiers_on_held_out_rows(spark):
    random = np.random.default_rng(5)
    plain = lambda: " ".join(random.choice(["the", "sun", "rises", "over", "green", "hills", "today"], 40))
    fremd = lambda: " ".join(random.choice(["die", "sonne", "geht", "über", "grünen", "hügeln", "auf"], 40))
    rows = []
    for i in range(400):
        text = fremd() if i % 4 == 1 else plain()
        if i % 10 == 3:
            text = text.replace(" ", " ### ")
        if i % 10 == 7:
            text += " you blargh " + plain()
        rows.append((i, text, "de" if i % 4 == 1 else "en", int(i % 10 != 3), int(i % 10 == 7)))
    df = spark.createDataFrame(rows + [(900, None, None, None, None), (901, "", "en", None, None)],
                               "doc_id long, text string, lang string, quality int, toxic int")
    fit, rest = df.where("doc_id % 3 <> 0"), df.where("doc_id % 3 = 0 or doc_id >= 900")
    good = quality.fit_quality(fit, fit.where("quality = 1"), quality.class_prior(fit, "quality"))
    toxic = toxicity.fit_toxicity(fit, fit)
    known = language.fit_language(fit)
    got = rest.select("*", quality.quality_score(good)("text").alias("q"), toxicity.toxicity(toxic)("text").alias("t"),
                      language.language(known)("text").alias("l")).collect()
    for r in got:
        if r.doc_id < 900:
            assert (r.q >= 0.3) == r.quality and (r.t.score >= 0.7) == r.toxic and r.l.lang == r.lang
            assert all(b"blargh" in r.text.encode()[p.start:p.end] for p in r.t.passages)
        else:
            assert 0 <= r.q <= 1 and r.t.passages == [] and r.l.lang == "und"
    none = df.limit(0)
    assert language.fit_language(none).names == []
    assert toxicity.fit_toxicity(none, none).prior == 0.5
    assert quality.fit_quality(none, none, 0.5).prior == 0.5
