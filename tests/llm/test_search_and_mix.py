"""Spelling variants, lexical search and the source mix on small tables with odd rows, against plain Python."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from parley.llm import lexical_search, source_mix, spelling_variants

SCHEMA = "doc_id long, text string, source string, n long, m long, word string, rank int, shard int, size string"


def _docs(spark, texts, ids=None):
    """Documents with columns whose names clash with those that the operators use."""
    rows = [((ids or range(1, 10**6))[i], t, None if i % 4 == 3 else f"s{i % 4}", 1, 2, "clash", 0, 9, "big")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(3)
    letters = list("abcéÉ")
    words = ["".join(rng.choice(letters, rng.integers(5, 9))) for _ in range(60)]
    out = [" ".join(rng.choice(words, rng.integers(1, 90))) for _ in range(80)]
    return [None, "", " \n", "... 123", "Wörter WÖRTER wörter", *out, out[0], out[0], "x" * 100_000, " ".join(words) * 40]


def _edits(a, b):
    """One inserted, deleted or replaced letter apart."""
    if len(a) < len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(b))
    return a != b and len(a) - len(b) < 2 and (a[same + 1:] == b[same + (len(a) == len(b)):])


def test_variants_match_all_pairs(spark, texts):
    count = Counter()
    for i, text in enumerate(texts, 1):
        for word in re.findall("[A-Za-zÀ-ÿ]+", _lower(text)):
            h = zlib.crc32(f"{i}:{word}".encode())
            count[word if h % 7 else word[: h % len(word)] + word[h % len(word) + 1 :]] += 1
    count = {w: n for w, n in count.items() if len(w) >= 6 and n >= 2}
    near = {w: [x for x in count if _edits(w, x)] for w in count}
    form = {w: min(x, key=lambda y: (-count[y], y)) if x else None for w, x in near.items()}
    form = {w: f if f and count[f] >= 5 * count[w] else None for w, f in form.items()}
    root = {}
    for w in sorted(count, key=count.get, reverse=True):
        root[w] = root[form[w]] if form[w] else w
    words = spelling_variants.count_words(_docs(spark, texts), least_count=2, noise=7)
    got = {r.word: r for r in spelling_variants.group_variants(words).collect()}
    assert {w: (r.form, r.root, r.n, r.n_near, r.form_n) for w, r in got.items()} == {
        w: (form[w], root[w], n, len(near[w]), count.get(form[w])) for w, n in count.items()}
    assert any(form.values())


def test_roots_follow_long_chains(spark):
    """Words made up for the test, each five times as frequent as the one before."""
    chain = ["abcdef" + "x" * i for i in range(7)]
    words = spark.createDataFrame([(w, 5**i) for i, w in enumerate(chain)], "word string, n long")
    assert {r.root for r in spelling_variants.group_variants(words).collect()} == {chain[-1]}
    assert spelling_variants.group_variants(words.limit(0)).count() == 0


def _ranked(docs, items, top=10):
    terms = {i: Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", _lower(t))) for i, t in docs}
    terms = {i: c for i, c in terms.items() if c}
    size, df = {i: sum(c.values()) for i, c in terms.items()}, Counter(t for c in terms.values() for t in c)
    out = set()
    for item, text in items:
        score = Counter()
        for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", _lower(text)):
            w = math.floor(1000 * math.log((2 * len(terms) + 2) / (2 * df[t] + 1)))
            for i, c in terms.items():
                if c[t]:
                    m = 25 + 75 * size[i] * len(terms) // sum(size.values())
                    score[i] += w * (10**9 * c[t] // (1000 * c[t] + 8 * m))
        best = sorted((-s, i) for i, s in score.items() if s > 0)[:top]
        out |= {(item, k, i, -s) for k, (s, i) in enumerate(best, 1)}
    return out


@pytest.mark.parametrize("small", [False, True])
def test_search_equals_scoring_all_documents(spark, texts, monkeypatch, small):
    if small:  # several blocks, segments and visits
        monkeypatch.setattr(lexical_search, "BLOCK_CHARS", 2000)
        monkeypatch.setattr(lexical_search, "SEGMENT_POSTINGS", 300)
        monkeypatch.setattr(lexical_search, "VISIT", 3)
    items = [(1, texts[7]), (2, None), (3, "nowhere"), (4, texts[8] + " " + texts[8]), (5, "WÖRTER"), (6, texts[-1]), (None, "x")]
    table = spark.createDataFrame(items, "item_id long, text string")
    got = lexical_search.best_documents(_docs(spark, texts), table).collect()
    assert {tuple(r) for r in got} == _ranked(enumerate(texts, 1), items[:-1]) and len(got) == len({tuple(r) for r in got})
    assert lexical_search.best_documents(_docs(spark, texts).limit(0), table).count() == 0
    assert lexical_search.best_documents(_docs(spark, texts), table.limit(0)).count() == 0


def test_rows_without_or_with_the_same_id_in_a_search(spark):
    docs = _docs(spark, ["red fox", "red fox", "red hen", "red fox", "hen"], [1, 1, 2, None, 3])
    got = lexical_search.best_documents(docs, spark.createDataFrame([("a", "fox")], "item_id string, text string"))
    assert [(r.item_id, r["rank"], r.doc_id) for r in got.orderBy("rank").collect()] == [("a", 1, 1), ("a", 2, 1)]


def test_shares_stop_at_what_a_source_can_give():
    assert source_mix.share_out([10, 10, 10], [1, 1, 1]) == [10, 10, 10]
    assert source_mix.share_out([1, 100, 100], [2, 1, 1]) == [3, 99, 99]
    assert source_mix.share_out([0, 5], [1, 1]) == [0, 5] and source_mix.share_out([], []) == []


def test_dealt_blocks_are_disjoint_and_complete():
    quotas = np.array([5, 0, 40, 1000])
    runs = [source_mix.deal(quotas, k, 7, seed=1) for k in range(7)]
    assert (sum(c for _, c in runs) == quotas).all()
    assert all((runs[k][0] + runs[k][1] == runs[k + 1][0]).all() for k in range(6))
    assert {int(c.sum()) for _, c in runs} <= {149, 150}


def test_mix_meets_its_targets(spark):
    rng = np.random.default_rng(4)
    size = [int(x) for x in rng.integers(1, 60, 400)] + [9000, 0, None]
    source = [["a", "b", "c", None][min(3, int(x))] for x in rng.exponential(1, 403)]
    docs = spark.createDataFrame([(i, source[i], size[i], "text", 1) for i in range(403)],
                                 "doc_id long, source string, size long, text string, place int")
    got = source_mix.mix_sources(docs, [1, 2, 3], shard_words=1500, block_words=100).collect()
    total, taken, target = Counter(), Counter(), {}
    for i, s in enumerate(source):
        total[s] += size[i] or 0
    for r in got:
        taken[r.source] += r.words
        target[r.source] = r.target
        assert r.source_size == total[r.source] and r.text == "text" and (r.shard is None) == (r.words == 0)
    names = ["a", "b", "c", None]
    assert [target[s] for s in names] == pytest.approx(source_mix.share_out([total[s] for s in names], [1, 2, 3, 1]))
    assert all(0 <= taken[s] - target[s] + 0.5 <= 1 for s in names)
    assert {r.doc_id for r in got} == set(range(403))
    times = Counter(r.doc_id for r in got)
    assert max(times.values()) <= 3 and max(r.words for r in got) <= 9000
    shards = Counter()
    for r in got:
        shards[r.shard] += r.words
    assert len(shards) > 5
    again = source_mix.mix_sources(docs.repartition(5), [1, 2, 3], shard_words=1500, block_words=100)
    assert sorted(again.collect(), key=str) == sorted(got, key=str)
    assert source_mix.mix_sources(docs.limit(0), [1]).count() == 0


def test_equal_rows_are_taken_alike(spark):
    docs = spark.createDataFrame([(1, "a", 10)] * 4 + [(2, "b", 100)], "doc_id long, source string, size long")
    got = source_mix.mix_sources(docs, [1, 9]).collect()
    assert sorted(r.words for r in got if r.source == "a") == [4] * 4  # 14 of 40 words
    assert sum(r.words for r in got if r.source == "b") == 126
