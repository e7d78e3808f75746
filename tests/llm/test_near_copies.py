"""Near copies of texts and vectors, and components, against comparisons of all pairs."""

import random
import re
import string

import numpy as np
import pytest

from shelfcast.llm import caps, ngrams
from shelfcast.llm.components import components

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def _groups(ids, links):
    group = {i: i for i in ids}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for a, b in links:
        a, b = top(a), top(b)
        group[max(a, b)] = min(a, b)
    return {i: top(i) for i in ids}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 200), (7, 3)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "x long, y long")).collect()}
    expected = _groups({i for link in links for i in link}, links)
    assert found == {i: c for i, c in expected.items() if i != 200}
    assert components(spark.createDataFrame([], "x long, y long")).count() == 0


def _texts():
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(1, 5)))
    shared = " ".join(word() for _ in range(60))
    out = [None, "", " \n", "one", "ONE", "two words", "Two\twords", "x " * 9, "É b c d e f", "é b c d e f"]
    for base in range(25):
        text = [word() for _ in range(rng.choice([6, 20, 35, 90, 300]))]
        out.append(" ".join(text))
        for _ in range(rng.choice([0, 1, 2, 30])):
            copy = list(text)
            for _ in range(rng.randint(0, max(1, len(text) // 40))):
                copy[rng.randrange(len(copy))] = word()
            out.append(" ".join(copy))
    out += [f"{shared} {' '.join(word() for _ in range(k))}" for k in range(40)]
    return out + [" ".join(word() for _ in range(60_000))] + out[-9:]


@pytest.mark.parametrize(("size", "similarity", "frequent"), [(3, "0.9", 4), (5, "0.8", 4), (5, "0.8", 1), (2, "0.8", 40)])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, size, similarity, frequent):
    monkeypatch.setattr(ngrams, "FREQUENT_FROM", frequent)
    texts = _texts()
    rows = [(i * 3, t, 1, "clash") for i, t in enumerate(texts)]
    found = {r.doc_id: r for r in ngrams.link_near_copies(spark.createDataFrame(rows, "doc_id long, text string, n int, key string"), size, similarity).collect()}
    sets = {}
    for i, t, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER))
        sets[i] = {tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    percent = round(100 * float(similarity))
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    expected = _groups(sets, links)
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
    assert {i: r.component_id for i, r in found.items()} == expected
    assert len(links) > 300


def test_slices_find_the_same_groups(spark, monkeypatch):
    table = spark.createDataFrame(list(enumerate(_texts())), "doc_id long, text string")
    whole = sorted(ngrams.link_near_copies(table).collect())
    monkeypatch.setattr(ngrams, "SLICE_SETS", 50)
    monkeypatch.setattr(ngrams, "SLICE_SHINGLES", 20_000)
    turns = []
    monkeypatch.setattr(ngrams, "_sliced", lambda rows, by, slices, step, real=ngrams._sliced: turns.append(slices) or real(rows, by, slices, step))
    assert sorted(ngrams.link_near_copies(table).collect()) == whole
    assert turns.count(ngrams.SLICES) >= 4


def test_sets_of_frequent_shingles_meet_in_combinations():
    rng = np.random.default_rng(8)
    for n in (40, 300):
        one = np.unique(rng.integers(0, 2**63, n, dtype=np.uint64))
        frequent = rng.random(n) < 0.95
        found = ngrams.signatures(one, frequent, ngrams.Fraction(4, 5))
        assert len(np.setdiff1d(found, one)) > n / 10  # most are no shingles but combinations of two
        for _ in range(50):
            gone = rng.permutation(n)[: n // 10]
            new = rng.integers(0, 2**63, len(gone), dtype=np.uint64)
            values, marks = np.append(np.delete(one, gone), new), np.append(np.delete(frequent, gone), new % 2 > 0)
            order = np.argsort(values)
            assert np.isin(found, ngrams.signatures(values[order], marks[order], ngrams.Fraction(4, 5))).any()


def test_rows_that_share_or_lack_an_id(spark):
    text = "a b c d e f g h"
    table = spark.createDataFrame([(5, text), (5, text), (None, text), (None, text), (7, text), (8, "z"), (8, "y")], "doc_id long, text string")
    linked = ngrams.link_near_copies(table)
    assert sorted(map(str, linked.select("doc_id", "component_id").collect())) == sorted(
        f"Row(doc_id={a}, component_id={b})" for a, b in [(5, 5), (5, 5), (None, None), (None, None), (7, 5), (8, 8), (8, 8)]
    )
    assert [r.doc_id for r in ngrams.one_of_each_group(table, linked).orderBy("doc_id").collect()] == [None, None, 5, 8, 8]
    assert ngrams.link_near_copies(table.limit(0)).count() == 0


@pytest.mark.parametrize("size, n", [(64, 2000), (64, 100_000), (64, 1_000_000), (8, 1_000_000), (3, 100_000)])
def test_close_vectors_share_a_filter_in_tables_of_any_size(size, n):
    rng = np.random.default_rng(3)
    one, across = rng.normal(size=(2, 2000, size))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    across -= (across * one).sum(1, keepdims=True) * one
    other = 0.95 * one + (1 - 0.95**2) ** 0.5 * across / np.linalg.norm(across, axis=1, keepdims=True)
    code = caps.Code(size, n)
    assert np.mean([len(np.intersect1d(a, b)) > 0 for a, b in zip(code.filters(one), code.filters(other))]) > 0.95


def test_vector_links_equal_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(caps, "BLOCK", 50)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 16))
    raw = np.vstack([centres + rng.normal(size=centres.shape) * 0.12 for _ in range(8)] + [centres[:1] + rng.normal(size=(300, 16)) * 0.1])
    raw = np.vstack([raw, raw[:30], raw[:20] * 1e200])
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [float("inf")] * 16, [None] + [1.0] * 15, [1.0, 0.0], [1.0, 0.01]]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(raw)] + [(10_000 + i, v, 1) for i, v in enumerate(odd)]
    found = {r.vec_id: r for r in caps.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, id int")).collect()}
    unit = raw / np.abs(raw).max(1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    np.fill_diagonal(close, False)
    n = np.array([found[i].n_links for i in range(len(raw))])
    assert len(found) == len(rows) and (n <= close.sum(1)).all() and n.sum() > 0.99 * close.sum() > 20_000
    expected = _groups(range(len(raw)), list(zip(*(x.tolist() for x in np.nonzero(close)))))
    assert np.mean([found[i].component_id == c for i, c in expected.items()]) > 0.99
    assert [found[10_000 + i].n_links for i in range(len(odd))] == [0] * 6 + [1, 1]
    assert not found[10_007].kept and found[10_006].kept
    assert caps.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
