"""Shingle overlap, spelling variants and whitening against brute-force versions on small rows."""

from __future__ import annotations

import os
import random
import re
import sys
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from corpora import SCHEMA, documents, odd_texts, prose, rows

from cadlake.llm import jaccard_join, spelling, whitening


def shingle_set(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    size = min(5, len(words))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()


def linked_groups(texts: list) -> dict[int, int]:
    """Smallest position that links lead to, by comparing all pairs."""
    sets = list(map(shingle_set, texts))
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return dict(enumerate(group))


def edited(text: str, seed: int, edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10_000)}"
    return " ".join(words)


def near_copies() -> list[str]:
    """Copies of one text with up to five changed words each, and texts that share only a long passage."""
    base, passage = prose(5, 120), prose(6, 50)
    return [edited(base, i, i % 6) for i in range(60)] + [f"{passage} {prose(100 + i, 60)}" for i in range(20)]


@pytest.mark.parametrize("tree_points", [jaccard_join.TREE_POINTS, 8])
def test_overlap_groups_equal_all_pairs(spark, monkeypatch, tree_points):
    monkeypatch.setattr(jaccard_join, "TREE_POINTS", tree_points)
    texts = odd_texts() + near_copies()
    more = [(None, *rows([texts[3]])[0][1:]), (None, *rows([texts[-1]])[0][1:])]
    got = jaccard_join.similar_documents(documents(spark, texts, more)).collect()
    named = {r.doc_id: r for r in got if r.doc_id is not None}
    assert {i: r.component_id for i, r in named.items()} == linked_groups(texts)
    assert {i: r.n_shingles for i, r in named.items()} == {i: len(shingle_set(t)) for i, t in enumerate(texts)}
    assert [r.component_id for r in got if r.doc_id is None] == [None, None]


def test_overlap_join_skips_no_frequent_shingle(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "LEAST_FREQUENT", 1)
    texts = near_copies()
    got = {r.doc_id: r.component_id for r in jaccard_join.similar_documents(documents(spark, texts)).collect()}
    assert got == linked_groups(texts)


def test_shingles_of_a_whole_batch_equal_those_of_each_text():
    texts = [*(t or "" for t in odd_texts()), *near_copies(), "a b", "A\tb ", "a b a b a b a b", "b a", "a", "", " \n"]
    expected = list(map(shingle_set, texts))
    found = jaccard_join.shingle_sets(pa.array(texts), 5)
    assert all((np.diff(f.astype(object)) > 0).all() for f in found)
    found = [set(f.tolist()) for f in found]
    assert [len(f) for f in found] == [len(e) for e in expected]
    assert [[len(f & g) for g in found] for f in found] == [[len(e & g) for g in expected] for e in expected]
    assert jaccard_join.shingle_sets(pa.array([], pa.string()), 5) == []


def test_count_tree_bounds_the_overlap():
    rng = np.random.default_rng(3)
    points = rng.poisson(1.5, (300, 12))
    sizes, parts = points.sum(axis=1), np.arange(300) // 2
    order = np.argsort(sizes)
    tree = jaccard_join.CountTree(points[order], sizes[order], parts[order])
    found = {(int(q), int(order[p])) for who, p in tree.search(points, sizes, parts, 80) for q in who}
    shared = np.minimum(points[:, None], points[None]).sum(axis=2)
    enough = (180 * shared >= 80 * (sizes[:, None] + sizes)) & (parts[:, None] != parts)
    assert found == set(zip(*map(np.ndarray.tolist, np.nonzero(enough)), strict=True))


def test_a_tree_compares_a_box_of_points_in_one_step(monkeypatch):
    points = np.ones((jaccard_join.BOX_POINTS, 4), dtype=np.uint8)
    sizes, parts = points.sum(axis=1, dtype=np.int64), np.arange(len(points))
    tree, steps = jaccard_join.CountTree(points, sizes, parts), []
    minimum = np.minimum
    monkeypatch.setattr(np, "minimum", lambda *sides: steps.append(1) or minimum(*sides))
    found = {(q, p) for who, p in tree.search(points, sizes, parts, 80) for q in who.tolist()}
    assert found == {(q, p) for q in range(len(points)) for p in range(len(points)) if q != p}
    assert len(steps) == len(tree.levels)


def test_points_keep_what_the_counts_leave_out():
    counts = np.zeros((2, jaccard_join.GROUPS), dtype=np.uint8)
    counts[:, :3] = [[255, 1, 0], [0, 2, 0]]
    column = pa.chunked_array([[row.tobytes() for row in counts]])
    points = jaccard_join._points(column, np.array([70_000, 2]))
    assert points[:, -1].tolist() == [69_744, 0] and points.sum(axis=1).tolist() == [70_000, 2]
    assert jaccard_join._points(column[1:], np.array([2])).dtype == np.uint8


WORDS = "communication committee definitely embarrassment naïvement élégance übermäßig straße occurrence recommendation".split()


def spelled(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choices(WORDS, weights=range(len(WORDS), 0, -1), k=300))


def test_spelling_variants_equal_all_pairs(spark):
    long = "x" * 300
    texts = [*map(spelled, range(8)), "Élégance élegance ELEGANCE×ab 日本語 communicatiom communicatiom", f"{long} {long} {long}y {long}y", None, ""]
    counts = Counter()
    for i, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{i}:{run}".encode())
            counts[run[: h % len(run)] + run[h % len(run) + 1 :] if h % 31 == 0 else run] += 1
    n = {w: c for w, c in counts.items() if len(w) >= 7 and c >= 2}

    def one_edit(word):
        letters = sorted(set("".join(n)))
        parts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
        edits = {a + b[1:] for a, b in parts if b} | {a + c + b[k:] for a, b in parts for c in letters for k in (0, 1)}
        return (edits & n.keys()) - {word}

    want, form = {}, {}
    for word in n:
        near = one_edit(word)
        best = min(near, key=lambda w: (-n[w], w), default=None)
        form[word] = best if best and n[best] >= 10 * n[word] else None
        want[word] = (n[word], len(near), form[word], n.get(form[word]))
    assert any(form.values())
    got = spelling.spelling_variants(spelling.word_counts(documents(spark, texts), one_in=31)).collect()
    assert {r.word: (r.n, r.n_near, r.form, r.form_n) for r in got} == want
    for r in got:
        root = r.word
        while form[root]:
            root = form[root]
        assert r.root == root


def test_roots_follow_forms_to_the_last(spark):
    counts = [("abcdefgh", 100_000), ("abcdefgx", 5_000), ("abcdefyx", 200), ("abcdezyx", 10), ("abcdwzyx", 1), ("zzzzzzzz", 5)]
    got = {r.word: r for r in spelling.spelling_variants(spark.createDataFrame(counts, "word string, n long")).collect()}
    assert {w: r.root for w, r in got.items()} == {w: "zzzzzzzz" if w[0] == "z" else "abcdefgh" for w, _ in counts}
    assert got["abcdwzyx"].form == "abcdezyx" and got["abcdefgx"].n_near == 2


SHAPE = "vec_id long, embedding array<float>, packed string, at int"


def vectors() -> list:
    rng = np.random.default_rng(4)
    base = [[round(float(x), 4) for x in rng.normal(0, [3, 2, 1, 0.5, 0.2, 0.1])] for _ in range(80)]
    odd = [None, [None] * 6, [1.0, float("nan"), 0.0, 0.0, 0.0, 0.0], [float("inf")] * 6]
    return base + base[:20] * 3 + odd


@pytest.mark.parametrize("by_count", [False, True])
def test_whitening_equals_one_machine(spark, by_count):
    rows_ = [(i, v, "x", 1) for i, v in enumerate(vectors())]
    got = whitening.whiten(spark.createDataFrame(rows_, SHAPE), by_count=by_count).collect()
    usable = {i: np.floor(256 * np.float32(v).astype(float)) for i, v, *_ in rows_ if v and None not in v and np.isfinite(v).all()}
    fit = np.array(list(usable.values()))
    fit = fit if by_count else np.unique(fit, axis=0)
    centred = fit - fit.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(fit))
    assert len(got) == 4 * len(usable)
    for r in got:
        at = -r.component
        want = (usable[r.vec_id] - fit.mean(axis=0)) @ axes[:, at] / np.sqrt(values[at])
        assert abs(abs(want) - abs(r.whitened)) < 1e-9
        assert r.n == len(fit) and r.deviation == ((len(fit) * usable[r.vec_id] - fit.sum(axis=0)) ** 2).sum()
        assert abs(r.explained - values[at] / values.sum()) < 1e-12 and r.identity_error < 1e-9


def test_whitening_of_vectors_without_variance_or_of_odd_size(spark):
    frame = lambda rows_: spark.createDataFrame([(i, v, "x", 1) for i, v in enumerate(rows_)], SHAPE)
    for rows_ in ([], [None], [[]], [[1.0, 2.0]] * 5):
        assert whitening.whiten(frame(rows_)).collect() == []
    got = whitening.whiten(frame([[1.0], [1.0, 0.0], [1.0, 2.0], []])).collect()
    assert {r.vec_id for r in got} == {0, 1, 2, 3} and {r.n for r in got} == {3}
    huge = whitening.whiten(frame([[3e38, 1.0], [1.0, -3e38], [0.5, 0.5]])).collect()
    assert {r.deviation for r in huge} == {None}


def test_new_operators_take_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert jaccard_join.similar_documents(none).collect() == []
    assert spelling.spelling_variants(spelling.word_counts(none)).collect() == []
