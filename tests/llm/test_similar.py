"""Near duplicates, repeated passages and near vectors against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from editscope.llm import embedding_dedup, jaccard_join
from editscope.llm.common import connected_components
from editscope.llm.substring_dedup import remove_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts(n=120, seed=4):
    """Made-up texts: copies with edits, shared passages, short and empty ones."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    passage, texts = " ".join(rng.choices(words, k=30)), {}
    for i in range(n):
        kind, base = rng.random(), texts.get(rng.randrange(max(1, i)), "start of all texts") or "x"
        if kind < 0.4:
            some = WORD.findall(base)
            for _ in range(rng.randrange(4)):
                some[rng.randrange(len(some))] = rng.choice(words)
            texts[i] = "  ".join(some)
        elif kind < 0.5:
            texts[i] = " ".join(rng.choices(words, k=rng.randrange(6))).upper()
        else:
            texts[i] = " ".join([*rng.choices(words, k=rng.randrange(10, 90)), passage if kind > 0.8 else "end"])
    return {**texts, n: None, n + 1: "\n \t"}


def _components(nodes, links):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


@pytest.mark.parametrize("block", [jaccard_join.BLOCK_DOCS, 8])
def test_near_duplicates_equal_all_pairs(spark, docs, monkeypatch, block):
    monkeypatch.setattr(jaccard_join, "BLOCK_DOCS", block)  # 8: clusters are cut into blocks
    monkeypatch.setattr(jaccard_join, "PIVOTS", 2)
    texts, sets = _texts(), {}
    for i, text in texts.items():
        w = WORD.findall((text or "").lower())
        sets[i] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    got = {r.doc_id: r for r in jaccard_join.near_duplicates(spark, docs(list(texts.items()))).collect()}
    assert {i: r.component_id for i, r in got.items()} == _components(sets, links)
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    assert len(links) > 20


def test_no_block_holds_a_large_cluster_without_links(spark, docs, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_DOCS", 20)
    monkeypatch.setattr(jaccard_join, "PIVOTS", 2)
    largest, search = [], jaccard_join._links

    def measured(texts, placed):
        largest.append(placed.groupBy("block").count().agg({"count": "max"}).first()[0])
        return search(texts, placed)

    monkeypatch.setattr(jaccard_join, "_links", measured)
    # Made-up texts that share half of their words and are no near duplicates, but for the last, a copy with one more word.
    rng, passage = random.Random(5), " ".join(f"p{i}" for i in range(60))
    texts = [f"{passage} " + " ".join(f"w{rng.randrange(10**6)}" for _ in range(50)) for _ in range(400)]
    rows = [*enumerate(texts), (400, texts[7] + " more")]
    got = {r.doc_id: r.component_id for r in jaccard_join.near_duplicates(spark, docs(rows)).collect()}
    assert got == {**{i: i for i in range(400)}, 400: 7}
    assert len(largest) == 2 and max(largest) <= 100, largest


def test_repeated_passages_equal_all_windows(docs):
    texts, first = _texts(seed=9), {}
    words = {i: WORD.findall(t or "") for i, t in texts.items()}
    for i, w in words.items():
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k : k + 13]), i)
    got = {r.doc_id: r for r in remove_repeats(docs(list(texts.items()))).collect()}
    for i, w in words.items():
        gone = {j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < i for j in range(k, k + 13)}
        assert got[i].text == " ".join(x for j, x in enumerate(w) if j not in gone)
        assert (got[i].n_words, got[i].n_removed) == (len(w), len(gone))
    assert remove_repeats(docs([])).count() == 0


def test_near_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(2)
    x = rng.standard_normal((900, 16))
    x[300:420] = x[5] + 0.05 * rng.standard_normal((120, 16))  # more links than a neighbour list holds
    x[500:520] = x[30:50] + 0.1 * rng.standard_normal((20, 16))
    x[600:640] = x[7]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)]
    odd = [(2000, None, 0), (2001, [0.0] * 16, 0), (2002, [float("nan")] * 16, 0), (2003, [None] * 16, 0)]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, label int")
    got = {r.vec_id: r for r in embedding_dedup.near_vectors(spark, table).collect()}
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    found = sum(got[i].n_links for i in range(900))
    assert 0.97 * near.sum() <= found <= near.sum()
    assert all(got[i].n_links <= near[i].sum() for i in range(900))
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i, *_ in odd)


def test_one_link_between_dense_groups_joins_them(spark):
    # Two made-up fans of 100 directions, even and odd ids; only 100 and 101 are within 18.19 degrees of each other.
    degrees = {i: (0 if i % 2 == 0 else 20.3) + i / 120 for i in range(200)} | {100: 2.0, 101: 20.0}
    rows = [(i, [float(np.cos(np.radians(d))), float(np.sin(np.radians(d)))]) for i, d in degrees.items()]
    near = {(i, j) for i in degrees for j in degrees if i != j and np.cos(np.radians(degrees[i] - degrees[j])) >= 0.95}
    assert [(i, j) for i, j in near if i % 2 < j % 2] == [(100, 101)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    got = {r.vec_id: r for r in embedding_dedup.near_vectors(spark, table).collect()}
    assert {r.component_id for r in got.values()} == {0}
    assert sum(r.n_links for r in got.values()) == len(near)


def test_rare_near_pairs_are_found_among_many_leaves(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "LEAF", 20)
    monkeypatch.setattr(embedding_dedup, "PART", 400)
    rng = np.random.default_rng(3)
    x = rng.standard_normal((4000, 64))
    x /= np.linalg.norm(x, axis=1)[:, None]
    aside = rng.standard_normal((200, 64))
    aside -= (aside * x[:200]).sum(axis=1)[:, None] * x[:200]
    x[2000:2200] = 0.955 * x[:200] + np.sqrt(1 - 0.955**2) * aside / np.linalg.norm(aside, axis=1)[:, None]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id bigint, embedding array<double>")
    got = {r.vec_id: r.component_id for r in embedding_dedup.near_vectors(spark, table).collect()}
    assert got == {i: i - 2000 if 2000 <= i < 2200 else i for i in range(4000)}


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (60, 61), (61, 60)]
    got = {r.node: r.component for r in connected_components(
        spark, spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}, 60: 60, 61: 60}
