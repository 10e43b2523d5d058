"""Near copies by signatures, source divergence and vector clusters against brute-force versions."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from riskframe.llm import centroids, divergence, hashing, jobs, signatures

SCHEMA = "doc_id long, text string, lang string, source string, n long, doc string, value long, cluster int"


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Made-up prose with copies, chains of near copies, a large group, very long, short, empty and missing texts."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdeéßA", k=rng.randint(1, 22))) for _ in range(250)]
    prose = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    out = [None, None, "", " \n\t", "one", "one", "ONE", "two words", "Two WORDS", "x" * 70_000, "ab " * 3000, "7 8 9"]
    for n in (5, 8, 30, 60, 200):
        base = prose(n)
        for _ in range(6):
            out += [" ".join(base), " ".join(base) + " end"]
            base = list(base)
            base[rng.randrange(n)] = "Changed"
    large = prose(150)
    for _ in range(60):
        near = list(large)
        near[rng.randrange(150)] = rng.choice(vocabulary)
        out.append(" ".join(near))
    rng.shuffle(out)
    langs = ["en", "en", "en", "de", None]
    return [(i, t, rng.choice(langs), rng.choice(["a", "a", "b", "c", None]), 1, "clash", None, 5) for i, t in enumerate(out)] + [
        (10_000, None, "xx", "only", 1, "clash", None, 5), (10_001, "few words", "xx", "other", 1, "clash", None, 5)]


def runs(text: str | None) -> frozenset:
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(found[i:i + 4]) for i in range(max(1, len(found) - 3))) if found else frozenset()


@pytest.mark.parametrize("block", [4_000, 7])
def test_near_copies(spark, texts, block, monkeypatch):
    monkeypatch.setattr(signatures, "BLOCK_TEXTS", block)
    rows = texts + [texts[5], (None, "a row without a key stays", "en", "a", 1, "", None, 5)]
    got = signatures.link_by_signatures(spark, spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    sets = {r[0]: runs(r[1]) for r in texts}
    component = {i: i for i in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(component[a], component[b])
            changed |= component[a] != low or component[b] != low
            component[a] = component[b] = low
    assert len(got) == len(rows)
    for r in got:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (
                len(sets[r.doc_id]), component[r.doc_id], component[r.doc_id] == r.doc_id)


def test_estimates_follow_the_similarity():
    rng = np.random.default_rng(0)
    sets = [np.unique(rng.integers(0, 1 << 63, 1000, dtype=np.uint64))]
    for share in (0.95, 0.8, 0.5, 0.0):
        own = sets[0][: int(len(sets[0]) * share)]
        sets.append(np.concatenate([own, rng.integers(0, 1 << 63, 1000 - len(own), dtype=np.uint64)]))
    bits = signatures.packed_bits(signatures.minima(np.concatenate(sets), np.array([len(s) for s in sets])))
    true = [len(np.intersect1d(sets[0], s)) / len(np.union1d(sets[0], s)) for s in sets]
    assert np.abs(signatures.estimated_similarity(bits[0], bits) - true).max() < 0.15


def audit(rows: list[tuple]) -> set[tuple]:
    """The divergence audit, term by term."""
    found = defaultdict(Counter)
    texts = defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        found[lang or "", source or ""].update(terms)
        texts[lang or ""].update(set(terms))
    out = set()
    for lang in texts:
        kept = [t for t, n in texts[lang].items() if n >= 10]
        groups = {s: c for (g, s), c in found.items() if g == lang}
        share = lambda c: {t: 1 + 1_000_000_000 * (c[t] + 2) // (sum(c[x] for x in kept) + 2 * len(kept)) for t in kept}
        shares, whole = {s: share(c) for s, c in groups.items()}, share(sum(groups.values(), Counter()))
        for s, p in shares.items():
            pair = [(-sum((p[t] - q[t]) ** 2 // (p[t] + q[t]) for t in kept), o.encode()) for o, q in shares.items() if o != s]
            term = [(-((p[t] - whole[t]) ** 2 // (p[t] + whole[t])), t.encode()) for t in kept if groups[s][t] and p[t] > whole[t]]
            for part, items in (("pair", sorted(pair)), ("term", sorted(term)[:10])):
                out |= {(lang, s, part, item.decode(), -v, i + 1) for i, (v, item) in enumerate(items)}
    return out


@pytest.mark.parametrize("cells", [1 << 20, 50])
def test_source_divergence(spark, texts, cells, monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK_CELLS", cells)
    if cells == 50:  # slices of a few texts, merged in several steps
        monkeypatch.setattr(divergence, "SLICE_BYTES", 2_000)
        monkeypatch.setattr(divergence, "MERGED_SLICES", 5)
        monkeypatch.setattr(hashing, "PART_KEYS", 1_000)
    rows = texts + texts[:20]
    got = [tuple(r) for r in divergence.audit_sources(spark, spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()]
    want = audit(rows)
    assert len(got) == len(want) and set(got) == want
    assert any(r[2] == "term" and len(r[3].encode()) > 16 for r in want)


def clusters(rows: list[tuple]) -> dict:
    """The same k-means with Python integers."""
    kept = {i: [math.floor(64 * x) for x in v] for i, v in rows
            if v and len(v) == 64 and all(x is not None and math.isfinite(x) and abs(x) < 1 << 17 for x in v)}
    order = sorted(kept, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    centres = [kept[i] for i in order[:16]]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centres))
    for _ in range(3):
        own = defaultdict(list)
        for v in kept.values():
            own[near(v)[1]].append(v)
        centres = [[sum(x) // len(own[i]) for x in zip(*own[i])] if own[i] else c for i, c in enumerate(centres)]
    found = {i: near(v) for i, v in kept.items()}
    total = Counter()
    for d, c in found.values():
        total[c] += d
    return {i: (c, d, total[c], sum(total.values()), centres[c]) for i, (d, c) in found.items()}


@pytest.mark.parametrize("n", [0, 5, 400])
def test_vector_clusters(spark, n):
    rng = np.random.default_rng(n)
    centre = rng.normal(0, 0.2, (9, 64))
    rows = [(i, (centre[i % 9] + rng.normal(0, 0.05, 64)).astype(np.float32).tolist()) for i in range(n)]
    rows += [(1000 + i, list(rows[0][1])) for i in range(min(n, 30))]
    odd = [None, [], [0.5] * 63, [0.5] * 63 + [None], [0.5] * 63 + [float("nan")], [float("inf")] * 64, [1e30] * 64]
    rows += [(2000 + i, v) for i, v in enumerate(odd)] + ([(3000, [0.0] * 64), (3001, [-131071.5] * 64)] if n else [])
    df = spark.createDataFrame([(i, v, 1, "x") for i, v in rows], "vec_id long, embedding array<float>, cluster int, id string")
    got = {r.vec_id: (r.cluster, r.distance, r.cluster_inertia, r.inertia, list(r.centroid))
           for r in centroids.cluster_vectors(spark, df.repartition(3)).collect()}
    assert got == clusters(rows)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert signatures.link_by_signatures(spark, empty).isEmpty() and divergence.audit_sources(spark, empty).isEmpty()


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.1"])
def test_nearest_vectors_are_found(spark, folder):
    table = pd.read_parquet(os.path.join(os.environ["TEST_DATA_DIR"], folder, "embeddings.parquet"))
    vectors, ids = np.stack(table.embedding).astype(float), table.vec_id.to_numpy()
    found = jobs.nearest_embeddings(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder)).toPandas().groupby("query_id").vec_id.agg(set)
    shares = []
    for i in np.flatnonzero(ids % 20 == 0):
        score = np.where(ids == ids[i], -np.inf, vectors @ vectors[i])
        shares.append(len(found[ids[i]] & set(ids[np.argsort(-score)[:20]])) / 20)
    assert len(shares) == len(found) and np.mean(shares) >= 0.92
