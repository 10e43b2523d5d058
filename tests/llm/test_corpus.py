"""Corpus operators against brute-force versions, on small tables with odd rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from riskframe.llm import (bpe, hashing, lines, mixing, neighbours, overlap, pseudonyms, quality, repeats, shards, urls)
from riskframe.llm.columns import words
from riskframe.llm.graph import components

SCHEMA = "doc_id long, text string, lang string, source string, doc string, n long, id string"


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Made-up prose with copies, near copies, shared passages, very long, short, empty and missing texts."""
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    passage = prose(80)
    out = [None, None, "", " \n\t", "one", "one", "ONE", "x" * 5000, "ab " * 3000, "\n".join(["same line of just six words"] * 30)]
    for _ in range(25):
        base = "\n".join(prose(rng.randint(3, 60)) for _ in range(rng.randint(1, 8)))
        out += [base, base, base + " end", prose(20) + "\n" + passage + "\n" + prose(20)]
        near = base.split(" ")
        near[len(near) // 2] = "Changed"
        out.append(" ".join(near))
    rng.shuffle(out)
    return [(i, t, rng.choice(["en", "de", None]), rng.choice(["a", "a", "b", None]), "clash", None, "x")
            for i, t in enumerate(out)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def runs(text: str | None) -> frozenset:
    found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return frozenset(tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))) if found else frozenset()


def similar(a: frozenset, b: frozenset) -> bool:
    return bool(a and b) and 100 * len(a & b) >= 80 * len(a | b)


def test_quality_counts(docs, texts):
    got = {r.doc_id: r for r in quality.judge(docs).collect()}
    for doc_id, text, *_ in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(tuple(found[i:i + 8]) for i in range(len(found) - 7))
        covered = {i + k for i in range(len(found) - 7) if windows[tuple(found[i:i + 8])] > 1 for k in range(8)}
        assert (got[doc_id].n_words, got[doc_id].n_repeat_words) == (len(found), len(covered))
        assert got[doc_id].base_failed == (len(found) < 20 or 100 * len(covered) > 30 * len(found))


def test_lines_that_resemble_earlier_ones_go(spark, docs, texts, empty):
    got = {r.doc_id: r.text for r in lines.drop_repeated_lines(spark, docs).collect()}
    seen: list[frozenset] = []
    for doc_id, text, *_ in texts:
        kept = []
        for line in (text or "").split("\n"):
            own = runs(line)
            if not any(similar(own, x) for x in seen):
                kept.append(line)
            seen.append(own)
        assert got[doc_id] == (None if text is None else "\n".join(kept))
    assert lines.drop_repeated_lines(spark, empty).count() == 0
    twice = lines.drop_repeated_lines(spark, docs.union(docs)).collect()
    assert len(twice) == 2 * len(texts) and all(r.text == got[r.doc_id] for r in twice)


def test_lines_near_the_threshold(spark):
    """A large group of lines with a few changed words each: many pairs are just above or just below the threshold."""
    rng = random.Random(3)
    base = [f"w{i}" for i in range(70)]
    made = []
    for _ in range(150):
        line = base[:rng.randint(55, 70)]
        for _ in range(rng.randint(0, 3)):
            line[rng.randrange(len(line))] = rng.choice(["x", "y", f"z{rng.random()}"])
        made.append(" ".join(line))
    sets = [runs(line) for line in made]
    expected = {i for i in range(150) if any(similar(sets[i], sets[j]) for j in range(i))}
    assert 0 < len(expected) < 149
    docs = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    assert {r.doc for r in lines.repeated_lines(spark, docs).collect()} == expected


@pytest.mark.parametrize("block, full_filter", [(2000, False), (6, False), (2000, True)])
def test_groups_of_near_copies(spark, docs, texts, empty, monkeypatch, block, full_filter):
    monkeypatch.setattr(overlap, "BLOCK", block)
    if full_filter:  # with very many keys, the filter passes every row
        monkeypatch.setattr(overlap, "possible_hits", lambda rows, *_: rows)
    lower = lambda t: re.sub("[A-Z]", lambda m: m.group().lower(), t or "")
    sets = {d: runs(lower(t)) for d, t, *_ in texts}
    group = {d: d for d in sets}
    for a in sets:
        for b in sets:
            if b < a and group[a] != group[b] and similar(sets[a], sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in overlap.link_texts(spark, docs).collect()}
    assert got == {d: (len(sets[d]), group[d]) for d in sets}
    assert overlap.link_texts(spark, empty).count() == 0


def test_one_row_of_each_group_stays(spark):
    copied, alone, unnamed = ("".join(f"{w}{i} " for i in range(30)) for w in "abc")
    rows = [(5, copied), (5, copied), (7, copied), (None, copied), (8, alone), (8, alone), (None, unnamed), (None, unnamed)]
    left = corpus_pipeline.near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(r.text for r in left) == [copied, alone, unnamed]
    assert {r.doc_id for r in left if r.text != unnamed} == {5, 8} and all(r.doc_id is not None for r in left)


def test_keys_are_spread_over_all_parts():
    data = np.random.default_rng(1).integers(97, 123, 400_000, dtype=np.uint8)
    key = repeats.runs(data, np.array([0, len(data)]))[3]
    rows = hashing.key_rows(key, [np.arange(len(key))], 20)
    assert max(len(r["key"]) for r in rows) < 2 * 8 * len(key) / 20


@pytest.mark.parametrize("common", [10_000, 1])
def test_long_repeated_strings_go(spark, docs, texts, empty, monkeypatch, common):
    monkeypatch.setattr(repeats, "COMMON", common)
    data = {d: (t or "").encode() for d, t, *_ in texts}
    found = Counter(x[i:i + 200] for x in data.values() for i in range(len(x) - 199))
    got = {r.doc_id: (r.n_removed, r.n_spans, r.kept_sha256) for r in repeats.drop_repeats(spark, docs).collect()}
    for d, x in data.items():
        gone = np.zeros(len(x) + 1, bool)
        for i in range(len(x) - 199):
            if found[x[i:i + 200]] > 1:
                gone[i:i + 200] = True
        kept = bytes(b for b, g in zip(x, gone) if not g)
        assert got[d] == (int(gone.sum()), int((gone[1:] < gone[:-1]).sum()), hashlib.sha256(kept).hexdigest())
    assert repeats.drop_repeats(spark, empty).count() == 0


def test_tree_encoding_equals_encoding_at_once(docs, texts):
    ranks = bpe.load_ranks(bpe.default_ranks_path())
    whole, tree = bpe.TreeCodec(ranks), bpe.TreeCodec(ranks, leaf=9)
    rng = random.Random(1)
    odd = ["".join(rng.choices(["a", "the", " ", "  ", "\n", "'", "'s", "'re", "é", "7", "!", "\t", "\x1c", "\x85", "漢", "😀"],
                               k=rng.randint(0, 40))) for _ in range(2000)]
    for text in odd + [t or "" for _, t, *_ in texts]:
        ids = tree.encode(text)
        assert ids == whole.encoding.encode_ordinary(text) and tree.decode(ids) == text.encode()
    for r in bpe.encode_texts(docs, bpe.default_ranks_path(), with_ids=True).collect():
        text = texts[r.doc_id][1] or ""
        assert r.ids == whole.encoding.encode_ordinary(text) and r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_pseudonyms_keep_formats_and_come_back(spark):
    for size in (1, 2, 10, 97):
        assert sorted(pseudonyms.feistel(i, size, b"k", b"t") for i in range(size)) == list(range(size))
    # Values made up for the test.
    text = ("ab.34@mail.example.com 4111 1111 1111 1111 +1 (017) 555-7713 2024-02-29 31.12.1999 144.137.247.239 "
            "04dbebab91ab85687d33eeaaf9ac699e1188f962 DE89 3704 0044 0532 0130 00")
    docs = spark.createDataFrame([(1, text), (2, text), (3, None), (4, ""), (5, "no 12 values")], "doc_id long, text string")
    new = pseudonyms.pseudonymise_texts(docs, b"key")
    rows = {r.doc_id: r for r in new.collect()}
    assert rows[1].text == rows[2].text and sum(rows[1].n_replaced.values()) == 8
    assert not set(rows[1].text.split()) & {"144.137.247.239", "2024-02-29", "ab.34@mail.example.com"}
    assert (rows[3].text, rows[4].text, rows[5].text) == (None, "", "no 12 values")
    assert [r.text for r in pseudonyms.pseudonymise_texts(new, b"key", inverse=True).orderBy("doc_id").collect()][:2] == [text] * 2


def test_usual_texts_are_encoded_in_parts(monkeypatch):
    codec, joins = bpe.TreeCodec(bpe.load_ranks(bpe.default_ranks_path())), []
    join = codec.join
    monkeypatch.setattr(codec, "join", lambda *parts: joins.append(1) or join(*parts))
    text = "some words of a text " * 50
    assert codec.encode(text) == codec.encoding.encode_ordinary(text) and joins


@pytest.mark.parametrize("text, values", [
    ("4111 1111 1111 1111 12/26", ["4111 1111 1111 1111"]), ("4111 1111 1111 1111 123", ["4111 1111 1111 1111"]),
    ("ES91 2100 0418 4502 0005 1332 15", ["ES91 2100 0418 4502 0005 1332"]),
    ("555 123 4567 555 987 6543", ["555 123 4567", "555 987 6543"]),
    ("to MU17 BOMM 0101 1010 3030 0200 000M UR now", ["MU17 BOMM 0101 1010 3030 0200 000M UR"]),
    ("no. 1234 4111 1111 1111 1111", ["4111 1111 1111 1111"]),
    ("4111 1111 1111 1112", []), ("DE88 3704 0044 0532 0130 00", []), ("999.100.200.100", [])])
def test_values_next_to_other_digits(text, values):
    # Values made up for the test.
    for key in (b"%d" % i for i in range(40)):
        new, counts = pseudonyms.pseudonymise(text, key)
        assert sum(counts.values()) == len(values) and not any(v in new for v in values)
        assert pseudonyms.pseudonymise(new, key, inverse=True) == (text, counts)


def test_mix_meets_weights_and_shares_shortages(spark, docs, empty):
    rows = [(i, "w " * 10, *s) for i, s in enumerate([("en", "a")] * 60 + [("en", "b")] * 5 + [("de", "a")] * 10)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    mixed = mixing.mix(spark, table, ["lang", "source"], {("en",): 3, ("de",): 1}, F.size(words(F.col("text"))), 400, epochs=2)
    got = {(r.lang, r.source): r[2] for r in mixed.groupBy("lang", "source").agg(F.sum("mix_tokens")).collect()}
    assert got == {("en", "a"): 200, ("en", "b"): 100, ("de", "a"): 100}  # b gives both its epochs, a the rest
    everything = mixing.mix(spark, docs, ["lang", "source"], {}, F.size(words(F.col("text"))), epochs=1)
    assert everything.count() == docs.where(F.size(words(F.col("text"))) > 0).count()
    assert mixing.mix(spark, empty, ["lang"], {}, F.lit(1)).count() == 0


@pytest.mark.parametrize("supply, kept", [
    ({"en": 60, "de": 15, "fr": 15, "es": 10}, {"en": 60, "de": 15, "fr": 15, "es": 10}),
    ({"en": 90, "de": 15, "fr": 15, "es": 10, None: 3}, {"en": 60, "de": 15, "fr": 15, "es": 10, None: 3}),
    ({None: 3}, {None: 3}), ({}, {})])
def test_documents_leave_the_mix_only_for_a_weight(spark, supply, kept):
    rows = [(lang, i % 2) for lang, n in supply.items() for i in range(n)]
    table = spark.createDataFrame([(i, "w " * 10, lang, f"s{s}") for i, (lang, s) in enumerate(rows)],
                                  "doc_id long, text string, lang string, source string")
    assert Counter(r.lang for r in corpus_pipeline.source_mix(spark, table, "").collect()) == kept


def test_urls_are_judged_by_rule_and_list(spark):
    pages = spark.createDataFrame([
        (1, "https://www.example.org/es/1"), (2, "http://a.example.org/en/12?x"), (3, "http://EXAMPLE.org/en/2"),
        (4, "https://x.com/fr/"), (5, "https://x.com/de/1#a"), (6, "https://www.spam.net/p/?q=1"), (7, "http://spam.net/q"),
        (8, None), (9, "no url"), (10, "http://notexample.net"), (6, "https://www.spam.net/p/?q=1")], "page_id long, url string")
    listed = spark.createDataFrame([("http://spam.net/p",), ("http://spam.net/p",), (None,)], "url string")
    got = {r.page_id: (r.host, r.rule, r.verdict) for r in urls.judge(pages, listed).collect()}
    assert got == {
        1: ("www.example.org", "example.org/es/", "block"), 2: ("a.example.org", "example.org/en/1", "block"),
        3: ("example.org", "org/", "allow"), 4: ("x.com", "com/fr/", "allow"), 5: ("x.com", "com/de/", "block"),
        6: ("www.spam.net", None, "block"), 7: ("spam.net", None, "allow"), 8: ("", None, "allow"), 9: ("", None, "allow"),
        10: ("notexample.net", None, "allow")}


def test_shards_are_even_and_keep_equal_texts_together(spark, docs, empty):
    table = spark.createDataFrame([(i, f"{i} " * (i % 50 + 1)) for i in range(3000)] + [(5000 + i, "same") for i in range(40)],
                                  "doc_id long, text string")
    axes = {"id": F.col("doc_id"), "length": F.length("text")}
    got = shards.shard_texts(spark, table, axes, shards=6).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert len(sizes) == 6 and sizes.max() < 1.05 * sizes.min()
    assert all(sorted(g) == list(range(len(g))) for _, g in got.groupby("shard")["slot"])
    assert got[got.text == "same"].shard.nunique() == 1
    assert shards.shard_texts(spark, docs, {"lang": shards.category("lang")}, target_bytes=9000).where("slot is null").count() == 0
    assert shards.shard_texts(spark, empty, {"lang": shards.category("lang")}, shards=4).count() == 0


def test_neighbours_reach_their_recall(spark):
    rng = np.random.default_rng(3)
    data = rng.standard_normal((3000, 24)) * rng.uniform(0.5, 2, (3000, 1))
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    odd = [(9001, None), (9002, [0.0] * 24), (9003, [float("nan")] * 24), (9004, [None] * 24)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = neighbours.nearest(table, table.where("vec_id % 20 = 0")).toPandas()
    assert set(got.query_id) == set(range(0, 3000, 20)) and (got.groupby("query_id").size() == 20).all()
    hits = 0
    for q, found in got.groupby("query_id"):
        score = data @ data[q]
        assert np.allclose(found.score, score[found.vec_id]) and (np.diff(found.score) <= 0).all()
        score[q] = -np.inf
        hits += len(set(np.argsort(-score)[:20]) & set(found.vec_id))
    assert hits / len(got) >= 0.9
    few = table.where("vec_id < 5")
    assert neighbours.nearest(few, few.where("vec_id = 0")).count() == 4
    assert neighbours.nearest(table.limit(0), table.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (90, 90)], "a long, b long")
    got = {r.node: r.component for r in components(spark, edges, "a", "b").collect()}
    assert got == {i: 0 for i in range(41)} | {100: 90, 90: 90}


def test_slices_cover_all_rows():
    import pyarrow as pa

    rows = pa.array(["ab", None, "", "é" * 50, "c"]).slice(1)
    seen = [(row + i, data[a:b].tobytes()) for row, data, ends in hashing.text_slices(rows, 3)
            for i, (a, b) in enumerate(zip(ends, ends[1:]))]
    assert seen == [(0, b""), (1, b""), (2, "é".encode() * 50), (3, b"c")]


def test_links_when_all_texts_of_a_block_are_found_at_once():
    same = [np.arange(50, dtype=np.uint64)] * 20
    assert sorted(b for _, b in overlap.spanning_links(same)) == list(range(1, 20))


@pytest.mark.parametrize("merged", [0, 3, 1000])
def test_overlap_search_finds_all_linked_sets(monkeypatch, merged):
    monkeypatch.setattr(overlap, "MERGED", merged)
    rng = np.random.default_rng(2)
    sets = [np.unique(rng.choice(60, rng.integers(1, 60), False)).astype(np.uint64) for _ in range(150)]
    index = overlap.OverlapIndex(sets)
    for query in sets:
        both = [len(np.intersect1d(query, s)) for s in sets]
        assert index.search(query) == [i for i, s in enumerate(sets) if both[i] and 5 * both[i] >= 4 * (len(query) + len(s) - both[i])]
