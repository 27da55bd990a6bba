"""Near duplicates by MinHash, periodic runs and the prefix trie, against brute force."""

import hashlib
import json
import os
import random
import re
import uuid
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from pitchlake.llm import minhash, periodic, prefix_trie

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def frame(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


def variants(rng, families, size):
    """Made-up families of texts: each text is its family's first one with some words replaced."""
    for family in range(families):
        words = [f"{family}w{rng.randrange(500)}" for _ in range(rng.randrange(20, 200))]
        for _ in range(size):
            changed = rng.choice([0, 1, 2, 4, 9])
            yield " ".join(w if rng.random() * 100 >= changed else f"new{rng.randrange(99)}" for w in words)


def test_near_duplicates_equal_brute_force(spark, odd_docs):
    texts = list(variants(random.Random(1), 12, 15)) + ["", None, "One two", "one \t TWO", "one", "…"]
    sets = []
    for text in texts:
        words = WORD.findall((text or "").lower())
        sets.append({tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    assert 12 < len(set(root)) < len(texts) - 20
    found = {r.doc_id: tuple(r)[1:] for r in minhash.near_duplicates(frame(spark, texts)).collect()}
    assert found == {i: (len(s), root[i], root[i] == i) for i, s in enumerate(sets)}
    assert minhash.near_duplicates(odd_docs).count() == odd_docs.count()
    assert minhash.near_duplicates(odd_docs.limit(0)).count() == 0


def test_classes_without_links_search_a_bucket_once(spark, scratch, monkeypatch):
    best_links = minhash.best_links

    def logged(table):
        found = best_links(table)
        linked = {x for name in found.column_names for x in found[name].to_pylist()}
        searched = {i for i, probe in zip(table["id"].to_pylist(), table["probe"].to_pylist()) if probe}
        with open(f"{scratch}/{uuid.uuid4().hex}", "w") as file:
            json.dump([table["bucket"][0].as_py(), sorted(searched), sorted(searched & linked)], file)
        return found

    monkeypatch.setattr(minhash, "best_links", logged)
    assert minhash.near_duplicates(frame(spark, variants(random.Random(1), 12, 15))).count() == 180
    searches, links = Counter(), Counter()
    for name in os.listdir(scratch):
        with open(f"{scratch}/{name}") as file:
            bucket, searched, linked = json.load(file)
        searches.update((bucket, i) for i in searched)
        links.update((bucket, i) for i in linked)
    assert links
    assert all(times <= 1 + links[search] for search, times in searches.items())


def test_only_texts_with_like_signatures_are_moved(spark, monkeypatch):
    # Made-up texts: 150 pairs that share a bucket by a common opening but are not similar, and one pair of near copies.
    rng = random.Random(2)
    texts = []
    for family in range(150):
        opening = " ".join(f"{family}o{i}" for i in range(60))
        texts += [f"{opening} " + " ".join(f"w{rng.randrange(10**6)}" for _ in range(40)) for _ in range(2)]
    near = " ".join(f"n{i}" for i in range(100))
    texts += [near, f"{near} end"]
    moved, texts_of = [], minhash.texts_of

    def logged(table, wanted):
        found = texts_of(table, wanted)
        moved.append(found.count())
        return found

    monkeypatch.setattr(minhash, "texts_of", logged)
    kept = minhash.near_duplicates(frame(spark, texts)).filter("kept").count()
    assert kept == 301
    assert max(moved) <= 4


def test_a_chain_becomes_one_star(spark):
    links = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(
        spark.createDataFrame([(901, 900), (5, 5)], "a bigint, b bigint"))
    found = {r.node: r.component for r in minhash.star_components(links).collect()}
    assert found == {**{i: 1 for i in range(2, 201)}, 901: 900}


def brute_runs(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        equal = [a == b for a, b in zip(words, words[q:])] + [False]
        start = None
        for i, same in enumerate(equal):
            if same and start is None:
                start = i
            if not same and start is not None:
                if i + q - start >= max(6, 4 * q):
                    found.setdefault((start, i + q - start), q)
                start = None
    return sorted((s, n, q) for (s, n), q in found.items())


def test_runs_equal_brute_force(spark, odd_docs):
    rng = random.Random(2)
    texts = []
    for _ in range(400):
        words = [rng.choice("abcd"[:rng.randrange(1, 5)]) for _ in range(rng.randrange(90))]
        if words and rng.random() < 0.5:
            start = rng.randrange(len(words))
            period = 1 + (len(words) - start) // rng.randrange(3, 10)
            words = [words[i if i < start else start + (i - start) % period] for i in range(len(words))]
        texts.append(" ".join(words))
    texts += [None, "", "go " * 5000, "come and " * 3000 + "stay", "x " * 5, "x " * 6]
    found = {r.doc_id: r for r in periodic.periodic_runs(frame(spark, texts)).collect()}
    for i, text in enumerate(texts[:-4]):
        words = (text or "").split()
        runs = brute_runs(words)
        gone = {j for s, n, q in runs for j in range(s + q, s + n)}
        assert [tuple(r) for r in found[i].runs] == runs
        assert found[i].collapsed_text == " ".join(w for j, w in enumerate(words) if j not in gone)
    assert [[tuple(r) for r in found[i].runs] for i in range(402, 406)] == [[(0, 5000, 1)], [(0, 6000, 2)], [], [(0, 6, 1)]]
    assert found[403].collapsed_text == "come and stay"
    assert periodic.periodic_runs(odd_docs).count() == odd_docs.count()
    assert periodic.run_summary(odd_docs.limit(0)).count() == 0
    summary = {r.doc_id: r for r in periodic.run_summary(frame(spark, ["a b", "a b " * 4 + "c " * 8])).collect()}
    assert summary[0][1:6] == (0, None, None, None, None)
    assert summary[1][1:6] == (2, 0, 8, 2, 4000)


def test_the_grammar_tells_how_far_words_agree():
    rng = np.random.default_rng(3)
    words = rng.integers(0, 2, 4000).astype(np.uint64)
    words[1000:1900] = words[2000:2900]
    symbols, stops = np.concatenate([[90], words, [91]]).astype(np.uint64), np.zeros(4002, bool)
    stops[[0, -1]] = True
    levels = periodic.grammar(symbols, stops)
    a, b = rng.integers(1, 4001, (2, 3000))
    a, b = np.append(a[a != b], 1001), np.append(b[a != b], 2001)
    for ahead, step in ((True, 1), (False, -1)):
        expected = []
        for i, j in zip(np.minimum(a, b), np.maximum(a, b), strict=True):
            n = 0
            while symbols[i + n * step] == symbols[j + n * step]:
                n += 1
            expected.append(n)
        assert (periodic.common(levels, np.minimum(a, b), np.maximum(a, b), ahead) == expected).all()


def test_trie_of_a_few_talks(spark):
    # Made-up turns; the last talk has none.
    talks = [(1, 1, "u", "hi"), (1, 2, "a", "yes?"), (2, 1, "u", "hi"), (2, 2, "a", "yes?"), (3, 1, "u", "hi"), (3, None, "s", None), (None, 1, "u", "hi")]
    turns = spark.createDataFrame(talks, "conv_id bigint, turn bigint, role string, text string").withColumn("node", F.lit(1))
    rows = {(r.conv_id, r.depth): tuple(r)[2:] for r in prefix_trie.prefix_trie(turns, spark.range(1, 5).toDF("conv_id")).collect()}
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert rows == {
        (1, 0): (None, 4, 2, 2, 6, digest("4")), (1, 1): (1, 2, 1, 1, 6, digest("")), (1, 2): (1, 2, 0, 1, 4, digest("1,2")),
        (3, 1): (1, 1, 1, 1, 0, digest("")), (3, 2): (3, 1, 0, 1, 0, digest("3"))}
    assert prefix_trie.prefix_trie(turns.limit(0)).count() == 0


def test_subtree_totals_of_a_random_tree(spark):
    rng = random.Random(5)
    parent = {0: None}
    for i in range(1, 300):
        # Mostly chains, with a hub now and then.
        parent[i] = i - 1 if rng.random() < 0.9 else rng.choice([0, rng.randrange(i)])
    depth, total = {}, {i: 1 for i in parent}
    for i, p in parent.items():
        depth[i] = 0 if p is None else depth[p] + 1
    for i in reversed(range(1, 300)):
        total[parent[i]] += total[i]
    nodes = spark.createDataFrame([(i, p, depth[i], 1) for i, p in parent.items()], "id bigint, parent bigint, depth bigint, size bigint")
    assert {r.id: r["size"] for r in prefix_trie.subtree_totals(nodes, ["size"]).collect()} == total
