"""Operators that compare texts with each other, against brute force."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from pitchlake.llm import blocks, decontaminate, lines, near_copies, pitman_yor, substrings, urls
from pitchlake.llm.components import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up(n, rng, size=120):
    """Texts of random words, copies of earlier texts with a few changes, and shared passages."""
    passage, texts = [f"p{i}" for i in range(45)], []
    for _ in range(n):
        words = [rng.choice("abcdefgh") + str(rng.randrange(300)) for _ in range(rng.randrange(3, size))]
        if texts and rng.random() < 0.5:
            words = rng.choice(texts).split(" ")
            for _ in range(rng.randrange(8)):
                words[rng.randrange(len(words))] = f"new{rng.randrange(99)}"
        elif rng.random() < 0.3:
            at = rng.randrange(len(words))
            words[at:at] = passage
        texts.append(" ".join(words))
    return texts


def frame(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


def test_repeated_passages_go(spark, odd_docs):
    texts = made_up(60, random.Random(1))
    words = [WORD.findall(t) for t in texts]
    counts = Counter(tuple(w[i:i + 35]) for w in words for i in range(len(w) - 34))
    found = {r.doc_id: r for r in substrings.remove_repeats(frame(spark, texts)).collect()}
    for i, own in enumerate(words):
        gone = {j + k for j in range(len(own) - 34) if counts[tuple(own[j:j + 35])] > 1 for k in range(35)}
        assert found[i].kept_text == " ".join(w for j, w in enumerate(own) if j not in gone)
        assert (found[i].n_words, found[i].n_removed) == (len(own), len(gone))
    odd = substrings.remove_repeats(odd_docs)
    assert odd.count() == odd_docs.count()
    assert substrings.remove_repeats(odd_docs.limit(0)).count() == 0


def test_anchors_count_once_for_each_place():
    rng = random.Random(9)
    passage = [f"p{i}" for i in range(35)]
    texts = [[f"{name}{rng.random()}" for _ in range(300)] for name in "ab"]
    for copies, own in ((0, texts), (2, [text[:100] + passage + text[100:] for text in texts])):
        words = substrings.split_words(pa.array([" ".join(text) for text in own] + ["too short", None]))
        starts, _, anchors = substrings.windows(words, words.hashes(), 35)
        places = Counter(substrings.anchor_places(words, words.hashes(), 35).tolist())
        assert set(places) == set(anchors.tolist())
        assert max(places.values()) == max(copies, 1)
        assert not copies or places[int(anchors[starts == 100][0])] == 2


def test_near_copies_equal_brute_force(spark, odd_docs):
    texts = made_up(150, random.Random(2), 60) + ["", None, "One two", "one  TWO"]
    sets = []
    for text in texts:
        words = WORD.findall((text or "").lower())
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    found = near_copies.near_copies(frame(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), root[i]) for i, s in enumerate(sets)}
    kept = near_copies.one_of_each(frame(spark, texts)).collect()
    assert {r.doc_id for r in kept} == set(root)
    assert near_copies.near_copies(odd_docs).count() == odd_docs.count()
    assert near_copies.one_of_each(odd_docs).columns == odd_docs.columns
    assert near_copies.near_copies(odd_docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(spark.createDataFrame([(901, 900)], "a bigint, b bigint"))
    assert {r["component"]: r["count"] for r in components(links).groupBy("component").count().collect()} == {1: 300, 900: 2}


def test_bit_parallel_distance_equals_levenshtein(spark):
    rng = random.Random(3)
    pairs = []
    for _ in range(500):
        a = [rng.choice("ab é") for _ in range(rng.randrange(1, 12))]
        b = [x for x in a if rng.random() > 0.1] + [rng.choice("ab")]
        pairs.append(("".join(a), "".join(b), a, b))
    table = spark.createDataFrame(pairs, "s string, t string, a array<string>, b array<string>")
    for edits in (1, 2, 3):
        assert table.filter(lines.within_edits(F.col("a"), F.col("b"), edits) != (F.levenshtein("s", "t") <= edits)).isEmpty()


def test_repeated_lines_go(spark, odd_docs):
    line = "This is a long enough line number 1 of the text"
    docs = frame(spark, [f"{line}\nshort\nown words of the first text, rather long", f"short\n{line}", f"{line[:10]}X{line[10:]}\nshort", None, ""])
    found = {r.doc_id: (r.text, r.n_removed) for r in lines.without_repeated_lines(docs).select("doc.*", "n_removed").collect()}
    assert found[0][1] == 0
    assert [found[i] for i in (1, 2, 3, 4)] == [("", 2), ("", 2), (None, 0), ("", 0)]
    odd = lines.without_repeated_lines(odd_docs)
    assert odd.count() == odd_docs.count()
    assert odd.select("doc.*").columns == odd_docs.columns


def within_one_edit(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)):] == b[same + (len(b) >= len(a)):]


def test_line_dedup_equals_brute_force(spark):
    rng = random.Random(12)
    # Made-up notices that differ in a number only, and random lines with some edits.
    pool = [f"The parcel with number {i:03d} has left the depot" for i in range(200)]
    for _ in range(60):
        line = "".join(rng.choice("abc de") for _ in range(rng.randrange(25, 40)))
        for _ in range(4):
            at = rng.randrange(len(line))
            line = line[:at] + rng.choice(["", "x", "yz"]) + line[at + rng.randrange(2):]
            pool.append(line)
    texts = ["\n".join(rng.choice(pool) for _ in range(rng.randrange(12))) for _ in range(80)]
    stay, expected = [], {}
    for i, text in enumerate(texts):
        kept = []
        for line in text.split("\n"):
            long = len(line) >= lines.LEAST_CHARS
            if line.strip() and any(line == x or (long and len(x) >= lines.LEAST_CHARS and within_one_edit(line, x)) for x in stay):
                continue
            kept.append(line)
            stay += [line] * bool(line.strip())
        expected[i] = "\n".join(kept)
    found = {r.doc_id: r.text for r in lines.without_repeated_lines(frame(spark, texts)).select("doc.*").collect()}
    assert found == expected
    assert lines.without_repeated_lines(frame(spark, texts).limit(0)).count() == 0


def test_short_lines_go_only_when_equal(spark):
    docs = frame(spark, ["Read more\n\nShare", "Read more\n\n \nShare it", "Read mare\n\n \nShare"])
    found = {r.doc_id: (r.text, r.n_removed) for r in lines.without_repeated_lines(docs).select("doc.*", "n_removed").collect()}
    assert found == {0: ("Read more\n\nShare", 0), 1: ("\n \nShare it", 1), 2: ("Read mare\n\n ", 1)}


def test_model_counts_and_beats_the_unigram(spark, odd_docs):
    rng = random.Random(4)
    # Two made-up languages, each with a common word of its own.
    texts = [" ".join(x for _ in range(40) for x in (mark, mark + str(int(rng.paretovariate(1))))) for _ in range(40) for mark in ("the", "der")]
    rows = pitman_yor.score_texts(frame(spark, texts), F.col("doc_id") % 4 == 0).collect()
    tokens = [[*t.split(), None] for t in texts]
    counts = Counter(w for i, t in enumerate(tokens) if i % 4 for w in t)
    total = sum(counts.values())
    for r in rows:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own), rel_tol=1e-6)
    held = [r for r in rows if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert pitman_yor.score_texts(odd_docs, F.lit(False)).count() == odd_docs.count()
    assert all(r.n_known == 0 and r.score <= 0 for r in pitman_yor.score_texts(odd_docs, F.lit(True)).collect())


def test_model_probabilities_sum_to_one():
    """Over all known words and the unknown one, in every context."""
    rng, k, n = np.random.default_rng(5), 12, 200
    word, context = (x.ravel() for x in np.meshgrid(np.arange(n + 1), np.arange(k), indexing="ij"))
    counts = np.where(word < n, rng.zipf(1.6, len(word)) % 500, 0)
    tables, discount = pitman_yor.seat_pairs(counts, np.full(len(counts), 0.3), 7)
    tables = tables / pitman_yor.DRAWS
    assert (tables <= counts).all() and (tables[counts > 0] >= 1).all()
    customers = np.rint(np.bincount(word, tables)).astype(int)
    rest, discounts = pitman_yor.seat_parent(customers, 1, 7)
    parent = pitman_yor.parent_chance(rest, discounts, customers.sum(), (customers > 0).sum())
    assert np.isclose(parent.sum(), 1)
    opening = np.bincount(context, discount * tables)
    chance = pitman_yor.predictive(counts - discount * tables, opening[context], np.bincount(context, counts)[context], parent[word])
    assert (chance > 0).all()
    assert np.allclose(np.bincount(context, chance), 1)


def test_model_learns_word_order(spark, monkeypatch):
    """Held-out texts score far better than the same words shuffled, also when many blocks share the counts."""
    rng = random.Random(8)
    # A made-up language in which three words can follow each word.
    follow = {i: [rng.randrange(300) for _ in range(3)] for i in range(300)}

    def text() -> str:
        words = [rng.randrange(300)]
        while len(words) < 60:
            words.append(rng.choice(follow[words[-1]]))
        return " ".join(f"w{w}" for w in words)

    held = [text() for _ in range(20)]
    shuffled = [" ".join(rng.sample(t.split(), 60)) for t in held]
    docs = frame(spark, held + shuffled + [text() for _ in range(400)]).cache()
    scores = {r.doc_id: r.score for r in pitman_yor.score_texts(docs, F.col("doc_id") < 40).collect()}
    assert all(scores[i] > scores[i + 20] + 40 for i in range(20))
    monkeypatch.setattr(pitman_yor, "in_blocks", lambda *a: blocks.in_blocks(*a, size=20_000))
    parted = {r.doc_id: r.score for r in pitman_yor.score_texts(docs, F.col("doc_id") < 40).collect()}
    assert all(abs(parted[i] - scores[i]) < 0.03 * abs(scores[i]) for i in scores)


def test_leaks_are_found_and_clean_texts_left(spark, odd_docs):
    rng = random.Random(6)
    items = [" ".join(f"{rng.choice('klmn')}{rng.randrange(400)}" for _ in range(rng.randrange(12, 90))) for _ in range(25)]
    fillers = [" ".join(f"{rng.choice('klmn')}{rng.randrange(400)}" for _ in range(150)) for _ in range(50)]
    reworded = [" ".join(w if rng.random() > 0.12 else "other" for w in item.split()) for item in items]
    texts = fillers[:25] + [f"{a} {b.upper()}, {a}" for a, b in zip(fillers[25:], items, strict=True)] + [f"{fillers[0]}\n{r}" for r in reworded]
    docs = frame(spark, texts)
    benchmark = spark.createDataFrame([*enumerate(items), (98, None), (None, "x"), (99, "too short")], "item_id bigint, text string")
    found = {(r.doc_id, r.leak.item_id) for r in docs.select("doc_id", F.explode(decontaminate.leaks(docs, benchmark)).alias("leak")).collect()}
    assert not [d for d, _ in found if d < 25]
    assert {(25 + i, i) for i in range(25)} <= found
    assert len({(50 + i, i) for i in range(25)} & found) >= 20
    assert odd_docs.select(F.size(decontaminate.leaks(odd_docs, benchmark)).alias("n")).agg(F.sum("n")).first()[0] == 0
    assert docs.limit(2).select(F.size(decontaminate.leaks(docs, benchmark.limit(0)))).distinct().collect()[0][0] == 0


def test_exact_copies_are_found_in_a_large_benchmark(spark):
    rng = random.Random(8)
    items = [" ".join(f"{rng.choice('klmn')}{rng.randrange(2000)}" for _ in range(rng.randrange(12, 60))) for _ in range(3000)]
    docs = frame(spark, items)
    found = docs.select("doc_id", F.explode(decontaminate.leaks(docs, docs.withColumnRenamed("doc_id", "item_id"))).alias("leak"))
    assert {(r.doc_id, r.item_id) for r in found.select("doc_id", "leak.item_id").collect()} == {(i, i) for i in range(3000)}


def test_exact_copies_of_short_items_are_found(spark):
    """Items of 1 to 14 words amid rare words, on either side of a block's end, and no item with its words apart."""
    rng = random.Random(9)
    items = [" ".join(f"{rng.choice('kl')}{rng.randrange(200)}" for _ in range(1 + i % 14)) for i in range(140)]
    fill = iter(range(10 ** 6))

    def rare(n: int) -> str:
        return " ".join(f"z{next(fill)}" for _ in range(n))

    texts = [f"{rare(rng.randrange(40))} {item} {rare(30)}" for item in items]
    apart = [" between ".join(item.split()) for item in items if 1 < len(item.split()) < 8]
    docs = frame(spark, texts + apart)
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id bigint, text string")
    found = {(r.doc_id, r.leak.item_id) for r in docs.select("doc_id", F.explode(decontaminate.leaks(docs, benchmark)).alias("leak")).collect()}
    assert {(i, i) for i in range(140)} <= found
    for doc, item in found:
        n = len(items[item].split())
        assert n >= 8 or f" {items[item]} " in f" {(texts + apart)[doc]} "


def test_urls(spark):
    pages = spark.createDataFrame([
        (1, "http://WWW.a.org/x?q", ""), (2, "http://x.example.org/es/1#f", ""), (3, "https://bad.com/de/1", ""), (4, "http://friend.net/", '<a href="http://bad.com/z">'),
        (5, "http://other.net", '<a href="//www.a.org/">'), (6, None, None), (6, "no scheme", ""), (None, "http://notorg/fr/", "")], "page_id bigint, url string, html string")
    found = [(r.page_id, r.host, r.path, r.rule, r.verdict) for r in urls.judged_pages(pages).collect()]
    assert sorted(found, key=str) == sorted([
        (1, "www.a.org", "/x", "org/", "allow"), (2, "x.example.org", "/es/1", "example.org/es/", "block"), (3, "bad.com", "/de/1", "com/de/", "block"),
        (4, "friend.net", "/", None, "block"), (5, "other.net", "", None, "allow"), (6, "", "", None, "allow"), (6, "", "", None, "allow"),
        (None, "notorg", "/fr/", None, "allow")], key=str)
    assert urls.judged_pages(pages.limit(0)).count() == 0


def test_trust_equals_the_settled_ranks(spark):
    rng = np.random.default_rng(11)
    pairs = sorted({(int(a), int(b)) for a, b in rng.integers(0, 12, (40, 2)) if a != b})
    seeds = [("0", "allow", 5), ("3", "allow", 1), ("7", "block", 4)]
    found = urls.host_trust(spark.createDataFrame([(str(a), str(b)) for a, b in pairs], "source string, target string"),
                            spark.createDataFrame(seeds, "host string, kind string, weight bigint"), left=1e-4)
    expected = {}
    for kind in ("allow", "block"):
        steps = np.zeros((12, 12))
        for a, b in pairs:
            a, b = (a, b) if kind == "allow" else (b, a)
            steps[b, a] = 1
        steps /= np.maximum(steps.sum(0), 1)
        start = np.array([sum(w for h, k, w in seeds if (h, k) == (str(i), kind)) for i in range(12)])
        expected[kind] = (1 - urls.DAMPING) * np.linalg.solve(np.eye(12) - urls.DAMPING * steps, start)
    for r in found.collect():
        assert math.isclose(r.trust, expected["allow"][int(r.host)], abs_tol=1e-3)
        assert math.isclose(r.distrust, expected["block"][int(r.host)], abs_tol=1e-3)
