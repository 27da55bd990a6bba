"""Kinds of events in commentary and their usual orders, against plain Python."""

import itertools
import re
import unicodedata
from collections import Counter

from pyspark.sql import functions as F

from pitchlake.operators.events import comments_with_kinds, usual_orders
from pitchlake.plans.events import comment_kinds, event_orders
from pitchlake.sources.schemas import COMMENTARY_DOCS
from pitchlake.sources.tables import read_table


def plain_words(text, names):
    names = sorted({n for n in names if n}, key=len, reverse=True)
    parts = re.split("|".join(map(re.escape, names)), text) if names else [text]
    out = []
    for i, part in enumerate(parts):
        kept = "".join(c if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd" else " " for c in part.lower())
        out += ["TEAM"] * (i > 0) + kept.split()
    return out


def plain_kinds(docs):
    """Kind of every comment with a text, by document, match and position."""
    words = {(d["doc_id"], m, c): plain_words(comment["text"], [t["name"] for t in d["teams"] or []])
             for d in docs for m, match in enumerate(d["matches"] or [])
             for c, comment in enumerate(match["comments"] or []) if comment["text"] is not None}
    having = Counter(w for own in words.values() for w in set(own))
    marked = {place: [w if w == "TEAM" or 100 * having[w] >= len(words) else "*" for w in own] for place, own in words.items()}
    return {place: " ".join(w for i, w in enumerate(own) if w != "*" or i == 0 or own[i - 1] != "*") for place, own in marked.items()}


def doc(doc_id, matches, teams):
    comments = [{"match_id": str(i), "comments": None if texts is None else [
        {"team": None, "minute": str(n), "second": "0", "represent_min": None, "text": text} for n, text in enumerate(texts)]}
        for i, texts in enumerate(matches)]
    return {"doc_id": doc_id, "extract_date": None, "captured_at": None, "matches": comments,
            "teams": [{"id": i, "name": name} for i, name in enumerate(teams)]}


def test_kinds_agree_with_plain_python(spark, small_dir, odd_dir):
    for tables_dir in (small_dir, odd_dir):
        kinds = plain_kinds([r.asDict(recursive=True) for r in read_table(spark, tables_dir, "commentary_docs").collect()])
        comments = Counter(kinds.values())
        matches = Counter(kind for kind, *_ in {(kind, d, m) for (d, m, _), kind in kinds.items()})
        assert {tuple(r) for r in comment_kinds(spark, tables_dir).collect()} == {(k, n, matches[k]) for k, n in comments.items()}


def test_team_names_marks_and_odd_texts(spark):
    # Made-up comments: names within names, pattern signs in names, and texts without words.
    docs = [doc(1, [["Goal by Ajax B (x)!", "GOAL BY Ajax", "goal: by a.c", "goal by abc", "", "?!", None], None], ["Ajax", "Ajax B", "a.c", "", None]),
            doc(2, [["Ajax scores", "xAjaxAjaxy", r"q\Ew says"]], [r"q\Ew"]), doc(3, [], [])]
    frame = spark.createDataFrame(docs, COMMENTARY_DOCS)
    found = {(r["doc_id"], r["match_index"], r["seq"] - 1): r["kind"] for r in comments_with_kinds(frame, percent=25).collect()}
    assert found == {(1, 0, 0): "goal by TEAM *", (1, 0, 1): "goal by TEAM", (1, 0, 2): "goal by TEAM", (1, 0, 3): "goal by *",
                     (1, 0, 4): "", (1, 0, 5): "", (2, 0, 0): "*", (2, 0, 1): "*", (2, 0, 2): "TEAM *"}
    assert comments_with_kinds(frame.limit(0)).count() == 0


def has(order, events):
    rest = iter(events)
    return all(kind in rest for kind in order)


def test_orders_agree_with_trying_them_all(spark):
    matches = ["abcab", "aabb", "cab", "bca", "ab", "b"]
    rows = [(1, i, n, kind) for i, kinds in enumerate(matches) for n, kind in enumerate(kinds)]
    comments = spark.createDataFrame(rows, "doc_id bigint, match_index int, seq int, kind string")
    expected = {(" > ".join(order), n, count, count / 6) for n in range(2, 6) for order in itertools.product("abc", repeat=n)
                if (count := sum(has(order, events) for events in matches)) >= 3}
    assert {tuple(r) for r in usual_orders(comments, least=2).collect()} == expected
    assert usual_orders(comments, least=7).count() == 0
    assert usual_orders(comments.where(F.lit(False)), least=2).count() == 0


def test_orders_shrink_to_other_orders(spark, small_dir):
    found = {tuple(r["events"].split(" > ")): r["matches"] for r in event_orders(spark, small_dir).collect()}
    for order, matches in found.items():
        for i in range(len(order) if len(order) > 2 else 0):
            assert found[order[:i] + order[i + 1:]] >= matches
