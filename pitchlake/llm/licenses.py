"""License scans: license templates matched as token automata, plus fixed phrases.

A template is plain wording with two kinds of markup: [[ ... ]] may be left out,
and <<n>> stands for up to n words of any wording, such as a holder's name.  All
other words are mandatory and must stand in the text exactly, letter case and
punctuation aside.
"""

from __future__ import annotations

import re
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.llm.license_texts import TEMPLATES
from pitchlake.llm.words import ALPHANUMERIC, slices, split_words, sums

#: Phrases whose every place is counted, and the label each stands for.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: A template is looked for where its first mandatory words stand, up to so many.
OPENING = 4

RESULT = {"n_words": pa.int64(), "n_base": pa.int64(), "first_word": pa.int64(), "last_word": pa.int64(),
          "base_labels": pa.string(), "labels": pa.string(), "score": pa.float64()}
RESULT_DDL = ("struct<n_words:bigint,n_base:bigint,first_word:bigint,last_word:bigint,"
              "base_labels:string,labels:string,score:double>")


def hashed(text: str) -> list[int]:
    return split_words(pa.array([text]), ALPHANUMERIC).hashes(fold_case=True).tolist()


class Automaton:
    """States in a row; each is left by one word (None: any word) or skipped for free."""

    def __init__(self, template: str) -> None:
        self.steps: list[int | None] = []
        skips: list[tuple[int, int]] = []
        opened: list[int] = []
        for part in re.findall(r"\[\[|\]\]|<<\d+>>|[^\s\[\]<>]+", template):
            here = len(self.steps)
            if part == "[[":
                opened.append(here)
            elif part == "]]":
                skips.append((opened.pop(), here))
            elif part.startswith("<<"):
                self.steps += [None] * int(part[2:-2])
                skips += [(i, len(self.steps)) for i in range(here, len(self.steps))]
            else:
                self.steps += hashed(part)
        fixed = min([len(self.steps), OPENING, *[start for start, _ in skips]])
        self.opening = tuple(self.steps[:fixed])
        self.open = [{i} for i in range(len(self.steps) + 1)]
        for start, end in sorted(skips, reverse=True):
            self.open[start] |= self.open[end]

    def match(self, words: np.ndarray) -> int:
        """How many of the words, from the first on, the longest match takes; 0: no match."""
        states, longest = set(self.open[0]), 0
        for i, word in enumerate(words.tolist(), 1):
            states = set().union(*(self.open[s + 1] for s in states
                                   if s < len(self.steps) and self.steps[s] in (None, word)))
            if not states:
                break
            if len(self.steps) in states:
                longest = i
        return longest


@cache
def automata() -> dict[tuple[int, ...], list[tuple[str, Automaton]]]:
    """All templates by the hashes of their opening words."""
    found: dict[tuple[int, ...], list[tuple[str, Automaton]]] = {}
    for label, templates in TEMPLATES.items():
        for template in templates:
            automaton = Automaton(template)
            found.setdefault(automaton.opening, []).append((label, automaton))
    return found


@cache
def phrases() -> list[tuple[list[int], str]]:
    return [(hashed(phrase), label) for phrase, label in PHRASES.items()]


def scan(texts: pa.Array) -> pa.StructArray:
    """License places and labels of each text of one slice."""
    words = split_words(texts, ALPHANUMERIC)
    hashes, n = words.hashes(fold_case=True), len(texts)
    text_end = np.repeat(words.bounds[1:], words.counts)
    base: list[set[str]] = [set() for _ in range(n)]
    inside = np.zeros(len(words) + 1, np.int64)
    text_of = words.text_of

    def places(wanted: list[int]) -> np.ndarray:
        at = np.flatnonzero(hashes == np.uint64(wanted[0]))
        at = at[at + len(wanted) <= text_end[at]]
        for i, word in enumerate(wanted[1:], 1):
            at = at[hashes[at + i] == np.uint64(word)]
        return at

    starts = []
    for wanted, label in phrases():
        at = places(wanted)
        starts.append(at)
        np.add.at(inside, at, 1)
        np.add.at(inside, at + len(wanted), -1)
        for text in np.unique(text_of[at]):
            base[text].add(label)
    labels = [set(x) for x in base]
    for opening, candidates in automata().items():
        for start in places(list(opening)):
            for label, automaton in candidates:
                if taken := automaton.match(hashes[start:min(text_end[start], start + len(automaton.steps))]):
                    labels[text_of[start]].add(label)
                    inside[start] += 1
                    inside[start + taken] -= 1

    at = np.sort(np.concatenate(starts))
    first, last = np.searchsorted(at, words.bounds[:-1]), np.searchsorted(at, words.bounds[1:])
    none = first == last
    at = np.append(at, 0)
    share = sums(np.cumsum(inside[:-1]) > 0, words.bounds) / np.maximum(words.counts, 1)
    columns = [words.counts, last - first, pa.array(at[first] - words.bounds[:-1], mask=none),
               pa.array(at[last - 1] - words.bounds[:-1], mask=none),
               [",".join(sorted(x)) for x in base], [",".join(sorted(x)) for x in labels], share]
    return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, RESULT.values(), strict=True)], list(RESULT))


def scan_all(texts: pa.Array) -> pa.Array:
    return pa.concat_arrays([scan(part) for part in slices(texts)] or [pa.array([], pa.struct(list(RESULT.items())))])


def license_marks(text: Column) -> Column:
    """Places and labels of licenses in a text, as a struct.

    n_base counts all places of the fixed phrases, first_word and last_word are
    the first and last of them (null without any); labels adds what the templates
    find; score is the share of the text's words inside license wording.  Null
    and empty texts have no words, empty labels and a score of 0.
    """
    return F.arrow_udf(scan_all, RESULT_DDL)(text)


def license_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per document with its license places and labels."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return docs.select("doc_id", license_marks(F.col("text")).alias("m")).select("doc_id", "m.*")
