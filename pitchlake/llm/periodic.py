"""Periodic runs: stretches of words that repeat with one period, four times or more.

Such stretches come from stuck generators, copied menus and broken scrapers.

1. Candidates: a run of period p and 4 p words or more holds four neighbouring
   multiples of p, so for each period only every p-th word is looked at, n log n
   words in all.  The four words there must be equal.
2. A text with candidates is recompressed into a run-length grammar: in turn,
   blocks of one repeated symbol become one symbol, then pairs of a left and a
   right symbol do, where a hash of the symbol tells its side.  Equal stretches
   are compressed alike but for their ends.
3. How far a candidate extends to both sides is read from the grammar: two places
   go up while they stand at the same edge, and down again where they differ, a
   few symbols on each level.

All of it runs inside the task that holds the text; nothing is shuffled.  Words and
symbols are compared by 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.words import STEP, Words, mixed, slices, split_words

REPEATS = 4
LEAST_WORDS = 6
#: (period, place) pairs looked at in one go.
PAIRS = 1 << 21
#: A text is compressed until this many symbols are left.
TOP = 8

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
FOUND = pa.struct([("runs", pa.list_(RUN)), ("collapsed", pa.string())])
FOUND_DDL = "struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>"


def grid_candidates(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, place, period) where the words at place, place + period, ... are equal REPEATS times.

    Places are multiples of the period, counted from each text's first word.
    """
    sizes = np.diff(bounds)
    periods = sizes // REPEATS
    text = np.repeat(np.arange(len(sizes)), periods)
    period = np.arange(1, len(text) + 1) - np.repeat(np.cumsum(periods) - periods, periods)
    places = (sizes[text] - 1) // np.maximum(period, 1) - (REPEATS - 2)
    upto = np.concatenate([[0], np.cumsum(places)])
    found = [(np.zeros(0, np.int64),) * 3]
    low = 0
    while low < len(text):
        high = max(low + 1, int(np.searchsorted(upto, upto[low] + PAIRS, "right")) - 1)
        row = np.repeat(np.arange(low, high), places[low:high])
        place = (np.arange(upto[low], upto[high]) - upto[row]) * period[row] + bounds[text[row]]
        for i in range(1, REPEATS):
            same = words[place] == words[place + i * period[row]]
            row, place = row[same], place[same]
        found.append((text[row], place, period[row]))
        low = high
    return tuple(np.concatenate(column) for column in zip(*found, strict=True))


@dataclass
class Level:
    """One level of a grammar: its symbols, their parents, and each parent's first symbol and end."""

    symbols: np.ndarray
    parent: np.ndarray
    first: np.ndarray
    end: np.ndarray
    blocks: bool


def grammar(symbols: np.ndarray, stops: np.ndarray) -> list[Level]:
    """Recompress symbols; those that `stops` marks are all different and stay as they are."""
    levels: list[Level] = []
    while not levels or np.diff(np.flatnonzero(stops)).max(initial=0) > TOP + 1:
        for blocks in (True, False):
            if blocks:
                joined = symbols[1:] == symbols[:-1]
            else:
                left = mixed(symbols + np.uint64(len(levels) << 32)) >> np.uint64(63) == 0
                joined = left[:-1] & ~left[1:] & ~stops[1:] & ~stops[:-1]
            starts = np.concatenate([[True], ~joined])
            first = np.flatnonzero(starts)
            end = np.append(first[1:], len(symbols))
            levels.append(Level(symbols, np.cumsum(starts) - 1, first, end, blocks))
            size = end - first
            merged = symbols[first]
            more = size > 1
            other = size[more].astype(np.uint64) if blocks else symbols[first[more] + 1]
            merged[more] = mixed(merged[more] * STEP + mixed(other + np.uint64(blocks)))
            symbols, stops = merged, stops[first]
    return levels


def common(levels: list[Level], a: np.ndarray, b: np.ndarray, ahead: bool) -> np.ndarray:
    """How many words are equal from places a and b on, ahead or back.

    Each pair of places must meet a stop on one side before the other.
    """
    x, y = a.copy(), b.copy()
    top = np.full(len(a), len(levels) - 1)

    def room(level: Level, at: np.ndarray) -> np.ndarray:
        """Symbols from `at` to the far edge of its parent, itself included."""
        return level.end[level.parent[at]] - at if ahead else at - level.first[level.parent[at]] + 1

    def walk(level: Level, rows: np.ndarray, to_edge: bool) -> np.ndarray:
        """Move on over equal symbols, to_edge: only until both stand at their parents' near edge; gives the rows that met a difference."""
        different = [np.zeros(0, np.int64)]
        while len(rows):
            if to_edge:
                near = level.first if ahead else level.end - 1
                rows = rows[(near[level.parent[x[rows]]] != x[rows]) | (near[level.parent[y[rows]]] != y[rows])]
            same = level.symbols[x[rows]] == level.symbols[y[rows]]
            different.append(rows[~same])
            rows = rows[same]
            by = np.minimum(room(level, x[rows]), room(level, y[rows])) if level.blocks else 1
            x[rows] += by if ahead else -by
            y[rows] += by if ahead else -by
        return np.concatenate(different)

    going = np.arange(len(a))
    for height, level in enumerate(levels[:-1]):
        stuck = walk(level, going, True)
        top[stuck] = height
        going = going[top[going] > height]
        x[going], y[going] = level.parent[x[going]], level.parent[y[going]]
    for height in range(len(levels) - 1, -1, -1):
        level = levels[height]
        rows = np.flatnonzero(top >= height)
        walk(level, rows, False)
        if height:
            below = levels[height - 1]
            rows = np.flatnonzero(top >= height)
            near = below.first if ahead else below.end - 1
            x[rows], y[rows] = near[x[rows]], near[y[rows]]
    return np.abs(x - a)


def find_runs(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, start, length, period) of every run, in order; starts count from each text's first word."""
    text, place, period = grid_candidates(words, bounds)
    if not len(text):
        return text, place, place, period
    texts, text = np.unique(text, return_inverse=True)
    sizes = np.diff(bounds)[texts]
    # The chosen texts one after another, with a stop before, between and after them.
    starts = np.cumsum(sizes + 1) - sizes
    stops = np.ones(int(sizes.sum()) + len(sizes) + 1, bool)
    own = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
    stops[own] = False
    symbols = np.empty(len(stops), np.uint64)
    symbols[own] = words[np.repeat(bounds[texts] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())]
    symbols[stops] = mixed(np.arange(len(starts) + 1, dtype=np.uint64) * STEP + np.uint64(7))
    levels = grammar(symbols, stops)

    place = place - bounds[texts][text] + starts[text]
    back = common(levels, place - 1, place + period - 1, False)
    length = back + period + common(levels, place, place + period, True)
    start = place - back - starts[text]
    good = length >= np.maximum(LEAST_WORDS, REPEATS * period)
    text, start, length, period = text[good], start[good], length[good], period[good]
    # The same stretch is found for multiples of its period too; the smallest comes first.
    order = np.lexsort((period, length, start, text))
    text, start, length, period = text[order], start[order], length[order], period[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    text, start, length, period = text[new], start[new], length[new], period[new]
    order = np.lexsort((period, start, text))
    return texts[text][order], start[order], length[order], period[order]


def collapsed(texts: pa.Array, words: Words, drop: np.ndarray) -> pa.Array:
    """The words of each text that are not to be dropped, joined by single spaces."""
    lost = np.add.reduceat(np.append(drop, False), words.bounds[:-1]) if len(texts) else drop
    out = []
    for i, value in enumerate(texts.cast(pa.large_binary())):
        parts = (value.as_py() or b"").split()
        out.append(b" ".join(compress(parts, (~drop[words.bounds[i]:words.bounds[i + 1]]).tolist()) if parts and lost[i] else parts))
    return pa.array(out, pa.binary()).cast(pa.string())


def runs_of(texts: pa.Array) -> pa.Array:
    """The runs of each text, and the text with each run cut to one period."""
    done = []
    for part in slices(texts):
        words = split_words(part)
        text, start, length, period = find_runs(words.hashes(), words.bounds)
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, words.bounds[text] + start + period, 1)
        np.add.at(change, words.bounds[text] + start + length, -1)
        runs = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in (start, length, period)], fields=list(RUN))
        lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(part) + 1)), pa.int32()), runs)
        done.append(pa.StructArray.from_arrays([lists, collapsed(part, words, np.cumsum(change[:-1]) > 0)], fields=list(FOUND)))
    return pa.concat_arrays(done) if done else pa.array([], FOUND)


def periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row: key, runs (start, length, period; in order) and collapsed_text.

    A run is a longest stretch of LEAST_WORDS words or more whose words equal those
    one period on, REPEATS periods or more; the period is the smallest.  Collapsing
    drops what follows the first period of any run.  Null and empty texts have no runs and
    an empty collapsed_text; repeated rows and keys are judged on their own.
    """
    found = docs.select(F.col(f"`{key}`").alias(key), F.arrow_udf(runs_of, FOUND_DDL)(F.col(f"`{text}`")).alias("found"))
    return found.select(key, "found.runs", F.col("found.collapsed").alias("collapsed_text"))


def run_summary(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its number of runs, its longest run, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then that with the smaller period; without runs
    start, length, period and exponent_milli (a thousandth of a period) are null.
    """
    longest = F.reduce(
        "runs", F.get("runs", F.lit(0)), lambda best, run: F.when(run["length"] > best["length"], run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    rows = periodic_runs(docs, key, text).select(
        key, F.size("runs").cast("bigint").alias("n_runs"), longest.alias("longest"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed_text", 256).alias("collapsed_sha256"))
    return rows.select(key, "n_runs", "longest.start", "longest.length", "longest.period",
                       F.expr("1000 * longest.length div longest.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
