"""Substring dedup: remove passages that occur more than once in a corpus.

Seed: winnowing picks, in every window of WINDOW words, the run of SEED words
with the smallest hash, so equal windows pick equal anchors.  Anchors that occur
once in the corpus rule out all windows that picked them.  Extend: around the
anchors that occur again, every window to their left and right is compared with
all others.  Equal windows that overlap join to maximal repeats, whose words go.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.llm.blocks import SENT, SENT_TYPE, among, in_blocks, received, repeated_keys, sent
from pitchlake.llm.words import Words, split_words

WINDOW = 35
SEED = 8


def smallest_of(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every `width` consecutive values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def seeds(words: Words, hashes: np.ndarray) -> np.ndarray:
    """The hash of the SEED words from each word on, and the largest number where a text ends before."""
    found = np.full(len(words), np.iinfo(np.uint64).max, np.uint64)
    values, at = words.grams(hashes, SEED)
    found[at] = values
    return found


def windows(words: Words, hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The start, hash and anchor of every window of `width` words."""
    found, starts = words.grams(hashes, width)
    if not len(starts):
        return starts, found, found
    return starts, found, smallest_of(seeds(words, hashes), width - SEED + 1)[starts]


def anchor_places(words: Words, hashes: np.ndarray, width: int) -> np.ndarray:
    """The anchors of all windows, each once for every place where it stands.

    No window's anchor exceeds a seed inside the window, so a seed is an anchor when
    it equals the largest anchor of the windows around it.
    """
    starts, _, anchor = windows(words, hashes, width)
    if not len(starts):
        return anchor
    span = width - SEED + 1
    around = np.zeros(len(words) + span - 1, np.uint64)
    around[starts + span - 1] = anchor
    found = seeds(words, hashes)
    return found[~smallest_of(~around, span) == found]


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = WINDOW) -> DataFrame:
    """For each row: key, n_words, n_removed, and kept_text, its other words joined by single spaces.

    A word goes when a window of `width` words around it also starts at another
    place, in the same text or another; first places are removed like later ones.
    Rows with equal keys or texts count as separate texts.  Null and empty texts
    have no words and an empty kept_text.
    """
    dealt, n = in_blocks(docs, key, text)
    key_type = dealt.schema["key"].dataType.simpleString()
    blocks = dealt.groupBy("block")

    def anchors(table: pa.Table) -> pa.Table:
        words = split_words(table["text"])
        return sent(table["block"][0].as_py(), anchor_places(words, words.hashes(), width), n)

    def around_anchors(table: pa.Table, shared: pa.Table) -> pa.Table:
        if not len(table) or not len(shared):
            return SENT_TYPE.empty_table()
        words = split_words(table["text"])
        _, hashes, anchor = windows(words, words.hashes(), width)
        return sent(table["block"][0].as_py(), hashes[among(anchor, received(shared))], n)

    def without(table: pa.Table, repeats: pa.Table) -> pa.Table:
        words = split_words(table["text"])
        change = np.zeros(len(words) + 1, np.int64)
        if len(repeats):
            hashes, starts = words.grams(words.hashes(), width)
            starts = starts[among(hashes, received(repeats))]
            np.add.at(change, starts, 1)
            np.add.at(change, starts + width, -1)
        keep = np.cumsum(change[:-1]) == 0
        removed = np.concatenate([[0], np.cumsum(~keep)])[words.bounds]
        removed = removed[1:] - removed[:-1]
        kept = []
        for i, value in enumerate(table["text"].cast(pa.large_binary())):
            parts = (value.as_py() or b"").split()
            kept.append(b" ".join(compress(parts, keep[words.bounds[i]:words.bounds[i + 1]].tolist()) if removed[i] else parts))
        return pa.table({"key": table["key"], "n_words": words.counts, "n_removed": removed,
                         "kept_text": pa.array(kept, pa.binary()).cast(pa.string())})

    shared = repeated_keys(blocks.applyInArrow(anchors, SENT))
    candidates = blocks.cogroup(shared.groupBy("block")).applyInArrow(around_anchors, SENT)
    result = blocks.cogroup(repeated_keys(candidates).groupBy("block")).applyInArrow(
        without, f"key {key_type}, n_words bigint, n_removed bigint, kept_text string")
    return result.withColumnRenamed("key", key)


def repeats_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per document: how many of its words lie in repeated passages, and a digest of the rest."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
