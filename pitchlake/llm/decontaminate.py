"""Benchmark decontamination: find documents that hold benchmark items, also reworded ones.

Passages of 32 words and the items are TF-IDF vectors.  A singular value decomposition
of the items gives latent spaces, in which the cosine of every passage with every
item is taken.  A pair near enough is then checked on its words: the longest common
subsequence must cover most of the item, and the item's most telling words, which
carry its answer, must be there.

A space that holds too many items hardly covers some of them, and loses even their
exact copies.  So a space serves SPACE_PIECES pieces of items at most, and has as many
dimensions as it takes for each of them to keep the share KEPT of its energy.  The
work grows with the text times the number of items.  Document frequencies cover all
texts, and all passages are searched.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.llm.words import ALPHANUMERIC, Words, slices, split_words

BLOCK = 16
TERMS = 1 << 16
#: Blocks that are placed in a space at once.
ROWS = 1 << 13
SPACE_PIECES = 256
KEPT = 0.9
#: Bytes of benchmark text that are searched for in one pass over the documents.
PART_BYTES = 4 << 20
ITEM_WORDS = 64
#: Items with fewer words are found only word for word.
LEAST_WORDS = 8
#: The cosine that a passage needs, but no more than EXACT of what a copy of the item has at least.
NEAR, EXACT = 0.33, 0.8
COVERED = 0.7
TELLING, TOLD = 6, 0.5

FOUND = "array<struct<item_id:bigint,cosine:double,covered:double>>"
FOUND_TYPE = pa.list_(pa.struct([("item_id", pa.int64()), ("cosine", pa.float64()), ("covered", pa.float64())]))


def terms(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(TERMS)).astype(np.int64)


def blocks_of(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Starts of blocks of BLOCK words (texts never share one), and each block's text."""
    place = np.arange(len(words)) - np.repeat(words.bounds[:-1], words.counts)
    starts = np.flatnonzero(place % BLOCK == 0)
    return starts, words.text_of[starts]


def document_frequencies(docs: DataFrame, text: str) -> tuple[np.ndarray, int]:
    """In how many texts each term occurs, and the number of texts."""

    def count(batches):
        total, n = np.zeros(TERMS, np.int64), 0
        for batch in batches:
            for part in slices(batch.column(0)):
                words = split_words(part, ALPHANUMERIC)
                found = np.unique(words.text_of * TERMS + terms(words.hashes(fold_case=True)))
                total += np.bincount(found % TERMS, minlength=TERMS)
                n += len(part)
        some = np.flatnonzero(total)
        yield pa.record_batch({"term": np.append(some, -1), "n": np.append(total[some], n)})

    rows = docs.select(text).mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    found, counts = rows["term"].to_numpy(), rows["n"].to_numpy()
    out = np.zeros(TERMS + 1, np.int64)
    out[found] = counts
    return out[:TERMS], int(out[-1])


@dataclass
class Space:
    """Pieces of items in a latent space over the words of these pieces.

    matrix: the unit vector of each piece; basis: turns products with the pieces into
    places in the space; pieces: each piece's direction there; item_of: its item;
    near: the cosine that a passage needs with it.
    """

    vocabulary: np.ndarray
    matrix: tuple[np.ndarray, np.ndarray, np.ndarray]
    basis: np.ndarray
    pieces: np.ndarray
    item_of: np.ndarray
    near: np.ndarray

    def axes(self, weights: np.ndarray) -> np.ndarray:
        """For each word its weighted place in the space, and zeros for all other words.

        They take far more memory than the pieces, so only one space has them at a time.
        """
        rows, columns, values = self.matrix
        dense = np.zeros((len(self.vocabulary) + 1, len(self.basis)), np.float32)
        dense[columns, rows] = values
        return dense @ self.basis * np.append(weights[terms(self.vocabulary)], 0).astype(np.float32)[:, None]


def fitted(pieces: list[np.ndarray], item_of: list[int], weights: np.ndarray) -> Space:
    """The space with the fewest leading dimensions that keep enough of every piece."""
    vocabulary = np.unique(np.concatenate(pieces))
    matrix = np.zeros((len(pieces), len(vocabulary)))
    for row, piece in enumerate(pieces):
        np.add.at(matrix[row], np.searchsorted(vocabulary, piece), weights[terms(piece)])
    matrix /= np.sqrt((matrix ** 2).sum(1, keepdims=True))
    # A passage that holds all of a short piece has this many other words, of any weight.
    own = np.array([(weights[terms(x)] ** 2).sum() for x in pieces])
    others = np.maximum(2 * BLOCK - np.array([len(x) for x in pieces]), 0) * float(weights.max()) ** 2
    near = np.minimum(NEAR, EXACT * np.sqrt(own / (own + others)))
    values, vectors = np.linalg.eigh(matrix @ matrix.T)
    scale, vectors = np.sqrt(np.maximum(values[::-1], 1e-12)), vectors[:, ::-1]
    places = vectors * scale
    n = 1 + int(np.argmax((places ** 2).cumsum(1).min(0) >= KEPT))
    places = places[:, :n] / np.linalg.norm(places[:, :n], axis=1, keepdims=True)
    rows, columns = np.nonzero(matrix)
    return Space(vocabulary, (rows, columns, matrix[rows, columns].astype(np.float32)),
                 (vectors[:, :n] / scale[:n]).astype(np.float32), places.astype(np.float32), np.array(item_of), near)


@dataclass
class Items:
    """Benchmark items with their words, their most telling words, and the spaces that hold them."""

    weights: np.ndarray
    item_ids: list[int]
    words: list[list[int]]
    telling: list[set[int]]
    spaces: list[Space]

    def search(self, texts: pa.Array) -> list[list[dict]]:
        """For each text the items it holds, with the best cosine and the share of the item's words in order."""
        found: list[list[dict]] = [[] for _ in range(len(texts))]
        words = split_words(texts, ALPHANUMERIC)
        if not len(words):
            return found
        hashes = words.hashes(fold_case=True)
        starts, text_of = blocks_of(words)
        lengths = np.diff(np.append(starts, len(words)))
        joined = np.flatnonzero(text_of[1:] == text_of[:-1])
        norm = np.add.reduceat(self.weights[terms(hashes)] ** 2, starts)
        norm[joined] += norm[joined + 1]
        norm = np.sqrt(np.maximum(norm, 1e-9))
        best: dict[tuple[int, int], tuple[float, float]] = {}
        for space in self.spaces:
            axes, none = space.axes(self.weights), len(space.vocabulary)
            at = np.minimum(np.searchsorted(space.vocabulary, hashes), none - 1)
            at = np.append(np.where(space.vocabulary[at] == hashes, at, none), none)
            for low in range(0, len(starts), ROWS):
                # One block more than is judged, for the passage that begins with the last one.
                own = slice(low, low + ROWS + 1)
                latent = axes[at[starts[own]]]
                for i in range(1, BLOCK):
                    latent += axes[at[np.where(i < lengths[own], starts[own] + i, len(words))]]
                pairs = joined[np.searchsorted(joined, low):np.searchsorted(joined, low + len(latent) - 1)] - low
                latent[pairs] += latent[pairs + 1]
                latent = latent[:ROWS]
                near = np.flatnonzero(np.sqrt((latent ** 2).sum(1)) >= space.near.min() * norm[low:low + ROWS])
                cosine = latent[near] @ space.pieces.T / norm[low + near][:, None]
                for row, piece in zip(*np.nonzero(cosine >= space.near), strict=True):
                    block, item = low + near[row], space.item_of[piece]
                    text, start, size = text_of[block], starts[block], len(self.words[item])
                    region = hashes[max(words.bounds[text], start - size):min(words.bounds[text + 1], start + 2 * BLOCK + size)].tolist()
                    if len(self.telling[item].intersection(region)) < TOLD * len(self.telling[item]):
                        continue
                    if size < LEAST_WORDS:
                        covered = float(any(region[i:i + size] == self.words[item] for i in range(len(region) - size + 1)))
                    else:
                        covered = common_subsequence(self.words[item], region) / size
                    if covered >= COVERED:
                        best[text, item] = max(best.get((text, item), (0.0, 0.0)), (covered, float(cosine[row, piece])))
        for (text, item), (covered, near_by) in sorted(best.items()):
            found[text].append({"item_id": self.item_ids[item], "cosine": near_by, "covered": covered})
        return found


def common_subsequence(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence; the bits of one integer are the row of the usual table."""
    places: dict[int, int] = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for x in b:
        if hit := row & places.get(x, 0):
            row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


def latent_items(items: list[tuple[int, str]], frequencies: np.ndarray, n_texts: int) -> Items:
    """Fit the spaces that the items need."""
    weights = np.log((n_texts + 1) / (frequencies + 0.5)).clip(0.01).astype(np.float32)
    words = split_words(pa.array([text for _, text in items], pa.large_string()), ALPHANUMERIC)
    hashes = words.hashes(fold_case=True)
    each = [hashes[a:b] for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True)]
    cut = [(i, x[j:j + ITEM_WORDS]) for i, x in enumerate(each) for j in range(0, max(1, len(x) - BLOCK), ITEM_WORDS)]
    groups = [cut[i:i + SPACE_PIECES] for i in range(0, len(cut), SPACE_PIECES)]
    telling = [set(x[np.argsort(-weights[terms(x)], kind="stable")[:TELLING]].tolist()) for x in each]
    return Items(weights, [i for i, _ in items], [x.tolist() for x in each], telling,
                 [fitted([piece for _, piece in group], [i for i, _ in group], weights) for group in groups])


def searched(text: Column, items: Broadcast) -> Column:
    """Those of the items that a text holds."""

    def run(texts: pa.Array) -> pa.Array:
        return pa.array([x for piece in slices(texts) for x in items.value.search(piece)], FOUND_TYPE)

    return F.arrow_udf(run, FOUND)(text)


def leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> Column:
    """A column for `docs`: the benchmark items (item_id, text) that a text holds, as an array.

    Null and empty texts hold none.  Items with fewer than LEAST_WORDS words are found
    where they stand word for word.  Null items and those without words are not searched
    for; an item given twice is found twice.
    """
    spark = docs.sparkSession
    items = benchmark.select("item_id", F.col("text").alias("item")).filter("item_id is not null and item is not null")
    n_bytes = items.agg(F.sum(F.octet_length("item"))).first()[0] or 0
    frequencies, n_texts = document_frequencies(docs, text)
    parts = []
    n_parts = max(1, math.ceil(n_bytes / PART_BYTES))
    for part in range(n_parts):
        own = items.filter(F.pmod(F.xxhash64("item_id", "item"), F.lit(n_parts)) == part).orderBy("item_id", "item").collect()
        counts = split_words(pa.array([r["item"] for r in own], pa.large_string()), ALPHANUMERIC).counts
        kept = [(r["item_id"], r["item"]) for r, n in zip(own, counts, strict=True) if n]
        if not kept:
            continue
        parts.append(searched(F.col(text), spark.sparkContext.broadcast(latent_items(kept, frequencies, n_texts))))
    return F.concat(*parts) if parts else F.array().cast(FOUND)


def leak_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row for each document and benchmark item that it holds."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return docs.select("doc_id", F.explode(leaks(docs, benchmark)).alias("leak")).select("doc_id", "leak.*")
