"""Language identification by a linear-chain conditional random field over words.

Every word gets a score for each language from its byte n-grams (those that touch
a word's edge are its affixes) and from itself as a lexicon entry; learned
transitions tie neighbouring words together.  Forward-backward then gives each
word's language probabilities, so texts that switch languages are handled word
by word, and a text's language is the one with the largest mean probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.llm.words import BYTE_VALUES, FOLDED_VALUES, STEP, byte_set, mixed, slices, split_words

LETTERS = byte_set((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
BUCKETS = 1 << 17
GRAMS = (2, 3, 4)
#: Words in a chain; longer texts are labelled chain by chain.
CHAIN = 128
UNKNOWN = "und"
RESULT = "struct<lang_pred:string,score:double,n_switches:bigint>"
#: Bound on the labelled documents that a model learns from, shared by its languages.
TRAINING_DOCUMENTS = 600


def features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lexicon: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature buckets of words, word by word, and where each word's features start."""
    lengths = ends - starts + 2
    first = np.concatenate([[0], np.cumsum(lengths)])
    owner = np.repeat(np.arange(len(starts)), lengths)
    place = np.arange(first[-1]) - first[owner]
    edge = (place == 0) | (place == lengths[owner] - 1)
    source = np.where(edge, 0, starts[owner] + place - 1)
    symbols = np.where(edge, BYTE_VALUES[0], FOLDED_VALUES[data[source]] if len(data) else np.uint64(0))
    found, owners = [lexicon], [np.arange(len(starts))]
    for n in GRAMS:
        at = np.flatnonzero(place + n <= lengths[owner])
        key = np.full(len(at), n, np.uint64)
        for i in range(n):
            key = (key ^ symbols[at + i]) * STEP
        found.append(mixed(key))
        owners.append(owner[at])
    owners_all = np.concatenate(owners)
    order = np.argsort(owners_all, kind="stable")
    buckets = (np.concatenate(found)[order] % np.uint64(BUCKETS)).astype(np.int64)
    return buckets, np.searchsorted(owners_all[order], np.arange(len(starts)))


@dataclass
class Chains:
    """The words of texts laid out as chains of at most CHAIN words, side by side."""

    row: np.ndarray
    column: np.ndarray
    n: int
    length: int

    @classmethod
    def of(cls, counts: np.ndarray) -> Chains:
        bounds = np.concatenate([[0], np.cumsum(counts)])
        place = np.arange(bounds[-1]) - np.repeat(bounds[:-1], counts)
        chains = -(-counts // CHAIN)
        row = np.repeat(np.cumsum(chains) - chains, counts) + place // CHAIN
        return cls(row, place % CHAIN, int(chains.sum()), int(min(CHAIN, counts.max(initial=0))))


def marginals(scores: np.ndarray, transitions: np.ndarray, chains: Chains) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward: each word's label probabilities, and the expected transitions."""
    k = scores.shape[1]
    emit = np.ones((chains.length, chains.n, k), np.float32)
    emit[chains.column, chains.row] = np.exp(scores - scores.max(1, keepdims=True))
    inside = np.zeros((chains.length, chains.n), np.float32)
    inside[chains.column, chains.row] = 1
    move = np.exp(transitions).astype(np.float32)
    forward, backward = np.empty_like(emit), np.ones_like(emit)
    for t in range(chains.length):
        forward[t] = emit[t] if t == 0 else (forward[t - 1] @ move) * emit[t]
        forward[t] /= forward[t].sum(1, keepdims=True)
    for t in range(chains.length - 2, -1, -1):
        after = (emit[t + 1] * backward[t + 1]) @ move.T
        after /= after.sum(1, keepdims=True)
        backward[t] = np.where(inside[t + 1][:, None] > 0, after, 1)
    both = forward * backward
    both /= both.sum(2, keepdims=True)
    expected = np.zeros((k, k))
    for t in range(1, chains.length):
        pair = (forward[t - 1][:, :, None] * move) * (emit[t] * backward[t])[:, None, :]
        pair *= (inside[t] / pair.sum((1, 2)))[:, None, None]
        expected += pair.sum(0)
    return both[chains.column, chains.row], expected


@dataclass
class Model:
    """Languages with their feature weights and transitions."""

    labels: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Language, mean probability and number of switches for each text; a model without languages knows none."""
        n, k = len(texts), len(self.labels)
        if not k:
            return pa.StructArray.from_arrays(
                [pa.array([UNKNOWN] * n, pa.string()), pa.array(np.zeros(n)), pa.array(np.zeros(n, np.int64))], ["lang_pred", "score", "n_switches"])
        words = split_words(texts, LETTERS)
        share, switches = np.zeros((n, k)), np.zeros(n, np.int64)
        if len(words):
            lexicon, first, which = np.unique(words.hashes(fold_case=True), return_index=True, return_inverse=True)
            buckets, starts = features(words.data, words.starts[first], words.ends[first], lexicon)
            scores = np.add.reduceat(self.weights[buckets], starts)
            each, _ = marginals(scores[which], self.transitions, Chains.of(words.counts))
            text_of, best = words.text_of, each.argmax(1)
            for i in range(k):
                share[:, i] = np.bincount(text_of, each[:, i], n)
            changed = (best[1:] != best[:-1]) & (text_of[1:] == text_of[:-1])
            switches = np.bincount(text_of[1:][changed], minlength=n)
        share /= np.maximum(share.sum(1, keepdims=True), 1e-9)
        ascii_letters = np.isin(words.data, np.frombuffer(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", np.uint8))
        some = np.concatenate([[0], np.cumsum(ascii_letters)])[words.offsets]
        lettered = some[1:] > some[:-1]
        for i in np.flatnonzero(~lettered & (words.counts > 0)):
            lettered[i] = any(map(str.isalpha, texts[int(i)].as_py()))
        best = share.argmax(1)
        return pa.StructArray.from_arrays(
            [pa.array([self.labels[b] if ok else UNKNOWN for b, ok in zip(best, lettered, strict=True)], pa.string()),
             pa.array(np.where(lettered, np.clip(share.max(1), 0, 1), 0.0)), pa.array(switches, pa.int64())],
            ["lang_pred", "score", "n_switches"])


def fit(texts: list[str], labels: list[str], rounds: int = 20, rate: float = 0.3, decay: float = 1e-4) -> Model:
    """Learn a model from labelled texts by gradient steps with per-weight rates (Adagrad).

    All words of a text count as words of its language.  Languages weigh alike.
    """
    names = sorted(set(labels))
    words = split_words(pa.array(texts, pa.large_string()), LETTERS)
    gold_of = np.array([names.index(x) for x in labels])
    model = Model(names, np.zeros((BUCKETS, len(names)), np.float32), np.zeros((len(names), len(names))))
    if not len(words) or len(names) < 2:
        return model
    lexicon, first, which = np.unique(words.hashes(fold_case=True), return_index=True, return_inverse=True)
    buckets, starts = features(words.data, words.starts[first], words.ends[first], lexicon)
    owner = np.repeat(np.arange(len(lexicon)), np.diff(np.append(starts, len(buckets))))
    gold, chains = gold_of[words.text_of], Chains.of(words.counts)
    weight = (len(gold) / len(names) / np.maximum(np.bincount(gold, minlength=len(names)), 1))[gold]
    stays = np.zeros((len(names), len(names)))
    inner = np.flatnonzero(chains.column > 0)
    np.add.at(stays, (gold[inner], gold[inner]), 1)
    seen_w, seen_t = np.full_like(model.weights, 1e-6), np.full_like(model.transitions, 1e-6)
    for _ in range(rounds):
        each, expected = marginals(np.add.reduceat(model.weights[buckets], starts)[which], model.transitions, chains)
        for i in range(len(names)):
            gap = ((gold == i) - each[:, i]) * weight
            by_word = np.bincount(which, gap, len(lexicon))
            slope = np.bincount(buckets, by_word[owner], BUCKETS) / len(gold) - decay * model.weights[:, i] / 100
            seen_w[:, i] += slope ** 2
            model.weights[:, i] += rate * slope / np.sqrt(seen_w[:, i])
        slope = (stays - expected) / len(gold) - decay * model.transitions
        seen_t += slope ** 2
        model.transitions += rate * slope / np.sqrt(seen_t)
    return model


def training_rows(docs: DataFrame, size: int = TRAINING_DOCUMENTS) -> tuple[list[str], list[str]]:
    """About `size` different labelled texts, as many from each language where it has them.

    Copies of a text count as one.  The choice depends on a hash of the text, not on the order of rows.
    """
    known = docs.filter("lang is not null and length(text) > 0")
    counts = {r["lang"]: r["count"] for r in known.select("lang", F.xxhash64("text")).distinct().groupBy("lang").count().collect()}
    if not counts:
        return [], []
    shares = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, size / len(counts) / n)])
    draw = F.xxhash64("text").cast("double") / float(1 << 64) + 0.5
    rows = known.filter(draw < shares[F.col("lang")]).select("text", "lang").distinct().collect()
    rows.sort(key=lambda r: (r["lang"], r["text"]))
    return [r["text"] for r in rows], [r["lang"] for r in rows]


def language(spark: SparkSession, text: Column, model: Model) -> Column:
    """The language of a text as a struct; `und` for null, for texts without a letter, and for all if no text was labelled."""
    shared = spark.sparkContext.broadcast(model)

    def run(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(part) for part in slices(texts)]
        return pa.concat_arrays(found or [shared.value.predict(texts)])

    return F.arrow_udf(run, RESULT)(text)


def language_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per document with its predicted language.

    A fifth of the documents, chosen by a checksum of their id, is held out from training.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = fit(*training_rows(docs.filter(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), language(spark, F.col("text"), model).alias("m")).select(
        "doc_id", "held_out", "m.*")
