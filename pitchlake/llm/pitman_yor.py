"""Scores of texts under a hierarchical Pitman-Yor language model.

A word is seated in the restaurant of the word before it; a text's first word in that
of the end of a text.  A restaurant serves a word either from a table that has it or
from the parent that all restaurants share, and the parent's own parent is the uniform
distribution over the known words and one unknown word.  How many tables each word has
is sampled by Gibbs, first in the restaurants and then in the parent, and predictive
probabilities average the samples.

The counts cover all training texts.  Blocks of texts send their counts of word pairs
to buckets, dealt by a hash of the pair, so that no frequent word fills a bucket.  A
bucket seats its pairs and answers each block with what its own pairs need.  From the
answers the blocks sum up the tables of each word, and a second exchange, by word,
seats the parent.  A restaurant draws its tables before the parent's are known; until
then the parent is estimated from each block, which is a random part of the corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.llm.blocks import cuts, in_blocks
from pitchlake.llm.words import STEP, Words, mixed, split_words

STRENGTH = 1.0
DRAWS = 5
#: Up to this many customers, a word's tables are drawn from their exact distribution.
EXACT = 64
END = np.uint64(0xE4D0F7E87A11)
#: Bits that tell the keys of one bucket apart.
KEY_BITS = 40
#: Steps in which the logarithm of a new table's weight is sent.
WEIGHT_STEPS = 4

PAIRS = "bucket int, block int, keys binary, counts binary, weights binary"
SEATED = "bucket int, block int, counts binary, tables binary, discount double"
WORDS = "bucket int, block int, keys binary, counts binary, tables binary, opening binary"
SERVED = "bucket int, block int, counts binary, tables binary, opening binary, totals array<double>"
RESULT = ("held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")


def packed(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes, equal places together, after the size of the plain ones."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T)
    return np.int64(planes.size).tobytes() + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def length(data: bytes, kind: type) -> int:
    return int(np.frombuffer(data, np.int64, 1)[0]) // np.dtype(kind).itemsize


def unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data[8:], length(data, np.uint8), "zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.concatenate([unpacked(x, kind) for x in column.to_pylist()])


def dealt(block: int, keys: np.ndarray, n: int, **columns: np.ndarray) -> pa.Table:
    """One row for each of n buckets that holds some of the sorted keys, with its part of each column.

    Within its bucket a key is told by KEY_BITS bits, however many buckets there are, and
    sent as its distance from the key before.
    """
    at, step = cuts(keys, n), np.uint64(max((1 << 64) // n >> KEY_BITS, 1))
    full = [b for b in range(n) if at[b + 1] > at[b]]
    short = [(keys[at[b]:at[b + 1]] - np.uint64((b << 64) // n)) // step for b in full]
    parts = {"keys": [packed(np.diff(x, prepend=np.uint64(0))) for x in short]}
    parts |= {name: [packed(values[at[b]:at[b + 1]]) for b in full] for name, values in columns.items()}
    return pa.table({"bucket": pa.array(full, pa.int32()), "block": pa.array([block] * len(full), pa.int32()), **parts})


def same_keys(table: pa.Table) -> np.ndarray:
    """Numbers for the keys of all rows of a bucket, equal for equal keys."""
    return np.unique(np.concatenate([np.cumsum(unpacked(x, np.uint64)) for x in table["keys"].to_pylist()]), return_inverse=True)[1]


def parts_of(table: pa.Table, values: np.ndarray, which: np.ndarray) -> list[bytes]:
    """For each row of `table`, the values that belong to its keys."""
    sizes = [length(x, np.uint64) for x in table["keys"].to_pylist()]
    return [packed(values[x]) for x in np.split(which, np.cumsum(sizes)[:-1])]


class Tokens:
    """The words of a block's texts, each text closed by an end token, and their pairs with the word before."""

    def __init__(self, table: pa.Table) -> None:
        words: Words = split_words(table["text"])
        counts = words.counts
        self.bounds = words.bounds + np.arange(len(words.bounds))
        self.text_of = np.repeat(np.arange(len(counts)), counts + 1)
        is_end = np.zeros(self.bounds[-1], bool)
        is_end[self.bounds[1:] - 1] = True
        tokens = np.full(len(is_end), END, np.uint64)
        tokens[~is_end] = words.hashes(fold_case=True)
        before = np.concatenate([[END], tokens[:-1]])
        self.words, word_of = np.unique(tokens, return_inverse=True)
        self.pairs, first, self.pair_of = np.unique(mixed(mixed(before) * STEP + tokens), return_index=True, return_inverse=True)
        #: Of each distinct pair: the places of its word and of its context among the words.
        self.word = word_of[first]
        self.context = np.searchsorted(self.words, before[first])
        training = np.repeat(~np.array(table["held_out"].to_pylist(), bool), counts + 1)
        self.counts = np.bincount(self.pair_of, training, len(self.pairs)).astype(np.uint32)

    def by_word(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.word, values, len(self.words))

    def by_context(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.context, values, len(self.words))


def stirling(discount: float, n: int) -> np.ndarray:
    """Logarithms of the generalised Stirling numbers: ways to seat i customers at j tables."""
    out = np.full((n + 1, n + 1), -np.inf)
    out[0, 0] = 0
    j = np.arange(1, n + 1)
    for i in range(n):
        with np.errstate(divide="ignore"):
            stay = out[i, 1:] + np.log(np.maximum(i - discount * j, 0))
        out[i + 1, 1:] = np.logaddexp(out[i, :-1], stay)
    return out


def seat(counts: np.ndarray, opening: np.ndarray, discount: float, table: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Draw each dish's number of tables, given its customers and the weight of a new table.

    Beyond EXACT customers the rest come in groups that double in size and open a
    Poisson number of tables at the rate that holds when the group arrives.
    """
    tables = np.minimum(counts, 1).astype(np.int64)
    for n in np.unique(counts[counts > 1]):
        rows = np.flatnonzero(counts == n) if n <= EXACT else ()
        for part in np.array_split(rows, len(rows) // 4096 + 1) if len(rows) else ():
            odds = table[n, 1:n + 1] + np.log(opening[part])[:, None] * np.arange(1, n + 1)
            tables[part] = 1 + (odds + rng.gumbel(size=odds.shape)).argmax(1)
    large = np.flatnonzero(counts > EXACT)
    if len(large):
        size = np.full(len(large), 1)
        while (size < counts[large]).any():
            group = np.minimum(size, counts[large] - size)
            weight = opening[large]
            new = rng.poisson(group * weight / (weight + np.maximum(size - discount * tables[large], 1e-3)))
            tables[large] += np.minimum(new, group)
            size += group
    return tables


def discount_of(counts: np.ndarray) -> float:
    once, twice = (counts == 1).sum(), (counts == 2).sum()
    return float(np.clip(once / max(once + 2 * twice, 1), 0.1, 0.95))


def opening_weights(tokens: Tokens, n_blocks: int) -> np.ndarray:
    """What a new table weighs for each pair, as far as one of n random parts of the corpus tells.

    The tables of a restaurant grow as its customers to the power of the discount.
    """
    discount = discount_of(tokens.counts)
    tables = tokens.by_context(tokens.counts > 0) * n_blocks ** discount
    share = np.maximum(tokens.by_word(tokens.counts), 1) / max(tokens.counts.sum(), 1)
    return (STRENGTH + discount * tables[tokens.context]) * share[tokens.word]


def seat_pairs(counts: np.ndarray, opening: np.ndarray, seed: int) -> tuple[np.ndarray, float]:
    """The tables of each pair, summed over the draws, and the discount."""
    discount, rng = discount_of(counts), np.random.default_rng(seed)
    table = stirling(discount, EXACT)
    return sum(seat(counts, opening, discount, table, rng) for _ in range(DRAWS)), discount


def seat_parent(customers: np.ndarray, scale: int, seed: int) -> tuple[np.ndarray, float]:
    """Of each word in the parent: customers less discounts, averaged over the draws; and the sum of the discounts.

    The words are a random 1/scale of all.  Their tables depend on how many all words
    have, so each draw starts from the tables of the one before.
    """
    known, rng = customers > 0, np.random.default_rng(seed)
    discount, n_words = discount_of(customers), known.sum() * scale
    ways, tables, drawn = stirling(discount, EXACT), known.astype(np.int64), np.zeros(len(customers))
    for _ in range(DRAWS):
        new = (STRENGTH + discount * tables.sum() * scale) / (n_words + 1)
        tables = seat(customers, np.full(len(customers), new), discount, ways, rng)
        drawn += tables / DRAWS
    return customers - discount * drawn, float(discount * drawn.sum())


def parent_chance(rest: np.ndarray, discounts: float, customers: float, n_words: float) -> np.ndarray:
    """Each word's probability in the parent, from its customers less discounts and the sums over all words."""
    return (rest + (STRENGTH + discounts) / (n_words + 1)) / (STRENGTH + customers)


def predictive(rest: np.ndarray, opening: np.ndarray, customers: np.ndarray, parent: np.ndarray) -> np.ndarray:
    """Each pair's probability of its word after its context.

    rest: the pair's customers less discounts; opening, customers: the restaurant's
    sum of discounts and of customers; parent: the word's probability in the parent.
    """
    return (rest + (STRENGTH + opening) * parent) / (STRENGTH + customers)


def score_texts(docs: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score all texts with a model of those that are not held out.

    One row for each input row: key, held_out, n_tokens (words and one end),
    n_known (tokens seen in training), train_tokens, base_score (log10 of the
    add-one unigram probability) and score (log10 of the model's probability).
    A-Z count as a-z.  Null and empty texts have the end token only.  Without any
    training text all words are unknown and share one uniform probability.
    """
    marked = docs.select(F.struct(F.col(key).alias("key"), held_out.alias("held_out")).alias("row"), F.col(text).alias("text"))
    in_parts, n = in_blocks(marked, "row", "text")
    blocks = in_parts.select("block", "key.key", "key.held_out", "text").groupBy("block")
    key_type = docs.schema[key].dataType.simpleString()

    def count(table: pa.Table) -> pa.Table:
        tokens = Tokens(table)
        weights = np.clip(np.rint(WEIGHT_STEPS * np.log2(opening_weights(tokens, n))), -127, 127).astype(np.int8)
        return dealt(table["block"][0].as_py(), tokens.pairs, n, counts=tokens.counts, weights=np.where(tokens.counts > 0, weights, np.int8(0)))

    def seat_bucket(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        which = same_keys(table)
        own = joined(table["counts"], np.uint32)
        counts = np.bincount(which, own).astype(np.int64)
        weights = np.bincount(which, own * joined(table["weights"], np.int8).astype(float)) / np.maximum(counts, 1)
        tables, discount = seat_pairs(counts, 2 ** (weights / WEIGHT_STEPS), table["bucket"][0].as_py())
        tables = np.where(counts > 0, tables, 0)
        return pa.table({
            "bucket": table["bucket"], "block": table["block"], "counts": parts_of(table, counts.astype(np.uint64), which),
            "tables": parts_of(table, tables.astype(np.uint64), which), "discount": np.full(len(table), discount)})

    def of_pairs(answers: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Customers, tables and discounts of each of a block's pairs."""
        counts = joined(answers["counts"], np.uint64).astype(float)
        discounts = np.repeat(answers["discount"].to_numpy(), [length(x, np.uint64) for x in answers["counts"].to_pylist()])
        tables = joined(answers["tables"], np.uint64) / DRAWS
        return counts, tables, discounts * tables

    def sum_words(table: pa.Table, answers: pa.Table) -> pa.Table:
        tokens = Tokens(table)
        counts, tables, discounted = of_pairs(answers.sort_by("bucket"))
        share = tokens.counts / np.maximum(counts, 1)
        return dealt(table["block"][0].as_py(), tokens.words, n, counts=tokens.by_word(tokens.counts).astype(np.uint32),
                     tables=tokens.by_word(share * tables).astype(np.float32),
                     opening=tokens.by_context(share * discounted).astype(np.float32))

    def seat_words(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        which = same_keys(table)
        counts, tables, opening = (np.bincount(which, joined(table[name], kind)) for name, kind in (
            ("counts", np.uint32), ("tables", np.float32), ("opening", np.float32)))
        customers = np.where(counts > 0, np.maximum(np.rint(tables), 1), 0).astype(np.int64)
        rest, discounts = seat_parent(customers, n, table["bucket"][0].as_py())
        totals = [float(customers.sum()), discounts, float(counts.sum()), float((counts > 0).sum())]
        return pa.table({
            "bucket": table["bucket"], "block": table["block"], "counts": parts_of(table, counts.astype(np.uint64), which),
            "tables": parts_of(table, rest.astype(np.float32), which), "opening": parts_of(table, opening.astype(np.float32), which),
            "totals": pa.array([totals if i == 0 else None for i in range(len(table))], pa.list_(pa.float64()))})

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        tokens, answers = Tokens(table), answers.sort_by("bucket")
        counts, _, discounted = of_pairs(answers.filter(pc.is_valid(answers["discount"])))
        told = answers.filter(pc.is_null(answers["discount"]))
        seen, rest, opening = (joined(told[name], kind) for name, kind in (
            ("counts", np.uint64), ("tables", np.float32), ("opening", np.float32)))
        customers, discounts, n_tokens, n_words = told["sums"][0].as_py()
        parent = parent_chance(rest, discounts, customers, n_words)[tokens.word]
        chance = predictive(counts - discounted, opening[tokens.context], seen[tokens.context], parent)
        base = np.log10((seen + 1.0) / (n_tokens + n_words + 1))

        def summed(by_pair: np.ndarray) -> np.ndarray:
            return np.bincount(tokens.text_of, by_pair[tokens.pair_of], len(table))

        return pa.table({
            "key": table["key"], "held_out": table["held_out"], "n_tokens": np.diff(tokens.bounds),
            "n_known": summed(seen[tokens.word] > 0).astype(np.int64), "train_tokens": np.full(len(table), int(n_tokens)),
            "base_score": summed(base[tokens.word]), "score": summed(np.log10(chance))})

    pairs = blocks.applyInArrow(count, PAIRS).groupBy("bucket").applyInArrow(seat_bucket, SEATED)
    words = blocks.cogroup(pairs.groupBy("block")).applyInArrow(sum_words, WORDS).groupBy("bucket").applyInArrow(seat_words, SERVED)
    totals = words.filter("totals is not null").agg(
        F.array(*[F.sum(F.col("totals")[i]) for i in range(4)]).alias("sums")).select(F.lit(1).alias("one"), "sums")
    told = words.drop("totals").withColumn("one", F.lit(1)).join(F.broadcast(totals), "one").drop("one")
    answers = pairs.unionByName(told, allowMissingColumns=True)
    result = blocks.cogroup(answers.groupBy("block")).applyInArrow(score, f"key {key_type}, {RESULT}")
    return result.withColumnRenamed("key", key)


def model_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per document with its scores; a seventh of the documents, by a checksum of their id, is held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    return score_texts(docs, held_out)
