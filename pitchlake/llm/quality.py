"""Quality rules from repetition: how much of a text lies in repeated n-grams and lines."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.llm.words import Words, byte_set, runs, slices, split_words, sums

#: Largest share of a text's word characters that may lie in repeated n-grams, by n.
GRAM_LIMITS = {3: 0.50, 5: 0.40, 10: 0.30}
#: Largest share that may lie in lines equal to an earlier line, and of symbols.
LINE_LIMIT = 0.30
SYMBOL_LIMIT = 0.08
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
NOT_NEWLINE = ~byte_set((0x0A, 0x0A))
CHARACTER_START = ~byte_set((0x80, 0xBF))

MEASURES = {
    "n_words": pa.int64(), "word_chars": pa.int64(), "n_symbols": pa.int64(), "n_dup_lines": pa.int64(),
    "n_repeat_words": pa.int64(), "dup_line_chars": pa.int64(),
    **{f"dup_{n}gram_chars": pa.int64() for n in GRAM_LIMITS},
    "base_failed": pa.bool_(), "kept": pa.bool_(),
}
MEASURES_DDL = "struct<" + ",".join(f"{k}:{'boolean' if v == pa.bool_() else 'bigint'}" for k, v in MEASURES.items()) + ">"


def repeated(keys: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: does it occur twice or more in its group, and is this a later occurrence?"""
    order = np.lexsort((keys, group))
    k, g = keys[order], group[order]
    same = np.zeros(len(k), bool)
    same[1:] = (k[1:] == k[:-1]) & (g[1:] == g[:-1])
    either = same.copy()
    either[:-1] |= same[1:]
    found, later = np.empty(len(k), bool), np.empty(len(k), bool)
    found[order], later[order] = either, same
    return found, later


def covered(n_words: int, starts: np.ndarray, width: int) -> np.ndarray:
    """Which words lie in a window of `width` words that starts at one of `starts`."""
    change = np.zeros(n_words + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + width, -1)
    return np.cumsum(change[:-1]) > 0


def measure(texts: pa.Array) -> pa.StructArray:
    """The measures of each text of one slice."""
    words = split_words(texts)
    text_of, hashes = words.text_of, words.hashes()
    characters = np.concatenate([[0], np.cumsum(CHARACTER_START[words.data])])
    length = characters[words.ends] - characters[words.starts]
    out = {"n_words": words.counts, "word_chars": sums(length, words.bounds),
           "n_symbols": sums(SYMBOLS[words.data], words.offsets)}

    first, last = runs(NOT_NEWLINE[words.data], words.offsets) if len(words.data) else (words.starts, words.ends)
    a, b = np.searchsorted(words.starts, first), np.searchsorted(words.starts, last)
    first, last, a, b = (x[b > a] for x in (first, last, a, b))
    line_text = text_of[a]
    whole = lines_hashed(words.data, first, last)
    _, later = repeated(whole, line_text)
    n = len(texts)
    out["n_dup_lines"] = np.bincount(line_text[later], minlength=n)
    line_chars = np.concatenate([[0], np.cumsum(length)])
    out["dup_line_chars"] = np.bincount(line_text[later], (line_chars[b] - line_chars[a])[later], n).astype(np.int64)

    for width in (WINDOW, *GRAM_LIMITS):
        grams, starts = words.grams(hashes, width)
        found, _ = repeated(grams, text_of[starts])
        inside = covered(len(words), starts[found], width)
        if width == WINDOW:
            out["n_repeat_words"] = sums(inside, words.bounds)
        else:
            out[f"dup_{width}gram_chars"] = sums(length * inside, words.bounds)

    out["base_failed"] = (out["n_words"] < MIN_WORDS) | (100 * out["n_repeat_words"] > MAX_REPEATED_PERCENT * out["n_words"])
    bad = (out["dup_line_chars"] > LINE_LIMIT * out["word_chars"]) | (out["n_symbols"] > SYMBOL_LIMIT * out["word_chars"])
    for width, limit in GRAM_LIMITS.items():
        bad |= out[f"dup_{width}gram_chars"] > limit * out["word_chars"]
    out["kept"] = ~(out["base_failed"] | bad)
    return pa.StructArray.from_arrays([pa.array(out[k], t) for k, t in MEASURES.items()], list(MEASURES))


def lines_hashed(data: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A hash of each line's bytes."""
    return Words(data, np.zeros(1, np.int64), first, last, np.zeros(1, np.int64)).hashes()


def measures(texts: pa.Array) -> pa.Array:
    """The measures of a batch, worked out slice by slice to bound memory."""
    return pa.concat_arrays([measure(part) for part in slices(texts)] or [pa.array([], pa.struct(list(MEASURES.items())))])


def repetition(text: Column) -> Column:
    """Repetition measures of a text and the verdict on it, as a struct.

    Null and empty texts have no words: all measures are zero and they fail.
    """
    return F.arrow_udf(measures, MEASURES_DDL)(text)


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of `docs` whose text passes; all columns stay as they are."""
    return docs.filter(repetition(F.col("text"))["kept"])


def repetition_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per document with its measures and the verdict."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return docs.select("doc_id", repetition(F.col("text")).alias("m")).select("doc_id", "m.*")
