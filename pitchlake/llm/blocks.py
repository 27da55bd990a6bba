"""Exchange of word statistics between blocks of documents and buckets of keys.

Documents are dealt into blocks of bounded size by a hash.  A block sends each of
its distinct 64-bit keys once, packed into one row for each bucket of the key
range; a bucket sees all blocks' keys and answers each block.  A key that a third
of all documents hold costs a bucket one entry for each block, not one for each
document.  Keys are sorted, so nothing depends on the order of rows, and a task
that runs again sends the same rows.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 8 << 20
SENT = "bucket int, block int, keys binary, twice binary"
SENT_TYPE = pa.schema([("bucket", pa.int32()), ("block", pa.int32()), ("keys", pa.binary()), ("twice", pa.binary())])
ANSWER = "block int, keys binary"
ANSWER_TYPE = pa.schema([("block", pa.int32()), ("keys", pa.binary())])


def in_blocks(docs: DataFrame, key: str, text: str, size: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """`docs` as (block, key, text), and the number of blocks of about `size` bytes."""
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    n = max(1, math.ceil(total / size))
    return docs.select(F.pmod(F.xxhash64(key, text), F.lit(n)).cast("int").alias("block"),
                       F.col(key).alias("key"), F.col(text).alias("text")), n


def cuts(keys: np.ndarray, n: int) -> np.ndarray:
    """Where each of n buckets starts in sorted keys; one more at the end."""
    limits = np.array([(i << 64) // n for i in range(n)], np.uint64)
    return np.append(np.searchsorted(keys, limits), len(keys))


def sent(block: int, keys: np.ndarray, n: int) -> pa.Table:
    """Rows that tell each bucket which keys the block has, and which of them more than once."""
    keys, counts = np.unique(keys, return_counts=True)
    at = cuts(keys, n)
    full = [b for b in range(n) if at[b + 1] > at[b]]
    return pa.table({"bucket": full, "block": [block] * len(full),
                     "keys": [keys[at[b]:at[b + 1]].tobytes() for b in full],
                     "twice": [np.packbits(counts[at[b]:at[b + 1]] > 1).tobytes() for b in full]}, SENT_TYPE)


def _answers(table: pa.Table) -> pa.Table:
    each = [np.frombuffer(x, np.uint64) for x in table["keys"].to_pylist()]
    twice = [np.unpackbits(np.frombuffer(x, np.uint8), count=len(k)) for x, k in zip(table["twice"].to_pylist(), each, strict=True)]
    keys, which = np.unique(np.concatenate(each), return_inverse=True)
    repeated = np.bincount(which, np.concatenate(twice) + 1) > 1
    blocks, found = [], []
    for block, own, flags in zip(table["block"].to_pylist(), each, np.split(repeated[which], np.cumsum([len(k) for k in each])[:-1]), strict=True):
        if flags.any():
            blocks.append(block)
            found.append(own[flags].tobytes())
    return pa.table({"block": blocks, "keys": found}, ANSWER_TYPE)


def repeated_keys(rows: DataFrame) -> DataFrame:
    """From rows of `sent`: for each block, those of its keys that occur twice or more in all blocks."""
    return rows.groupBy("bucket").applyInArrow(_answers, ANSWER)


def received(table: pa.Table) -> np.ndarray:
    """The keys of all answers to one block, sorted."""
    return np.sort(np.frombuffer(b"".join(table["keys"].to_pylist()), np.uint64))


def among(values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which values are among sorted keys?"""
    if not len(keys):
        return np.zeros(len(values), bool)
    return keys[np.minimum(np.searchsorted(keys, values), len(keys) - 1)] == values
