"""Byte-pair encoding of texts by a traversal of their distinct words as a trie.

A prefix of a word is encoded by the encoding of a shorter prefix plus one last
token.  So the state of a trie node is just that last token, each node is worked
out once for all words that share the prefix, and a word's tokens are read off
by walking back over the last tokens.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections import defaultdict
from functools import lru_cache
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pitchlake.llm.words import slices

NEVER = 1 << 60
#: Composed characters whose classes and lower case are the same everywhere.  Texts
#: with others are normalised and split by the tokenizers library itself, since
#: regex engines disagree on rare and recent characters.
USUAL = regex.compile("[\x00-\u012f\u0131-\u024f\u03b1-\u03ce\u0410-\u044f\u2013-\u2026\u3041-\u3096\u4e00-\u9fa5]*")
_COMPOSED = "".join(USUAL.findall("".join(map(chr, range(0xD800)))))
#: All that usual texts can hold in lower case.
USUAL_CHARACTERS = "".join(sorted({*_COMPOSED, *_COMPOSED.lower()}))
#: Words whose tokens a worker remembers between batches.
REMEMBERED = 300_000
#: Letters at a token's end by which the sizes of possible tokens are looked up.
TAIL = 3
#: Prefixes of long words are worked out in steps of so many letters, which bounds the recursion.
STRIDE = 200


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


def usual_pattern(pattern: str) -> str:
    """The same pattern for Python's own engine, twice as fast, on usual characters only.

    Named classes, which that engine lacks or reads otherwise, are written out as ranges.
    """
    named = r"\\(?:[sSdDwW]|[pP]\{\w+\})"

    def ranges(name: regex.Match) -> str:
        return "".join(f"{re.escape(run[0])}-{re.escape(run[-1])}" for run in regex.findall(f"{name[0]}+", USUAL_CHARACTERS))

    return regex.sub(rf"\[[^\]]*\]|{named}", lambda part: regex.sub(named, ranges, part[0]) if part[0][0] == "[" else f"[{ranges(part)}]", pattern)


class Encoder:
    """Encodes words with the vocabulary and merges of a tokenizer file."""

    def __init__(self, definition: str) -> None:
        model = json.loads(definition)
        self.end = model["model"]["end_of_word_suffix"] or ""
        self.vocab: dict[str, int] = model["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        pattern = model["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pieces = re.compile(usual_pattern(pattern)).findall
        splitter = model | {"pre_tokenizer": model["pre_tokenizer"]["pretokenizers"][0], "added_tokens": [],
                            "model": {"type": "BPE", "vocab": {}, "merges": []}}
        splitter = Tokenizer.from_str(json.dumps(splitter))
        self.normalizer, self.splitter = splitter.normalizer, splitter.pre_tokenizer
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.letters = str.maketrans({chr(b): letter for b, letter in byte_letters().items()})
        self.names = {i: t for t, i in [*self.vocab.items(), *self.special.items()]}
        self.ranks: dict[tuple[int, int], int] = {}
        self.left: dict[int, list[tuple[int, int]]] = {}
        self.right: dict[int, list[tuple[int, int]]] = {}
        parts: dict[int, tuple[int, int, int]] = {}
        for rank, (a, b) in enumerate(model["model"]["merges"]):
            pair = self.vocab[a], self.vocab[b]
            self.ranks[pair] = rank
            parts.setdefault(self.vocab[a + b], (*pair, rank))
        self.parts = parts
        self.stable = {name: t for name, t in self.vocab.items() if self._stable(t)}
        sizes: dict[str, set[int]] = {}
        for name in self.stable:
            text = name.removesuffix(self.end)
            if len(text) >= TAIL:
                sizes.setdefault(text[-TAIL:] + name[len(text):], set()).add(len(text))
        self.short = tuple(range(TAIL - 1, 0, -1))
        self.sizes = {tail: (*sorted(found, reverse=True), *self.short) for tail, found in sizes.items()}
        self.forget()

    def forget(self) -> None:
        """Start anew with the special tokens as the only known words."""
        self.fits_seen: dict[tuple[int, int], bool] = {}
        #: Each word's number; a new word gets the next one.
        self.known: dict[str, int] = defaultdict(count().__next__)
        #: The tokens of all words by number, and where each word's tokens end.
        self.tokens, self.ends = array("i"), array("i", [0])
        for text, token in self.special.items():
            self.tokens.append(token)
            self.ends.append(self.known[text] + 1)

    def edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens that stand at one edge of `token` while it is merged, and the rank that ends each."""
        seen = (self.left, self.right)[side]
        if token not in seen:
            found, until = [(token, NEVER)], token
            while until in self.parts:
                *halves, rank = self.parts[until]
                until = halves[side]
                found.append((until, rank))
            seen[token] = found
        return seen[token]

    def _border_merge(self, a: int, b: int, before: int) -> bool:
        """Is there a merge across the border of a and b, earlier than `before`?

        Equal merges go from left to right: the one inside a comes before, the
        one inside b after the one across the border.
        """
        for x, x_ends in self.edge(a, 1):
            for y, y_ends in self.edge(b, 0):
                rank = self.ranks.get((x, y), NEVER)
                if rank < before and rank < x_ends and rank <= y_ends:
                    return True
        return False

    def _stable(self, token: int) -> bool:
        """Is the token's own text encoded as this token?"""
        if token not in self.parts:
            return True
        a, b, rank = self.parts[token]
        return self._stable(a) and self._stable(b) and not self._border_merge(a, b, rank)

    def fits(self, a: int, b: int) -> bool:
        """Do the tokens a and b stay apart when they stand side by side?"""
        key = a, b
        if key not in self.fits_seen:
            self.fits_seen[key] = not self._border_merge(a, b, NEVER)
        return self.fits_seen[key]

    def last_token(self, text: str, n: int, suffix: str, states: list[tuple[int, int] | None]) -> tuple[int, int]:
        """The last token of the first n characters + suffix, and how many characters it takes.

        states[i] is the same for the first i characters without a suffix, once it was
        needed.  One and only one token fits what stands before it.
        """
        get, seen = self.stable.get, self.fits_seen
        for size in self.sizes.get(text[max(0, n - TAIL):n] + suffix, self.short):
            if size > n:
                continue
            token = get(text[n - size:n] + suffix)
            if token is None:
                continue
            if size < n:
                state = states[n - size]
                if state is None:
                    state = states[n - size] = self.last_token(text, n - size, "", states)
                fits = seen.get((state[0], token))
                if not (self.fits(state[0], token) if fits is None else fits):
                    continue
            return token, size
        raise ValueError(f"the vocabulary cannot encode {text!r}")

    def learn(self, words: list[str]) -> None:
        """Encode new words, numbered in this order: sorted, they visit their trie depth first."""
        texts = [w.encode().decode("latin-1").translate(self.letters) for w in words]
        found: list[list[int]] = [[]] * len(words)
        states: list[tuple[int, int] | None] = []
        before = ""
        for number in sorted(range(len(words)), key=texts.__getitem__):
            text, shared = texts[number], 0
            for a, b in zip(before, text, strict=False):
                if a != b:
                    break
                shared += 1
            del states[shared + 1:]
            states.extend([None] * (len(text) - len(states)))
            for i in range(STRIDE, len(text), STRIDE):
                states[i] = states[i] or self.last_token(text, i, "", states)
            token, size = self.last_token(text, len(text), self.end, states)
            tokens, at = [token], len(text) - size
            while at:
                token, size = states[at]
                tokens.append(token)
                at -= size
            tokens.reverse()
            found[number] = tokens
            before = text
        for tokens in found:
            self.tokens.extend(tokens)
            self.ends.append(len(self.tokens))

    def plain_words(self, text: str) -> list[str]:
        """Words of a text without special tokens, in lower case."""
        if USUAL.fullmatch(text):
            return self.pieces(text.lower())
        return [w for w, _ in self.splitter.pre_tokenize_str(self.normalizer.normalize_str(text))]

    def split(self, text: str) -> list[str]:
        """A text's words and special tokens."""
        if not self.specials or not self.specials.search(text):
            return self.plain_words(text)
        return list(chain.from_iterable([part] if part in self.special else self.plain_words(part)
                                        for part in self.specials.split(text)))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Token ids of each text; null counts as empty."""
        # The numbers differ only after an error while words were learned.
        if len(self.known) > REMEMBERED or len(self.known) != len(self.ends) - 1:
            self.forget()
        before, words, bounds = len(self.known), array("i"), [0]
        for text in texts.to_pylist():
            if text:
                words.extend(map(self.known.__getitem__, self.split(text)))
            bounds.append(len(words))
        self.learn(list(islice(self.known, before, None)))
        words, ends = np.array(words), np.array(self.ends)
        sizes = np.diff(ends)[words]
        offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        places = np.repeat(ends[words] - offsets[:-1], sizes) + np.arange(offsets[-1], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets[bounds]), pa.array(np.array(self.tokens)[places]))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The tokens' strings joined by spaces, as a tokenizer without decoder gives them."""
        names = pa.array([self.names.get(i, "") for i in range(max(self.names) + 1)])
        ids = pc.fill_null(ids, []) if ids.null_count else ids
        tokens = names.take(ids.flatten())
        lengths = pc.list_value_length(ids).to_numpy(zero_copy_only=False)
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets), tokens), " ")


@lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    """One encoder for each tokenizer in a worker, so that learned words stay."""
    return Encoder(definition)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class Codec:
    """Column functions for one tokenizer file, which only the driver has to reach.

    The file (a few MB) is broadcast; it must define a BPE model behind a split
    pattern and a byte-level alphabet.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        with open(path or default_tokenizer(), encoding="utf-8") as file:
            self.definition = spark.sparkContext.broadcast(file.read())

    def encode(self, text: Column) -> Column:
        """Token ids of a text; a null or empty text has none."""
        definition = self.definition

        def run(texts: pa.Array) -> pa.Array:
            work = encoder(definition.value)
            return pa.concat_arrays([work.encode(part) for part in slices(texts)] or [pa.array([], pa.list_(pa.int32()))])

        return F.arrow_udf(run, "array<int>")(text)

    def decode(self, ids: Column) -> Column:
        """The text that token ids stand for; null and no ids give an empty text."""
        definition = self.definition

        def run(rows: pa.Array) -> pa.Array:
            return encoder(definition.value).decode(rows)

        return F.arrow_udf(run, "string")(ids)


def encoding_report(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """One row per document: its number of tokens, and digests of its ids and of the decoded text."""
    codec = Codec(spark, tokenizer)
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    encoded = docs.select("doc_id", codec.encode(F.col("text")).alias("ids"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(codec.decode(F.col("ids")), 256).alias("decoded_sha256"))
