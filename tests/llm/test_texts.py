"""Operators that judge or encode each text by itself, against plain versions."""

import itertools
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pitchlake.llm import bpe, language, licenses, quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_repetition_matches_a_plain_count(odd_docs):
    rows = odd_docs.select("text", quality.repetition(F.col("text")).alias("m")).collect()
    assert len(rows) == odd_docs.count()
    for text, m in rows:
        text = text or ""
        words = WORD.findall(text)
        grams = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        counts, inside = Counter(grams), set()
        for i, gram in enumerate(grams):
            if counts[gram] > 1:
                inside.update(range(i, i + 8))
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (m.n_words, m.word_chars, m.n_repeat_words) == (len(words), sum(map(len, words)), len(inside))
        assert m.n_dup_lines == len(lines) - len(set(lines))
        assert m.base_failed == (len(words) < 20 or 100 * len(inside) > 30 * len(words))


def test_good_documents_keep_all_columns(odd_docs, spark):
    prose = spark.createDataFrame([(" ".join(f"word{i}" for i in range(50)), 1), ("spam " * 50, 2)], "text string, m int")
    assert [r.m for r in quality.good_documents(prose).collect()] == [1]
    assert quality.good_documents(odd_docs).columns == odd_docs.columns


def test_license_templates():
    texts = ["Released under the MIT License. And: mit license", "Copyright (c) 1999 Ann Other. All rights reserved.",
             "licensed under the GNU General Public License, version 3, or later", "Licensed under a Creative Commons CC BY-SA 4.0 deed",
             "licensed under the gnu public license version 3", None, ""]
    rows = licenses.scan(pa.array(texts)).to_pylist()
    assert [r["labels"] for r in rows] == ["mit", "all-rights-reserved", "gpl,gpl-3.0", "cc-by,cc-by-sa-4.0", "", "", ""]
    assert (rows[0]["n_base"], rows[0]["first_word"], rows[0]["last_word"]) == (2, 3, 6)
    assert (rows[4]["n_base"], rows[4]["first_word"], rows[4]["score"]) == (0, None, 0)


def test_each_license_needs_all_its_mandatory_words():
    for label, templates in licenses.TEMPLATES.items():
        for template in templates:
            named = re.sub(r"<<\d+>>", "Someone Else", template)
            whole, short = re.sub(r"\[\[|\]\]", " ", named), re.sub(r"\[\[.*?\]\]", " ", named, flags=re.DOTALL)
            mandatory = re.findall(r"[A-Za-z0-9]+", re.sub(r"<<\d+>>", "", re.sub(r"\[\[.*?\]\]", " ", template, flags=re.DOTALL)))
            changed = []
            for word in {w for w in mandatory if mandatory.count(w) == 1}:
                changed.append(re.sub(rf"\b{word}\b", "changed", short))
            rows = licenses.scan(pa.array([f"Start. {whole} End.", short.upper(), *changed])).to_pylist()
            assert all(label in r["labels"].split(",") for r in rows[:2]), (label, template)
            # What the fixed phrases find does not come from the template.
            assert changed and not any(label in {*r["labels"].split(",")} - {*r["base_labels"].split(",")} for r in rows[2:]), (label, template)


def test_encoding_equals_the_tokenizer(odd_docs, spark):
    codec = bpe.Codec(spark)
    rows = odd_docs.select("text", codec.encode(F.col("text")).alias("ids")).withColumn("back", codec.decode(F.col("ids"))).collect()
    tokenizer = Tokenizer.from_file(bpe.default_tokenizer())
    for text, ids, back in rows:
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert ids == expected
        assert back == tokenizer.decode(expected, skip_special_tokens=False)


def test_encoding_of_hard_words():
    with open(bpe.default_tokenizer(), encoding="utf-8") as file:
        definition = file.read()
    tokenizer = Tokenizer.from_str(definition)
    texts = ["a" * n for n in range(1, 40)] + ["abab" * 9, "th" * 2000 + "e", "<|endoftext|>x<|startoftext|>", "ΑΣ ΣΑΣ İI ǅ", "don't WE'LL 12a3", "ẹ́ \u0085x"]
    assert bpe.Encoder(definition).encode(pa.array(texts)).to_pylist() == [
        tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_usual_texts_are_split_alike_by_both_engines():
    characters = bpe.USUAL_CHARACTERS
    text = characters + " ".join(characters) + "".join(f"{c}a{c}1{c}'s{c}.{c} " for c in characters)
    for pattern in (r"'s|'t|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+", r"\p{L}+|\s+|\d|[^\s\w]"):
        assert re.findall(bpe.usual_pattern(pattern), text) == regex.findall(pattern, text)


def test_an_encoder_forgets_words_when_it_knows_many():
    with open(bpe.default_tokenizer(), encoding="utf-8") as file:
        encoder = bpe.Encoder(file.read())
    letters = "abcdefghijklmnopqrstuvwxyz"
    words = ["".join(x) for x in itertools.islice(itertools.product(letters, repeat=4), 350_000)]
    first = pa.array([" ".join(words[:100])])
    before = encoder.encode(first)
    for i in range(0, len(words), 50_000):
        encoder.encode(pa.array([" ".join(words[i:i + 50_000])]))
    assert encoder.encode(first).equals(before)
    assert len(encoder.known) < len(words)


def test_language_of_held_out_texts(spark):
    # Made-up vocabularies stand for two languages.
    first, second = [f"ka{x}lo" for x in "bcdfgh"], [f"{x}ertsch" for x in "bcdfgh"]
    train = [(" ".join(words[(i + j) % 6] for j in range(30)), name) for name, words in (("aa", first), ("bb", second)) for i in range(12)]
    model = language.fit([t for t, _ in train], [n for _, n in train])
    texts = ["kaxlo kazlo kavlo", "zertsch vertsch", " ".join(first * 5 + second * 2), None, "12 … !", ""]
    found = model.predict(pa.array(texts)).to_pylist()
    assert [r["lang_pred"] for r in found] == ["aa", "bb", "aa", "und", "und", "und"]
    assert found[2]["n_switches"] == 1
    assert all(0 <= r["score"] <= 1 for r in found)


def test_copies_train_the_language_model_once(spark):
    rows = [("the same text", "en")] * 300 + [(f"text {i}", "en") for i in range(20)] + [("the same text", "de")]
    texts, labels = language.training_rows(spark.createDataFrame(rows, "text string, lang string"))
    assert Counter(labels) == {"en": 21, "de": 1}
    assert len(set(zip(texts, labels, strict=True))) == 22


def test_language_takes_odd_rows(odd_docs, spark):
    texts, labels = language.training_rows(odd_docs)
    found = odd_docs.select(language.language(spark, F.col("text"), language.fit(texts, labels)).alias("m")).select("m.*").collect()
    assert Counter(r.lang_pred for r in found) == {"en": 7, "und": 4}


def test_without_labels_no_language_is_known(odd_docs, spark):
    model = language.fit(*language.training_rows(odd_docs.withColumn("lang", F.lit(None).cast("string"))))
    found = odd_docs.select(language.language(spark, F.col("text"), model).alias("m")).select("m.*").collect()
    assert {(r.lang_pred, r.score) for r in found} == {("und", 0.0)}


def test_marginals_equal_the_sum_over_all_paths():
    rng = np.random.default_rng(4)
    counts, scores, transitions = np.array([3, 1, 0, 5]), rng.normal(size=(9, 3)), rng.normal(size=(3, 3))
    each, _ = language.marginals(scores, transitions, language.Chains.of(counts))
    start = 0
    for n in counts[counts > 0]:
        total, expected = 0.0, np.zeros((n, 3))
        for path in itertools.product(range(3), repeat=int(n)):
            weight = np.exp(sum(scores[start + i, x] for i, x in enumerate(path)) + sum(transitions[a, b] for a, b in itertools.pairwise(path)))
            total += weight
            expected[range(n), path] += weight
        assert np.allclose(each[start:start + n], expected / total, atol=1e-6)
        start += n
