"""Line dedup: drop lines when an equal line, or a nearly equal one that stays, precedes them in the corpus.

Equal lines meet on a hash.  Nearly equal ones are found by a segment-partition
join: a line is split into one segment more than the number of edits allowed, so
one segment at least survives the edits, and a longer line is probed for the
segments of lines that are up to that many characters shorter, only at the places
to which the edits can have moved them.  Where many lines share a segment, as
notices that differ in a number do, the rest of the line is split again and again, and a pair must
share all but one small part.  Pairs are compared by counts of frequent letters, and those left are verified by edit distance: the
cells of a narrow band around the diagonal are bits of one number for each number
of edits, and each character of the line moves all of them at once.

Of nearly equal lines, the first stays and takes those within reach with it; a line goes only if
one that stays is near.  All of it is column expressions and joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.session import materialize

EDITS = 1
#: Shorter lines go only when they are equal: one edit can turn a short sentence into another.
LEAST_CHARS = 30
#: Letters counted for every line, and for the few lines that share a segment.
LETTERS = "eanto"
#: A segment that more lines share is taken together with further parts of them.
CROWD = 64
MORE_LETTERS = "abcdefghijklmnopqrstuvwxyz0123456789"


def segment_keys(line: Column, edits: int) -> tuple[Column, Column]:
    """Hashes of a line's own segments, and of the substrings that may equal a shorter line's segments."""
    own, probes = [], []
    for shorter in range(edits + 1):
        length = F.length(line) - shorter
        for i in range(edits + 1):
            start = F.floor(length * i / (edits + 1)).cast("int")
            size = F.floor(length * (i + 1) / (edits + 1)).cast("int") - start
            for shift in range(max(-i, shorter - (edits - i)), min(i, shorter + edits - i) + 1):
                key = F.xxhash64(length, F.lit(i), F.substring(line, start + shift + 1, size))
                (own if shorter == shift == 0 else probes).append(key)
    return F.array(*own), F.array(*probes)


def letter_counts(line: Column, letters: str) -> Column:
    return F.array(*[(F.length(line) - F.length(F.replace(line, F.lit(c)))).cast("int") for c in letters])


def apart(a: Column, b: Column, letters: str) -> Column:
    """How far letter counts differ in all; an edit changes this by two at most."""
    return sum((F.abs(a[i] - b[i]) for i in range(len(letters))), F.lit(0))


def within_edits(a: Column, b: Column, edits: int) -> Column:
    """Is the edit distance of two arrays of characters at most `edits`?

    Bit r of level e says that the first j characters of b can become the first
    j + r - edits characters of a by e edits.  The next character of b keeps the
    bits where it equals a's, and an edit takes bits up one level.
    """
    width = 2 * edits + 1
    full = (1 << width) - 1
    start = sum(((1 << e + 1) - 1 << edits & full) << e * width for e in range(edits + 1))

    def step(state: Column, j: Column) -> Column:
        equal = reduce(Column.bitwiseOR, [
            F.when(F.get(a, j + (r - edits)) == F.get(b, j), F.lit(1 << r)).otherwise(F.lit(0)) for r in range(width)]).cast("bigint")
        levels: list[Column] = []
        for e in range(edits + 1):
            before = F.shiftright(state, e * width).bitwiseAND(F.lit(full))
            now = before.bitwiseAND(equal)
            if e:
                lower = F.shiftright(state, (e - 1) * width).bitwiseAND(F.lit(full))
                now = now.bitwiseOR(lower).bitwiseOR(F.shiftright(lower, 1)).bitwiseOR(F.shiftleft(levels[-1], 1)).bitwiseAND(F.lit(full))
            levels.append(now)
        return reduce(Column.bitwiseOR, [F.shiftleft(level, e * width) for e, level in enumerate(levels)])

    indexes = F.when(F.size(b) > 0, F.sequence(F.lit(0), F.size(b) - 1)).otherwise(F.array().cast("array<int>"))
    last = F.aggregate(indexes, F.lit(start).cast("bigint"), step)
    place = F.size(a) - F.size(b) + edits
    return F.when(F.abs(F.size(a) - F.size(b)) > edits, F.lit(False)).otherwise(F.getbit(last, place + edits * width) == 1)


def crowded_pairs(rows: DataFrame) -> DataFrame:
    """Pairs (a, b) of lines that may be one edit apart, for lines that share a part with many others.

    `rows` has id, line, and which: the half that the line shares, and from 2 on, the same
    with lines that are one character shorter.  The edit then lies in the other half.  This half is split in two,
    and lines that also share one of its parts go on together, until they are few or only one
    character is left, in which not many lines can differ.
    """
    n = F.length("line") - (F.col("which") >= 2).cast("int")
    half = F.floor(n / 2).cast("int")
    first = F.col("which") % 2 == 0
    rows = rows.select("id", "line", n.alias("n"), (F.col("which") < 2).alias("own"),
                       F.when(first, half).otherwise(0).alias("low"), F.when(first, n).otherwise(half).alias("high"))
    found = []
    while not rows.isEmpty():
        middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
        parts = rows.select("id", "line", "n", "own", F.explode(F.array(
            F.struct("low", middle.alias("high")), F.struct(middle.alias("low"), "high"))).alias("part")).select("id", "line", "n", "own", "part.*")
        rest = F.expr("right(line, n - high)")
        keyed = parts.filter("low < high").withColumn("segment", F.xxhash64("n", "low", "high", F.expr("left(line, low)"), rest))
        sizes = keyed.groupBy("segment").agg(F.count(F.lit(1)).alias("size"), F.bool_or("own").alias("indexed")).filter("size > 1 and indexed")
        keyed = materialize(keyed.join(sizes, "segment"), "crowded-lines")
        small = keyed.filter((F.col("size") <= CROWD) | (F.col("high") - F.col("low") == 1))
        found.append(small.filter("own").select("segment", F.col("id").alias("a")).join(small.select("segment", F.col("id").alias("b")), "segment").filter("a <> b").select("a", "b"))
        rows = keyed.filter((F.col("size") > CROWD) & (F.col("high") - F.col("low") > 1)).select("id", "line", "n", "own", "low", "high")
    return reduce(DataFrame.union, found)


def near_kept(pairs: DataFrame) -> DataFrame:
    """(id) of the lines that go: those near a line that stays before them.

    `pairs` (a, b) are near lines, a before b.  In each round the lines with no open line before
    them stay, and those near them go.  There are as many rounds as the longest row of
    lines that wait for each other.
    """
    gone = pairs.select(F.col("b").alias("id")).limit(0)
    while not pairs.isEmpty():
        waiting = pairs.select(F.col("b").alias("a")).distinct()
        now = materialize(pairs.join(waiting, "a", "left_anti").select(F.col("b").alias("id")).distinct(), "near-lines")
        gone = gone.union(now)
        pairs = materialize(pairs.join(now.toDF("a"), "a", "left_anti").join(now.toDF("b"), "b", "left_anti").select("a", "b"), "line-pairs")
    return gone


def without_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` as a struct `doc` whose text lacks repeated lines, with n_lines and n_removed.

    A line that is not blank goes when an equal line stands before it, in the order of
    keys and then of places in a text; one of LEAST_CHARS characters or more also when
    a line of that length within EDITS edits does and stays.  Equal rows (same key and text) count as one.  A null text stays null;
    a text whose lines all go becomes empty.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.xxhash64(key, text).alias("row"))
    parts = rows.select("row", F.col("doc")[key].alias("key"), F.posexplode(F.split(F.col("doc")[text], "\n")).alias("place", "line"))
    parts = parts.filter(F.col("line").rlike(r"\S"))
    long_enough = F.length("line") >= LEAST_CHARS
    own, probes = (F.when(long_enough, keys) for keys in segment_keys(F.col("line"), EDITS))
    places = materialize(parts.select(F.xxhash64("line").alias("id"), F.struct("key", "row", "place").alias("at"),
                                      own.alias("own"), probes.alias("probes"),
                                      F.when(long_enough, letter_counts(F.col("line"), LETTERS)).alias("letters")), "lines")

    lines = places.groupBy("id").agg(F.min("at").alias("first"), *[F.first(c).alias(c) for c in ("own", "probes", "letters")])
    probe = lines.select(F.posexplode(F.concat("own", "probes")).alias("which", "segment"), F.col("id").alias("b"), F.col("letters").alias("letters_b"))
    crowds = materialize(probe.groupBy("segment").count().filter(F.col("count") > CROWD).select("segment"), "crowds")
    index = lines.select(F.explode("own").alias("segment"), F.col("id").alias("a"), F.col("letters").alias("letters_a")).join(crowds, "segment", "left_anti")
    pairs = index.join(probe, (index["segment"] == probe["segment"]) & (F.col("a") != F.col("b"))
                       & (apart(F.col("letters_a"), F.col("letters_b"), LETTERS) <= 2 * EDITS)).select("a", "b")
    if not crowds.isEmpty():
        crowded = probe.join(crowds, "segment").select(F.col("b").alias("id"), "which")
        wording = parts.select(F.xxhash64("line").alias("id"), "line").join(crowded.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"])
        pairs = pairs.union(crowded_pairs(materialize(crowded.join(wording, "id"), "crowded-lines")))
    pairs = materialize(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "line-pairs")

    wanted = materialize(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "line-ids")
    wordings = parts.select(F.xxhash64("line").alias("id"), "line", F.struct("key", "row", "place").alias("at")).join(wanted, "id")
    wordings = materialize(wordings.groupBy("id").agg(F.first("line").alias("line"), F.min("at").alias("at")).select(
        "id", "at", F.split("line", "").alias("letters"), letter_counts(F.col("line"), MORE_LETTERS).alias("counts")), "line-texts")
    counts = [wordings.select(F.col("id").alias(c), F.col("counts").alias(f"counts_{c}")) for c in "ab"]
    pairs = pairs.join(counts[0], "a").join(counts[1], "b").filter(
        apart(F.col("counts_a"), F.col("counts_b"), MORE_LETTERS) <= 2 * EDITS).select("a", "b")
    sides = [wordings.select(F.col("id").alias(c), F.struct("at", "id", "letters").alias(f"of_{c}")) for c in "ab"]
    near = pairs.join(sides[0], "a").join(sides[1], "b").filter(within_edits(F.col("of_a.letters"), F.col("of_b.letters"), EDITS))
    ordered = near.select(F.least("of_a", "of_b")["id"].alias("a"), F.greatest("of_a", "of_b")["id"].alias("b"))
    later = near_kept(materialize(ordered, "line-pairs")).withColumn("near", F.lit(True))

    judged = places.select("id", "at").join(lines.select("id", "first"), "id").join(later, "id", "left")
    gone = judged.filter("near or at <> first").groupBy(F.col("at.row").alias("row")).agg(F.collect_set("at.place").alias("gone"))
    whole = F.split(F.col("doc")[text], "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(whole) - 1), F.col("gone"))
    cleaned = F.when(F.col("gone").isNull(), F.col("doc")[text]).otherwise(F.array_join(F.transform(kept, lambda i: F.get(whole, i)), "\n"))
    return rows.join(gone, "row", "left").select(
        F.col("doc").withField(f"`{text}`", cleaned).alias("doc"),
        F.when(F.col("doc")[text].isNull(), 0).otherwise(F.size(whole)).cast("bigint").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("bigint").alias("n_removed"))


def line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per document: its lines, how many of them repeat earlier ones, and a digest of the text without them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return without_repeated_lines(docs.select("doc_id", "text")).select(
        "doc.doc_id", "n_lines", "n_removed", F.sha2(F.coalesce("doc.text", F.lit("")), 256).alias("kept_sha256"))
