"""Near-dedup by MinHash: documents whose sets of three-word shingles have a Jaccard similarity of 0.85 or more.

1. Every text gets BANDS * ROWS minima of universal hashes of its shingles.  One byte of each
   makes up its signature.  Texts with equal sets form one class, and only classes go on.
2. Classes that agree in all bytes of a band share a bucket.  Of all pairs right at the
   limit one in 10^9 shares none.
3. In each bucket every class is compared with the first one.  Signatures rule out pairs that
   agree too rarely; the others are confirmed on the whole sets of their texts.
4. Links grow to components by alternating large-star and small-star steps.
5. Buckets that still hold several components are searched in blocks: signatures first, then
   the sets of what is left.  Each class gives its best link to another component at most, so a large
   group never gives all its pairs.  A class without such a link is done with the bucket; the others
   search it again once components have grown, until no component has a link to another.

Texts are much larger than signatures, so only those of pairs with like signatures are moved.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from pitchlake.llm.words import rolling, slices, split_words
from pitchlake.session import materialize

SHINGLE = 3
BANDS, ROWS = 44, 6
#: Agreeing minima of a pair at the limit, less six standard deviations.
LEAST_AGREEING = int(BANDS * ROWS * (0.85 - 6 * (0.85 * 0.15 / (BANDS * ROWS)) ** 0.5))
CHUNK = 256
BLOCK = 1000
BOX = 64
#: Words of 64 bits in the mask that holds back rows which need no comparison.
MASK = 1 << 17

_RANDOM = np.random.default_rng(20)
FACTORS = _RANDOM.integers(0, 1 << 32, (BANDS * ROWS, 1), np.uint32) | np.uint32(1)
TERMS = _RANDOM.integers(0, 1 << 32, (BANDS * ROWS, 1), np.uint32)

SKETCH = pa.struct([("n", pa.int64()), ("set_id", pa.int64()), ("signature", pa.binary())])
SKETCH_DDL = "struct<n:bigint,set_id:bigint,signature:binary>"
BUCKETS = ArrayType(LongType(), containsNull=False)
MEMBER = {"bucket": "bigint", "probe_block": "int", "index_block": "int", "probe": "boolean", "id": "bigint", "component": "bigint",
          "n": "bigint", "signature": "binary"}


def shingle_sets(texts: pa.Array):
    """The sorted distinct shingle hashes of each text; one for all words of a short text."""
    for part in slices(texts):
        words = split_words(part)
        hashes = words.hashes(fold_case=True)
        grams, starts = words.grams(hashes, SHINGLE)
        bounds = np.searchsorted(starts, words.bounds)
        for i, n in enumerate(words.counts):
            if n >= SHINGLE:
                yield np.unique(grams[bounds[i]:bounds[i + 1]])
            else:
                yield rolling(hashes[words.bounds[i]:words.bounds[i + 1]], np.zeros(int(n > 0), int), np.full(int(n > 0), n))


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each universal hash over a set."""
    keys = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(BANDS * ROWS, np.iinfo(np.uint32).max, np.uint32)
    for i in range(0, len(keys), CHUNK):
        np.minimum(least, (keys[i:i + CHUNK] * FACTORS + TERMS).min(1), out=least)
    return least


def sketch(texts: pa.Array) -> pa.Array:
    """Size, identity and signature of each text's set."""
    sizes, names, signatures = [], [], []
    for shingles in shingle_sets(texts):
        sizes.append(len(shingles))
        names.append(int(rolling(shingles, np.zeros(1, int), np.full(1, len(shingles))).view(np.int64)[0]) if len(shingles) else None)
        # The highest byte of this product depends on all bits of the minimum.
        signatures.append((minima(shingles) * np.uint32(0x9E3779B1) >> np.uint32(24)).astype(np.uint8).tobytes())
    return pa.StructArray.from_arrays(
        [pa.array(sizes, pa.int64()), pa.array(names, pa.int64()), pa.array(signatures, pa.binary())], fields=list(SKETCH))


def unpacked(signatures: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Signatures as rows of bytes."""
    return np.frombuffer(b"".join(signatures.to_pylist()), np.uint8).reshape(-1, BANDS * ROWS)


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """The bucket of each band: the band's number, then its bytes."""
    keys = np.tile(np.arange(BANDS), (len(signatures), 1))
    for i in range(ROWS):
        keys = keys << 8 | signatures[:, i::ROWS]
    return keys


def buckets(signatures: pa.Array) -> pa.Array:
    keys = band_keys(unpacked(signatures))
    return pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1) * BANDS, pa.int32()), pa.array(keys.ravel()))


def similar(shared: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Is the Jaccard similarity 0.85 or more?  100 s >= 85 (a + b - s), in whole numbers."""
    return 37 * shared >= 17 * (size_a + size_b)


def agreeing(a: pa.Array, b: pa.Array) -> pa.Array:
    """Do pairs of signatures agree often enough?"""
    return pa.array((unpacked(a) == unpacked(b)).sum(1) >= LEAST_AGREEING)


def confirmed(a: pa.Array, b: pa.Array) -> pa.Array:
    """Compare the whole sets of pairs of texts."""
    return pa.array([bool(similar(len(np.intersect1d(x, y, assume_unique=True)), len(x), len(y)))
                     for x, y in zip(shingle_sets(a), shingle_sets(b), strict=True)], pa.bool_())


def sided(table: DataFrame, side: str, column: str) -> DataFrame:
    return table.select(F.col("id").alias(side), F.col(column).alias(f"{column}_{side}"))


def linked(pairs: DataFrame, classes: DataFrame, texts: DataFrame) -> DataFrame:
    """Those pairs (a, b) that are similar."""
    agree = materialize(pairs.join(sided(classes, "a", "signature"), "a").join(sided(classes, "b", "signature"), "b").filter(
        F.arrow_udf(agreeing, "boolean")("signature_a", "signature_b")).select("a", "b"), "agreeing")
    whole = texts_of(texts, agree.select(F.explode(F.array("a", "b")).alias("id")))
    return agree.join(sided(whole, "a", "text"), "a").join(sided(whole, "b", "text"), "b").filter(
        F.arrow_udf(confirmed, "boolean")("text_a", "text_b")).select("a", "b")


def star_components(links: DataFrame) -> DataFrame:
    """(node, component) for the nodes of `links` (a, b) but the smallest of each component, which names it.

    A large-star step links the larger neighbours of each node to the smallest one, a small-star
    step the smaller ones and the node itself; both keep components.  They go on until only stars are left.
    """
    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "component"))).first())

    edges = links.filter("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")).distinct()
    edges = materialize(edges, "stars")
    before, after = None, state(edges)
    while before != after:
        both = edges.union(edges.select("component", "node")).toDF("u", "v")
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = materialize(both.filter("v > u").join(least, "u").select(F.col("v").alias("node"), F.col("m").alias("component")).distinct(), "stars")
        least = large.groupBy("node").agg(F.min("component").alias("m"))
        lower = large.join(least, "node").filter("component <> m").select(F.col("component").alias("node"), F.col("m").alias("component"))
        edges = materialize(lower.union(least.select("node", F.col("m").alias("component"))).distinct(), "stars")
        before, after = after, state(edges)
    return edges


def candidates(table: pa.Table):
    """For each probing class, its place and those of the indexed classes of other components that may be similar.

    A pair counts only in the first band that it shares, so that it is compared in one bucket.
    """
    probe = np.array(table["probe"].to_pylist(), bool)
    component, sizes = (table[c].to_numpy() for c in ("component", "n"))
    signatures = unpacked(table["signature"])
    earlier = band_keys(signatures)[:, :table["bucket"][0].as_py() >> 8 * ROWS]
    p, q = np.flatnonzero(probe), np.flatnonzero(~probe)
    for a in range(0, len(p), BOX):
        rows = p[a:a + BOX]
        near = np.zeros((len(rows), len(q)), bool)
        for b in range(0, len(q), BOX):
            others = q[b:b + BOX]
            near[:, b:b + BOX] = (signatures[rows][:, None] == signatures[others]).sum(2) >= LEAST_AGREEING
        near &= component[rows][:, None] != component[q]
        near &= similar(np.minimum(sizes[rows][:, None], sizes[q]), sizes[rows][:, None], sizes[q])
        for row, partners in zip(rows, near, strict=True):
            others = q[partners]
            others = others[~(earlier[others] == earlier[row]).any(1)]
            if len(others):
                yield row, others


def promising(table: pa.Table) -> pa.Table:
    """The rows of a block that are in a candidate pair."""
    keep = np.zeros(len(table), bool)
    for row, others in candidates(table):
        keep[row] = keep[others] = True
    return table.select(list(MEMBER)).filter(pa.array(keep))


def best_links(table: pa.Table) -> pa.Table:
    """For each probing class, the most similar indexed class of another component, if it is similar enough."""
    ids, sizes = (table[c].to_numpy() for c in ("id", "n"))
    shingles = list(shingle_sets(table["text"].combine_chunks()))
    starts = np.cumsum(sizes) - sizes
    names, codes = np.unique(np.concatenate(shingles), return_inverse=True)
    found = []
    for row, others in candidates(table):
        own = np.zeros(len(names), bool)
        own[codes[starts[row]:starts[row] + sizes[row]]] = True
        ends = np.cumsum(sizes[others])
        places = np.arange(ends[-1]) + np.repeat(starts[others] - ends + sizes[others], sizes[others])
        shared = np.add.reduceat(own[codes[places]], ends - sizes[others], dtype=np.int64)
        good = similar(shared, sizes[row], sizes[others])
        if good.any():
            share = np.where(good, shared / (sizes[row] + sizes[others] - shared), 0)
            found.append((ids[row], ids[others[share.argmax()]]))
    pairs = np.array(found, np.int64).reshape(-1, 2)
    return pa.table({"bucket": np.full(len(pairs), table["bucket"][0].as_py(), np.int64), "id": pairs[:, 0], "partner": pairs[:, 1]})


def in_components(members: DataFrame, known: DataFrame) -> DataFrame:
    """The members of each bucket with their component."""
    return members.join(known.withColumnRenamed("node", "id"), "id", "left").select(
        "bucket", "id", F.coalesce("component", "id").alias("component"))


def outside_largest(named: DataFrame) -> DataFrame:
    """Mark as `probe` the classes outside their bucket's largest component: every link between components has one at an end."""
    largest = named.groupBy("bucket", "component").count().groupBy("bucket").agg(
        F.max_by("component", F.struct("count", "component")).alias("largest"))
    return named.join(largest, "bucket").select(*named.columns, (F.col("component") != F.col("largest")).alias("probe"))


def open_links(marked: DataFrame, classes: DataFrame, texts: DataFrame) -> DataFrame:
    """(bucket, id, partner): the best link of each marked class to another component in its bucket.

    Marked classes probe all members.  Both sides are dealt into blocks, so no task holds a whole
    large bucket; a class may have one link from each block.
    """
    sizes = marked.groupBy("bucket").agg(F.count_if("probe").alias("probes"), F.count(F.lit(1)).alias("total")).filter("probes > 0")
    rows = marked.join(sizes, "bucket").join(classes.select("id", "n", "signature"), "id")
    n_probe, n_index = (F.ceil(F.col(c) / BLOCK).cast("int") for c in ("probes", "total"))
    own = F.xxhash64("id")
    probes = rows.filter("probe").withColumns({
        "probe_block": F.pmod(own, n_probe).cast("int"), "index_block": F.explode(F.sequence(F.lit(0), n_index - 1))})
    indexed = rows.withColumns({
        "probe_block": F.explode(F.sequence(F.lit(0), n_probe - 1)), "index_block": F.pmod(own, n_index).cast("int"), "probe": F.lit(False)})
    block = ["bucket", "probe_block", "index_block"]
    left = materialize(probes.select(*MEMBER).union(indexed.select(*MEMBER)).groupBy(*block).applyInArrow(
        promising, ", ".join(f"{name} {kind}" for name, kind in MEMBER.items())), "promising")
    return left.join(texts_of(texts, left), "id").groupBy(*block).applyInArrow(best_links, "bucket bigint, id bigint, partner bigint")


def possible(table: DataFrame, wanted: DataFrame) -> DataFrame:
    """Rows of `table` whose `id` may be in `wanted`: all that are, and few others while `wanted` has few million rows.

    The mask of bits is small however large the tables are, so rows are dropped where they are read.
    """
    word, bit = F.pmod("id", F.lit(MASK)).alias("word"), F.expr("shiftleft(1L, cast(pmod(shiftright(id, 32), 64) as int))").alias("bit")
    mask = wanted.select(word, bit).groupBy("word").agg(F.bit_or("bit").alias("bits"))
    return table.withColumns({"word": word, "bit": bit}).join(F.broadcast(mask), "word").filter(
        F.col("bits").bitwiseAND(F.col("bit")) != 0).select(*table.columns)


def texts_of(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """(id, text) for the classes in `wanted`, each once, and few others."""
    return possible(texts, wanted).dropDuplicates(["id"])


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row: key, n_shingles, component_id (the smallest key that links lead to), and kept.

    One row of each component is to be kept, that with the smallest key.  Rows with equal sets are
    linked.  Null and empty texts have no shingles, link with nothing and are kept; their
    component is their own key.  Keys may repeat or be null: rows with equal keys are judged
    alike, and a component whose keys are all null has a null component_id and is kept.
    """
    key_column, text_column = F.col(f"`{key}`"), F.col(f"`{text}`")
    row = F.xxhash64(key_column, text_column)
    rows = docs.select(key_column.alias("key"), row.alias("row"), F.arrow_udf(sketch, SKETCH_DDL)(text_column).alias("s"))
    rows = materialize(rows.select("key", "row", "s.*"), "signatures")
    # A class goes by one of its rows, so that its text is found without a further table.
    classes = materialize(rows.filter("n > 0").groupBy("set_id").agg(
        F.min("row").alias("id"), F.first("n").alias("n"), F.first("signature").alias("signature")), "classes")
    texts = docs.select(row.alias("id"), text_column.alias("text"))

    # Dealt by bucket once, both for counting and for looking up the members.
    hashes = classes.select("id", F.explode(F.arrow_udf(buckets, BUCKETS)("signature")).alias("bucket")).repartition("bucket")
    shared = hashes.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("size"), F.min("id").alias("first"), F.bit_xor(F.xxhash64("id")).alias("content")).filter("size > 1")
    # Of buckets with the same members the first band's will do.
    distinct = shared.groupBy("size", "first", "content").agg(F.min("bucket").alias("bucket")).select("bucket", "first")
    members = materialize(hashes.join(distinct, "bucket").select("bucket", "id", "first"), "buckets")
    compared = possible(classes, members)

    stars = members.filter("id <> first").select(F.least("id", "first").alias("a"), F.greatest("id", "first").alias("b")).distinct()
    known = star_components(linked(stars, compared, texts))
    marked = outside_largest(in_components(members, known))
    while True:
        best = materialize(open_links(marked, compared, texts), "best")
        if best.isEmpty():
            break
        known = star_components(best.select("id", "partner").union(known).toDF("a", "b"))
        again = best.select("bucket", "id", F.lit(True).alias("again")).distinct()
        marked = in_components(members, known).join(again, ["bucket", "id"], "left").select(
            "bucket", "id", "component", F.col("again").isNotNull().alias("probe"))

    groups = classes.select("set_id", "id").join(known.withColumnRenamed("node", "id"), "id", "left").select(
        "set_id", F.coalesce("component", "id").alias("group"))
    named = rows.select("key", "n", "set_id").join(groups, "set_id", "left").select("key", "n", "group")
    smallest = named.filter("group is not null").groupBy("group").agg(F.min("key").alias("smallest"))
    component = F.when(F.col("n") > 0, F.col("smallest")).otherwise(F.col("key"))
    return named.join(smallest, "group", "left").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"), component.alias("component_id"), F.col("key").eqNullSafe(component).alias("kept"))


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per document with its component of near duplicates, and whether it is the one to keep."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
