"""Near copies: documents whose sets of five-word shingles have a Jaccard similarity of 0.75 or more.

1. Documents with equal sets form one class; only classes are compared.
2. Two similar sets share many of their smallest shingle hashes (32 each), so
   classes meet in buckets of shared hashes.  A pair shares at least eight of them
   (all but one in 10^9 pairs right at the limit), so each class leaves out its
   seven most common hashes, and wording that thousands of documents share does
   not bring them together.
3. Most links are found by comparing each class with the first and last class of
   its buckets.  What these links connect needs no further comparison.
4. All other pairs in a bucket are searched with an R-tree of count vectors: the
   shingles are hashed into groups, and two sets share at most the sum of the
   smaller counts of each group.  Boxes of points, then points, that cannot reach
   the limit are passed over; the pairs left are verified on the sets themselves.
   A first round takes only each class's most promising pair, so large groups grow
   together from few links; the second takes every pair that is still open.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.llm.components import components
from pitchlake.llm.words import rolling, slices, split_words
from pitchlake.session import materialize

SHINGLE = 5
SKETCH = 32
LEFT_OUT = 7
#: Shingles are counted in COARSE * FINE groups; boxes and a first look take them FINE at a time.
COARSE, FINE = 128, 8
LEAF = 32
BLOCK = 2000

SKETCH_DDL = "struct<n:bigint,set_id:bigint,hashes:array<bigint>>"
SET_DDL = "struct<counts:binary,shingles:binary>"


def shingle_sets(texts: pa.Array):
    """The sorted distinct shingle hashes of each text; one for all words of a short text."""
    for part in slices(texts):
        words = split_words(part)
        hashes = words.hashes(fold_case=True)
        grams, starts = words.grams(hashes, SHINGLE)
        bounds = np.searchsorted(starts, words.bounds)
        for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
            first, last = words.bounds[i], words.bounds[i + 1]
            short = last - first < SHINGLE
            yield rolling(hashes[first:last], np.zeros(int(last > first), int), np.full(int(last > first), last - first)) if short else np.unique(grams[a:b])


def sketch(texts: pa.Array) -> pa.Array:
    """Size, identity and smallest hashes of each text's set."""
    rows = [{"n": len(s), "set_id": int(rolling(s, np.zeros(1, int), np.full(1, len(s))).view(np.int64)[0]) if len(s) else None,
             "hashes": s[:SKETCH].view(np.int64)} for s in shingle_sets(texts)]
    return pa.array(rows, pa.struct([("n", pa.int64()), ("set_id", pa.int64()), ("hashes", pa.list_(pa.int64()))]))


def whole_set(texts: pa.Array) -> pa.Array:
    """Count vector and sorted hashes of each text's set."""
    rows = [{"counts": np.bincount((s % np.uint64(COARSE * FINE)).astype(np.int64), minlength=COARSE * FINE).astype(np.uint16).tobytes(),
             "shingles": s.tobytes()} for s in shingle_sets(texts)]
    return pa.array(rows, pa.struct([("counts", pa.binary()), ("shingles", pa.binary())]))


def similar(shared: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Is the Jaccard similarity 0.75 or more?  100 s >= 75 (a + b - s), in whole numbers."""
    return 7 * shared >= 3 * (size_a + size_b)


def verified(a: pa.Array, b: pa.Array) -> pa.Array:
    """Compare pairs of whole sets."""
    out = []
    for x, y in zip(a, b, strict=True):
        x, y = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
        out.append(bool(similar(len(np.intersect1d(x, y, assume_unique=True)), len(x), len(y))))
    return pa.array(out, pa.bool_())


def boxes(sizes: np.ndarray, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """R-tree leaves over points sorted by size: starts, smallest sizes and largest counts."""
    starts = np.arange(0, len(sizes), LEAF)
    return starts, sizes[starts], np.maximum.reduceat(points, starts)


def tree_join(table: pa.Table, every: bool) -> pa.Table:
    """Pairs of a probing and an indexed point, of different components, that may be similar.

    Without `every`, only the pair that may share most is given for each probing point.
    """
    table = table.sort_by("n")
    probe = np.array(table["probe"].to_pylist(), bool)
    ids, component, sizes = (table[c].to_numpy() for c in ("id", "component", "n"))
    fine = np.frombuffer(b"".join(table["counts"].to_pylist()), np.uint16).reshape(-1, COARSE * FINE)
    points = fine.reshape(-1, COARSE, FINE).sum(2, dtype=np.int32)
    p, q = np.flatnonzero(probe), np.flatnonzero(~probe)
    found_a, found_b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    if len(p) and len(q):
        starts, least, most = boxes(sizes[q], points[q])
        for a, size, top in zip(*boxes(sizes[p], points[p]), strict=True):
            rows = p[a:a + LEAF]
            best, best_share = np.full(len(rows), -1), np.zeros(len(rows))
            for b in starts[similar(np.minimum(top, most).sum(1), size, least)]:
                others = q[b:b + LEAF]
                near = similar(np.minimum(points[rows][:, None], points[others]).sum(2), sizes[rows][:, None], sizes[others])
                i, j = np.nonzero(near & (component[rows][:, None] != component[others]))
                shared = np.minimum(fine[rows[i]], fine[others[j]]).sum(1, dtype=np.int64)
                near = similar(shared, sizes[rows[i]], sizes[others[j]])
                i, j, shared = i[near], j[near], shared[near]
                if every:
                    found_a.append(ids[rows[i]])
                    found_b.append(ids[others[j]])
                    continue
                share = shared / (sizes[rows[i]] + sizes[others[j]])
                order = np.argsort(share, kind="stable")
                i, j, share = i[order], j[order], share[order]
                better = share > best_share[i]
                best[i[better]], best_share[i[better]] = others[j[better]], share[better]
            if not every:
                found_a.append(ids[rows[best >= 0]])
                found_b.append(ids[best[best >= 0]])
    a, b = np.concatenate(found_a), np.concatenate(found_b)
    return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})


def links_among(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those pairs (a, b) whose whole sets are similar."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b"))
    return pairs.join(left, "a").join(right, "b").filter(
        F.arrow_udf(verified, "boolean")("of_a", "of_b")).select("a", "b")


def open_pairs(members: DataFrame, known: DataFrame, sets: DataFrame, every: bool) -> DataFrame:
    """Pairs of a bucket in different components that the R-tree cannot rule out.

    All of them with `every`, else the most promising one of each probing member.

    The members outside a bucket's largest component probe all members.  Both
    sides are dealt into blocks, so no task holds a whole large bucket.
    """
    named = members.join(known.withColumnRenamed("node", "id"), "id", "left").select(
        "hash", "id", F.coalesce("component", "id").alias("component"))
    sizes = named.groupBy("hash", "component").count().groupBy("hash").agg(
        F.max_by("component", F.struct("count", "component")).alias("largest"), F.sum("count").alias("total"),
        F.max("count").alias("top")).filter("total > top")
    rows = named.join(sizes, "hash").join(sets.select("id", "n", "counts"), "id")
    n_probe, n_index = (F.ceil(c / BLOCK).cast("int") for c in (F.col("total") - F.col("top"), F.col("total")))
    own = F.xxhash64("id")
    probes = rows.filter("component <> largest").select(
        F.pmod(own, n_probe).cast("int").alias("probe_block"), F.explode(F.sequence(F.lit(0), n_index - 1)).alias("index_block"),
        F.lit(True).alias("probe"), "hash", "id", "component", "n", "counts")
    indexed = rows.select(
        F.explode(F.sequence(F.lit(0), n_probe - 1)).alias("probe_block"), F.pmod(own, n_index).cast("int").alias("index_block"),
        F.lit(False).alias("probe"), "hash", "id", "component", "n", "counts")
    tasks = probes.union(indexed)

    def search(table: pa.Table) -> pa.Table:
        return tree_join(table, every)

    return tasks.groupBy("hash", "probe_block", "index_block").applyInArrow(search, "a bigint, b bigint").distinct()


def grouped(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(key, row, n, group) for each row; similar rows share a group, and rows without shingles have none."""
    rows = docs.select(F.col(key).alias("key"), F.xxhash64(key, text).alias("row"), F.arrow_udf(sketch, SKETCH_DDL)(F.col(text)).alias("s"))
    rows = materialize(rows.select("key", "row", "s.*"), "sketches")
    classes = rows.filter("n > 0").groupBy(F.col("set_id").alias("id")).agg(
        F.min("row").alias("row"), F.first("n").alias("n"), F.first("hashes").alias("hashes"))
    hashes = classes.select("id", "n", F.explode("hashes").alias("hash"))
    common = hashes.groupBy("hash").count().filter("count > 1")
    least_shared = F.least(F.lit(LEFT_OUT), F.ceil(F.col("n") * 0.75) - 1).cast("int")
    members = hashes.join(common, "hash").groupBy("id", "n").agg(F.sort_array(F.collect_list(F.struct("count", "hash"))).alias("h"))
    members = materialize(members.select("id", F.explode(F.slice("h", F.lit(1), F.greatest(F.lit(0), F.size("h") - least_shared))).alias("h"))
                          .select("id", "h.hash"), "buckets")

    compared = members.select("id").distinct().join(classes.select("id", "n", "row"), "id")
    texts = docs.select(F.xxhash64(key, text).alias("row"), F.col(text).alias("text"))
    sets = texts.join(compared, "row").dropDuplicates(["id"]).select("id", "n", F.arrow_udf(whole_set, SET_DDL)(F.col("text")).alias("s"))
    sets = materialize(sets.select("id", "n", "s.*"), "sets")

    ends = members.groupBy("hash").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last")
    met = members.join(ends, "hash").select("id", F.explode(F.array(F.struct(F.lit(0).alias("end"), F.col("first").alias("other")),
                                                                     F.struct(F.lit(1).alias("end"), F.col("last").alias("other")))).alias("e"))
    best = met.select("id", "e.*").filter("id <> other").groupBy("id", "end", "other").count().groupBy("id", "end").agg(
        F.max_by("other", F.struct("count", "other")).alias("other"))
    links = materialize(links_among(best.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct(), sets), "links")
    known = components(links)
    for every in (False, True):
        more = materialize(links_among(open_pairs(members, known, sets, every), sets), "links")
        if not more.isEmpty():
            links = links.union(more)
            known = components(links)

    return rows.join(known.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "key", "row", "n", F.coalesce("component", "set_id").alias("group"))


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row: key, n_shingles and component_id, the smallest key that links lead to.

    Rows with equal sets are linked.  Null and empty texts have no shingles and
    link with nothing; their component is their own key.  Keys may repeat or be
    null; a group whose keys are all null has a null component.
    """
    rows = grouped(docs, key, text)
    smallest = rows.filter("group is not null").groupBy("group").agg(F.min("key").alias("component_id"))
    return rows.join(smallest, "group", "left").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("key")).alias("component_id"))


def one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` with one row of each group of near copies, that with the smallest key.

    Null and empty texts stay.  Rows with equal key and text count as one.
    """
    groups = grouped(docs, key, text)
    first = groups.filter("group is not null").groupBy("group").agg(F.min(F.struct("key", "row"))["row"].alias("row")).select("row")
    kept = materialize(first.union(groups.filter("group is null").select("row")).distinct(), "kept")
    rows = docs.select(F.xxhash64(key, text).alias("row"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    return rows.join(kept, "row", "left_semi").groupBy("row").agg(F.first("doc").alias("doc")).select("doc.*")


def near_copy_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per document with the group of near copies it belongs to."""
    return near_copies(spark.read.parquet(f"{tables_dir}/documents.parquet"))
