"""From raw documents to token ids: the stages of a training corpus.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; run() writes
what a stage keeps as Parquet under the shared checkpoint folder and gives it to
the next stage.  All stages but the last keep the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.llm.bpe import Codec
from pitchlake.llm.decontaminate import leaks
from pitchlake.llm.lines import without_repeated_lines
from pitchlake.llm.near_copies import one_of_each
from pitchlake.llm.quality import good_documents
from pitchlake.session import materialize


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are neither too short nor mostly repetition or symbols; null and empty texts go."""
    return good_documents(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines that earlier ones have too; n_chars follows the text.

    Those that lose all their words go; null and empty texts stay as they are.
    """
    cleaned = without_repeated_lines(docs).filter((F.col("n_removed") == 0) | F.col("doc.text").rlike(r"\S")).select("doc.*")
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies; null and empty texts have no copies, but equal rows count as one."""
    return one_of_each(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item; null and empty texts hold none."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return docs.filter(F.size(leaks(docs, benchmark)) == 0)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document; null and empty texts have none."""
    encoded = docs.select("doc_id", "lang", "source", Codec(spark).encode(F.col("text")).alias("ids"))
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the whole table of documents."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
