"""Queries over the kinds of events that match commentary tells of."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.operators.events import comments_with_kinds, usual_orders
from pitchlake.session import materialize
from pitchlake.sources.tables import read_table


def comment_kinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The kinds of events in all commentary, with how many comments and matches have each.

    Kinds come from the words that texts share, so no list of events is needed
    and new phrases or languages show up by themselves.
    """
    comments = comments_with_kinds(read_table(spark, tables_dir, "commentary_docs"))
    by_match = comments.groupBy("kind", "doc_id", "match_index").agg(F.count(F.lit(1)).alias("n"))
    return by_match.groupBy("kind").agg(F.sum("n").alias("comments"), F.count(F.lit(1)).alias("matches"))


def event_orders(spark: SparkSession, tables_dir: str, least: int = 20, percent: int = 50) -> DataFrame:
    """The orders in which kinds of events usually follow each other within a match."""
    comments = comments_with_kinds(read_table(spark, tables_dir, "commentary_docs"))
    return usual_orders(materialize(comments.select("doc_id", "match_index", "seq", "kind"), "comment-kinds"), least, percent)
