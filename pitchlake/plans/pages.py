"""Queries over saved results-listing pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchlake.functions.names import alias_lookup, canonical_names
from pitchlake.operators.matches import pair_matches
from pitchlake.operators.pages import Listing
from pitchlake.plans.silver import build_silver
from pitchlake.sources.tables import read_table


def listing(spark: SparkSession, tables_dir: str, year: int | None = 2022) -> Listing:
    return Listing(read_table(spark, tables_dir, "result_pages"), year)


def odds_from_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each target day's games and odds, from the first section headed by that day."""
    return listing(spark, tables_dir).target_odds(read_table(spark, tables_dir, "page_targets"))


def odds_all_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each target day's games and odds from every section headed by that day."""
    return listing(spark, tables_dir).target_odds(read_table(spark, tables_dir, "page_targets"),
                                                  all_sections=True)


def page_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Game rows of counted pages that cannot be turned into odds, with a reason."""
    return listing(spark, tables_dir).rejects()


def page_odds_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Historical odds of every game on every saved page, from its latest capture."""
    return listing(spark, tables_dir).archive()


def odds_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each game's printed odds moved across the saved snapshots holding it."""
    return listing(spark, tables_dir).drift()


def page_odds_canonical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """odds_from_pages rows with canonical team names."""
    lookup = alias_lookup(read_table(spark, tables_dir, "team_aliases"))
    return canonical_names(odds_from_pages(spark, tables_dir), ["home_team", "away_team"], lookup)


def gold_from_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold matches whose odds come from saved pages instead of scraped rows."""
    return pair_matches(build_silver(spark, tables_dir, "fixtures"), page_odds_canonical(spark, tables_dir))
