"""Gold matches: fixtures paired with odds, rebuilt from all silver history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchlake.operators.matches import pair_matches, unmatched
from pitchlake.plans.silver import SILVER_FIXTURES_SQL, SILVER_ODDS_SQL, build_silver, source_dates
from pitchlake.session import fresh_folder
from pitchlake.sources.lake import Lake
from pitchlake.sources.schemas import GOLD_MATCHES

GOLD_MATCHES_SQL = f"""
WITH f AS ({SILVER_FIXTURES_SQL}), o AS ({SILVER_ODDS_SQL})
SELECT f.date, f.home_team, f.away_team, o.odd_home, o.odd_draw, o.odd_away,
       f.score_home_ft, f.score_away_ft, f.score_home_ht, f.score_away_ht
FROM f JOIN o ON f.home_team = o.home_team AND f.away_team = o.away_team
"""

GOLD_MATCHES_DATED_SQL = f"""
WITH f AS ({SILVER_FIXTURES_SQL}), o AS ({SILVER_ODDS_SQL})
SELECT f.date, f.home_team, f.away_team, o.odd_home, o.odd_draw, o.odd_away,
       f.score_home_ft, f.score_away_ft, f.score_home_ht, f.score_away_ht, f.process_date
FROM f JOIN o ON f.home_team = o.home_team AND f.away_team = o.away_team
            AND f.process_date = o.process_date
"""

UNMATCHED_FIXTURES_SQL = f"""
WITH f AS ({SILVER_FIXTURES_SQL}), o AS ({SILVER_ODDS_SQL})
SELECT * FROM f WHERE NOT EXISTS
  (SELECT 1 FROM o WHERE o.home_team = f.home_team AND o.away_team = f.away_team)
"""

UNMATCHED_ODDS_SQL = f"""
WITH f AS ({SILVER_FIXTURES_SQL}), o AS ({SILVER_ODDS_SQL})
SELECT * FROM o WHERE NOT EXISTS
  (SELECT 1 FROM f WHERE o.home_team = f.home_team AND o.away_team = f.away_team)
"""


def silver_lake(spark: SparkSession, tables_dir: str, tables=("fixtures", "odds")) -> Lake:
    """A fresh lake holding the silver partitions of every run date."""
    lake = Lake(spark, fresh_folder(spark, "lake"))
    for table in tables:
        lake.write_silver(build_silver(spark, tables_dir, table), table,
                          dates=source_dates(spark, tables_dir, table))
    return lake


def rebuild_gold(lake: Lake, extra_keys: tuple[str, ...] = (), table: str = "matches") -> DataFrame:
    """Rebuild a gold table from every silver partition and replace it whole."""
    gold = pair_matches(lake.read_silver("fixtures"), lake.read_silver("odds"), extra_keys)
    lake.write_gold(gold, table)
    schema = GOLD_MATCHES if not extra_keys else gold.schema
    return lake.read_gold(schema, table)


def gold_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: matches with odds and half-time and full-time scores.

    Silver fixtures and odds of all run dates are written to the lake, then
    gold is rebuilt from every silver partition: each fixture pairs with every
    odds row of the same home and away team, whatever their dates.
    """
    return rebuild_gold(silver_lake(spark, tables_dir))


def gold_matches_dated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold matches that also require fixture and odds to share their run date,
    which avoids pairing a fixture with another season's odds."""
    return rebuild_gold(silver_lake(spark, tables_dir), extra_keys=("process_date",), table="matches_dated")


def unmatched_fixtures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver fixtures that no odds row pairs with: the input for alias and scraper fixes."""
    return unmatched(build_silver(spark, tables_dir, "fixtures"), build_silver(spark, tables_dir, "odds"))


def unmatched_odds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver odds rows that no fixture pairs with."""
    return unmatched(build_silver(spark, tables_dir, "odds"), build_silver(spark, tables_dir, "fixtures"))
