"""Scraped odds rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.functions.names import canonical_names

ODDS_COLUMNS = ["home_team", "away_team", "odd_home", "odd_draw", "odd_away"]


def silver_odds(odds_rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Bronze odds rows to silver: teams and the three printed odds.

    Repeated rows stay repeated; odds stay the exact strings printed.
    """
    projected = odds_rows.select(*ODDS_COLUMNS, F.col("extract_date").alias("process_date"))
    return canonical_names(projected, ["home_team", "away_team"], lookup)
