"""Pairing fixtures with odds into gold matches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.functions.names import spread_null_key
from pitchlake.sources.schemas import GOLD_BY_DATE, GOLD_COLUMNS


def pair_matches(fixtures: DataFrame, odds: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Inner-join fixture rows with odds rows on the ordered team pair.

    Text is compared exactly and NULL never matches.  Dates are not part of the
    key unless named in `extra_keys`, so a pair seen m times in fixtures and n
    times in odds gives m times n rows.  A hot pair is split across tasks by
    adaptive skew-join handling rather than landing in one task.
    """
    keys = ["home_team", "away_team", *extra_keys]
    f = fixtures.select("date", "home_team", "away_team", "score_home_ft", "score_away_ft",
                        "score_home_ht", "score_away_ht", *extra_keys)
    o = odds.select("home_team", "away_team", "odd_home", "odd_draw", "odd_away", *extra_keys)
    joined = f.join(o, keys, "inner")
    return joined.select(*GOLD_COLUMNS, *extra_keys)


def pairs_filed_on(fixtures: DataFrame, odds: DataFrame, dates: list[dt.date]) -> DataFrame:
    """The matches that became known on one of the run `dates`.

    A match is known from the later run date of its two rows on.  So these are
    the fixtures of `dates` with all odds up to theirs, and the odds of `dates`
    with all earlier fixtures; each join has one side that holds only `dates`.
    """
    keys, last = ["home_team", "away_team"], F.lit(max(dates))
    f = fixtures.withColumnRenamed("process_date", "fixture_run")
    o = odds.withColumnRenamed("process_date", "odds_run")
    by_fixture = (f.where(F.col("fixture_run").isin(dates)).join(o.where(F.col("odds_run") <= last), keys)
                  .where(F.col("odds_run") <= F.col("fixture_run")))
    by_odds = (f.where(F.col("fixture_run") < last).join(o.where(F.col("odds_run").isin(dates)), keys)
               .where(F.col("fixture_run") < F.col("odds_run")))
    later = F.greatest("fixture_run", "odds_run").alias("process_date")
    columns = [later if name == "process_date" else name for name in GOLD_BY_DATE.fieldNames()]
    return by_fixture.select(*columns).unionByName(by_odds.select(*columns))


def unmatched(rows: DataFrame, other: DataFrame) -> DataFrame:
    """Rows of `rows` whose team pair appears in no row of `other`.

    The other side is reduced to its distinct pairs first (partially, before
    the shuffle); a NULL team never matches, so such rows are always kept.
    """
    pairs = other.select(F.col("home_team").alias("__home"), F.col("away_team").alias("__away")).where(
        F.col("__home").isNotNull() & F.col("__away").isNotNull()).distinct()
    row = [F.col(c) for c in rows.columns]
    home = spread_null_key(F.col("home_team"), row)
    away = spread_null_key(F.col("away_team"), row)
    matched = (home == F.col("__home")) & (away == F.col("__away"))
    return rows.join(pairs, matched, "left_anti").select(*rows.columns)
