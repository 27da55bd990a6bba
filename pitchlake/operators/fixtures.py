"""Fixture API responses: flattening, silver rows and current versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.functions.names import canonical_names

TEAM_COLUMNS = ["home_team", "away_team"]


def fixture_elements(responses: DataFrame) -> DataFrame:
    """One row per element of `response`, with its capture's identity.

    `element_no` is the element's 0-based position in its response.  An empty
    or NULL response gives no rows.
    """
    return responses.select(
        "response_id", "extract_date", "captured_at",
        F.posexplode("response").alias("element_no", "f"))


def flat_fixture_columns() -> list:
    """The nine silver fixture columns, read from an element column `f`."""
    return [
        F.col("f.fixture.id").alias("id"),
        F.col("f.fixture.date").alias("date"),
        F.col("f.league.id").alias("league_id"),
        F.col("f.teams.home.name").alias("home_team"),
        F.col("f.teams.away.name").alias("away_team"),
        F.col("f.score.halftime.home").alias("score_home_ht"),
        F.col("f.score.halftime.away").alias("score_away_ht"),
        F.col("f.score.fulltime.home").alias("score_home_ft"),
        F.col("f.score.fulltime.away").alias("score_away_ft"),
    ]


def silver_fixtures(responses: DataFrame, lookup: DataFrame) -> DataFrame:
    """Bronze fixture responses to silver: one row per fixture element.

    Recaptured or rescheduled fixtures repeat their id; names become canonical.
    """
    flat = responses.select(F.col("extract_date").alias("process_date"),
                            F.explode("response").alias("f"))
    flat = flat.select(*flat_fixture_columns(), "process_date")
    return canonical_names(flat, TEAM_COLUMNS, lookup)


VERSION_ORDER = ["captured_at", "response_id", "element_no"]


def fixture_versions(responses: DataFrame) -> DataFrame:
    """Every fixture element with a non-NULL id as a candidate current version.

    Columns: the silver fixture columns with raw names, status, season,
    captured_at, process_date, and the ordering keys response_id and
    element_no.  A later capture (captured_at, then response_id, then
    position in the response) wins.
    """
    elements = fixture_elements(responses).where(F.col("f.fixture.id").isNotNull())
    return elements.select(
        *flat_fixture_columns(),
        F.col("f.fixture.status").alias("status"),
        F.col("f.league.season").alias("season"),
        "captured_at",
        F.col("extract_date").alias("process_date"),
        "response_id", "element_no")


def latest_versions(versions: DataFrame) -> DataFrame:
    """Keep the latest version per fixture id.

    A `max_by` aggregation: partial aggregation shrinks the data before the
    shuffle, a fixture's captures are few, and the result does not depend on
    the order in which versions arrive, so merging is order-free and
    idempotent.
    """
    value = F.struct(*[F.col(c) for c in versions.columns])
    order = F.struct(*[F.col(c) for c in VERSION_ORDER])
    return (versions.groupBy(F.col("id").alias("_id")).agg(F.max_by(value, order).alias("v"))
            .select("v.*"))


CURRENT_COLUMNS = ["id", "date", "league_id", "home_team", "away_team", "score_home_ht", "score_away_ht",
                   "score_home_ft", "score_away_ft", "status", "season", "captured_at", "process_date"]


def current_fixtures(responses: DataFrame, lookup: DataFrame) -> DataFrame:
    """The current version of every fixture id, with canonical names.

    The version kept comes from the capture with the latest `captured_at`,
    ties going to the larger `response_id` and, within one response, to the
    later element.  NULL ids are dropped.
    """
    latest = latest_versions(fixture_versions(responses)).select(*CURRENT_COLUMNS)
    return canonical_names(latest, TEAM_COLUMNS, lookup)


def finished_fixtures(current: DataFrame) -> DataFrame:
    """Current fixtures that finished (`FT`) with both full-time scores."""
    return current.where((F.col("status") == "FT")
                         & F.col("score_home_ft").isNotNull()
                         & F.col("score_away_ft").isNotNull())
