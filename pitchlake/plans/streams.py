"""Streaming queries over the input tables.

Each query streams one or two input tables from `tables_dir` into a fresh lake
under the checkpoint folder, runs until everything available is processed,
restarts once from its checkpoint (which must add nothing), and returns the
resulting table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.plans.silver import ALIASES_SQL
from pitchlake.session import fresh_folder
from pitchlake.sources.lake import Lake
from pitchlake.sources.schemas import GOLD_MATCHES
from pitchlake.sources.tables import read_table
from pitchlake.streaming import alerts, closing
from pitchlake.streaming import jobs as stream_jobs

STREAM_CLOSING_ODDS_SQL = f"""
WITH e AS (SELECT response_id, captured_at, unnest(response) AS f, generate_subscripts(response, 1) AS i FROM fixture_responses),
r AS (SELECT f.fixture.id AS id, TRY_CAST(f.fixture.date AS TIMESTAMPTZ) AS kickoff, f.league.id AS league_id, f.league.season AS season,
             f.teams.home.name AS home, f.teams.away.name AS away, captured_at, response_id, i
      FROM e WHERE f.fixture.status = 'FT' AND f.fixture.id IS NOT NULL),
m AS (SELECT r.* FROM r WHERE captured_at > kickoff AND captured_at <= kickoff + INTERVAL 14 DAY
      QUALIFY row_number() OVER (PARTITION BY id, kickoff ORDER BY captured_at, response_id, i) = 1),
n AS (SELECT m.id, m.kickoff, league_id, season, coalesce(ah.canonical, home) AS home_team, coalesce(aa.canonical, away) AS away_team
      FROM m LEFT JOIN {ALIASES_SQL} ah ON ah.alias = home LEFT JOIN {ALIASES_SQL} aa ON aa.alias = away),
k AS (SELECT DISTINCT o.* REPLACE (coalesce(ah.canonical, o.home_team) AS home_team, coalesce(aa.canonical, o.away_team) AS away_team)
      FROM odds_captures o LEFT JOIN {ALIASES_SQL} ah ON ah.alias = o.home_team LEFT JOIN {ALIASES_SQL} aa ON aa.alias = o.away_team
      WHERE captured_at < o.kickoff AND regexp_matches(odd_home, '^[0-9]+(\\.[0-9]+)?$') AND regexp_matches(odd_draw, '^[0-9]+(\\.[0-9]+)?$')
        AND regexp_matches(odd_away, '^[0-9]+(\\.[0-9]+)?$') AND least(odd_home::DOUBLE, odd_draw::DOUBLE, odd_away::DOUBLE) > 0)
SELECT n.id, n.kickoff, any_value(league_id), any_value(season), any_value(n.home_team), any_value(n.away_team), count(k.game_id),
       arg_max(odd_home, (k.captured_at, game_id)), arg_max(odd_draw, (k.captured_at, game_id)), arg_max(odd_away, (k.captured_at, game_id))
FROM n LEFT JOIN k ON k.league = league_id AND k.kickoff = n.kickoff AND k.home_team = n.home_team AND k.away_team = n.away_team
GROUP BY n.id, n.kickoff
"""


def _twice(run) -> None:
    """Run a stream, then restart it from the same checkpoint."""
    run()
    run()


def stream_land_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land captured payloads as they arrive; newer runs replace a day's capture."""
    lake = Lake(spark, fresh_folder(spark, "lake"))
    checkpoint = fresh_folder(spark, "stream-land")
    _twice(lambda: stream_jobs.stream_land(stream_jobs.read_stream(spark, tables_dir, "captured_payloads"),
                                           lake, checkpoint))
    return stream_jobs.landed(lake)


def _silver(spark: SparkSession, tables_dir: str, table: str, source: str) -> DataFrame:
    lake = Lake(spark, fresh_folder(spark, "lake"))
    checkpoint = fresh_folder(spark, f"stream-{table}")
    aliases = read_table(spark, tables_dir, "team_aliases")
    _twice(lambda: stream_jobs.stream_silver(stream_jobs.read_stream(spark, tables_dir, source), lake, table,
                                             aliases, checkpoint))
    return lake.read_silver(table)


def stream_silver_odds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver odds appended continuously by run date."""
    return _silver(spark, tables_dir, "odds", "odds_rows")


def stream_silver_fixtures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver fixtures flattened continuously as captures arrive."""
    return _silver(spark, tables_dir, "fixtures", "fixture_responses")


def stream_fixture_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current version of every fixture, maintained from a stream of captures."""
    from pitchlake.plans.jobs import read_current
    lake = Lake(spark, fresh_folder(spark, "lake"))
    checkpoint = fresh_folder(spark, "stream-current")
    _twice(lambda: stream_jobs.stream_fixture_updates(
        stream_jobs.read_stream(spark, tables_dir, "fixture_responses"), lake, checkpoint))
    return read_current(lake, read_table(spark, tables_dir, "team_aliases"))


def stream_gold_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched fixture and odds pairs emitted as either side arrives."""
    lake = Lake(spark, fresh_folder(spark, "lake"))
    checkpoint = fresh_folder(spark, "stream-gold")
    aliases = read_table(spark, tables_dir, "team_aliases")
    _twice(lambda: stream_jobs.stream_gold(
        stream_jobs.read_stream(spark, tables_dir, "fixture_responses"),
        stream_jobs.read_stream(spark, tables_dir, "odds_rows"), aliases, lake, checkpoint))
    return spark.read.format(lake.fmt).load(lake.gold_path("matches_stream"))


def stream_commentary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver commentary rebuilt run date by run date as documents arrive."""
    lake = Lake(spark, fresh_folder(spark, "lake"))
    checkpoint = fresh_folder(spark, "stream-commentary")
    aliases = read_table(spark, tables_dir, "team_aliases")
    _twice(lambda: stream_jobs.stream_commentary(
        stream_jobs.read_stream(spark, tables_dir, "commentary_docs"), lake, aliases, checkpoint))
    return lake.read_silver("commentary")


def shared_silver_lake(spark: SparkSession, tables_dir: str, daily_from: str = "2022-05-01", daily_to: str = "2022-07-01") -> DataFrame:
    """Gold from one lake that streams and daily jobs fill in turns.

    Streams take the run dates before `daily_from`, daily jobs those up to before
    `daily_to`, and the restarted streams the rest.  A daily job also replaces the last date that
    was streamed first; restarting the streams once more changes nothing.
    """
    from pitchlake.plans.jobs import rebuild_gold, transform_days
    lake, arrivals = Lake(spark, fresh_folder(spark, "lake")), fresh_folder(spark, "arrivals")
    checkpoints = fresh_folder(spark, "stream-shared")
    aliases = read_table(spark, tables_dir, "team_aliases")
    sources = {"fixtures": "fixture_responses", "odds": "odds_rows"}
    inputs = {table: read_table(spark, tables_dir, source) for table, source in sources.items()}
    day, first, last = F.col("extract_date"), dt.date.fromisoformat(daily_from), dt.date.fromisoformat(daily_to)

    def stream(arriving: Column | None = None) -> None:
        for table, source in sources.items():
            if arriving is not None:
                inputs[table].where(arriving).write.mode("append").parquet(f"{arrivals}/{source}.parquet")
            stream_jobs.stream_silver(stream_jobs.read_stream(spark, arrivals, source), lake, table, aliases, f"{checkpoints}/{table}")

    def daily(days: list[dt.date]) -> None:
        if days:
            transform_days(lake, inputs["fixtures"], inputs["odds"], aliases, days)

    days = sorted(r["extract_date"] for r in inputs["fixtures"].select(day).union(inputs["odds"].select(day)).distinct().collect())
    stream(day < F.lit(first))
    daily([d for d in days if first <= d < last])
    stream(day >= F.lit(last))
    daily([d for d in days if d < first][-1:])
    stream()
    rebuild_gold(lake)
    return lake.read_gold(GOLD_MATCHES)


def missing_payload_alerts(spark: SparkSession, tables_dir: str, start: str = "2022-04-10") -> DataFrame:
    """Sources that sent nothing for a run date before it ended, and when something came after all."""
    lake, checkpoint = Lake(spark, fresh_folder(spark, "lake")), fresh_folder(spark, "stream-alerts")
    _twice(lambda: alerts.watch_payloads(
        stream_jobs.read_stream(spark, tables_dir, "captured_payloads"), lake, dt.date.fromisoformat(start), checkpoint))
    return alerts.read_alerts(lake)


def stream_closing_odds(spark: SparkSession, tables_dir: str, parts: int = 3) -> DataFrame:
    """Every finished match with its closing odds, found while odds and results stream in.

    Both tables arrive in `parts` pieces in the order of their captures, the results one
    piece ahead, and the stream is restarted for each piece and once more at the end.
    """
    folder, arrivals = fresh_folder(spark, "stream-closing"), fresh_folder(spark, "arrivals")
    inputs = {source: read_table(spark, tables_dir, source) for source in ("odds_captures", "fixture_responses")}
    at = F.unix_micros("captured_at")
    low, high = inputs["odds_captures"].agg(F.min(at), F.max(at)).first()
    part = F.greatest(F.least(F.floor((at - (low or 0)) * parts / ((high or 0) - (low or 0) + 1)), F.lit(parts - 1)), F.lit(0))

    def arrive(source: str, pieces: list[int]) -> None:
        inputs[source].where(part.isin(pieces)).write.mode("append").parquet(f"{arrivals}/{source}.parquet")

    for i in range(parts):
        arrive("odds_captures", [i])
        arrive("fixture_responses", [0, 1] if i == 0 else [i + 1])
        _twice(lambda: closing.stream_closing(
            *[stream_jobs.read_stream(spark, arrivals, source) for source in inputs], read_table(spark, tables_dir, "team_aliases"), folder))
    return closing.read_closing(spark, folder)
