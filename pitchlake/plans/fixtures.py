"""Queries over fixture captures: current versions, selections and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchlake.functions.dates import kickoff_instant, local_date, run_date_for_match, written_date
from pitchlake.functions.names import alias_lookup, canonical_names
from pitchlake.operators.fixtures import (
    TEAM_COLUMNS, VERSION_ORDER, current_fixtures, finished_fixtures, fixture_elements, fixture_versions, flat_fixture_columns)
from pitchlake.plans.silver import ALIASES_SQL, SILVER_ODDS_SQL, build_silver
from pitchlake.sources.tables import read_table

# Current version of each fixture id, in DuckDB: elements ranked by capture
# time, then response id, then position in the response.
def current_fixtures_sql(capture_filter: str = "TRUE") -> str:
    """Current fixtures in DuckDB, over captures passing `capture_filter`."""
    return f"""
WITH e AS (
  SELECT response_id, extract_date, captured_at,
         unnest(response) AS f, unnest(range(len(response))) AS element_no
  FROM fixture_responses WHERE {capture_filter}),
r AS (
  SELECT *, row_number() OVER (PARTITION BY f.fixture.id
                               ORDER BY captured_at DESC, response_id DESC, element_no DESC) AS rn
  FROM e WHERE f.fixture.id IS NOT NULL)
SELECT f.fixture.id AS id, f.fixture.date AS date, f.league.id AS league_id,
       coalesce(ah.canonical, f.teams.home.name) AS home_team,
       coalesce(aa.canonical, f.teams.away.name) AS away_team,
       f.score.halftime.home AS score_home_ht, f.score.halftime.away AS score_away_ht,
       f.score.fulltime.home AS score_home_ft, f.score.fulltime.away AS score_away_ft,
       f.fixture.status AS status, f.league.season AS season, captured_at,
       extract_date AS process_date
FROM r
LEFT JOIN {ALIASES_SQL} ah ON ah.alias = f.teams.home.name
LEFT JOIN {ALIASES_SQL} aa ON aa.alias = f.teams.away.name
WHERE rn = 1
"""


CURRENT_FIXTURES_SQL = current_fixtures_sql()

LATE_FIXTURES_SQL = """
WITH e AS (SELECT response_id, extract_date, unnest(response) AS f FROM fixture_responses),
d AS (SELECT response_id, extract_date, f.fixture.id AS fixture_id,
             TRY_CAST(strptime(substr(f.fixture.date, 1, 10), '%Y-%m-%d') AS DATE) AS match_date
      FROM e)
SELECT response_id, fixture_id, match_date, extract_date,
       CAST(extract_date - match_date AS INTEGER) AS days_late
FROM d WHERE match_date IS NOT NULL AND extract_date - match_date > 1
"""

FILTER_FIXTURES_SQL = """
WITH e AS (SELECT extract_date, unnest(response) AS f FROM fixture_responses),
t AS (SELECT *, CAST(timezone('America/Sao_Paulo', TRY_CAST(f.fixture.date AS TIMESTAMPTZ)) AS DATE) AS day FROM e)
SELECT f.fixture.id AS id, f.fixture.date AS date, f.league.id AS league_id,
       f.teams.home.name AS home_team, f.teams.away.name AS away_team,
       f.score.halftime.home AS score_home_ht, f.score.halftime.away AS score_away_ht,
       f.score.fulltime.home AS score_home_ft, f.score.fulltime.away AS score_away_ft,
       f.league.season AS season, extract_date AS process_date
FROM t WHERE f.league.id = 71 AND f.league.season = 2022 AND day BETWEEN DATE '2022-04-01' AND DATE '2022-06-15'
"""

FIXTURE_CAPTURE_CONFLICTS_SQL = """
WITH e AS (SELECT captured_at, unnest(response) AS f FROM fixture_responses)
SELECT f.fixture.id AS fixture_id, count(*) AS captures,
       count(DISTINCT (f.fixture.date, f.fixture.status, f.teams.home.name, f.teams.away.name,
                       f.score.halftime.home, f.score.halftime.away,
                       f.score.fulltime.home, f.score.fulltime.away)) AS versions,
       min(captured_at) AS first_captured_at, max(captured_at) AS last_captured_at
FROM e WHERE f.fixture.id IS NOT NULL
GROUP BY 1 HAVING versions >= 2
"""

_VERSION = "date, league_id, season, status, home_team, away_team, score_home_ht, score_away_ht, score_home_ft, score_away_ft"

FIXTURE_HISTORY_SQL = f"""
WITH e AS (SELECT response_id, captured_at, unnest(response) AS f, unnest(range(len(response))) AS element_no FROM fixture_responses),
c AS (SELECT response_id, captured_at, element_no, f.fixture.id AS id, f.fixture.date AS date, f.league.id AS league_id,
             f.league.season AS season, f.fixture.status AS status,
             coalesce(ah.canonical, f.teams.home.name) AS home_team, coalesce(aa.canonical, f.teams.away.name) AS away_team,
             f.score.halftime.home AS score_home_ht, f.score.halftime.away AS score_away_ht,
             f.score.fulltime.home AS score_home_ft, f.score.fulltime.away AS score_away_ft
      FROM e LEFT JOIN {ALIASES_SQL} ah ON ah.alias = f.teams.home.name
      LEFT JOIN {ALIASES_SQL} aa ON aa.alias = f.teams.away.name WHERE f.fixture.id IS NOT NULL),
p AS (SELECT *, lag(row({_VERSION})) OVER w AS before, row({_VERSION}) AS now
      FROM c WINDOW w AS (PARTITION BY id ORDER BY captured_at, response_id, element_no))
SELECT id, CAST(row_number() OVER w AS INTEGER) AS version, captured_at AS valid_from, lead(captured_at) OVER w AS valid_to, {_VERSION}
FROM p WHERE before IS DISTINCT FROM now
WINDOW w AS (PARTITION BY id ORDER BY captured_at, response_id, element_no)
"""

RUN_COVERAGE_SQL = f"""
WITH e AS (SELECT extract_date, unnest(response) AS f FROM fixture_responses),
d AS (SELECT extract_date, f.league.id AS league_id, f.fixture.id AS id,
             CAST(timezone('America/Sao_Paulo', TRY_CAST(f.fixture.date AS TIMESTAMPTZ)) AS DATE) + 1 AS run_date,
             coalesce(ah.canonical, f.teams.home.name) AS home_team, coalesce(aa.canonical, f.teams.away.name) AS away_team
      FROM e LEFT JOIN {ALIASES_SQL} ah ON ah.alias = f.teams.home.name
      LEFT JOIN {ALIASES_SQL} aa ON aa.alias = f.teams.away.name WHERE f.fixture.id IS NOT NULL),
m AS (SELECT run_date, league_id, id, min(extract_date) <= run_date AS on_time,
             bool_or(EXISTS (SELECT 1 FROM ({SILVER_ODDS_SQL}) o WHERE o.process_date = d.run_date
                             AND o.home_team = d.home_team AND o.away_team = d.away_team)) AS priced
      FROM d WHERE run_date IS NOT NULL GROUP BY 1, 2, 3)
SELECT run_date, league_id, count(*) AS due, count(*) FILTER (WHERE on_time) AS on_time,
       count(*) FILTER (WHERE NOT on_time) AS late, count(*) FILTER (WHERE priced) AS with_odds
FROM m GROUP BY 1, 2
"""

SHORT_REST_MATCHES_SQL = f"""
WITH f AS (SELECT id, home_team, away_team, TRY_CAST(date AS TIMESTAMPTZ) AS kickoff FROM ({CURRENT_FIXTURES_SQL})
           WHERE status = 'FT' AND score_home_ft IS NOT NULL AND score_away_ft IS NOT NULL),
t AS (SELECT home_team AS team, id, kickoff FROM f UNION SELECT away_team, id, kickoff FROM f)
SELECT a.team, a.id, b.id, a.kickoff, b.kickoff, epoch_us(b.kickoff) / 3.6e9 - epoch_us(a.kickoff) / 3.6e9
FROM t a JOIN t b ON a.team = b.team AND (a.kickoff, a.id) < (b.kickoff, b.id) AND b.kickoff <= a.kickoff + INTERVAL 72 HOUR
"""


def current(spark: SparkSession, tables_dir: str) -> DataFrame:
    lookup = alias_lookup(read_table(spark, tables_dir, "team_aliases"))
    return current_fixtures(read_table(spark, tables_dir, "fixture_responses"), lookup)


def filter_fixtures(spark: SparkSession, tables_dir: str, league: int = 71, season: int = 2022,
                    time_zone: str = "America/Sao_Paulo", start: str = "2022-04-01",
                    end: str = "2022-06-15") -> DataFrame:
    """Fixtures of one league and season whose kickoff falls in a local date range.

    The kickoff text is read with its own offset and its calendar date taken in
    `time_zone`; names stay as captured.  The league and season filters apply
    to exploded elements, after the scan.
    """
    elements = fixture_elements(read_table(spark, tables_dir, "fixture_responses"))
    day = local_date(kickoff_instant(F.col("f.fixture.date")), time_zone)
    picked = elements.where((F.col("f.league.id") == league) & (F.col("f.league.season") == season)
                            & day.between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))
    return picked.select(*flat_fixture_columns(), F.col("f.league.season").alias("season"),
                         F.col("extract_date").alias("process_date"))


def late_fixtures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixtures filed more than a day after the match day written in their kickoff."""
    elements = fixture_elements(read_table(spark, tables_dir, "fixture_responses"))
    dated = elements.select("response_id", F.col("f.fixture.id").alias("fixture_id"),
                            written_date(F.col("f.fixture.date")).alias("match_date"), "extract_date")
    late = F.datediff("extract_date", "match_date")
    return (dated.where(F.col("extract_date") > run_date_for_match(F.col("match_date")))
            .select("response_id", "fixture_id", "match_date", "extract_date",
                    late.cast("int").alias("days_late")))


def fixture_capture_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixture ids whose captures disagree (corrected scores, reschedules)."""
    elements = fixture_elements(read_table(spark, tables_dir, "fixture_responses"))
    version = F.struct(F.col("f.fixture.date"), F.col("f.fixture.status"), F.col("f.teams.home.name"),
                       F.col("f.teams.away.name"), F.col("f.score.halftime.home"),
                       F.col("f.score.halftime.away"), F.col("f.score.fulltime.home"),
                       F.col("f.score.fulltime.away"))
    rows = elements.where(F.col("f.fixture.id").isNotNull()).select(
        F.col("f.fixture.id").alias("fixture_id"), "captured_at",
        version.alias("v"))
    # Versions are counted per fixture from (fixture, version) groups, so the
    # exact distinct count is a two-level aggregation with partial merging.
    per_version = rows.groupBy("fixture_id", "v").agg(
        F.count(F.lit(1)).alias("n"), F.min("captured_at").alias("first"), F.max("captured_at").alias("last"))
    return (per_version.groupBy("fixture_id").agg(
                F.sum("n").alias("captures"), F.count(F.lit(1)).alias("versions"),
                F.min("first").alias("first_captured_at"), F.max("last").alias("last_captured_at"))
            .where(F.col("versions") >= 2))


def merge_fixture_updates_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current version of every fixture (see `current_fixtures`)."""
    return current(spark, tables_dir)


def fixture_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each fixture, with the time from and to which it was the current one.

    A capture that repeats the version before it adds none; one that returns to
    earlier values does.  The last version of a fixture is its current one.
    """
    lookup = alias_lookup(read_table(spark, tables_dir, "team_aliases"))
    captures = canonical_names(fixture_versions(read_table(spark, tables_dir, "fixture_responses")), TEAM_COLUMNS, lookup)
    values = ["date", "league_id", "season", "status", *TEAM_COLUMNS, "score_home_ht", "score_away_ht", "score_home_ft", "score_away_ft"]
    in_order = Window.partitionBy("id").orderBy(*VERSION_ORDER)
    version = F.struct(*values)
    changed = captures.withColumn("before", F.lag(version).over(in_order)).where(~F.col("before").eqNullSafe(version))
    return changed.select("id", F.row_number().over(in_order).alias("version"), F.col("captured_at").alias("valid_from"),
                          F.lead("captured_at").over(in_order).alias("valid_to"), *values)


def run_coverage(spark: SparkSession, tables_dir: str, time_zone: str = "America/Sao_Paulo") -> DataFrame:
    """Per run date and league: matches due, filed on time, filed late, and those with odds.

    The run of a date is due to file the matches played the day before, by the
    calendar of `time_zone`.
    """
    lookup = alias_lookup(read_table(spark, tables_dir, "team_aliases"))
    elements = fixture_elements(read_table(spark, tables_dir, "fixture_responses")).where("f.fixture.id is not null")
    run_date = run_date_for_match(local_date(kickoff_instant(F.col("f.fixture.date")), time_zone))
    filed = elements.select(run_date.alias("run_date"), F.col("f.league.id").alias("league_id"), F.col("f.fixture.id").alias("id"),
                            F.col("f.teams.home.name").alias("home_team"), F.col("f.teams.away.name").alias("away_team"), "extract_date")
    filed = canonical_names(filed.where("run_date is not null"), TEAM_COLUMNS, lookup).groupBy(
        "run_date", "league_id", "id", *TEAM_COLUMNS).agg(F.min("extract_date").alias("first"))
    odds = build_silver(spark, tables_dir, "odds").select(
        F.col("process_date").alias("run_date"), *TEAM_COLUMNS).distinct().withColumn("priced", F.lit(True))
    matches = filed.join(odds, ["run_date", *TEAM_COLUMNS], "left").groupBy("run_date", "league_id", "id").agg(
        F.min("first").alias("first"), F.max("priced").alias("priced"))
    on_time = F.col("first") <= F.col("run_date")
    return matches.groupBy("run_date", "league_id").agg(
        F.count(F.lit(1)).alias("due"), F.count(F.when(on_time, 1)).alias("on_time"),
        F.count(F.when(~on_time, 1)).alias("late"), F.count("priced").alias("with_odds"))


def short_rest_matches(spark: SparkSession, tables_dir: str, hours: int = 72) -> DataFrame:
    """Pairs of a team's finished matches that kicked off within `hours` of each other, across leagues.

    Time is cut into buckets of that length.  The later match of a pair lies in the bucket of the
    earlier one or in the next, so matches are compared with near ones only.
    """
    length = hours * 3600 * 1_000_000
    played = finished_fixtures(current(spark, tables_dir)).select(
        "id", kickoff_instant(F.col("date")).alias("kickoff"), F.explode(F.array(*TEAM_COLUMNS)).alias("team"))
    played = played.where("kickoff is not null and team is not null").distinct()
    bucket = F.floor(F.unix_micros("kickoff") / length)
    first = played.select("team", F.col("id").alias("first_id"), F.col("kickoff").alias("first_kickoff"),
                          F.explode(F.array(bucket, bucket + 1)).alias("bucket"))
    second = played.select("team", F.col("id").alias("second_id"), F.col("kickoff").alias("second_kickoff"), bucket.alias("bucket"))
    apart = F.unix_micros("second_kickoff") - F.unix_micros("first_kickoff")
    later = (apart > 0) | ((apart == 0) & (F.col("second_id") > F.col("first_id")))
    return first.join(second, ["team", "bucket"]).where(later & (apart <= length)).select(
        "team", "first_id", "second_id", "first_kickoff", "second_kickoff", (apart / 3.6e9).alias("hours"))
