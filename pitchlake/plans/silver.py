"""Silver tables built from the raw input tables.

Each query reads its inputs with declared schemas, builds the silver rows,
writes them to a fresh lake as one partition per process date (replacing only
those dates) and returns the table as read back from the lake.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.functions.names import alias_lookup
from pitchlake.operators import commentary as commentary_ops
from pitchlake.operators import fixtures as fixture_ops
from pitchlake.operators import odds as odds_ops
from pitchlake.session import fresh_folder
from pitchlake.sources.lake import Lake
from pitchlake.sources.tables import read_table

# DuckDB statements stating what the silver queries return, over views named
# after the input tables.  A LEFT JOIN against the deduplicated aliases maps
# each name column.
ALIASES_SQL = "(SELECT DISTINCT alias, canonical FROM team_aliases)"

SILVER_ODDS_SQL = f"""
SELECT coalesce(ah.canonical, o.home_team) AS home_team,
       coalesce(aa.canonical, o.away_team) AS away_team,
       o.odd_home, o.odd_draw, o.odd_away, o.extract_date AS process_date
FROM odds_rows o
LEFT JOIN {ALIASES_SQL} ah ON ah.alias = o.home_team
LEFT JOIN {ALIASES_SQL} aa ON aa.alias = o.away_team
"""

SILVER_FIXTURES_SQL = f"""
WITH e AS (SELECT extract_date, unnest(response) AS f FROM fixture_responses)
SELECT f.fixture.id AS id, f.fixture.date AS date, f.league.id AS league_id,
       coalesce(ah.canonical, f.teams.home.name) AS home_team,
       coalesce(aa.canonical, f.teams.away.name) AS away_team,
       f.score.halftime.home AS score_home_ht, f.score.halftime.away AS score_away_ht,
       f.score.fulltime.home AS score_home_ft, f.score.fulltime.away AS score_away_ft,
       extract_date AS process_date
FROM e
LEFT JOIN {ALIASES_SQL} ah ON ah.alias = f.teams.home.name
LEFT JOIN {ALIASES_SQL} aa ON aa.alias = f.teams.away.name
"""


def _lenient_int_sql(expr: str) -> str:
    trimmed = f"trim({expr})"
    return (f"CASE WHEN regexp_matches({trimmed}, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') "
            f"THEN TRY_CAST(regexp_replace(regexp_replace({trimmed}, '\\.[0-9]*$', ''), '^([+-]?)$', '\\10') AS INTEGER) END")


def _silver_commentary_sql(distinct: bool) -> str:
    entries = "SELECT DISTINCT process_date, id, name FROM t" if distinct else "SELECT * FROM t"
    return f"""
WITH m AS (SELECT extract_date AS process_date, unnest(matches) AS m FROM commentary_docs),
c AS (SELECT process_date, m.match_id AS match_id, unnest(m.comments) AS c FROM m),
t AS (SELECT extract_date AS process_date, unnest(teams, recursive := true) FROM commentary_docs),
e AS ({entries})
SELECT {_lenient_int_sql('c.match_id')} AS match_id,
       {_lenient_int_sql('c.c.minute')} AS minute,
       c.c.represent_min AS represent_min,
       {_lenient_int_sql('c.c.second')} AS second,
       coalesce(a.canonical, e.name) AS team_name,
       c.c.text AS text, c.process_date
FROM c
LEFT JOIN e ON e.process_date = c.process_date AND e.id = c.c.team
LEFT JOIN {ALIASES_SQL} a ON a.alias = e.name
"""


SILVER_COMMENTARY_SQL = _silver_commentary_sql(distinct=False)
SILVER_COMMENTARY_DISTINCT_TEAMS_SQL = _silver_commentary_sql(distinct=True)


def build_silver(spark: SparkSession, tables_dir: str, table: str,
                 distinct_teams: bool = False) -> DataFrame:
    """The silver rows of `table` (fixtures, odds or commentary) from the input tables."""
    lookup = alias_lookup(read_table(spark, tables_dir, "team_aliases"))
    if table == "fixtures":
        return fixture_ops.silver_fixtures(read_table(spark, tables_dir, "fixture_responses"), lookup)
    if table == "odds":
        return odds_ops.silver_odds(read_table(spark, tables_dir, "odds_rows"), lookup)
    if table == "commentary":
        return commentary_ops.silver_commentary(read_table(spark, tables_dir, "commentary_docs"), lookup,
                                                distinct_teams=distinct_teams)
    raise ValueError(f"unknown silver table {table!r}")


def source_dates(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """The run dates present in the input table that silver `table` is built from."""
    source = {"fixtures": "fixture_responses", "odds": "odds_rows", "commentary": "commentary_docs"}[table]
    return read_table(spark, tables_dir, source).select(F.col("extract_date").alias("process_date")).distinct()


def written_silver(spark: SparkSession, tables_dir: str, table: str,
                   distinct_teams: bool = False) -> DataFrame:
    """Build silver `table`, write it to a fresh lake and read it back."""
    lake = Lake(spark, fresh_folder(spark, f"silver-{table}"))
    lake.write_silver(build_silver(spark, tables_dir, table, distinct_teams), table,
                      dates=source_dates(spark, tables_dir, table))
    return lake.read_silver(table)


def silver_odds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver odds: teams and printed odds with canonical names, by run date."""
    return written_silver(spark, tables_dir, "odds")


def silver_fixtures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver fixtures: one row per fixture element with scores and canonical names."""
    return written_silver(spark, tables_dir, "fixtures")


def silver_commentary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver commentary: one row per comment and matching team entry of its run date."""
    return written_silver(spark, tables_dir, "commentary")


def silver_commentary_distinct_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver commentary where a team listed several times on a date counts once."""
    return written_silver(spark, tables_dir, "commentary", distinct_teams=True)
