"""Audits of the daily loads: counts, spellings, repeats and unmatched ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchlake.functions.dates import kickoff_instant
from pitchlake.functions.names import alias_lookup, canonical_names, folded_name
from pitchlake.operators import commentary as commentary_ops
from pitchlake.operators.fixtures import fixture_elements
from pitchlake.plans.fixtures import CURRENT_FIXTURES_SQL, current
from pitchlake.plans.pages import page_odds_canonical
from pitchlake.plans.silver import ALIASES_SQL, SILVER_COMMENTARY_SQL, build_silver
from pitchlake.session import fresh_folder
from pitchlake.sources.lake import Lake
from pitchlake.sources.tables import read_table

ALIASES_BY_SCHEDULE_SQL = f"""
WITH e AS (SELECT unnest(response) AS f FROM fixture_responses),
f AS (SELECT f.fixture.id AS id, f.league.id AS league, TRY_CAST(f.fixture.date AS TIMESTAMPTZ) AS kickoff,
             coalesce(ah.canonical, f.teams.home.name) AS home, coalesce(aa.canonical, f.teams.away.name) AS away
      FROM e LEFT JOIN {ALIASES_SQL} ah ON ah.alias = f.teams.home.name LEFT JOIN {ALIASES_SQL} aa ON aa.alias = f.teams.away.name),
o AS (SELECT league, kickoff, coalesce(ah.canonical, home_team) AS home, coalesce(aa.canonical, away_team) AS away
      FROM odds_captures LEFT JOIN {ALIASES_SQL} ah ON ah.alias = home_team LEFT JOIN {ALIASES_SQL} aa ON aa.alias = away_team),
fn AS (SELECT home AS name FROM f UNION SELECT away FROM f), ofn AS (SELECT home AS name FROM o UNION SELECT away FROM o),
p AS (SELECT o.home AS spelling, f.home AS team, f.id FROM f JOIN o ON f.league = o.league AND f.kickoff = o.kickoff AND f.away = o.away
      UNION SELECT o.away, f.away, f.id FROM f JOIN o ON f.league = o.league AND f.kickoff = o.kickoff AND f.home = o.home),
n AS (SELECT spelling, team, count(DISTINCT id) AS shared FROM p
      WHERE spelling NOT IN (SELECT name FROM fn WHERE name IS NOT NULL) AND team NOT IN (SELECT name FROM ofn WHERE name IS NOT NULL)
      GROUP BY 1, 2)
SELECT * FROM n WHERE shared >= 2 AND NOT EXISTS (
  SELECT 1 FROM n m WHERE m.shared >= n.shared AND (m.spelling = n.spelling) <> (m.team = n.team))
"""

DAILY_COUNTS_SQL = """
WITH f AS (SELECT extract_date, count(*) AS responses, sum(coalesce(len(response), 0)) AS fixtures
           FROM fixture_responses GROUP BY 1),
o AS (SELECT extract_date, count(*) AS odds FROM odds_rows GROUP BY 1),
c AS (SELECT extract_date, count(*) AS documents,
             sum(coalesce(list_sum(list_transform(matches, lambda m: coalesce(len(m.comments), 0))), 0)) AS comments
      FROM commentary_docs GROUP BY 1),
d AS (SELECT extract_date FROM f UNION SELECT extract_date FROM o UNION SELECT extract_date FROM c)
SELECT d.extract_date, coalesce(responses, 0) AS responses, CAST(coalesce(fixtures, 0) AS BIGINT) AS fixtures,
       coalesce(odds, 0) AS odds, coalesce(documents, 0) AS documents,
       CAST(coalesce(comments, 0) AS BIGINT) AS comments
FROM d LEFT JOIN f USING (extract_date) LEFT JOIN o USING (extract_date) LEFT JOIN c USING (extract_date)
"""

DEDUPE_ODDS_ROWS_SQL = """
SELECT extract_date, home_team, away_team, odd_home, odd_draw, odd_away,
       min(captured_at) AS captured_at, count(*) AS copies
FROM odds_rows GROUP BY ALL
"""

COMMENTARY_UNKNOWN_TEAMS_SQL = """
WITH m AS (SELECT extract_date, unnest(matches) AS m FROM commentary_docs),
c AS (SELECT extract_date, unnest(m.comments).team AS team FROM m),
t AS (SELECT DISTINCT extract_date, unnest(teams).id AS id FROM commentary_docs)
SELECT extract_date, team, count(*) AS comments FROM c
WHERE team IS NOT NULL AND NOT EXISTS (SELECT 1 FROM t WHERE t.extract_date = c.extract_date AND t.id = c.team)
GROUP BY 1, 2
"""

COMMENTARY_FIXTURE_LINK_SQL = f"""
WITH s AS ({SILVER_COMMENTARY_SQL}), c AS ({CURRENT_FIXTURES_SQL})
SELECT s.*, c.date AS kickoff, c.home_team, c.away_team
FROM s JOIN c ON s.match_id = c.id
"""

TEAM_SPELLING_REPORT_SQL = f"""
WITH f AS (SELECT unnest(response) AS f FROM fixture_responses),
s AS (
  SELECT 'fixtures' AS source, f.teams.home.name AS spelling FROM f
  UNION ALL SELECT 'fixtures', f.teams.away.name FROM f
  UNION ALL SELECT 'odds', home_team FROM odds_rows
  UNION ALL SELECT 'odds', away_team FROM odds_rows
  UNION ALL SELECT 'commentary', unnest(teams).name FROM commentary_docs),
n AS (SELECT source, spelling, count(*) AS occurrences FROM s WHERE spelling IS NOT NULL GROUP BY 1, 2)
SELECT n.source, n.spelling, coalesce(a.canonical, n.spelling) AS canonical,
       a.alias IS NOT NULL AS is_alias, n.occurrences
FROM n LEFT JOIN {ALIASES_SQL} a ON a.alias = n.spelling
"""

ALIAS_SUGGESTIONS_SQL = f"""
WITH e AS (SELECT unnest(response) AS f FROM fixture_responses),
fr AS (SELECT f.teams.home.name AS name FROM e UNION ALL SELECT f.teams.away.name FROM e),
fn AS (SELECT DISTINCT coalesce(a.canonical, fr.name) AS name FROM fr LEFT JOIN {ALIASES_SQL} a ON a.alias = fr.name
       WHERE fr.name IS NOT NULL),
orw AS (SELECT home_team AS name FROM odds_rows UNION ALL SELECT away_team FROM odds_rows),
onm AS (SELECT coalesce(a.canonical, orw.name) AS name, count(*) AS occurrences
        FROM orw LEFT JOIN {ALIASES_SQL} a ON a.alias = orw.name WHERE orw.name IS NOT NULL GROUP BY 1),
sp AS (SELECT * FROM onm WHERE name NOT IN (SELECT name FROM fn)),
sg AS (SELECT name FROM fn WHERE name NOT IN (SELECT name FROM onm)),
fold AS (SELECT name,
           regexp_replace(trim(regexp_replace(trim(strip_accents(lower(name))), '\\.+$', '')), ' {{2,}}', ' ', 'g') AS k
         FROM (SELECT name FROM sp UNION SELECT name FROM sg))
SELECT sp.name AS spelling, sg.name AS suggestion, sp.occurrences
FROM sp JOIN fold a ON a.name = sp.name JOIN fold b ON b.k = a.k JOIN sg ON sg.name = b.name
"""

MATCH_TIMELINE_SQL = """
WITH m AS (SELECT doc_id, unnest(matches) AS m, unnest(range(len(matches))) AS match_index
           FROM commentary_docs),
c AS (SELECT doc_id, match_index, m.match_id AS match_id, unnest(m.comments) AS c,
             unnest(range(len(m.comments))) AS pos FROM m),
k AS (SELECT *, trim(c.minute) AS mt, trim(c.second) AS st FROM c),
p AS (SELECT doc_id, match_index, match_id, pos, c.text AS text,
        CASE WHEN regexp_matches(mt, '^[0-9]+(\\+[0-9]+)?$')
             THEN TRY_CAST(regexp_extract(mt, '^([0-9]+)', 1) AS INTEGER) END AS base_minute,
        CASE WHEN regexp_matches(mt, '^[0-9]+$') THEN 0
             WHEN regexp_matches(mt, '^[0-9]+\\+[0-9]+$')
             THEN TRY_CAST(regexp_extract(mt, '\\+([0-9]+)$', 1) AS INTEGER) END AS extra_minute,
        CASE WHEN regexp_matches(st, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$')
             THEN TRY_CAST(regexp_replace(regexp_replace(st, '\\.[0-9]*$', ''), '^([+-]?)$', '\\10') AS INTEGER)
        END AS second
      FROM k)
SELECT doc_id, CAST(match_index AS INTEGER) AS match_index,
       CAST(row_number() OVER (PARTITION BY doc_id, match_index
            ORDER BY base_minute NULLS LAST, extra_minute NULLS LAST, second NULLS LAST, pos) AS INTEGER) AS seq,
       match_id, base_minute, extra_minute, second, text
FROM p
"""


def daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run date's bronze input per source: responses, fixtures, odds, documents, comments."""
    fixtures = (read_table(spark, tables_dir, "fixture_responses")
                .groupBy("extract_date").agg(F.count(F.lit(1)).alias("responses"),
                                             F.sum(F.greatest(F.size("response"), F.lit(0))).alias("fixtures")))
    odds = read_table(spark, tables_dir, "odds_rows").groupBy("extract_date").agg(F.count(F.lit(1)).alias("odds"))
    docs = (read_table(spark, tables_dir, "commentary_docs")
            .select("extract_date", F.aggregate(F.transform("matches", lambda m: F.greatest(F.size(m["comments"]), F.lit(0))),
                                                F.lit(0).cast("bigint"), lambda acc, n: acc + n).alias("n"))
            .groupBy("extract_date").agg(F.count(F.lit(1)).alias("documents"),
                                         F.sum(F.coalesce("n", F.lit(0))).alias("comments")))
    joined = fixtures.join(odds, "extract_date", "full").join(docs, "extract_date", "full")
    return joined.select("extract_date", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                           for c in ("responses", "fixtures", "odds", "documents", "comments")])


def dedupe_odds_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scraped odds with exact repeats folded into one row and a copy count."""
    keys = ["extract_date", "home_team", "away_team", "odd_home", "odd_draw", "odd_away"]
    return (read_table(spark, tables_dir, "odds_rows").groupBy(*keys)
            .agg(F.min("captured_at").alias("captured_at"), F.count(F.lit(1)).alias("copies")))


def commentary_unknown_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comment team ids that no team entry of the same run date names."""
    docs = read_table(spark, tables_dir, "commentary_docs")
    known = (commentary_ops.team_entries(docs).where(F.col("id").isNotNull())
             .select("process_date", F.col("id").alias("team")).distinct())
    comments = commentary_ops.comments(docs).where(F.col("team").isNotNull())
    # Counting per (date, team) first keeps the anti-join small.
    counted = comments.groupBy("process_date", "team").agg(F.count(F.lit(1)).alias("comments"))
    return (counted.join(known, ["process_date", "team"], "left_anti")
            .select(F.col("process_date").alias("extract_date"), "team", "comments"))


def commentary_fixture_link(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver comments with their fixture's current kickoff and teams."""
    comments = build_silver(spark, tables_dir, "commentary")
    fixtures = current(spark, tables_dir).select(
        F.col("id").alias("fixture_id"), F.col("date").alias("kickoff"), "home_team", "away_team")
    return (comments.join(fixtures, comments["match_id"] == fixtures["fixture_id"], "inner")
            .select(*comments.columns, "kickoff", "home_team", "away_team"))


def match_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each match's raw comments ordered into a timeline, stoppage time kept."""
    return commentary_ops.match_timeline(read_table(spark, tables_dir, "commentary_docs"))


def _raw_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(source, spelling) for every team name slot or entry of the three sources."""
    elements = fixture_elements(read_table(spark, tables_dir, "fixture_responses"))
    fixtures = elements.select(F.lit("fixtures").alias("source"),
                               F.explode(F.array("f.teams.home.name", "f.teams.away.name")).alias("spelling"))
    odds = read_table(spark, tables_dir, "odds_rows").select(
        F.lit("odds").alias("source"), F.explode(F.array("home_team", "away_team")).alias("spelling"))
    commentary = commentary_ops.team_entries(read_table(spark, tables_dir, "commentary_docs")).select(
        F.lit("commentary").alias("source"), F.col("name").alias("spelling"))
    return fixtures.unionByName(odds).unionByName(commentary).where(F.col("spelling").isNotNull())


def team_spelling_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every spelling each source uses, its canonical name, and how often it occurs."""
    aliases = read_table(spark, tables_dir, "team_aliases")
    lookup = alias_lookup(aliases)
    counted = (_raw_spellings(spark, tables_dir).groupBy("source", "spelling")
               .agg(F.count(F.lit(1)).alias("occurrences")))
    mapped = counted.withColumn("canonical", F.col("spelling"))
    mapped = canonical_names(mapped, ["canonical"], lookup)
    flagged = mapped.join(lookup.select(F.col("alias").alias("spelling"), F.lit(True).alias("is_alias")),
                          "spelling", "left")
    return flagged.select("source", "spelling", "canonical",
                          F.coalesce("is_alias", F.lit(False)).alias("is_alias"), "occurrences")


def alias_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Odds spellings that name no fixture team but match one after folding
    case, accents, trailing dots and spaces: candidates for new aliases."""
    lookup = alias_lookup(read_table(spark, tables_dir, "team_aliases"))
    elements = fixture_elements(read_table(spark, tables_dir, "fixture_responses"))
    fixture_names = canonical_names(
        elements.select(F.explode(F.array("f.teams.home.name", "f.teams.away.name")).alias("name")),
        ["name"], lookup).where(F.col("name").isNotNull()).distinct()
    odds_slots = canonical_names(
        read_table(spark, tables_dir, "odds_rows").select(
            F.explode(F.array("home_team", "away_team")).alias("name")),
        ["name"], lookup).where(F.col("name").isNotNull())
    odds_names = odds_slots.groupBy("name").agg(F.count(F.lit(1)).alias("occurrences"))
    spellings = odds_names.join(fixture_names, "name", "left_anti")
    suggestions = fixture_names.join(odds_names.select("name"), "name", "left_anti")
    left = spellings.select(F.col("name").alias("spelling"), "occurrences",
                            folded_name(F.col("name")).alias("folded"))
    right = suggestions.select(F.col("name").alias("suggestion"), folded_name(F.col("name")).alias("folded"))
    return left.join(right, "folded").select("spelling", "suggestion", "occurrences")


def odds_source_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare odds read from saved pages with scraped odds rows per match day and teams."""
    pages = page_odds_canonical(spark, tables_dir).where(
        F.col("home_team").isNotNull() & F.col("away_team").isNotNull())
    days = pages.select("match_date").distinct()
    rows = (build_silver(spark, tables_dir, "odds")
            .withColumn("match_date", F.date_sub("process_date", 1))
            .join(days, "match_date", "left_semi")
            .where(F.col("home_team").isNotNull() & F.col("away_team").isNotNull()))
    keys = ["match_date", "home_team", "away_team"]
    triple = F.struct("odd_home", "odd_draw", "odd_away")
    both = (pages.select(*keys, F.lit("p").alias("side"), triple.alias("t"))
            .unionByName(rows.select(*keys, F.lit("r").alias("side"), triple.alias("t")))
            .distinct())
    sets = both.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.when(F.col("side") == "p", F.col("t")))).alias("p"),
        F.array_sort(F.collect_list(F.when(F.col("side") == "r", F.col("t")))).alias("r"))
    status = (F.when(F.size("r") == 0, "pages_only").when(F.size("p") == 0, "rows_only")
              .when(F.col("p") == F.col("r"), "equal").otherwise("differ"))
    return sets.select(*keys, status.alias("status"))


def aliases_by_schedule(spark: SparkSession, tables_dir: str, least: int = 2) -> DataFrame:
    """Which team an unknown spelling of the odds site means, by the matches that it played.

    A spelling that no fixture has and a team that no odds have belong together when they met the same
    opponents at the same ground and time, in `least` fixtures or more and more often than either did with any other.
    """
    lookup = alias_lookup(read_table(spark, tables_dir, "team_aliases"))
    elements = fixture_elements(read_table(spark, tables_dir, "fixture_responses")).select(
        F.col("f.fixture.id").alias("id"), F.col("f.league.id").alias("league"), kickoff_instant(F.col("f.fixture.date")).alias("kickoff"),
        F.col("f.teams.home.name").alias("home_team"), F.col("f.teams.away.name").alias("away_team")).distinct()
    captures = read_table(spark, tables_dir, "odds_captures").select("league", "kickoff", "home_team", "away_team").distinct()

    def sides(games: DataFrame) -> DataFrame:
        """Each game once for each of its teams."""
        named = canonical_names(games, ["home_team", "away_team"], lookup)
        return named.withColumn("side", F.explode(F.array(
            F.struct(F.lit("home").alias("ground"), F.col("home_team").alias("name"), F.col("away_team").alias("opponent")),
            F.struct(F.lit("away").alias("ground"), F.col("away_team").alias("name"), F.col("home_team").alias("opponent"))))).select(
            *[c for c in games.columns if not c.endswith("_team")], "side.*").where("name is not null")

    fixtures, odds = sides(elements), sides(captures)
    known = {"fixtures": fixtures.select("name").distinct(), "odds": odds.select("name").distinct()}
    teams = fixtures.join(known["odds"], "name", "left_anti").where("id is not null").withColumnRenamed("name", "team")
    spellings = odds.join(known["fixtures"], "name", "left_anti").distinct().withColumnRenamed("name", "spelling")
    pairs = teams.join(spellings, ["league", "kickoff", "ground", "opponent"]).groupBy("spelling", "team").agg(
        F.countDistinct("id").alias("shared"))
    alone = F.lit(True)
    for name in ("spelling", "team"):
        best = Window.partitionBy(name).orderBy(F.col("shared").desc())
        alone = alone & (F.row_number().over(best) == 1) & (F.coalesce(F.max("shared").over(best.rowsBetween(1, 1)), F.lit(0)) < F.col("shared"))
    return pairs.withColumn("alone", alone).where(F.col("alone") & (F.col("shared") >= least)).select("spelling", "team", "shared")


def summarise_teams(lake: Lake, responses: DataFrame, aliases: DataFrame) -> None:
    """Store a sketch of the teams of each run date in `responses`, replacing the date's earlier one.

    A sketch keeps up to 16,384 hashes of names, so its size is bounded, and estimates within about one percent.
    """
    named = fixture_elements(responses).select(
        F.col("extract_date").alias("process_date"), F.explode(F.array("f.teams.home.name", "f.teams.away.name")).alias("team"))
    named = canonical_names(named.where("team is not null").distinct(), ["team"], alias_lookup(aliases))
    days = [r["extract_date"] for r in responses.select("extract_date").distinct().collect()]
    lake.write_days(named.groupBy("process_date").agg(F.theta_sketch_agg("team", 14).alias("teams")), f"{lake.root}/summaries/teams", days)


def teams_over_any_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct teams in either and in both of any two months, from one stored summary per run date."""
    lake = Lake(spark, fresh_folder(spark, "lake"))
    summarise_teams(lake, read_table(spark, tables_dir, "fixture_responses"), read_table(spark, tables_dir, "team_aliases"))
    stored = spark.read.schema("teams binary, process_date date").parquet(f"{lake.root}/summaries/teams")
    months = stored.groupBy(F.trunc("process_date", "month").alias("month")).agg(F.theta_union_agg("teams", 14).alias("teams"))
    # Months are few whatever the data: all of them stand in one row, which gives every pair.
    every = months.agg(F.sort_array(F.collect_list(F.struct("month", "teams"))).alias("months"))
    pairs = every.select("months", F.posexplode("months").alias("i", "a")).select(
        "a", F.explode(F.slice("months", F.col("i") + 1, F.size("months"))).alias("b"))
    return pairs.select(
        F.col("a.month").alias("month_a"), F.col("b.month").alias("month_b"),
        F.theta_sketch_estimate(F.theta_union("a.teams", "b.teams", 14)).cast("double").alias("teams_either"),
        F.theta_sketch_estimate(F.theta_intersection("a.teams", "b.teams")).cast("double").alias("teams_both"))
