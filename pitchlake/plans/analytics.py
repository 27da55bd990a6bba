"""Analytics over gold matches and current fixtures."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchlake.functions.casts import decimal_odd
from pitchlake.functions.dates import kickoff_instant
from pitchlake.functions.names import alias_lookup, canonical_names
from pitchlake.operators.fixtures import current_fixtures, fixture_elements, finished_fixtures
from pitchlake.operators.matches import pair_matches
from pitchlake.operators.ratings import elo_ratings
from pitchlake.plans.fixtures import current, current_fixtures_sql
from pitchlake.plans.gold import GOLD_MATCHES_SQL
from pitchlake.plans.silver import build_silver
from pitchlake.sources.tables import read_table

_DECIMAL_SQL = "'^[0-9]+(\\.[0-9]+)?$'"


def _odd_sql(col: str) -> str:
    return f"CASE WHEN regexp_matches({col}, {_DECIMAL_SQL}) THEN CAST({col} AS DOUBLE) END"


IMPLIED_PROBABILITIES_SQL = f"""
WITH g AS ({GOLD_MATCHES_SQL}),
n AS (SELECT *, {_odd_sql('odd_home')} AS h, {_odd_sql('odd_draw')} AS d, {_odd_sql('odd_away')} AS a FROM g),
v AS (SELECT *, 1/h + 1/d + 1/a AS s FROM n WHERE h > 0 AND d > 0 AND a > 0)
SELECT date, home_team, away_team, odd_home, odd_draw, odd_away,
       (1/h)/s AS p_home, (1/d)/s AS p_draw, (1/a)/s AS p_away, s - 1 AS overround,
       CASE WHEN score_home_ft > score_away_ft THEN 'H' WHEN score_home_ft = score_away_ft THEN 'D'
            WHEN score_home_ft < score_away_ft THEN 'A' END AS outcome
FROM v
"""

FAVOURITE_HIT_RATE_SQL = f"""
WITH p AS ({IMPLIED_PROBABILITIES_SQL}),
o AS (SELECT substr(date, 1, 7) AS month, outcome, CAST(odd_home AS DOUBLE) AS h,
             CAST(odd_draw AS DOUBLE) AS d, CAST(odd_away AS DOUBLE) AS a FROM p WHERE outcome IS NOT NULL),
f AS (SELECT month, outcome,
             CASE WHEN h < d AND h < a THEN 'H' WHEN d < h AND d < a THEN 'D'
                  WHEN a < h AND a < d THEN 'A' END AS favourite FROM o)
SELECT month, count(*) AS matches, count(*) FILTER (WHERE outcome = favourite) AS favourite_wins,
       (count(*) FILTER (WHERE outcome = favourite)) / count(*) AS hit_rate
FROM f WHERE favourite IS NOT NULL GROUP BY month
"""

BOOKMAKER_CALIBRATION_SQL = f"""
WITH p AS ({IMPLIED_PROBABILITIES_SQL}),
s AS (SELECT 'H' AS outcome, p_home AS p, outcome = 'H' AS hit FROM p WHERE outcome IS NOT NULL
      UNION ALL SELECT 'D', p_draw, outcome = 'D' FROM p WHERE outcome IS NOT NULL
      UNION ALL SELECT 'A', p_away, outcome = 'A' FROM p WHERE outcome IS NOT NULL)
SELECT outcome, CAST(least(floor(p * 10), 9) AS INTEGER) AS bucket, count(*) AS matches,
       avg(p) AS mean_probability, avg(CAST(hit AS DOUBLE)) AS hit_rate
FROM s GROUP BY 1, 2
"""

def _finished_sql(capture_filter: str = "TRUE") -> str:
    return f"""
SELECT * FROM ({current_fixtures_sql(capture_filter)}) c
WHERE status = 'FT' AND score_home_ft IS NOT NULL AND score_away_ft IS NOT NULL
"""


_FINISHED_SQL = _finished_sql()


def _team_results_sql(capture_filter: str = "TRUE") -> str:
    return f"""
WITH c AS ({_finished_sql(capture_filter)})
SELECT league_id, season, id AS fixture_id, date, home_team AS team,
       score_home_ft AS gf, score_away_ft AS ga FROM c WHERE home_team IS NOT NULL
UNION ALL
SELECT league_id, season, id AS fixture_id, date, away_team AS team,
       score_away_ft AS gf, score_home_ft AS ga FROM c WHERE away_team IS NOT NULL
"""


_TEAM_RESULTS_SQL = _team_results_sql()


def _league_table_sql(capture_filter: str = "TRUE") -> str:
    return f"""
WITH t AS ({_team_results_sql(capture_filter)})
SELECT league_id, season, team, count(*) AS played,
       count(*) FILTER (WHERE gf > ga) AS won, count(*) FILTER (WHERE gf = ga) AS drawn,
       count(*) FILTER (WHERE gf < ga) AS lost, sum(gf) AS goals_for, sum(ga) AS goals_against,
       3 * count(*) FILTER (WHERE gf > ga) + count(*) FILTER (WHERE gf = ga) AS points
FROM t GROUP BY league_id, season, team
"""


LEAGUE_TABLE_SQL = _league_table_sql()
# Standings as known on 2022-06-15: only captures filed up to that run date count.
LEAGUE_TABLE_AS_OF_SQL = _league_table_sql("extract_date <= DATE '2022-06-15'")

TEAM_FORM_SQL = f"""
WITH t AS ({_TEAM_RESULTS_SQL}),
r AS (SELECT *, CASE WHEN gf > ga THEN 'W' WHEN gf = ga THEN 'D' ELSE 'L' END AS result,
             CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END AS pts,
             TRY_CAST(date AS TIMESTAMPTZ) AS instant FROM t),
w AS (SELECT *,
        list(result) OVER win AS recent, sum(pts) OVER win AS form_points
      FROM r WINDOW win AS (PARTITION BY team, league_id, season ORDER BY instant NULLS LAST, fixture_id
                            ROWS BETWEEN 4 PRECEDING AND CURRENT ROW))
SELECT team, fixture_id, league_id, season, result, array_to_string(recent, '') AS form,
       CAST(form_points AS INTEGER) AS form_points
FROM w
"""

HEAD_TO_HEAD_SQL = f"""
WITH c AS ({_FINISHED_SQL}),
p AS (SELECT least(home_team, away_team) AS team_a, greatest(home_team, away_team) AS team_b,
             CASE WHEN home_team <= away_team THEN score_home_ft ELSE score_away_ft END AS ga_,
             CASE WHEN home_team <= away_team THEN score_away_ft ELSE score_home_ft END AS gb_
      FROM c WHERE home_team IS NOT NULL AND away_team IS NOT NULL)
SELECT team_a, team_b, count(*) AS matches, count(*) FILTER (WHERE ga_ > gb_) AS team_a_wins,
       count(*) FILTER (WHERE ga_ < gb_) AS team_b_wins, count(*) FILTER (WHERE ga_ = gb_) AS draws,
       sum(ga_) AS team_a_goals, sum(gb_) AS team_b_goals
FROM p GROUP BY team_a, team_b
"""


def gold_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold matches computed from the silver plans (not written)."""
    return pair_matches(build_silver(spark, tables_dir, "fixtures"), build_silver(spark, tables_dir, "odds"))


def weighted_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold matches with a result, counted instead of listed.

    `weight` gold rows share a team pair, month (as `date`), outcome (as scores of
    -1, 0 or 1 against 0) and odds.  Both sides are counted before they are joined.
    """
    fixtures = build_silver(spark, tables_dir, "fixtures").select(
        "home_team", "away_team", F.substring("date", 1, 7).alias("date"),
        F.signum(F.col("score_home_ft") - F.col("score_away_ft")).alias("score_home_ft"))
    fixtures = fixtures.where("score_home_ft is not null").groupBy(*fixtures.columns).agg(F.count("*").alias("n_fixtures"))
    odds = build_silver(spark, tables_dir, "odds").groupBy(
        "home_team", "away_team", "odd_home", "odd_draw", "odd_away").agg(F.count("*").alias("n_odds"))
    return fixtures.join(odds, ["home_team", "away_team"]).select(
        "*", F.lit(0).alias("score_away_ft"), (F.col("n_fixtures") * F.col("n_odds")).alias("weight"))


def implied_from_gold(gold: DataFrame, *more: str) -> DataFrame:
    """Normalised outcome probabilities and margin of gold rows with three valid odds; `more` columns are kept."""
    h, d, a = (decimal_odd(F.col(c)) for c in ("odd_home", "odd_draw", "odd_away"))
    total = 1 / F.col("h") + 1 / F.col("d") + 1 / F.col("a")
    outcome = (F.when(F.col("score_home_ft") > F.col("score_away_ft"), "H")
               .when(F.col("score_home_ft") == F.col("score_away_ft"), "D")
               .when(F.col("score_home_ft") < F.col("score_away_ft"), "A"))
    valid = (gold.select("*", h.alias("h"), d.alias("d"), a.alias("a"))
             .where((F.col("h") > 0) & (F.col("d") > 0) & (F.col("a") > 0))
             .withColumn("s", total))
    return valid.select(
        "date", "home_team", "away_team", "odd_home", "odd_draw", "odd_away",
        ((1 / F.col("h")) / F.col("s")).alias("p_home"), ((1 / F.col("d")) / F.col("s")).alias("p_draw"),
        ((1 / F.col("a")) / F.col("s")).alias("p_away"), (F.col("s") - 1).alias("overround"),
        outcome.alias("outcome"), *more)


def implied_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each gold match's odds as normalised probabilities and the bookmaker margin."""
    return implied_from_gold(gold_rows(spark, tables_dir))


def favourite_hit_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, how often the outcome with the strictly lowest odd happened."""
    rows = implied_from_gold(weighted_gold(spark, tables_dir), "weight")
    h, d, a = (F.col(c).cast("double") for c in ("odd_home", "odd_draw", "odd_away"))
    favourite = (F.when((h < d) & (h < a), "H").when((d < h) & (d < a), "D").when((a < h) & (a < d), "A"))
    picked = rows.select(F.substring("date", 1, 7).alias("month"), "outcome", "weight", favourite.alias("favourite"))
    return (picked.where(F.col("favourite").isNotNull())
            .groupBy("month").agg(F.sum("weight").alias("matches"),
                                  F.sum(F.when(F.col("outcome") == F.col("favourite"), F.col("weight")).otherwise(0))
                                  .alias("favourite_wins"))
            .withColumn("hit_rate", F.col("favourite_wins") / F.col("matches")))


def bookmaker_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each outcome happened per tenth of its implied probability.

    For matches with a result, each of the three outcomes contributes its
    normalised probability; per outcome and probability bucket (0 for
    [0, 0.1) up to 9 for [0.9, 1]) the mean probability is set against the
    share of matches where that outcome happened.  A well-calibrated market
    has the two close.
    """
    rows = implied_from_gold(weighted_gold(spark, tables_dir), "weight")
    sides = F.array(*[F.struct(F.lit(code).alias("side"), F.col(col).alias("p"))
                      for code, col in (("H", "p_home"), ("D", "p_draw"), ("A", "p_away"))])
    scored = rows.select(F.col("outcome").alias("result"), "weight", F.inline(sides))
    bucket = F.least(F.floor(F.col("p") * 10), F.lit(9)).cast("int")
    return (scored.groupBy(F.col("side").alias("outcome"), bucket.alias("bucket"))
            .agg(F.sum("weight").alias("matches"), (F.sum(F.col("p") * F.col("weight")) / F.sum("weight")).alias("mean_probability"),
                 (F.sum(F.when(F.col("result") == F.col("side"), F.col("weight")).otherwise(0)) / F.sum("weight")).alias("hit_rate")))


def team_results(finished: DataFrame) -> DataFrame:
    """Each finished fixture once per side with a named team: goals for and against."""
    sides = F.array(
        F.struct(F.col("home_team").alias("team"), F.col("score_home_ft").alias("gf"),
                 F.col("score_away_ft").alias("ga")),
        F.struct(F.col("away_team").alias("team"), F.col("score_away_ft").alias("gf"),
                 F.col("score_home_ft").alias("ga")))
    return (finished.select("league_id", "season", F.col("id").alias("fixture_id"), "date",
                            F.inline(sides))
            .where(F.col("team").isNotNull()))


def league_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standings per league and season from the current version of finished fixtures."""
    return standings(team_results(finished_fixtures(current(spark, tables_dir))))


def league_table_as_of(spark: SparkSession, tables_dir: str, as_of: str = "2022-06-15") -> DataFrame:
    """Standings as they were known on run date `as_of`.

    Only captures filed up to that date count, so a later correction or a
    match played afterwards does not change them; otherwise as league_table.
    """
    responses = read_table(spark, tables_dir, "fixture_responses").where(
        F.col("extract_date") <= F.to_date(F.lit(as_of)))
    lookup = alias_lookup(read_table(spark, tables_dir, "team_aliases"))
    return standings(team_results(finished_fixtures(current_fixtures(responses, lookup))))


def standings(results: DataFrame) -> DataFrame:
    """Played, won, drawn, lost, goals and points per (league_id, season, team)."""
    won, drawn, lost = F.col("gf") > F.col("ga"), F.col("gf") == F.col("ga"), F.col("gf") < F.col("ga")
    return (results.groupBy("league_id", "season", "team").agg(
                F.count(F.lit(1)).alias("played"), F.count(F.when(won, 1)).alias("won"),
                F.count(F.when(drawn, 1)).alias("drawn"), F.count(F.when(lost, 1)).alias("lost"),
                F.sum("gf").alias("goals_for"), F.sum("ga").alias("goals_against"))
            .withColumn("points", 3 * F.col("won") + F.col("drawn")))


def team_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each team's result per finished match and its form over the last five."""
    results = team_results(finished_fixtures(current(spark, tables_dir)))
    result = F.when(F.col("gf") > F.col("ga"), "W").when(F.col("gf") == F.col("ga"), "D").otherwise("L")
    points = F.when(F.col("gf") > F.col("ga"), 3).when(F.col("gf") == F.col("ga"), 1).otherwise(0)
    window = (Window.partitionBy("team", "league_id", "season")
              .orderBy(F.col("instant").asc_nulls_last(), "fixture_id").rowsBetween(-4, 0))
    scored = results.select("team", "fixture_id", "league_id", "season", result.alias("result"),
                            points.alias("pts"), kickoff_instant(F.col("date")).alias("instant"))
    return scored.select(
        "team", "fixture_id", "league_id", "season", "result",
        F.concat_ws("", F.collect_list("result").over(window)).alias("form"),
        F.sum("pts").over(window).cast("int").alias("form_points"))


def team_ratings(spark: SparkSession, tables_dir: str, start: float = 1500.0, k: float = 20.0) -> DataFrame:
    """Every team's Elo rating after all finished matches, in kickoff order."""
    finished = finished_fixtures(current(spark, tables_dir)).where(
        F.col("home_team").isNotNull() & F.col("away_team").isNotNull())
    score = (F.when(F.col("score_home_ft") > F.col("score_away_ft"), 1.0)
             .when(F.col("score_home_ft") == F.col("score_away_ft"), 0.5).otherwise(0.0))
    matches = finished.select(F.col("id").alias("fixture_id"), kickoff_instant(F.col("date")).alias("instant"),
                              "home_team", "away_team", score.alias("score"))
    return elo_ratings(matches, start, k)


def head_to_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meetings of every unordered pair of teams: wins, draws and goals."""
    finished = finished_fixtures(current(spark, tables_dir)).where(
        F.col("home_team").isNotNull() & F.col("away_team").isNotNull())
    home_first = F.col("home_team") <= F.col("away_team")
    pairs = finished.select(
        F.least("home_team", "away_team").alias("team_a"), F.greatest("home_team", "away_team").alias("team_b"),
        F.when(home_first, F.col("score_home_ft")).otherwise(F.col("score_away_ft")).alias("ga"),
        F.when(home_first, F.col("score_away_ft")).otherwise(F.col("score_home_ft")).alias("gb"))
    return pairs.groupBy("team_a", "team_b").agg(
        F.count(F.lit(1)).alias("matches"), F.count(F.when(F.col("ga") > F.col("gb"), 1)).alias("team_a_wins"),
        F.count(F.when(F.col("ga") < F.col("gb"), 1)).alias("team_b_wins"),
        F.count(F.when(F.col("ga") == F.col("gb"), 1)).alias("draws"),
        F.sum("ga").alias("team_a_goals"), F.sum("gb").alias("team_b_goals"))


def approx_distinct_teams(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct canonical teams per league and season (HyperLogLog++)."""
    lookup = alias_lookup(read_table(spark, tables_dir, "team_aliases"))
    elements = fixture_elements(read_table(spark, tables_dir, "fixture_responses"))
    sides = elements.select(F.col("f.league.id").alias("league_id"), F.col("f.league.season").alias("season"),
                            F.explode(F.array(F.col("f.teams.home.name"), F.col("f.teams.away.name")))
                            .alias("team"))
    named = canonical_names(sides, ["team"], lookup)
    return (named.groupBy("league_id", "season")
            .agg(F.approx_count_distinct("team", rsd).alias("n"))
            .select("league_id", "season", F.greatest(F.col("n"), F.lit(1)).cast("double").alias("teams")))


def odds_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of home odds per run date.

    The rank error is at most 1/accuracy of the date's count.
    """
    odds = read_table(spark, tables_dir, "odds_rows").select(
        "extract_date", decimal_odd(F.col("odd_home")).alias("odd"))
    q = F.percentile_approx("odd", [0.1, 0.5, 0.9], accuracy)
    return (odds.where(F.col("odd").isNotNull()).groupBy("extract_date").agg(q.alias("q"))
            .select("extract_date", F.get("q", 0).alias("q10"), F.get("q", 1).alias("q50"),
                    F.get("q", 2).alias("q90")))


def outcome_model(spark: SparkSession, tables_dir: str, cutoff: str = "2022-09-01") -> DataFrame:
    """Outcome probabilities learned from printed odds, for matches from `cutoff` on.

    A multinomial logistic regression over the log implied probabilities is
    fitted on earlier matches with a known outcome; with those features it can
    reproduce the bookmaker's normalised probabilities and learn their bias.
    """
    rows = implied_probabilities(spark, tables_dir).withColumn("day", F.substring("date", 1, 10))
    features = rows.select("*", F.log("p_home").alias("lh"), F.log("p_draw").alias("ld"),
                           F.log("p_away").alias("la"))
    label = F.when(F.col("outcome") == "H", 0.0).when(F.col("outcome") == "D", 1.0).otherwise(2.0)
    train = features.where((F.col("day") < cutoff) & F.col("outcome").isNotNull()).withColumn("label", label)
    test = features.where(F.col("day") >= cutoff)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=["lh", "ld", "la"], outputCol="features"),
        LogisticRegression(family="multinomial", regParam=0.0, maxIter=100),
    ]).fit(train)
    probs = vector_to_array(F.col("probability"))
    return model.transform(test).select(
        "date", "home_team", "away_team", F.get(probs, 0).alias("prob_home"),
        F.get(probs, 1).alias("prob_draw"), F.get(probs, 2).alias("prob_away"))
