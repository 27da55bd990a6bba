"""Training rows and models of matches: features known before kickoff, goals, and season outcomes."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchlake.functions.dates import kickoff_instant
from pitchlake.operators.fixtures import finished_fixtures
from pitchlake.operators.ratings import elo_ratings
from pitchlake.plans.fixtures import current

FORM_MATCHES = 5
DAY_MICROS = 86_400_000_000
SIMULATIONS = 100_000


def named_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finished matches between two named teams, with `instant` in microseconds (NULL if unreadable)."""
    return finished_fixtures(current(spark, tables_dir)).where("home_team is not null and away_team is not null").select(
        F.col("id").alias("fixture_id"), "league_id", "season", "date", F.unix_micros(kickoff_instant(F.col("date"))).alias("instant"),
        "home_team", "away_team", F.col("score_home_ft").alias("goals_home"), F.col("score_away_ft").alias("goals_away"))


def match_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What was known before each match (form, goals, rest, earlier meetings), next to its outcome.

    Only matches that kicked off strictly earlier count, in any league.
    """
    matches = named_matches(spark, tables_dir).where("instant is not null")
    gap = F.col("goals_home") - F.col("goals_away")
    rows = matches.select("*", F.signum(gap).cast("int").alias("sign"))

    # A team's matches at one instant form a step; five steps back hold at least five matches.
    def points(sign):
        return F.when(sign > 0, 3).when(sign == 0, 1).otherwise(0)

    def seen_from(side: str, other: str, sign):
        return F.struct(F.col(f"{side}_team").alias("team"), F.col("fixture_id").alias("fixture_id"), F.lit(side).alias("side"),
                        points(sign).alias("points"), F.col(f"goals_{side}").alias("scored"), F.col(f"goals_{other}").alias("conceded"))

    sides = rows.select("instant", F.inline(F.array(seen_from("home", "away", F.col("sign")), seen_from("away", "home", -F.col("sign")))))
    steps = sides.groupBy("team", "instant").agg(
        F.sort_array(F.collect_list(F.struct("fixture_id", "side", "points", "scored", "conceded"))).alias("played"))
    before = Window.partitionBy("team").orderBy("instant").rowsBetween(-FORM_MATCHES, -1)
    recent = F.reverse(F.flatten(F.collect_list("played").over(before)))
    steps = steps.select("instant", "played", F.slice(recent, 1, FORM_MATCHES).alias("recent"), F.max("instant").over(before).alias("latest"))

    def mean(name: str):
        total = F.aggregate("recent", F.lit(0).cast("bigint"), lambda sum_, match: sum_ + match[name])
        return F.when(F.size("recent") > 0, total / F.size("recent"))

    known = steps.select("played", F.struct(
        *[mean(name).alias(name) for name in ("points", "scored", "conceded")],
        F.floor((F.col("instant") - F.col("latest")) / DAY_MICROS).cast("int").alias("rest_days")).alias("known")).select(F.explode("played").alias("m"), "known")
    known = known.groupBy("m.fixture_id").agg(*[
        F.first(F.when(F.col("m.side") == side, F.col("known")), ignorenulls=True).alias(side) for side in ("home", "away")])

    earlier = Window.partitionBy("team_a", "team_b").orderBy("instant").rangeBetween(Window.unboundedPreceding, -1)
    home_is_a = F.col("home_team") <= F.col("away_team")
    winner = F.when(F.col("sign") > 0, F.col("home_team")).when(F.col("sign") < 0, F.col("away_team"))
    met = rows.withColumns({"team_a": F.least("home_team", "away_team"), "team_b": F.greatest("home_team", "away_team"), "winner": winner})
    met = met.withColumns({"meetings": F.count(F.lit(1)).over(earlier),
                           "won_a": F.count(F.when(F.col("winner") == F.col("team_a"), 1)).over(earlier),
                           "won_b": F.count(F.when(F.col("winner") == F.col("team_b"), 1)).over(earlier)})
    return met.join(known, "fixture_id").select(
        "fixture_id", "league_id", "season", "home_team", "away_team",
        *[F.col(f"{side}.{name}").alias(f"{side}_{name}") for side in ("home", "away") for name in ("points", "scored", "conceded", "rest_days")],
        "meetings", F.when(home_is_a, F.col("won_a")).otherwise(F.col("won_b")).alias("meetings_won"),
        F.when(F.col("sign") > 0, "H").when(F.col("sign") == 0, "D").otherwise("A").alias("outcome"))


def limit_means(scorer: np.ndarray, conceder: np.ndarray, at_home: np.ndarray, goals: np.ndarray, means: np.ndarray,
                tolerance: float, most_steps: int) -> np.ndarray | None:
    """Goal means at the maximum of the likelihood, from near ones by Newton's method; None if they do not settle.

    The maximum may be a limit, where some means vanish while strengths grow without
    end.  Each step divides such means by e.
    """
    means, some = means.copy(), means > 0
    teams = np.arange(scorer.max() + 1)
    terms = np.column_stack([scorer[some, None] == teams, conceder[some, None] == teams, at_home[some]]).astype(float)
    for _ in range(most_steps):
        weight = np.sqrt(means[some])
        move = terms @ np.linalg.lstsq(terms * weight[:, None], (goals[some] - means[some]) / weight)[0]
        if np.abs(means[some] * move).max() < tolerance:
            return means
        # No mean grows by more than e at once, so that every step raises the likelihood.
        means[some] *= np.exp(move / max(1.0, move.max()))
    return None


def fitted_goals(home: np.ndarray, away: np.ndarray, goals_home: np.ndarray, goals_away: np.ndarray,
                 tolerance: float = 1e-6, most_rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Maximum-likelihood goal means of matches between numbered teams.

    The home side's mean is factor * attack[home] * defence[away], the away side's
    attack[away] * defence[home].  Each step sets one group of values to its best
    given the others, until fitted and actual totals agree for every team.  Means that
    near their limit too slowly that way are carried on by `limit_means`.
    """
    n = int(max(home.max(), away.max())) + 1
    scored = np.bincount(home, goals_home, n) + np.bincount(away, goals_away, n)
    conceded = np.bincount(home, goals_away, n) + np.bincount(away, goals_home, n)
    attack, defence, factor = np.ones(n), np.ones(n), 1.0

    def share(total, fitted):
        return np.divide(total, fitted, out=np.zeros_like(total, dtype=float), where=fitted > 0)

    for _ in range(most_rounds):
        attack = share(scored, np.bincount(home, factor * defence[away], n) + np.bincount(away, defence[home], n))
        defence = share(conceded, np.bincount(away, factor * attack[home], n) + np.bincount(home, attack[away], n))
        factor = float(share(np.array([goals_home.sum()]), np.array([(attack[home] * defence[away]).sum()]))[0])
        mean_home, mean_away = factor * attack[home] * defence[away], attack[away] * defence[home]
        off = np.abs(np.bincount(home, mean_home, n) + np.bincount(away, mean_away, n) - scored).max()
        if max(off, np.abs(np.bincount(away, mean_home, n) + np.bincount(home, mean_away, n) - conceded).max()) < tolerance:
            return mean_home, mean_away
    means = limit_means(np.append(home, away), np.append(away, home), np.repeat([True, False], len(home)),
                        np.append(goals_home, goals_away), np.append(mean_home, mean_away), tolerance, most_rounds)
    if means is not None:
        return means[:len(home)], means[len(home):]
    raise RuntimeError(f"goal means of {len(home)} matches have not settled after {most_rounds} rounds")


def _fit_league(matches: pd.DataFrame) -> pd.DataFrame:
    codes, _ = pd.factorize(pd.concat([matches["home_team"], matches["away_team"]]), sort=True)
    home, away = np.split(codes, 2)
    means = fitted_goals(home, away, matches["goals_home"].to_numpy(float), matches["goals_away"].to_numpy(float))
    return matches.assign(expected_home=means[0], expected_away=means[1])


def goal_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each match's goals next to those that its teams' attack and defence strengths make likely.

    Strengths are fitted per league and season; one task holds one season of one league.
    """
    matches = named_matches(spark, tables_dir).drop("date", "instant")
    return matches.groupBy("league_id", "season").applyInPandas(
        _fit_league, "fixture_id bigint, league_id bigint, season bigint, home_team string, away_team string, "
                     "goals_home bigint, goals_away bigint, expected_home double, expected_away double")


def title_chances(points: np.ndarray, home: np.ndarray, away: np.ndarray, p_home: np.ndarray, p_draw: np.ndarray,
                  simulations: int = SIMULATIONS) -> np.ndarray:
    """Each team's chance to finish with the most points; tied leaders share a title."""
    draw = np.random.default_rng(7)
    table = np.repeat(points.astype(np.int32)[:, None], simulations, axis=1)
    for h, a, win, tie in zip(home, away, p_home, p_draw, strict=True):
        x = draw.random(simulations, dtype=np.float32)
        won, drawn = x < win, (x >= win) & (x < win + tie)
        table[h] += 3 * won + drawn
        table[a] += 3 * ~(won | drawn) + drawn
    leads = table == table.max(0)
    return (leads / leads.sum(0)).mean(1)


def season_simulation(spark: SparkSession, tables_dir: str, start: str = "2022-09-01") -> DataFrame:
    """How likely each team is to win its league, playing out the matches from `start` on.

    Ratings and the share of draws come from all matches dated before `start`.
    One task holds one season of one league.
    """
    matches = named_matches(spark, tables_dir).where("instant is not null").withColumn("played", F.substring("date", 1, 10) < start)
    gap = F.col("goals_home") - F.col("goals_away")
    played = matches.where("played")
    ratings = elo_ratings(played.select(
        "fixture_id", F.timestamp_micros("instant").alias("instant"), "home_team", "away_team",
        F.when(gap > 0, 1.0).when(gap == 0, 0.5).otherwise(0.0).alias("score"))).select("team", "rating")
    draws = float(played.agg(F.avg(F.when(gap == 0, 1.0).otherwise(0.0))).first()[0] or 0.0)
    rated = matches.select("*", F.signum(gap).cast("int").alias("sign"))
    for side in ("home", "away"):
        rated = rated.join(ratings.select(F.col("team").alias(f"{side}_team"), F.col("rating").alias(f"{side}_rating")), f"{side}_team", "left")

    def simulate(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("fixture_id")
        codes, teams = pd.factorize(pd.concat([rows["home_team"], rows["away_team"]]), sort=True)
        home, away = np.split(codes, 2)
        done, sign = rows["played"].to_numpy(bool), rows["sign"].to_numpy()
        points = np.zeros(len(teams), np.int64)
        np.add.at(points, home[done], np.choose(sign[done] + 1, [0, 1, 3]))
        np.add.at(points, away[done], np.choose(sign[done] + 1, [3, 1, 0]))
        strength = [rows[c].fillna(1500.0).to_numpy()[~done] for c in ("home_rating", "away_rating")]
        p_home = (1 - draws) / (1 + 10 ** ((strength[1] - strength[0]) / 400))
        home, away, p_draw = home[~done], away[~done], np.full(len(p_home), draws)
        more = np.bincount(home, 3 * p_home + draws, len(teams)) + np.bincount(away, 3 * (1 - draws - p_home) + draws, len(teams))
        return pd.DataFrame({"league_id": rows["league_id"].iloc[0], "season": rows["season"].iloc[0], "team": teams, "points": points,
                             "expected_points": points + more, "title_probability": title_chances(points, home, away, p_home, p_draw)})

    return rated.select("league_id", "season", "fixture_id", "home_team", "away_team", "played", "sign", "home_rating", "away_rating").groupBy(
        "league_id", "season").applyInPandas(
        simulate, "league_id bigint, season bigint, team string, points bigint, expected_points double, title_probability double")
