"""Elo ratings, computed per group of teams that ever met.

Elo is sequential: a team's rating before a match depends on every earlier
match of that team and, through them, of its opponents.  Teams that never meet
(directly or through common opponents) do not influence each other, so the
matches split into connected components of the team graph.  Components are
found with label propagation over DataFrames, and each component's matches
are replayed in kickoff order in one Arrow-batched pandas task.  A component
is as large as a set of leagues linked by shared teams.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.session import materialize


def team_components(edges: DataFrame) -> DataFrame:
    """(team, component) for every team of the (home_team, away_team) edges.

    The component is the smallest team name reachable.  Each round every team
    takes the smallest label among itself and its neighbours, then the label
    that this label's team has, so long chains of teams need few rounds; rounds
    go on until no label changes.  Each round's labels are written to the
    checkpoint folder, which keeps the plan short however many rounds run.
    """
    pairs = edges.select(F.col("home_team").alias("a"), F.col("away_team").alias("b"))
    links = materialize(pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
                        .distinct(), "team-links")
    labels = materialize(links.select(F.col("a").alias("team")).distinct()
                         .withColumn("component", F.col("team")), "team-labels")
    while True:
        offered = (links.join(labels.withColumnRenamed("team", "b"), "b")
                   .groupBy(F.col("a").alias("team")).agg(F.min("component").alias("offer")))
        lower = labels.join(offered, "team").select(
            "team", F.least("component", "offer").alias("label"), F.col("component").alias("before"))
        onward = labels.select(F.col("team").alias("label"), F.col("component").alias("next"))
        updated = materialize(lower.join(onward, "label").select(
            "team", F.least("label", "next").alias("component"), "before"), "team-labels")
        labels = updated.select("team", "component")
        if updated.where("component <> before").isEmpty():
            return labels


def _replay(start: float, k: float):
    def replay(matches: pd.DataFrame) -> pd.DataFrame:
        matches = matches.sort_values(["no_instant", "instant", "fixture_id"], kind="mergesort")
        ratings: dict[str, float] = {}
        played: dict[str, int] = {}
        for home, away, score in zip(matches["home_team"], matches["away_team"], matches["score"]):
            r_home = ratings.get(home, start)
            r_away = ratings.get(away, start)
            expected = 1.0 / (1.0 + 10.0 ** ((r_away - r_home) / 400.0))
            delta = k * (score - expected)
            ratings[home] = r_home + delta
            ratings[away] = r_away - delta
            played[home] = played.get(home, 0) + 1
            played[away] = played.get(away, 0) + 1
        return pd.DataFrame({"team": list(ratings), "rating": [ratings[t] for t in ratings],
                             "matches": [played[t] for t in ratings]})
    return replay


def elo_ratings(matches: DataFrame, start: float = 1500.0, k: float = 20.0) -> DataFrame:
    """Final Elo rating and match count of every team.

    `matches` holds fixture_id, instant (kickoff), home_team, away_team and
    score (1, 0.5 or 0 for a home win, draw or loss).  Matches are replayed
    by kickoff instant, ties by fixture id, unreadable kickoffs last.
    """
    components = team_components(matches)
    tagged = (matches.join(components.withColumnRenamed("team", "home_team"), "home_team")
              .select("component", "fixture_id", F.col("instant").isNull().alias("no_instant"),
                      F.unix_micros("instant").alias("instant"), "home_team", "away_team",
                      F.col("score").cast("double").alias("score")))
    return tagged.groupBy("component").applyInPandas(
        _replay(start, k), "team string, rating double, matches long")
