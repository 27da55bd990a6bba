"""Analytics checked against brute force, laws and accuracy bounds."""

import datetime as dt
import math
import unicodedata
from zoneinfo import ZoneInfo

from pyspark.sql import functions as F

from pitchlake.plans import analytics, audits, fixtures, jobs


def test_elo_matches_a_sequential_replay(spark, odd_dir):
    finished = [r for r in fixtures.current(spark, odd_dir).collect()
                if r["status"] == "FT" and r["score_home_ft"] is not None and r["score_away_ft"] is not None
                and r["home_team"] is not None and r["away_team"] is not None]

    def instant(text):
        try:
            return dt.datetime.fromisoformat(text).timestamp()
        except (TypeError, ValueError):
            return None

    finished.sort(key=lambda r: (instant(r["date"]) is None, instant(r["date"]) or 0, r["id"]))
    ratings, played = {}, {}
    for r in finished:
        home, away = r["home_team"], r["away_team"]
        rh, ra = ratings.get(home, 1500.0), ratings.get(away, 1500.0)
        expected = 1 / (1 + 10 ** ((ra - rh) / 400))
        score = 1.0 if r["score_home_ft"] > r["score_away_ft"] else 0.5 if r["score_home_ft"] == r["score_away_ft"] else 0.0
        ratings[home], ratings[away] = rh + 20 * (score - expected), ra - 20 * (score - expected)
        played[home] = played.get(home, 0) + 1
        played[away] = played.get(away, 0) + 1
    got = {r["team"]: (r["rating"], r["matches"]) for r in analytics.team_ratings(spark, odd_dir).collect()}
    assert set(got) == set(ratings)
    for team, (rating, matches) in got.items():
        assert math.isclose(rating, ratings[team], abs_tol=1e-9)
        assert matches == played[team]
    assert math.isclose(sum(r for r, _ in got.values()), 1500 * len(got), abs_tol=1e-6)


def test_implied_probabilities_sum_to_one(spark, small_dir):
    total = analytics.implied_probabilities(spark, small_dir).select(
        F.max(F.abs(F.col("p_home") + F.col("p_draw") + F.col("p_away") - 1)).alias("e")).first()["e"]
    assert total < 1e-12


def test_outcome_model_beats_the_bookmaker_bound(spark, data_root):
    tables_dir = f"{data_root}/sf0.01"
    predictions = analytics.outcome_model(spark, tables_dir).collect()
    implied = analytics.implied_probabilities(spark, tables_dir).where(F.substring("date", 1, 10) >= "2022-09-01")
    implied = implied.collect()
    assert len(predictions) == len(implied)
    for p in predictions:
        assert abs(p["prob_home"] + p["prob_draw"] + p["prob_away"] - 1) < 1e-6
        assert all(0 <= p[c] <= 1 for c in ("prob_home", "prob_draw", "prob_away"))
    key = {"H": "p_home", "D": "p_draw", "A": "p_away"}
    model_key = {"H": "prob_home", "D": "prob_draw", "A": "prob_away"}
    from collections import defaultdict
    pool = defaultdict(list)
    for r in implied:
        pool[(r["date"], r["home_team"], r["away_team"])].append(r)
    model_loss, book_loss, n = 0.0, 0.0, 0
    for p in predictions:
        r = pool[(p["date"], p["home_team"], p["away_team"])].pop()
        if r["outcome"] is None:
            continue
        model_loss -= math.log(max(p[model_key[r["outcome"]]], 1e-15))
        book_loss -= math.log(r[key[r["outcome"]]])
        n += 1
    assert n > 0 and model_loss / n <= book_loss / n + 0.01


def test_approx_distinct_teams_within_five_percent(spark, small_dir):
    from pitchlake.functions.names import alias_lookup, canonical_names
    from pitchlake.operators.fixtures import fixture_elements
    from pitchlake.sources.tables import read_table
    elements = fixture_elements(read_table(spark, small_dir, "fixture_responses"))
    sides = elements.select(F.col("f.league.id").alias("league_id"), F.col("f.league.season").alias("season"),
                            F.explode(F.array("f.teams.home.name", "f.teams.away.name")).alias("team"))
    named = canonical_names(sides, ["team"], alias_lookup(read_table(spark, small_dir, "team_aliases")))
    exact = {(r["league_id"], r["season"]): r["n"] for r in
             named.groupBy("league_id", "season").agg(F.countDistinct("team").alias("n")).collect()}
    got = {(r["league_id"], r["season"]): r["teams"] for r in analytics.approx_distinct_teams(spark, small_dir).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert got[key] >= 1 and abs(got[key] - max(n, 1)) <= 0.05 * max(n, 1)


def test_odds_quantile_ranks(spark, small_dir):
    values = {}
    for r in spark.read.parquet(f"{small_dir}/odds_rows.parquet").collect():
        text = r["odd_home"]
        if text is not None and text.replace(".", "", 1).isdigit() and not text.startswith(".") and not text.endswith("."):
            values.setdefault(r["extract_date"], []).append(float(text))
    got = {r["extract_date"]: r for r in analytics.odds_quantiles(spark, small_dir).collect()}
    assert set(got) == set(values)
    for day, xs in values.items():
        xs.sort()
        n = len(xs)
        for q, col in ((0.1, "q10"), (0.5, "q50"), (0.9, "q90")):
            ranks = [i + 1 for i, x in enumerate(xs) if x == got[day][col]]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_filter_fixtures_uses_the_local_day(spark, small_dir):
    zone = ZoneInfo("America/Sao_Paulo")
    expected = 0
    for r in spark.read.parquet(f"{small_dir}/fixture_responses.parquet").collect():
        for f in r["response"] or []:
            try:
                day = dt.datetime.fromisoformat(f["fixture"]["date"]).astimezone(zone).date()
            except (TypeError, ValueError):
                continue
            if (f["league"]["id"] == 71 and f["league"]["season"] == 2022
                    and dt.date(2022, 4, 1) <= day <= dt.date(2022, 6, 15)):
                expected += 1
    assert fixtures.filter_fixtures(spark, small_dir).count() == expected > 0


def fold(name):
    text = "".join(c for c in unicodedata.normalize("NFD", name.lower()) if not unicodedata.combining(c))
    return " ".join(text.strip().rstrip(".").strip().split(" ")).replace("  ", " ")


def test_alias_suggestions_fold_case_accents_and_dots(spark, odd_dir):
    got = {(r["spelling"], r["suggestion"]) for r in audits.alias_suggestions(spark, odd_dir).collect()}
    for spelling, suggestion in got:
        assert spelling != suggestion
        assert " ".join(fold(spelling).split()) == " ".join(fold(suggestion).split())


def test_empty_days_have_valid_payloads_without_records(spark, small_dir):
    empties = {(r["source"], r["extract_date"]) for r in jobs.empty_day_partitions(spark, small_dir).collect()}
    valid = {(r["source"], r["extract_date"]) for r in jobs.validate_payloads(spark, small_dir).collect() if r["valid"]}
    assert empties <= valid


def test_odds_source_diff_covers_both_sides(spark, small_dir):
    statuses = {r["status"] for r in audits.odds_source_diff(spark, small_dir).collect()}
    assert statuses <= {"pages_only", "rows_only", "equal", "differ"}
