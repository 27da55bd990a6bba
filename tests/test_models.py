"""Match features, goal means, season outcomes and bets, against plain replays and laws."""

import datetime as dt
import itertools
from collections import defaultdict

import numpy as np
import pytest

from pitchlake.plans import jobs, models
from tests.helpers import rows


def test_features_equal_a_replay(spark, small_dir):
    matches = [m for m in models.named_matches(spark, small_dir).collect() if m["instant"] is not None]
    by_team = defaultdict(list)
    for m in matches:
        by_team[m["home_team"]].append(m)
        by_team[m["away_team"]].append(m)

    def known(team, now):
        earlier = sorted((m for m in by_team[team] if m["instant"] < now), key=lambda m: (m["instant"], m["fixture_id"]))
        if not earlier:
            return [None] * 4
        own = [(m["goals_home"], m["goals_away"]) if m["home_team"] == team else (m["goals_away"], m["goals_home"]) for m in earlier[-5:]]
        points = [3 if a > b else int(a == b) for a, b in own]
        return [sum(x) / len(own) for x in (points, [a for a, _ in own], [b for _, b in own])] + [(now - earlier[-1]["instant"]) // 86_400_000_000]

    expected = {}
    for m in matches:
        met = [x for x in by_team[m["home_team"]] if m["away_team"] in (x["home_team"], x["away_team"]) and x["instant"] < m["instant"]]
        won = sum((x["goals_home"] > x["goals_away"]) if x["home_team"] == m["home_team"] else (x["goals_away"] > x["goals_home"]) for x in met)
        expected[m["fixture_id"]] = [*known(m["home_team"], m["instant"]), *known(m["away_team"], m["instant"]), len(met), won]
    got = {r["fixture_id"]: list(r)[5:15] for r in models.match_features(spark, small_dir).collect()}
    assert got.keys() == expected.keys()
    for fixture, values in got.items():
        assert values == pytest.approx(expected[fixture])


def test_goal_means_keep_every_total(spark, small_dir):
    fitted = models.goal_model(spark, small_dir).toPandas()
    for _, season in fitted.groupby(["league_id", "season"]):
        assert season["expected_home"].sum() == pytest.approx(season["goals_home"].sum(), abs=0.01)
        for goals, expected in ((("goals_home", "goals_away"), ("expected_home", "expected_away")),
                                (("goals_away", "goals_home"), ("expected_away", "expected_home"))):
            actual = season.groupby("home_team")[goals[0]].sum().add(season.groupby("away_team")[goals[1]].sum(), fill_value=0)
            means = season.groupby("home_team")[expected[0]].sum().add(season.groupby("away_team")[expected[1]].sum(), fill_value=0)
            assert np.allclose(actual, means, atol=0.01)


def test_title_chances_are_near_the_exact_ones():
    points, home, away = np.array([6, 5, 3]), np.array([0, 1, 2]), np.array([1, 2, 0])
    p_home, p_draw = np.array([0.5, 0.3, 0.4]), np.full(3, 0.25)
    exact = np.zeros(3)
    for results in itertools.product("HDA", repeat=3):
        table, chance = points.copy(), 1.0
        for i, result in enumerate(results):
            chance *= {"H": p_home[i], "D": p_draw[i], "A": 1 - p_home[i] - p_draw[i]}[result]
            table[home[i]] += {"H": 3, "D": 1, "A": 0}[result]
            table[away[i]] += {"H": 0, "D": 1, "A": 3}[result]
        exact += chance * (table == table.max()) / (table == table.max()).sum()
    assert np.allclose(models.title_chances(points, home, away, p_home, p_draw), exact, atol=0.01)


def test_season_chances_sum_to_one(spark, small_dir):
    seasons = models.season_simulation(spark, small_dir).toPandas()
    assert (seasons["expected_points"] >= seasons["points"]).all()
    assert np.allclose(seasons.groupby(["league_id", "season"])["title_probability"].sum(), 1)


def test_rebuild_from_landed_payloads_equals_a_daily_run(spark, small_dir):
    got = jobs.rebuild_from_bronze(spark, small_dir, "2022-04-10", "2022-04-10")
    report = {r["table_name"]: r["row_count"] for r in jobs.refresh_day(spark, small_dir).collect()}
    assert got.count() == report["gold"]


def test_a_corrected_range_reports_what_changed(spark, small_dir):
    changes = rows(jobs.rerun_corrected_range(spark, small_dir))
    reruns = {r["extract_date"] for r in jobs.payload_reruns(spark, small_dir).where("changed").collect()}
    assert {day for _, day, *_, changed in changes if changed and day} <= reruns
    assert all(changed for *_, before, after, changed in changes if before != after)
    assert [name for name, day, *_ in changes if day is None] == ["gold"]


def test_goals_that_do_not_settle_are_an_error():
    home, away, scored = np.array([0, 1, 2]), np.array([1, 2, 0]), np.array([1.0, 2.0, 5.0])
    with pytest.raises(RuntimeError, match="not settled"):
        models.fitted_goals(home, away, scored, scored[::-1], most_rounds=1)


def test_goal_means_that_vanish_only_in_the_limit():
    # Team 1 scores against team 0 all that team 0 concedes, so team 2 should never score against it.
    home, away = np.array([0, 2, 2, 3]), np.array([1, 0, 3, 2])
    means = models.fitted_goals(home, away, np.array([1.0, 0.0, 2.0, 1.0]), np.array([2.0, 1.0, 1.0, 1.0]))
    assert means[0] == pytest.approx([1, 0, 1.8, 1.2], abs=1e-4)
    assert means[1] == pytest.approx([2, 1, 0.8, 1.2], abs=1e-4)
