"""Monthly forecasts: only earlier months count, and they beat the average."""

import math

import pytest
from pyspark.sql import functions as F

from pitchlake.plans import forecast as fc
from pitchlake.plans.models import named_matches
from tests.helpers import rows


def forecasts(matches, folder):
    fc.train(matches, folder)
    return fc.forecast(matches, folder)


def test_later_scores_change_nothing(spark, small_dir, scratch):
    matches = fc.with_month(named_matches(spark, small_dir).where("instant is not null")).cache()
    months = sorted(r["month"] for r in matches.select("month").distinct().collect())
    month = months[len(months) // 2]
    changed = matches.withColumn("margin", F.when(F.col("month") >= F.lit(month), -F.col("margin")).otherwise(F.col("margin"))).withColumn(
        "result", F.when(F.col("month") >= F.lit(month), F.lit("draw")).otherwise(F.col("result")))
    first, second = (forecasts(m, f"{scratch}/{i}").where(F.col("month") <= F.lit(month)).drop("result") for i, m in enumerate((matches, changed)))
    assert rows(first) == rows(second)
    assert first.count() == matches.where((F.col("month") <= F.lit(month)) & (F.col("month") > F.lit(months[0]))).count()


def test_forecasts_beat_the_average(spark, data_root):
    found = fc.match_forecast(spark, f"{data_root}/sf0.01").cache()
    chances = [F.col(f"prob_{r}") for r in fc.RESULTS]
    assert found.where((F.least(*chances) <= 0) | (F.abs(sum(chances) - 1) > 1e-6)).count() == 0
    matches = fc.with_month(named_matches(spark, f"{data_root}/sf0.01").where("instant is not null")).cache()
    results = matches.select("fixture_id", "result")
    given = F.coalesce(*[F.when(F.col("result") == r, F.col(f"prob_{r}")) for r in fc.RESULTS])
    loss = found.join(results, "fixture_id").agg(F.avg(-F.log(given))).first()[0]
    shares = {r["month"]: r for r in fc.chances(matches.withColumn("step", F.lit(0))).where("step is null").collect()}
    after = [r for r in matches.select("month", "result").collect() if r["month"] in shares]
    average = sum(-math.log(shares[r["month"]][r["result"]]) for r in after) / len(after)
    assert len(after) == found.count() > 1000
    assert loss < average - 0.01


def test_worked_month(spark, scratch):
    matches = spark.createDataFrame([
        (1, 0, "A", "B", 2, 0), (2, 0, "B", "A", 0, 1), (3, 40 * 86_400_000_000, "A", "B", 0, 0), (4, 40 * 86_400_000_000, "C", "D", 1, 3),
    ], "fixture_id bigint, instant bigint, home_team string, away_team string, goals_home bigint, goals_away bigint")
    # Home teams were 0.5 goals ahead on average; A had a margin of 3 with one match at either ground.
    found = {r["fixture_id"]: r for r in forecasts(fc.with_month(matches), scratch).collect()}
    assert set(found) == {3, 4}
    strength = {(str(r["month"]), r["team"]): r["strength"] for r in spark.read.parquet(f"{scratch}/strengths").collect()}
    assert strength[("1970-02-01", "A")] == pytest.approx(0.3) and strength[("1970-02-01", "B")] == pytest.approx(-0.3)
    assert strength[("1970-01-01", "A")] == strength[("1970-02-01", "C")] == 0
    # A leads B by 0.6 goals, a step (2) without earlier matches, so the average holds: one home win, one away win, one added to each.
    assert [found[3][f"prob_{r}"] for r in fc.RESULTS] == pytest.approx([0.4, 0.2, 0.4])
    assert [found[4][f"prob_{r}"] for r in fc.RESULTS] == pytest.approx([(1 + 30 * 0.4) / 32, 30 * 0.2 / 32, (1 + 30 * 0.4) / 32])


def test_one_month_gives_no_forecast(spark, scratch):
    matches = spark.createDataFrame([(1, 0, "A", "B", 2, 0)],
                                    "fixture_id bigint, instant bigint, home_team string, away_team string, goals_home bigint, goals_away bigint")
    assert forecasts(fc.with_month(matches), scratch).count() == 0
