"""Monthly forecasts of matches from earlier results alone, for matches that have no odds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchlake.plans.models import DAY_MICROS, named_matches
from pitchlake.session import fresh_folder, materialize

RESULTS = ("home", "draw", "away")
#: A team's strength is its mean margin, as if it had drawn this many further matches.
DRAWN = 8
#: Matches are told apart by their teams' difference in strength in steps of this many goals.
STEP = 0.4
#: A step's shares of results count together with this many matches that went like all others.
AVERAGE = 30
WIDEST_MARGIN = 3


def _before(*keys: str):
    return Window.partitionBy(*keys).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)


def with_month(matches: DataFrame) -> DataFrame:
    """Matches with the UTC month of their kickoff, result and margin (at most 3 goals)."""
    gap = F.col("goals_home") - F.col("goals_away")
    day = F.date_from_unix_date(F.floor(F.col("instant") / DAY_MICROS).cast("int"))
    return matches.select("fixture_id", "home_team", "away_team", F.trunc(day, "month").alias("month"),
                          F.when(gap > 0, "home").when(gap == 0, "draw").otherwise("away").alias("result"),
                          F.greatest(F.least(gap, F.lit(WIDEST_MARGIN)), F.lit(-WIDEST_MARGIN)).alias("margin"))


def strengths(matches: DataFrame) -> DataFrame:
    """(month, team, strength) for each month in which a team plays, from its matches in earlier months.

    Strength is in goals a match, less the advantage that home teams had until then.
    """
    def side(name: str, sign: int) -> Column:
        return F.struct(F.col(f"{name}_team").alias("team"), F.lit(sign).alias("ground"), (sign * F.col("margin")).alias("margin"))

    played = matches.select("month", F.inline(F.array(side("home", 1), side("away", -1)))).groupBy("team", "month").agg(
        F.sum("margin").alias("margin"), F.sum("ground").alias("ground"), F.count(F.lit(1)).alias("n"))
    # One row a month, so that one window over all of them stays small.
    grounds = matches.groupBy("month").agg(F.sum("margin").alias("margin"), F.count(F.lit(1)).alias("n")).withColumn("all", F.lit(1))
    advantage = grounds.select("month", (F.sum("margin").over(_before("all")) / F.sum("n").over(_before("all"))).alias("advantage"))
    sums = played.select("month", "team", *[F.coalesce(F.sum(c).over(_before("team")), F.lit(0)).alias(c) for c in ("margin", "ground", "n")])
    return sums.join(advantage, "month").select(
        "month", "team", ((F.col("margin") - F.coalesce("advantage", F.lit(0.0)) * F.col("ground")) / (F.col("n") + DRAWN)).alias("strength"))


def with_step(matches: DataFrame, strength: DataFrame) -> DataFrame:
    """Matches with the step that their teams' difference in strength falls in."""
    for name in ("home", "away"):
        matches = matches.join(strength.select("month", F.col("team").alias(f"{name}_team"), F.col("strength").alias(name)),
                               ["month", f"{name}_team"], "left")
    gap = F.coalesce("home", F.lit(0.0)) - F.coalesce("away", F.lit(0.0))
    return matches.withColumn("step", F.round(gap / STEP).cast("int")).drop("home", "away")


def chances(matches: DataFrame) -> DataFrame:
    """(month, step, home, draw, away): for each month after the first, how matches went in earlier months.

    The row without a step holds the shares of all matches, with one added to each count.
    """
    months = sorted(r["month"] for r in matches.select("month").distinct().collect())
    if len(months) < 2:
        return matches.sparkSession.createDataFrame([], "month date, step int, home double, draw double, away double")
    counts = matches.groupBy("month", "step").agg(*[F.count(F.when(F.col("result") == r, 1)).alias(r) for r in RESULTS])
    later = F.filter(F.array(*[F.lit(m) for m in months]), lambda m: m > F.col("month"))
    known = counts.select(F.explode(later).alias("month"), "step", *RESULTS).groupBy("month", "step").agg(*[F.sum(r).alias(r) for r in RESULTS])
    total = known.groupBy("month").agg(*[(F.sum(r) + 1).alias(f"all_{r}") for r in RESULTS])
    share = {r: F.col(f"all_{r}") / sum(F.col(f"all_{x}") for x in RESULTS) for r in RESULTS}
    n = sum(F.col(r) for r in RESULTS)
    steps = known.join(total, "month").select("month", "step", *[((F.col(r) + AVERAGE * share[r]) / (n + AVERAGE)).alias(r) for r in RESULTS])
    return steps.unionByName(total.select("month", F.lit(None).cast("int").alias("step"), *[share[r].alias(r) for r in RESULTS]))


def train(matches: DataFrame, folder: str) -> None:
    """Store each month's model in `folder`: the teams' strengths and the chances by difference in strength."""
    spark = matches.sparkSession
    strengths(matches).write.parquet(f"{folder}/strengths")
    chances(with_step(matches, spark.read.parquet(f"{folder}/strengths"))).write.parquet(f"{folder}/chances")


def forecast(matches: DataFrame, folder: str) -> DataFrame:
    """Each match after the first month with the chances its month's stored model gives, and those of all matches."""
    spark = matches.sparkSession
    model = spark.read.parquet(f"{folder}/chances")
    average = model.where("step is null").select("month", *[F.col(r).alias(f"average_{r}") for r in RESULTS])
    placed = with_step(matches, spark.read.parquet(f"{folder}/strengths")).join(average, "month")
    return placed.join(model, ["month", "step"], "left").select(
        "fixture_id", "month", "home_team", "away_team", "result",
        *[F.coalesce(r, f"average_{r}").alias(f"prob_{r}") for r in RESULTS], *[f"average_{r}" for r in RESULTS])


def losses(forecasts: DataFrame) -> DataFrame:
    """(month, matches, log_loss, average_log_loss): how far each month's forecasts were off, next to
    forecasts that give every match the shares of results until then."""
    def loss(prefix: str) -> Column:
        given = F.coalesce(*[F.when(F.col("result") == r, F.col(f"{prefix}_{r}")) for r in RESULTS])
        return F.avg(-F.log(given))

    return forecasts.groupBy("month").agg(F.count(F.lit(1)).alias("matches"), loss("prob").alias("log_loss"),
                                          loss("average").alias("average_log_loss"))


def match_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chances of a home win, draw and away win for every match after the first month.

    Each month's model knows the results of earlier months only.  The models and the
    losses by month are stored, so that forecasts can be repeated and judged.
    """
    matches = materialize(with_month(named_matches(spark, tables_dir).where("instant is not null")), "matches")
    folder = fresh_folder(spark, "forecasts")
    train(matches, folder)
    found = forecast(matches, folder)
    losses(found).write.parquet(f"{folder}/losses")
    return found.select("fixture_id", "month", "home_team", "away_team", *[f"prob_{r}" for r in RESULTS])
