"""Closing odds of finished matches, from a stream of odds and a stream of results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.functions.dates import kickoff_instant
from pitchlake.functions.names import alias_lookup, canonical_names
from pitchlake.operators.fixtures import fixture_elements
from pitchlake.operators.odds import ODDS_COLUMNS
from pitchlake.sources.lake import path_exists
from pitchlake.streaming.jobs import run_available

KEPT_MICROS = 14 * 86_400_000_000
ODDS = ODDS_COLUMNS[2:]
DETAILS = {"captured_at": "timestamp", "response_id": "bigint", "element_no": "int", "league_id": "bigint", "season": "bigint",
           "home_team": "string", "away_team": "string", "odd_home": "string", "odd_draw": "string", "odd_away": "string"}
#: What is kept of both streams: one row for each capture of a game and for each match's first
#: result, and one without kickoff for the latest time that each stream has reached.
OPEN = ("source string, kickoff timestamp, id bigint, captured timestamp, "
        f"first struct<{','.join(f'{k}:{v}' for k, v in DETAILS.items())}>, latest timestamp, batch bigint")
CLOSED = ("id bigint, kickoff timestamp, league_id bigint, season bigint, home_team string, away_team string, "
          "captures bigint, close_home string, close_draw string, close_away string")


def _events(rows: DataFrame, source: str, usable) -> DataFrame:
    """Rows of one stream in the columns that both share; those not `usable` only tell the time."""
    given = [F.col(k).cast(v).alias(k) if k in rows.columns else F.lit(None).cast(v).alias(k) for k, v in DETAILS.items()]
    return rows.select(F.lit(source).alias("source"), F.when(usable, F.col("kickoff")).alias("kickoff"), F.col("id"), *given)


def odds_events(captures: DataFrame) -> DataFrame:
    """Captures before kickoff whose three odds are plain numbers above zero."""
    from pitchlake.plans.markets import priced
    return _events(captures.withColumnsRenamed({"game_id": "id", "league": "league_id"}), "odds",
                   (F.col("captured_at") < F.col("kickoff")) & priced(ODDS))


def result_events(responses: DataFrame) -> DataFrame:
    """Finished fixtures captured in the 14 days after their kickoff."""
    f = fixture_elements(responses).select(
        "captured_at", "response_id", "element_no", F.col("f.fixture.id").alias("id"), F.col("f.fixture.status").alias("status"),
        kickoff_instant(F.col("f.fixture.date")).alias("kickoff"), F.col("f.league.id").alias("league_id"),
        F.col("f.league.season").alias("season"), F.col("f.teams.home.name").alias("home_team"), F.col("f.teams.away.name").alias("away_team"))
    age = F.unix_micros("captured_at") - F.unix_micros("kickoff")
    return _events(f, "results", (F.col("status") == "FT") & F.col("id").isNotNull() & (age > 0) & (age <= KEPT_MICROS))


def with_closing(rows: DataFrame) -> DataFrame:
    """Each match's first result in `rows` with its odds there; a match without odds has 0 captures."""
    games = rows.where("kickoff is not null").select("source", "kickoff", "id", "first.*")
    keys = ["league_id", "kickoff", "home_team", "away_team"]
    odds = games.where("source = 'odds' and home_team is not null and away_team is not null").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.max_by(F.struct(*ODDS), F.struct("captured_at", "id")).alias("close"))
    return games.where("source = 'results'").drop(*ODDS).join(odds, keys, "left").select(
        "id", "kickoff", "league_id", "season", "home_team", "away_team", F.coalesce("n", F.lit(0)).cast("bigint").alias("captures"),
        *[F.col(f"close.{c}").alias(c.replace("odd", "close")) for c in ODDS])


def _open_rows(spark: SparkSession, folder: str, slot: int) -> DataFrame:
    path = f"{folder}/open/{slot}"
    return spark.read.schema(OPEN).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], OPEN)


def stream_closing(captures: DataFrame, responses: DataFrame, aliases: DataFrame, folder: str) -> None:
    """Follow both streams, each in the order of its captures, and keep every finished match's closing odds in `folder`.

    Either stream may run ahead.  Once both are more than 14 days past a kickoff, nothing
    can change that match any more: it is added to the closed ones, and its odds
    and result are forgotten.  What is open alternates between two places, so a batch that comes
    again finds what it found before and writes the same.
    """
    lookup = alias_lookup(aliases)

    def follow(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = _open_rows(spark, folder, (batch_id + 1) % 2)
        clocks = [r["latest"] for r in before.groupBy("source").agg(F.unix_micros(F.max("latest")).alias("latest")).collect()]
        limit = min(clocks) - KEPT_MICROS if len(clocks) == 2 else None
        past = F.coalesce(F.unix_micros("kickoff") < F.lit(limit), F.lit(False))
        with_closing(before.where(past)).write.mode("overwrite").parquet(f"{folder}/closed/batch={batch_id}")
        named = canonical_names(batch, ["home_team", "away_team"], lookup)
        usable = F.col("kickoff").isNotNull()
        new = named.select("source", "kickoff", F.when(usable, F.col("id")).alias("id"),
                           F.when(usable & (F.col("source") == "odds"), F.col("captured_at")).alias("captured"),
                           F.when(usable, F.struct(*DETAILS)).alias("first"), F.col("captured_at").alias("latest"))
        kept = before.where(~past).drop("batch").unionByName(new).groupBy("source", "kickoff", "id", "captured").agg(
            F.min("first").alias("first"), F.max("latest").alias("latest"))
        kept.withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(f"{folder}/open/{batch_id % 2}")

    both = odds_events(captures).unionByName(result_events(responses))
    run_available(both.writeStream.foreachBatch(follow).option("checkpointLocation", f"{folder}/checkpoint"))


def read_closing(spark: SparkSession, folder: str) -> DataFrame:
    """All finished matches so far: the closed ones, and open ones with the odds known by now."""
    slots = [_open_rows(spark, folder, slot) for slot in (0, 1)]
    batches = [rows.agg(F.max("batch")).first()[0] for rows in slots]
    last = max((b for b in batches if b is not None), default=None)
    if last is None:
        return spark.createDataFrame([], CLOSED)
    closed = spark.read.schema(f"{CLOSED}, batch bigint").parquet(f"{folder}/closed")
    return closed.where(F.col("batch") <= last).drop("batch").unionByName(with_closing(slots[last % 2]))
