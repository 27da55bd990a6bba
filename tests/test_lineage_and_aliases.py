"""Origins of gold rows, and aliases adopted in a lake that was built without them."""

import json

from pyspark.sql import functions as F

from pitchlake.plans.aliases import adopt, enlarged
from pitchlake.plans.gold import rebuild_gold
from pitchlake.plans.jobs import rebuild_from_bronze, transform_days
from pitchlake.plans.lineage import gold_lineage
from pitchlake.sources.lake import Lake
from pitchlake.sources.schemas import GOLD_COLUMNS, GOLD_MATCHES
from pitchlake.sources.tables import read_table
from tests.helpers import rows


def test_lineage_names_the_elements_of_gold(spark, small_dir, odd_dir):
    for tables_dir in (small_dir, odd_dir):
        traced = gold_lineage(spark, tables_dir).cache()
        assert rows(traced.select(*GOLD_COLUMNS)) == rows(rebuild_from_bronze(spark, tables_dir))
        payloads = {r["payload_id"]: r for r in read_table(spark, tables_dir, "captured_payloads").collect()}
        found = traced.collect()
        assert found and len({(r["fixture_payload_id"], r["fixture_index"], r["odds_payload_id"], r["odds_index"]) for r in found}) == len(found)
        for r in found:
            fixture = json.loads(payloads[r["fixture_payload_id"]]["payload"])["response"][r["fixture_index"]]
            odds = json.loads(payloads[r["odds_payload_id"]]["payload"])[r["odds_index"]]
            assert (fixture["score"]["fulltime"]["home"], fixture["score"]["halftime"]["away"]) == (r["score_home_ft"], r["score_away_ht"])
            assert [odds[c] for c in ("odd_home", "odd_draw", "odd_away")] == [r["odd_home"], r["odd_draw"], r["odd_away"]]
            assert payloads[r["fixture_payload_id"]]["extract_date"] == r["fixture_extract_date"]


def built(spark, folder, fixtures, odds, aliases):
    lake = Lake(spark, folder)
    days = [r[0] for r in fixtures.select("extract_date").union(odds.select("extract_date")).distinct().collect()]
    transform_days(lake, fixtures, odds, aliases, days)
    rebuild_gold(lake)
    return lake


def state(lake):
    return [rows(lake.read_silver("fixtures")), rows(lake.read_silver("odds")), rows(lake.read_gold(GOLD_MATCHES))]


def test_adopted_aliases_give_the_lake_they_would_have_built(spark, small_dir, scratch):
    fixtures, aliases = read_table(spark, small_dir, "fixture_responses"), read_table(spark, small_dir, "team_aliases").distinct()
    # The odds site calls one team by a made-up name, and an old alias leads to that name.
    team = fixtures.select(F.explode("response").alias("f")).groupBy("f.teams.home.name").count().join(
        aliases, F.col("name") == F.col("alias"), "left_anti").where("name is not null").orderBy(F.desc("count"), "name").first()["name"]
    called = [F.when(F.col(c) == team, F.lit("Made-up XI")).otherwise(F.col(c)).alias(c) for c in ("home_team", "away_team")]
    own = aliases.select("alias", F.when(F.col("canonical") == team, F.lit("Made-up XI")).otherwise(F.col("canonical")).alias("canonical"))
    source = read_table(spark, small_dir, "odds_rows")
    odds = source.select("extract_date", "captured_at", *called, "odd_home", "odd_draw", "odd_away")
    found = spark.createDataFrame([("Made-up XI", team), ("Never seen", "Nobody")], "spelling string, team string")

    lake = built(spark, f"{scratch}/mended", fixtures, odds, own)
    named = lake.read_silver("odds").where("home_team = 'Made-up XI' or away_team = 'Made-up XI'").cache()
    expected = (named.count(), named.select("process_date").distinct().count())
    before = lake.read_gold(GOLD_MATCHES).where(F.lit(team).isin(F.col("home_team"), F.col("away_team"))).count()
    report = {r["spelling"]: tuple(r)[1:] for r in adopt(lake, own, found).collect()}
    after = lake.read_gold(GOLD_MATCHES).where(F.lit(team).isin(F.col("home_team"), F.col("away_team"))).count()
    assert report == {"Made-up XI": (team, *expected, after - before), "Never seen": ("Nobody", 0, 0, 0)} and after > before
    stored = spark.read.parquet(f"{scratch}/mended/team_aliases")
    assert rows(stored) == rows(enlarged(own, found))
    assert stored.join(stored.select(F.col("alias").alias("canonical")), "canonical").count() == 0
    mended = state(lake)
    assert mended == state(built(spark, f"{scratch}/scratch", fixtures, odds, stored))
    again = adopt(lake, stored, found).collect()
    assert state(lake) == mended and all(tuple(r)[2:] == (0, 0, 0) for r in again)
