"""Reruns, odd inputs and stored layouts, with results worked out by hand."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pitchlake.operators.pages import Listing
from pitchlake.operators.ratings import elo_ratings
from pitchlake.plans import jobs, silver
from pitchlake.sources.lake import Lake
from pitchlake.sources.schemas import INPUT_TABLES
from pitchlake.sources.tables import read_table
from pitchlake.streaming import jobs as stream_jobs

DAY, NEXT = dt.date(2022, 4, 10), dt.date(2022, 4, 11)
GAME = '{"home_team": "A", "away_team": "B", "odd_home": "1.5", "odd_draw": "3", "odd_away": "4"}'


def payload_rows(spark, *rows):
    """Made-up captures as (payload_id, source, extract_date, run_id, payload)."""
    return spark.createDataFrame([(i, s, d, r, None, p) for i, s, d, r, p in rows], INPUT_TABLES["captured_payloads"])


def test_a_long_chain_of_teams_is_rated_once_each(spark):
    matches = spark.range(200).select(
        F.col("id").alias("fixture_id"), F.timestamp_seconds("id").alias("instant"), F.format_string("t%03d", "id").alias("home_team"),
        F.format_string("t%03d", F.col("id") + 1).alias("away_team"), F.lit(1.0).alias("score"))
    rated = elo_ratings(matches).collect()
    assert len({r["team"] for r in rated}) == len(rated) == 201
    assert sum(r["rating"] for r in rated) == pytest.approx(1500 * 201)


def test_streams_read_tables_stored_as_folders(spark, small_dir, scratch):
    for name in ("odds_rows", "team_aliases"):
        read_table(spark, small_dir, name).repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    lake = Lake(spark, f"{scratch}/lake")
    stream_jobs.stream_silver(stream_jobs.read_stream(spark, scratch, "odds_rows"), lake, "odds", read_table(spark, scratch, "team_aliases"), f"{scratch}/progress")
    streamed, batch = lake.read_silver("odds"), silver.build_silver(spark, small_dir, "odds").select(*stream_jobs.SILVER["odds"].fieldNames())
    assert streamed.count() == batch.count() > 0
    assert streamed.exceptAll(batch).isEmpty()


def odds(spark, *rows):
    return spark.createDataFrame([(d, None, h, a, o, "3", "4") for d, h, a, o in rows], INPUT_TABLES["odds_rows"])


def test_a_second_backfill_takes_corrected_input(spark, scratch):
    lake = Lake(spark, scratch)
    fixtures = spark.createDataFrame([], INPUT_TABLES["fixture_responses"])
    aliases = spark.createDataFrame([], INPUT_TABLES["team_aliases"])
    jobs.backfill_lake(lake, fixtures, odds(spark, (DAY, "A", "B", "1.5"), (NEXT, "C", "D", "2")), aliases)
    corrected = odds(spark, (DAY, "A", "B", "1.6"), (DAY, "E", "F", "2"), (NEXT, "C", "D", "2"))
    report = jobs.backfill_lake(lake, fixtures, corrected, aliases).collect()
    assert {tuple(r) for r in report} == {("fixtures", DAY, 0), ("fixtures", NEXT, 0), ("odds", DAY, 2), ("odds", NEXT, 1), ("gold", None, 0)}
    assert {(r["home_team"], r["odd_home"]) for r in lake.read_silver("odds").collect()} == {("A", "1.6"), ("E", "2"), ("C", "2")}
    assert os.path.isdir(f"{lake.silver_path('fixtures')}/process_date={DAY}")


def test_a_stopped_backfill_goes_on(spark, scratch):
    lake, batches = Lake(spark, scratch), []
    fixtures, aliases = (spark.createDataFrame([], INPUT_TABLES[n]) for n in ("fixture_responses", "team_aliases"))
    rows = odds(spark, (DAY, "A", "B", "1.5"), (NEXT, "C", "D", "2"))

    def stop(batch_no):
        raise jobs.BackfillStopped

    with pytest.raises(jobs.BackfillStopped):
        jobs.backfill_lake(lake, fixtures, rows, aliases, batch_days=1, after_commit=stop)
    report = jobs.backfill_lake(lake, fixtures, rows, aliases, batch_days=1, after_commit=batches.append)
    assert batches == [0]
    assert report.count() == 5


def test_a_day_without_payloads_and_a_repaired_one(spark, scratch):
    lake = Lake(spark, scratch)
    aliases = spark.createDataFrame([], INPUT_TABLES["team_aliases"])
    none = jobs.refresh(lake, payload_rows(spark), aliases, DAY)
    assert [r["row_count"] for r in none.collect()] == [0, 0, 0]
    jobs.refresh(lake, payload_rows(spark, (1, "odds_portal", DAY, 1, f"[{GAME}")), aliases, DAY)
    assert spark.read.json(lake.quarantine_path).count() == 1
    report = jobs.refresh(lake, payload_rows(spark, (1, "odds_portal", DAY, 1, f"[{GAME}"), (2, "odds_portal", DAY, 2, f"[{GAME}]")), aliases, DAY)
    assert {r["table_name"]: r["row_count"] for r in report.collect()} == {"fixtures": 0, "odds": 1, "gold": 0}
    assert spark.read.schema("payload string").json(lake.quarantine_path).isEmpty()


def test_counts_read_only_the_dates_asked_for(spark, scratch):
    lake = Lake(spark, scratch)
    lake.write_silver(silver.odds_ops.silver_odds(odds(spark, (DAY, "A", "B", "1"), (NEXT, "C", "D", "2")), spark.createDataFrame([], INPUT_TABLES["team_aliases"])), "odds")
    counts = lake.partition_counts("odds", spark.createDataFrame([(DAY,)], "process_date date"))
    assert [r["row_count"] for r in counts.collect()] == [1]
    plan = counts._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(process_date" in plan or "PartitionFilters: [(process_date" in plan or "PartitionFilters: [process_date" in plan


def test_the_page_count_holds_when_the_first_page_lists_nothing(spark):
    # Made-up pages: the first prints a count of one, the second must not count.
    empty = '<div id="tournamentTable"><table></table><div id="pagination"><a>1</a><a>&gt;</a><a>&gt;&gt;</a></div></div>'
    listed = ('<div id="tournamentTable"><table><tr class="center nob-border"><th><span>09 Apr 2022</span></th></tr>'
              '<tr class="odd deactivate"><td><a>A - B</a></td><td><a>1.5</a></td><td><a>3</a></td><td><a>4</a></td></tr></table></div>')
    schema = INPUT_TABLES["result_pages"]
    pages = spark.createDataFrame([(1, 1, None, empty), (1, 2, None, listed), (2, 1, None, listed)], schema)
    assert {r["snapshot_id"] for r in Listing(pages).games.collect()} == {2}


def captures(spark, *rows):
    """Made-up fixture responses of one finished match each, as (day, id, home, away, goals of the home team)."""
    template = ('{{"response_id": {i}, "extract_date": "{d}", "captured_at": "{d}T06:00:00Z", "response": [{{"fixture": {{"id": {f}, "date": "{d}", "status": "FT"}},'
                ' "teams": {{"home": {{"name": "{h}"}}, "away": {{"name": "{a}"}}}}, "score": {{"fulltime": {{"home": {g}, "away": 0}}}}}}]}}')
    lines = [template.format(i=i, d=d, f=f, h=h, a=a, g=g) for i, (d, f, h, a, g) in enumerate(rows)]
    schema = INPUT_TABLES["fixture_responses"]
    return spark.createDataFrame([(line,) for line in lines], "line string").select(F.from_json("line", schema).alias("r")).select("r.*")


def test_a_new_run_date_leaves_earlier_gold_files_alone(spark, scratch):
    lake, third = Lake(spark, scratch), dt.date(2022, 4, 12)
    aliases = spark.createDataFrame([], INPUT_TABLES["team_aliases"])
    fixtures = captures(spark, (DAY, 1, "A", "B", 1), (NEXT, 2, "A", "B", 2), (third, 3, "C", "D", 3))
    prices = odds(spark, (DAY, "A", "B", "1.5"), (third, "A", "B", "1.7"), (NEXT, "C", "D", "2"))

    def files():
        root = lake.gold_path(jobs.GOLD_BY_DATE_TABLE)
        return {day: sorted(os.listdir(f"{root}/{day}")) for day in os.listdir(root) if day.startswith("process_date=")}

    def gold():
        return sorted((r["home_team"], r["odd_home"], r["score_home_ft"]) for r in jobs.read_upserted_gold(lake).collect())

    jobs.upsert_gold(lake, fixtures, prices, aliases, [DAY])
    assert gold() == [("A", "1.5", 1)]
    jobs.upsert_gold(lake, fixtures, prices, aliases, [NEXT])
    before = files()
    assert gold() == [("A", "1.5", 1), ("A", "1.5", 2)]
    jobs.upsert_gold(lake, fixtures, prices, aliases, [third])
    after = files()
    assert {day: after[day] for day in before} == before
    assert gold() == [("A", "1.5", 1), ("A", "1.5", 2), ("A", "1.7", 1), ("A", "1.7", 2), ("C", "2", 3)]
    # A corrected first date changes what later dates paired with it, too.
    jobs.upsert_gold(lake, captures(spark, (DAY, 1, "A", "B", 5)), odds(spark), aliases, [DAY])
    assert gold() == [("A", "1.7", 2), ("A", "1.7", 5), ("C", "2", 3)]


def test_current_fixtures_survive_compaction_and_late_captures(spark, scratch):
    lake, aliases = Lake(spark, scratch), spark.createDataFrame([], INPUT_TABLES["team_aliases"])
    old, new = captures(spark, (DAY, 1, "A", "B", 0), (DAY, 2, "C", "D", 0)), captures(spark, (NEXT, 1, "A", "B", 4))
    jobs.upsert_fixtures(lake, new)
    jobs.compact_fixtures(lake)
    for late in (old, old, new):
        jobs.upsert_fixtures(lake, late)
        assert {r["id"]: r["score_home_ft"] for r in jobs.read_current(lake, aliases).collect()} == {1: 4, 2: 0}
