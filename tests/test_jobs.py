"""Lake jobs on small tables built by the tests (all names and values made up)."""

import datetime as dt

from pyspark.sql import functions as F

from pitchlake.operators.matches import pair_matches
from pitchlake.plans import jobs
from pitchlake.sources.lake import Lake
from pitchlake.sources.schemas import (CAPTURED_PAYLOADS, COMMENTARY_DOCS, FIXTURE_RESPONSES, ODDS_ROWS,
                                       TEAM_ALIASES)
from pitchlake.sources.tables import read_table
from tests.helpers import rows

D = dt.date
T0 = dt.datetime(2022, 4, 10, 6, 0)


def element(fid, date, home, away, ft=(1, 0), status="FT"):
    return {"fixture": {"id": fid, "date": date, "status": status}, "league": {"id": 71, "season": 2022, "round": "r"},
            "teams": {"home": {"id": 1, "name": home}, "away": {"id": 2, "name": away}},
            "score": {"halftime": {"home": 0, "away": 0}, "fulltime": {"home": ft[0], "away": ft[1]}}}


def write_tables(spark, folder, responses, odds, aliases=(("Sao Paulo", "São Paulo"),)):
    spark.createDataFrame(responses, FIXTURE_RESPONSES).write.parquet(f"{folder}/fixture_responses.parquet")
    spark.createDataFrame(odds, ODDS_ROWS).write.parquet(f"{folder}/odds_rows.parquet")
    spark.createDataFrame(list(aliases), TEAM_ALIASES).write.parquet(f"{folder}/team_aliases.parquet")
    spark.createDataFrame([], COMMENTARY_DOCS).write.parquet(f"{folder}/commentary_docs.parquet")


def sample(spark, folder):
    responses = [
        (1, D(2022, 4, 10), T0, 71, 2022, [element(10, "2022-04-09T21:30:00-03:00", "Sao Paulo", "Santos")]),
        (2, D(2022, 4, 11), T0, 71, 2022, [element(11, "2022-04-10T16:00:00-03:00", "Santos", "Ceará"),
                                            element(12, "2022-04-10T18:00:00-03:00", None, "Ceará")]),
        (3, D(2022, 4, 12), T0, 71, 2022, []),
        (4, D(2022, 4, 13), T0, 71, 2022, None),
    ]
    odds = [
        (D(2022, 4, 10), T0, "São Paulo", "Santos", "1.80", "3.40", "4.75"),
        (D(2022, 4, 10), T0, "São Paulo", "Santos", "1.80", "3.40", "4.75"),
        (D(2022, 4, 11), T0, "Santos", "Ceará", "-", "", None),
        (D(2022, 4, 14), T0, "Ceará", "Santos", "2.00", "3.00", "4.00"),
    ]
    write_tables(spark, folder, responses, odds)


def test_bronze_to_silver_writes_and_replaces_one_date(spark, scratch):
    sample(spark, f"{scratch}/in")
    lake_root = f"{scratch}/lake"
    report = jobs.bronze_to_silver(spark, f"{scratch}/in", "2022-04-10", dest=lake_root)
    assert sorted(tuple(r) for r in report.collect()) == [("fixtures", D(2022, 4, 10), 1), ("odds", D(2022, 4, 10), 2)]
    again = jobs.bronze_to_silver(spark, f"{scratch}/in", "2022-04-10", dest=lake_root)
    assert rows(again) == rows(report)
    lake = Lake(spark, lake_root)
    assert lake.read_silver("odds").count() == 2
    jobs.bronze_to_silver(spark, f"{scratch}/in", "2022-04-11", dest=lake_root)
    assert lake.read_silver("fixtures").count() == 3

    # The 2022-04-10 input is now made empty: a rerun must empty its partitions.
    write_tables(spark, f"{scratch}/in2",
                 [(1, D(2022, 4, 10), T0, 71, 2022, [])], [(D(2022, 4, 9), T0, "a", "b", "1", "2", "3")])
    emptied = jobs.bronze_to_silver(spark, f"{scratch}/in2", "2022-04-10", dest=lake_root)
    assert sorted(tuple(r) for r in emptied.collect()) == [("fixtures", D(2022, 4, 10), 0), ("odds", D(2022, 4, 10), 0)]
    assert lake.read_silver("odds").where(F.col("process_date") == D(2022, 4, 10)).count() == 0
    assert lake.read_silver("fixtures").where(F.col("process_date") == D(2022, 4, 11)).count() == 2


def test_backfill_equals_daily_runs_then_gold(spark, scratch):
    sample(spark, f"{scratch}/in")
    report = jobs.backfill(spark, f"{scratch}/in")
    daily_root = f"{scratch}/daily"
    expected = []
    for day in ("2022-04-10", "2022-04-11", "2022-04-12", "2022-04-13", "2022-04-14"):
        expected += [tuple(r) for r in jobs.bronze_to_silver(spark, f"{scratch}/in", day, dest=daily_root).collect()]
    expected.append(tuple(jobs.rebuild_gold(Lake(spark, daily_root)).first()))
    assert sorted(map(tuple, report.collect()), key=repr) == sorted(expected, key=repr)
    assert ("gold", None, 3) in expected


def test_resume_after_stop_finishes_the_range(spark, scratch, small_dir):
    whole = jobs.backfill(spark, small_dir)
    resumed = jobs.resume_after_stop(spark, small_dir, batch_days=60, stop_after_batches=2)
    assert rows(resumed) == rows(whole)


def test_resume_redoes_a_partly_written_batch(spark, scratch):
    sample(spark, f"{scratch}/in")
    lake = Lake(spark, f"{scratch}/lake")
    inputs = [read_table(spark, f"{scratch}/in", n) for n in ("fixture_responses", "odds_rows", "team_aliases")]
    # A stopped run left a fixtures partition without committing its date.
    stale = spark.createDataFrame([(99, "x", 71, "A", "B", 0, 0, 0, 0, D(2022, 4, 11))],
                                  lake.read_silver("fixtures").schema)
    lake.write_silver(stale, "fixtures")
    report = jobs.backfill_lake(lake, *inputs, batch_days=2)
    fresh = jobs.backfill_lake(Lake(spark, f"{scratch}/fresh"), *inputs)
    assert rows(report) == rows(fresh)
    assert rows(lake.read_silver("fixtures")) == rows(Lake(spark, f"{scratch}/fresh").read_silver("fixtures"))


def test_land_bronze_keeps_latest_run_text_unchanged(spark, scratch):
    # Made-up captures: run 2 repairs a cut-off payload of run 1.
    payloads = [
        (1, "odds_portal", D(2022, 4, 10), 1, T0, '[{"home_team": "Grêmio", "away'),
        (2, "odds_portal", D(2022, 4, 10), 2, T0, '[{"home_team": "Grêmio", "away_team": "Avaí"}]'),
        (3, "odds_portal", D(2022, 4, 10), 2, T0, ""),
        (4, "api_football", D(2022, 4, 10), 1, T0, '{"response": []}'),
    ]
    spark.createDataFrame(payloads, CAPTURED_PAYLOADS).write.parquet(f"{scratch}/in/captured_payloads.parquet")
    lake = Lake(spark, f"{scratch}/lake")
    kept = jobs.land(lake, read_table(spark, f"{scratch}/in", "captured_payloads"))
    assert sorted(r["payload_id"] for r in kept.collect()) == [2, 3, 4]
    landed = sorted(r["payload"] for r in jobs.read_bronze(lake).collect())
    assert landed == sorted(["", '[{"home_team": "Grêmio", "away_team": "Avaí"}]', '{"response": []}'])


def test_validate_payloads(spark, scratch):
    # Made-up payloads, some deliberately broken.
    cases = [
        ("api_football", '{"get": "fixtures", "errors": [], "response": [{"fixture": {"id": 1, "date": "d"}}]}', True),
        ("api_football", '{"response": []}', True),
        ("api_football", '{"response": null}', True),
        ("api_football", '{"response": [{"fixture": {"id": "1"}}]}', False),
        ("api_football", '{"response": [{"fixture"', False),
        ("api_football", "", False),
        ("api_football", "[]", False),
        ("odds_portal", "[]", True),
        ("odds_portal", '[{"home_team": "a", "odd_home": "1.2"}]', True),
        ("odds_portal", '{"response": []}', False),
        ("odds_portal", "[null]", False),
        ("who_scored", '{"matches": [], "teams": []}', True),
        ("who_scored", '{"matches": [{"match_id": "1", "comments": [{"team": "3"}]}]}', False),
        ("elsewhere", "[]", False),
    ]
    frame = spark.createDataFrame([(i, s, D(2022, 4, 10), 1, T0, p) for i, (s, p, _) in enumerate(cases)],
                                  CAPTURED_PAYLOADS)
    frame.write.parquet(f"{scratch}/in/captured_payloads.parquet")
    got = {r["payload_id"]: r["valid"] for r in jobs.validate_payloads(spark, f"{scratch}/in").collect()}
    assert got == {i: ok for i, (_, _, ok) in enumerate(cases)}


def test_refresh_day_is_repeatable(spark, small_dir, scratch):
    lake = Lake(spark, f"{scratch}/lake")
    payloads = read_table(spark, small_dir, "captured_payloads")
    aliases = read_table(spark, small_dir, "team_aliases")
    first = rows(jobs.refresh(lake, payloads, aliases, D(2022, 4, 10)))
    tables = {t: rows(lake.read_silver(t)) for t in ("fixtures", "odds")}
    gold = rows(lake.read_gold(jobs.GOLD_MATCHES))
    second = rows(jobs.refresh(lake, payloads, aliases, D(2022, 4, 10)))
    assert second == first
    assert {t: rows(lake.read_silver(t)) for t in ("fixtures", "odds")} == tables
    assert rows(lake.read_gold(jobs.GOLD_MATCHES)) == gold
    assert {r[0] for r in first} == {"fixtures", "odds", "gold"}
    assert rows(jobs.refresh_day(spark, small_dir, "2022-04-10")) == first


def test_upsert_gold_equals_rebuild_after_every_application(spark, scratch):
    sample(spark, f"{scratch}/in")
    fixtures, odds, aliases = (read_table(spark, f"{scratch}/in", n)
                               for n in ("fixture_responses", "odds_rows", "team_aliases"))
    lake = Lake(spark, f"{scratch}/lake")
    for days in ([14], [10], [11], [10], [12, 10]):
        jobs.upsert_gold(lake, fixtures, odds, aliases, [D(2022, 4, day) for day in days])
        expected = pair_matches(lake.read_silver("fixtures"), lake.read_silver("odds"))
        assert rows(jobs.read_upserted_gold(lake)) == rows(expected)


def test_merge_fixture_updates_is_order_free(spark, odd_dir):
    merged = jobs.merge_fixture_updates(spark, odd_dir, batches=3)
    once = jobs.merge_fixture_updates(spark, odd_dir, batches=1)
    assert rows(merged) == rows(once)


def test_json_lake(spark, scratch):
    sample(spark, f"{scratch}/in")
    lake = Lake(spark, f"{scratch}/lake", fmt="json")
    inputs = [read_table(spark, f"{scratch}/in", n) for n in ("fixture_responses", "odds_rows", "team_aliases")]
    report = jobs.backfill_lake(lake, *inputs)
    parquet = jobs.backfill_lake(Lake(spark, f"{scratch}/parquet"), *inputs)
    assert rows(report) == rows(parquet)
    gold = pair_matches(lake.read_silver("fixtures"), lake.read_silver("odds"))
    lake.write_gold(gold)
    assert rows(lake.read_gold(gold.schema)) == rows(gold)


def test_run_date_and_stamp(spark):
    from pitchlake.functions.dates import file_stamp, run_date_for_match
    frame = spark.createDataFrame([(D(2022, 4, 9),)], "d date")
    got = frame.select(run_date_for_match(F.col("d")).alias("r"), file_stamp(run_date_for_match(F.col("d"))).alias("s")).first()
    assert (got["r"], got["s"]) == (D(2022, 4, 10), "20220410")


def test_refresh_with_commentary_matches_the_commentary_table(spark, scratch, small_dir):
    day = D(2022, 4, 10)
    lake = Lake(spark, f"{scratch}/lake")
    report = jobs.refresh(lake, read_table(spark, small_dir, "captured_payloads"),
                          read_table(spark, small_dir, "team_aliases"), day, with_commentary=True)
    counts = {r["table_name"]: r["row_count"] for r in report.collect()}
    assert "commentary" in counts
    assert counts["commentary"] == lake.read_silver("commentary").count()


def test_repartitioned_inputs_give_the_same_gold(spark, small_dir):
    from pitchlake.functions.names import alias_lookup
    from pitchlake.operators.fixtures import silver_fixtures
    from pitchlake.operators.odds import silver_odds
    lookup = alias_lookup(read_table(spark, small_dir, "team_aliases"))
    responses = read_table(spark, small_dir, "fixture_responses")
    odds = read_table(spark, small_dir, "odds_rows")
    baseline = rows(pair_matches(silver_fixtures(responses, lookup), silver_odds(odds, lookup)))
    for parts in (1, 3, 17):
        spread = pair_matches(silver_fixtures(responses.repartition(parts), lookup),
                              silver_odds(odds.repartition(parts, "home_team"), lookup))
        assert rows(spread) == baseline


def test_command_line_runs_the_daily_transform_and_gold(spark, scratch, capsys):
    from pitchlake.__main__ import main
    sample(spark, f"{scratch}/in")
    main(["bronze-to-silver", "--src", f"{scratch}/in", "--dest", f"{scratch}/lake", "--process-date", "2022-04-10"])
    main(["gold", "--dest", f"{scratch}/lake"])
    out = capsys.readouterr().out
    assert "fixtures" in out and "gold" in out
    assert Lake(spark, f"{scratch}/lake").read_gold(jobs.GOLD_MATCHES).count() == 2


def test_command_line_rebuilds_a_range_of_landed_days(spark, scratch, small_dir, capsys):
    """Only the days in the range get silver, the same as when each is refreshed on its own."""
    from pitchlake.__main__ import main
    days = [D(2022, 4, 9), D(2022, 4, 10), D(2022, 4, 11)]
    for day in days:
        main(["land", "--src", small_dir, "--dest", f"{scratch}/lake", "--process-date", str(day)])
    main(["rebuild", "--src", small_dir, "--dest", f"{scratch}/lake", "--start", str(days[1]), "--end", str(days[2])])
    capsys.readouterr()
    rebuilt, daily = Lake(spark, f"{scratch}/lake"), Lake(spark, f"{scratch}/daily")
    for day in days[1:]:
        jobs.refresh(daily, read_table(spark, small_dir, "captured_payloads"), read_table(spark, small_dir, "team_aliases"), day)
    for name in ("fixtures", "odds"):
        found = rebuilt.read_silver(name)
        assert {r[0] for r in found.select("process_date").distinct().collect()} <= set(days[1:])
        assert rows(found) == rows(daily.read_silver(name).select(found.columns)) != []
    assert rows(rebuilt.read_gold(jobs.GOLD_MATCHES)) == rows(daily.read_gold(jobs.GOLD_MATCHES))
