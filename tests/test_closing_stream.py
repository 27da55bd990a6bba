"""Closing odds from two streams: what is final is filed, and its odds and result are forgotten."""

import datetime as dt

from pyspark.sql import functions as F

from pitchlake.sources.schemas import INPUT_TABLES
from pitchlake.streaming.closing import read_closing, stream_closing
from pitchlake.streaming.jobs import read_stream


def at(day, hour=12):
    return dt.datetime(2022, 3, 1, hour) + dt.timedelta(days=day)


def result(n, captured, kickoff_day, status="FT"):
    fixture = {"fixture": {"id": n, "date": f"{at(kickoff_day):%Y-%m-%dT%H:%M:%S}+00:00", "status": status},
               "league": {"id": 1, "season": 2022, "round": None},
               "teams": {"home": {"id": 1, "name": f"H{n}"}, "away": {"id": 2, "name": f"A{n}"}},
               "score": {"halftime": None, "fulltime": {"home": 1, "away": 0}}}
    return {"response_id": captured.day * 100 + n, "extract_date": captured.date(), "captured_at": captured, "league": 1, "season": 2022,
            "response": [fixture]}


def odds(n, captured, kickoff_day, price):
    return {"game_id": n, "captured_at": captured, "league": 1, "kickoff": at(kickoff_day), "home_team": f"H{n}", "away_team": f"A{n}",
            "odd_home": price, "odd_draw": "3.0", "odd_away": "4.0"}


def test_final_matches_are_filed_and_forgotten(spark, scratch):
    # Made-up games 1 to 4; in each step, what arrives of the odds and of the results.
    steps = [
        ([odds(1, at(0), 2, "1.5"), odds(1, at(0), 2, "1.5"), odds(2, at(1), 3, "2.0")], [result(1, at(3), 2), result(2, at(30), 29)]),
        ([odds(1, at(1), 2, "1.6"), odds(1, at(2, 13), 2, "9.9"), odds(1, at(1, 13), 2, "-")], []),
        ([odds(3, at(20), 25, "1.7")], [result(3, at(31), 25, "PST")]),
        ([], [result(3, at(32), 25), result(4, at(33), 10), result(1, at(33), 2)]),
    ]
    aliases = spark.createDataFrame([("H3", "Third")], "alias string, canonical string")
    for captures, results in steps:
        for name, rows in (("odds_captures", captures), ("fixture_responses", results)):
            spark.createDataFrame(rows, INPUT_TABLES[name]).write.mode("append").parquet(f"{scratch}/in/{name}.parquet")
        for _ in range(2):
            stream_closing(*[read_stream(spark, f"{scratch}/in", name) for name in ("odds_captures", "fixture_responses")], aliases, f"{scratch}/out")
    found = {(r["id"], r["home_team"], r["captures"], r["close_home"]) for r in read_closing(spark, f"{scratch}/out").collect()}
    assert found == {(1, "H1", 2, "1.6"), (2, "H2", 0, None), (3, "Third", 1, "1.7")}
    filed = spark.read.parquet(f"{scratch}/out/closed")
    assert [r["id"] for r in filed.collect()] == [1]
    last = max((spark.read.parquet(f"{scratch}/out/open/{slot}") for slot in (0, 1)), key=lambda rows: rows.agg(F.max("batch")).first()[0])
    assert {r["id"] for r in last.where("kickoff is not null").collect()} == {2, 3}


def test_nothing_arrived(spark, scratch):
    assert read_closing(spark, scratch).count() == 0
