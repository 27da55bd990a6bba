"""One made-up day, worked out by hand, from captured payloads to silver commentary and gold."""

import datetime as dt
import json

from pitchlake.plans import jobs
from pitchlake.sources.lake import Lake
from pitchlake.sources.schemas import GOLD_MATCHES, INPUT_TABLES
from tests.helpers import rows

DAY = dt.date(2022, 4, 10)


def fixture(number, kickoff, home, away, half, full):
    return {"fixture": {"id": number, "date": f"2022-04-09T{kickoff}:00-03:00"}, "league": {"id": 71, "season": 2022},
            "teams": {"home": {"name": home}, "away": {"name": away}},
            "score": {"halftime": dict(zip(("home", "away"), half)), "fulltime": dict(zip(("home", "away"), full))}}


def comment(team, minute, second, shown, text):
    return {"team": team, "minute": minute, "second": second, "represent_min": shown, "text": text}


def test_a_day_worked_by_hand(spark, scratch):
    fixtures = {"response": [fixture(1, "21:30", "Atletico Goianiense", "Flamengo", (0, 1), (2, 3)),
                             fixture(2, "16:00", "Ceara", "Botafogo", (1, 1), (1, 1)),
                             fixture(3, "19:00", "America Mineiro", "Palmeiras", (None, None), (None, None))]}
    names = ("home_team", "away_team", "odd_home", "odd_draw", "odd_away")
    odds = [dict(zip(names, game)) for game in (("Atletico-GO", "Flamengo", "4.10", "3.30", "1.95"), ("Ceará", "Botafogo", "2.00", "3.20", "3.90"),
                                                ("America-MG", "Palmeiras", "3.60", "3.20", "2.10"))]
    commentary = {"matches": [{"match_id": "7", "comments": [comment(1, "12", "30", "13'", "Goal"), comment(2, "45+2", "7.9", "45+2'", "Foul"),
                                                             comment(None, "90", "0", "90'", "Full time")]},
                              {"match_id": "8", "comments": []}],
                  "teams": [{"id": 1, "name": "Sao Paulo"}, {"id": 2, "name": "Santos FC"}]}
    at = dt.datetime(2022, 4, 10, 6)
    payloads = spark.createDataFrame(
        [(i, source, DAY, 1, at, json.dumps(value, ensure_ascii=False)) for i, (source, value) in enumerate(
            [("api_football", fixtures), ("odds_portal", odds), ("who_scored", commentary)])], INPUT_TABLES["captured_payloads"])
    aliases = spark.createDataFrame([("Atletico Goianiense", "Atletico-GO"), ("America Mineiro", "America-MG"), ("Sao Paulo", "São Paulo"),
                                     ("Santos FC", "Santos")], "alias string, canonical string")
    lake = Lake(spark, f"{scratch}/lake")
    report = {r["table_name"]: r["row_count"] for r in jobs.refresh(lake, payloads, aliases, DAY, with_commentary=True).collect()}
    assert report == {"fixtures": 3, "odds": 3, "commentary": 3, "gold": 2}
    assert rows(lake.read_gold(GOLD_MATCHES)) == [
        ("2022-04-09T19:00:00-03:00", "America-MG", "Palmeiras", "3.60", "3.20", "2.10", None, None, None, None),
        ("2022-04-09T21:30:00-03:00", "Atletico-GO", "Flamengo", "4.10", "3.30", "1.95", 2, 3, 0, 1)]
    told = lake.read_silver("commentary").orderBy("represent_min").drop("process_date").collect()
    assert [tuple(r) for r in told] == [(7, 12, "13'", 30, "São Paulo", "Goal"), (7, None, "45+2'", 7, "Santos", "Foul"),
                                        (7, 90, "90'", 0, None, "Full time")]
