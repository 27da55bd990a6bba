"""Declared schemas for every input, bronze payload, silver and gold table.

Schemas are declared rather than inferred: inference costs a pass over the
data, and its result changes with the day's content (an all-NULL score or an
empty day would otherwise change or lose columns).
"""

from __future__ import annotations

from pyspark.sql import types as T

# One element of a fixture API `response` array.
FIXTURE_ELEMENT = T.StructType([
    T.StructField("fixture", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("status", T.StringType()),
    ])),
    T.StructField("league", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("season", T.LongType()),
        T.StructField("round", T.StringType()),
    ])),
    T.StructField("teams", T.StructType([
        T.StructField("home", T.StructType([
            T.StructField("id", T.LongType()),
            T.StructField("name", T.StringType()),
        ])),
        T.StructField("away", T.StructType([
            T.StructField("id", T.LongType()),
            T.StructField("name", T.StringType()),
        ])),
    ])),
    T.StructField("score", T.StructType([
        T.StructField("halftime", T.StructType([
            T.StructField("home", T.LongType()),
            T.StructField("away", T.LongType()),
        ])),
        T.StructField("fulltime", T.StructType([
            T.StructField("home", T.LongType()),
            T.StructField("away", T.LongType()),
        ])),
    ])),
])

# One scraped game, as the odds site prints it.
ODDS_ELEMENT = T.StructType([
    T.StructField("home_team", T.StringType()),
    T.StructField("away_team", T.StringType()),
    T.StructField("odd_home", T.StringType()),
    T.StructField("odd_draw", T.StringType()),
    T.StructField("odd_away", T.StringType()),
])

COMMENT = T.StructType([
    T.StructField("team", T.LongType()),
    T.StructField("minute", T.StringType()),
    T.StructField("second", T.StringType()),
    T.StructField("represent_min", T.StringType()),
    T.StructField("text", T.StringType()),
])

COMMENTARY_MATCH = T.StructType([
    T.StructField("match_id", T.StringType()),
    T.StructField("comments", T.ArrayType(COMMENT)),
])

TEAM_ENTRY = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
])

# Input tables of the daily lake.
FIXTURE_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("extract_date", T.DateType()),
    T.StructField("captured_at", T.TimestampType()),
    T.StructField("league", T.LongType()),
    T.StructField("season", T.LongType()),
    T.StructField("response", T.ArrayType(FIXTURE_ELEMENT)),
])

ODDS_ROWS = T.StructType([
    T.StructField("extract_date", T.DateType()),
    T.StructField("captured_at", T.TimestampType()),
    *ODDS_ELEMENT.fields,
])

RESULT_PAGES = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("captured_at", T.TimestampType()),
    T.StructField("html", T.StringType()),
])

PAGE_TARGETS = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("target_date", T.DateType()),
])

COMMENTARY_DOCS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("extract_date", T.DateType()),
    T.StructField("captured_at", T.TimestampType()),
    T.StructField("matches", T.ArrayType(COMMENTARY_MATCH)),
    T.StructField("teams", T.ArrayType(TEAM_ENTRY)),
])

CAPTURED_PAYLOADS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("extract_date", T.DateType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("captured_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

TEAM_ALIASES = T.StructType([
    T.StructField("alias", T.StringType()),
    T.StructField("canonical", T.StringType()),
])

ODDS_CAPTURES = T.StructType([
    T.StructField("game_id", T.LongType()),
    T.StructField("captured_at", T.TimestampType()),
    T.StructField("league", T.LongType()),
    T.StructField("kickoff", T.TimestampType()),
    *ODDS_ELEMENT.fields,
])

INPUT_TABLES = {
    "fixture_responses": FIXTURE_RESPONSES,
    "odds_rows": ODDS_ROWS,
    "result_pages": RESULT_PAGES,
    "page_targets": PAGE_TARGETS,
    "commentary_docs": COMMENTARY_DOCS,
    "captured_payloads": CAPTURED_PAYLOADS,
    "team_aliases": TEAM_ALIASES,
    "odds_captures": ODDS_CAPTURES,
}

# Bronze payload documents, one JSON value per captured payload.
API_FOOTBALL_PAYLOAD = T.StructType([
    T.StructField("response", T.ArrayType(FIXTURE_ELEMENT)),
])
ODDS_PORTAL_PAYLOAD = T.ArrayType(ODDS_ELEMENT)
WHO_SCORED_PAYLOAD = T.StructType([
    T.StructField("matches", T.ArrayType(COMMENTARY_MATCH)),
    T.StructField("teams", T.ArrayType(TEAM_ENTRY)),
])

# Silver tables; process_date is the partition column.
SILVER_FIXTURES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("date", T.StringType()),
    T.StructField("league_id", T.LongType()),
    T.StructField("home_team", T.StringType()),
    T.StructField("away_team", T.StringType()),
    T.StructField("score_home_ht", T.LongType()),
    T.StructField("score_away_ht", T.LongType()),
    T.StructField("score_home_ft", T.LongType()),
    T.StructField("score_away_ft", T.LongType()),
    T.StructField("process_date", T.DateType()),
])

SILVER_ODDS = T.StructType([
    *ODDS_ELEMENT.fields,
    T.StructField("process_date", T.DateType()),
])

SILVER_COMMENTARY = T.StructType([
    T.StructField("match_id", T.IntegerType()),
    T.StructField("minute", T.IntegerType()),
    T.StructField("represent_min", T.StringType()),
    T.StructField("second", T.IntegerType()),
    T.StructField("team_name", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("process_date", T.DateType()),
])

SILVER = {
    "fixtures": SILVER_FIXTURES,
    "odds": SILVER_ODDS,
    "commentary": SILVER_COMMENTARY,
}

GOLD_MATCHES = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("home_team", T.StringType()),
    T.StructField("away_team", T.StringType()),
    T.StructField("odd_home", T.StringType()),
    T.StructField("odd_draw", T.StringType()),
    T.StructField("odd_away", T.StringType()),
    T.StructField("score_home_ft", T.LongType()),
    T.StructField("score_away_ft", T.LongType()),
    T.StructField("score_home_ht", T.LongType()),
    T.StructField("score_away_ht", T.LongType()),
])

GOLD_COLUMNS = [f.name for f in GOLD_MATCHES.fields]

# Gold filed by the later run date of its fixture and its odds row.
GOLD_BY_DATE = T.StructType([
    *GOLD_MATCHES.fields,
    T.StructField("fixture_run", T.DateType()),
    T.StructField("odds_run", T.DateType()),
    T.StructField("process_date", T.DateType()),
])

WRITE_REPORT = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("process_date", T.DateType()),
    T.StructField("row_count", T.LongType()),
])
