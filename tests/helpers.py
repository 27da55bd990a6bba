import datetime as dt
import math

import duckdb

TABLES = ["fixture_responses", "odds_rows", "team_aliases", "commentary_docs", "result_pages", "page_targets",
          "captured_payloads", "odds_captures"]


def normalise(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def rows(frame):
    return sorted((tuple(normalise(v) for v in r) for r in frame.collect()), key=repr)


def sql_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for name in TABLES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{tables_dir}/{name}.parquet'")
    return sorted((tuple(normalise(v) for v in r) for r in con.sql(sql).fetchall()), key=repr)
