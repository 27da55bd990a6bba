"""Payload validation against an independent check with the json module."""

import json

import pytest

from pitchlake.plans import jobs


def _int_or_null(v):
    return v is None or (isinstance(v, int) and not isinstance(v, bool))


def _str_or_null(v):
    return v is None or isinstance(v, str)


def _obj(v):
    return isinstance(v, dict)


def _get(d, *path):
    for key in path:
        if d is None:
            return None
        if not _obj(d):
            raise TypeError
        d = d.get(key)
    return d


def _fixture_ok(f):
    if not _obj(f):
        return False
    try:
        ints = [_get(f, "fixture", "id"), _get(f, "league", "id"), _get(f, "league", "season"),
                _get(f, "teams", "home", "id"), _get(f, "teams", "away", "id"),
                _get(f, "score", "halftime", "home"), _get(f, "score", "halftime", "away"),
                _get(f, "score", "fulltime", "home"), _get(f, "score", "fulltime", "away")]
        strs = [_get(f, "fixture", "date"), _get(f, "fixture", "status"), _get(f, "league", "round"),
                _get(f, "teams", "home", "name"), _get(f, "teams", "away", "name")]
    except TypeError:
        return False
    return all(map(_int_or_null, ints)) and all(map(_str_or_null, strs))


def json_module_valid(source, text):
    try:
        value = json.loads(text)
    except (ValueError, TypeError):
        return False
    if source == "odds_portal":
        return isinstance(value, list) and all(
            _obj(g) and all(_str_or_null(g.get(k)) for k in ("home_team", "away_team", "odd_home", "odd_draw", "odd_away"))
            for g in value)
    if source == "api_football":
        if not _obj(value):
            return False
        response = value.get("response")
        return response is None or (isinstance(response, list) and all(_fixture_ok(f) for f in response))
    if source == "who_scored":
        if not _obj(value):
            return False
        matches, teams = value.get("matches"), value.get("teams")
        if not isinstance(matches, list) or not isinstance(teams, list):
            return False
        for m in matches:
            if not _obj(m) or not _str_or_null(m.get("match_id")):
                return False
            comments = m.get("comments")
            if comments is not None and not isinstance(comments, list):
                return False
            for c in comments or []:
                if not _obj(c) or not _int_or_null(c.get("team")):
                    return False
                if not all(_str_or_null(c.get(k)) for k in ("minute", "second", "represent_min", "text")):
                    return False
        return all(_obj(t) and _int_or_null(t.get("id")) and _str_or_null(t.get("name")) for t in teams or [])
    return False


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_validation_agrees_with_the_json_module(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    payloads = spark.read.parquet(f"{tables_dir}/captured_payloads.parquet").collect()
    expected = {p["payload_id"]: json_module_valid(p["source"], p["payload"]) for p in payloads}
    got = {r["payload_id"]: r["valid"] for r in jobs.validate_payloads(spark, tables_dir).collect()}
    assert got == expected


def _records(source, value):
    if source == "odds_portal":
        return len(value)
    if source == "api_football":
        return len(value.get("response") or [])
    return sum(len(m.get("comments") or []) for m in value.get("matches") or [])


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_empty_days_against_the_json_module(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    payloads = spark.read.parquet(f"{tables_dir}/captured_payloads.parquet").collect()
    latest = {}
    for p in payloads:
        key = (p["source"], p["extract_date"])
        latest[key] = max(latest.get(key, p["run_id"]), p["run_id"])
    records = {}
    for p in payloads:
        key = (p["source"], p["extract_date"])
        if p["run_id"] == latest[key] and json_module_valid(p["source"], p["payload"]):
            records[key] = records.get(key, 0) + _records(p["source"], json.loads(p["payload"]))
    expected = sorted(k for k, n in records.items() if n == 0)
    got = sorted(tuple(r) for r in jobs.empty_day_partitions(spark, tables_dir).collect())
    assert got == expected
