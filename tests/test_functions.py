"""Column functions on small rows built here; the names and values are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from pitchlake.functions.casts import decimal_odd, lenient_int
from pitchlake.functions.dates import header_date, kickoff_instant, local_date, written_date
from pitchlake.functions.names import alias_lookup, canonical_names, folded_name


def test_lenient_int_matches_non_ansi_cast(spark):
    cases = {" 12 ": 12, "12.7": 12, "-3.9": -3, "+7": 7, "7.": 7, ".5": 0, "-.5": 0, "-0": 0,
             "45+2": None, "": None, "n/a": None, "1e3": None, "99999999999": None, ".": None, None: None}
    frame = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["i"] for r in frame.select("t", lenient_int(F.col("t")).alias("i")).collect()}
    assert got == cases


def test_decimal_odd_reads_plain_decimals_only(spark):
    cases = {"1.80": 1.8, "2": 2.0, "-": None, "": None, None: None, "1,80": None, "1.8x": None}
    frame = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["d"] for r in frame.select("t", decimal_odd(F.col("t")).alias("d")).collect()}
    assert got == cases


def test_header_dates(spark):
    cases = {"Today, 11 Apr": dt.date(2022, 4, 11), "Yesterday, 10 Apr": dt.date(2022, 4, 10),
             "09 Apr 2022": dt.date(2022, 4, 9), "27 Fev 2021": dt.date(2022, 2, 27),
             "26 Feb 2022": dt.date(2022, 2, 26), "15 Mei 2022": dt.date(2022, 5, 15),
             "06 Mar 2022 - Play Offs": dt.date(2022, 3, 6), "31 Fev 2022": None, "x": None, None: None}
    frame = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["d"] for r in frame.select("t", header_date(F.col("t")).alias("d")).collect()}
    assert got == cases
    printed = frame.select("t", header_date(F.col("t"), year=None).alias("d")).collect()
    assert {r["t"]: r["d"] for r in printed}["27 Fev 2021"] == dt.date(2021, 2, 27)


def test_local_date_ignores_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Tokyo", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            frame = spark.createDataFrame([("2022-04-09T21:30:00-03:00",), ("2022-04-10T01:30:00+01:00",),
                                           ("bad",)], "t string")
            got = [r["d"] for r in frame.select(
                local_date(kickoff_instant(F.col("t")), "America/Sao_Paulo").alias("d")).collect()]
            assert got == [dt.date(2022, 4, 9), dt.date(2022, 4, 9), None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_written_date(spark):
    frame = spark.createDataFrame([("2022-04-09T23:30:00-05:00",), ("junk",), (None,)], "t string")
    assert [r[0] for r in frame.select(written_date(F.col("t"))).collect()] == [dt.date(2022, 4, 9), None, None]


def test_canonical_names_exact_and_idempotent(spark):
    aliases = spark.createDataFrame(
        [("Sao Paulo", "São Paulo"), ("Santos FC", "Santos"), ("Santos FC", "Santos")], "alias string, canonical string")
    lookup = alias_lookup(aliases)
    frame = spark.createDataFrame([("Sao Paulo", "Santos FC"), ("sao paulo", "Santos FC "), (None, "Santos")],
                                  "home_team string, away_team string")
    once = canonical_names(frame, ["home_team", "away_team"], lookup)
    assert sorted(once.collect(), key=repr) == sorted(
        [("São Paulo", "Santos"), ("sao paulo", "Santos FC "), (None, "Santos")], key=repr)
    twice = canonical_names(once, ["home_team", "away_team"], lookup)
    assert sorted(twice.collect(), key=repr) == sorted(once.collect(), key=repr)


def test_folded_name(spark):
    frame = spark.createDataFrame([("  Grêmio   Porto. ",), ("ATLÉTICO-MG..",), (None,)], "n string")
    assert [r[0] for r in frame.select(folded_name(F.col("n"))).collect()] == ["gremio porto", "atletico-mg", None]


def test_canonical_names_through_a_shuffle_join_with_many_null_names(spark):
    aliases = spark.createDataFrame([("Sao Paulo", "São Paulo")], "alias string, canonical string")
    lookup = alias_lookup(aliases)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        names = [(None, f"t{i}") for i in range(500)] + [("Sao Paulo", "x"), ("\u0000null:1", "y")]
        frame = spark.createDataFrame(names, "home_team string, away_team string")
        mapped = canonical_names(frame, ["home_team"], lookup)
        got = sorted(mapped.collect(), key=repr)
        expected = sorted([(None, f"t{i}") for i in range(500)] + [("São Paulo", "x"), ("\u0000null:1", "y")], key=repr)
        assert got == expected
        assert "BroadcastHashJoin" not in mapped._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def _lenient_int_rule(text):
    """The rule in plain Python: optional sign, digits, optional fraction; truncate."""
    import re
    if text is None:
        return None
    t = text.strip(" ")
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t):
        return None
    sign = -1 if t.startswith("-") else 1
    digits = t.lstrip("+-").split(".")[0] or "0"
    value = sign * int(digits)
    return value if -2**31 <= value < 2**31 else None


def test_lenient_int_property(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    samples = []

    @settings(max_examples=400, database=None)
    @given(st.text(alphabet=" +-.0123456789e", max_size=14))
    def collect(text):
        samples.append(text)

    collect()
    samples += ["2147483647", "2147483648", "-2147483648", "-2147483649", "0007.90"]
    frame = spark.createDataFrame([(t,) for t in samples], "t string")
    got = [(r["t"], r["i"]) for r in frame.select("t", lenient_int(F.col("t")).alias("i")).collect()]
    assert got == [(t, _lenient_int_rule(t)) for t in samples]
