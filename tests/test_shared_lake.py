"""Streams and daily jobs on the same silver tables, alerts, landed ranges and stored summaries."""

import datetime as dt
import itertools
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchlake.functions.names import alias_lookup
from pitchlake.operators.odds import silver_odds
from pitchlake.plans import audits, jobs
from pitchlake.plans.silver import build_silver
from pitchlake.sources.lake import Lake
from pitchlake.sources.schemas import SILVER
from pitchlake.sources.tables import read_table
from pitchlake.streaming import alerts
from pitchlake.streaming import jobs as stream_jobs
from tests.helpers import rows


def test_readers_see_streamed_and_daily_rows(spark, odd_dir, scratch):
    odds, aliases = read_table(spark, odd_dir, "odds_rows"), read_table(spark, odd_dir, "team_aliases")
    days = sorted(r[0] for r in odds.select("extract_date").distinct().collect() if r[0])
    half = days[len(days) // 2]
    lake = Lake(spark, f"{scratch}/lake")

    def stream():
        stream_jobs.stream_silver(stream_jobs.read_stream(spark, f"{scratch}/in", "odds_rows"), lake, "odds", aliases, f"{scratch}/checkpoint")

    odds.where(F.col("extract_date") < half).write.parquet(f"{scratch}/in/odds_rows.parquet")
    stream()
    silver = silver_odds(odds, alias_lookup(aliases))
    # The daily job writes the later dates and replaces one that was streamed.
    lake.write_silver(silver.where((F.col("process_date") >= half) | (F.col("process_date") == days[0])), "odds")
    stream()
    assert rows(lake.read_silver("odds")) == rows(build_silver(spark, odd_dir, "odds").where("process_date is not null"))


def test_a_broken_off_batch_is_written_once(spark, scratch):
    lake = Lake(spark, f"{scratch}/lake")
    days = [dt.date(2022, 5, d) for d in (1, 2, 3)]

    def odds(name, some):
        return spark.createDataFrame([(name, "B", "2.0", "3.0", "4.0", d) for d in some], SILVER["odds"])

    lake.append_silver(odds("earlier", days), "odds", f"{scratch}/c", 0)
    # Batch 1 begins and leaves rows of two dates, then a daily job replaces the second.
    lake.new_folder(f"{scratch}/c/silver/1-begun")
    odds("new", days[:2]).withColumn("batch", F.lit(f"{scratch}/c 1")).write.mode("append").partitionBy("process_date").parquet(lake.silver_path("odds"))
    lake.write_silver(odds("daily", days[1:2]), "odds")
    for _ in range(2):
        lake.append_silver(odds("new", days), "odds", f"{scratch}/c", 1)
    found = sorted((r.process_date.day, r.home_team) for r in lake.read_silver("odds").collect())
    assert found == [(1, "earlier"), (1, "new"), (2, "daily"), (3, "earlier"), (3, "new")]


def test_alerts_do_not_depend_on_batches(spark, scratch):
    def at(day, hour=12):
        return dt.datetime(2022, 4, day, hour, tzinfo=dt.timezone.utc)

    # Made-up captures: b misses the 10th, sends the 11th late, and c is first seen on the 13th.
    log = [("a", 10, at(10)), ("b", 9, at(10)), ("a", 11, at(11)), ("a", 12, at(12)), ("b", 11, at(12, 0)), ("b", 12, at(12)), ("c", 13, at(13))]
    expected = {("b", 10, None), ("b", 11, at(12, 0)), ("c", 10, None), ("c", 11, None), ("c", 12, None)}
    for name, sizes in (("one", [7]), ("many", [1, 2, 1, 3])):
        lake, start = Lake(spark, f"{scratch}/{name}/lake"), 0
        for size in sizes:
            batch = [(i, s, dt.date(2022, 4, d), 1, t, "") for i, (s, d, t) in enumerate(log[start:start + size])]
            frame = spark.createDataFrame(batch, "payload_id bigint, source string, extract_date date, run_id bigint, captured_at timestamp, payload string")
            frame.coalesce(1).write.mode("append").parquet(f"{scratch}/{name}/captured_payloads.parquet")
            start += size
            alerts.watch_payloads(stream_jobs.read_stream(spark, f"{scratch}/{name}", "captured_payloads"), lake, dt.date(2022, 4, 10), f"{scratch}/{name}/c")
        found = {(r.source, r.extract_date.day, r.arrived_at and r.arrived_at.astimezone(dt.timezone.utc)) for r in alerts.read_alerts(lake).collect()}
        assert found == expected


def test_landed_ranges_join_up(spark, odd_dir, scratch):
    lake = Lake(spark, f"{scratch}/lake")
    assert jobs.landed_range(lake, ["odds_portal"]).count() == 0
    jobs.land(lake, read_table(spark, odd_dir, "captured_payloads"))
    day = dt.date(2022, 4, 20)
    parts = [jobs.landed_range(lake, ["odds_portal"], None, day), jobs.landed_range(lake, ["odds_portal"], day + dt.timedelta(1), None)]
    whole = jobs.landed_range(lake, ["odds_portal"])
    assert rows(parts[0].union(parts[1])) == rows(whole) == rows(jobs.landed_range(lake).where("source = 'odds_portal'"))
    plan = parts[0]._jdf.queryExecution().executedPlan().toString()
    filters = plan.split("PartitionFilters")[1]
    assert "isnotnull(source" in filters and "extract_date" in filters


def test_team_summaries_estimate_unions_and_overlaps(spark, small_dir):
    months = defaultdict(set)
    for r in build_silver(spark, small_dir, "fixtures").collect():
        months[r.process_date.replace(day=1)] |= {r.home_team, r.away_team} - {None}
    found = {(r.month_a, r.month_b): (r.teams_either, r.teams_both) for r in audits.teams_over_any_dates(spark, small_dir).collect()}
    present = sorted(m for m, teams in months.items() if teams)
    assert set(found) == {(a, b) for a in present for b in present if a <= b}
    for (a, b), (either, both) in found.items():
        total = len(months[a] | months[b])
        assert abs(either - total) <= 0.05 * total
        assert abs(both - len(months[a] & months[b])) <= 0.05 * total
