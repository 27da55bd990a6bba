"""Lake jobs: landing payloads, the daily transform, refreshes and backfills.

Each job works on a `Lake` and returns a small report DataFrame.  The
functions taking (spark, tables_dir) run a job end to end on a fresh lake
under the session's checkpoint folder and return its report.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchlake.functions.names import alias_lookup, canonical_names
from pitchlake.operators import commentary as commentary_ops
from pitchlake.operators import fixtures as fixture_ops
from pitchlake.operators import odds as odds_ops
from pitchlake.operators import payloads as payload_ops
from pitchlake.operators.matches import pair_matches, pairs_filed_on
from pitchlake.plans.gold import GOLD_MATCHES_SQL
from pitchlake.plans.silver import SILVER_FIXTURES_SQL, SILVER_ODDS_SQL
from pitchlake.session import fresh_folder, materialize
from pitchlake.sources.lake import Lake, folder_names, path_exists
from pitchlake.sources.schemas import GOLD_BY_DATE, GOLD_MATCHES, SILVER, WRITE_REPORT
from pitchlake.sources.tables import read_table

LAND_BRONZE_SQL = """
SELECT payload_id, source, extract_date, run_id FROM captured_payloads p
WHERE run_id = (SELECT max(run_id) FROM captured_payloads q
                WHERE q.source = p.source AND q.extract_date = p.extract_date)
"""

BRONZE_TO_SILVER_SQL = f"""
SELECT 'fixtures' AS table_name, DATE '2022-04-10' AS process_date, count(*) AS row_count
FROM ({SILVER_FIXTURES_SQL}) WHERE process_date = DATE '2022-04-10'
UNION ALL
SELECT 'odds', DATE '2022-04-10', count(*) FROM ({SILVER_ODDS_SQL}) WHERE process_date = DATE '2022-04-10'
"""

BACKFILL_SQL = f"""
WITH d AS (SELECT extract_date AS process_date FROM fixture_responses
           UNION SELECT extract_date FROM odds_rows),
f AS (SELECT process_date, count(*) AS n FROM ({SILVER_FIXTURES_SQL}) GROUP BY 1),
o AS (SELECT process_date, count(*) AS n FROM ({SILVER_ODDS_SQL}) GROUP BY 1)
SELECT 'fixtures' AS table_name, d.process_date, coalesce(f.n, 0) AS row_count FROM d LEFT JOIN f USING (process_date)
UNION ALL
SELECT 'odds', d.process_date, coalesce(o.n, 0) FROM d LEFT JOIN o USING (process_date)
UNION ALL
SELECT 'gold', NULL, count(*) FROM ({GOLD_MATCHES_SQL})
"""

PAYLOAD_RERUNS_SQL = """
WITH r AS (SELECT source, extract_date, run_id,
                  dense_rank() OVER (PARTITION BY source, extract_date ORDER BY run_id DESC) AS k
           FROM captured_payloads),
runs AS (SELECT source, extract_date, count(DISTINCT run_id) AS runs, max(run_id) AS latest_run
         FROM captured_payloads GROUP BY 1, 2 HAVING count(DISTINCT run_id) > 1),
t AS (SELECT p.source, p.extract_date, p.payload, r.k, count(*) AS n
      FROM captured_payloads p JOIN (SELECT DISTINCT source, extract_date, run_id, k FROM r) r
        USING (source, extract_date, run_id)
      WHERE r.k <= 2 GROUP BY 1, 2, 3, 4),
d AS (SELECT source, extract_date, payload,
             sum(CASE WHEN k = 1 THEN n ELSE 0 END) AS a, sum(CASE WHEN k = 2 THEN n ELSE 0 END) AS b
      FROM t GROUP BY 1, 2, 3)
SELECT runs.source, runs.extract_date, runs.runs, runs.latest_run,
       coalesce(bool_or(d.a <> d.b), false) AS changed
FROM runs LEFT JOIN d USING (source, extract_date)
GROUP BY 1, 2, 3, 4
"""


def _report(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, WRITE_REPORT)


# landing and validation

def land(lake: Lake, payloads: DataFrame) -> DataFrame:
    """Land captured payloads into bronze, one folder per (extract date, source).

    Only the largest run of each (source, extract_date) is kept, and only the
    folders of pairs present in `payloads` are replaced.  Payload text is
    written unchanged, one payload per line.  Returns the kept payloads'
    (payload_id, source, extract_date, run_id).
    """
    kept = payload_ops.latest_runs(payloads)
    (kept.select("payload", "extract_date", "source").hint("rebalance", "extract_date", "source")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("extract_date", "source").text(lake.bronze_path))
    return kept.select("payload_id", "source", "extract_date", "run_id")


def read_bronze(lake: Lake, day: dt.date | None = None) -> DataFrame:
    """Landed payloads (source, extract_date, payload), optionally of one date."""
    spark = lake.spark
    path = lake.bronze_path if day is None else f"{lake.bronze_path}/extract_date={day.isoformat()}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], "payload string, extract_date date, source string")
    frame = (spark.read.option("basePath", lake.bronze_path).text(path)
             .select(F.col("value").alias("payload"), F.col("extract_date").cast("date").alias("extract_date"),
                     F.col("source").cast("string").alias("source")))
    return frame


def landed_range(lake: Lake, sources: list[str] | None = None, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Landed payloads of some sources (None: all) within [start, end]; other folders stay unread."""
    wanted = in_range(start, end) if sources is None else in_range(start, end) & F.col("source").isin(sources)
    return read_bronze(lake).where(wanted).select("source", "extract_date", "payload")


def quarantine(lake: Lake, validated: DataFrame) -> None:
    """Write invalid payloads with their reason under the quarantine folder.

    The folders of all (date, source) pairs in `validated` are replaced, so a
    payload that a later run repaired does not stay.
    """
    pairs = validated.groupBy("extract_date", "source").agg(F.bool_and("valid").alias("clean")).where("clean").collect()
    for pair in pairs:
        folder = f"{lake.quarantine_path}/extract_date={pair['extract_date']}/source={pair['source']}"
        if path_exists(lake.spark, folder):
            lake.spark.createDataFrame([], "payload string, reason string").write.mode("overwrite").json(folder)
    (validated.where(~F.col("valid")).select("payload", "reason", "extract_date", "source")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("extract_date", "source").json(lake.quarantine_path))


def land_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every captured payload of its pair's latest run into a fresh bronze lake."""
    lake = Lake(spark, fresh_folder(spark, "lake"))
    return land(lake, read_table(spark, tables_dir, "captured_payloads"))


def read_landed_range(spark: SparkSession, tables_dir: str, sources: list[str] | None = None, start: str | None = None,
                      end: str | None = None) -> DataFrame:
    """Land the capture log, then read the payloads of some sources and dates from bronze."""
    lake = Lake(spark, fresh_folder(spark, "lake"))
    land(lake, read_table(spark, tables_dir, "captured_payloads"))
    return landed_range(lake, sources, *(dt.date.fromisoformat(day) if day else None for day in (start, end)))


def validate_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check every captured payload against its source's declared shape.

    Invalid payloads are written with their reason to the quarantine folder of
    a fresh lake; the flags of all payloads are returned.  The validated rows
    are written once, so the flags are read back rather than parsed again.
    """
    lake = Lake(spark, fresh_folder(spark, "lake"))
    validated = payload_ops.validate(read_table(spark, tables_dir, "captured_payloads"))
    flags = materialize(validated.select("payload_id", "source", "extract_date", "valid", "reason",
                                         F.when(~F.col("valid"), F.col("payload")).alias("payload")),
                        "validated")
    quarantine(lake, flags)
    return flags.select("payload_id", "source", "extract_date", "valid")


def payload_reruns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(source, date) pairs captured by several runs, and whether the latest
    run's payload texts differ (as a multiset) from the run before it.

    Payload text is reduced to a SHA-256 digest before any shuffle, so only
    small rows move; equal digests stand for equal text.
    """
    payloads = read_table(spark, tables_dir, "captured_payloads").select(
        "source", "extract_date", "run_id", F.sha2("payload", 256).alias("digest"))
    runs = payloads.select("source", "extract_date", "run_id").distinct()
    ranked = runs.withColumn("k", F.dense_rank().over(
        Window.partitionBy("source", "extract_date").orderBy(F.col("run_id").desc())))
    summary = (runs.groupBy("source", "extract_date")
               .agg(F.count(F.lit(1)).alias("runs"), F.max("run_id").alias("latest_run"))
               .where(F.col("runs") > 1))
    two = ranked.where(F.col("k") <= 2)
    counts = (payloads.join(two, ["source", "extract_date", "run_id"])
              .groupBy("source", "extract_date", "digest")
              .agg(F.sum(F.when(F.col("k") == 1, 1).otherwise(0)).alias("a"),
                   F.sum(F.when(F.col("k") == 2, 1).otherwise(0)).alias("b")))
    changed = counts.groupBy("source", "extract_date").agg(F.max(F.col("a") != F.col("b")).alias("changed"))
    return (summary.join(changed, ["source", "extract_date"], "left")
            .select("source", "extract_date", "runs", "latest_run",
                    F.coalesce("changed", F.lit(False)).alias("changed")))


def empty_day_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(source, date) pairs whose kept, valid payloads hold no records at all.

    Their silver partitions must be replaced by empty ones, since a write of
    no rows would otherwise leave the stale partition in place.
    """
    kept = payload_ops.latest_runs(read_table(spark, tables_dir, "captured_payloads"))
    counts = payload_ops.record_counts(payload_ops.validate(kept))
    return (counts.groupBy("source", "extract_date").agg(F.sum("records").alias("records"))
            .where(F.col("records") == 0).select("source", "extract_date"))


# daily transform

def transform_day(lake: Lake, fixtures: DataFrame, odds: DataFrame, aliases: DataFrame, day: dt.date,
                  commentary: DataFrame | None = None) -> list[tuple]:
    """Write the silver partitions of one run date from that date's bronze rows.

    Each table's partition for `day` is replaced, by an empty one when the
    date yields no rows.  Returns (table_name, day, row_count) tuples.
    """
    return transform_days(lake, fixtures, odds, aliases, [day], commentary)


def transform_days(lake: Lake, fixtures: DataFrame, odds: DataFrame, aliases: DataFrame, days: list[dt.date],
                   commentary: DataFrame | None = None) -> list[tuple]:
    """`transform_day` for several run dates in one write per table."""
    lookup = alias_lookup(aliases)
    wanted = F.col("extract_date").isin(days)
    dates = lake.spark.createDataFrame([(day,) for day in days], "process_date date")
    tables = {"fixtures": fixture_ops.silver_fixtures(fixtures.where(wanted), lookup),
              "odds": odds_ops.silver_odds(odds.where(wanted), lookup)}
    if commentary is not None:
        tables["commentary"] = commentary_ops.silver_commentary(commentary.where(wanted), lookup)
    rows = []
    for name, frame in tables.items():
        lake.write_silver(frame, name, dates=dates)
        rows.extend(tuple(r) for r in lake.partition_counts(name, dates).collect())
    return rows


def bronze_to_silver(spark: SparkSession, tables_dir: str, process_date: str = "2022-04-10",
                     with_commentary: bool = False, dest: str | None = None) -> DataFrame:
    """Daily transform: one run date's bronze inputs to that date's silver partitions."""
    day = dt.date.fromisoformat(process_date)
    lake = Lake(spark, dest or fresh_folder(spark, "lake"))
    rows = transform_day(lake, read_table(spark, tables_dir, "fixture_responses"),
                         read_table(spark, tables_dir, "odds_rows"),
                         read_table(spark, tables_dir, "team_aliases"), day,
                         read_table(spark, tables_dir, "commentary_docs") if with_commentary else None)
    return _report(spark, rows)


def rebuild_gold(lake: Lake) -> DataFrame:
    """Replace gold by pairing every silver fixture with every silver odds row."""
    lake.write_gold(pair_matches(lake.read_silver("fixtures"), lake.read_silver("odds")))
    return lake.gold_count(GOLD_MATCHES)


def refresh(lake: Lake, payloads: DataFrame, aliases: DataFrame, day: dt.date,
            with_commentary: bool = False) -> DataFrame:
    """One day's whole run: land, validate and quarantine, silver for the day, gold.

    Commentary payloads are landed always and turned into silver only when
    `with_commentary` is set.
    """
    land(lake, payloads.where(F.col("extract_date") == F.lit(day)))
    return refresh_landed(lake, aliases, day, with_commentary)


def refresh_landed(lake: Lake, aliases: DataFrame, day: dt.date, with_commentary: bool = False) -> DataFrame:
    """The rest of a day's run, from payloads that are already landed; a day without any gives zero counts."""
    validated = materialize(payload_ops.validate(read_bronze(lake, day)), "validated")
    quarantine(lake, validated)
    fixtures = payload_ops.fixture_records(validated)
    odds = payload_ops.odds_records(validated)
    commentary = payload_ops.commentary_records(validated) if with_commentary else None
    rows = transform_day(lake, fixtures, odds, aliases, day, commentary)
    return _report(lake.spark, rows).unionByName(rebuild_gold(lake))


def refresh_day(spark: SparkSession, tables_dir: str, day: str = "2022-04-10") -> DataFrame:
    """Run one day (default 2022-04-10) from captured payloads to gold on an empty lake."""
    lake = Lake(spark, fresh_folder(spark, "lake"))
    return refresh(lake, read_table(spark, tables_dir, "captured_payloads"),
                   read_table(spark, tables_dir, "team_aliases"), dt.date.fromisoformat(day))


# rebuilding from landed payloads

def in_range(start: dt.date | None, end: dt.date | None) -> Column:
    """Is extract_date within [start, end]?  None leaves that end open."""
    return ((F.col("extract_date") >= F.lit(start)) if start else F.lit(True)) & (
        (F.col("extract_date") <= F.lit(end)) if end else F.lit(True))


def rebuild_landed(lake: Lake, aliases: DataFrame, start: dt.date | None = None, end: dt.date | None = None,
                   with_commentary: bool = False) -> DataFrame:
    """Silver for every landed date in [start, end], then gold, from the payloads in bronze.

    Invalid payloads are left out and listed with a reason in quarantine.  Each
    landed date gets its partitions anew, empty ones included.
    """
    validated = materialize(payload_ops.validate(read_bronze(lake).where(in_range(start, end))), "validated")
    quarantine(lake, validated)
    days = sorted(r["extract_date"] for r in validated.select("extract_date").distinct().collect())
    rows = transform_days(lake, payload_ops.fixture_records(validated), payload_ops.odds_records(validated), aliases, days,
                          payload_ops.commentary_records(validated) if with_commentary else None) if days else []
    return _report(lake.spark, rows).unionByName(rebuild_gold(lake))


def rebuild_from_bronze(spark: SparkSession, tables_dir: str, start: str | None = None, end: str | None = None,
                        with_commentary: bool = False) -> DataFrame:
    """Gold built from landed payloads alone, on a lake where the capture log was landed before."""
    lake = Lake(spark, fresh_folder(spark, "lake"))
    land(lake, read_table(spark, tables_dir, "captured_payloads"))
    rebuild_landed(lake, read_table(spark, tables_dir, "team_aliases"), dt.date.fromisoformat(start) if start else None,
                   dt.date.fromisoformat(end) if end else None, with_commentary)
    return lake.read_gold(GOLD_MATCHES)


def partition_digests(lake: Lake) -> DataFrame:
    """(table_name, process_date, n, digest) of fixtures, odds and gold; the order of rows plays no part."""
    found = []
    for name, frame in (("fixtures", lake.read_silver("fixtures")), ("odds", lake.read_silver("odds")),
                        ("gold", lake.read_gold(GOLD_MATCHES).withColumn("process_date", F.lit(None).cast("date")))):
        # Hashes skip NULLs, so which columns are NULL is hashed too.
        row = F.xxhash64(*frame.columns, *[F.col(c).isNull() for c in frame.columns])
        found.append(frame.groupBy(F.lit(name).alias("table_name"), "process_date").agg(
            F.count(F.lit(1)).alias("n"), F.sum(row.cast("decimal(20,0)")).alias("digest")))
    return found[0].unionByName(found[1]).unionByName(found[2])


def rerun_corrected_range(spark: SparkSession, tables_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """What a second backfill changes, when each day's first run was corrected by its latest one.

    The first backfill sees the earliest run of every source and date, the second
    the latest, on the same lake.  One row per silver partition, and one for gold.
    """
    lake = Lake(spark, fresh_folder(spark, "lake"))
    aliases = read_table(spark, tables_dir, "team_aliases")
    first, last = (dt.date.fromisoformat(day) if day else None for day in (start, end))
    payloads = read_table(spark, tables_dir, "captured_payloads").where(
        F.col("source").isin("api_football", "odds_portal") & in_range(first, last))
    runs = payloads.groupBy("source", "extract_date").agg(F.min("run_id").alias("run_id"))
    states = []
    for captured in (payloads.join(runs, ["source", "extract_date", "run_id"], "left_semi"), payloads):
        land(lake, captured)
        report = rebuild_landed(lake, aliases, first, last)
        states.append(materialize(report.select("table_name", "process_date").join(
            partition_digests(lake).select(F.col("table_name").alias("t"), F.col("process_date").alias("d"), "n", "digest"),
            F.col("table_name").eqNullSafe(F.col("t")) & F.col("process_date").eqNullSafe(F.col("d")), "left")
            .select("table_name", "process_date", F.coalesce("n", F.lit(0)).alias("n"), "digest"), "partitions"))
    both = states[0].select("*", F.lit(1).alias("state")).unionByName(states[1].select("*", F.lit(2).alias("state")))
    before, after = (F.max(F.when(F.col("state") == i, F.struct("n", "digest"))) for i in (1, 2))
    return both.groupBy("table_name", "process_date").agg(before.alias("before"), after.alias("after")).select(
        "table_name", "process_date", F.col("before.n").alias("rows_before"), F.col("after.n").alias("rows_after"),
        (~F.col("before").eqNullSafe(F.col("after"))).alias("changed"))


# backfill

class BackfillStopped(RuntimeError):
    """Raised by a commit hook to stop a backfill between batches."""


#: One row when a backfill starts and one when it ends.
RUNS = "run string, first date, last date, finished boolean, at timestamp"


def _record(lake: Lake, run: str, start: dt.date | None, end: dt.date | None, finished: bool) -> None:
    row = lake.spark.createDataFrame([(run, start, end, finished)], "run string, first date, last date, finished boolean")
    row.withColumn("at", F.current_timestamp()).write.mode("append").parquet(f"{lake.commits_path}/runs")


def _open_run(lake: Lake, start: dt.date | None, end: dt.date | None) -> str | None:
    """The latest backfill of the range, if it was stopped before its end."""
    if not path_exists(lake.spark, f"{lake.commits_path}/runs"):
        return None
    runs = lake.spark.read.schema(RUNS).parquet(f"{lake.commits_path}/runs").where(
        F.col("first").eqNullSafe(F.lit(start)) & F.col("last").eqNullSafe(F.lit(end)))
    latest = runs.groupBy("run").agg(F.max("at").alias("at"), F.bool_or("finished").alias("finished")).orderBy(F.desc("at")).first()
    return latest["run"] if latest and not latest["finished"] else None


def committed(lake: Lake, run: str) -> DataFrame:
    """(table_name, process_date, row_count) of every silver partition that a backfill committed."""
    path = f"{lake.commits_path}/{run}"
    if not path_exists(lake.spark, path):
        return lake.spark.createDataFrame([], WRITE_REPORT)
    return lake.spark.read.schema(WRITE_REPORT).parquet(path).dropDuplicates(["table_name", "process_date"])


def backfill_lake(lake: Lake, fixtures: DataFrame, odds: DataFrame, aliases: DataFrame,
                  start: dt.date | None = None, end: dt.date | None = None,
                  batch_days: int | None = None, after_commit=None) -> DataFrame:
    """Process every run date in [start, end] through silver, then rebuild gold once.

    Dates come from both inputs.  Each batch of `batch_days` dates (all dates
    when None) is one scan and one partitioned write per table; the batch's
    partitions are then recorded in the run's commit log.  A backfill that was
    stopped goes on when it is called again for the same range: it skips what it
    had committed, and rewrites a half-written batch whole.  After a backfill
    ended, the next one processes all its dates anew, so corrected input
    replaces old data.  `after_commit(batch_no)` is called after each commit.
    """
    spark = lake.spark
    lookup = alias_lookup(aliases)
    run = _open_run(lake, start, end)
    if run is None:
        run = f"run-{uuid.uuid4().hex[:12]}"
        _record(lake, run, start, end, finished=False)
    dates = (fixtures.where(in_range(start, end)).select("extract_date")
             .unionByName(odds.where(in_range(start, end)).select("extract_date")).distinct()
             .select(F.col("extract_date").alias("process_date")))
    done = (committed(lake, run).groupBy("process_date").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= 2).select("process_date"))
    todo = sorted(r["process_date"] for r in dates.join(done, "process_date", "left_anti").collect())
    size = batch_days or max(len(todo), 1)
    for batch_no, first in enumerate(range(0, len(todo), size)):
        batch = todo[first:first + size]
        batch_dates = spark.createDataFrame([(d,) for d in batch], "process_date date")
        wanted = F.col("extract_date").isin(batch)
        report = None
        for name, frame in (("fixtures", fixture_ops.silver_fixtures(fixtures.where(wanted), lookup)),
                            ("odds", odds_ops.silver_odds(odds.where(wanted), lookup))):
            lake.write_silver(frame, name, dates=batch_dates)
            counts = lake.partition_counts(name, batch_dates)
            report = counts if report is None else report.unionByName(counts)
        report.write.mode("append").parquet(f"{lake.commits_path}/{run}")
        if after_commit is not None:
            after_commit(batch_no)
    report = committed(lake, run).select(*WRITE_REPORT.fieldNames()).unionByName(rebuild_gold(lake))
    _record(lake, run, start, end, finished=True)
    return report


def backfill(spark: SparkSession, tables_dir: str, start: str | None = None, end: str | None = None,
             batch_days: int | None = None) -> DataFrame:
    """Backfill every run date of the inputs (or [start, end]) on a fresh lake."""
    lake = Lake(spark, fresh_folder(spark, "lake"))
    return backfill_lake(lake, read_table(spark, tables_dir, "fixture_responses"),
                         read_table(spark, tables_dir, "odds_rows"), read_table(spark, tables_dir, "team_aliases"),
                         dt.date.fromisoformat(start) if start else None,
                         dt.date.fromisoformat(end) if end else None, batch_days)


def resume_after_stop(spark: SparkSession, tables_dir: str, batch_days: int = 120,
                      stop_after_batches: int = 2) -> DataFrame:
    """Backfill all run dates in batches, stop after some batches committed,
    then restart with the same arguments; the restart finishes the range."""
    lake = Lake(spark, fresh_folder(spark, "lake"))
    inputs = (read_table(spark, tables_dir, "fixture_responses"), read_table(spark, tables_dir, "odds_rows"),
              read_table(spark, tables_dir, "team_aliases"))

    def stop(batch_no: int) -> None:
        if batch_no + 1 >= stop_after_batches:
            raise BackfillStopped(f"stopped after {batch_no + 1} batches")

    try:
        backfill_lake(lake, *inputs, batch_days=batch_days, after_commit=stop)
    except BackfillStopped:
        pass
    return backfill_lake(lake, *inputs, batch_days=batch_days)


# stored current fixtures

def _generations(lake: Lake) -> tuple[str, int, int]:
    """The folder of the current-fixtures table, its newest complete generation and its newest one."""
    root = f"{lake.root}/current/fixtures"
    names = folder_names(lake.spark, root)
    numbers = [int(name.removeprefix("generation=")) for name in names if name.startswith("generation=")]
    complete = [n for n in numbers if path_exists(lake.spark, f"{root}/generation={n}/_SUCCESS")]
    return root, max(complete, default=0), max(numbers, default=0)


def upsert_fixtures(lake: Lake, responses: DataFrame) -> None:
    """Merge captures into the stored current-fixtures table.

    The latest version of each fixture among `responses` is appended with its
    ordering keys, and reading keeps the latest of all appended ones.  So a merge
    costs what its captures cost, a capture older than the kept version loses
    however late it comes, and merging the same captures twice changes nothing.
    """
    root, generation, _ = _generations(lake)
    versions = fixture_ops.latest_versions(fixture_ops.fixture_versions(responses))
    versions.write.mode("append").parquet(f"{root}/generation={generation}")


def _stored_versions(lake: Lake) -> DataFrame:
    root, generation, _ = _generations(lake)
    return fixture_ops.latest_versions(lake.spark.read.parquet(f"{root}/generation={generation}"))


def compact_fixtures(lake: Lake) -> None:
    """Rewrite the current-fixtures table as a new generation with one row per fixture.

    Run it now and then, not during a merge.  Readers turn to the new generation
    once it is complete; older ones stay until the lake's retention removes them.
    """
    root, _, newest = _generations(lake)
    _stored_versions(lake).write.parquet(f"{root}/generation={newest + 1}")


def read_current(lake: Lake, aliases: DataFrame) -> DataFrame:
    """The stored current fixtures with canonical names and the query's columns."""
    frame = _stored_versions(lake).select(*fixture_ops.CURRENT_COLUMNS)
    return canonical_names(frame, fixture_ops.TEAM_COLUMNS, alias_lookup(aliases))


def merge_fixture_updates(spark: SparkSession, tables_dir: str, batches: int = 4) -> DataFrame:
    """Upsert fixture captures into a stored current table, run dates in batches.

    The run dates are split into `batches` groups applied newest first (out
    of order on purpose), the table is compacted, then the first group is
    applied again; the stored table equals one merge of everything.
    """
    lake = Lake(spark, fresh_folder(spark, "lake"))
    responses = read_table(spark, tables_dir, "fixture_responses")
    groups = _date_groups(responses, batches)
    for group in reversed(groups):
        upsert_fixtures(lake, responses.where(F.col("extract_date").isin(group)))
    if groups:
        compact_fixtures(lake)
    upsert_fixtures(lake, responses.where(F.col("extract_date").isin(groups[0] if groups else [])))
    return read_current(lake, read_table(spark, tables_dir, "team_aliases"))


def _date_groups(frame: DataFrame, groups: int) -> list[list[dt.date]]:
    """Split the distinct extract dates of `frame` into `groups` runs of consecutive dates."""
    dates = sorted(r["extract_date"] for r in frame.select("extract_date").distinct().collect())
    size = max(1, -(-len(dates) // groups))
    return [dates[i:i + size] for i in range(0, len(dates), size)]


# incremental gold

GOLD_BY_DATE_TABLE = "matches_by_date"


def upsert_gold(lake: Lake, fixtures: DataFrame, odds: DataFrame, aliases: DataFrame, days: list[dt.date]) -> None:
    """Apply run dates to silver and keep gold equal to pairing all silver applied.

    Gold is filed by the later run date of its two rows, so a new date writes
    one partition and leaves the others alone.  When a date is applied again,
    or after later ones, the later partitions that hold or get rows of it are
    written anew too.  Several new dates at once leave the same partitions as one
    after the other, which is how a history is loaded.
    """
    lookup = alias_lookup(aliases)
    applied = F.col("extract_date").isin(days)
    for table, rows in (("fixtures", fixture_ops.silver_fixtures(fixtures.where(applied), lookup)),
                        ("odds", odds_ops.silver_odds(odds.where(applied), lookup))):
        lake.write_days(rows.select(*SILVER[table].fieldNames()), lake.silver_path(table), days)
    dates = [*days, *_later_matches(lake, days)]
    lake.write_days(pairs_filed_on(lake.read_silver("fixtures"), lake.read_silver("odds"), dates),
                    lake.gold_path(GOLD_BY_DATE_TABLE), dates)


def _later_matches(lake: Lake, days: list[dt.date]) -> list[dt.date]:
    """Other run dates, later than the first of `days`, whose gold has rows of `days` or must get some."""
    later = {d for table in ("fixtures", "odds") for d in lake.partition_dates(lake.silver_path(table)) if d > min(days)}
    if later <= set(days):
        return []
    elsewhere = (F.col("process_date") > F.lit(min(days))) & ~F.col("process_date").isin(days)
    found = (_gold_by_date(lake).where(elsewhere & (F.col("fixture_run").isin(days) | F.col("odds_run").isin(days)))
             .select("process_date"))
    for table, other in (("fixtures", "odds"), ("odds", "fixtures")):
        pairs = lake.read_silver(table).where(F.col("process_date").isin(days)).select("home_team", "away_team")
        found = found.unionByName(lake.read_silver(other).where(elsewhere)
                                  .join(pairs, ["home_team", "away_team"], "left_semi").select("process_date"))
    return sorted(r["process_date"] for r in found.distinct().collect())


def _gold_by_date(lake: Lake) -> DataFrame:
    path = lake.gold_path(GOLD_BY_DATE_TABLE)
    if not path_exists(lake.spark, path):
        return lake.spark.createDataFrame([], GOLD_BY_DATE)
    return lake.spark.read.schema(GOLD_BY_DATE).format(lake.fmt).load(path)


def read_upserted_gold(lake: Lake) -> DataFrame:
    """Gold as the run dates applied so far give it."""
    return _gold_by_date(lake).select(*GOLD_MATCHES.fieldNames())


def upsert_gold_matches(spark: SparkSession, tables_dir: str, daily: int = 3) -> DataFrame:
    """Load the history of gold, apply each of the last `daily` run dates in turn, then one of them again."""
    lake = Lake(spark, fresh_folder(spark, "lake"))
    fixtures = read_table(spark, tables_dir, "fixture_responses")
    odds = read_table(spark, tables_dir, "odds_rows")
    aliases = read_table(spark, tables_dir, "team_aliases")
    filed = fixtures.select("extract_date").unionByName(odds.select("extract_date"))
    dates = sorted(r["extract_date"] for r in filed.where("extract_date is not null").distinct().collect())
    history, recent = dates[:-daily], dates[-daily:]
    for days in [history, *([day] for day in recent), recent[:1]]:
        if days:
            upsert_gold(lake, fixtures, odds, aliases, days)
    return read_upserted_gold(lake)
