"""Streams fed in several files, out of order, against their batch results."""

from pitchlake.operators.fixtures import current_fixtures
from pitchlake.functions.names import alias_lookup
from pitchlake.plans import jobs
from pitchlake.sources.lake import Lake
from pitchlake.sources.schemas import INPUT_TABLES
from pitchlake.sources.tables import read_table
from pitchlake.streaming import jobs as stream_jobs
from tests.helpers import rows


def split_into_files(spark, tables_dir, table, folder, parts, order_by, descending=False):
    """Copy `table` into `parts` files of one folder, ordered by `order_by`."""
    frame = read_table(spark, tables_dir, table)
    ordered = frame.orderBy(*order_by, ascending=not descending).collect()
    size = -(-len(ordered) // parts)
    for i in range(parts):
        chunk = ordered[i * size:(i + 1) * size]
        if chunk:
            spark.createDataFrame(chunk, frame.schema).coalesce(1).write.parquet(f"{folder}/part{i:02d}/{table}.parquet")
    return f"{folder}/part*/{table}.parquet/*.parquet"


def stream_of(spark, folder, table, files_per_trigger=1):
    reader = (spark.readStream.schema(INPUT_TABLES[table])
              .option("maxFilesPerTrigger", files_per_trigger).option("recursiveFileLookup", "true")
              .option("pathGlobFilter", "*.parquet"))
    return reader.parquet(f"{folder}")


def test_current_fixtures_from_late_and_out_of_order_captures(spark, odd_dir, scratch):
    split_into_files(spark, odd_dir, "fixture_responses", f"{scratch}/in", 4, ["captured_at"], descending=True)
    lake = Lake(spark, f"{scratch}/lake")
    for _ in range(2):
        stream_jobs.stream_fixture_updates(stream_of(spark, f"{scratch}/in", "fixture_responses"), lake,
                                           f"{scratch}/ck")
    got = jobs.read_current(lake, read_table(spark, odd_dir, "team_aliases"))
    expected = current_fixtures(read_table(spark, odd_dir, "fixture_responses"),
                                alias_lookup(read_table(spark, odd_dir, "team_aliases")))
    assert rows(got) == rows(expected)


def test_landing_ignores_an_older_run_arriving_late(spark, odd_dir, scratch):
    # Newest runs first, so older runs of a pair arrive after newer ones.
    split_into_files(spark, odd_dir, "captured_payloads", f"{scratch}/in", 3, ["run_id"], descending=True)
    lake = Lake(spark, f"{scratch}/lake")
    for _ in range(2):
        stream_jobs.stream_land(stream_of(spark, f"{scratch}/in", "captured_payloads"), lake, f"{scratch}/ck")
    batch = jobs.land(Lake(spark, f"{scratch}/batch"), read_table(spark, odd_dir, "captured_payloads"))
    assert rows(stream_jobs.landed(lake)) == rows(batch)
    assert sorted(r["payload"] for r in jobs.read_bronze(lake).collect()) == sorted(
        r["payload"] for r in jobs.read_bronze(Lake(spark, f"{scratch}/batch")).collect())


def test_silver_odds_stream_in_batches(spark, odd_dir, scratch):
    from pitchlake.plans.silver import build_silver
    split_into_files(spark, odd_dir, "odds_rows", f"{scratch}/in", 3, ["extract_date"], descending=True)
    lake = Lake(spark, f"{scratch}/lake")
    aliases = read_table(spark, odd_dir, "team_aliases")
    for _ in range(2):
        stream_jobs.stream_silver(stream_of(spark, f"{scratch}/in", "odds_rows"), lake, "odds", aliases,
                                  f"{scratch}/ck")
    assert rows(lake.read_silver("odds")) == rows(build_silver(spark, odd_dir, "odds"))


def test_commentary_stream_rewrites_a_date_when_a_document_comes_late(spark, odd_dir, scratch):
    from pitchlake.plans.silver import build_silver
    split_into_files(spark, odd_dir, "commentary_docs", f"{scratch}/in", 3, ["doc_id"], descending=True)
    lake = Lake(spark, f"{scratch}/lake")
    aliases = read_table(spark, odd_dir, "team_aliases")
    stream_jobs.stream_commentary(stream_of(spark, f"{scratch}/in", "commentary_docs"), lake, aliases,
                                  f"{scratch}/ck")
    assert rows(lake.read_silver("commentary")) == rows(build_silver(spark, odd_dir, "commentary"))


def test_gold_stream_pairs_either_arrival_order(spark, odd_dir, scratch):
    from pitchlake.plans.analytics import gold_rows
    split_into_files(spark, odd_dir, "fixture_responses", f"{scratch}/f", 2, ["captured_at"])
    split_into_files(spark, odd_dir, "odds_rows", f"{scratch}/o", 3, ["extract_date"], descending=True)
    lake = Lake(spark, f"{scratch}/lake")
    aliases = read_table(spark, odd_dir, "team_aliases")
    stream_jobs.stream_gold(stream_of(spark, f"{scratch}/f", "fixture_responses"),
                            stream_of(spark, f"{scratch}/o", "odds_rows"), aliases, lake, f"{scratch}/ck")
    got = spark.read.parquet(lake.gold_path("matches_stream"))
    assert rows(got) == rows(gold_rows(spark, odd_dir))
