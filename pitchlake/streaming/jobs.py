"""Structured Streaming versions of the lake jobs.

Every stream reads new files of an input table from a folder (a file-stream
source with a name pattern), keeps its progress in a checkpoint folder, and
writes either through Spark's exactly-once file sink or through a
`foreachBatch` function that is idempotent, so a restart from the checkpoint
never adds a row twice.  `run_available` processes everything available and
stops, which is how a scheduled run uses these streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchlake.functions.names import alias_lookup
from pitchlake.operators import commentary as commentary_ops
from pitchlake.operators import fixtures as fixture_ops
from pitchlake.operators import odds as odds_ops
from pitchlake.operators import payloads as payload_ops
from pitchlake.operators.matches import pair_matches
from pitchlake.sources.lake import Lake, is_folder
from pitchlake.sources.schemas import COMMENTARY_DOCS, INPUT_TABLES, SILVER

LANDING_LOG = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("payload", T.StringType()),
    T.StructField("extract_date", T.DateType()),
    T.StructField("source", T.StringType()),
])


def read_stream(spark: SparkSession, source_dir: str, table: str, pattern: str | None = None,
                files_per_trigger: int | None = None) -> DataFrame:
    """New files of input `table` under `source_dir` as a stream, with its declared schema.

    A table stored as a folder of part files is streamed from that folder; a
    single file, or files named by `pattern`, from `source_dir`.
    """
    reader = spark.readStream.schema(INPUT_TABLES[table])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    folder = f"{source_dir.rstrip('/')}/{table}.parquet"
    if pattern is None and is_folder(spark, folder):
        return reader.parquet(folder)
    return reader.option("pathGlobFilter", pattern or f"{table}.parquet").parquet(source_dir)


def run_available(writer) -> None:
    """Start a stream writer, process everything available, and wait for it to stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


# silver odds and fixtures: stateless, in the tables that the daily jobs write

def stream_silver(stream: DataFrame, lake: Lake, table: str, aliases: DataFrame, checkpoint: str) -> None:
    """Append silver rows of each arriving batch to date partitions of `table`.

    Rows for a date already written, late ones included, are added to that
    date, whether a stream or a daily job wrote it.  A daily job that runs later
    replaces the whole date.  A restart from the checkpoint adds nothing twice.
    The alias lookup is a static table joined to every batch.
    """
    lookup = alias_lookup(aliases)
    silver = odds_ops.silver_odds if table == "odds" else fixture_ops.silver_fixtures

    def append(batch: DataFrame, batch_id: int) -> None:
        lake.append_silver(silver(batch, lookup), table, checkpoint, batch_id)

    run_available(stream.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint))


# gold: stream-stream join without time bounds

def stream_gold(fixtures: DataFrame, odds: DataFrame, aliases: DataFrame, lake: Lake, checkpoint: str) -> None:
    """Emit each (fixture, odds) pair once both rows have arrived, in either order.

    A stream-stream inner join on the team pair.  Pairing has no date key, so
    no watermark bounds it and both sides' rows stay in the join state.
    """
    lookup = alias_lookup(aliases)
    gold = pair_matches(fixture_ops.silver_fixtures(fixtures, lookup), odds_ops.silver_odds(odds, lookup))
    run_available(gold.writeStream.format(lake.fmt).option("path", lake.gold_path("matches_stream"))
                  .option("checkpointLocation", checkpoint).outputMode("append"))


# current fixtures: keyed upsert per batch

def stream_fixture_updates(stream: DataFrame, lake: Lake, checkpoint: str) -> None:
    """Merge each batch of captures into the stored current-fixtures table.

    The stored table keeps every fixture's ordering keys and is the state
    carried across batches; a capture older than the kept version never
    replaces it, however late it arrives.  Merging is idempotent, so a replayed
    batch changes nothing.  No watermark drops late captures.
    """
    from pitchlake.plans.jobs import upsert_fixtures

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_fixtures(lake, batch)

    run_available(stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint))


# bronze landing: newest run per (date, source)

def stream_land(stream: DataFrame, lake: Lake, checkpoint: str) -> None:
    """Land arriving payloads, a newer run replacing a (date, source) folder.

    Each batch is appended to a landing log partitioned by date and source;
    then, for the pairs the batch touched, the payloads of the largest run in
    the log are written to their bronze folders, replacing them.  An older run
    arriving late changes nothing, and a replayed batch only repeats log rows
    that are removed by payload id.
    """
    log_path = f"{lake.root}/_landing_log"

    def land(batch: DataFrame, batch_id: int) -> None:
        batch.select(*LANDING_LOG.fieldNames()).write.mode("append") \
            .partitionBy("extract_date", "source").parquet(log_path)
        touched = [(r["extract_date"], r["source"]) for r in
                   batch.select("extract_date", "source").distinct().collect()]
        if not touched:
            return
        pairs = lake.spark.createDataFrame(touched, "extract_date date, source string")
        days = sorted({day for day, _ in touched if day is not None})
        log = (lake.spark.read.schema(LANDING_LOG).parquet(log_path).where(F.col("extract_date").isin(days))
               .join(F.broadcast(pairs), ["extract_date", "source"], "left_semi"))
        kept = payload_ops.latest_runs(log).dropDuplicates(["payload_id"])
        (kept.select("payload", "extract_date", "source").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("extract_date", "source")
         .text(lake.bronze_path))

    run_available(stream.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint))


def landed(lake: Lake) -> DataFrame:
    """(payload_id, source, extract_date, run_id) of the payloads the landing keeps."""
    log = lake.spark.read.schema(LANDING_LOG).parquet(f"{lake.root}/_landing_log").dropDuplicates(["payload_id"])
    return payload_ops.latest_runs(log).select("payload_id", "source", "extract_date", "run_id")


# commentary: a date's rows are recomputed when its documents change

def stream_commentary(stream: DataFrame, lake: Lake, aliases: DataFrame, checkpoint: str) -> None:
    """Rebuild the silver commentary of every run date a batch brings documents for.

    A comment's team name depends on the team entries of all documents of its
    date, so each batch's documents go to a document log and the touched
    dates are recomputed from all their logged documents, replacing those
    date partitions.  Documents are deduplicated by id, so replays are
    harmless.
    """
    log_path = f"{lake.root}/_commentary_log"
    lookup = alias_lookup(aliases)

    def rebuild(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").partitionBy("extract_date").parquet(log_path)
        dates = [r["extract_date"] for r in batch.select("extract_date").distinct().collect()]
        if not dates:
            return
        docs = (lake.spark.read.schema(COMMENTARY_DOCS).parquet(log_path)
                .where(F.col("extract_date").isin(dates)).dropDuplicates(["doc_id"]))
        day_frame = lake.spark.createDataFrame([(d,) for d in dates], "process_date date")
        lake.write_silver(commentary_ops.silver_commentary(docs, lookup), "commentary", dates=day_frame)

    run_available(stream.writeStream.foreachBatch(rebuild).option("checkpointLocation", checkpoint))
