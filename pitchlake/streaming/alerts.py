"""Alerts on run dates that end without a payload from one of the sources."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchlake.sources.lake import Lake, path_exists
from pitchlake.streaming.jobs import run_available

ARRIVALS = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("extract_date", T.DateType()),
    T.StructField("captured_at", T.TimestampType()),
    T.StructField("latest", T.TimestampType()),
])
ALERTS = T.StructType([T.StructField("source", T.StringType()), T.StructField("extract_date", T.DateType())])


def _stored(lake: Lake, name: str, schema: T.StructType) -> DataFrame:
    path = f"{lake.root}/alerts/{name}"
    return lake.spark.read.schema(schema).parquet(path) if path_exists(lake.spark, path) else lake.spark.createDataFrame([], schema)


def day_end(day: Column) -> Column:
    """Midnight UTC after a date, whatever the session's time zone."""
    return F.timestamp_seconds((F.unix_date(day) + 1) * 86_400)


def missing(arrivals: DataFrame, start: dt.date) -> DataFrame:
    """(source, extract_date) of the run dates from `start` on that ended before anything came from a source.

    A date has ended when any source's payload was captured at its end or later.
    """
    seen = arrivals.agg(F.max("latest").alias("clock"), F.collect_set("source").alias("sources")).where("clock is not null")
    last = F.date_from_unix_date((F.floor(F.unix_seconds("clock") / 86_400) - 1).cast("int"))
    due = seen.where(last >= F.lit(start)).select("sources", F.explode(F.sequence(F.lit(start), last)).alias("extract_date")).select(
        F.explode("sources").alias("source"), "extract_date")
    on_time = arrivals.where(F.col("captured_at") < day_end(F.col("extract_date"))).select("source", "extract_date").distinct()
    return due.join(on_time, ["source", "extract_date"], "left_anti")


def watch_payloads(stream: DataFrame, lake: Lake, start: dt.date, checkpoint: str) -> None:
    """Raise an alert for each source and run date that ended without a payload.

    Time moves with the captures of all sources, so a source that has gone silent is noticed too.
    What is kept between batches is the first arrival of each source, date and batch.  An alert
    is added only when it is not there yet, so a batch that comes again adds none.
    """
    def judge(batch: DataFrame, batch_id: int) -> None:
        batch.groupBy("source", "extract_date").agg(F.min("captured_at").alias("captured_at"), F.max("captured_at").alias("latest")) \
            .write.mode("append").parquet(f"{lake.root}/alerts/arrivals")
        raised = _stored(lake, "raised", ALERTS)
        missing(_stored(lake, "arrivals", ARRIVALS), start).join(raised, ["source", "extract_date"], "left_anti").write.mode(
            "append").parquet(f"{lake.root}/alerts/raised")

    run_available(stream.writeStream.foreachBatch(judge).option("checkpointLocation", checkpoint))


def read_alerts(lake: Lake) -> DataFrame:
    """(source, extract_date, arrived_at): all alerts, with the first payload that came too late, if one did."""
    arrived = _stored(lake, "arrivals", ARRIVALS).groupBy("source", "extract_date").agg(F.min("captured_at").alias("arrived_at"))
    return _stored(lake, "raised", ALERTS).join(arrived, ["source", "extract_date"], "left")
