"""The bronze, silver and gold lake on a shared file system.

Layout under the lake root::

    bronze/extract_date=D/source=S/       captured payload text, one per line
    quarantine/extract_date=D/source=S/   payloads that failed validation
    silver/<table>/process_date=D/        silver fixtures, odds and commentary
    gold/<table>/                         gold tables, replaced whole
    _commits/                             dates whose silver partitions committed

Silver writes replace only the dates they carry (dynamic partition overwrite);
dates the caller processed that came out empty are replaced by an empty
partition, so stale rows never survive a rerun.  Streams add their batches to the
same partitions, so a reader sees the rows of both.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchlake.session import materialize
from pitchlake.sources.schemas import SILVER


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether `path` exists on its file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under `path`, none if it does not exist."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    return [status.getPath().getName() for status in fs.listStatus(root) if status.isDirectory()]


def modified_at(spark: SparkSession, path: str) -> int:
    """When `path` was last changed, in milliseconds since 1970."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hadoop_path).getModificationTime()


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether `path` is a folder on its file system."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


class Lake:
    """A date-partitioned lake rooted at `root`, stored as `fmt` files."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt

    # paths
    @property
    def bronze_path(self) -> str:
        return f"{self.root}/bronze"

    @property
    def quarantine_path(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def commits_path(self) -> str:
        return f"{self.root}/_commits"

    def silver_path(self, table: str) -> str:
        return f"{self.root}/silver/{table}"

    def gold_path(self, table: str = "matches") -> str:
        return f"{self.root}/gold/{table}"

    # silver
    def write_silver(self, df: DataFrame, table: str, dates: DataFrame | None = None) -> None:
        """Replace the silver partitions of `table` for the dates in `df`.

        `dates` (one `process_date` column) lists every date the caller
        processed.  Those that get no rows now get an empty partition, in place
        of an earlier one if there was any, so stale rows never survive and a
        processed date can be told from one never processed.  A rebalance before
        the write lets adaptive execution split a crowded date over several
        tasks and merge small ones, so file sizes stay even without moving a
        whole date into one task.
        """
        processed = [] if dates is None else [
            r["process_date"] for r in dates.where("process_date is not null").select("process_date").distinct().collect()]
        self.write_days(df.select(*[f.name for f in SILVER[table].fields]), self.silver_path(table), processed)

    def write_days(self, df: DataFrame, path: str, processed: list[dt.date]) -> None:
        """Replace the `process_date` partitions of the table at `path` that `df` or `processed` names."""
        existing = self.partition_dates(path)
        # The dates that receive rows are observed during the write itself.
        written = Observation("written-days")
        (df.observe(written, F.collect_set("process_date").alias("dates"))
           .hint("rebalance", "process_date")
           .write.mode("overwrite")
           .option("partitionOverwriteMode", "dynamic")
           .partitionBy("process_date")
           .format(self.fmt)
           .save(path))
        if processed:
            filled = _observed_dates(written)
            if filled is None:
                filled = {r["process_date"] for r in df.where(F.col("process_date").isin(processed))
                          .select("process_date").distinct().collect()}
            for day in sorted(set(processed) - filled):
                folder = f"{path}/process_date={day.isoformat()}"
                if day in existing:
                    (self.spark.createDataFrame([], df.drop("process_date").schema)
                     .write.mode("overwrite").format(self.fmt).save(folder))
                else:
                    self.new_folder(folder)

    def append_silver(self, df: DataFrame, table: str, checkpoint: str, batch_id: int) -> None:
        """Add a stream's batch to the silver partitions of `table`, exactly once.

        Rows carry the name of their batch, which readers do not see.  A batch that ended is noted
        beside the stream's checkpoint and skipped when it comes again.  One that broke off
        is written anew: what it left in a partition is replaced, and dates
        that a daily job has replaced since it began are left as that job wrote them.
        """
        begun, ended = (f"{checkpoint.rstrip('/')}/silver/{batch_id}-{state}" for state in ("begun", "ended"))
        if path_exists(self.spark, ended):
            return
        path, name = self.silver_path(table), f"{checkpoint} {batch_id}"
        rows = df.select(*SILVER[table].fieldNames())
        if path_exists(self.spark, begun):
            rows = self._repaired(rows, table, name, modified_at(self.spark, begun))
        else:
            self.new_folder(begun)
        (rows.withColumn("batch", F.lit(name)).hint("rebalance", "process_date").write.mode("append")
         .partitionBy("process_date").format(self.fmt).save(path))
        self.new_folder(ended)

    def _repaired(self, rows: DataFrame, table: str, batch: str, begun: int) -> DataFrame:
        """Take what a broken-off batch left out of its partitions; gives the rows that are still to be added."""
        path = self.silver_path(table)
        if not self.partition_dates(path):
            return rows
        days = [r["process_date"] for r in rows.select("process_date").distinct().collect()]
        schema = T.StructType([*SILVER[table].fields, T.StructField("batch", T.StringType())])
        stored = self.spark.read.schema(schema).format(self.fmt).option("basePath", path).load(path).where(F.col("process_date").isin(days))
        own, newer = F.col("batch").eqNullSafe(batch), F.unix_millis("_metadata.file_modification_time") > begun
        found = stored.groupBy("process_date").agg(
            F.max(own).alias("broken"), F.max(F.col("batch").isNull() & newer).alias("replaced")).collect()
        broken = [r["process_date"] for r in found if r["broken"]]
        if broken:
            self.write_days(materialize(stored.where(F.col("process_date").isin(broken) & ~own), "silver"), path, broken)
        return rows.where(~F.col("process_date").isin([r["process_date"] for r in found if r["replaced"]]))

    def partition_dates(self, path: str) -> set:
        """Dates that have a partition folder in the table at `path`."""
        found = set()
        for name in folder_names(self.spark, path):
            if name.startswith("process_date="):
                try:
                    found.add(dt.date.fromisoformat(name.split("=", 1)[1]))
                except ValueError:
                    continue
        return found

    def new_folder(self, path: str) -> None:
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)

    def read_silver(self, table: str) -> DataFrame:
        """All dates of a silver table, with `process_date` from the folder names."""
        path = self.silver_path(table)
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], SILVER[table])
        return (self.spark.read.schema(SILVER[table]).format(self.fmt)
                .option("basePath", path).load(path))

    def partition_counts(self, table: str, dates: DataFrame) -> DataFrame:
        """(table_name, process_date, row_count) for each date in `dates`, zero included.

        The dates are literals in the filter, so only their folders are read.
        """
        days = [r["process_date"] for r in dates.select("process_date").distinct().collect()]
        counts = (self.read_silver(table).where(F.col("process_date").isin(days))
                  .groupBy("process_date").agg(F.count(F.lit(1)).alias("row_count")))
        return (dates.select("process_date").distinct()
                .join(counts, "process_date", "left")
                .select(F.lit(table).alias("table_name"), "process_date",
                        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")))

    # gold
    def write_gold(self, df: DataFrame, table: str = "matches") -> None:
        """Replace the whole gold table."""
        df.write.mode("overwrite").format(self.fmt).save(self.gold_path(table))

    def read_gold(self, schema: T.StructType, table: str = "matches") -> DataFrame:
        return self.spark.read.schema(schema).format(self.fmt).load(self.gold_path(table))

    def gold_count(self, schema: T.StructType, table: str = "matches") -> DataFrame:
        """(`gold`, NULL, row count) for a gold table."""
        return self.read_gold(schema, table).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit("gold").alias("table_name"), F.lit(None).cast("date").alias("process_date"),
            F.col("row_count").cast("bigint").alias("row_count"))


def _observed_dates(observation: Observation) -> set | None:
    """Dates an observed write gave rows to, or None when no metrics were
    reported (a write without input tasks reports none); the caller then
    asks the data instead."""
    try:
        metrics = observation.get
    except Exception:
        return None
    return set(metrics.get("dates") or [])
