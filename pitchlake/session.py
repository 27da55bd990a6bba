"""Session construction and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every pitchlake job relies on.  Adaptive execution re-plans joins
# from runtime sizes, coalesces small shuffle partitions and splits skewed ones.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64MB",
    "spark.sql.files.maxPartitionBytes": "128MB",
    # Small tables filed by date are written by all cores at once instead of one task, and
    # listing their folders does not start a job; neither matters where dates are large.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16KB",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "2000",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "pitchlake", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings pitchlake expects."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs that need scratch tables or a lake of their own put them here, so that
    every executor sees them and they survive the loss of an executor.
    """
    directory = spark.sparkContext.getCheckpointDir()
    if not directory:
        directory = spark.conf.get("spark.checkpoint.dir", None)
    if not directory:
        raise RuntimeError(
            "no checkpoint folder is set; set spark.checkpoint.dir to a folder "
            "shared by the cluster")
    return directory.rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint folder.

    The folder is removed when the session's file systems close.
    """
    folder = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(path.getParent())
    files.deleteOnExit(path)
    return folder


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as a Parquet table under the checkpoint folder and read it back.

    This cuts the lineage: later plans read the written rows instead of
    recomputing them, and a lost executor costs a re-read, not a recompute.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
