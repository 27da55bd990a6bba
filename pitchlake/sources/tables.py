"""Reading the raw input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchlake.sources.schemas import INPUT_TABLES


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read input table `name` stored as Parquet under `tables_dir`.

    The schema is declared, so only the columns a plan uses are read and no
    inference pass runs over the data.
    """
    return spark.read.schema(INPUT_TABLES[name]).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
