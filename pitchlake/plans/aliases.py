"""Adopting team aliases in a lake that was built without them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.functions.names import alias_lookup, canonical_names
from pitchlake.operators.fixtures import TEAM_COLUMNS
from pitchlake.plans.audits import aliases_by_schedule
from pitchlake.plans.gold import rebuild_gold, silver_lake
from pitchlake.session import materialize
from pitchlake.sources.lake import Lake, path_exists
from pitchlake.sources.schemas import GOLD_MATCHES
from pitchlake.sources.tables import read_table


def enlarged(aliases: DataFrame, found: DataFrame) -> DataFrame:
    """The alias list with each found (spelling, team); aliases that led to the spelling now lead to the team."""
    onward = found.select(F.col("spelling").alias("canonical"), "team")
    led = aliases.join(onward, "canonical", "left").select("alias", F.coalesce("team", "canonical").alias("canonical"))
    return led.union(found.select("spelling", "team")).dropDuplicates(["alias"])


def adopt(lake: Lake, aliases: DataFrame, found: DataFrame) -> DataFrame:
    """Adopt the (spelling, team) rows of `found` and bring silver and gold up to date.

    The enlarged list is stored as `team_aliases` beside the silver tables.  Only silver
    partitions that hold an adopted spelling are rewritten.  Returns for each spelling the
    silver odds rows that named it, their run dates, and how many gold rows its team gained.
    A job that broke off is finished by running it again; its counts then cover what was left to do.
    """
    found = materialize(found.select("spelling", "team"), "adopted")
    materialize(enlarged(aliases, found), "aliases").write.mode("overwrite").format(lake.fmt).save(f"{lake.root}/team_aliases")
    renamed = alias_lookup(found.select(F.col("spelling").alias("alias"), F.col("team").alias("canonical")))

    def naming(rows: DataFrame, column: str) -> DataFrame:
        """The rows that name a team, once for each found row whose `column` is that name."""
        return rows.withColumn(column, F.explode(F.array_distinct(F.array(*TEAM_COLUMNS)))).join(found, column)

    def gold_rows() -> DataFrame:
        if not path_exists(lake.spark, lake.gold_path()):
            return found.select("team", F.lit(0).alias("n"))
        return materialize(naming(lake.read_gold(GOLD_MATCHES), "team").groupBy("team").agg(F.count(F.lit(1)).alias("n")), "gold-rows")

    before = gold_rows()
    named = materialize(naming(lake.read_silver("odds"), "spelling").groupBy("spelling", "process_date").agg(
        F.count(F.lit(1)).alias("n")), "renamed-odds")
    for table in ("fixtures", "odds"):
        silver = lake.read_silver(table)
        days = [r["process_date"] for r in naming(silver, "spelling").select("process_date").distinct().collect()]
        if days:
            mended = canonical_names(silver.where(F.col("process_date").isin(days)), TEAM_COLUMNS, renamed)
            lake.write_silver(materialize(mended, "mended"), table)
    rebuild_gold(lake)
    counts = named.groupBy("spelling").agg(F.sum("n").alias("odds_rows"), F.count(F.lit(1)).alias("run_dates"))
    gained = gold_rows().withColumnRenamed("n", "now").join(before, "team", "left").select(
        "team", (F.col("now") - F.coalesce("n", F.lit(0))).alias("gained"))
    return found.join(counts, "spelling", "left").join(gained, "team", "left").select(
        "spelling", "team", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(name) for c, name in (
            ("odds_rows", "odds_rows"), ("run_dates", "run_dates"), ("gained", "gold_gained"))])


def adopt_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adopt the aliases that the schedule proves, in a lake of all run dates, and show what gold gains."""
    lake = silver_lake(spark, tables_dir)
    rebuild_gold(lake)
    return adopt(lake, read_table(spark, tables_dir, "team_aliases"), aliases_by_schedule(spark, tables_dir))
