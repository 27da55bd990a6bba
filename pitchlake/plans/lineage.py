"""Where the rows of gold came from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.functions.names import alias_lookup, canonical_names
from pitchlake.operators.fixtures import TEAM_COLUMNS, flat_fixture_columns
from pitchlake.operators.odds import ODDS_COLUMNS
from pitchlake.operators.payloads import latest_runs, validate
from pitchlake.session import materialize
from pitchlake.sources.schemas import GOLD_COLUMNS
from pitchlake.sources.tables import read_table


def traced_gold(payloads: DataFrame, aliases: DataFrame) -> DataFrame:
    """Gold from the payloads that landing keeps, each row with the origin of its scores and of its odds.

    An origin is the payload's id, the element's position in the payload's array from 0,
    and the payload's run date.  Invalid payloads give no rows; payloads with equal
    texts give rows of their own.
    """
    lookup = alias_lookup(aliases)
    valid = validate(latest_runs(payloads)).where("valid")

    def origin(name: str) -> list:
        return [F.col("payload_id").alias(f"{name}_payload_id"), F.col("at").cast("int").alias(f"{name}_index"),
                F.col("extract_date").alias(f"{name}_extract_date")]

    fixtures = valid.where("source = 'api_football'").select(
        "payload_id", "extract_date", F.posexplode("p_api_football.response").alias("at", "f")).select(*flat_fixture_columns(), *origin("fixture"))
    odds = valid.where("source = 'odds_portal'").select(
        "payload_id", "extract_date", F.posexplode("p_odds_portal").alias("at", "o")).select(*[f"o.{c}" for c in ODDS_COLUMNS], *origin("odds"))
    silver = [materialize(canonical_names(rows, TEAM_COLUMNS, lookup), "traced-silver") for rows in (fixtures, odds)]
    origins = [f"{name}_{part}" for name in ("fixture", "odds") for part in ("payload_id", "index", "extract_date")]
    return silver[0].join(silver[1], TEAM_COLUMNS).select(*origins, *GOLD_COLUMNS)


def gold_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every gold match with the captured payloads its scores and odds came from."""
    return traced_gold(read_table(spark, tables_dir, "captured_payloads"), read_table(spark, tables_dir, "team_aliases"))
