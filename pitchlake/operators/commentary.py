"""Commentary documents: comments, team entries and their timelines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.functions.casts import lenient_int
from pitchlake.functions.names import canonical_names

SILVER_COMMENTARY_COLUMNS = ["match_id", "minute", "represent_min", "second", "team_name", "text",
                             "process_date"]


def comments(docs: DataFrame) -> DataFrame:
    """One row per comment of every match of every document.

    Matches without comments give no rows.
    """
    matches = docs.select("doc_id", F.col("extract_date").alias("process_date"),
                          F.inline("matches"))
    return matches.select("doc_id", "process_date", "match_id", F.inline("comments"))


def team_entries(docs: DataFrame) -> DataFrame:
    """Every `teams` entry of every document, with the document's run date."""
    return docs.select(F.col("extract_date").alias("process_date"), F.inline("teams"))


def silver_commentary(docs: DataFrame, lookup: DataFrame, distinct_teams: bool = False) -> DataFrame:
    """Bronze commentary to silver: one row per comment and matching team entry.

    A comment pairs with every team entry of its run date whose id equals its
    team; with none (or a NULL team) it gives one row with a NULL name.  Equal
    entries are kept apart unless `distinct_teams` is set, in which case each
    distinct (id, name) of a date counts once.  match_id, minute and second are
    read as lenient integers.  The team entries are one small row per team and
    document.
    """
    entries = team_entries(docs).where(F.col("id").isNotNull())
    if distinct_teams:
        entries = entries.dropDuplicates(["process_date", "id", "name"])
    entries = entries.select("process_date", F.col("id").alias("team"), F.col("name").alias("team_name"))
    rows = comments(docs).join(entries, ["process_date", "team"], "left")
    silver = rows.select(
        lenient_int(F.col("match_id")).alias("match_id"),
        lenient_int(F.col("minute")).alias("minute"),
        "represent_min",
        lenient_int(F.col("second")).alias("second"),
        "team_name", "text", "process_date")
    return canonical_names(silver, ["team_name"], lookup)


def match_timeline(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each match's raw comments in timeline order.

    Minutes like `45+2` keep their stoppage time as extra_minute.  Ordering
    happens inside each match's own comment array, so no shuffle is needed.
    Each comment also gets the columns of its document named in `keep`.
    """
    minute_re = r"^([0-9]+)(\+([0-9]+))?$"

    def keyed(c, i):
        minute = F.trim(c["minute"])
        valid = minute.rlike(minute_re)
        base = F.when(valid, F.regexp_extract(minute, minute_re, 1).try_cast("int"))
        stoppage = F.regexp_extract(minute, minute_re, 3)
        extra = F.when(valid, F.when(stoppage == "", F.lit(0)).otherwise(stoppage.try_cast("int")))
        second = lenient_int(c["second"])
        return F.struct(
            base.isNull().alias("k1"), base.alias("base_minute"),
            extra.isNull().alias("k2"), extra.alias("extra_minute"),
            second.isNull().alias("k3"), second.alias("second"),
            i.alias("position"), c["text"].alias("text"))

    matches = docs.select("doc_id", *keep, F.posexplode("matches").alias("match_index", "m"))
    ordered = matches.select(
        "doc_id", *keep, "match_index", F.col("m.match_id").alias("match_id"),
        F.array_sort(F.transform(F.col("m.comments"), keyed)).alias("timeline"))
    rows = ordered.select("doc_id", *keep, "match_index", "match_id",
                          F.posexplode("timeline").alias("pos", "c"))
    return rows.select(
        "doc_id", F.col("match_index").cast("int").alias("match_index"),
        (F.col("pos") + 1).cast("int").alias("seq"), "match_id",
        F.col("c.base_minute").alias("base_minute"), F.col("c.extra_minute").alias("extra_minute"),
        F.col("c.second").alias("second"), F.col("c.text").alias("text"), *keep)
