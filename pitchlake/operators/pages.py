"""Games and odds from saved pages of a results listing.

A saved page is one row holding its whole HTML.  Everything that depends only
on one page (its rows, the section each row falls in, the date of that
section's header, a game's anchors) is computed inside that page's row with
array functions, so the HTML is never shuffled.  Only small extracted rows take
part in the joins and aggregations that span pages of one snapshot: the page
count read from page 1, removal of pages saved twice, and the choice of a
target date's first section.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.functions import html as H
from pitchlake.functions.casts import decimal_odd
from pitchlake.functions.dates import header_date
from pitchlake.session import materialize

GAME_COLUMNS = ["home_team", "away_team", "odd_home", "odd_draw", "odd_away"]


def page_rows(pages: DataFrame, year: int | None = 2022) -> DataFrame:
    """One row per `tr` of each page's listing, with its section.

    row_no is the 1-based position among the page's rows, section_no the number
    of header rows at or above it (0 before the first header), and
    section_date the date of that header (NULL when unreadable or absent).
    Each per-page array is computed once, in its own projection, and the running
    header count is one pass over the page's flags.
    """
    listed = pages.select("snapshot_id", "page_no", "captured_at",
                          H.listing_rows(F.col("html")).alias("rows"))
    classed = listed.select("*", F.transform("rows", H.row_class).alias("classes"))
    running = F.aggregate(
        "classes", F.struct(F.lit(0).alias("n"), F.array().cast("array<int>").alias("out")),
        lambda acc, cls: F.struct(
            (acc["n"] + H.is_header_class(cls).cast("int")).alias("n"),
            F.array_append(acc["out"], acc["n"] + H.is_header_class(cls).cast("int")).alias("out")))
    zipped = F.arrays_zip(F.col("rows").alias("row_html"), F.col("classes").alias("cls"),
                          running["out"].alias("section_no"))
    sectioned = classed.select("snapshot_id", "page_no", "captured_at", zipped.alias("zipped"))
    header_dates = F.transform(F.filter("zipped", lambda z: H.is_header_class(z["cls"])),
                               lambda z: header_date(H.header_text(z["row_html"]), year))
    dated = sectioned.select("*", header_dates.alias("header_dates"))
    # The outer form keeps Spark from re-deriving a non-empty filter that would
    # evaluate the whole page pipeline a second time; empty pages drop out next.
    exploded = (dated.select("snapshot_id", "page_no", "captured_at", "header_dates",
                             F.posexplode_outer("zipped").alias("pos", "z"))
                .where(F.col("pos").isNotNull()))
    return exploded.select(
        "snapshot_id", "page_no", "captured_at",
        (F.col("pos") + 1).cast("int").alias("row_no"),
        F.col("z.section_no").alias("section_no"),
        F.get(F.col("header_dates"), F.col("z.section_no") - 1).alias("section_date"),
        H.is_header_class(F.col("z.cls")).alias("is_header"),
        H.is_game_class(F.col("z.cls")).alias("is_game"),
        F.col("z.row_html").alias("row_html"))


def parse_games(rows: DataFrame) -> DataFrame:
    """Rows with the teams and odds of game rows, and a reason when a game
    cannot be read; header rows pass with NULL game fields.

    A game's anchors, after a leading icon anchor, are the teams, then the home,
    draw and away odds.  Teams split at ` - ` after the bold-span markup is
    dropped; odds are the anchors' inner text.
    """
    keep = [c for c in rows.columns if c != "row_html"]
    games = rows.select(*keep, F.when(F.col("is_game"), H.anchors(F.col("row_html"))).alias("a"))
    icon = F.coalesce(F.get(F.col("a"), 0).contains(H.ICON_MARKER), F.lit(False))
    games = games.select("*", F.when(icon, 1).otherwise(0).alias("shift"))
    games = games.select(
        "*", F.regexp_replace(F.get(F.col("a"), F.col("shift")),
                              f"{H.BOLD_OPEN}|{H.SPAN_CLOSE}", "").alias("teams"))
    enough = F.size("a") - F.col("shift") >= 4
    has_sep = F.coalesce(F.col("teams").contains(H.TEAM_SEPARATOR), F.lit(False))
    reason = F.when(F.col("is_game"), (
        F.when(~enough, F.lit("fewer anchors than teams and three odds"))
         .when(~has_sep, F.lit("teams text lacks ' - '"))
         .when(F.col("section_no") == 0, F.lit("no date header before the game"))
         .when(F.col("section_date").isNull(), F.lit("date header cannot be read"))))
    parts = F.split(F.col("teams"), H.TEAM_SEPARATOR)
    return games.select(
        *keep,
        F.get(parts, 0).alias("home_team"), F.get(parts, 1).alias("away_team"),
        H.inner_text(F.get(F.col("a"), F.col("shift") + 1)).alias("odd_home"),
        H.inner_text(F.get(F.col("a"), F.col("shift") + 2)).alias("odd_draw"),
        H.inner_text(F.get(F.col("a"), F.col("shift") + 3)).alias("odd_away"),
        reason.alias("reason"))


class Listing:
    """The extracted rows of a set of saved pages, ready for the page queries.

    The pages are read and parsed once into small rows (headers and games).
    Those rows are shuffled once, by snapshot: that one exchange serves the
    removal of pages saved twice, the page count each snapshot's page 1
    prints, and is reused by every query branch that needs headers or games.
    A snapshot holds at most a few pages, so no snapshot crowds a task.  A
    snapshot's capture time is the latest save time of its pages.  The
    small rows are written once to the checkpoint folder, so the branches that
    read headers and games do not parse the pages again.
    """

    def __init__(self, pages: DataFrame, year: int | None = 2022):
        parsed = parse_games(page_rows(pages, year).where(F.col("is_header") | F.col("is_game")))
        # The count stands on page 1 also when that page lists no game.
        totals = (pages.where(F.col("page_no") == 1).groupBy("snapshot_id")
                  .agg(F.max(H.page_count(F.col("html"))).alias("total_pages")))
        by_snapshot = Window.partitionBy("snapshot_id")
        entries = (parsed.repartition("snapshot_id")
                   .dropDuplicates(["snapshot_id", "page_no", "row_no"])
                   .withColumn("captured_at", F.max("captured_at").over(by_snapshot))
                   .join(totals, "snapshot_id", "left")
                   .where(F.col("total_pages").isNull() | (F.col("page_no") <= F.col("total_pages")))
                   .drop("total_pages"))
        entries = materialize(entries, "listing")
        self.headers = entries.where("is_header").select("snapshot_id", "page_no", "section_no",
                                                         "section_date")
        self.games = entries.where("is_game").drop("is_header", "is_game")

    def valid_games(self) -> DataFrame:
        return self.games.where(F.col("reason").isNull())

    def rejects(self) -> DataFrame:
        return self.games.where(F.col("reason").isNotNull()).select(
            "snapshot_id", "page_no", "row_no", "reason")

    def target_odds(self, targets: DataFrame, all_sections: bool = False) -> DataFrame:
        """Games of each target date of each snapshot.

        By default only the first section (by page, then position) headed by
        the target date counts, even when it holds no games; with
        `all_sections` every section headed by that date counts.
        """
        wanted = targets.select("snapshot_id", F.col("target_date").alias("section_date")).distinct()
        sections = self.headers.join(wanted, ["snapshot_id", "section_date"], "inner")
        if not all_sections:
            sections = (sections.groupBy("snapshot_id", "section_date")
                        .agg(F.min(F.struct("page_no", "section_no")).alias("first"))
                        .select("snapshot_id", "section_date", "first.page_no", "first.section_no"))
        chosen = self.valid_games().join(
            sections.select("snapshot_id", "page_no", "section_no", "section_date"),
            ["snapshot_id", "page_no", "section_no", "section_date"], "inner")
        return chosen.select("snapshot_id", F.col("section_date").alias("match_date"), *GAME_COLUMNS)

    def archive(self) -> DataFrame:
        """One row per (match_date, home_team, away_team) over every section of
        every snapshot, odds from the latest capture holding the game (ties to
        the larger snapshot, then the first occurrence by page and row)."""
        games = self.valid_games()
        rank = F.struct("captured_at", "snapshot_id", (-F.col("page_no")).alias("p"),
                        (-F.col("row_no")).alias("r"))
        picked = (games.groupBy(F.col("section_date").alias("match_date"), "home_team", "away_team")
                  .agg(F.max_by(F.struct("odd_home", "odd_draw", "odd_away", "snapshot_id"), rank).alias("v")))
        return picked.select("match_date", "home_team", "away_team", "v.odd_home", "v.odd_draw",
                             "v.odd_away", "v.snapshot_id")

    def drift(self) -> DataFrame:
        """How each game's odds moved between the snapshots that hold it.

        One row per (match_date, home_team, away_team) of readable games: the
        number of snapshots holding it, the odds of its first and latest
        capture (by captured_at, then snapshot, then first occurrence), and the
        move of the home odd between them when both are plain decimals.
        """
        games = self.valid_games()
        first = F.struct("captured_at", "snapshot_id", "page_no", "row_no")
        last = F.struct("captured_at", "snapshot_id", (-F.col("page_no")).alias("p"), (-F.col("row_no")).alias("r"))
        odds = F.struct("odd_home", "odd_draw", "odd_away")
        picked = games.groupBy(F.col("section_date").alias("match_date"), "home_team", "away_team").agg(
            F.count_distinct("snapshot_id").alias("captures"),
            F.min_by(odds, first).alias("a"), F.max_by(odds, last).alias("b"))
        move = decimal_odd(F.col("b.odd_home")) - decimal_odd(F.col("a.odd_home"))
        return picked.select(
            "match_date", "home_team", "away_team", "captures",
            F.col("a.odd_home").alias("first_odd_home"), F.col("a.odd_draw").alias("first_odd_draw"),
            F.col("a.odd_away").alias("first_odd_away"), F.col("b.odd_home").alias("last_odd_home"),
            F.col("b.odd_draw").alias("last_odd_draw"), F.col("b.odd_away").alias("last_odd_away"),
            move.alias("home_move"))
