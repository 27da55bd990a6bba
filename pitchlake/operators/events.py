"""Kinds of events in match commentary, found from the words that texts share."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake.operators.commentary import match_timeline
from pitchlake.session import materialize

TEAM = "TEAM"
OTHER = "*"
#: Letters, combining marks and digits of any script.
WORD = r"([\p{L}\p{M}\p{Nd}]+)"


def team_pattern(teams: Column) -> Column:
    """A pattern for the names in a document's `teams`, the longest first; without names it fits nowhere."""
    names = F.array_distinct(F.filter(F.transform(teams, lambda t: t["name"]), lambda n: n.isNotNull() & (n != "")))
    longest_first = F.array_sort(F.transform(names, lambda n: F.struct((-F.length(n)).alias("size"), n.alias("name"))))
    # Quoted text would end at a \E of its own, so that is quoted apart.
    quoted = F.transform(longest_first, lambda n: F.concat(
        F.lit(r"\Q"), F.replace(n["name"], F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E")))
    return F.when(F.size(quoted) > 0, F.array_join(quoted, "|")).otherwise(F.lit("(?!)"))


def words_with_teams(text: Column, names: Column) -> Column:
    """The lower-case words of a text, with TEAM for each place where a team's name stands."""
    between = F.split(text, names, -1)
    return F.flatten(F.transform(between, lambda part, i: F.concat(
        F.when(i > 0, F.array(F.lit(TEAM))).otherwise(F.array().cast("array<string>")),
        F.regexp_extract_all(F.lower(part), F.lit(WORD)))))


def comments_with_kinds(docs: DataFrame, percent: int = 1) -> DataFrame:
    """Every comment with a text, in timeline order, next to its `kind`.

    A kind is the text with only the words that at least `percent` percent of all
    comments have; each run of other words is one `*`, each team name TEAM.  A comment
    has few words, so few can be that common: their list is at most 100 / percent
    times as long as a comment's words on average.
    """
    timeline = match_timeline(docs.withColumn("names", team_pattern(F.col("teams"))), keep=("names",))
    comments = materialize(timeline.where("text is not null").withColumn(
        "words", words_with_teams(F.col("text"), F.col("names"))).drop("names"), "comment-words")
    least = comments.count() * percent
    counts = comments.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").count()
    fixed = [r["word"] for r in counts.where(F.col("count") * 100 >= least).select("word").collect()]
    marked = F.transform("words", lambda w: F.when(w.isin([TEAM, *fixed]), w).otherwise(OTHER))
    kind = F.regexp_replace(F.array_join(marked, " "), r"\*(?: \*)+", OTHER)
    return comments.withColumn("kind", kind).drop("words")


def usual_orders(comments: DataFrame, least: int = 20, percent: int = 50) -> DataFrame:
    """Lists of kinds that occur in this order, others between them or not, in many matches.

    Many means at least `least` matches and `percent` percent of those with comments.
    """
    matches = materialize(comments.groupBy("doc_id", "match_index").agg(
        F.sort_array(F.collect_list(F.struct("seq", "kind"))).alias("events")).select(
        F.transform("events", lambda e: F.array(e["kind"])).alias("sequence")), "match-events")
    total = matches.count()
    needed = max(least, -(-total * percent // 100))
    schema = "events string, length int, matches bigint, share double"
    if total < needed:
        return comments.sparkSession.createDataFrame([], schema)
    # Half a match less keeps rounding from raising the number of matches needed.
    search = PrefixSpan(minSupport=(needed - 0.5) / total, maxPatternLength=2**31 - 1, sequenceCol="sequence")
    found = search.findFrequentSequentialPatterns(matches).where(F.size("sequence") > 1)
    return found.select(F.array_join(F.flatten("sequence"), " > ").alias("events"), F.size("sequence").alias("length"),
                        F.col("freq").alias("matches"), (F.col("freq") / total).alias("share"))
