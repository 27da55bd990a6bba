"""Dates and instants: kickoff times, local match days and page headers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 local kickoff text with its own offset, e.g. 2022-04-09T21:30:00-03:00.
KICKOFF_PATTERN = "yyyy-MM-dd'T'HH:mm:ssXXX"

# Month tokens a results-listing header may print, and their month numbers:
# English abbreviations plus the Portuguese and Dutch forms Fev and Mei.
MONTH_TOKENS = {
    "Jan": 1, "Fev": 2, "Feb": 2, "Mar": 3, "Apr": 4, "May": 5, "Mei": 5,
    "Jun": 6, "Jul": 7, "Aug": 8, "Sep": 9, "Oct": 10, "Nov": 11, "Dec": 12,
}

# Header prefixes that stand before the day and month of a recent date.
RELATIVE_DAY_PREFIXES = ("Today,", "Yesterday,")

_MICROS_PER_DAY = 86_400_000_000


def kickoff_instant(text: Column) -> Column:
    """The instant of a kickoff text, read with its own offset; NULL if unreadable."""
    return F.try_to_timestamp(text, F.lit(KICKOFF_PATTERN))


def local_date(instant: Column, time_zone: str) -> Column:
    """The calendar date of an instant in `time_zone`.

    Independent of the session time zone: the instant is shifted to the zone's
    wall clock and the day is taken from its epoch microseconds.
    """
    wall_micros = F.unix_micros(F.from_utc_timestamp(instant, time_zone))
    return F.date_from_unix_date(F.floor(wall_micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def written_date(text: Column) -> Column:
    """The date written in the first ten characters of a kickoff text."""
    return F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")


def month_number(token: Column) -> Column:
    """Month number of a header month token, NULL for unknown tokens."""
    months = F.create_map(*[x for k, v in MONTH_TOKENS.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(months, token)


def header_date(text: Column, year: int | None = 2022) -> Column:
    """The date a results-listing header names.

    The text is split on single spaces; a leading `Today,` or `Yesterday,` is
    skipped, then come the day and the month token.  With `year` given the date
    falls in that year whatever the header prints; with `year=None` the printed
    year (the token after the month) is used.  Anything unreadable gives NULL.
    """
    tokens = F.split(text, " ")
    relative = F.get(tokens, 0).isin(*RELATIVE_DAY_PREFIXES)
    start = F.when(relative, 1).otherwise(0)
    day = F.get(tokens, start)
    month = month_number(F.get(tokens, start + 1))
    if year is None:
        year_col = F.get(tokens, start + 2)
    else:
        year_col = F.lit(str(year))
    ok = day.rlike(r"^[0-9]{1,2}$") & year_col.rlike(r"^[0-9]{4}$")
    iso = F.format_string("%s-%02d-%02d", year_col, month, day.try_cast("int"))
    return F.when(ok & month.isNotNull(), F.try_to_date(iso, "yyyy-MM-dd"))


def run_date_for_match(match_date: Column) -> Column:
    """The run date that files a match: the daily run fetches the previous
    day's matches, so a match day D is filed under D + 1."""
    return F.date_add(match_date, 1)


def file_stamp(day: Column) -> Column:
    """A date as the compact stamp used in file names (yyyyMMdd)."""
    return F.date_format(day, "yyyyMMdd")
