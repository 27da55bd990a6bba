"""Reading the parts of a saved results-listing page that hold games and odds.

The pages are well-formed enough for patterns: the listing is one table under
`div#tournamentTable`, rows are `tr` elements with double-quoted attributes,
and cells hold anchors.  Every function here is a column expression evaluated
inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Class of a date header row, and the class fragment that marks a game row.
HEADER_CLASS = "center nob-border"
GAME_CLASS_FRAGMENT = "deactivate"
# Marker of the icon anchor that may stand before a game's teams anchor.
ICON_MARKER = "live-odds-ico-prev"
# Markup dropped from the teams text: the winner's bold span.
BOLD_OPEN, SPAN_CLOSE = '<span class="bold">', "</span>"
TEAM_SEPARATOR = " - "

_CONTAINER_ID = 'id="tournamentTable"'
_CONTAINER_END = "</table>"
_ROW_START = "<tr"
_ROW_CLASS = r'^[^>]*?\bclass="([^"]*)"'
_ANCHOR_INNER = r"(?s)<a\b[^>]*>(.*?)</a>"
_HEADER_SPAN = r"(?s)<th\b[^>]*>.*?<span\b[^>]*>(.*?)</span>"
_PAGINATION = r'(?s)<div\b[^>]*\bid="pagination"[^>]*>(.*?)</div>'
_TAG = r"<[^>]*>"


def listing_rows(html: Column) -> Column:
    """The `tr` rows of the listing container, in document order.

    The container runs from the element with id `tournamentTable` to the end
    of its table; plain substring search finds it far faster than a pattern.
    Rows are the pieces that follow each `<tr` opening: a piece holds the
    row's attributes, `>`, and its content.  Pages without the container give
    no rows.
    """
    start = F.instr(html, _CONTAINER_ID)
    container = F.substring_index(F.substring(html, start, 1 << 30), _CONTAINER_END, 1)
    pieces = F.split(container, _ROW_START)
    return F.when(start > 0, F.slice(pieces, 2, 1 << 30)).otherwise(F.array().cast("array<string>"))


def row_class(row: Column) -> Column:
    """The class attribute of a row piece (empty when it has none)."""
    return F.regexp_extract(row, _ROW_CLASS, 1)


def is_header_class(cls: Column) -> Column:
    return cls == HEADER_CLASS


def is_game_class(cls: Column) -> Column:
    return cls.contains(GAME_CLASS_FRAGMENT)


def header_text(row: Column) -> Column:
    """Text of the header's `th/span`, NULL when there is none."""
    text = F.regexp_extract(row, _HEADER_SPAN, 1)
    return F.when(row.rlike(_HEADER_SPAN), text)


def anchors(row: Column) -> Column:
    """Inner HTML of every anchor of a row, in order."""
    return F.regexp_extract_all(row, F.lit(_ANCHOR_INNER), 1)


def inner_text(fragment: Column) -> Column:
    return F.regexp_replace(fragment, _TAG, "")


def page_count(html: Column) -> Column:
    """The page count printed in `div#pagination`: the third-last anchor with
    `<span>` tags removed, read as INT; NULL without pagination."""
    pagination = F.regexp_extract(html, _PAGINATION, 1)
    links = F.regexp_extract_all(pagination, F.lit(_ANCHOR_INNER), 1)
    third_last = F.try_element_at(links, F.lit(-3))
    text = F.trim(F.regexp_replace(third_last, r"</?span\b[^>]*>", ""))
    return F.when(html.rlike(_PAGINATION), text.try_cast("int"))
