"""Team names: canonical spellings from an alias table, and folded forms."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def alias_lookup(aliases: DataFrame) -> DataFrame:
    """One (alias, canonical) row per alias.

    Rows that repeat an alias are copies, so keeping one per alias changes no
    mapping.  Spark broadcasts the lookup when its size allows.
    """
    return aliases.select("alias", "canonical").dropDuplicates(["alias"])


# Prefix of the stand-in join keys of NULL names; no alias starts with it.
_NULL_KEY_PREFIX = "\u0000null:"
NULL_KEY_BUCKETS = 64


def spread_null_key(name: Column, row: list[Column]) -> Column:
    """A join key equal to `name`, except that NULL names get one of many
    stand-in keys that match nothing.

    A NULL key never matches, but in a shuffled join all NULL-keyed rows would
    land in one task; the stand-ins spread them by a hash of the row.
    """
    bucket = F.pmod(F.xxhash64(*row), F.lit(NULL_KEY_BUCKETS)).cast("string")
    return F.when(name.isNull(), F.concat(F.lit(_NULL_KEY_PREFIX), bucket)).otherwise(name)


def canonical_names(df: DataFrame, columns: list[str], lookup: DataFrame) -> DataFrame:
    """Replace each name column by its canonical spelling.

    A name exactly equal to an alias (case, spaces and accents count) becomes
    the alias's canonical name; anything else, NULL included, is kept.  No
    canonical name is an alias, so applying this twice changes nothing.  The
    column order of `df` is kept.
    """
    order = df.columns
    # Every join uses the same lookup side, so Spark builds (and broadcasts)
    # the lookup once and reuses it for each column.
    side = lookup.select(F.col("alias").alias("__alias"), F.col("canonical").alias("__canonical"))
    for name in columns:
        key = spread_null_key(F.col(name), [F.col(c) for c in order])
        df = (df.join(side, key == F.col("__alias"), "left")
                .withColumn(name, F.coalesce(F.col("__canonical"), F.col(name)))
                .drop("__alias", "__canonical"))
    return df.select(*order)


@F.pandas_udf(T.StringType())
def _strip_accents(names: pd.Series) -> pd.Series:
    """Decompose letters (NFD) and drop the combining marks."""
    def strip(text):
        if text is None:
            return None
        return "".join(ch for ch in unicodedata.normalize("NFD", text)
                       if not unicodedata.combining(ch))
    return names.map(strip)


def folded_name(name: Column) -> Column:
    """A spelling-insensitive form of a team name.

    Lower case, accents removed (letters decomposed and combining marks
    dropped), trailing dots removed, outer spaces trimmed and inner runs of
    spaces made single.  Accent removal runs in an Arrow-batched Python
    function, so apply this to distinct names rather than to every row.
    """
    no_accents = _strip_accents(F.lower(name))
    no_dots = F.regexp_replace(F.trim(no_accents), r"\.+$", "")
    return F.regexp_replace(F.trim(no_dots), r" {2,}", " ")
