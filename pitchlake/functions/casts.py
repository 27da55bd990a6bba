"""Lenient numeric reads of text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign and digits, with an optional fraction.
_SIGNED_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_FRACTION = r"\.[0-9]*$"


def lenient_int(text: Column) -> Column:
    """Read text as INT the way a non-ANSI cast does.

    Outer spaces are dropped; an optional sign and digits with an optional
    fraction truncate toward zero (`12.7` gives 12, `-3.9` gives -3); anything
    else (`45+2`, empty, `n/a`, exponents, values beyond INT) gives NULL.  The
    fraction is cut off before a strict `try_cast`; a sign left without
    digits (from `-.5`) gets a zero.
    """
    trimmed = F.trim(text)
    integral = F.regexp_replace(F.regexp_replace(trimmed, _FRACTION, ""), r"^([+-]?)$", "$10")
    return F.when(trimmed.rlike(_SIGNED_NUMBER), integral.try_cast("int"))


def decimal_odd(text: Column) -> Column:
    """A printed decimal odd as DOUBLE, or NULL when it is not plain digits
    with an optional fraction (`-`, empty, NULL and any other text)."""
    return F.when(text.rlike(r"^[0-9]+(\.[0-9]+)?$"), text.try_cast("double"))
