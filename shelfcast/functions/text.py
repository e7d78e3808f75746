"""String normalisation used by cleaning, profiling and matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White-space characters stripped from both ends: space, tab, newline, vertical
# tab, form feed and carriage return (the regex class \s). Spark's one-argument
# trim removes spaces only.
EDGE_WHITESPACE = " \t\n\x0b\f\r"


def strip(col: Column) -> Column:
    """``col`` without leading or trailing white space; a character-set trim, not a regex."""
    return F.trim(col, F.lit(EDGE_WHITESPACE))


def normal_code(col: Column) -> Column:
    """A stock code without edge white space, upper-cased; inner spaces stay."""
    return F.upper(strip(col))


def strip_to_null(col: Column) -> Column:
    """Stripped text, with an empty result turned into null."""
    s = strip(col)
    return F.when(s == "", F.lit(None).cast("string")).otherwise(s)


def starts_with_any(col: Column, prefixes: tuple[str, ...]) -> Column:
    """Case-sensitive prefix test; null text is not a match."""
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | F.coalesce(col.startswith(p), F.lit(False))
    return cond
