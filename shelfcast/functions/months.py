"""Month arithmetic on an integer index (year * 12 + month - 1).

Outputs carry months as 'YYYY-MM' strings; inside plans the integer index
makes month shifts plain additions and keeps window ordering numeric.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_index(month: str) -> int:
    year, mon = month.split("-")
    return int(year) * 12 + int(mon) - 1


def to_month(index: int) -> str:
    return f"{index // 12:04d}-{index % 12 + 1:02d}"


def shift(month: str, months: int) -> str:
    return to_month(to_index(month) + months)


def month_range(first: str, last: str) -> list[str]:
    return [to_month(i) for i in range(to_index(first), to_index(last) + 1)]


def ts_month(ts: Column) -> Column:
    """'YYYY-MM' of a timestamp."""
    return F.date_format(ts, "yyyy-MM")


def ts_index(ts: Column) -> Column:
    return F.year(ts) * 12 + F.month(ts) - 1


def month_index(month: Column) -> Column:
    """Integer index of a 'YYYY-MM' string column."""
    return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int") - 1


def index_month(index: Column) -> Column:
    """'YYYY-MM' string of an integer month index column."""
    year = F.floor(index / 12).cast("int")
    return F.format_string("%04d-%02d", year, (index - year * 12 + 1).cast("int"))


def quarter_label(month: Column, sep: str = "-Q") -> Column:
    """'YYYY-Qn' (or 'YYYYQn' with sep='Q') of a 'YYYY-MM' column."""
    mon = F.substring(month, 6, 2).cast("int")
    return F.concat(F.substring(month, 1, 4), F.lit(sep), F.ceil(mon / 3).cast("int").cast("string"))
