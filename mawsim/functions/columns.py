"""Column expressions shared by the operators (all JVM-side, codegen friendly)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lower_id(c: str | Column) -> Column:
    """Identifiers compare case-insensitively and are emitted lower-case."""
    return F.lower(col_(c))


def hash_key(c: str | Column) -> Column:
    """Surrogate key: md5 hex of the lower-case text of an identifier."""
    return F.md5(F.lower(col_(c).cast("string")))


def text_key(c: str | Column) -> Column:
    """Surrogate key of a text value as stored (case and spaces kept)."""
    return F.md5(col_(c).cast("string"))


def date_key(c: str | Column) -> Column:
    """A date as the integer yyyymmdd."""
    d = col_(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_of_key(c: str | Column) -> Column:
    """Inverse of :func:`date_key`."""
    k = col_(c)
    return F.make_date(F.floor(k / 10000).cast("int"), F.floor(k / 100).cast("int") % 100, (k % 100).cast("int"))


def utc_day(c: str | Column) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(col_(c)) / micros_per_day).cast("int"))
