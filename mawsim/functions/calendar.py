"""Keyword rules that classify calendar events.

An event's text is ``lower(event_name + ' ' + event_type)``.  The first rule
whose keyword is a substring of the text decides the event's kind.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event kinds, in the order their keywords are tested.
KIND_RULES: tuple[tuple[str, str], ...] = (
    ("ramadan", "ramadan"),
    ("fitr", "eid_fitr"),
    ("adha", "eid_adha"),
    ("nikah", "nikah"),
    ("black", "black_friday"),
)

# Day-label priority levels (lower wins): keyword -> level, tested in order.
LEVEL_RULES: tuple[tuple[str, int], ...] = (
    ("pre-eid", 1),
    ("eid", 2),
    ("ramadan", 2),
    ("black", 3),
    ("nikah", 4),
)


def event_text(name: str | Column = "event_name", type_: str | Column = "event_type") -> Column:
    name_c = F.col(name) if isinstance(name, str) else name
    type_c = F.col(type_) if isinstance(type_, str) else type_
    return F.lower(F.concat(name_c, F.lit(" "), type_c))


def event_kind(text: Column | None = None, rules=KIND_RULES) -> Column:
    """Kind of an event by the first matching keyword, NULL when none matches."""
    text = event_text() if text is None else text
    expr = F.lit(None).cast("string")
    for keyword, kind in reversed(rules):
        expr = F.when(text.contains(keyword), F.lit(kind)).otherwise(expr)
    return expr


def event_level(text: Column | None = None, rules=LEVEL_RULES) -> Column:
    """Priority level used to label days; NULL for events that never label a day."""
    text = event_text() if text is None else text
    expr = F.lit(None).cast("int")
    for keyword, level in reversed(rules):
        expr = F.when(text.contains(keyword), F.lit(level)).otherwise(expr)
    return expr
