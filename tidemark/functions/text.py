"""String predicates used by every contract rule.

All predicates return a non-null boolean column: a rule that cannot be
evaluated (null input) counts as failed, never as passed.  Java regular
expressions are anchored with ``\\A`` and ``\\z`` because ``$`` would also
match before a final newline.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters allowed in a row key: ASCII letters, digits, dot, underscore, hyphen.
KEY_CHARS = "A-Za-z0-9._-"
KEY_REGEX = rf"\A[{KEY_CHARS}]+\z"
BLANK_REGEX = r"(?U)\A\s*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_match(c: Column | str, pattern: str) -> Column:
    """True when the whole string matches ``pattern``; false for null."""
    return F.coalesce(_col(c).rlike(rf"\A(?:{pattern})\z"), F.lit(False))


def is_valid_key(c: Column | str) -> Column:
    """A non-null key made only of ASCII letters, digits, ``.``, ``_`` and ``-``."""
    return F.coalesce(_col(c).rlike(KEY_REGEX), F.lit(False))


def is_blank(c: Column | str) -> Column:
    """Null, empty or only white space, Unicode spaces included."""
    c = _col(c)
    return c.isNull() | F.coalesce(c.rlike(BLANK_REGEX), F.lit(False))


def is_null_or_empty(c: Column | str) -> Column:
    """Null or exactly the empty string; white space alone is a value."""
    c = _col(c)
    return c.isNull() | (c == F.lit(""))


def differs(a: Column, b: Column) -> Column:
    """Null-safe inequality: null differs from any value, and null equals null."""
    return ~a.eqNullSafe(b)


def first_failure(rules: list[tuple[str, Column]]) -> Column:
    """The label of the first rule whose failure predicate is true, else null.

    Each failure predicate must be non-null; a null is treated as a failure.
    """
    expr = F.lit(None).cast("string")
    for label, failed in reversed(rules):
        expr = F.when(F.coalesce(failed, F.lit(True)), F.lit(label)).otherwise(expr)
    return expr


def all_failures(rules: list[tuple[str, Column]], sort: bool = True) -> Column:
    """Array of the labels of every failed rule (distinct, optionally sorted)."""
    labels = F.array_compact(
        F.array(*[F.when(F.coalesce(failed, F.lit(True)), F.lit(label)) for label, failed in rules])
    )
    return F.array_sort(F.array_distinct(labels)) if sort else labels
