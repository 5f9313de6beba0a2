"""Compute expensive columns exactly once per row.

Catalyst substitutes a projection's aliases into any filter pushed below it
and into projections merged with it.  For small expressions that is free; for
the strict body decoding and the rule chains built on it, substitution copies
the whole expression tree into every reference, multiplying both the parse
work and the generated code.  Columns produced by a generator are opaque to
that rewrite: predicates on them stay above the ``Generate`` node.  Here the
generator is ``inline`` over a one-element array, so no row is added or lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed(df: DataFrame, columns: dict[str, Column], keep: list[str] | None = None) -> DataFrame:
    """``df`` (or its ``keep`` columns) plus ``columns``, each evaluated once per row."""
    base = [F.col(c) for c in (keep if keep is not None else df.columns) if c not in columns]
    return df.select(*base, F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))
