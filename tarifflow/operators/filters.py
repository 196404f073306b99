"""Row filters and audits. All are narrow: no shuffle, pushed down where the
predicate reads source columns only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def overflow_rows(df: DataFrame, cols: Sequence[str] = ("over1", "over2")) -> DataFrame:
    """Audit: rows where every overflow column is filled ('' counts)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def prefixed(col: str, prefix: str = "ex") -> Column:
    """``col`` starts with ``prefix`` in any case, untrimmed; null is false."""
    return F.coalesce(F.lower(F.col(col)).startswith(prefix.lower()), F.lit(False))


def all_empty(cols: Sequence[str]) -> Column:
    """Every cell is null or ''."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & (F.col(c).isNull() | (F.col(c) == ""))
    return cond


def has_alnum(cols: Sequence[str]) -> Column:
    """Some cell holds an ASCII letter or digit; nulls contribute nothing."""
    return F.concat_ws("", *[F.col(c) for c in cols]).rlike("[a-zA-Z0-9]")
