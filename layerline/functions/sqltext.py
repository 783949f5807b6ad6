"""Conditions and values written as Spark SQL text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def condition(text: str | Column) -> Column:
    """A boolean column from SQL text (or a column passed through)."""
    return F.expr(text) if isinstance(text, str) else text


def is_true(text: str | Column) -> Column:
    """TRUE only where the condition is TRUE; FALSE for FALSE and for NULL (unknown)."""
    return F.coalesce(condition(text), F.lit(False))
