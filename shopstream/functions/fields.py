"""Splitting raw feed lines into tab-separated fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TAB = "\t"


def strip_trailing_tabs(name: str = "line") -> Column:
    """The string column `name` without the tabs at its very end (a carriage return is not a tab)."""
    return F.expr(f"trim(TRAILING '\\t' FROM `{name}`)")


def split_fields(name: str = "line") -> Column:
    """Split the string column `name` at every tab after dropping trailing tabs.

    Leading and inner empty fields are kept; an empty line (or one made only of
    tabs) is a single empty field, as a line-oriented splitter sees it.
    """
    trimmed = strip_trailing_tabs(name)
    return F.when(trimmed == "", F.array(F.lit(""))).otherwise(F.split(trimmed, TAB, -1))


def field_count(name: str = "line") -> Column:
    """Number of fields `split_fields` finds in the column `name`, as an int."""
    return F.size(split_fields(name)).cast("int")
