"""Helpers for referencing columns whose names come from data."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def named(name: str) -> Column:
    """Return the column with this exact name, quoted so that it may contain dots or backticks."""
    return F.col(f"`{name.replace('`', '``')}`")
