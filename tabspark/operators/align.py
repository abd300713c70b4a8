"""Putting tables side by side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def align_columns(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row per key that either table has, with the columns of both; those of an absent side are NULL.

    Keys should be unique in each table: a repeated one gives a row for every
    pair.  Rows whose key holds a NULL match nothing and stay by themselves.
    Other columns that share a name raise a ValueError.
    """
    clash = sorted(set(left.columns) & set(right.columns) - set(key))
    if clash:
        raise ValueError(f"both tables have {', '.join(clash)}")
    return left.join(right, list(key), "full_outer")
