"""Cleaning and encoding: column choice, missing rows, indicators and scaling.

Operators that learn something from the data (levels, ranges, means) do it
with one small aggregation and return both the transformed frame and, where
useful, the learned state so it can be applied to another table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabspark.functions.columns import any_null, quoted

# level discovery brings distinct levels to the driver; refuse beyond this
MAX_LEVELS = 10_000


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep the named columns in order, each once."""
    seen: list[str] = []
    for c in cols:
        if c not in seen:
            seen.append(c)
    return df.select(*[quoted(c) for c in seen])


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"no such columns: {missing}")
    return df.drop(*cols)


def drop_missing(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a NULL in any of ``cols`` (all columns by default)."""
    return df.where(~any_null(cols if cols is not None else df.columns))


def learn_levels(df: DataFrame, cols: Sequence[str]) -> dict[str, list]:
    """Sorted distinct non-null levels of each column, learned in one job."""
    if not cols:
        return {}
    stack = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in cols)
    pairs = (df.select(F.expr(f"stack({len(cols)}, {stack}) as (col, level)"))
             .where(F.col("level").isNotNull()).distinct())
    rows = pairs.limit(MAX_LEVELS + 1).collect()
    if len(rows) > MAX_LEVELS:
        raise ValueError(f"more than {MAX_LEVELS} levels in {list(cols)}")
    out: dict[str, list] = {c: [] for c in cols}
    for c, lv in rows:
        out[c].append(lv)
    return {c: sorted(v) for c, v in out.items()}


def one_hot(df: DataFrame, cols: Sequence[str], levels: dict[str, list] | None = None,
            keep_source: bool = False, sep: str = "_") -> tuple[DataFrame, dict[str, list]]:
    """Replace each column by one 0/1 column per level, named ``col_level``, levels sorted, none dropped.

    A NULL or a level not in ``levels`` gives all zeros.  The indicators are
    placed after the other columns, column by column, as a table-wide
    encoding does.
    """
    levels = levels if levels is not None else learn_levels(df, cols)
    base = [quoted(c) for c in df.columns if keep_source or c not in set(cols)]
    ind = []
    for c in cols:
        for lv in levels.get(c, []):
            ind.append(F.coalesce((quoted(c).cast("string") == F.lit(lv)).cast("int"), F.lit(0)).alias(f"{c}{sep}{lv}"))
    return df.select(*base, *ind), levels


@dataclass
class ScaleState:
    shift: dict[str, float]
    scale: dict[str, float]


def min_max_scale(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(x - min) / (max - min) per column over this frame; NULL for a constant column."""
    if not cols:
        return df
    rng = df.agg(*[F.min(quoted(c)).cast("double").alias(f"__mn{i}") for i, c in enumerate(cols)],
                 *[F.max(quoted(c)).cast("double").alias(f"__mx{i}") for i, c in enumerate(cols)])
    idx = {c: i for i, c in enumerate(cols)}
    # the range table is one row
    joined = df.crossJoin(F.broadcast(rng))
    out = []
    for c in df.columns:
        if c in idx:
            i = idx[c]
            out.append(F.try_divide(quoted(c).cast("double") - F.col(f"__mn{i}"), F.nullif(F.col(f"__mx{i}") - F.col(f"__mn{i}"), F.lit(0.0))).alias(c))
        else:
            out.append(quoted(c))
    return joined.select(*out)


def fit_standard_scale(df: DataFrame, cols: Sequence[str]) -> ScaleState:
    """Mean and population deviation of each column; a zero deviation becomes 1."""
    row = df.agg(*[F.avg(quoted(c)).alias(f"m{i}") for i, c in enumerate(cols)],
                 *[F.stddev_pop(quoted(c)).alias(f"s{i}") for i, c in enumerate(cols)]).first()
    shift = {c: float(row[f"m{i}"]) if row[f"m{i}"] is not None else 0.0 for i, c in enumerate(cols)}
    scale = {}
    for i, c in enumerate(cols):
        s = row[f"s{i}"]
        scale[c] = float(s) if s not in (None, 0.0) else 1.0
    return ScaleState(shift, scale)


def apply_standard_scale(df: DataFrame, state: ScaleState) -> DataFrame:
    out = []
    for c in df.columns:
        if c in state.shift:
            out.append(((quoted(c).cast("double") - F.lit(state.shift[c])) / F.lit(state.scale[c])).alias(c))
        else:
            out.append(quoted(c))
    return df.select(*out)


def standard_scale(df: DataFrame, cols: Sequence[str], fit_on: DataFrame | None = None) -> DataFrame:
    """Z-scores from the mean and population deviation of ``fit_on`` (default: ``df`` itself)."""
    return apply_standard_scale(df, fit_standard_scale(fit_on if fit_on is not None else df, cols))
