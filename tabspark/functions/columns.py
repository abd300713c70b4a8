"""Column expressions shared by the operators and jobs.

Everything here builds native Catalyst expressions, so it runs inside
whole-stage code generation rather than in Python.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# year-month-day with optional zero padding of month and day
YMD_PATTERN = r"^(\d{4})-(\d{1,2})-(\d{1,2})$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quoted(name: str) -> Column:
    """A column by exact name, safe for names holding dots or hyphens."""
    return F.col(f"`{name}`")


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL so that it is skipped like any missing value."""
    c = col_of(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def nan_to_null_all(df: DataFrame) -> DataFrame:
    """Apply :func:`nan_to_null` to every float and double column, keeping names and order."""
    fl = (T.DoubleType, T.FloatType)
    return df.select(
        *[nan_to_null(quoted(f.name)).cast(f.dataType).alias(f.name) if isinstance(f.dataType, fl)
          else quoted(f.name) for f in df.schema.fields]
    )


def trim_ws(c: str | Column) -> Column:
    """Remove surrounding white space of any kind (spaces, tabs, line breaks); case is kept."""
    return F.regexp_replace(col_of(c), r"^\s+|\s+$", "")


def parse_ymd(c: str | Column) -> Column:
    """Parse ``YYYY-M-D`` text (zero padding optional) to a date; NULL unless it is a real calendar day."""
    c = col_of(c)
    # a cast would also take spaces and line breaks around the day; \z, unlike $, allows none at the end
    return F.when(c.rlike(r"^\d{4}-\d{1,2}-\d{1,2}\z"), c.try_cast("date"))


def ymd_month(c: str | Column) -> Column:
    """The integer between the two hyphens of a ``YYYY-M-D`` text (07 and 7 alike)."""
    return F.regexp_extract(col_of(c), YMD_PATTERN, 2).try_cast("int")


def extract_pattern(c: str | Column, pattern: str, group: int = 1) -> Column:
    """A regex group of a text column, NULL (not empty text) when it does not match."""
    return F.nullif(F.regexp_extract(col_of(c), pattern, group), F.lit(""))


def encode_values(c: str | Column, mapping: Mapping[str, int | float], otherwise: Column | None = None) -> Column:
    """Replace whole-cell text matches by numbers (``Yes`` -> 1, ``No`` -> 0); others become NULL."""
    c = col_of(c)
    expr = None
    for k, v in mapping.items():
        expr = F.when(c == F.lit(k), F.lit(v)) if expr is None else expr.when(c == F.lit(k), F.lit(v))
    return expr if otherwise is None else expr.otherwise(otherwise)


def yes_no(c: str | Column) -> Column:
    """``Yes`` -> 1, ``No`` -> 0, anything else NULL."""
    return encode_values(c, {"Yes": 1, "No": 0}).cast("int")


def merge_categories(c: str | Column, levels: Iterable[str], new: str) -> Column:
    """Fold several levels into one and keep the others unchanged."""
    c = col_of(c)
    return F.when(c.isin(list(levels)), F.lit(new)).otherwise(c)


def threshold(c: str | Column, at: float = 0.5) -> Column:
    """1 when the score is at or above the cut, else 0 (NULL stays NULL)."""
    c = col_of(c)
    return F.when(c.isNull(), F.lit(None)).otherwise((c >= F.lit(at)).cast("int"))


def any_null(cols: Iterable[str]) -> Column:
    cols = list(cols)
    if not cols:
        return F.lit(False)
    expr = quoted(cols[0]).isNull()
    for c in cols[1:]:
        expr = expr | quoted(c).isNull()
    return expr
