"""Projections and row filters."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def select_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Project to the listed columns, renamed old -> new, in the mapping's order."""
    return df.select(*[F.col(old).alias(new) for old, new in mapping.items()])


def null_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL ('' and other text are values)."""
    return df.where(F.col(column).isNull())


def drop_columns(df: DataFrame, names: Iterable[str], keep: Iterable[str] = ()) -> DataFrame:
    """Drop the listed columns except those in ``keep``; names the table lacks are ignored."""
    keep = set(keep)
    present = set(df.columns)
    return df.drop(*[n for n in names if n in present and n not in keep])


def fill_nulls(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace NULL with a constant per column; '' and other values are untouched."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in values.items() if c in df.columns})


def indicator_columns(df: DataFrame, indicators: Mapping[str, tuple[str, str]],
                      drop_sources: bool = False) -> DataFrame:
    """One 0/1 column per (source column, value): exact, case-sensitive, NULL gives 0."""
    out = df.withColumns({
        name: F.when(F.col(src) == F.lit(value), 1).otherwise(0) for name, (src, value) in indicators.items()
    })
    if drop_sources:
        sources = {src for src, _ in indicators.values()} - set(indicators)
        out = out.drop(*sources)
    return out
