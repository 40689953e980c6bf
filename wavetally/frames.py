"""Helpers for building DataFrames from Spark SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavetally.functions.sql import quoted


def aliased_columns(**expressions: str) -> list[Column]:
    """Build one aliased column per keyword argument, for use in ``select`` and ``agg``."""
    return [F.expr(f"{expr} AS {quoted(name)}") for name, expr in expressions.items()]


def with_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace one column per keyword argument."""
    return df.withColumns({name: F.expr(expr) for name, expr in expressions.items()})


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Append underscores to ``name`` until it does not collide with a column in any of the DataFrames."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
