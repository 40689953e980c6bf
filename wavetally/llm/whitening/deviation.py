"""How far quantised vectors lie from their mean, in whole numbers that no order of summing can change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegralType

from wavetally.frames import aliased_columns
from wavetally.functions.sql import quoted
from wavetally.sources.small import fetch_rows


def exact_deviation(df: DataFrame, column: str = "embedding") -> DataFrame:
    """Add or replace the ``deviation`` column: the squared distance from the mean, scaled by ``n ** 2``.

    For ``n`` integer vectors with element-wise sums ``S``, this is the sum of ``(n * x - S) ** 2`` over a vector's
    elements. Vectors that ``fit_whitening`` would skip are excluded from the mean and get null. The result is also
    null on 64-bit overflow. Duplicate rows each count, empty input returns empty output, and only sums are shuffled.
    """
    data_type = df.schema[column].dataType
    if not (
        isinstance(data_type, ArrayType)
        and isinstance(data_type.elementType, IntegralType)
    ):
        raise ValueError(
            f"An exact deviation needs vectors of whole numbers, but {column} is {data_type.simpleString()}"
        )
    vector = F.col(quoted(column)).cast("array<long>")
    n, totals = _sum_vectors(df, vector)

    def compute_squared_diff(value: Column, total: Column) -> Column:
        diff = F.try_subtract(F.try_multiply(value, F.lit(n)), total)
        return F.try_multiply(diff, diff)

    squared_diffs = F.zip_with(
        vector, F.array(*map(F.lit, totals)).cast("array<long>"), compute_squared_diff
    )
    deviation = F.aggregate(
        squared_diffs, F.lit(0).cast("long"), lambda acc, x: F.try_add(acc, x)
    )
    return df.withColumn(
        "deviation",
        F.when(F.lit(n > 0) & (F.array_size(vector) == len(totals)), deviation),
    )


def _sum_vectors(df: DataFrame, vector: Column) -> tuple[int, list[int | None]]:
    """Return the count and element-wise sums of null-free vectors of the most common length (the longest on ties)."""
    valid_vectors = df.select(vector.alias("vector")).where(
        "forall(vector, entry -> entry IS NOT NULL)"
    )
    elements = valid_vectors.selectExpr(
        "size(vector) AS length", "posexplode(vector) AS (place, entry)"
    )
    dimension_sums = elements.groupBy("length", "place").agg(
        *aliased_columns(n="count(*)", total="try_sum(entry)")
    )
    sum_rows = sorted(
        fetch_rows(dimension_sums, "dimensions"), key=lambda row: row["place"]
    )
    n, length = max(((row["n"], row["length"]) for row in sum_rows), default=(0, 0))
    return n, [row["total"] for row in sum_rows if row["length"] == length]
