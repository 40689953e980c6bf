"""Column expressions and join helpers shared by the operators. None of them runs Python on the executors."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavetally.frames import unique_column_name
from wavetally.functions.sql import quoted
from wavetally.operators.joins import SaltAllocation
from wavetally.sources.scratch import pin

MAX_BROADCAST_BYTES = 32 << 20

# Number of hot keys to broadcast. Any other key accounts for less than 1/10,000 of the rows.
FREQUENT_KEYS = 10_000

# Approximate per-row overhead of a hash table.
_ROW_OVERHEAD_BYTES = 64


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(quoted(column)).cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def document_key() -> Column:
    """Build a composite key that distinguishes documents with null or duplicate ids. Duplicate rows share a key."""
    doc_id = F.col("doc_id").cast("long")
    return F.struct(
        doc_id.alias("doc_id"), F.xxhash64(text_or_empty()).alias("text_hash")
    )


def is_small(table: DataFrame) -> bool:
    """Measure a materialised table and return whether it is small enough to broadcast."""
    row_bytes = F.octet_length(F.struct("*").cast("string")) + _ROW_OVERHEAD_BYTES
    return (table.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Measure a materialised table and add a broadcast hint if it is small enough. Otherwise joins shuffle it."""
    return F.broadcast(table) if is_small(table) else table


def broadcast_or_salted_join(
    rows: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join to a materialised table with unique keys, broadcasting it if small and salting hot keys otherwise."""
    if is_small(table):
        return rows.join(F.broadcast(table), key, how)
    return SaltAllocation(rows, [key]).join(rows, table, [key], how)


def join_with_hot_key_broadcast(
    rows: DataFrame, table: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join materialised rows to a materialised ``table`` with one narrow row per key and its frequency in ``count``.

    Hot keys are joined through a fixed-size broadcast, and only the remaining rows are shuffled.
    This limits skew, since each shuffled key accounts for only a small fraction of the rows.
    """
    hot_keys = pin(table.orderBy(F.desc("count")).limit(FREQUENT_KEYS))
    remaining_rows = rows.join(F.broadcast(hot_keys.select(*keys)), list(keys), "anti")
    return rows.join(F.broadcast(hot_keys), list(keys)).union(
        remaining_rows.join(table, list(keys), how)
    )


def with_struct_fields(rows: DataFrame, struct_expr: Column) -> DataFrame:
    """Add each field of a struct expression as a column."""
    struct_column = unique_column_name("record", rows)
    return _flatten_struct(rows.withColumn(struct_column, struct_expr), struct_column)


def join_lookup(
    rows: DataFrame, key: Column, table: DataFrame, *, salted: bool = False
) -> DataFrame:
    """Left join ``rows`` to a lookup ``table``, matching the ``key`` expression to the table's ``key`` column.

    Adds the table's other columns, which are null for unmatched rows. Set ``salted`` if the keys may be
    skewed; this costs an extra pass over ``rows`` to count them.
    """
    key_column = unique_column_name("key", rows)
    lookup_column = unique_column_name("found", rows)
    values = F.struct(*(name for name in table.columns if name != "key"))
    left = rows.withColumn(key_column, key)
    right = table.select(F.col("key").alias(key_column), values.alias(lookup_column))
    joined = (
        SaltAllocation(left, [key_column]).join(left, right, [key_column], "left")
        if salted
        else left.join(right, key_column, "left")
    )
    return _flatten_struct(joined.drop(key_column), lookup_column)


def _flatten_struct(rows: DataFrame, struct_column: str) -> DataFrame:
    fields = rows.schema[struct_column].dataType.names
    return rows.withColumns(
        {field: F.col(struct_column)[field] for field in fields}
    ).drop(struct_column)
