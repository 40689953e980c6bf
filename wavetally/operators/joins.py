"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavetally.frames import aliased_columns, stack, unique_column_name
from wavetally.sources.scratch import pin
from wavetally.sources.small import fetch_rows, has_at_most_rows, create_small_dataframe

# Lookup rows hold a few short keys and numbers, so the hash table stays well under 100 MB.
MAX_BROADCAST_ROWS = 500_000

# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
MAX_SKEWED_KEYS = 1_000

# Salts are hash partitioned, so an even distribution requires many salts per partition.
SALTS_PER_PARTITION = 32


def _fits_broadcast(table: DataFrame) -> bool:
    broadcast_enabled = (
        table.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold") != "-1"
    )
    return broadcast_enabled and has_at_most_rows(table, MAX_BROADCAST_ROWS)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Count a narrow stored or checkpointed table and add a broadcast hint if it is small enough."""
    return F.broadcast(table) if _fits_broadcast(table) else table


class SaltAllocation:
    """Allocates salts to the values of ``keys`` in proportion to their frequency in ``rows``.

    The rows are counted once, and the allocation can be reused for joins with the same key distribution.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]) -> None:
        spark = rows.sparkSession
        self._keys = list(keys)
        self._count = SALTS_PER_PARTITION * int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        key_counts = rows.groupBy(*keys).count().dropna()
        top_keys = key_counts.orderBy(F.desc("count")).limit(MAX_SKEWED_KEYS)
        count_rows = fetch_rows(
            stack([top_keys, key_counts.agg(F.sum("count").alias("count"))]),
            "heavy keys",
        )
        total = max(row["count"] or 0 for row in count_rows)
        skewed_keys = [
            {**row, "count": -(-row["count"] * self._count // total)}
            for row in count_rows
            if row[keys[0]] is not None and row["count"] * self._count > total
        ]
        self._shares = create_small_dataframe(spark, skewed_keys, key_counts.schema)

    def join(
        self, rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str
    ) -> DataFrame:
        """Perform a salted shuffle join that distributes null and skewed keys across partitions.

        Only the ``table`` rows with skewed keys are replicated, once per salt. The salt is a hash
        of the form's ``case_no``, falling back to the input partition ID, so a retried task sends
        each row to the same partition as the first attempt.
        """
        salt_col, n_salts_col = (
            unique_column_name(name, rows, table) for name in ("salt", "n_salts")
        )
        salt_counts = F.broadcast(self._shares.withColumnRenamed("count", n_salts_col))
        hash_input = (
            "case_no"
            if ("case_no", "bigint") in rows.dtypes
            else "spark_partition_id()"
        )
        has_null_key = " OR ".join(f"{key} IS NULL" for key in keys)

        def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
            return (
                df.join(salt_counts, self._keys, "left")
                .withColumn(salt_col, F.expr(salt_expr))
                .drop(n_salts_col)
            )

        row_salt = f"pmod(hash({hash_input}), if({has_null_key}, {self._count}, coalesce({n_salts_col}, 1)))"
        exploded_salts = f"explode(sequence(0, coalesce({n_salts_col}, 1) - 1))"
        return (
            add_salt(rows, row_salt)
            .join(add_salt(table, exploded_salts), [*keys, salt_col], how)
            .drop(salt_col)
        )


class LookupTable:
    """A stored or checkpointed table with one row per key, for many-to-one joins.

    The table is counted to choose the cheapest join strategy. All three strategies return
    the same rows:

    * A small table is broadcast.
    * If a large table has few distinct ``leading`` keys, such as respondents with many answers
      each, those keys are broadcast as a prefilter. Unmatched rows skip the shuffle.
    * All remaining rows go through a salted shuffle join.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        leading: Sequence[str] | None = None,
    ) -> None:
        self._table = table
        self._keys = list(keys)
        self._leading = list(leading or keys)
        self.is_small = _fits_broadcast(table)

    def join(
        self, rows: DataFrame, how: str, salts: SaltAllocation | None = None
    ) -> DataFrame:
        """Join ``rows`` to the table with a ``left``, ``left_semi`` or ``left_anti`` join.

        If a shuffle is needed and ``salts`` is not provided, the rows are first counted by leading key.
        """

        def shuffle_join(df: DataFrame) -> DataFrame:
            return (salts or SaltAllocation(df, self._leading)).join(
                df, self._table, self._keys, how
            )

        if self.is_small:
            return rows.join(F.broadcast(self._table), self._keys, how)
        if self._leading != self._keys:
            distinct_keys = pin(self._table.select(*self._leading).distinct())
            if _fits_broadcast(distinct_keys):
                joined_df = shuffle_join(
                    pin(
                        rows.join(
                            F.broadcast(distinct_keys), self._leading, "left_semi"
                        )
                    )
                )
                unmatched_df = rows.join(
                    F.broadcast(distinct_keys), self._leading, "left_anti"
                )
                return (
                    joined_df
                    if how == "left_semi"
                    else stack([joined_df, unmatched_df])
                )
        return shuffle_join(rows)


def attach_group_aggregates(
    rows: DataFrame, keys: Sequence[str], **aggregates: str
) -> DataFrame:
    """Add group-level ``aggregates`` to each row without shuffling a whole group into one task.

    Rows with a null key are dropped.
    """
    rows = pin(rows.dropna(subset=list(keys)))
    return LookupTable(
        rows.groupBy(*keys).agg(*aliased_columns(**aggregates)), keys
    ).join(rows, "left")
