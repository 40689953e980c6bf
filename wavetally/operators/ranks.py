"""Exact ranks and quantiles over value counts, without sorting a large group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from wavetally.frames import with_columns, aliased_columns
from wavetally.sources.scratch import pin
from wavetally.sources.small import has_at_most_rows

# For inputs with at most this many rows in total, each group is sorted in a single task.
MAX_ROWS_PER_SORT = 500_000

_N_VALUES = "if(value IS NULL, 0, n)"


def _sum_by_value(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    measures = [name for name in counts.columns if name not in (*keys, "value")]
    return counts.groupBy(*keys, "value").agg(
        *aliased_columns(**{name: f"sum({name})" for name in measures})
    )


def rank_values_with_window(
    counts: DataFrame, keys: Sequence[str], totals: Mapping[str, str] | None = None
) -> DataFrame:
    """Compute ``rank_values`` with one window partition per group, for inputs known to be small."""
    value_counts = _sum_by_value(counts.repartition(*keys), keys)
    return add_running_sums(
        value_counts, keys, "value", {"n_total": _N_VALUES, **(totals or {})}
    )


def rank_values(
    counts: DataFrame,
    keys: Sequence[str],
    totals: Mapping[str, str] | None = None,
    max_rows_per_sort: int = MAX_ROWS_PER_SORT,
) -> DataFrame:
    """Rank each distinct ``value`` within its group.

    ``counts`` contains the non-null ``keys``, ``value``, and additive measures, including the
    frequency ``n``. The result has one row per group and value, with ``n_below``, the count of
    smaller values, and ``n_total``, the count of non-null values. ``totals`` names additional
    expressions to sum over the group. ``counts`` is evaluated once, eagerly.

    If only a few ranks are needed, ``selection.select_ranks`` is much cheaper.
    """
    counts = pin(counts)
    if has_at_most_rows(counts, max_rows_per_sort):
        return rank_values_with_window(counts, keys, totals)
    totals = {"n_total": _N_VALUES, **(totals or {})}

    # Range partition the values evenly, so computing offsets takes only one row per group and
    # partition. The checkpoint ensures that both consumers see the same partition boundaries.
    partitioned_df = _sum_by_value(counts, keys).repartitionByRange(*keys, "value")
    checkpointed_df = pin(with_columns(partitioned_df, slice="spark_partition_id()"))
    partition_sums = checkpointed_df.groupBy(*keys, "slice").agg(
        *aliased_columns(
            **{name: f"sum({expression})" for name, expression in totals.items()}
        )
    )
    offsets = add_running_sums(
        partition_sums, keys, "slice", {name: name for name in totals}
    )
    local_rank = sum_preceding(totals["n_total"], [*keys, "slice"], "value")
    return with_columns(
        checkpointed_df.join(offsets, [*keys, "slice"]),
        n_below=f"n_below + {local_rank}",
    )


def sum_preceding(expression: str, keys: Sequence[str], order: str) -> str:
    """Return SQL that sums ``expression`` over the preceding rows of a group (0 for the first row)."""
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {order}"
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return f"coalesce(sum({expression}) OVER ({window} {frame}), 0)"


def add_running_sums(
    rows: DataFrame, keys: Sequence[str], order: str, totals: Mapping[str, str]
) -> DataFrame:
    """Add each group's ``totals`` and ``n_below``, the sum of the ``n_total`` expression over preceding rows."""
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {order}"
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    return with_columns(
        rows,
        n_below=sum_preceding(totals["n_total"], keys, order),
        **{
            name: f"sum({expression}) OVER ({window} {frame})"
            for name, expression in totals.items()
        },
    )


def _position(share: float, offset: str) -> str:
    return f"({offset} + {share}D * (n_total - {offset} - 1))"


def quantile_positions(share: float, offset: str = "0") -> tuple[str, str]:
    """Return SQL for the two positions that ``quantile`` interpolates between."""
    return f"floor({_position(share, offset)})", f"ceil({_position(share, offset)})"


def value_at(place: str) -> str:
    """Return a SQL aggregate over ``rank_values`` rows for the value at zero-based sorted position ``place``."""
    return f"max(if(n_below <= {place}, value, NULL))"


def quantile(share: float, offset: str = "0") -> str:
    """Return a SQL aggregate over ``rank_values`` rows for the exact, linearly interpolated quantile.

    Its position is ``share * (count - 1)`` in the sorted values, excluding the ``offset`` smallest.
    """
    lower, upper = map(value_at, quantile_positions(share, offset))
    interpolated = (
        f"{lower} + ({upper} - {lower}) * max({_position(share, offset)} % 1)"
    )
    return f"CASE WHEN max(n_total - {offset}) > 0 THEN if({lower} = {upper}, {lower}, {interpolated}) END"


def percentile_position_bounds(low: int, high: int) -> tuple[str, str]:
    """Return SQL for the first and last positions between two interpolated percentiles.

    Integer arithmetic avoids rounding errors.
    """
    return f"({low} * (n_total - 1) + 99) div 100", f"({high} * (n_total - 1)) div 100"


def within_percentiles(low: int, high: int) -> str:
    """Return a SQL predicate matching ``rank_values`` rows between two interpolated percentiles, including ties."""
    first, last = percentile_position_bounds(low, high)
    return f"(value IS NOT NULL AND n_below + n > {first} AND n_below <= {last})"
