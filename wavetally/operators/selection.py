"""Select the exact values at given ranks in each group without a full sort or materializing the input.

Builds a histogram sketch with geometrically growing bins, as in Masson, Rim and Lee, "DDSketch", VLDB
2019. The sketch is partially aggregated before the shuffle, and its exact counts identify the bin that
contains each rank, called a *bracket*. Brackets with too many values are split into finer bins. Only
the values within the final brackets are shuffled and sorted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from wavetally.frames import with_columns, aliased_columns
from wavetally.operators import ranks
from wavetally.operators.joins import broadcast_if_small
from wavetally.sources.scratch import pin

BINS_PER_POWER_OF_E = 256
BINS_PER_REFINEMENT = 1024

# An initial bin spans about 2^45 doubles, so this many refinements are enough to isolate single values.
_MAX_REFINEMENTS = 5

# The logarithm of a finite double lies between -745 and 710, so zero and infinity get their own bins.
_MAGNITUDE = f"ceil((least(ln(abs(value)), 711) + 746) * {BINS_PER_POWER_OF_E})"
_INITIAL_BIN = f"CASE WHEN value > 0 THEN {_MAGNITUDE} WHEN value < 0 THEN -{_MAGNITUDE} ELSE 0 END"
_REFINED_BIN = f"floor((value - low) / (high - low) * {BINS_PER_REFINEMENT})"

_BIN_AGGREGATES = {
    "low": "min(value)",
    "high": "max(value)",
    "n": "sum(n)",
    "n_rows": "count(*)",
}


def select_ranks(
    counts: DataFrame,
    keys: Sequence[str],
    places: Sequence[str],
    totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return the rows of ``ranks.rank_values`` that cover any of the zero-based ranks in ``places``.

    Each rank is a SQL expression over ``n_total`` and any additional ``totals``. Groups with no non-null
    values are omitted. ``counts`` is scanned at least twice and never persisted, so it should be cheap to read.
    """
    non_null_counts, totals = counts.where("value IS NOT NULL"), {
        "n_total": "n",
        **(totals or {}),
    }
    covers_rank = " OR ".join(
        f"{rank} BETWEEN n_below AND n_below + n - 1" for rank in places
    )
    bracket_keys = [*keys, *totals, "n_below"]

    def get_values_in_brackets(selected_brackets: DataFrame) -> DataFrame:
        bounds = broadcast_if_small(
            selected_brackets.select(*bracket_keys, "low", "high")
        )
        return (
            non_null_counts.select(*keys, "value", "n")
            .join(bounds, list(keys))
            .where("value BETWEEN low AND high")
        )

    def filter_to_target_ranks(bins: DataFrame, order_by: str) -> DataFrame:
        return with_columns(
            bins,
            n_below=f"n_below + {ranks.sum_preceding('n', [*keys, 'n_below'], order_by)}",
        ).where(covers_rank)

    total_aggs = {name: f"sum({expr})" for name, expr in totals.items()}
    sketch = non_null_counts.groupBy(*keys, *aliased_columns(bin=_INITIAL_BIN)).agg(
        *aliased_columns(**_BIN_AGGREGATES, **total_aggs)
    )
    brackets = pin(
        ranks.add_running_sums(
            sketch, keys, "bin", {name: name for name in totals}
        ).where(covers_rank)
    )
    needs_refinement = f"low < high AND n_rows > {ranks.MAX_ROWS_PER_SORT}"
    for _ in range(_MAX_REFINEMENTS):
        if brackets.where(needs_refinement).isEmpty():
            break
        refined_bins = (
            get_values_in_brackets(brackets.where(needs_refinement))
            .groupBy(*bracket_keys, *aliased_columns(bin=_REFINED_BIN))
            .agg(*aliased_columns(**_BIN_AGGREGATES))
        )
        brackets = pin(
            filter_to_target_ranks(refined_bins, "bin").unionByName(
                brackets.where(f"NOT ({needs_refinement})")
            )
        )

    value_counts = (
        get_values_in_brackets(brackets.where("low < high"))
        .groupBy(*bracket_keys, "value")
        .agg(*aliased_columns(n="sum(n)"))
    )
    single_value_brackets = brackets.where("low = high").selectExpr(
        *bracket_keys, "low AS value", "n"
    )
    return filter_to_target_ranks(value_counts, "value").unionByName(
        single_value_brackets
    )
