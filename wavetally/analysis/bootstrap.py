"""Estimate the rank stability of the largest topic changes by resampling schools.

This is a standard cluster bootstrap at any data size. Schools are hash-partitioned into blocks, one per task.
For each replicate, a multinomial sample allocates the draws to blocks, and each block then samples its
own schools with replacement. Block size therefore affects task size but not the sampling distribution.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wavetally.analysis import scores
from wavetally.analysis.panel import DECIMALS, SchoolPanel
from wavetally.analysis.workers import as_matrix, register_pickle_by_value
from wavetally.frames import with_columns, aliased_columns
from wavetally.functions.numeric import round_scaled
from wavetally.operators.items import Item, group_into_questionnaires
from wavetally.schemas import TOPIC_KEY
from wavetally.sources.small import fetch_rows, materialize_small

NUM_REPLICATES = 1_000
TOP_N = 5
SCHOOLS_PER_BLOCK = 4_096


def resample_totals(
    schools: DataFrame,
    totals: DataFrame,
    items: Sequence[Item],
    n_replicates: int,
    seed: int,
    schools_per_block: int,
) -> DataFrame:
    """Resample ``schools`` and return each item's ``n_answers`` and raw ``total`` per ``replicate``."""
    n_blocks = max(math.ceil(schools.count() / schools_per_block), 1)
    school_blocks = with_columns(
        schools, block=f"pmod(xxhash64(school_id), {n_blocks})"
    )
    block_sizes = np.zeros(n_blocks, np.int64)
    for row in fetch_rows(school_blocks.groupBy("block").count(), "blocks of schools"):
        block_sizes[row["block"]] = row["count"]
    n_draws = np.random.default_rng(seed).multinomial(
        block_sizes.sum(), block_sizes / max(block_sizes.sum(), 1), n_replicates
    )
    widths = {
        questionnaire.first_slot: len(questionnaire.items)
        for questionnaire in group_into_questionnaires(items)
    }
    n_items = len(items)

    def resample_block(block: pa.Table) -> pa.Table:
        school_ids, school_indices = np.unique(
            block["school_id"].to_numpy(), return_inverse=True
        )
        block_id = block["block"][0].as_py()
        n_schools = len(school_ids)
        rng = np.random.default_rng([seed, block_id + 1])
        weights = np.empty((n_replicates, n_schools))
        for replicate, sample_size in enumerate(n_draws[:, block_id]):
            weights[replicate] = np.bincount(
                rng.integers(n_schools, size=sample_size), minlength=n_schools
            )

        def weighted_sums(column: str) -> np.ndarray:
            by_school = np.zeros((n_schools, n_items))
            for first_slot, width in widths.items():
                row_indices = np.flatnonzero(
                    block["first_slot"].to_numpy() == first_slot
                )
                values = as_matrix(
                    block[column].combine_chunks(), row_indices, np.arange(width)
                )
                by_school[
                    school_indices[row_indices], first_slot : first_slot + width
                ] = np.nan_to_num(values)
            return (weights @ by_school).ravel()

        return pa.table(
            {
                "replicate": np.repeat(
                    np.arange(n_replicates, dtype=np.int32), n_items
                ),
                "slot": np.tile(np.arange(n_items, dtype=np.int32), n_replicates),
                "n_answers": weighted_sums("counts"),
                "total": weighted_sums("sums"),
            }
        )

    register_pickle_by_value()
    school_totals = school_blocks.join(totals, "school_id", "left")
    return (
        school_totals.groupBy("block")
        .applyInArrow(
            resample_block, "replicate int, slot int, n_answers double, total double"
        )
        .groupBy("replicate", "slot")
        .agg(*aliased_columns(n_answers="sum(n_answers)", total="sum(total)"))
        .where("n_answers > 0")
    )


def headline_rank_bootstrap(
    panel: SchoolPanel,
    n_replicates: int = NUM_REPLICATES,
    seed: int = 0,
    schools_per_block: int = SCHOOLS_PER_BLOCK,
) -> DataFrame:
    """Return each topic's change, bootstrap standard deviation and share of replicates in the top five."""
    observed = materialize_small(
        panel.balanced_changes().selectExpr(*TOPIC_KEY, "all_delta AS delta"), "topics"
    )
    totals = resample_totals(
        panel.scored_schools,
        panel.totals,
        panel.items,
        n_replicates,
        seed,
        schools_per_block,
    )
    changes = (
        scores.score_totals(totals, panel.items)
        .join(observed, list(TOPIC_KEY), "left_semi")
        .groupBy("replicate", *TOPIC_KEY)
        .agg(*aliased_columns(change=round_scaled(panel.change("score"), DECIMALS)))
        .where("change IS NOT NULL")
    )
    ranked = with_columns(
        changes, place="rank() OVER (PARTITION BY replicate ORDER BY abs(change) DESC)"
    )
    bootstrap_stats = ranked.groupBy(*TOPIC_KEY).agg(
        *aliased_columns(
            # Round away floating-point differences caused by task completion order.
            delta_sd=round_scaled("stddev_samp(change)", 9),
            top5_share=f"count_if(place <= {TOP_N}) / {n_replicates}",
        )
    )
    return observed.join(bootstrap_stats, list(TOPIC_KEY), "left").fillna(
        0, ["top5_share"]
    )
