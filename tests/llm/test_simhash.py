"""Check SimHash fingerprints, edges and connected components against a brute-force all-pairs reference."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import (
    collect_and_check_passthrough,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from wavetally.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    pigeonhole,
    search,
)
from wavetally.llm.simhash.components import connected_components

BASE = generate_text("base", 400)
CORPUS = [
    *((doc_id, generate_text(doc_id, doc_id)) for doc_id in range(1, 40)),
    *(
        (100 + extra, f"{BASE} {generate_text('more', extra)}")
        for extra in range(0, 150, 3)
    ),
    *[(50, "Same  TEXT\tin\x0bthree\nrows")] * 2,
    (None, "same text in three rows"),
    (50, "another text under the same id"),
    (None, "only rows without an id have this"),
    *((60, "É\xa0x"), (61, "é\xa0x"), (62, None), (63, ""), (-64, " \n")),
    (70, generate_text("long", 100_000)),
]


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes or [0]))
    unsigned = int(
        "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns), 2
    )
    return unsigned - (unsigned >> 63 << 64)


def reference_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def reference_near_pairs(values, max_distance):
    return [
        (a, b)
        for a, b in product(values, values)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


@pytest.fixture(scope="module")
def expected():
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in CORPUS]
    values = {value for _, value in fingerprints}
    groups = reference_connected_components(values, reference_near_pairs(values, 3))
    assert max(map(len, groups.values())) > 5
    return [
        (
            doc_id,
            value,
            min(
                (
                    other_id
                    for other_id, other_value in fingerprints
                    if other_value in groups[value] and other_id is not None
                ),
                default=None,
            ),
        )
        for doc_id, value in fingerprints
    ]


def test_groups_match_brute_force(spark, expected):
    assert Counter(
        collect_sorted_rows(
            group_near_duplicates(with_conflicting_columns(table(spark, CORPUS)))
        )
    ) == Counter(expected)


def test_deduplication_keeps_one_row_per_group(spark, expected):
    deduplicated = collect_and_check_passthrough(
        drop_near_duplicates(with_conflicting_columns(table(spark, CORPUS)))
    )
    assert Counter(row["doc_id"] for row in deduplicated) == Counter(
        {row[2] for row in expected}
    ) + Counter([50])


@pytest.mark.parametrize(("n_partitions", "max_distance"), [(4, 3), (2, 3), (3, 5)])
def test_skewed_buckets_preserve_connectivity_without_emitting_all_pairs(
    spark, monkeypatch, n_partitions, max_distance
):
    monkeypatch.setattr(search, "TILE_SIZE", 64)
    monkeypatch.setattr(pigeonhole, "PROBE_COST", 1)
    monkeypatch.setattr(pigeonhole, "count_partitions", lambda *_: n_partitions)
    rng = random.Random(6)

    def random_mask(bits, count):
        return pigeonhole.build_bit_mask(rng.sample(bits, count))

    base_values = [rng.getrandbits(64) - 2**63 for _ in range(200)]
    values = {
        *base_values,
        *(
            value ^ random_mask(range(64), max_distance + i % 2)
            for i, value in enumerate(base_values)
        ),
    }
    values |= {
        base_values[0] ^ random_mask(range(0, 64, 3), rng.randrange(9))
        for _ in range(600)
    }

    fingerprints_df = table(spark, [(value,) for value in values], "fingerprint bigint")
    edges = collect_sorted_rows(
        search.find_near_duplicate_edges(fingerprints_df, max_distance)
    )
    assert reference_connected_components(
        values, edges
    ) == reference_connected_components(
        values, reference_near_pairs(values, max_distance)
    )
    assert len(edges) < 8 * len(values)


def test_thresholds_minimise_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(7).random((3, 5, 50)).cumsum(axis=1)
    feasible = [
        allocation
        for allocation in product(range(-1, 4), repeat=3)
        if sum(allocation) == 3 - 3 + 1
    ]
    for query, thresholds in enumerate(pigeonhole.allocate_thresholds(costs).T):
        assert tuple(thresholds) == min(
            feasible,
            key=lambda allocation: costs[range(3), np.add(allocation, 1), query].sum(),
        )


def test_correlated_bits_are_grouped_into_one_skipped_partition(spark):
    rng = random.Random(8)
    correlated_bits = range(0, 64, 4)
    mask = pigeonhole.build_bit_mask(correlated_bits)
    values = [
        (rng.getrandbits(64) - 2**63) & ~mask | rng.choice([0, mask])
        for _ in range(8_000)
    ]
    bits = pigeonhole.to_bit_matrix(np.array(values)).astype(float)
    assert set(
        pigeonhole.group_correlated_bits(bits.T @ bits, len(values), 4)[0]
    ) == set(correlated_bits)
    plan = search.plan_probes(
        table(spark, [(value,) for value in values], "fingerprint bigint"), 3
    )
    thresholds = plan.thresholds(np.array(values))
    assert (thresholds[0] == -1).all() and (thresholds.sum(axis=0) == 0).all()


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(9).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 400)),
        (7, 7),
        (900, 900),
    ]
    expected = [
        *((node, 0) for node in range(1, 40)),
        *((node, 100) for node in (*range(101, 400), 500)),
    ]
    assert (
        collect_sorted_rows(
            connected_components(table(spark, edges, "node bigint, other bigint"))
        )
        == expected
    )
