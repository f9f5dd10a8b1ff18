import random
from collections import Counter
from itertools import combinations

import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    make_documents_df,
    generate_prose,
)
from tillsight.llm.components import connected_components
from tillsight.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    find_hamming_edges,
    simhash_components,
)
from tillsight.session import create_literal_df


@pytest.mark.parametrize("radius", range(4))
def test_masks_cover_all_bit_differences_within_radius(radius):
    for fixed_mask in (0, covering_masks(radius)[-1]):
        masks = covering_masks(radius, fixed_mask)
        free_bits = [1 << bit for bit in range(64) if not fixed_mask >> bit & 1]
        assert all(
            any(not mask & sum(bits) for mask in masks)
            for bits in combinations(free_bits, radius)
        )
        assert all(
            (mask & ~fixed_mask).bit_count() >= len(free_bits) * 0.45 for mask in masks
        )


@pytest.mark.usefixtures("many_tasks")
def test_connected_components_on_long_paths_and_large_star_graph(spark):
    path_nodes = random.Random(1).sample(range(100), 100)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((node, node + 1) for node in range(200, 260)),
        *((999, node) for node in range(300, 900)),
    ]
    components_df = connected_components(
        create_literal_df(
            spark, [sorted(edge)[::-1] for edge in edges], "node long, parent long"
        )
    )
    expected = brute_force.min_reachable_nodes(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(components_df.collect()) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_splitting_oversized_buckets_preserves_connectivity(spark):
    rng = random.Random(2)
    centres = [rng.getrandbits(64) for _ in range(3)]
    fingerprints = {
        rng.choice(centres) ^ sum(1 << bit for bit in rng.sample(range(64), 3))
        for _ in range(700)
    }
    signed_to_unsigned = {
        value - (value >> 63 << 64): value for value in fingerprints | set(range(64))
    }
    edges_df = find_hamming_edges(
        create_literal_df(spark, [(node,) for node in signed_to_unsigned], "node long"),
        2,
        max_bucket=4,
    )
    expected = brute_force.hamming_components(signed_to_unsigned, 2)
    assert 10 < len(set(expected.values())) < len(signed_to_unsigned) / 2
    actual = dict(connected_components(edges_df).collect())
    assert actual == {node: root for node, root in expected.items() if node != root}


def test_fingerprints_and_components_match_brute_force(spark):
    near_duplicates = [
        f"{generate_prose(seed % 4, 300)} {generate_prose(seed, seed % 9)}"
        for seed in range(60)
    ]
    texts = [
        *near_duplicates,
        *EDGE_CASE_TEXTS,
        near_duplicates[0].replace(" ", "\n\t"),
        generate_prose(7, 30_000),
    ]
    fingerprints = dict(enumerate(map(brute_force.simhash, texts)))
    components = brute_force.hamming_components(fingerprints, 2)
    assert len(set(components.values())) < len(set(fingerprints.values()))

    df = make_documents_df(spark, texts)
    actual = {
        row.doc_id: (row.fingerprint % 2**64, row.component_id)
        for row in simhash_components(df).collect()
    }
    assert actual == {
        doc_id: (fingerprints[doc_id], components[doc_id]) for doc_id in fingerprints
    }
    assert sorted(drop_near_duplicates(df).collect()) == [
        (doc_id, texts[doc_id]) for doc_id in sorted(set(components.values()))
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    first, second, third = (generate_prose(seed, 30) for seed in range(3))
    rows = [
        (None, first),
        (4, first),
        (4, first),
        (4, second),
        (None, third),
        (None, third),
        (7, None),
        (6, " "),
    ]
    df = with_conflicting_columns(make_documents_df(spark, rows))
    assignment_counts = Counter(
        tuple(row) for row in simhash_components(df).drop("fingerprint").collect()
    )
    assert assignment_counts == {
        (None, 4): 1,
        (4, 4): 3,
        (None, None): 2,
        (7, 6): 1,
        (6, 6): 1,
    }

    deduped_df = drop_near_duplicates(df)
    deduped_rows = deduped_df.collect()
    assert Counter(row[:2] for row in deduped_rows) == Counter(
        [(4, first), (4, second), (None, third), (6, " ")]
    )
    assert deduped_df.columns == df.columns
    assert_conflicting_columns_preserved(deduped_rows)
    assert (
        simhash_components(make_documents_df(spark, [])).isEmpty()
        and drop_near_duplicates(make_documents_df(spark, [])).isEmpty()
    )


@pytest.mark.usefixtures("as_if_large")
def test_heavily_duplicated_text_does_not_cause_task_skew(
    spark, set_conf, most_rows_in_a_task
):
    # Scale the AQE skew join thresholds down to the size of this dataset.
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    df = spark.range(40_000, numPartitions=8).selectExpr(
        "id AS doc_id", "string(id % 2 * (id % 1000)) AS text"
    )
    component_ids = simhash_components(df).toArrow()["component_id"].to_pylist()
    assert (
        Counter(component_ids).most_common(1) == [(0, 20_000)]
        and len(set(component_ids)) == 501
    )
    assert most_rows_in_a_task() < 40_000 / 5
