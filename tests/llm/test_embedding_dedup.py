import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.brute_force import cosine_components
from tests.llm.corpora import with_conflicting_columns
from tillsight.llm import embedding_dedup
from tillsight.llm.embedding_dedup import PStableLsh, embedding_components
from tillsight.session import create_literal_df


def make_embeddings_df(spark, rows, element_type="float"):
    return create_literal_df(
        spark, rows, f"vec_id long, embedding array<{element_type}>, label int"
    )


def unit_vectors_at_cosine(rng, unit_vectors, cosine):
    """Generate random unit vectors with exactly the given cosine similarity to ``unit_vectors``."""
    noise = rng.normal(size=unit_vectors.shape)
    noise -= (noise * unit_vectors).sum(axis=-1, keepdims=True) * unit_vectors
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * noise / np.linalg.norm(
        noise, axis=-1, keepdims=True
    )


def random_unit_vectors(rng, count):
    return unit_vectors_at_cosine(rng, np.zeros((count, 32)), 0)


@pytest.mark.parametrize("vectors", [5000, 5_000_000])
def test_lsh_meets_target_recall_and_unrelated_pairs_rarely_collide(vectors):
    rng = np.random.default_rng(1)
    lsh = PStableLsh.for_size(vectors, threshold=0.93, recall=0.99)
    unit_vectors = random_unit_vectors(rng, 4000)

    def collision_rate(cosine):
        return (
            (
                lsh.codes(unit_vectors)
                == lsh.codes(unit_vectors_at_cosine(rng, unit_vectors, cosine))
            )
            .any(axis=1)
            .mean()
        )

    assert collision_rate(0.93) > 0.98 and collision_rate(0) < lsh.tables / vectors / 2


@pytest.mark.usefixtures("many_tasks")
def test_tiled_cluster_chains_and_duplicates_match_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = list(random_unit_vectors(rng, 100))
    vectors += [
        unit_vectors_at_cosine(rng, vectors[0], 0.995) * rng.uniform(0.1, 9)
        for _ in range(90)
    ]
    vectors += (
        [unit_vectors_at_cosine(rng, vectors[i], 0.925) for i in range(1, 30)]
        + [vectors[120]] * 5
        + [vectors[50]]
    )
    for _ in range(8):
        vectors.append(unit_vectors_at_cosine(rng, vectors[-1], 0.96))
    rows = [
        (1000 - i, vector.tolist(), int(100 < i < 110))
        for i, vector in enumerate(vectors)
    ]

    actual = embedding_components(
        make_embeddings_df(spark, rows), recall=0.9999, tile_rows=16
    ).collect()
    assert {
        row.vec_id: (row.n_links, row.component_id) for row in actual
    } == cosine_components(rows)
    assert len(actual) == len(rows) and all(
        row.kept == (row.vec_id == row.component_id) for row in actual
    )


def test_recall_at_threshold_with_production_settings(spark):
    rng = np.random.default_rng(3)
    unit_vectors = random_unit_vectors(rng, 600)
    vectors = np.concatenate(
        [
            unit_vectors,
            unit_vectors_at_cosine(rng, unit_vectors[:300], 0.9301),
            unit_vectors_at_cosine(rng, unit_vectors[300:], 0.9299),
        ]
    )
    components_df = embedding_components(
        make_embeddings_df(
            spark, [(i, vector.tolist(), 0) for i, vector in enumerate(vectors)]
        )
    )
    dropped = components_df.filter("NOT kept").collect()
    assert len(dropped) >= 290 and all(
        row.component_id == row.vec_id - 600 < 300 for row in dropped
    )


@pytest.mark.parametrize("most_tables", [1, 7, 20, 1000])
def test_passes_cover_each_hash_table_once(most_tables):
    lsh = PStableLsh.for_size(5000, threshold=0.93, recall=0.99)
    passes = lsh.passes(most_tables)
    assert [table for tables in passes for table in tables] == list(range(lsh.tables))
    assert all(1 <= len(tables) <= most_tables for tables in passes)

    unit_vectors = random_unit_vectors(np.random.default_rng(4), 50)
    assert np.array_equal(
        np.hstack([lsh.codes(unit_vectors, tables) for tables in passes]),
        lsh.codes(unit_vectors),
    )


def test_pair_colliding_in_multiple_passes_is_counted_once(spark):
    rng = np.random.default_rng(5)
    unit_vectors = unit_vectors_at_cosine(
        rng, np.repeat(random_unit_vectors(rng, 10), 12, axis=0), 0.966
    )
    lsh = PStableLsh.for_size(len(unit_vectors), threshold=0.93, recall=0.7)
    codes = lsh.codes(unit_vectors)
    adjacency = (codes[:, None] == codes).any(axis=2) & (
        unit_vectors @ unit_vectors.T >= 0.93
    )

    df = make_embeddings_df(
        spark,
        [(i, vector.tolist(), 0) for i, vector in enumerate(unit_vectors)],
        "double",
    )
    actual = (
        embedding_components(df, recall=0.7, pass_tables=3, pass_rows=200)
        .orderBy("vec_id")
        .collect()
    )
    assert (
        len(lsh.passes(3)) > 1
        and [row.n_links for row in actual] == (adjacency.sum(axis=1) - 1).tolist()
    )


def test_near_duplicates_colliding_in_every_table_are_compared_once(spark, monkeypatch):
    rng = np.random.default_rng(6)
    original_compare = embedding_dedup._compare
    row_counts = []
    unit_vectors = unit_vectors_at_cosine(
        rng, np.repeat(random_unit_vectors(rng, 40), 2, axis=0), 0.99999
    )

    def spy_compare(tiles_df, *args):
        row_counts.append(tiles_df.count())
        return original_compare(tiles_df, *args)

    monkeypatch.setattr(embedding_dedup, "_compare", spy_compare)
    rows = [(i, vector.tolist(), i // 2) for i, vector in enumerate(unit_vectors)]
    actual = embedding_components(
        make_embeddings_df(spark, rows), pass_tables=5
    ).collect()
    assert {
        row.vec_id: (row.n_links, row.component_id) for row in actual
    } == cosine_components(rows)
    assert row_counts == [len(rows)]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [(i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)] + [
        (20, [1.0, 1.0], None)
    ] * 2
    rows += [
        (31, [1.0, 1.0], 1),
        (31, [1.0, 1.0], 1),
        (None, [1e-200, 1e-200], 1),
        (30, [1e200, 1e200], 1),
    ]
    rows += [
        (40, [1.0, 1.0, 0.0], 1),
        (41, [1.0, 1.0], 2),
        (None, [1.0, -1.0], 1),
        (42, [0.5] * 5000, 1),
    ]
    actual = embedding_components(
        with_conflicting_columns(make_embeddings_df(spark, rows, "double"))
    ).collect()

    expected_singletons = [
        (vec_id, 0, vec_id, True) for vec_id in (*range(12), 20, 20, 40, 41, 42)
    ] + [(None, 0, None, False)]
    expected_cluster = [
        (30, 3, 30, True),
        (31, 3, 30, False),
        (31, 3, 30, False),
        (None, 3, 30, False),
    ]
    assert Counter(map(tuple, actual)) == Counter(
        expected_singletons + expected_cluster
    )
    assert embedding_components(make_embeddings_df(spark, [])).collect() == []


def test_rows_with_nulls_are_not_duplicates_of_valid_rows(spark):
    valid_rows = [([1.0, 2.0], 1), ([1.0, 2.0, 0.0], 1), ([1.0, 2.0, -0.0], 1)]
    rows_with_nulls = [([1.0, 2.0, None], 1), ([None, 1.0, 2.0], 1), ([1.0, 2.0], None)]
    components_df = embedding_components(
        make_embeddings_df(
            spark, [(i, *row) for i, row in enumerate(valid_rows + rows_with_nulls)]
        )
    )
    actual = [
        (row.n_links, row.component_id)
        for row in components_df.orderBy("vec_id").collect()
    ]
    assert actual == [(0, 0), (1, 1), (1, 1), (0, 3), (0, 4), (0, 5)]
