from itertools import product

import numpy as np
import pytest

from panelcast.llm.cap_filters import CapFilters, ProductCode
from panelcast.llm.embedding_duplicates import cluster_embeddings
from panelcast.sources.tables import create_local_frame
from tests.llm.made_up_corpus import (
    collect_sorted_rows,
    find_connected_components,
    with_conflicting_columns,
)


def l2_normalise(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_vectors(vectors, cosine, rng):
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalise(
        orthogonal - vectors * np.sum(orthogonal * vectors, axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def collect_embedding_classes(spark, rows, **options):
    df = with_conflicting_columns(
        create_local_frame(spark, rows, "vec_id long, embedding array<double>")
    )
    return [
        tuple(row.values())
        for row in collect_sorted_rows(cluster_embeddings(df, **options))
    ]


def test_list_decoding_matches_brute_force():
    rng = np.random.default_rng(0)
    code = ProductCode.draw(rng, blocks=3, width=4, words=6)
    vectors = l2_normalise(rng.standard_normal((50, 12)))
    directions = np.zeros((6**3, 12))
    for direction, codeword_indices in zip(directions, product(range(6), repeat=3)):
        direction[code.blocks] = code.codebooks[range(3), :, codeword_indices]
    np.testing.assert_array_equal(
        code.decode(vectors, 0.45), np.nonzero(vectors @ directions.T >= 0.45)
    )


@pytest.mark.parametrize("dimension, vectors", [(3, 10), (64, 50_000), (300, 10**9)])
def test_filter_recall_at_similarity_threshold_across_sizes(dimension, vectors):
    rng = np.random.default_rng(1)
    filters = CapFilters.design(dimension, vectors, 0.95, miss_rate=1e-3)
    base_vectors = l2_normalise(rng.standard_normal((300, dimension)))
    collisions = set(zip(*filters.passed(base_vectors))) & set(
        zip(*filters.passed(rotate_vectors(base_vectors, 0.95, rng)))
    )
    assert len({row for row, _ in collisions}) >= 297


def test_meets_target_miss_rate_with_few_filters_per_vector():
    rng = np.random.default_rng(3)
    filters = CapFilters.design(64, 50_000, 0.95, miss_rate=1e-4)
    base_vectors = l2_normalise(rng.standard_normal((5000, 64)))
    filter_hits = set(zip(*filters.passed(base_vectors)))
    collisions = filter_hits & set(
        zip(*filters.passed(rotate_vectors(base_vectors, 0.95, rng)))
    )
    assert len({row for row, _ in collisions}) >= 4997 and len(filter_hits) < 80 * 5000


@pytest.mark.parametrize(
    "limits", ["spark", "as_if_huge"], ids=["broadcast", "shuffled"]
)
def test_neighbour_counts_and_clusters_match_brute_force(spark, limits, request):
    request.getfixturevalue(limits)
    rng = np.random.default_rng(2)
    base_vectors = l2_normalise(rng.standard_normal((120, 32)))
    neighbours = [
        rotate_vectors(base_vectors[:1].repeat(25, axis=0), cosine, rng)
        for cosine in (0.999, 0.985, 0.97, 0.94)
    ]
    borderline_vectors = [
        rotate_vectors(base_vectors[10:30], 0.95001, rng),
        rotate_vectors(base_vectors[30:50], 0.94999, rng),
    ]
    vectors = rng.permutation(
        np.vstack(
            [
                base_vectors,
                *neighbours,
                *borderline_vectors,
                base_vectors[5:15],
                base_vectors[5:15],
                3 * base_vectors[:12],
            ]
        )
    )
    adjacency = l2_normalise(vectors) @ l2_normalise(vectors).T >= 0.95
    component_ids = find_connected_components(
        range(len(vectors)), zip(*np.nonzero(adjacency))
    )
    expected = [
        (node, adjacency[node].sum() - 1, component_id, node == component_id)
        for node, component_id in component_ids.items()
    ]
    assert (
        collect_embedding_classes(spark, enumerate(vectors.tolist()), block_vectors=12)
        == expected
    )


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    edge_case_rows = [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (21, None),
        (22, [1.0, 1.0, 0.0]),
        (23, [1.0] * 50_000),
    ]
    assert collect_embedding_classes(
        spark,
        [
            *enumerate(invalid_vectors),
            *edge_case_rows,
            edge_case_rows[0],
            (None, [1.0, 1.0]),
        ],
    ) == [
        *((node, 0, node, True) for node in range(len(invalid_vectors))),
        *[
            (20, 1, 20, True),
            (21, 1, 20, False),
            (22, 0, 22, True),
            (23, 0, 23, True),
            (None, 0, None, True),
        ],
    ]


def test_null_elements_do_not_cause_false_duplicates(spark):
    rows = enumerate(
        [
            [None, 1.0, 2.0],
            [1.0, 2.0],
            [1.0, None, 2.0],
            [1.0, 2.0],
            [-0.0, 3.0],
            [0.0, 3.0],
        ]
    )
    expected = [(0, 0, 0), (1, 1, 1), (2, 0, 2), (3, 1, 1), (4, 1, 4), (5, 1, 4)]
    assert [row[:3] for row in collect_embedding_classes(spark, rows)] == expected
