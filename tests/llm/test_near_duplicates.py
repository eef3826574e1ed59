import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.llm.components import EDGE_SCHEMA, connected_components
from panelcast.llm.near_duplicates import (
    MinHashConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from panelcast.llm.words import TokenizedTexts
from panelcast.sources.tables import create_local_frame
from tests.llm.made_up_corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    random_text,
    collect_sorted_rows,
    find_connected_components,
    split,
)


def brute_force_near_duplicates(texts):
    tokenized_texts = [split(text, lower=True) for text in texts]
    shingle_sets = [
        {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
        for words in tokenized_texts
    ]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j) for (i, a), (j, b) in pairs if a and 100 * len(a & b) >= 75 * len(a | b)
    ]
    return [
        dict(
            doc_id=node,
            n_shingles=len(shingle_sets[node]),
            component_id=component_id,
            kept=node == component_id,
        )
        for node, component_id in find_connected_components(
            range(len(texts)), edges
        ).items()
    ]


@settings(deadline=None)
@given(st.lists(st.text(" \t\n\x00abé", max_size=40), min_size=1))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    tokenized = TokenizedTexts.of(pa.array(texts))
    expected = [word for text in texts for word in split(text)]
    assert [word.encode() for word in tokenized.strings().to_pylist()] == expected
    assert (
        len(set(zip(tokenized.hashes(), expected)))
        == len(set(tokenized.hashes()))
        == len(set(expected))
    )


def test_clusters_match_brute_force_when_groups_span_many_blocks(spark):
    original = random_text(1, 90)
    passage = random_text(2, 60)
    long_text = random_text(3, 200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *(replace_random_words(original, seed, seed % 5) for seed in range(70)),
        *(f"{passage} {random_text(seed, seed % 30)}" for seed in range(100, 150)),
        *(
            " ".join(random_text(4, 300).split()[start : start + 80])
            for start in range(0, 200, 9)
        ),
        *["SO \n so", "É", "é", long_text, long_text + " end"],
        # Boundary cases: a Jaccard similarity of 3/4 is exactly at the threshold, and 5/7 is just below it.
        *[random_text(5, 7), random_text(5, 8), random_text(6, 9), random_text(6, 11)],
    ]
    random.Random(0).shuffle(texts)
    assert collect_sorted_rows(
        cluster_near_duplicates(
            make_documents(spark, texts), MinHashConfig(block_texts=8)
        )
    ) == brute_force_near_duplicates(texts)


def test_shared_header_produces_no_candidate_pairs(spark):
    class FailOnCompareConfig(MinHashConfig):
        def link(self, tile):
            raise AssertionError("texts that only share a header were compared")

    texts = [f"{random_text(0, 20)} {random_text(seed, 100)}" for seed in range(1, 200)]
    assert all(
        row["kept"]
        for row in collect_sorted_rows(
            cluster_near_duplicates(make_documents(spark, texts), FailOnCompareConfig())
        )
    )


def test_jaccard_estimate_matches_bottom_k_reference():
    rng = np.random.default_rng(0)
    minhash = MinHashConfig(sketch_size=16)
    hash_sets = [
        np.unique(rng.integers(60, size=size)) for size in (1, 5, 12, 30, 80, 200)
    ]
    pairs = np.array(list(combinations(range(len(hash_sets)), 2))).T
    union_sketches = [np.union1d(hash_sets[a], hash_sets[b])[:16] for a, b in pairs.T]
    expected = [
        np.isin(sketch, np.intersect1d(hash_sets[a], hash_sets[b])).mean()
        for sketch, (a, b) in zip(union_sketches, pairs.T)
    ]
    assert minhash.estimate(
        [hashes[:16] for hashes in hash_sets], pairs
    ) == pytest.approx(expected)


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = random_text(1, 50)
    docs_df = make_documents(
        spark, [text, text, text, text.upper(), None, None], ids=[-7, -7, None, 3, 4, 5]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [row["doc_id"] for row in collect_sorted_rows(deduplicated_df)] == [
        -7,
        4,
        5,
        None,
    ]


def test_connected_components_on_graph_too_large_for_one_task(spark, as_if_huge):
    edges = (
        [(node, node + 1) for node in range(70)]
        + [(500, node) for node in range(100, 140)]
        + [(-1, 2**62)] * 2
    )
    actual = dict(
        connected_components(create_local_frame(spark, edges, EDGE_SCHEMA)).collect()
    )
    assert actual == find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
