import random

import numpy as np
import pytest

from panelcast.llm import decontamination
from panelcast.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_leaks,
    build_leak_report,
)
from panelcast.llm.simhash import HammingIndex, window_fingerprints
from panelcast.sources.tables import create_local_frame
from tests.llm.made_up_corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    random_text,
    collect_sorted_rows,
    random_words,
)


def make_benchmark(spark, items):
    return create_local_frame(spark, items, "item_id long, text string")


def test_window_fingerprints_match_reference_simhash():
    rng = np.random.default_rng(0)
    hashes = rng.integers(2**64, size=9000, dtype=np.uint64)
    weights = rng.integers(1, 4, size=9000, dtype=np.int8)
    hashes[100:300], weights[100:300] = hashes[0], 3
    bit_votes = (
        2 * (hashes[:, None] >> np.arange(64, dtype=np.uint64) & 1).astype(int) - 1
    ) * weights[:, None]
    prefix_sums = np.vstack([np.zeros(64), np.cumsum(bit_votes, axis=0)])
    for size, fingerprints in window_fingerprints(
        hashes, weights, {1, 5, 34, 144}
    ).items():
        expected = np.packbits(
            prefix_sums[size:] > prefix_sums[:-size], bitorder="little"
        ).view(np.uint64)
        np.testing.assert_array_equal(fingerprints, expected)


@pytest.mark.parametrize("radius", [0, 3, 8])
def test_hamming_index_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(2**64, size=60, dtype=np.uint64).repeat(2)
    queries = fingerprints.repeat(30) ^ np.packbits(
        rng.random((3600, 64)) < (radius + 0.5) / 64
    ).view(np.uint64)
    expected = np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    np.testing.assert_array_equal(
        HammingIndex(fingerprints, radius).search(queries), expected
    )


@pytest.mark.parametrize(
    "matching",
    [MatchConfig(), MatchConfig(index_keys=30_000)],
    ids=["one portion", "several"],
)
def test_locates_leaks_of_varying_length_without_false_positives(spark, matching):
    items = {
        size: random_text(size, size)
        for size in (5, 7, 12, 13, 20, 33, 54, 59, 300, 90)
    }
    contaminated_texts = [
        f"{random_text(900 + size, size % 9)} “{item.upper()}”, {random_text(800, 9)}"
        for size, item in items.items()
    ]
    halves = items[54].split()[:27], items[54].split()[27:]
    clean_texts = [
        *EDGE_CASE_TEXTS,
        random_text(999, 500),
        *map(" ".join, halves),
        " ".join(reversed(items[33].split())),
    ]
    texts = [
        *contaminated_texts,
        *clean_texts,
        f"{random_text(998, 200_000)} {items[20]}",
    ]
    edge_case_items = [(1, None), (2, ""), (3, "one")]
    leaks_df = find_leaks(
        make_documents(spark, texts),
        make_benchmark(spark, [(5, items[5]), *items.items(), *edge_case_items]),
        matching,
    )
    expected = [
        (doc_id, size, size % 9, size % 9 + size, 1.0)
        for doc_id, size in enumerate(items)
    ]
    assert [tuple(row.values()) for row in collect_sorted_rows(leaks_df)] == [
        *expected,
        (len(texts) - 1, 20, 200_000, 200_020, 1.0),
    ]


@pytest.mark.parametrize(
    "matching, scans", [(MatchConfig(), 1), (MatchConfig(index_keys=2**23), 3)]
)
def test_benchmark_items_are_batched_to_limit_corpus_scans(
    spark, monkeypatch, matching, scans
):
    checkpoint_calls = []
    monkeypatch.setattr(
        decontamination, "checkpoint", lambda df: checkpoint_calls.append(df) or df
    )
    items = [random_text(seed, 15 + seed % 45) for seed in range(3000)]
    leaks_df = find_leaks(
        make_documents(spark, items[::100]),
        make_benchmark(spark, enumerate(items)),
        matching,
    )
    assert [row["item_id"] for row in collect_sorted_rows(leaks_df)] == list(
        range(0, 3000, 100)
    ) and len(checkpoint_calls) == scans


def test_detects_most_leaks_with_one_word_replaced(spark):
    items = [random_text(seed, 36 + seed % 24) for seed in range(100)]
    texts = [
        f"{random_text(500 + seed, 30)} {replace_random_words(item, seed, 1)} {random_text(700, 30)}"
        for seed, item in enumerate(items)
    ]
    rows = collect_sorted_rows(
        find_leaks(
            make_documents(spark, texts), make_benchmark(spark, enumerate(items))
        )
    )
    assert len(rows) >= 90 and all(
        row["doc_id"] == row["item_id"] and 0.75 <= row["similarity"] < 1
        for row in rows
    )


def generate_altered_copies(item, seed):
    # Synthetic test data: deliberately truncated, edited and reordered copies of the item.
    rng = random.Random(seed)
    truncated_len = -(-4 * len(item) // 5)
    pos = rng.randrange(len(item))
    start = rng.randint(0, len(item) - truncated_len)
    yield from (
        item[:truncated_len],
        item[-truncated_len:],
        item[start : start + truncated_len],
        item[:-1],
        item[pos:] + item[:pos],
    )
    yield from (
        item[:pos] + item[pos + 1 :],
        [*item[:pos], "extra", *item[pos:]],
        item[: pos + 3] + item[pos:],
    )
    yield from (
        replace_random_words(" ".join(item), seed, num_replacements).split()
        for num_replacements in (1, 2, 1 + len(item) // 22)
    )


def find_most_similar_span(doc_words, item_words, shingle_size):
    def get_shingles(words):
        return {
            " ".join(words[i : i + shingle_size])
            for i in range(len(words) - shingle_size + 1)
        }

    item_shingles = get_shingles(item_words)
    length = min(len(item_words), len(doc_words))
    weights = [
        sum(map(len, item_shingles & get_shingles(doc_words[i : i + length])))
        for i in range(len(doc_words) - length + 1)
    ]
    start = weights.index(max(weights))
    return start, start + length, max(weights) / sum(map(len, item_shingles))


@pytest.mark.parametrize(
    "matching",
    [MatchConfig(), MatchConfig(radius=0), MatchConfig(shingle_words=4, threshold=0.5)],
)
def test_truncated_and_edited_leaks_match_brute_force(spark, matching):
    items = [random_words(size, size) for size in [*range(5, 61), 89, 90, 144]]
    repetitive_items = [
        random.Random(size).choices(
            [f"{w}{size}" for w in random_words(size, 4)], k=size
        )
        for size in range(5, 61)
    ]
    items = items + repetitive_items
    texts = []
    expected = []
    for item_id, item in enumerate(items):
        for variant in generate_altered_copies(item, item_id):
            doc_words = (
                random_words(1000 + item_id, len(texts) % 3 * 9)
                + variant
                + random_words(2000 + item_id, len(texts) % 2 * 15)
            )
            if (
                span := find_most_similar_span(doc_words, item, matching.shingle_words)
            )[-1] >= matching.threshold:
                expected.append((len(texts), item_id, *span))
            texts.append(" ".join(doc_words))
    leaks_df = find_leaks(
        make_documents(spark, texts),
        make_benchmark(spark, enumerate(map(" ".join, items))),
        matching,
    )
    assert [
        tuple(row.values()) for row in collect_sorted_rows(leaks_df)
    ] == expected and len(expected) > 900


def test_report_and_filter_handle_null_and_duplicate_ids(spark):
    item = "Die Straße ist heute nass"
    docs_df = make_documents(
        spark, [item.upper(), item, item, None, "clean"], ids=[None, 1, 1, 2, 3]
    )
    leaks_df = find_leaks(
        docs_df, make_benchmark(spark, [(8, item), (9, item), (None, item)])
    )
    report = [
        (row["contaminated"], row["n_items"], row["item_id"])
        for row in collect_sorted_rows(build_leak_report(docs_df, leaks_df))
    ]
    assert report == [
        (True, 3, 8),
        (True, 3, 8),
        (False, 0, None),
        (False, 0, None),
        (True, 3, 8),
    ]
    assert [
        row["doc_id"]
        for row in collect_sorted_rows(drop_contaminated(docs_df, leaks_df))
    ] == [2, 3]
    assert find_leaks(docs_df, make_benchmark(spark, [])).isEmpty()
