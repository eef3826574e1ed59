import random
from collections import Counter

import pytest

from panelcast.llm.repeats import remove_repeats
from tests.llm.made_up_corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    collect_sorted_rows,
    split,
)


def assert_matches_brute_force(spark, texts, window):
    tokenized_texts = [split(text) for text in texts]
    ngrams_by_doc = [
        [b" ".join(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in tokenized_texts
    ]
    ngram_counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    rows = collect_sorted_rows(
        remove_repeats(make_documents(spark, texts), window, keep_spacing=False)
    )
    for row, words, ngrams in zip(rows, tokenized_texts, ngrams_by_doc, strict=True):
        removed_indices = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(window)
        }
        assert (row["n_words"], row["n_removed"]) == (len(words), len(removed_indices))
        assert row["kept_text"].encode() == b" ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        assert all(
            span["start"] - 1 not in removed_indices
            and span["end"] not in removed_indices
            for span in row["removed_spans"]
        )


def test_removes_repeats_at_any_offset_and_keeps_those_shorter_than_window(
    spark, tiny_batches
):
    texts = [
        *EDGE_CASE_TEXTS,
        "x " * 35,
        "y " * 36,
        f"{random_text(1, 150_000)} {random_text(1, 40)}",
    ]
    for offset in range(40):
        passage = random_text(1000 + offset, 34 + offset % 3)
        texts.append(
            f"{random_text(2000 + offset, offset)} {passage} {random_text(3000 + offset, 5)}"
        )
        texts.append(f"{random_text(9, offset % 7)}\n{passage}")
    random.Random(0).shuffle(texts)
    assert_matches_brute_force(spark, texts, 35)


@pytest.mark.parametrize("window", [1, 12])
def test_removes_overlapping_repeats_with_two_word_vocabulary(
    spark, tiny_batches, window
):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 60))) for _ in range(90)]
    assert_matches_brute_force(spark, [*texts, "once"], window)


def test_preserves_whitespace_and_handles_edge_case_ids(spark):
    texts = ["keep\n\nthis a b c and\tthat ", "a b c", "a b c", "d e f", "d e f", "g"]
    rows = collect_sorted_rows(
        remove_repeats(
            make_documents(spark, texts, ids=[-1, 2**62, None, 5, 5, 5]), window=3
        )
    )
    assert [row["kept_text"] for row in rows] == [
        "keep\n\nthis and\tthat",
        "",
        "",
        "",
        "",
        "a b c",
    ]
