import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from panelcast.llm import context_mixing as mixing
from panelcast.llm.context_mixing import ContextMixer
from panelcast.llm.unigram import WordCounts
from panelcast.session import BROADCAST_BYTES_KEY
from tests.conftest import configured
from tests.llm.made_up_corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    collect_sorted_rows,
    split,
    random_words,
)


def random_sentence(seed, count):
    return " ".join(random.Random(seed).choices(random_words(0, 8, "abcdé"), k=count))


def get_bit_contexts(text, orders):
    """Yield (byte index, weight set selector, unhashed contexts, bit) for each bit of the text."""
    data = b" " * 7 + b" ".join(split(text, lower=True)) + mixing.END_BYTE
    for offset in range(7, len(data)):
        bits = f"{data[offset]:08b}"
        for bit_index, bit in enumerate(bits):
            contexts = [
                (data[offset - order : offset], bits[:bit_index]) for order in orders
            ]
            yield offset - 7, (data[offset - 1] == 0x20, bit_index), contexts, int(bit)


def compute_reference_score(model, training, text):
    orders = np.array(model.orders)
    counts = Counter(
        (key, bit)
        for train_text in training
        for _, _, keys, bit in get_bit_contexts(train_text, orders)
        for key in keys
    )
    weights = {
        (is_word_start, bit_index): model.start_weight * orders / orders.sum()
        for is_word_start in (0, 1)
        for bit_index in range(8)
    }
    slopes = np.eye(len(mixing.KNOTS))[-1]
    score = 0.0
    block = 0
    pending_updates = []
    for byte_index, selector, keys, bit in get_bit_contexts(text, orders):
        if byte_index // mixing.BLOCK_SIZE > block:
            for params, delta in pending_updates:
                params += delta
            block, pending_updates = block + 1, []
        log_odds = np.log(
            [(counts[key, 1] + 0.4) / (counts[key, 0] + 0.4) for key in keys]
        )
        log_odds = (
            np.rint(log_odds / mixing.ODDS_UNIT).clip(-127, 127) * mixing.ODDS_UNIT
        )
        clipped_logits = np.array(
            [
                np.clip(weights[selector] @ log_odds, -knot, knot)
                for knot in mixing.KNOTS
            ]
        )
        probability = 1 / (1 + math.exp(-slopes @ clipped_logits))
        score += math.log10(probability if bit else 1 - probability)
        pending_updates.append(
            (weights[selector], model.mixer_rate * (bit - probability) * log_odds)
        )
        pending_updates.append(
            (slopes, model.map_rate * (bit - probability) * clipped_logits)
        )
    return score


@pytest.fixture(scope="module")
def training():
    return [None, "", *(random_sentence(seed, 40) for seed in range(30))]


@pytest.fixture(scope="module")
def model(spark, training):
    return ContextMixer.fit(make_documents(spark, training), [1, 3])


def test_scores_match_bitwise_reference_implementation(spark, model, training):
    texts = [
        None,
        "",
        random_sentence(50, 3).upper().replace("É", "é"),
        random_sentence(51, 70),
        f"\n {random_sentence(52, 30)}\t\t",
    ]
    scores = [
        row["score"]
        for row in collect_sorted_rows(
            model.score(make_documents(spark, texts).coalesce(1))
        )
    ]
    assert scores == pytest.approx(
        [compute_reference_score(model, training, text) for text in texts], rel=1e-4
    )


def test_unrelated_contexts_do_not_collide_in_large_model(spark):
    # Synthetic data: random words, and a digits-only text that shares only its leading spaces with them.
    small_corpus = ["a"] * 20
    large_corpus = [f"a{random_text(seed, 2000)}" for seed in range(20)]
    digits_df = make_documents(spark, ["".join(random_words(0, 100, "0123456789"))])
    small_model, large_model = (
        ContextMixer.fit(make_documents(spark, texts))
        for texts in (small_corpus, large_corpus)
    )
    assert collect_sorted_rows(large_model.score(digits_df)) == collect_sorted_rows(
        small_model.score(digits_df)
    )
    assert (
        small_model.nodes < 20
        and large_model.nodes == large_model.table.count() > 2**18
    )


@pytest.mark.parametrize("limit", [0, 20_000], ids=["all joined", "rare nodes joined"])
def test_join_fallback_above_broadcast_limit_matches_reference(
    spark, training, tiny_batches, limit
):
    train_texts = [*training, *EDGE_CASE_TEXTS, random_text(1, 300)]
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(1, 80),
        random_text(2, 40),
        random_sentence(51, 70),
    ]
    docs = make_documents(spark, texts * 3).coalesce(1)
    with configured(spark, {BROADCAST_BYTES_KEY: str(limit)}):
        model = ContextMixer.fit(make_documents(spark, train_texts))
    assert (
        limit / 4 <= sum(array.nbytes for array in model.frequent) <= limit
        and len(model.frequent.keys) < model.nodes
    )
    scored_df = model.score(docs)
    assert scored_df.columns == [*docs.columns, "score", "bits_per_byte"]
    expected = [compute_reference_score(model, train_texts, text) for text in texts] * 3
    assert [row["score"] for row in collect_sorted_rows(scored_df)] == pytest.approx(
        expected, rel=1e-4
    )
    assert model.score(make_documents(spark, [])).isEmpty()


def test_mixer_compresses_in_domain_text_and_adapts_to_out_of_domain_text(spark, model):
    docs = make_documents(
        spark,
        [random_sentence(60, 30_000), random_text(1, 500, "abcdé"), *EDGE_CASE_TEXTS],
    )
    in_domain_bpb, out_of_domain_bpb, *edge_case_bpb = (
        row["bits_per_byte"] for row in collect_sorted_rows(model.score(docs))
    )
    frozen_bpb = collect_sorted_rows(
        replace(model, mixer_rate=0, map_rate=0).score(docs)
    )[1]["bits_per_byte"]
    assert in_domain_bpb < 1 and 2 < out_of_domain_bpb < 0.9 * frozen_bpb
    assert (
        all(0 < value < 100 for value in edge_case_bpb)
        and edge_case_bpb[-1] == edge_case_bpb[-2]
    )


def test_untrained_model_scores_eight_bits_per_byte(spark):
    (row,) = collect_sorted_rows(
        ContextMixer.fit(make_documents(spark, [])).score(
            make_documents(spark, [random_text(1, 100)])
        )
    )
    assert row["bits_per_byte"] == pytest.approx(8)


@pytest.mark.parametrize(
    "most_frequent", [40, 2**21], ids=["rare words joined", "all looked up"]
)
def test_unigram_scores_match_brute_force(spark, training, most_frequent):
    train_texts = [*training, *EDGE_CASE_TEXTS, random_text(1, 50), "x" * 5000]
    texts = [*train_texts, random_text(1, 80).upper(), random_text(2, 150_000)]
    counts = Counter(
        token for text in train_texts for token in [*split(text, lower=True), None]
    )
    smoothed_total = counts.total() + len(counts) + 1
    model = WordCounts.of(make_documents(spark, train_texts), most_frequent)
    assert (model.total, model.distinct) == (counts.total(), len(counts)) and 0 < len(
        model.frequent
    ) <= most_frequent
    for row, text in zip(
        collect_sorted_rows(model.score(make_documents(spark, texts))),
        texts,
        strict=True,
    ):
        token_counts = [counts[token] for token in [*split(text, lower=True), None]]
        assert (row["n_tokens"], row["n_known"]) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row["base_score"] == pytest.approx(
            sum(math.log10((count + 1) / smoothed_total) for count in token_counts)
        )
