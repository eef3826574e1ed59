"""Tests for secret detection and redaction. All passwords, tokens and keys in this file are fake."""

import random
import tracemalloc
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.llm.guess_cost import (
    SEGMENT_BITS,
    character_bits,
    find_min_cost_segments,
    guess_bits,
    find_pattern_segments,
)
from panelcast.llm.secret_scan import SecretScanner, build_word_ranks, ranked
from tests.llm.made_up_corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    collect_sorted_rows,
)

HEX = "0123456789abcdef01234567"
ACCESS = "AKIA" + "MADEUP0123456789"
RANKS = ranked(["horse", "battery"])


@pytest.mark.parametrize(
    "value, kinds",
    [
        ("H0rseBATTERY", "word word"),
        ("summer24.12.1987", "word date"),
        ("x7#x7#x7#x7#", "repeat"),
        ("zxcvbnm,./", "walk"),
        ("dragonJ8&kQqwertyui2019", "word brute walk date"),
        ("", ""),
    ],
)
def test_segmentation_finds_expected_patterns(value, kinds):
    assert (
        " ".join(segment.kind for segment in find_min_cost_segments(value, RANKS))
        == kinds
    )


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            ["horse", "key", "1999", "asdf", "aa", "0102", "Q", "#", "7", "İ"]
        ),
        max_size=6,
    )
)
def test_segmentation_has_minimum_cost(parts):
    value = "".join(parts)
    patterns = list(find_pattern_segments(value, RANKS))

    @cache
    def min_cost_from(start):
        brute_force_costs = [
            (end, sum(map(character_bits, value[start:end])))
            for end in range(start + 1, len(value) + 1)
        ]
        candidates = brute_force_costs + [
            (segment.end, segment.bits)
            for segment in patterns
            if segment.start == start
        ]
        return min(
            (bits + SEGMENT_BITS + min_cost_from(end) for end, bits in candidates),
            default=0,
        )

    segments = find_min_cost_segments(value, RANKS)
    assert "".join(value[segment.start : segment.end] for segment in segments) == value
    assert guess_bits(segments) == pytest.approx(min_cost_from(0))


@pytest.mark.parametrize(
    "value",
    [random.Random(0).randbytes(10_000).hex(), "a" * 20_000],
    ids=["dump", "one letter"],
)
def test_segmentation_memory_per_character_is_bounded(value):
    tracemalloc.start()
    try:
        segments = find_min_cost_segments(value, RANKS)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert segments[-1].end == len(value) and peak_bytes < 80 * len(value)


def test_scan_reports_finding_kinds_and_offsets(spark):
    long_text = random_text(1, 200_000)
    cases = {
        f'🙂 Token = "{HEX}"': [("assign", 2, 35), ("hex", 11, 35)],
        f"{ACCESS} {ACCESS[:-1]} {HEX[:-1]} {HEX.upper()}": [("access", 0, 20)],
        "API_KEY':'abcdef apikey=aaaaa": [("assign", 0, 16)],
        "secret=token=abcdef": [("assign", 0, 19)],
        "to\u212aen=abcdefgh": [],
        "pwd: k#9Vt!q2Zx, and db://admin:r4$Lm8^w@host": [
            ("guess", 5, 15),
            ("guess", 32, 40),
        ],
        "my passphrase is 'plinth voyage 83 okra'": [("guess", 18, 39)],
        "pwd=changeme pwd=******** pwd=qwertyuiop pwd=${DB_PASS_X9} the secret is your key": [],
        f"{long_text} {HEX}": [("hex", len(long_text) + 1, len(long_text) + 25)],
    }
    rows = collect_sorted_rows(
        SecretScanner().scan(make_documents(spark, [*cases, *EDGE_CASE_TEXTS]))
    )
    actual = [
        [
            (finding["kind"], finding["start"], finding["end"])
            for finding in row["findings"]
        ]
        for row in rows
    ]
    assert actual == [*cases.values(), *[[]] * len(EDGE_CASE_TEXTS)]


def test_redaction_replaces_only_secrets(spark):
    docs = make_documents(
        spark,
        [
            f'token = "{HEX}" and password=abcdef#9Vt!q2Zx or {ACCESS}.',
            "a token",
            *EDGE_CASE_TEXTS,
        ],
    )
    redacted_df = SecretScanner().redact(docs)
    expected = [
        'token = "[SECRET]" and password=[SECRET] or [SECRET].',
        "a token",
        *EDGE_CASE_TEXTS,
    ]
    assert (
        redacted_df.columns == docs.columns
        and [row["text"] for row in collect_sorted_rows(redacted_df)] == expected
    )
    assert not SecretScanner().find(expected[0])


def test_corpus_words_are_not_flagged_as_secrets(spark):
    text = "Das pwd: erforderlich"
    assert SecretScanner().find(text) and not SecretScanner(
        build_word_ranks(make_documents(spark, [text]))
    ).find(text)
