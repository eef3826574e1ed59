"""Estimate password strength in bits from its minimum-cost segmentation into patterns (Wheeler 2016)."""

from __future__ import annotations

import heapq
import re
from array import array
from collections.abc import Callable, Iterator, Mapping
from functools import lru_cache
from itertools import groupby, pairwise
from math import inf, log2
from operator import attrgetter
from typing import NamedTuple

# Common passwords and placeholder words, most likely first.
COMMON_WORDS = tuple("""
    password secret token key api changeme example test admin default none null true false your here required
    optional redacted hidden placeholder dummy sample string value user root guest login letmein welcome
    iloveyou monkey dragon master sunshine princess football baseball shadow superman trustno spring summer
    autumn winter hello love
    """.split())

# US keyboard rows, unshifted and shifted. Each row is offset half a key to the right of the one above.
KEYBOARD_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
SHIFTED_KEYBOARD_ROWS = ("!@#$%^&*()_+", "QWERTYUIOP{}", 'ASDFGHJKL:"', "ZXCVBNM<>?")
# Maps common leetspeak characters to the letters they replace.
LEET_SUBSTITUTIONS = str.maketrans("@4310$57!", "aaeiossti")

# Per-segment overhead for choosing one of the five segment kinds.
SEGMENT_BITS = log2(5)
SHORTEST_WORD = 3
LONGEST_WORD = 20
LONGEST_REPEATED_UNIT = 16

_KEY_POSITIONS = {
    key: (row, column)
    for rows in (KEYBOARD_ROWS, SHIFTED_KEYBOARD_ROWS)
    for row, keys in enumerate(rows)
    for column, key in enumerate(keys)
}
_ADJACENT_KEY_OFFSETS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}
_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_MONTH = "(?:0[1-9]|1[0-2])"
_YEAR = "(?:19|20)[0-9]{2}"
_DATE_GUESSES = {re.compile(f"(?=({_YEAR}))"): 200} | {
    re.compile(rf"(?=({first}([-/._]?){second}\2{third}))"): 366 * num_years
    for year, num_years in ((_YEAR, 200), ("[0-9]{2}", 100))
    for first, second, third in (
        (_DAY, _MONTH, year),
        (_MONTH, _DAY, year),
        (year, _MONTH, _DAY),
    )
}


class Segment(NamedTuple):
    """A span of a value and its cost in bits. ``kind`` is ``word``, ``date``, ``repeat``, ``walk`` or ``brute``."""

    kind: str
    start: int
    end: int
    bits: float


def guess_bits(segments: list[Segment]) -> float:
    """Return the total cost of a segmentation, as log2 of the number of guesses required."""
    return sum(segment.bits + SEGMENT_BITS for segment in segments)


def find_min_cost_segments(value: str, ranks: Mapping[str, int]) -> list[Segment]:
    """Return the minimum-cost segmentation in linear time. ``ranks`` maps dictionary words to their 1-based rank."""
    # Dynamic programming state for each prefix length: the minimum cost, and the start and kind of the last segment.
    size = len(value) + 1
    costs = array("d", [inf]) * size
    starts = array("i", [0]) * size
    kinds = [""] * size
    costs[0] = 0.0

    def update_min_cost(kind: str, start: int, end: int, bits: float) -> None:
        if (cost := costs[start] + bits + SEGMENT_BITS) < costs[end]:
            costs[end], starts[end], kinds[end] = cost, start, kind

    patterns = find_pattern_segments(value, ranks)
    pattern = next(patterns, None)
    brute_start = 0
    brute_bits = 0.0
    for i, character in enumerate(value):
        while pattern and pattern.start == i:
            update_min_cost(*pattern)
            pattern = next(patterns, None)
        if costs[i] < costs[brute_start] + brute_bits:
            brute_start, brute_bits = i, 0.0
        brute_bits += character_bits(character)
        update_min_cost("brute", brute_start, i + 1, brute_bits)

    segments, end = [], len(value)
    while end:
        segments.append(
            Segment(
                kinds[end],
                starts[end],
                end,
                costs[end] - costs[starts[end]] - SEGMENT_BITS,
            )
        )
        end = starts[end]
    return segments[::-1]


def character_bits(character: str) -> float:
    """Return a character's brute-force cost over its class: digits, lowercase, mixed case or all printable characters."""
    return log2(
        10
        if character.isdigit()
        else 26 if character.islower() else 52 if character.isupper() else 95
    )


def find_pattern_segments(value: str, ranks: Mapping[str, int]) -> Iterator[Segment]:
    """Lazily yield all dictionary words, dates, maximal repeats and maximal keyboard walks, ordered by start."""

    @lru_cache(maxsize=4096)
    def unit_bits(unit: str) -> float:
        return guess_bits(find_min_cost_segments(unit, ranks))

    periods = range(1, min(LONGEST_REPEATED_UNIT, len(value) // 2) + 1)
    repeats = (_find_repeats(value, period, unit_bits) for period in periods)
    dates = (
        _find_dates(value, pattern, guesses)
        for pattern, guesses in _DATE_GUESSES.items()
    )
    return heapq.merge(
        _words(value, ranks),
        *dates,
        *repeats,
        _find_keyboard_walks(value),
        key=attrgetter("start"),
    )


def _words(value: str, ranks: Mapping[str, int]) -> Iterator[Segment]:
    normalized = "".join(character.lower()[0] for character in value).translate(
        LEET_SUBSTITUTIONS
    )
    for start in range(len(value)):
        for end in range(
            start + SHORTEST_WORD, min(start + LONGEST_WORD, len(value)) + 1
        ):
            if rank := ranks.get(word := normalized[start:end]):
                mismatches = (
                    sum(map(str.__ne__, variant, value[start:end]))
                    for variant in (word, word.upper())
                )
                yield Segment(
                    "word",
                    start,
                    end,
                    log2(rank) + min(next(mismatches), next(mismatches) + 1),
                )


def _find_dates(value: str, pattern: re.Pattern, guesses: int) -> Iterator[Segment]:
    return (
        Segment("date", *match.span(1), log2(guesses))
        for match in pattern.finditer(value)
    )


def _find_repeats(
    value: str, period: int, unit_bits: Callable[[str], float]
) -> Iterator[Segment]:
    for start, length in _find_true_runs(map(str.__eq__, value, value[period:])):
        if (repeat_count := length // period + 1) > 1:
            bits = unit_bits(value[start : start + period]) + log2(repeat_count)
            yield Segment("repeat", start, start + repeat_count * period, bits)


def _key_offsets(keys: str) -> Iterator[tuple[float, float]]:
    positions = (_KEY_POSITIONS.get(key, (inf, inf)) for key in keys)
    return (
        (curr[0] - prev[0], curr[1] - prev[1]) for prev, curr in pairwise(positions)
    )


def _find_keyboard_walks(value: str) -> Iterator[Segment]:
    for start, length in _find_true_runs(
        offset in _ADJACENT_KEY_OFFSETS for offset in _key_offsets(value)
    ):
        if length > 1:
            num_directions = sum(
                1 for _ in groupby(_key_offsets(value[start : start + length + 1]))
            )
            num_shifted = sum(
                any(key in row for row in SHIFTED_KEYBOARD_ROWS)
                for key in value[start : start + length + 1]
            )
            bits = (
                log2(len(_KEY_POSITIONS) / 2 * length)
                + num_directions * log2(len(_ADJACENT_KEY_OFFSETS))
                + min(num_shifted, length + 2 - num_shifted)
            )
            yield Segment("walk", start, start + length + 1, bits)


def _find_true_runs(flags: Iterator[bool]) -> Iterator[tuple[int, int]]:
    """Yield the start and length of each run of consecutive true values."""
    return ((run.start(), len(run[0])) for run in re.finditer(b"\x01+", bytes(flags)))
