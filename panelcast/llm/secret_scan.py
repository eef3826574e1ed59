"""Detect secrets in text using three fixed patterns and a guess-cost check on values in credential contexts.

The fixed patterns cannot accept arbitrary values without flagging ``password: required`` and ``pwd=********``.
Broader contexts are therefore matched separately, and a value is reported if its minimum-cost segmentation
into words, dates, repeats, keyboard walks and brute-force spans still takes many guesses. The scan needs no
shuffle, and Python only processes the few texts in which a native regex prefilter finds a keyword or a long key.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import chain, islice
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from panelcast.functions.arrays import buffer_results
from panelcast.functions.sql import quoted
from panelcast.llm.batches import (
    as_text,
    struct_array,
    unique_column_name,
    with_batch_udf,
    with_iterator_udf,
)
from panelcast.llm.guess_cost import COMMON_WORDS, find_min_cost_segments, guess_bits
from panelcast.llm.tables import TEXT
from panelcast.llm.unigram import WordCounts

_ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
# Fixed patterns by kind, each with the minimum length of its last capture group (the secret itself).
PATTERNS = {
    "assign": (re.compile(_ASSIGNMENT_PATTERN), 6),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"([0-9a-f]{24,})"), 24),
}
HARD_TO_GUESS = "guess"
KINDS = (*PATTERNS, HARD_TO_GUESS)

# Credential contexts: after a keyword, in a command-line option, in a bearer header and in a URL.
_KEYWORD_PATTERN = r"pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?|(?:api|access|auth|private|secret)[_ -]?key"
_VALUE_PATTERN = r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"']*[^\s"'.,;]))"""
_PREFIX_PATTERN = rf"""(?:{_KEYWORD_PATTERN})["']?(?:[ \t]*(?:=>|:=|[:=])| is\b:?)|--password |\bbearer """
_CONTEXT_PATTERNS = (
    re.compile(rf"(?ai)(?:{_PREFIX_PATTERN})[ \t]*{_VALUE_PATTERN}"),
    re.compile(r"://[^\s:/@]*:([^\s/@]+)@"),
)
_PLACEHOLDER_PATTERN = re.compile(r"\$?[<{\[(].*[>}\])]")
_PREFILTER_PATTERN = (
    rf"(?i:{_KEYWORD_PATTERN}|bearer )|://[^\s:/@]*:|AKIA[A-Z0-9]{{16}}|[0-9a-f]{{24}}"
)
_FINDINGS_TYPE = "array<struct<kind: string, start: long, end: long, secret_start: long, bits: double, segments: string>>"


class Finding(NamedTuple):
    """A detected secret, located by end-exclusive code point offsets.

    Attributes:
        secret_start: Start offset of the secret itself. An ``assign`` span starts earlier, at its keyword.
        bits: The secret's guess cost in bits.
        segments: Segment kinds of the minimum-cost segmentation, joined with ``+``.
    """

    kind: str
    start: int
    end: int
    secret_start: int
    bits: float
    segments: str


def ranked(words: Iterable[str] = ()) -> dict[str, int]:
    """Return 1-based ranks for the common passwords followed by the given words."""
    return {
        word: rank
        for rank, word in enumerate(dict.fromkeys(chain(COMMON_WORDS, words)), 1)
    }


def build_word_ranks(
    docs: DataFrame, words: int = 30_000, text_column: str = TEXT
) -> dict[str, int]:
    """Build ranks that include the corpus's most frequent words, so prose in its languages has a low guess cost."""
    frequent_words = WordCounts.of(docs, text_column=text_column).frequent["word"]
    return ranked(
        islice(filter(str.isalpha, (word.as_py() for word in frequent_words)), words)
    )


@dataclass(frozen=True)
class SecretScanner:
    """Finds and redacts secrets.

    Texts are scanned in full regardless of length, and null or empty texts have no findings. Each row is
    processed independently, including duplicates. Other columns are preserved unless their names collide
    with an output column. Empty input produces an empty result.

    Attributes:
        ranks: Dictionary words mapped to their 1-based guess rank.
        least_bits: Minimum guess cost for a value in a credential context to be reported as a secret.
    """

    ranks: Mapping[str, int] = field(default_factory=ranked)
    least_bits: float = 20.0

    def scan(self, docs: DataFrame, text_column: str = TEXT) -> DataFrame:
        """Add a ``findings`` array column, sorted by start offset and then by kind in ``KINDS`` order."""
        arrow_type = to_arrow_type(DataType.fromDDL(_FINDINGS_TYPE))

        def scan_batch(texts: pa.Array) -> pa.StructArray:
            return struct_array(
                findings=pa.array(
                    [
                        self.find(text) if text else []
                        for text in _prefilter_texts(texts)
                    ],
                    arrow_type,
                )
            )

        return with_batch_udf(
            docs, scan_batch, f"findings {_FINDINGS_TYPE}", as_text(text_column)
        )

    def redact(
        self, docs: DataFrame, mark: str = "[SECRET]", text_column: str = TEXT
    ) -> DataFrame:
        """Replace each secret in the text column with ``mark``. Overlapping secrets get a single replacement."""

        def redact_text(text: str) -> str:
            pieces, cursor = [], 0
            for start, end in sorted(
                (finding.secret_start, finding.end) for finding in self.find(text)
            ):
                if start >= cursor:
                    pieces += text[cursor:start], mark
                cursor = max(cursor, end)
            return "".join(pieces) + text[cursor:]

        def redact_batches(
            batches: Iterator[list[pa.Array]],
        ) -> Iterator[pa.StructArray]:
            redacted_batches = (
                [text and redact_text(text) for text in _prefilter_texts(texts)]
                for (texts,) in batches
            )
            return buffer_results(
                struct_array(**{redacted_column: pa.array(texts, pa.string())})
                for texts in redacted_batches
            )

        redacted_column = unique_column_name(docs, "redacted")
        scanned = with_iterator_udf(
            docs, redact_batches, f"{redacted_column} string", as_text(text_column)
        )
        return scanned.withColumn(
            text_column, F.coalesce(redacted_column, quoted(text_column))
        ).drop(redacted_column)

    def find(self, text: str) -> list[Finding]:
        """Return fixed-pattern matches (leftmost, non-overlapping per kind) and the hard-to-guess values they miss."""
        findings = [
            self._finding(kind, match.start(), match)
            for kind, (pattern, min_length) in PATTERNS.items()
            for match in pattern.finditer(text)
            if len(match[match.lastindex]) >= min_length
        ]
        matched_spans = {(finding.secret_start, finding.end) for finding in findings}
        for match in chain.from_iterable(
            pattern.finditer(text) for pattern in _CONTEXT_PATTERNS
        ):
            start, end = match.span(match.lastindex)
            if (start, end) not in matched_spans and not _PLACEHOLDER_PATTERN.fullmatch(
                text, start, end
            ):
                if (
                    finding := self._finding(HARD_TO_GUESS, start, match)
                ).bits >= self.least_bits:
                    findings.append(finding)
        return sorted(
            findings, key=lambda finding: (finding.start, KINDS.index(finding.kind))
        )

    def _finding(self, kind: str, start: int, match: re.Match) -> Finding:
        segments = find_min_cost_segments(match[match.lastindex], self.ranks)
        secret_start, end = match.span(match.lastindex)
        return Finding(
            kind,
            start,
            end,
            secret_start,
            guess_bits(segments),
            "+".join(segment.kind for segment in segments),
        )


def _prefilter_texts(texts: pa.Array) -> list[str | None]:
    """Convert texts to Python strings, substituting None for those that cannot contain a secret."""
    candidate_mask = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_numpy(
        zero_copy_only=False
    )
    return [
        texts[i].as_py() if is_candidate else None
        for i, is_candidate in enumerate(candidate_mask)
    ]
