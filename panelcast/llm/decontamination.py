"""Detect benchmark contamination in a corpus using SimHash over windows sized for each benchmark item.

A truncated or edited copy can only reach the similarity threshold if it preserves a contiguous run of the
item's words. Window size and stride are chosen so that every such run contains a full indexed window, so there
are no false negatives. Every document window of those sizes is fingerprinted, and the Hamming index returns
all items within the radius. All item-length spans around a candidate are then verified by weighted shingle
overlap.

The corpus is never shuffled. The benchmark is sent to the executors in bounded chunks, with one corpus scan each.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.sql import quoted
from panelcast.llm.batches import (
    as_text,
    concat_ranges,
    run_start_mask,
    struct_array,
    with_batch_udf,
    with_iterator_udf,
)
from panelcast.llm.simhash import (
    MAX_WORD_WEIGHT,
    HammingIndex,
    window_fingerprints,
    window_size,
)
from panelcast.llm.tables import DOC_ID, ITEM_ID, TEXT
from panelcast.llm.words import SPACE, TokenizedTexts
from panelcast.operators.joins import join_staged
from panelcast.operators.staging import checkpoint, stage

_MATCHES_SCHEMA = f"matches array<struct<{ITEM_ID}: long, start: long, end: long, similarity: double>>"
_MATCH_TYPE = pa.struct(
    {
        ITEM_ID: pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "similarity": pa.float64(),
    }
)
# One byte of item text uses about as much task memory as this many index entries.
_KEYS_PER_BYTE = 8
# Windows of this size rarely match by chance. Longer ones would need a smaller stride and inflate the index.
_SELECTIVE_WORDS = 8
# Translation table that maps word separator bytes to spaces.
_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else SPACE for byte in range(256)
)


@dataclass(frozen=True)
class MatchConfig:
    """Configuration for matching benchmark items against documents.

    Attributes:
        shingle_words: Number of words per shingle. Shorter items are indistinguishable from ordinary text and never match.
        threshold: Minimum fraction of an item's shingle weight that a span must contain. Shingles are weighted
            by byte length, so runs of short, common words contribute little.
        radius: Maximum Hamming distance between the 64-bit fingerprints of a candidate and an item. Every leak
            has a window at distance 0, so the radius does not affect which leaks are found.
        index_keys: Maximum number of index entries per benchmark chunk, excluding those of its last item. A
            smaller radius fits more items into a chunk.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    radius: int = 8
    index_keys: int = 2**25

    def intact_run(self, item_words: list[bytes]) -> int:
        """Return the minimum number of consecutive item words in any span that reaches the threshold.

        Such a span matches at least as many shingles as it would need if it matched the highest-weight ones.
        Its remaining positions bound the number of gaps between runs: each gap costs the shingles that cross
        it, minus the words that two runs can share, which must be repeated in the item. The longest run
        contains at least the average number of matched shingles per run.
        """
        size = self.shingle_words
        cum_weights = list(
            accumulate(
                sorted(map(len, set(_build_shingles(item_words, size))), reverse=True)
            )
        )
        min_shingles = 1 + sum(
            weight / cum_weights[-1] < self.threshold for weight in cum_weights[:-1]
        )
        min_gap = next(
            (
                size - n
                for n in range(1, size)
                if len(set(_build_shingles(item_words, n))) > len(item_words) - n
            ),
            0,
        )
        max_runs = (
            1 + (len(item_words) - size + 1 - min_shingles) // min_gap
            if min_gap
            else min_shingles
        )
        return -(-min_shingles // max_runs) + size - 1

    def windows(
        self, items: TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the size, stride and count of each item's indexed windows. Items that are too short have none."""
        sizes, strides, counts = np.zeros((3, len(items.counts)), int)
        for item_idx in np.flatnonzero(items.counts >= self.shingle_words):
            run_length = self.intact_run(
                item_words := _extract_word_bytes(
                    items, *items.offsets[item_idx : item_idx + 2]
                )
            )
            sizes[item_idx] = size = window_size(min(run_length, _SELECTIVE_WORDS))
            strides[item_idx] = stride = run_length - size + 1
            counts[item_idx] = (len(item_words) - size + 1) // stride
        return sizes, strides, counts


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    id_column: str = DOC_ID,
    text_column: str = TEXT,
) -> DataFrame:
    """Return one row per document row and matched item: the id, ``item_id``, ``start``, ``end`` and ``similarity``.

    The benchmark must have an integer ``item_id`` and a ``text`` column. Words are case-insensitive runs of
    letters and digits. The span, in word offsets, is the window most similar to the item; ties go to the earliest.
    Texts are searched in full regardless of length; null or empty texts and items never match. Items that share
    an id are treated as one, and null is a valid id. Other columns are ignored. The result is empty if either
    input is empty.
    """
    texts = docs.select(
        F.col(quoted(id_column)).alias("id"), as_text(text_column).alias("text")
    )
    leak_dfs = []
    for items in _chunk_benchmark(benchmark, matching):
        matches_df = with_iterator_udf(
            texts,
            partial(_match_batches, items, matching),
            _MATCHES_SCHEMA,
            F.col("text"),
        )
        leak_dfs.append(
            checkpoint(
                matches_df.select(F.col("id").alias(id_column), F.inline("matches"))
            )
        )
    return reduce(DataFrame.union, leak_dfs)


def build_leak_report(
    docs: DataFrame, leaks: DataFrame, id_column: str = DOC_ID
) -> DataFrame:
    """Return the id, ``contaminated`` flag, matched item count and best match for each row of ``docs``."""
    best_match = F.max_by(
        F.struct(ITEM_ID, "start", "end", "similarity"),
        F.struct("similarity", F.bitwise_not(ITEM_ID)),
    )
    summary = leaks.groupBy(quoted(id_column)).agg(
        F.count_distinct(F.struct(ITEM_ID)).alias("n"), best_match.alias("best")
    )
    report = join_staged(docs.select(quoted(id_column)), stage(summary), [id_column])
    return report.selectExpr(
        quoted(id_column),
        "n IS NOT NULL AS contaminated",
        "coalesce(n, 0) AS n_items",
        "best.*",
    )


def drop_contaminated(
    docs: DataFrame, leaks: DataFrame, id_column: str = DOC_ID
) -> DataFrame:
    """Return the rows of ``docs`` whose id is not in ``leaks``, preserving all columns."""
    return join_staged(
        docs,
        stage(leaks.select(quoted(id_column)).distinct()),
        [id_column],
        "left_anti",
    )


def _chunk_benchmark(
    benchmark: DataFrame, matching: MatchConfig
) -> Iterator[list[tuple[int | None, str]]]:
    """Yield the benchmark items in one or more chunks, bounded by the estimated index size of their items."""

    def estimate_index_size(texts: pa.Array) -> pa.StructArray:
        num_keys = matching.windows(_tokenize_alphanumeric(texts))[
            -1
        ] * HammingIndex.keys_per_fingerprint(matching.radius)
        return struct_array(
            keys=num_keys
            + _KEYS_PER_BYTE * (pc.binary_length(texts).to_numpy().astype(np.int64) + 1)
        )

    items = benchmark.select(F.col(ITEM_ID).cast("long"), as_text(TEXT).alias(TEXT))
    chunk, chunk_keys = [], 0
    for item_id, text, num_keys in with_batch_udf(
        items, estimate_index_size, "keys long", F.col(TEXT)
    ).toLocalIterator():
        if chunk_keys >= matching.index_keys:
            yield chunk
            chunk, chunk_keys = [], 0
        chunk.append((item_id, text))
        chunk_keys += num_keys
    yield chunk


def _match_batches(
    items: list[tuple], matching: MatchConfig, parts: Iterator[list[pa.Array]]
) -> Iterator[pa.StructArray]:
    index = _ItemIndex(items, matching)
    for (texts,) in parts:
        yield struct_array(
            matches=pa.array(index.matches(texts), pa.list_(_MATCH_TYPE))
        )


class _ItemIndex:
    """Search index over one benchmark chunk, with one Hamming index per window size."""

    def __init__(self, items: list[tuple], matching: MatchConfig) -> None:
        self._matching = matching
        self._ids = [item_id for item_id, _ in items]
        self._words = words = _tokenize_alphanumeric(
            pa.array([text for _, text in items], pa.string())
        )
        sizes, strides, counts = matching.windows(words)
        self._items, self._indexes = {}, {}
        for size, fingerprints in _compute_fingerprints(
            words, set(sizes.tolist()) - {0}
        ).items():
            items = np.repeat(np.flatnonzero(sizes == size), counts[sizes == size])
            fingerprints = fingerprints[
                words.offsets[items]
                + strides[items] * concat_ranges(1, counts[sizes == size])
                - 1
            ]
            order = np.lexsort([fingerprints, items])
            distinct = order[run_start_mask(items[order], fingerprints[order])]
            self._items[size], self._indexes[size] = items[distinct], HammingIndex(
                fingerprints[distinct], matching.radius
            )

    def matches(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the best verified span of every item found in each text."""
        words = _tokenize_alphanumeric(texts)
        best_matches = [{} for _ in range(len(texts))]
        size = self._matching.shingle_words
        for item_idx, regions in groupby(
            sorted(self._candidates(words)), itemgetter(0)
        ):
            item_words = _extract_word_bytes(
                self._words, *self._words.offsets[item_idx : item_idx + 2]
            )
            item_id = self._ids[item_idx]
            item_shingles = set(_build_shingles(item_words, size))
            total_weight = sum(map(len, item_shingles))
            for _, text_idx, start, end in regions:
                shingles = _build_shingles(_extract_word_bytes(words, start, end), size)
                if (
                    sum(map(len, item_shingles.intersection(shingles))) / total_weight
                    < self._matching.threshold
                ):
                    continue
                length = min(len(item_words), end - start)
                offset, weight = _find_max_weight_span(
                    shingles, item_shingles, length - size + 1
                )
                start = start + offset - words.offsets[text_idx]
                similarity = weight / total_weight
                _, best_start, _, best_similarity = best_matches[text_idx].get(
                    item_id, (None, 0, 0, 0)
                )
                if similarity >= self._matching.threshold and (similarity, -start) > (
                    best_similarity,
                    -best_start,
                ):
                    best_matches[text_idx][item_id] = (
                        item_id,
                        start,
                        start + length,
                        similarity,
                    )
        return [list(text_matches.values()) for text_matches in best_matches]

    def _candidates(self, words: TokenizedTexts) -> Iterator[list[int]]:
        """Yield the item index, text index, start and end of each candidate region.

        A region merges the overlapping item-length spans that contain a window within the item's Hamming radius.
        """
        for size, fingerprints in _compute_fingerprints(
            words, self._indexes.keys()
        ).items():
            windows, entries = self._indexes[size].search(fingerprints)
            items = self._items[size][entries]
            texts = np.searchsorted(words.offsets, windows, "right") - 1
            hits = np.column_stack([items, texts, windows])[
                windows + size <= words.offsets[texts + 1]
            ]
            items, texts, windows = hits[np.argsort(hits[:, 0], kind="stable")].T
            starts = np.maximum(
                windows + size - self._words.counts[items], words.offsets[texts]
            )
            ends = np.minimum(
                windows + self._words.counts[items], words.offsets[texts + 1]
            )
            is_start = run_start_mask(items, texts) | (starts >= np.roll(ends, 1))
            yield from np.column_stack(
                [
                    items[is_start],
                    texts[is_start],
                    starts[is_start],
                    ends[np.roll(is_start, -1)],
                ]
            ).tolist()


def _find_max_weight_span(
    shingles: list[bytes], item_shingles: set[bytes], size: int
) -> tuple[int, int]:
    """Return the start and weight of the first window of ``size`` shingles with the highest matched weight."""
    window_counts, weight, best = Counter(), 0, (0, 0)
    for i, incoming in enumerate(shingles):
        if i >= size and (outgoing := shingles[i - size]) in item_shingles:
            window_counts[outgoing] -= 1
            weight -= len(outgoing) * (window_counts[outgoing] == 0)
        if incoming in item_shingles:
            window_counts[incoming] += 1
            weight += len(incoming) * (window_counts[incoming] == 1)
        if weight > best[1]:
            best = max(i - size + 1, 0), weight
    return best


def _build_shingles(tokens: list[bytes], size: int) -> list[bytes]:
    return list(map(b" ".join, zip(*(tokens[offset:] for offset in range(size)))))


def _extract_word_bytes(words: TokenizedTexts, start: int, end: int) -> list[bytes]:
    return (
        words.data[words.starts[start] : words.ends[end - 1]]
        .tobytes()
        .translate(_PUNCTUATION_TO_SPACE)
        .split()
    )


def _tokenize_alphanumeric(texts: pa.Array) -> TokenizedTexts:
    """Tokenize into lowercase runs of letters and digits. Sharp s is folded to ss to match its uppercase form."""
    casefolded = pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
    return TokenizedTexts.of(
        pc.replace_substring_regex(casefolded, r"[^\x00-\x7f\pL\pM\pN]", " "),
        _is_not_ascii_punctuation,
    )


def _is_not_ascii_punctuation(data: np.ndarray) -> np.ndarray:
    return (data - ord("a") < 26) | (data - ord("0") < 10) | (data > 0x7F)


def _compute_fingerprints(
    words: TokenizedTexts, sizes: set[int]
) -> dict[int, np.ndarray]:
    """Compute the SimHash fingerprints for each window size.

    Short words get the lowest weight because they are common and would make all windows in a language look similar.
    """
    weights = np.minimum((words.ends - words.starts + 2) // 3, MAX_WORD_WEIGHT).astype(
        np.int8
    )
    return window_fingerprints(words.hashes(), weights, sizes)
