"""Detect and remove repeated passages in a corpus using fixed-block anchors.

Each text is split into blocks of half the minimum repeat length, so every repeat contains a full block.

1. Index the blocks and probe the index with a block-sized rolling window at every word position.
   Probes use a short key, because a false positive only adds a little work in the next step.
2. Extend each hit left and right to every full-length window that contains it. Extensions are compared
   by 128-bit fingerprint, so all hits of an anchor are verified together rather than pairwise.
3. Merge the extensions that occur more than once into maximal spans.

Windows are shuffled as packed records, one row per hash bucket, and the bucket count scales with the
corpus size. A key that repeats within an input slice is sent to its bucket only once, so a passage
shared by a third of all texts does not cause skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.arrays import Batches, buffer_results, map_batches
from panelcast.functions.sql import quoted
from panelcast.llm.batches import (
    as_text,
    binary_array,
    to_byte_buffer,
    list_array,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
    struct_array,
    unique_column_name,
    slice_values,
    with_iterator_udf,
)
from panelcast.llm.lineage import checkpoint_and_release_shuffle
from panelcast.llm.tables import DOC_ID, TEXT
from panelcast.llm.words import TokenizedTexts, mix64, rolling_hashes

SPANS_TYPE = "array<struct<start: int, end: int>>"

# Bytes of text per input slice, and the average bytes of text whose windows go to one bucket.
BUCKET_BYTES = 4 * 2**20

# A record's ``place`` field holds its word position shifted left by two, with these flags in the low bits.
_INDEXED, _REPEATED = 1, 2
_PROBE_DTYPE = np.dtype([("key", "<u4", (1,)), ("place", "<u4"), ("id", "<i8")])
_EXTENSION_DTYPE = np.dtype([("key", "<u8", (2,)), ("place", "<u4"), ("id", "<i8")])
_HIT_DTYPE = np.dtype([("position", "<u4"), ("id", "<i8")])
_PACKED_SCHEMA = "bucket long, records binary"


def find_repeated_spans(
    docs: DataFrame, window: int = 35, id_column: str = DOC_ID, text_column: str = TEXT
) -> DataFrame:
    """Return the integer id and ``spans`` of each document with a ``window``-word sequence that also occurs elsewhere.

    Spans are zero-based, end-exclusive word offsets and are maximal: they never overlap or touch. Every
    occurrence counts, including within one document. Words are split on ASCII whitespace and compared exactly.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    texts = docs.select(
        F.col(quoted(id_column)).cast("long").alias("id"),
        as_text(text_column).alias("text"),
    )
    texts = texts.filter("id IS NOT NULL")
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_buckets = max(
        total_bytes // BUCKET_BYTES, docs.sparkSession.sparkContext.defaultParallelism
    )

    block = (window + 1) // 2
    candidate_starts = _find_spans_around_hits(
        texts,
        partial(_build_probe_records, block, window),
        _PROBE_DTYPE,
        num_buckets,
        range(block - window, 1),
    )
    spans = _find_spans_around_hits(
        texts.join(candidate_starts, "id"),
        partial(_build_extension_records, window),
        _EXTENSION_DTYPE,
        num_buckets,
        range(window),
    )
    return spans.toDF(id_column, "spans")


def remove_repeats(
    docs: DataFrame,
    window: int = 35,
    keep_spacing: bool = True,
    id_column: str = DOC_ID,
    text_column: str = TEXT,
) -> DataFrame:
    """Remove repeated passages, adding ``n_words``, ``n_removed``, ``removed_spans`` and ``kept_text`` columns.

    With ``keep_spacing``, each remaining word keeps its original trailing whitespace; otherwise words are
    joined with a single space. Texts are never truncated, and a null text is treated as empty. Duplicate
    rows count as repeats of each other, and rows that share an id have the union of their spans removed.
    Rows with a null id are not searched and have no words removed. Other columns are preserved unless their
    names collide with an output column. Empty input produces an empty result.
    """
    spans_column = unique_column_name(docs, "spans")
    spans = find_repeated_spans(docs, window, id_column, text_column).toDF(
        id_column, spans_column
    )

    def remove_from_batches(
        batches: Iterator[list[pa.Array]],
    ) -> Iterator[pa.StructArray]:
        return buffer_results(
            _remove_spans(texts, removed_spans, keep_spacing)
            for texts, removed_spans in batches
        )

    output_schema = (
        f"n_words long, n_removed long, removed_spans {SPANS_TYPE}, kept_text string"
    )
    inputs = as_text(text_column), F.coalesce(spans_column, F.array().cast(SPANS_TYPE))
    return with_iterator_udf(
        docs.join(spans, id_column, "left"), remove_from_batches, output_schema, *inputs
    ).drop(spans_column)


def _find_spans_around_hits(
    texts: DataFrame,
    build_records: Callable[[pa.RecordBatch], tuple[np.ndarray, list[np.ndarray]]],
    record_dtype: np.dtype,
    num_buckets: int,
    offset_range: range,
) -> DataFrame:
    """Return, per ``id``, the ``spans`` covering ``offset_range`` around each hit.

    A hit is a window that matches another window, where at least one of the two is indexed.
    """

    def partition_records(batches: Batches) -> Batches:
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in slice_values(batch["text"], BUCKET_BYTES)
        ):
            yield _partition_by_key(*build_records(rows), num_buckets)

    def find_hits(bucket: pa.Table) -> pa.Table:
        records = to_byte_buffer(bucket["records"])[0].view(record_dtype)
        order, _, group_sizes, indexed_flags = _group_duplicate_keys(
            list(records["key"].T), records["place"]
        )
        is_hit = records["place"] & _REPEATED > 0
        is_hit[order[np.repeat(indexed_flags > 0, group_sizes)]] = True
        hits = np.empty(is_hit.sum(), _HIT_DTYPE)
        hits["position"], hits["id"] = (
            records["place"][is_hit] >> 2,
            records["id"][is_hit],
        )
        return pa.table(
            _pack_by_bucket(hits, mix64(hits["id"].astype(np.uint64)) % num_buckets)
        )

    def merge_hits(bucket: pa.Table) -> pa.Table:
        return _merge_hits_into_spans(
            to_byte_buffer(bucket["records"])[0].view(_HIT_DTYPE), offset_range
        )

    # Sort so that a retried task sees the same slices and emits the same records to every bucket.
    records = map_batches(
        texts.sortWithinPartitions("id"), partition_records, _PACKED_SCHEMA
    )
    hits = records.groupBy("bucket").applyInArrow(find_hits, _PACKED_SCHEMA)
    return checkpoint_and_release_shuffle(
        hits.groupBy("bucket").applyInArrow(merge_hits, f"id long, spans {SPANS_TYPE}")
    )


def _build_probe_records(
    block: int, window: int, rows: pa.RecordBatch
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return a record and the full hash for each block-sized window. Block-aligned windows are marked as indexed."""
    words = TokenizedTexts.of(rows["text"])
    counts = np.where(words.counts >= window, words.counts - block + 1, 0)
    positions = concat_ranges(0, counts).astype(np.uint32)
    hashes = rolling_hashes(
        words.hashes(), concat_ranges(words.offsets[:-1], counts), block
    )
    records = np.empty(len(hashes), _PROBE_DTYPE)
    records["key"][:, 0], records["id"] = hashes >> 32, np.repeat(
        rows["id"].to_numpy(), counts
    )
    records["place"] = positions << 2 | (positions % block == 0)
    return records, [hashes]


def _build_extension_records(
    window: int, rows: pa.RecordBatch
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return a record and fingerprint for each full-length window starting within a span, all marked as indexed."""
    words = TokenizedTexts.of(rows["text"])
    row_indices, positions = _expand_spans(
        rows["spans"], np.maximum(words.counts - window + 1, 0)
    )
    word_hashes = words.hashes()
    fingerprint_halves = [
        rolling_hashes(
            word_hashes, words.offsets[row_indices] + positions, window, seed
        )
        for seed in (1, 2)
    ]
    records = np.empty(len(positions), _EXTENSION_DTYPE)
    records["key"], records["id"] = (
        np.column_stack(fingerprint_halves),
        rows["id"].to_numpy()[row_indices],
    )
    records["place"] = positions << 2 | _INDEXED
    return records, fingerprint_halves


def _expand_spans(
    spans: pa.ListArray, limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand spans into row indices and word positions, clipping each span to its row's limit."""
    rows = parent_indices(spans.value_lengths().to_numpy())
    starts, ends = (
        np.clip(bound.to_numpy(), 0, limits[rows])
        for bound in spans.flatten().flatten()
    )
    return np.repeat(rows, ends - starts), concat_ranges(starts, ends - starts)


def _group_duplicate_keys(
    keys: list[np.ndarray], flagged_positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices of duplicate-key records, grouped by key, and each group's offset, size and indexed flag."""
    order = np.argsort(keys[0])
    is_first = run_start_mask(keys[0][order])
    if any((run_start_mask(key[order]) > is_first).any() for key in keys[1:]):
        order = np.lexsort(keys)
        is_first = run_start_mask(*(key[order] for key in keys))
    is_duplicate = ~(is_first & np.append(is_first[1:], True))
    order, group_starts = order[is_duplicate], np.flatnonzero(is_first[is_duplicate])
    return (
        order,
        group_starts,
        np.diff(group_starts, append=len(order)),
        np.maximum.reduceat(flagged_positions[order] & _INDEXED, group_starts),
    )


def _partition_by_key(
    records: np.ndarray, hashes: list[np.ndarray], num_buckets: int
) -> pa.RecordBatch:
    """Pack one record per key into that key's bucket. Its duplicates are already hits, so they can go to any bucket."""
    order, group_starts, _, indexed_flags = _group_duplicate_keys(
        hashes, records["place"]
    )
    records["place"][order] |= _REPEATED
    records["place"][order[group_starts]] |= indexed_flags
    partition_hashes = hashes[0].copy()
    duplicate_indices = np.delete(order, group_starts)
    partition_hashes[duplicate_indices] = mix64(
        records["id"][duplicate_indices].astype(np.uint64)
    )
    return _pack_by_bucket(records, partition_hashes % num_buckets)


def _pack_by_bucket(records: np.ndarray, bucket_ids: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    bucket_starts = np.flatnonzero(run_start_mask(bucket_ids[order]))
    packed = binary_array(records.take(order), np.append(bucket_starts, len(order)))
    return pa.record_batch(
        {"bucket": bucket_ids[order[bucket_starts]].astype(np.int64), "records": packed}
    )


def _merge_hits_into_spans(hits: np.ndarray, offset_range: range) -> pa.Table:
    """Expand each hit by ``offset_range`` and merge the intervals into maximal spans per document."""
    ids, doc_indices = np.unique(hits["id"], return_inverse=True)
    packed_positions = np.sort(doc_indices << 32 | hits["position"])
    is_first = np.append(True, np.diff(packed_positions) > len(offset_range))
    first_hits = packed_positions[is_first]
    last_hits = packed_positions[np.roll(is_first, -1)]
    spans = struct_array(
        start=first_hits.astype(np.int32) + offset_range.start,
        end=last_hits.astype(np.int32) + offset_range.stop,
    )
    return pa.table(
        {
            "id": ids,
            "spans": list_array(
                spans, counts_to_offsets(np.bincount(first_hits >> 32))
            ),
        }
    )


def _remove_spans(
    texts: pa.Array, spans: pa.ListArray, keep_spacing: bool
) -> pa.StructArray:
    words = TokenizedTexts.of(texts)
    rows, positions = _expand_spans(spans, words.counts)
    keep_mask = np.ones(len(words.starts), bool)
    keep_mask[words.offsets[rows] + positions] = False
    removed_counts = np.bincount(rows, minlength=len(texts))
    kept_words = (words.with_spacing() if keep_spacing else words).strings(keep_mask)
    kept_text = pc.binary_join(
        list_array(kept_words, counts_to_offsets(words.counts - removed_counts)),
        "" if keep_spacing else " ",
    )
    return struct_array(
        n_words=words.counts,
        n_removed=removed_counts,
        removed_spans=spans,
        kept_text=kept_text,
    )
