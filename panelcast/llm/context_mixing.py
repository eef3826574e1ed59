"""A bitwise language model using online logistic context mixing (Mahoney 2005).

Each predictor conditions on the last few bytes and the current byte's preceding bits, and estimates the
log odds of the next bit from counts over the whole training corpus. A mixer computes a weighted sum of
these log odds, with weights gated on the bit position and on whether the byte starts a word. An adaptive
probability map (APM) then refines the result. The weights and APM are reset for each text and updated
online, always after a block has been scored, so the result is a valid probability and is independent of
the other texts being scored.

Counts are keyed by the raw context bytes, so there are no hash collisions and the model grows with the
corpus. A context has one *node* for the high nibble of the next byte, and one for the low nibble after
each observed high nibble. A node stores the log odds of a 1 at the 15 branches of a nibble's binary tree.

Texts are normalized by lowercasing ASCII letters, trimming and collapsing whitespace, and appending an end byte.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.arrays import Batches, buffer_results, map_batches
from panelcast.llm.batches import (
    as_text,
    binary_array,
    to_byte_buffer,
    list_array,
    counts_to_offsets,
    run_start_mask,
    struct_array,
    unique_column_name,
    slice_values,
    with_batch_udf,
    with_iterator_udf,
)
from panelcast.llm.lineage import checkpoint_and_release_shuffle
from panelcast.llm.tables import TEXT
from panelcast.llm.words import SPACE, mix64
from panelcast.session import get_broadcast_threshold

# Context length of each predictor in bytes, from 1 to 7.
ORDERS = (2, 3, 5)

# End-of-text marker. This byte never occurs in valid UTF-8.
END_BYTE = b"\xff"
# Number of bytes scored between weight updates.
BLOCK_SIZE = 128
# Log odds are quantized to int8 in steps of 1/16.
ODDS_UNIT = 1 / 16
# The APM is piecewise linear in the mixed log odds between these knots, and constant beyond the last.
KNOTS = (2, 12)

_CONTEXT_BYTES = 7
_TEXTS_PER_BATCH = 40
_COUNT_BATCH_BYTES = 2 * 2**20
_SORT_BATCH_BYTES = 16 * 2**20
_PRIOR_COUNT = 0.4
# Number of counts a task buffers before pre-aggregating them.
_MAX_BUFFERED_COUNTS = 2**22
_NGRAM_COUNT_DTYPE = np.dtype([("gram", "<u8"), ("count", "<i8")])

_BRANCHES_PER_NODE = 15
_NODE_BYTES = 8 + _BRANCHES_PER_NODE
# For each nibble, the branch indices along its path in the binary tree, and the sign of its bit at each branch.
_PATHS = (16 + np.arange(16)[:, None] >> np.arange(4, 0, -1)) - 1
_SIGNS = (2 * (np.arange(16)[:, None] >> np.arange(3, -1, -1) & 1) - 1).astype(np.int8)

_Counts = tuple[np.ndarray, np.ndarray]


class Nodes(NamedTuple):
    """A lookup table for a subset of a model's nodes, sorted by key."""

    keys: np.ndarray
    odds: np.ndarray

    @classmethod
    def of(
        cls, keys: pa.Array | pa.ChunkedArray, odds: pa.Array | pa.ChunkedArray
    ) -> Nodes:
        keys, first_idx = np.unique(keys.to_numpy(), return_index=True)
        return cls(
            keys,
            to_byte_buffer(odds)[0]
            .view(np.int8)
            .reshape(-1, _BRANCHES_PER_NODE)[first_idx],
        )

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matched ``keys`` and the indices of their nodes."""
        positions = np.searchsorted(self.keys, keys)
        matched_idx = (
            np.flatnonzero(self.keys.take(positions, mode="clip") == keys)
            if len(self.keys)
            else positions[:0]
        )
        return matched_idx, positions[matched_idx]


@dataclass(frozen=True)
class ContextMixer:
    """A trained context mixing model that retains every context in its training corpus.

    Attributes:
        table: The ``key``, ``count`` and ``odds`` of every node, kept as a distributed DataFrame.
        nodes: The row count of ``table``.
        frequent: The most frequent nodes, sent to every task. Includes all nodes if they fit the broadcast threshold.
        start_weight: The sum of the initial predictor weights, split in proportion to each predictor's order.
        mixer_rate: The learning rate of the mixer weights.
        map_rate: The learning rate of the adaptive probability map.
    """

    orders: Sequence[int]
    table: DataFrame
    nodes: int
    frequent: Nodes
    start_weight: float = 1.1
    mixer_rate: float = 0.002
    map_rate: float = 0.0002

    @classmethod
    def fit(
        cls, docs: DataFrame, orders: Sequence[int] = ORDERS, text_column: str = TEXT
    ) -> ContextMixer:
        """Fit the model by counting the bytes that follow each context.

        Null texts are treated as empty, and an empty corpus gives even odds. Counts are pre-aggregated per task,
        then summed by shard. The broadcast threshold only affects where a node is looked up, never the scores.
        """
        if not orders or not all(1 <= order <= _CONTEXT_BYTES for order in orders):
            raise ValueError(
                f"A model needs predictors that each see 1 to {_CONTEXT_BYTES} bytes"
            )
        shards = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        count_ngrams = partial(
            _count_ngrams_by_shard, sorted(set(orders), reverse=True), shards
        )
        counts_df = map_batches(
            docs.select(as_text(text_column)),
            count_ngrams,
            "order long, shard long, counts binary",
        )
        nodes_df = counts_df.groupBy("order", "shard").applyInArrow(
            _build_shard_nodes, "key long, count long, odds binary"
        )
        table = checkpoint_and_release_shuffle(nodes_df)
        # Bucket nodes by log count. Each bucket is sent to the tasks in full or not at all.
        bucket = F.floor(8 * F.log2("count"))
        histogram = sorted(table.groupBy(bucket).count().collect(), reverse=True)
        cumulative_nodes = counts_to_offsets([size for _, size in histogram])
        cutoff = np.count_nonzero(
            cumulative_nodes[1:] * _NODE_BYTES
            <= get_broadcast_threshold(docs.sparkSession)
        )
        frequent_df = (
            table
            if cutoff == len(histogram)
            else table.filter(bucket > histogram[cutoff][0])
        )
        return cls(
            orders,
            table,
            int(cumulative_nodes[-1]),
            Nodes.of(*frequent_df.select("key", "odds").toArrow().columns),
        )

    def score(self, docs: DataFrame, text_column: str = TEXT) -> DataFrame:
        """Add ``score``, the log10 probability of the whole text, and ``bits_per_byte`` columns.

        Frequent nodes are looked up locally, and any other nodes that a text needs are fetched with a join.
        Null texts are treated as empty, and an empty text is scored on its end byte. Duplicate rows get equal
        scores. Existing columns are preserved unless an output column has the same name. Empty input returns
        an empty DataFrame.
        """
        scorer = _Scorer(
            self.orders,
            self.frequent,
            self.start_weight,
            self.mixer_rate,
            self.map_rate,
        )
        schema = "score double, bits_per_byte double"
        text = as_text(text_column)
        if len(self.frequent.keys) == self.nodes:
            return with_batch_udf(
                docs, scorer.score, schema, text, size=_SORT_BATCH_BYTES
            )

        id_col = unique_column_name(docs, "row")
        rare_col = unique_column_name(docs, "rare")
        indexed_df = checkpoint_and_release_shuffle(
            docs.withColumn(id_col, F.monotonically_increasing_id())
        )
        texts_df = indexed_df.select(F.col(id_col).alias("row"), text.alias("text"))
        keys_df = with_iterator_udf(
            texts_df, scorer.missing_keys, "keys array<long>", F.col("text")
        )
        rare_df = keys_df.select(
            F.col("row").alias(id_col), F.explode("keys").alias("key")
        ).join(self.table, "key")
        rare_df = rare_df.groupBy(id_col).agg(
            F.collect_list(F.struct("key", "odds")).alias(rare_col)
        )
        joined_df = indexed_df.join(rare_df, id_col, "left")
        return with_batch_udf(
            joined_df,
            scorer.score,
            schema,
            text,
            F.col(rare_col),
            size=_SORT_BATCH_BYTES,
        ).drop(id_col, rare_col)


@dataclass(frozen=True)
class _Scorer:
    """The part of the model that is serialized and sent to the executors for scoring."""

    orders: Sequence[int]
    frequent: Nodes
    start_weight: float
    mixer_rate: float
    map_rate: float

    def missing_keys(
        self, batches: Iterator[list[pa.Array]]
    ) -> Iterator[pa.StructArray]:
        """Return the node keys that each text needs and that are not in ``frequent``."""

        def find_missing_keys(texts: pa.Array) -> pa.StructArray:
            ngrams, ngram_ids, offsets = _index_ngrams(
                _normalize_texts(texts), max(self.orders)
            )
            keys = np.column_stack(
                [keys for keys, _ in _iter_nibble_steps(ngrams, self.orders)]
            )
            is_missing = np.ones(keys.shape, bool)
            for step in range(keys.shape[1]):
                is_missing[self.frequent.find(keys[:, step])[0], step] = False
            has_missing = is_missing.any(axis=1)
            keys_per_text = []
            for start, end in zip(offsets, offsets[1:] - _CONTEXT_BYTES):
                missing_ids = np.unique(
                    ngram_ids[start:end][has_missing[ngram_ids[start:end]]]
                )
                keys_per_text.append(
                    np.unique(keys[missing_ids][is_missing[missing_ids]])
                )
            return struct_array(
                keys=list_array(
                    np.concatenate(keys_per_text),
                    counts_to_offsets(list(map(len, keys_per_text))),
                )
            )

        return buffer_results(find_missing_keys(texts) for (texts,) in batches)

    def score(
        self, texts: pa.Array, rare_nodes: pa.ListArray | None = None
    ) -> pa.StructArray:
        node_tables = (
            [self.frequent]
            if rare_nodes is None
            else [self.frequent, Nodes.of(*rare_nodes.flatten().flatten())]
        )
        ngrams, ngram_ids, offsets = _index_ngrams(
            _normalize_texts(texts), max(self.orders)
        )
        log_odds = _lookup_log_odds(ngrams, self.orders, node_tables)
        nats = np.empty(len(texts))
        is_word_start = ngrams.view(np.uint8)[_CONTEXT_BYTES - 1 :: 8] == SPACE
        for text_idx, blocks in _batch_by_length(ngram_ids, offsets):
            nats[text_idx] = self._code_lengths(
                len(text_idx), blocks, log_odds, is_word_start
            )
        lengths = np.diff(offsets) - _CONTEXT_BYTES
        return struct_array(
            score=-nats / math.log(10), bits_per_byte=nats / math.log(2) / lengths
        )

    def _code_lengths(
        self,
        num_texts: int,
        blocks: Iterator[tuple[np.ndarray, np.ndarray]],
        log_odds: np.ndarray,
        is_word_start: np.ndarray,
    ) -> np.ndarray:
        """Return each text's code length in nats. All log odds are in favour of the observed bit.

        Each text has one weight matrix from (context, bit) to (gate, bit), masked to matching bit positions.
        """
        orders = np.float32(self.orders)
        weight_mask = np.tile(np.eye(8, dtype=np.float32), (len(orders), 2))
        weights = np.tile(
            weight_mask
            * np.repeat(self.start_weight * orders / orders.sum(), 8)[:, None],
            (num_texts, 1, 1),
        )
        slopes = np.tile(np.eye(len(KNOTS), dtype=np.float32)[-1], (num_texts, 1, 1))
        nats = np.zeros(num_texts)
        for ngram_ids, remaining_bytes in blocks:
            num_active = len(remaining_bytes)
            inputs = (
                log_odds.take(ngram_ids, axis=0)
                .reshape(num_active, BLOCK_SIZE, -1)
                .astype(np.float32)
            )
            gates = np.arange(0, 2 * len(ngram_ids), 2) + is_word_start.take(ngram_ids)
            mixed = (
                (inputs @ (ODDS_UNIT * weights[:num_active]))
                .reshape(-1, 8)
                .take(gates, axis=0)
                .reshape(num_active, -1)
            )
            ramps = np.empty((num_active, len(KNOTS), 8 * BLOCK_SIZE), np.float32)
            for i, knot in enumerate(np.float32(KNOTS)):
                mixed.clip(-knot, knot, out=ramps[:, i])
            odds_against = np.exp(-slopes[:num_active] @ ramps).reshape(num_active, -1)
            inverse_prob = 1 + odds_against
            losses = np.log(inverse_prob)
            for text_idx in np.flatnonzero(remaining_bytes < BLOCK_SIZE):
                losses[text_idx, 8 * remaining_bytes[text_idx] :] = 0
            nats[:num_active] += losses.sum(axis=1)

            errors = odds_against / inverse_prob
            gated_errors = np.zeros((num_active, BLOCK_SIZE, 16), np.float32)
            gated_errors.view("V32").put(gates, errors.view("V32"))
            weights[:num_active] += (self.mixer_rate * ODDS_UNIT * weight_mask) * (
                inputs.transpose(0, 2, 1) @ gated_errors
            )
            slopes[:num_active] += self.map_rate * (
                errors[:, None] @ ramps.transpose(0, 2, 1)
            )
            slopes.clip(-4, 4, out=slopes)
        return nats


def _iter_nibble_steps(
    ngrams: np.ndarray, orders: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each n-gram's node key and observed nibble, for every order and nibble position.

    A key packs the context bytes with one more byte that encodes the order and, once known, the high nibble.
    """
    next_byte = ngrams >> 56
    for order in orders:
        context = _truncate_ngrams(ngrams, order) << 8 | 17 * order
        yield context.view(np.int64), (next_byte >> 4).view(np.int64)
        yield (context + 1 + (next_byte >> 4)).view(np.int64), (next_byte & 15).view(
            np.int64
        )


def _lookup_log_odds(
    ngrams: np.ndarray, orders: Sequence[int], node_tables: Sequence[Nodes]
) -> np.ndarray:
    """Return every predictor's log odds for each n-gram's eight observed bits. Unseen contexts get even odds."""
    log_odds = np.zeros((len(ngrams), 2 * len(orders)), np.uint32)
    for step, (keys, nibbles) in enumerate(_iter_nibble_steps(ngrams, orders)):
        for nodes in node_tables:
            key_idx, node_idx = nodes.find(keys)
            branch_idx = _BRANCHES_PER_NODE * node_idx[:, None] + _PATHS.take(
                nibbles[key_idx], axis=0
            )
            log_odds[key_idx, step] = (
                (nodes.odds.take(branch_idx) * _SIGNS.take(nibbles[key_idx], axis=0))
                .view(np.uint32)
                .ravel()
            )
    return log_odds.view(np.int8)


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Normalize case and whitespace, left-pad with spaces as context for the first byte, and append ``END_BYTE``."""
    normalized = pc.replace_substring_regex(
        pc.ascii_trim_whitespace(pc.ascii_lower(texts)), r"[\t-\r ]{2,}|[\t-\r]", " "
    )
    return pc.binary_join_element_wise(
        b" " * _CONTEXT_BYTES, normalized.cast(pa.binary()), END_BYTE, b""
    )


def _pack_ngrams(data: np.ndarray) -> np.ndarray:
    """View each seven-byte context and its next byte as a uint64, with the next byte most significant."""
    return np.ndarray(len(data) - _CONTEXT_BYTES, "<u8", data, strides=(1,))


def _truncate_ngrams(ngrams: np.ndarray, order: int) -> np.ndarray:
    """Zero out all but the last ``order`` context bytes of each n-gram, keeping its next byte."""
    return ngrams & 2**64 - 256 ** (_CONTEXT_BYTES - order)


def _count_distinct_ngrams(texts: pa.Array, order: int) -> _Counts:
    """Return the distinct n-grams of the texts, truncated to ``order``, and their counts."""
    data, offsets = to_byte_buffer(texts)
    ngrams = np.delete(
        _truncate_ngrams(_pack_ngrams(data), order),
        offsets[1:-1, None] - 1 - np.arange(_CONTEXT_BYTES),
    )
    ngrams.sort()
    run_starts = np.flatnonzero(run_start_mask(ngrams))
    return ngrams[run_starts], np.diff(run_starts, append=len(ngrams))


def _index_ngrams(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct truncated n-grams, the n-gram id at each byte (padded by one block), and the text offsets.

    The n-grams are sorted by context so that their nodes are looked up in storage order.
    """
    data, offsets = to_byte_buffer(texts)
    encoded = pc.dictionary_encode(
        _truncate_ngrams(
            _pack_ngrams(np.append(data, np.zeros(BLOCK_SIZE, np.uint8))), order
        )
    )
    ngrams = encoded.dictionary.to_numpy()
    sort_idx = np.argsort(ngrams << 8)
    ngram_ids = np.empty(len(ngrams), np.int32)
    ngram_ids[sort_idx] = np.arange(len(ngrams))
    return ngrams[sort_idx], ngram_ids[encoded.indices.to_numpy()], offsets


def _batch_by_length(
    ngram_ids: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, Iterator]]:
    """Batch texts by length, longest first, and yield each batch's text indices and an iterator over its blocks.

    A block holds the next ``BLOCK_SIZE`` n-gram ids and the remaining byte count of every unfinished text.
    """
    windows = sliding_window_view(ngram_ids, BLOCK_SIZE)
    lengths = np.diff(offsets) - _CONTEXT_BYTES

    def iter_blocks(text_idx: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for start in range(0, lengths[text_idx[0]], BLOCK_SIZE):
            text_idx = text_idx[lengths[text_idx] > start]
            yield windows[offsets[text_idx] + start].ravel(), lengths[text_idx] - start

    for text_idx in np.split(
        np.argsort(-lengths), range(_TEXTS_PER_BATCH, len(lengths), _TEXTS_PER_BATCH)
    ):
        yield text_idx, iter_blocks(text_idx)


def _merge_counts(partial_counts: Sequence[_Counts]) -> _Counts:
    ngrams, counts = map(np.concatenate, zip(*partial_counts))
    sort_idx = np.argsort(ngrams, kind="stable")
    run_starts = np.flatnonzero(run_start_mask(ngrams := ngrams[sort_idx]))
    return ngrams[run_starts], np.add.reduceat(counts[sort_idx], run_starts)


def _pre_aggregate_counts(partial_counts: Iterable[_Counts]) -> Iterator[_Counts]:
    buffer, buffer_size = [], 0
    for chunk in partial_counts:
        buffer.append(chunk)
        buffer_size += len(chunk[0])
        if buffer_size >= _MAX_BUFFERED_COUNTS:
            yield _merge_counts(buffer)
            buffer, buffer_size = [], 0
    if buffer:
        yield _merge_counts(buffer)


def _count_ngrams_by_shard(
    orders: Sequence[int], shards: int, batches: Batches
) -> Batches:
    """Yield packed n-gram counts for each order, sharded by context hash. ``orders`` must be in descending order."""
    slices = (
        batch[0][chunk]
        for batch in batches
        for chunk in slice_values(batch[0], _COUNT_BATCH_BYTES)
    )
    for ngrams, counts in _pre_aggregate_counts(
        _count_distinct_ngrams(_normalize_texts(texts), orders[0]) for texts in slices
    ):
        for order in orders:
            ngrams, counts = _merge_counts([(_truncate_ngrams(ngrams, order), counts)])
            shard_ids = (mix64(ngrams << 8) % shards).astype(np.min_scalar_type(shards))
            sort_idx = np.argsort(shard_ids, kind="stable")
            records = np.empty(len(ngrams), _NGRAM_COUNT_DTYPE)
            records["gram"], records["count"] = ngrams[sort_idx], counts[sort_idx]
            run_starts = np.flatnonzero(
                run_start_mask(shard_ids := shard_ids[sort_idx].astype(np.int64))
            )
            packed = binary_array(records, np.append(run_starts, len(ngrams)))
            yield pa.record_batch(
                {
                    "order": np.full(len(run_starts), order),
                    "shard": shard_ids[run_starts],
                    "counts": packed,
                }
            )


def _build_shard_nodes(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum a shard's n-gram counts and convert them to the log odds at each node's branches."""
    totals = []
    for batch in batches:
        records = to_byte_buffer(batch["counts"])[0].view(_NGRAM_COUNT_DTYPE)
        totals = [_merge_counts([*totals, (records["gram"], records["count"])])]
    ((ngrams, ngram_counts),) = totals
    for keys, nibbles in _iter_nibble_steps(ngrams, [key[0].as_py()]):
        keys, node_idx = np.unique(keys, return_inverse=True)
        counts = np.bincount(
            16 * node_idx + nibbles, ngram_counts, 16 * len(keys)
        ).reshape(-1, 16)
        branch_odds = []
        for num_leaves in (8, 4, 2, 1):
            log_counts = np.log(
                counts.reshape(len(keys), -1, 2, num_leaves).sum(axis=3) + _PRIOR_COUNT
            )
            branch_odds.append(
                np.rint((log_counts[..., 1] - log_counts[..., 0]) / ODDS_UNIT)
                .clip(-127, 127)
                .astype(np.int8)
            )
        log_odds = binary_array(
            np.hstack(branch_odds).ravel(),
            _BRANCHES_PER_NODE * np.arange(len(keys) + 1),
        )
        yield pa.record_batch(
            {
                "key": keys,
                "count": counts.sum(axis=1).astype(np.int64),
                "odds": log_odds,
            }
        )
