"""Byte-level BPE encoding and decoding, implemented as DuckDB queries within each partition.

Texts are pre-tokenized into words with a regex. Each word not yet in the partition's cache is expanded to
one row per byte, and a recursive query merges its leftmost lowest-rank pair until no pair is in the merge
table. Decoding joins token ids to their bytes and concatenates them in order. Neither requires a shuffle.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections import defaultdict
from collections.abc import Iterator, Mapping
from contextlib import closing
from dataclasses import dataclass
from functools import partial
from itertools import count, islice
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.arrays import buffer_results
from panelcast.functions.sql import quoted
from panelcast.llm.batches import (
    as_text,
    binary_array,
    to_byte_buffer,
    list_array,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    slice_by_size,
    struct_array,
    slice_values,
    with_iterator_udf,
)
from panelcast.llm.tables import TEXT

# Pre-tokenization regex for the 50k vocabularies, and the default ranks file.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
RANKS_FILE = "byte_bpe_50k.tiktoken"

# Each row is a token with its byte range [start, stop), indexed across all words, and the id of the next token.
# A pair's priority packs its rank, start and left token length into one integer. Merging the best pair drops its
# left row, turns its right row into the merged token and updates the preceding row's next token.
# A word is done when it has no mergeable pair.
MERGED_TOKENS_SQL = """
WITH RECURSIVE tokens(word, start, stop, token, following, done) AS (
    SELECT word, start, start + 1, token, following, false FROM single_bytes
    UNION ALL (
        WITH lowest AS (
            SELECT word, min((rank::BIGINT << 40) + (start::BIGINT << 16) + stop - start) AS priority
            FROM tokens JOIN merges ON pair = (token::BIGINT << 32) + following
            GROUP BY word
        ), best AS (
            SELECT word, (priority >> 40)::INT AS rank, (priority >> 16 & 16777215)::INT AS start,
                   start + (priority & 65535)::INT AS middle
            FROM lowest
        )
        SELECT t.word, if(t.start = middle, best.start, t.start), stop, if(t.start = middle, rank, token),
               if(stop = best.start, rank, following), rank IS NULL
        FROM tokens t LEFT JOIN best ON best.word = t.word
        WHERE NOT done AND t.start IS DISTINCT FROM best.start
    )
)
SELECT word, token FROM tokens WHERE done ORDER BY start
"""

# Relies on single-threaded aggregation preserving the sort order, which is twice as fast as sorting within each group.
DECODED_BYTES_SQL = """
SELECT unhex(string_agg(hex, '')) AS bytes
FROM (SELECT run, hex FROM token_positions JOIN vocabulary USING (token) ORDER BY run, position)
GROUP BY run ORDER BY run
"""

# The recursive query scans all of a word's rows once per merge, which is quadratic in the word's length.
# Words with more bytes than this are merged by the same rule using a priority queue.
MAX_RECURSIVE_WORD_LENGTH = 1024
REMEMBERED_WORDS = 400_000
_ENCODE_BATCH_BYTES = 4 * 2**20
_ROWS_PER_QUERY = 2**18
_TOKENS_PER_RUN = 2**12


@dataclass(frozen=True)
class Vocabulary:
    """The vocabulary and merge table of a byte-level BPE tokenizer.

    Attributes:
        tokens: Each token's ``bytes`` and its id, ``token``, which is also its rank.
        merges: Maps each ``pair`` of ids whose concatenated bytes form a token to that token's ``rank``.
        pattern: Pre-tokenization regex that splits a text into independently encoded words.
    """

    tokens: pa.Table
    merges: pa.Table
    pattern: str

    @classmethod
    def of(cls, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Build a vocabulary from a token-to-rank mapping, which must include all 256 single-byte tokens."""
        if (
            any(bytes([value]) not in ranks for value in range(256))
            or max(ranks.values()) >= 2**23
        ):
            raise ValueError(
                "A vocabulary needs a token for each of the 256 bytes, and ranks below 2**23"
            )
        splits = (
            (token[:i], token[i:], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
        )
        merges = {
            (ranks[a] << 32) + ranks[b]: rank
            for a, b, rank in splits
            if a in ranks and b in ranks
        }
        return cls(
            pa.table(
                {"bytes": list(ranks), "token": pa.array(ranks.values(), pa.int32())}
            ),
            pa.table(
                {
                    "pair": pa.array(merges.keys(), pa.int64()),
                    "rank": pa.array(merges.values(), pa.int32()),
                }
            ),
            pattern,
        )

    @classmethod
    def load(cls, path: str | None = None, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a ``.tiktoken`` file, by default ``RANKS_FILE`` in the ``$TOKENIZER_DIR`` directory."""
        fields = (
            Path(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
            .read_bytes()
            .split()
        )
        return cls.of(
            dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]))),
            pattern,
        )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    packed: bool = False,
    decode_again: bool = False,
    text_column: str = TEXT,
) -> DataFrame:
    """Add ``n_tokens`` and ``token_ids`` columns, matching tiktoken's encoding without special tokens.

    The ids are an array or, if ``packed``, a binary value of little-endian unsigned 32-bit integers.
    ``decode_again`` also adds ``decoded``, the round-tripped bytes, in the same pass.

    Texts are never truncated, and a null or empty text has no tokens. Rows are encoded independently,
    including duplicates. Existing columns are preserved unless an output column has the same name.
    Empty input returns an empty DataFrame.
    """

    def encode_batch(codec: _Codec, texts: pa.Array) -> pa.StructArray:
        ids, offsets = codec.encode(texts)
        token_ids = (
            binary_array(ids.astype("<u4"), offsets)
            if packed
            else list_array(ids, offsets)
        )
        decoded = {"decoded": codec.decode(ids, offsets)} if decode_again else {}
        return struct_array(n_tokens=np.diff(offsets), token_ids=token_ids, **decoded)

    def encode_partition(batches: Iterator[list[pa.Array]]) -> Iterator[pa.StructArray]:
        with closing(_Codec(vocabulary)) as codec:
            yield from buffer_results(
                encode_batch(codec, texts) for (texts,) in batches
            )

    schema = (
        f"n_tokens long, token_ids {'binary' if packed else 'array<int>'}"
        + ", decoded binary" * decode_again
    )
    return with_iterator_udf(
        docs, encode_partition, schema, as_text(text_column), size=_ENCODE_BATCH_BYTES
    )


def decode(
    encoded_df: DataFrame, vocabulary: Vocabulary, ids_column: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded`` column with the bytes of each row's token ids.

    An empty array decodes to empty bytes. A null array, or one with a null or unknown id, decodes to null.
    Rows and existing columns are handled as in ``encode``.
    """

    def decode_batch(codec: _Codec, id_lists: pa.ListArray) -> pa.StructArray:
        ids = id_lists.flatten()
        counts = id_lists.value_lengths().fill_null(0).to_numpy()
        is_known = pc.is_in(ids, vocabulary.tokens["token"]).to_numpy(
            zero_copy_only=False
        )
        known_counts = np.bincount(
            parent_indices(counts)[is_known], minlength=len(id_lists)
        )
        decoded = codec.decode(
            ids.filter(is_known).to_numpy(), counts_to_offsets(known_counts)
        )
        return struct_array(
            decoded=pc.if_else(
                pc.and_(id_lists.is_valid(), known_counts == counts), decoded, None
            )
        )

    def decode_partition(batches: Iterator[list[pa.Array]]) -> Iterator[pa.StructArray]:
        with closing(_Codec(vocabulary)) as codec:
            yield from buffer_results(
                decode_batch(codec, id_lists) for (id_lists,) in batches
            )

    ids = F.col(quoted(ids_column)).try_cast("array<int>")
    return with_iterator_udf(encoded_df, decode_partition, "decoded binary", ids)


class _Codec:
    """Per-partition encoder and decoder, backed by an in-memory DuckDB database and a cache of encoded words."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._split = partial(
            regex.compile(vocabulary.pattern).findall, concurrent=False
        )
        self._byte_tokens = self._whole_tokens(
            pa.array([bytes([value]) for value in range(256)])
        )
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._database.from_arrow(vocabulary.merges).create("merges")
        self._database.from_arrow(vocabulary.tokens).project(
            "token, hex(bytes) AS hex"
        ).create("vocabulary")
        self._forget_words()

    def close(self) -> None:
        self._database.close()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and each text's offset into them."""
        if len(self._numbers) > REMEMBERED_WORDS:
            self._forget_words()
        get_word_id = self._numbers.__getitem__
        word_ids = [
            np.fromiter(map(get_word_id, self._split(text)), np.int64)
            for text in texts.to_pylist()
        ]
        newest_first = islice(
            reversed(self._numbers), len(self._numbers) - len(self._word_tokens)
        )
        new_words = pa.array(list(newest_first)[::-1], pa.string()).cast(pa.binary())
        encoded = (
            self._encode_words(new_words[chunk])
            for chunk in slice_values(new_words, _ROWS_PER_QUERY)
        )
        self._word_tokens = pa.concat_arrays([self._word_tokens, *encoded])

        tokens = self._word_tokens.take(np.concatenate(word_ids))
        offsets = tokens.offsets.to_numpy()[
            counts_to_offsets([len(text_word_ids) for text_word_ids in word_ids])
        ]
        return tokens.flatten().to_numpy(), offsets.astype(np.int64)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each text's ids to bytes, aggregating in bounded runs to avoid a large sort on long texts."""
        run_counts = -(-np.diff(offsets) // _TOKENS_PER_RUN)
        bounds = np.append(
            np.repeat(offsets[:-1], run_counts)
            + _TOKENS_PER_RUN * concat_ranges(0, run_counts),
            len(ids),
        )
        run_sizes = np.diff(bounds)
        decoded = [pa.array([], pa.binary())]
        for chunk in slice_by_size(run_sizes, _ROWS_PER_QUERY):
            columns = {
                "run": parent_indices(run_sizes[chunk]).astype(np.int32),
                "position": concat_ranges(0, run_sizes[chunk]).astype(np.int16),
                "token": ids[bounds[chunk.start] : bounds[chunk.stop]],
            }
            decoded += self._query(DECODED_BYTES_SQL, "token_positions", columns)[
                "bytes"
            ].chunks
        return pc.binary_join(
            list_array(pa.concat_arrays(decoded), counts_to_offsets(run_counts)), b""
        )

    def _forget_words(self) -> None:
        self._numbers = defaultdict(count().__next__)
        self._word_tokens = pa.array([], pa.list_(pa.int32()))

    def _whole_tokens(self, words: pa.Array) -> np.ndarray:
        """Return each word's token id, or -1 if the word is not a single token in the vocabulary."""
        tokens = self._vocabulary.tokens
        return (
            tokens["token"]
            .take(pc.index_in(words, tokens["bytes"]))
            .fill_null(-1)
            .to_numpy()
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = to_byte_buffer(words)
        lengths = np.diff(offsets)
        direct_ids = self._whole_tokens(words)
        byte_ids = self._byte_tokens[data]
        word_idx = parent_indices(lengths).astype(np.int32)
        starts = np.flatnonzero(
            ((direct_ids < 0) & (lengths <= MAX_RECURSIVE_WORD_LENGTH))[word_idx]
        ).astype(np.int32)
        next_ids = np.roll(byte_ids, -1)
        next_ids[offsets[1:] - 1] = -1
        columns = {
            "word": word_idx[starts],
            "start": starts,
            "token": byte_ids[starts],
            "following": next_ids[starts],
        }
        merged = self._query(MERGED_TOKENS_SQL, "single_bytes", columns)

        word_ids = [merged["word"].to_numpy(), np.flatnonzero(direct_ids >= 0)]
        tokens = [merged["token"].to_numpy(), direct_ids[direct_ids >= 0]]
        if len(
            long_word_ids := np.flatnonzero(
                (direct_ids < 0) & (lengths > MAX_RECURSIVE_WORD_LENGTH)
            )
        ):
            merges = dict(zip(*self._vocabulary.merges.to_pydict().values()))
            for word_id in long_word_ids:
                tokens.append(
                    _merge_with_heap(
                        byte_ids[offsets[word_id] : offsets[word_id + 1]].tolist(),
                        merges,
                    )
                )
                word_ids.append(np.full(len(tokens[-1]), word_id))
        word_ids = np.concatenate(word_ids)
        return list_array(
            np.concatenate(tokens)[np.argsort(word_ids, kind="stable")],
            counts_to_offsets(np.bincount(word_ids)),
        )

    def _query(
        self, sql: str, view_name: str, columns: Mapping[str, np.ndarray]
    ) -> pa.Table:
        return pa.table(self._database.register(view_name, pa.table(columns)).sql(sql))


def _merge_with_heap(tokens: list[int], merges: Mapping[int, int]) -> np.ndarray:
    """Merge the leftmost lowest-rank pair until no mergeable pair remains, in O(n log n) time."""
    tokens = [-1, *tokens, -1]
    prev_idx = list(range(-1, len(tokens) - 1))
    next_idx = list(range(1, len(tokens) + 1))

    def get_rank(left: int) -> int | None:
        return merges.get((tokens[left] << 32) + tokens[next_idx[left]])

    heap = sorted(
        (rank, left)
        for left in range(len(tokens) - 1)
        if (rank := get_rank(left)) is not None
    )
    while heap:
        rank, left = heapq.heappop(heap)
        if get_rank(left) == rank:
            right = next_idx[left]
            tokens[left], tokens[right] = rank, -1
            next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
            for changed_idx in (prev_idx[left], left):
                if (rank := get_rank(changed_idx)) is not None:
                    heapq.heappush(heap, (rank, changed_idx))
    return np.array([token for token in tokens if token >= 0], np.int32)
