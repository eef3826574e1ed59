"""Exact corpus word counts and unigram scoring with add-one smoothing."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.arrays import Batches, buffer_results, map_batches
from panelcast.functions.sql import double, quoted
from panelcast.llm.batches import (
    as_text,
    list_array,
    counts_to_offsets,
    parent_indices,
    struct_array,
    slice_values,
    with_iterator_udf,
)
from panelcast.llm.lineage import checkpoint_and_release_shuffle
from panelcast.llm.tables import TEXT
from panelcast.llm.words import TokenizedTexts

# End-of-text marker. Words are never empty, so it cannot collide with one.
END_TOKEN = ""
_MAX_FREQUENT_WORD_LENGTH = 24


@dataclass(frozen=True)
class WordCounts:
    """Token frequencies of a corpus. A text's tokens are its ASCII-lowercased words followed by ``END_TOKEN``.

    Attributes:
        table: Distributed table with the ``count`` of every ``word``.
        total: Total number of tokens.
        distinct: Vocabulary size.
        frequent: Subset of the table that is sent to every task, sorted by descending count.
    """

    table: DataFrame
    total: int
    distinct: int
    frequent: pa.Table

    @classmethod
    def of(
        cls, docs: DataFrame, max_frequent: int = 2**21, text_column: str = TEXT
    ) -> WordCounts:
        """Count the tokens in all documents, treating null text as empty.

        A short word is frequent if it makes up at least 1 / ``max_frequent`` of all tokens, so at most
        ``max_frequent`` words qualify. The limit only affects where a count is looked up, never the score.
        """
        counts = map_batches(
            docs.select(as_text(text_column).alias("text")),
            _count_tokens,
            "word string, count long",
        )
        table = checkpoint_and_release_shuffle(
            counts.groupBy("word").agg(F.sum("count").alias("count"))
        )
        total, distinct = table.selectExpr(
            "coalesce(sum(count), 0)", "count(*)"
        ).first()
        is_frequent = f"count >= {-(-total // max_frequent)} AND octet_length(word) <= {_MAX_FREQUENT_WORD_LENGTH}"
        frequent = (
            table.filter(is_frequent)
            .toArrow()
            .sort_by([("count", "descending"), ("word", "ascending")])
        )
        return cls(table, total, distinct, frequent)

    def score(self, docs: DataFrame, text_column: str = TEXT) -> DataFrame:
        """Replace the text column with ``n_tokens``, ``n_known`` and ``base_score``.

        The score sums log10((count + 1) / (total + distinct + 1)) over all tokens of the text, treating null
        text as empty. Frequent words are looked up map-side, so only rare words need a shuffle join.
        Duplicate rows get identical results. Other columns are preserved unless they share a name with an
        output column. An empty table gives an empty result.
        """
        passthrough = F.struct(
            *map(
                quoted,
                docs.drop(text_column, "n_tokens", "n_known", "base_score").columns,
            )
        )
        texts = docs.select(
            passthrough.alias("others"), as_text(text_column).alias("text")
        )
        schema = "n_tokens long, known long, logs double, rare array<string>"
        looked_up = with_iterator_udf(
            texts, partial(_lookup_frequent_words, self.frequent), schema, F.col("text")
        )
        rows = checkpoint_and_release_shuffle(
            looked_up.drop("text").withColumn("row", F.monotonically_increasing_id())
        )

        rare = (
            rows.selectExpr("row", "explode(rare) AS word")
            .join(self.table, "word")
            .groupBy("row")
        )
        rare = rare.agg(
            F.count("*").alias("rare_known"),
            F.expr("sum(log10(count + 1)) AS rare_logs"),
        )
        log_denominator = double(math.log10(self.total + self.distinct + 1))
        return rows.join(rare, "row", "left").selectExpr(
            "others.*",
            "n_tokens",
            "known + coalesce(rare_known, 0) AS n_known",
            f"logs + coalesce(rare_logs, 0) - n_tokens * {log_denominator} AS base_score",
        )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words followed by one ``END_TOKEN`` per text, and the text index of each token."""
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    tokens = pa.concat_arrays([words.strings(), pa.repeat(END_TOKEN, len(texts))])
    return tokens, np.append(parent_indices(words.counts), np.arange(len(texts)))


def _count_tokens(batches: Batches) -> Batches:
    for batch in batches:
        tokens = pa.chunked_array(
            [
                _tokenize(batch["text"][chunk])[0]
                for chunk in slice_values(batch["text"])
            ]
        )
        yield pa.record_batch(tokens.value_counts().flatten(), ["word", "count"])


def _lookup_frequent_words(
    frequent: pa.Table, parts: Iterator[list[pa.Array]]
) -> Iterator[pa.StructArray]:
    log_counts = np.append(np.log10(frequent["count"].to_numpy() + 1), 0)

    def lookup_batch(texts: pa.Array) -> pa.StructArray:
        tokens, row_ids = _tokenize(texts)
        vocab_ids = pc.index_in(tokens, frequent["word"]).fill_null(-1).to_numpy()
        rare_idx = np.flatnonzero(vocab_ids < 0)
        n_tokens = np.bincount(row_ids)
        n_rare = np.bincount(row_ids[rare_idx], minlength=len(texts))
        return struct_array(
            n_tokens=n_tokens,
            known=n_tokens - n_rare,
            logs=np.bincount(row_ids, log_counts[vocab_ids]),
            rare=list_array(
                tokens.take(rare_idx[np.argsort(row_ids[rare_idx], kind="stable")]),
                counts_to_offsets(n_rare),
            ),
        )

    return buffer_results(lookup_batch(texts) for (texts,) in parts)
