"""Near-duplicate text detection with bottom-k MinHash sketches (Broder 1997; Cohen and Kaplan 2007).

1. Hash each text's shingles with a single hash function and keep the k smallest values as its sketch.
   Texts with identical shingle sets are collapsed into one representative.
2. Generate candidates from an inverted index of sketch values. Prefix filtering indexes each text under
   only its rarest values, just enough to find every sketch that could pass step 3. A boilerplate header
   shared by a third of the corpus therefore produces no candidates.
3. Estimate Jaccard similarity and prune pairs far below the threshold. The k smallest values of two
   sketches form a sketch of the sets' union, and the estimate is the fraction of them present in both.
4. Verify the remaining pairs on their full shingle sets and cluster them with connected components.

A large group of duplicates takes linear work, because it is connected through one block of its members.
Texts that overlap heavily but remain unconnected are compared pairwise, in tiles distributed across the cluster.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.arrays import Batches, map_batches
from panelcast.functions.sql import quoted
from panelcast.llm.batches import (
    as_text,
    list_array,
    counts_to_offsets,
    concat_ranges,
    run_start_mask,
    slice_values,
)
from panelcast.llm.components import EDGE_SCHEMA, connected_components, spanning_edges
from panelcast.llm.lineage import checkpoint_and_release_shuffle
from panelcast.llm.tables import DOC_ID, TEXT
from panelcast.llm.tiles import (
    Tile,
    compare_in_tiles,
    intersection_sizes,
    mark_probe_members,
)
from panelcast.llm.words import TokenizedTexts, rolling_hashes
from panelcast.operators.staging import checkpoint, checkpoint_and_measure

_EMPTY_SENTINEL = np.iinfo(np.int64).max
_PAIRS_PER_BATCH = 1024


@dataclass(frozen=True)
class MinHashConfig:
    """Parameters for MinHash text comparison.

    Attributes:
        shingle_words: Number of words per shingle. A shorter text forms a single shingle.
        percent: Minimum Jaccard similarity, as a percentage, for two texts to be near-duplicates.
        sketch_size: Number of hash values kept in each sketch.
        miss_rate: Maximum probability that the estimate prunes a pair exactly at the threshold.
        block_texts: Approximate maximum number of texts per tile block. Does not affect the result.
        block_shingles: Approximate maximum number of shingles per tile block. Does not affect the result.
    """

    shingle_words: int = 5
    percent: int = 75
    sketch_size: int = 64
    miss_rate: float = 1e-7
    block_texts: int = 512
    block_shingles: int = 400_000

    @property
    def least_shared(self) -> int:
        """Minimum number of values in a full union sketch that a pair must share to proceed to verification."""
        size = self.sketch_size
        threshold = self.percent / 100
        binomial_pmf = (
            comb(size, hits) * threshold**hits * (1 - threshold) ** (size - hits)
            for hits in range(size)
        )
        return max(1, sum(tail <= self.miss_rate for tail in accumulate(binomial_pmf)))

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the distinct shingle hashes of each text in ascending order."""
        words = TokenizedTexts.of(pc.ascii_lower(texts))
        sizes = np.minimum(words.counts, self.shingle_words)
        counts = np.where(sizes > 0, words.counts - sizes + 1, 0)
        hashes = rolling_hashes(
            words.hashes(),
            concat_ranges(words.offsets[:-1], counts),
            np.repeat(sizes, counts),
        )
        sorted_hashes = (
            np.sort(hashes[start:end].view(np.int64))
            for start, end in pairwise(counts_to_offsets(counts))
        )
        return [values[run_start_mask(values)] for values in sorted_hashes]

    def sketch(self, batches: Batches) -> Batches:
        """Yield the size, digest and sketch of each text's shingle set."""
        for rows in (
            batch[chunk] for batch in batches for chunk in slice_values(batch["text"])
        ):
            sets = self.shingle_sets(rows["text"])
            sizes = np.array([len(values) for values in sets])
            sketch_values = np.concatenate(
                [values[: self.sketch_size] for values in sets]
            )
            digests = [
                hashlib.blake2b(values, digest_size=16).digest() for values in sets
            ]
            sketches = list_array(
                sketch_values, counts_to_offsets(np.minimum(sizes, self.sketch_size))
            )
            yield pa.record_batch(
                {"id": rows["id"], "size": sizes, "digest": digests, "sketch": sketches}
            )

    def link(self, tile: Tile) -> pa.Table:
        """Return spanning edges that connect the near-duplicate pairs in a tile."""
        sets = self.shingle_sets(tile.members["text"])
        sketches = [values[: self.sketch_size] for values in sets]
        rows, columns = np.nonzero(tile.wanted)
        pairs = np.stack([tile.left[rows], tile.right[columns]])
        sizes = np.array([len(values) for values in sets])

        max_sketch_sizes = np.minimum(sizes[pairs].max(axis=0), self.sketch_size)
        pairs = pairs[
            :,
            self.sketch_size * intersection_sizes(sketches, pairs)
            >= self.least_shared * max_sketch_sizes,
        ]
        pairs = pairs[
            :, self.estimate(sketches, pairs) >= self.least_shared / self.sketch_size
        ]
        overlap = intersection_sizes(sets, pairs)
        pairs = pairs[
            :, 100 * overlap >= self.percent * (sizes[pairs].sum(axis=0) - overlap)
        ]
        return spanning_edges(*tile.members["id"].to_numpy()[pairs])

    def estimate(self, sketches: list[np.ndarray], pairs: np.ndarray) -> np.ndarray:
        """Estimate each pair's Jaccard similarity as the fraction of its union sketch present in both sketches."""
        padded = np.full((len(sketches), self.sketch_size), _EMPTY_SENTINEL)
        for row, values in zip(padded, sketches):
            row[: len(values)] = values
        estimates = np.empty(pairs.shape[1])
        for start in range(0, len(estimates), _PAIRS_PER_BATCH):
            chunk = slice(start, start + _PAIRS_PER_BATCH)
            merged = np.sort(np.hstack(padded[pairs[:, chunk]]), axis=1)
            is_valid = merged != _EMPTY_SENTINEL
            in_both = (merged[:, 1:] == merged[:, :-1]) & is_valid[:, 1:]
            in_sketch = np.cumsum(~in_both, axis=1, dtype=np.int32) < self.sketch_size
            union_sizes = np.clip(
                is_valid.sum(axis=1) - in_both.sum(axis=1), 1, self.sketch_size
            )
            estimates[chunk] = (in_both & in_sketch).sum(axis=1) / union_sizes
        return estimates


def cluster_near_duplicates(
    docs: DataFrame,
    minhash: MinHashConfig = MinHashConfig(),
    id_column: str = DOC_ID,
    text_column: str = TEXT,
) -> DataFrame:
    """Cluster near-duplicates, returning the integer id, ``n_shingles``, ``component_id`` and ``kept`` per input row.

    Texts are ASCII-lowercased and split on ASCII whitespace, and are never truncated. ``component_id`` is
    the smallest id in the connected component, and that document is marked ``kept``.

    A null text or a text without words has no shingles and no edges. Rows that share an id are treated as
    one document with the edges of all its texts. A row with a null id has no edges and a null component,
    and is kept. Other columns are ignored, and empty input produces an empty result.
    """
    texts = docs.select(
        F.col(quoted(id_column)).cast("long").alias("id"),
        as_text(text_column).alias("text"),
    )
    sketches = checkpoint_and_release_shuffle(
        map_batches(
            texts,
            minhash.sketch,
            "id long, size long, digest binary, sketch array<long>",
        )
    )
    valid_sketches = sketches.filter("size > 0 AND id IS NOT NULL")
    distinct_sketches = checkpoint_and_release_shuffle(
        valid_sketches.groupBy("digest").agg(
            F.min("id").alias("id"),
            F.first("size").alias("size"),
            F.first("sketch").alias("sketch"),
        )
    )
    exact_match_edges = valid_sketches.join(
        distinct_sketches.selectExpr("digest", "id AS other"), "digest"
    ).select("id", "other")
    edges = _find_verified_edges(
        _build_candidate_groups(distinct_sketches, minhash), texts, minhash
    )
    clusters = sketches.join(
        connected_components(edges.union(exact_match_edges)), "id", "left"
    )
    return clusters.selectExpr(
        f"id AS {quoted(id_column)}",
        "size AS n_shingles",
        "coalesce(component, id) AS component_id",
        "coalesce(component = id, true) AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHashConfig = MinHashConfig(),
    id_column: str = DOC_ID,
    text_column: str = TEXT,
) -> DataFrame:
    """Return the rows kept by ``cluster_near_duplicates`` with all their columns, deduplicated on id and text."""
    duplicate_ids = (
        cluster_near_duplicates(docs, minhash, id_column, text_column)
        .filter("NOT kept")
        .select(quoted(id_column))
    )
    deduplicated = docs.join(duplicate_ids, id_column, "left_anti").dropDuplicates(
        [id_column, text_column]
    )
    return deduplicated.select(*map(quoted, docs.columns))


def _build_candidate_groups(sketches: DataFrame, minhash: MinHashConfig) -> DataFrame:
    """Return ``group``, ``id`` and ``load`` rows such that any two sketches with enough overlap share a group.

    Uses prefix filtering: two sketches with t common values still share one after dropping the t - 1 most
    frequent values of each. Posting lists are keyed by their smallest id, so the many lists that contain
    the same few duplicates collapse into one group.
    """
    postings = sketches.selectExpr("id", "size", "explode(sketch) AS value")
    posting_stats = postings.groupBy("value").agg(
        F.count("*").alias("length"), F.min("id").alias("group")
    )
    shared_postings = postings.join(
        checkpoint_and_release_shuffle(posting_stats.filter("length > 1")), "value"
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("length", "value", "group")))

    # A small set and any set similar to it fit entirely in their sketches, so their overlap is exact, not sampled.
    min_overlap_sql = f"""int(IF(
        100 * size <= {minhash.percent * minhash.sketch_size},
        ceil(size * {minhash.percent} / 100),
        ceil(least(size, {minhash.sketch_size}) * {minhash.least_shared} / {minhash.sketch_size})))"""
    return checkpoint_and_release_shuffle(
        shared_postings.groupBy("id", "size")
        .agg(rarest_first.alias("lists"))
        .selectExpr(
            f"explode(array_distinct(slice(lists.group, 1, greatest(size(lists) - {min_overlap_sql} + 1, 0)))) AS group",
            "id",
            f"least(greatest(size / {minhash.block_shingles}, 1 / {minhash.block_texts}), 1) AS load",
        )
    )


def _find_verified_edges(
    groups: DataFrame, texts: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    """Return edges that connect all near-duplicates within each candidate group."""
    group_sizes = groups.groupBy("group").agg(
        F.count("*").alias("members"), F.ceil(F.sum("load")).alias("blocks")
    )
    group_sizes, metrics = checkpoint_and_measure(
        group_sizes.filter("members > 1").drop("members"), large="count_if(blocks > 1)"
    )
    members = checkpoint_and_release_shuffle(
        groups.join(group_sizes, "group").join(texts, "id")
    )

    first_pass_members = members.selectExpr(
        "*", "id AS label", "pmod(xxhash64(id), blocks) = 0 AS probing"
    )
    edges = checkpoint_and_release_shuffle(
        compare_in_tiles(first_pass_members, minhash.link, EDGE_SCHEMA)
    )
    if not metrics["large"]:
        return edges
    large_group_members = members.filter("blocks > 1").join(
        connected_components(edges), "id", "left"
    )
    labelled = checkpoint(
        large_group_members.selectExpr(
            *members.columns, "coalesce(component, id) AS label"
        )
    )
    return edges.union(
        checkpoint_and_release_shuffle(
            compare_in_tiles(mark_probe_members(labelled), minhash.link, EDGE_SCHEMA)
        )
    )
