from collections import Counter

import pyarrow.parquet as pq
import pytest

from panelcast.llm.sharding import assign_shards, write_shards
from panelcast.sources.tables import create_local_frame
from tests.llm.made_up_corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_rows,
    with_conflicting_columns,
)

SOURCE_MIXTURE = {"web": 700, "books": 211, None: 64, "": 25, "tiny": 3}


def make_corpus_df(spark, rows):
    return with_conflicting_columns(
        create_local_frame(
            spark, rows, "doc_id long, source string, text string, shard string"
        )
    )


def get_shard_slots(df):
    return [(row["shard"], row["slot"]) for row in collect_sorted_rows(df)]


@pytest.fixture(scope="module")
def docs(spark):
    texts = [*EDGE_CASE_TEXTS * 125, "x", "y", "z" * 2_000_000]
    return make_corpus_df(
        spark,
        [
            (doc_id, source, texts[doc_id], "old")
            for doc_id, source in enumerate(Counter(SOURCE_MIXTURE).elements())
        ],
    )


def test_each_shard_and_its_first_half_preserve_source_mixture(docs):
    rows = collect_sorted_rows(assign_shards(docs, shards=7))
    assert [row["doc_id"] for row in rows] == list(range(1003))
    for shard in range(7):
        shard_rows = sorted(
            (row for row in rows if row["shard"] == shard), key=lambda row: row["slot"]
        )
        assert [row["slot"] for row in shard_rows] in (
            list(range(143)),
            list(range(144)),
        )
        for subset in (shard_rows, shard_rows[:70]):
            counts = Counter(row["source"] for row in subset)
            assert all(
                abs(counts[source] - size * len(subset) / 1003) <= 2
                for source, size in SOURCE_MIXTURE.items()
            )


def test_assignment_depends_on_seed_but_not_on_partitioning(docs, as_if_huge):
    baseline = get_shard_slots(assign_shards(docs))
    assert (
        get_shard_slots(assign_shards(docs.repartition(5)))
        == baseline
        != get_shard_slots(assign_shards(docs, seed=1))
    )


def test_handles_duplicate_and_null_ids_with_more_shards_than_rows(spark):
    assignments = get_shard_slots(
        assign_shards(
            make_corpus_df(
                spark, [(1, "a", "", ""), (1, "a", "", ""), (None, None, None, None)]
            )
        )
    )
    assert assignments[0] == assignments[1] != assignments[2] and {
        slot for _, slot in assignments
    } == {0}


def test_shard_files_are_sorted_by_slot(docs, tmp_path):
    write_shards(assign_shards(docs, shards=2), str(tmp_path / "shards"))
    for shard, size in enumerate((502, 501)):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ] == list(range(size))
