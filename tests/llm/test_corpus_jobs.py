import hashlib
import re
import zlib
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from panelcast.llm import bpe, queries, queries_sql
from panelcast.sources.store import VersionedTable
from tests.comparison import assert_same_table
from tests.llm.made_up_corpus import (
    CONFLICTING_COLUMNS,
    replace_random_words,
    random_text,
    collect_sorted_rows,
)

JOBS = [
    queries.benchmark_leaks,
    queries.document_languages,
    queries.secret_spans,
    queries.near_duplicate_documents,
    queries.token_round_trip,
    queries.near_duplicate_embeddings,
    queries.document_likelihoods,
    queries.repeated_passages,
    queries.shard_manifest,
    corpus_pipeline.run,
]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def sample(small_dir):
    return pq.read_table(f"{small_dir}/documents.parquet").sort_by("doc_id")


def run_sql(sql, **tables):
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(sql))


def held_out(documents, num_folds):
    return [
        zlib.crc32(str(doc_id).encode()) % num_folds == 2
        for doc_id in documents["doc_id"].to_pylist()
    ]


@pytest.mark.parametrize(
    "job, sql",
    [
        (queries.near_duplicate_documents, queries_sql.NEAR_DUPLICATE_CLASSES_SQL),
        (queries.repeated_passages, queries_sql.REPEATED_PASSAGES_SQL),
    ],
    ids=["near duplicates", "repeated passages"],
)
def test_jobs_match_reference_sql(spark, small_dir, sample, job, sql):
    assert_same_table(job(spark, small_dir).toArrow(), run_sql(sql, documents=sample))


def test_document_likelihoods_match_reference_sql(spark, small_dir, sample):
    folds = pa.table({"doc_id": sample["doc_id"], "held_out": held_out(sample, 7)})
    expected = run_sql(queries_sql.UNIGRAM_SCORES_SQL, documents=sample, folds=folds)
    scored = queries.document_likelihoods(spark, small_dir).toArrow()
    assert_same_table(scored.select(expected.column_names), expected)
    assert scored.filter(scored["held_out"])["bits_per_byte"].to_numpy().mean() < 3


def test_language_id_accuracy_on_holdout_set(spark, small_dir, sample):
    rows = collect_sorted_rows(queries.document_languages(spark, small_dir))
    assert [row["held_out"] for row in rows] == held_out(sample, 4)
    is_correct = [
        row["lang_pred"] == lang
        for row, lang in zip(rows, sample["lang"].to_pylist())
        if row["held_out"]
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct)


def test_flags_documents_containing_benchmark_items(spark, small_dir, sample):
    items = [
        item.upper()
        for item in pq.read_table(f"{small_dir}/benchmark.parquet")["text"].to_pylist()
    ]
    expected = [
        any(item in text for item in items)
        for text in map(str.upper, sample["text"].to_pylist())
    ]
    assert any(expected)
    assert [
        row["contaminated"]
        for row in collect_sorted_rows(queries.benchmark_leaks(spark, small_dir))
    ] == expected


def test_secret_spans_counts_and_digests(spark, medium_dir):
    rows = collect_sorted_rows(queries.secret_spans(spark, medium_dir))
    documents = pq.read_table(f"{medium_dir}/documents.parquet").sort_by("doc_id")
    assert any(row["spans"] for row in rows)
    for row, text in zip(rows, documents["text"].to_pylist(), strict=True):
        matches = list(re.finditer(r'token = "([0-9a-f]{40})', text))
        spans = ",".join(
            f"assign:{match.start()}:{match.end()},hex:{match.start(1)}:{match.end()}"
            for match in matches
        )
        assert (row["n_assign"], row["n_access"], row["n_hex"]) == (
            len(matches),
            0,
            len(matches),
        )
        assert (row["spans"], row["base_sha256"]) == (spans, digest(spans))


def test_tokenization_round_trips_every_document(spark, small_dir, sample):
    rows = collect_sorted_rows(queries.token_round_trip(spark, small_dir))
    assert [row["decoded_sha256"] for row in rows] == list(
        map(digest, sample["text"].to_pylist())
    )


def test_manifest_has_sizes_checksums_and_balanced_shards(spark, small_dir, sample):
    rows = collect_sorted_rows(queries.shard_manifest(spark, small_dir))
    texts = sample["text"].cast("binary").to_pylist()
    assert [(row["size"], row["text_crc32"]) for row in rows] == [
        (len(text) + 1, zlib.crc32(text)) for text in texts
    ]
    slots_by_shard = [
        sorted(row["slot"] for row in rows if row["shard"] == shard)
        for shard in range(16)
    ]
    assert all(
        slots == list(range(len(slots))) and abs(len(slots) - len(rows) / 16) < 1
        for slots in slots_by_shard
    )


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_input_returns_no_rows(spark, small_dir, tmp_path, job):
    for name in ("documents.parquet", "benchmark.parquet", "embeddings.parquet"):
        pq.write_table(pq.read_table(Path(small_dir, name))[:0], tmp_path / name)
    assert job(spark, str(tmp_path)).collect() == []


def test_pipeline_applies_every_stage(spark, tmp_path):
    benchmark_item = random_text(1, 30, "abcde")
    original = random_text(2, 200, "abcde")
    alphabets = {"en": "abcde", "fr": "vwxyz"}
    clean_docs = [
        (random_text(seed, 60, alphabet), lang)
        for lang, alphabet in alphabets.items()
        for seed in range(10, 20)
    ]
    # The token below is a fake credential.
    cases = {
        100: (None, "en"),
        101: ("", None),
        102: ("1234 ---", "fr"),
        103: (original, None),
        104: (replace_random_words(original, 1, 2), "en"),
        105: (f"{random_text(3, 50, 'abcde')} {benchmark_item}", "en"),
        106: (f"{random_text(4, 50, 'vwxyz')} token=a1b2c3d4e5", "fr"),
        107: (f"{random_text(5, 500, 'abcde')} " * 300, "en"),
    }
    rows = [
        dict(
            doc_id=doc_id,
            text=text,
            lang=lang,
            source=None,
            n_chars=0,
            **dict.fromkeys(CONFLICTING_COLUMNS, "mine"),
        )
        for doc_id, (text, lang) in [
            *enumerate(clean_docs),
            *cases.items(),
            (0, clean_docs[0]),
        ]
    ]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [0], "text": [benchmark_item]}),
        tmp_path / "benchmark.parquet",
    )

    encoded_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    result = {
        row["doc_id"]: row
        for row in collect_sorted_rows(bpe.decode(encoded_df, bpe.Vocabulary.load()))
    }
    stage_outputs = [
        VersionedTable(spark, str(tmp_path / "out" / name)).latest()
        for name, _ in corpus_pipeline.STAGES
    ]
    assert [df.count() for df in stage_outputs] == [26, 24, 23, 23, 23]
    assert all(df.columns == list(rows[0]) for df in stage_outputs[:-1])
    assert list(result) == [*range(20), 103, 106, 107] and result[103]["lang"] == "en"
    assert (
        result[106]["decoded"].endswith(b" token=[SECRET]")
        and result[107]["decoded"].decode() == cases[107][0]
    )
    assert all(row["n_chars"] == len(row["decoded"]) for row in result.values())
