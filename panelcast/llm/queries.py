"""Corpus jobs. Each applies one operator to a full table in a data directory and returns per-row results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import bpe
from panelcast.llm.context_mixing import ContextMixer
from panelcast.llm.decontamination import find_leaks, build_leak_report
from panelcast.llm.embedding_duplicates import cluster_embeddings
from panelcast.llm.language_id import LanguageModel
from panelcast.llm.near_duplicates import cluster_near_duplicates
from panelcast.llm.repeats import remove_repeats
from panelcast.llm.secret_scan import (
    HARD_TO_GUESS,
    PATTERNS,
    SecretScanner,
    build_word_ranks,
)
from panelcast.llm.sharding import SHARD, SLOT, assign_shards
from panelcast.llm.tables import (
    DOC_ID,
    SOURCE,
    TEXT,
    in_fold,
    ensure_min_partitions,
    read_table,
)
from panelcast.llm.unigram import WordCounts


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, and the location of the closest match."""
    docs = _read_documents(spark, data_dir)
    return build_leak_report(
        docs, find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = _read_documents(spark, data_dir)
    is_holdout = in_fold(2, 4)
    predictions = LanguageModel.fit(docs.filter(~is_holdout)).predict(docs)
    return predictions.select(
        DOC_ID, is_holdout.alias("held_out"), "lang_pred", "score"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secrets in each document, with counts and a digest of the fixed-pattern matches."""

    def format_findings_sql(findings: str) -> str:
        return f"array_join(transform({findings}, found -> concat_ws(':', found.kind, found.start, found.end)), ',')"

    docs = _read_documents(spark, data_dir)
    pattern_findings = f"filter(findings, found -> found.kind != '{HARD_TO_GUESS}')"
    scanned = SecretScanner(build_word_ranks(docs)).scan(docs)
    return scanned.selectExpr(
        DOC_ID,
        *(
            f"bigint(size(filter(findings, found -> found.kind = '{kind}'))) AS n_{kind}"
            for kind in PATTERNS
        ),
        f"sha2({format_findings_sql(pattern_findings)}, 256) AS base_sha256",
        f"{format_findings_sql('findings')} AS spans",
        "array_max(findings.bits) AS most_guess_bits",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at Jaccard similarity >= 0.75 over five-word shingles, keeping the first of each cluster."""
    return cluster_near_duplicates(_read_documents(spark, data_dir))


def token_round_trip(
    spark: SparkSession, data_dir: str, ranks_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and the decoded bytes."""
    encoded = bpe.encode(
        _read_documents(spark, data_dir),
        bpe.Vocabulary.load(ranks_file),
        packed=True,
        decode_again=True,
    )
    return encoded.selectExpr(
        DOC_ID,
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings at a cosine similarity threshold of 0.95, keeping the first of each cluster."""
    return cluster_embeddings(read_table(spark, data_dir, "embeddings"), cosine=0.95)


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a context-mixing model and a unigram baseline, holding out a seventh from both."""
    docs = _read_documents(spark, data_dir)
    is_holdout = in_fold(2, 7)
    word_counts = WordCounts.of(docs.filter(~is_holdout))
    mixer = ContextMixer.fit(docs.filter(~is_holdout))
    # Score separately and join: chaining both scorers in one stage would need two Python workers per task.
    texts = docs.select(DOC_ID, TEXT)
    scored = word_counts.score(texts).join(
        mixer.score(texts).drop(TEXT).dropDuplicates([DOC_ID]), DOC_ID, "left"
    )
    train_tokens = F.lit(word_counts.total).cast("long").alias("train_tokens")
    return scored.select(
        DOC_ID,
        is_holdout.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "bits_per_byte",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all passages of 35 or more words that occur more than once, returning a digest of the remaining text."""
    cleaned = remove_repeats(
        _read_documents(spark, data_dir), window=35, keep_spacing=False
    )
    return cleaned.selectExpr(
        DOC_ID, "n_words", "n_removed", "sha2(kept_text, 256) AS kept_sha256"
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 16 shards, balanced by row count and stratified by source."""
    text_bytes_sql = f"binary(coalesce({TEXT}, ''))"
    doc_metadata = read_table(spark, data_dir, "documents").selectExpr(
        DOC_ID,
        SOURCE,
        f"octet_length({text_bytes_sql}) + 1L AS size",
        f"crc32({text_bytes_sql}) AS text_crc32",
    )
    return assign_shards(doc_metadata, shards=16).selectExpr(
        DOC_ID,
        "size",
        "text_crc32",
        "'rows' AS law",
        SHARD,
        SLOT,
        "int(NULL) AS grown_shard",
        SOURCE,
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(read_table(spark, data_dir, "documents"))
