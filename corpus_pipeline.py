"""From raw documents to token ids: identify languages, drop copies and leaks, redact secrets and encode.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages but
the last preserve the input columns, including any extra ones. Empty input produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import bpe
from panelcast.llm.decontamination import drop_contaminated, find_leaks
from panelcast.llm.language_id import LanguageModel, filter_identified_languages
from panelcast.llm.near_duplicates import drop_near_duplicates
from panelcast.llm.secret_scan import SecretScanner, build_word_ranks
from panelcast.llm.tables import N_CHARS, TEXT, ensure_min_partitions, read_table
from panelcast.session import build_session, new_run_dir
from panelcast.sources.store import VersionedTable, read_json, write_json


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Label each document with its predicted language, dropping null, letterless and unclassifiable texts."""
    docs = ensure_min_partitions(docs)
    return filter_identified_languages(docs, LanguageModel.fit(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id per near-duplicate cluster and one copy of repeated rows."""
    return drop_near_duplicates(ensure_min_partitions(docs))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table. Null and empty texts are kept."""
    docs = ensure_min_partitions(docs)
    return drop_contaminated(
        docs, find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute the length column, if present. No rows are dropped."""
    docs = ensure_min_partitions(docs)
    redacted = SecretScanner(build_word_ranks(docs)).redact(docs)
    return (
        redacted.withColumn(N_CHARS, F.length(TEXT).cast("long"))
        if N_CHARS in docs.columns
        else redacted
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text column with token ids and a token count. Null and empty texts produce no tokens."""
    return bpe.encode(ensure_min_partitions(docs), bpe.Vocabulary.load()).drop(TEXT)


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("byte_bpe", encode_tokens),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage's output is written as Parquet under ``output_dir`` (by default a new run directory inside
    the shared directory) and read back by the next stage. With ``resume``, the latest run in ``output_dir``
    continues, skipping its completed stages. The input must not have changed since that run.
    """
    output_dir = output_dir or new_run_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    version = _resolve_run_version(
        VersionedTable(spark, f"{output_dir}/runs"), sf_dir, resume
    )
    for name, stage in STAGES:
        table = VersionedTable(spark, f"{output_dir}/{name}")
        docs = (
            table.latest()
            if table.has(version)
            else table.write(stage(spark, docs, sf_dir), version)
        )
    return docs


def _resolve_run_version(runs: VersionedTable, data_dir: str, resume: bool) -> int:
    """Return the version shared by all stages of a run, so that a run never resumes from another run's output."""
    if not (resume and runs.versions()):
        runs.commit(
            lambda version_dir: write_json(
                runs.spark, f"{version_dir}/data_dir.json", data_dir
            )
        )
    elif (
        previous_data_dir := read_json(
            runs.spark, f"{runs.latest_folder()}/data_dir.json"
        )
    ) != data_dir:
        raise ValueError(f"The run to resume read {previous_data_dir}, not {data_dir}")
    return runs.versions()[-1][0]


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder that holds documents and benchmark"
    )
    parser.add_argument(
        "--output",
        required=True,
        metavar="DIR",
        help="where each stage's result is stored",
    )
    parser.add_argument(
        "--resume",
        action="store_true",
        help="skip the stages that the latest run has stored",
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )
    args = parser.parse_args(argv)
    run(build_session(args.master), args.data_dir, args.output, args.resume)


if __name__ == "__main__":
    main()
