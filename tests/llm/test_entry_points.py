import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from panelcast.llm import cli
from panelcast.sources.store import VersionedTable


class FakeStages:
    """Three fake stages that each record their call and drop one document. The stage named by ``stopping`` raises instead."""

    def __init__(self):
        self.calls, self.stopping = [], None

    def __iter__(self):
        return (self.stage(name, doc_id) for doc_id, name in enumerate("abc"))

    def stage(self, name, doc_id):
        def run_stage(spark, docs_df, data_dir):
            if name == self.stopping:
                raise InterruptedError(name)
            self.calls.append(name)
            return docs_df.filter(f"doc_id != {doc_id}")

        return name, run_stage


@pytest.fixture
def stages(monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STAGES", FakeStages())
    return corpus_pipeline.STAGES


@pytest.fixture
def data_dir(spark, tmp_path):
    spark.range(5, numPartitions=1).toDF("doc_id").write.parquet(
        str(tmp_path / "data" / "documents.parquet")
    )
    return str(tmp_path / "data")


@pytest.mark.parametrize("stopping", ["a", "c"])
def test_resume_skips_only_stages_completed_by_interrupted_run(
    spark, stages, data_dir, tmp_path, stopping
):
    argv = [data_dir, "--output", str(tmp_path)]
    corpus_pipeline.main([*argv, "--resume"])
    stages.stopping = stopping
    with pytest.raises(InterruptedError):
        corpus_pipeline.main(argv)
    stages.stopping = None
    corpus_pipeline.main([*argv, "--resume"])
    result_df = corpus_pipeline.run(spark, data_dir, str(tmp_path), resume=True)
    assert stages.calls == list("abcabc") and sorted(
        row.doc_id for row in result_df.collect()
    ) == [3, 4]


def test_resume_rejects_different_input_dir(
    spark, stages, data_dir, small_dir, tmp_path
):
    corpus_pipeline.run(spark, data_dir, str(tmp_path))
    with pytest.raises(ValueError, match="The run to resume read"):
        corpus_pipeline.run(spark, small_dir, str(tmp_path), resume=True)


def test_cli_runs_job_and_writes_output(spark, small_dir, tmp_path, capsys):
    cli.main(["shard_manifest", small_dir, "--output", str(tmp_path)])
    table = VersionedTable(spark, str(tmp_path / "shard_manifest"))
    assert (
        capsys.readouterr()
        .out.strip()
        .endswith(table.latest_folder().rsplit("/", 1)[1])
    )
    assert (
        table.latest().count()
        == pq.read_table(f"{small_dir}/documents.parquet").num_rows
    )
