"""Persistence for fitted dataclass stages: plain fields are saved as JSON, and lookup tables as Parquet."""

from __future__ import annotations

from dataclasses import fields

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReader, MLWriter
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from panelcast.operators.reshaping import union_all
from panelcast.operators.staging import stage_parts
from panelcast.sources.store import read_json, write_json


def write_state(spark: SparkSession, stage: Transformer, path: str) -> None:
    """Save the stage's fields to a new directory. ``tables`` holds staged tables by name, and ``pipeline`` a model."""
    state = {field.name: getattr(stage, field.name) for field in fields(stage)}
    if tables := state.get("tables"):
        part_dfs = (
            table.frame.withColumn("part", F.lit(index))
            for index, table in enumerate(tables.values())
        )
        union_all(part_dfs).write.parquet(f"{path}/tables")
        state["tables"] = list(tables)
    if "pipeline" in state:
        state["pipeline"].save(f"{path}/pipeline")
        state["pipeline"] = None
    write_json(spark, f"{path}/state.json", state)


def read_state(spark: SparkSession, kind: type[Transformer], path: str) -> Transformer:
    """Load a stage saved by ``write_state``. Table sizes are recomputed to choose the join strategy."""
    state = read_json(spark, f"{path}/state.json")
    if table_names := state.get("tables"):
        state["tables"] = dict(
            zip(
                table_names,
                stage_parts(
                    spark.read.parquet(f"{path}/tables"), "part", len(table_names)
                ),
            )
        )
    if "pipeline" in state:
        state["pipeline"] = PipelineModel.load(f"{path}/pipeline")
    return kind(**state)


class StateWriter(MLWriter):
    """Saves a stage with ``write_state``, plus the metadata that a pipeline needs to resolve its class on load."""

    def __init__(self, stage: Transformer) -> None:
        super().__init__()
        self._stage = stage

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self._stage, path, self.sparkSession)
        write_state(self.sparkSession, self._stage, path)


class StateReader(MLReader):
    """Loads a stage saved by ``StateWriter``."""

    def __init__(self, kind: type[Transformer]) -> None:
        super().__init__()
        self._kind = kind

    def load(self, path: str) -> Transformer:
        uid = DefaultParamsReader.loadMetadata(path, self.sparkSession)["uid"]
        return read_state(self.sparkSession, self._kind, path)._resetUid(uid)
