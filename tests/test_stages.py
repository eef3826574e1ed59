"""Tests for the preprocessing stages, using small inputs with hand-computed expected values."""

from datetime import date

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from panelcast.ml.encoders import OrdinalEncoder, TargetEncoder
from panelcast.ml.roles import ColumnRoles
from panelcast.ml.stages import (
    Calibrator,
    DateParts,
    MedianImputer,
    MedianImputerModel,
    StandardScaler,
)
from panelcast.sources.tables import create_local_frame


def collect_column(df, column):
    return [row[column] for row in df.orderBy("row_id").collect()]


def numbered(spark, schema, *columns):
    return create_local_frame(
        spark, zip(range(len(columns[0])), *columns), f"row_id long, {schema}"
    )


@pytest.fixture(scope="module")
def labelled(spark):
    schema = "code string, number int, label double"
    return numbered(
        spark, schema, "aaabbc", [1, 1, 1, 2, 2, None], [10, 20, 30, 40, 80, 60]
    )


def test_pipeline_imputes_and_scales(spark):
    columns = ["x", "constant", "absent"]
    df = numbered(
        spark,
        "x int, constant double, absent double",
        [1, 2, 3, 10, None],
        [0.1] * 5,
        [None] * 5,
    )
    model = Pipeline(stages=[MedianImputer(columns), StandardScaler(columns)]).fit(df)
    assert model.stages[0].medians == {"x": 2.5, "constant": 0.1, "absent": None}
    assert model.stages[1].scales["x"] == pytest.approx([3.7, 3.218695])
    assert model.transform(df).filter("row_id = 4").first() == (
        4,
        pytest.approx(-1.2 / 3.218695),
        0,
        None,
    )


def test_fitted_stage_reports_missing_column(spark):
    with pytest.raises(ValueError, match="lacks columns.*x"):
        MedianImputerModel({"x": 1.0}).transform(spark.range(1))


def test_ordinal_encoder_treats_null_as_category_and_unseen_as_unknown(spark):
    model = OrdinalEncoder(["text"]).fit(
        numbered(spark, "text string", ["b", "a", None])
    )
    new_df = numbered(spark, "text string", ["a", "b", None, "missing", "z", "A", ""])
    assert collect_column(model.transform(new_df), "text_code") == [
        0,
        1,
        2,
        2,
        -1,
        -1,
        -1,
    ]


def test_target_encoder_smooths_towards_global_mean_for_any_column_type(
    spark, labelled
):
    model = TargetEncoder(["code", "number"], "label").fit(labelled)
    encoded_df = model.transform(
        numbered(spark, "code string, number long", "abcz", [1, 2, None, 9])
    )
    for column in ("code_encoded", "number_encoded"):
        assert collect_column(encoded_df, column) == pytest.approx(
            [20.754717, 54.782609, 60, 40]
        )


def test_cross_fit_uses_only_out_of_fold_labels(labelled):
    def cross_fit_encode(df):
        return collect_column(
            TargetEncoder(["code"], "label", folds=2)
            .fit(df)
            .cross_fit(df, F.lit(True)),
            "code_encoded",
        )

    original = cross_fit_encode(labelled)
    assert original == pytest.approx([20, 21.090909, 20, 80, 40, 40])
    perturbed = cross_fit_encode(
        labelled.withColumn("label", F.expr("IF(row_id % 2 = 0, 1e18, label)"))
    )
    assert perturbed[::2] == pytest.approx(original[::2], rel=1e-12)


def test_encoders_without_input_columns_leave_columns_unchanged(labelled):
    for encoder in (OrdinalEncoder([]), TargetEncoder([], "label")):
        assert encoder.fit(labelled).transform(labelled).columns == labelled.columns


def test_stateless_stages_save_load_round_trip(spark, tmp_path):
    df = numbered(
        spark, "day date, prediction double", [date(2021, 5, 31), None], [-10, None]
    )
    PipelineModel([DateParts("day"), Calibrator(0.5)]).save(f"{tmp_path}/pipeline")
    rows = (
        PipelineModel.load(f"{tmp_path}/pipeline")
        .transform(df)
        .select("mes", "ano", "calibrated")
        .collect()
    )
    assert rows == [(5, 2021, -5), (None, None, None)]
    assert collect_column(Calibrator().transform(df), "calibrated") == [-10, None]


def test_fitted_stages_save_load_round_trip(labelled, tmp_path):
    numeric_stages = [MedianImputer(["number"]), StandardScaler(["number"])]
    model = Pipeline(
        stages=[
            *numeric_stages,
            OrdinalEncoder(["code"]),
            TargetEncoder(["code"], "label"),
        ]
    ).fit(labelled)
    model.save(f"{tmp_path}/pipeline")
    loaded_model = PipelineModel.load(f"{tmp_path}/pipeline")
    assert sorted(loaded_model.transform(labelled).collect()) == sorted(
        model.transform(labelled).collect()
    )


def test_columns_without_role_default_to_categorical():
    columns = [
        "row_id",
        "periodo",
        "amount",
        "valor_juros",
        "cod_agencia",
        "produto",
        "safra",
    ]
    assert ColumnRoles().categorical(columns) == ["produto", "safra"]
