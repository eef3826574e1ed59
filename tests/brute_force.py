"""Unoptimised pandas and NumPy reference implementations of the preprocessing and linear models."""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd

from panelcast.plans.features_sql import CATEGORY_FEATURE_NAMES, MODEL_TABLE_SQL
from panelcast.plans.splitting_sql import DATASET_SPLIT_SQL
from panelcast.plans.streams_sql import PROPOSAL_FEATURES_SQL
from tests.comparison import run_sql


@cache
def model_rows(data_dir: str) -> pd.DataFrame:
    """Load the dated rows of the modelling table with their split and position, indexed by row id."""
    sql = f"SELECT * FROM ({MODEL_TABLE_SQL}) JOIN ({DATASET_SPLIT_SQL}) USING (row_id, month) ORDER BY row_id"
    return run_sql(sql, data_dir).to_pandas(date_as_object=False).set_index("row_id")


def load_proposal_rows(data_dir: str) -> pd.DataFrame:
    """Load the deduplicated, dated proposals with their features, indexed by proposal id."""
    attributes_sql = "SELECT DISTINCT * EXCLUDE (emitente_categoria) FROM credit_proposals WHERE periodo IS NOT NULL"
    sql = f"SELECT * FROM ({PROPOSAL_FEATURES_SQL}) JOIN ({attributes_sql}) USING (proposal_id) ORDER BY proposal_id"
    return (
        run_sql(sql, data_dir).to_pandas(date_as_object=False).set_index("proposal_id")
    )


def training_rows(df: pd.DataFrame) -> pd.DataFrame:
    return df[(df.split == "train") & (df.amount >= 0)]


def prepare_features(
    train_df: pd.DataFrame, df: pd.DataFrame, labels: pd.Series
) -> pd.DataFrame:
    """Build the feature matrix for ``df``. Target encodings are cross-fitted when ``df`` is ``train_df``."""
    features = {}
    for name in CATEGORY_FEATURE_NAMES:
        train_values = train_df[name].dropna()
        fill_value = train_values.median() if len(train_values) else 0
        features[f"tr_num__{name}"] = _standardise(
            train_df[name].fillna(fill_value), df[name].fillna(fill_value)
        ) * bool(len(train_values))
    for name in ("emitente_categoria", "finalidade", "produto"):
        ordinal_codes = {
            category: code
            for code, category in enumerate(
                sorted(set(train_df[name].fillna("missing")))
            )
        }
        features[f"tr_cat__{name}"] = (
            df[name].fillna("missing").map(ordinal_codes).fillna(-1)
        )
    features["tr_data__mes"] = _standardise(train_df.month.dt.month, df.month.dt.month)
    features["tr_data__ano"] = _standardise(train_df.month.dt.year, df.month.dt.year)
    for name in ("cod_central", "cod_agencia", "cod_cooperativa"):
        train_values, values = train_df[name].astype(float).astype(str), df[
            name
        ].astype(float).astype(str)
        if df is train_df:
            fold_masks = [train_df.index % 5 == fold for fold in range(5)]
            features[f"tr_cods__{name}"] = pd.concat(
                _target_encode(train_values[~mask], labels[~mask], train_values[mask])
                for mask in fold_masks
            )
        else:
            features[f"tr_cods__{name}"] = _target_encode(train_values, labels, values)
    return pd.DataFrame(features, index=df.index, dtype=float)


def fit_ridge(
    features: np.ndarray, labels: np.ndarray, penalty: float = 1.0
) -> tuple[np.ndarray, float]:
    """Fit ridge regression by least squares on the augmented design matrix. Return coefficients and intercept."""
    means = features.mean(axis=0)
    num_features = features.shape[1]
    augmented_matrix = np.vstack(
        [features - means, np.sqrt(penalty) * np.eye(num_features)]
    )
    weights = np.linalg.lstsq(
        augmented_matrix,
        np.append(labels - labels.mean(), np.zeros(num_features)),
        rcond=None,
    )[0]
    return weights, labels.mean() - means @ weights


def predict_ridge(
    train_df: pd.DataFrame, df: pd.DataFrame, penalty: float = 1.0, log: bool = False
) -> pd.Series:
    labels = np.log1p(train_df.amount) if log else train_df.amount
    weights, intercept = fit_ridge(
        prepare_features(train_df, train_df, labels).to_numpy(),
        labels.to_numpy(),
        penalty,
    )
    predictions = prepare_features(train_df, df, labels) @ weights + intercept
    with np.errstate(over="ignore"):
        return np.expm1(predictions) if log else predictions


def split_expanding_folds(
    sorted_df: pd.DataFrame,
) -> list[tuple[pd.DataFrame, pd.DataFrame]]:
    """Return the training and validation sets of three expanding-window folds."""
    fold_size = len(sorted_df) // 4
    validation_starts = [len(sorted_df) - (3 - fold) * fold_size for fold in range(3)]
    return [
        (sorted_df.iloc[:start], sorted_df.iloc[start : start + fold_size])
        for start in validation_starts
    ]


def tweedie_deviance(actual: pd.Series, prediction: pd.Series | float) -> float:
    """Return the mean Tweedie deviance at power 1.5, ignoring negative actuals."""
    actual = actual[actual >= 0]
    return (
        4 * (np.sqrt(actual) - np.sqrt(prediction)) ** 2 / np.sqrt(prediction)
    ).mean()


def min_log_linear_deviance(features: pd.DataFrame, labels: pd.Series) -> float:
    """Return the minimum deviance of a log-linear model, using damped Newton steps in an orthonormal basis."""
    design_matrix = np.column_stack(
        [np.ones(len(features)), features / features.abs().max().replace(0, 1)]
    )
    basis = np.linalg.svd(design_matrix, full_matrices=False)[0][
        :, : np.linalg.matrix_rank(design_matrix)
    ]
    log_predictions = np.full(len(labels), np.log(labels.mean()))
    for _ in range(100):
        label_term = labels.to_numpy() * np.exp(-log_predictions / 2)
        prediction_term = np.exp(log_predictions / 2)
        hessian = basis.T @ (basis * (label_term + prediction_term)[:, None] / 2)
        log_predictions -= (
            basis
            @ np.linalg.lstsq(
                hessian, basis.T @ (prediction_term - label_term), rcond=None
            )[0]
            / 4
        )
    return tweedie_deviance(labels, pd.Series(np.exp(log_predictions), labels.index))


def _standardise(train_values: pd.Series, values: pd.Series) -> pd.Series:
    return (values - train_values.mean()) / (
        train_values.std(ddof=0) if train_values.nunique() > 1 else 1
    )


def _target_encode(
    train_values: pd.Series, labels: pd.Series, values: pd.Series
) -> pd.Series:
    labels_by_code = labels.groupby(train_values)
    scaled_variance = labels.var(ddof=0) * labels_by_code.count()
    shrinkage_factor = scaled_variance / (scaled_variance + labels_by_code.var(ddof=0))
    return values.map(
        shrinkage_factor * labels_by_code.mean()
        + (1 - shrinkage_factor) * labels.mean()
    ).fillna(labels.mean())
