import numpy as np
import pytest

from panelcast.llm.language_id import LanguageModel, filter_identified_languages
from panelcast.llm.svm import fit_svm
from panelcast.sources.tables import create_local_frame
from tests.llm.made_up_corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    collect_sorted_rows,
    with_conflicting_columns,
)

# Synthetic languages labelled with real language codes. Languages in the same family share most of their alphabet.
ALPHABETS = {
    "es": "aeiolrsnñ",
    "pt": "aeiolrsnç",
    "it": "aeiolrsnz",
    "de": "euchtkgwß",
    "nl": "euchtkgwj",
    "xx": "ярус",
}


def make_labelled_texts(spark, rows):
    return with_conflicting_columns(
        create_local_frame(spark, rows, "text string, lang string")
    )


@pytest.fixture(scope="module")
def lessons():
    return [
        (random_text(seed, 30, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for seed in range(40)
    ]


@pytest.fixture(scope="module")
def model(spark, lessons):
    return LanguageModel.fit(
        make_labelled_texts(
            spark, [*lessons, (None, "es"), ("123", "zz"), ("abc", None)]
        ),
        25,
    )


def test_trains_svms_only_for_families_and_within_family_pairs(model):
    assert model.families == (("de", "nl"), ("es", "it", "pt"), ("xx",))
    assert len(model.machines) == 3 + 1 + 3


def test_predicts_language_of_unseen_texts(spark, model):
    test_examples = [
        (random_text(seed, 20, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for seed in range(100, 120)
    ]
    rows = collect_sorted_rows(model.predict(make_labelled_texts(spark, test_examples)))
    assert all(
        row["lang_pred"] == row["lang"] and 0 < row["score"] <= 1 for row in rows
    )
    assert filter_identified_languages(
        make_labelled_texts(spark, test_examples), model
    ).count() == len(test_examples)


def test_handles_edge_cases_and_does_not_truncate_long_texts(spark, model):
    long_text = f"{random_text(1, 2000, ALPHABETS['es'])} {random_text(2, 200_000, ALPHABETS['nl'])}"
    docs_df = (
        make_documents(spark, [*EDGE_CASE_TEXTS, long_text])
        .withColumnRenamed("doc_id", "n")
        .selectExpr("*", "'old' AS Score")
    )
    rows = collect_sorted_rows(model.predict(docs_df))
    assert [index for index, row in enumerate(rows) if row["lang_pred"] == "und"] == [
        0,
        1,
        2,
        4,
    ]
    assert (
        rows[0]["score"] == 0
        and rows[6]["score"] == rows[7]["score"]
        and rows[-1]["lang_pred"] == "nl"
    )
    identified_rows = collect_sorted_rows(filter_identified_languages(docs_df, model))
    assert (identified_rows[-1]["lang"], identified_rows[-1]["Score"]) == (
        "nl",
        "old",
    ) and not {0, 1, 2, 4} & {row["n"] for row in identified_rows}


def test_fit_is_invariant_to_row_order_and_duplicates(spark, lessons, model):
    refitted_model = LanguageModel.fit(
        make_labelled_texts(spark, lessons[::-1] + lessons[:50]), 25
    )
    assert all(
        np.array_equal(refitted_model.machines[svm_key], weights)
        for svm_key, weights in model.machines.items()
    )


@pytest.mark.parametrize(
    "rows, expected", [([], ("und", 0.0)), ([("abc", "en")], ("en", 1.0))]
)
def test_handles_fewer_than_two_languages(spark, rows, expected):
    model = LanguageModel.fit(make_labelled_texts(spark, rows))
    docs_df = make_documents(spark, ["xyz", "42"])
    assert [
        (row["lang_pred"], row["score"])
        for row in collect_sorted_rows(model.predict(docs_df))
    ] == [expected, ("und", 0.0)]
    assert [
        row["text"]
        for row in collect_sorted_rows(filter_identified_languages(docs_df, model))
    ] == ["xyz"]


def test_svm_converges_to_objective_minimum():
    rng = np.random.default_rng(0)
    features = rng.standard_normal((80, 5))
    labels = np.sign(features[:, 0] + rng.standard_normal(80))
    weights = fit_svm(
        [(np.arange(5), row) for row in features], labels, 5, tolerance=1e-8
    )
    gradient = (
        weights
        - 2 * (np.maximum(1 - labels * (features @ weights), 0) * labels) @ features
    )
    assert np.abs(gradient).max() < 1e-5
