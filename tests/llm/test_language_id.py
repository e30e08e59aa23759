"""Test language identification: training on labelled texts and predicting on held-out texts."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from bevmart.llm.batches import Strings
from bevmart.llm.language_id import (
    identify_languages,
    extract_ngram_features,
    train_language_model,
)
from bevmart.llm.queries import language_predictions
from bevmart.llm.svm import SparseRows, train_svm
from tests.llm.support import (
    SYLLABLES,
    create_docs_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import to_multiset

LABELLED_ROWS = [
    (n, generate_text(n, 40, lang), lang) for lang in SYLLABLES for n in range(30)
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        create_docs_df(spark, LABELLED_ROWS, "lang"), examples_per_side=20
    )


def test_trains_one_svm_per_family_and_per_pair_within_family(model):
    assert model.families == {"Germanic": ("de", "en"), "Romance": ("es", "fr")}
    assert {classes for classes in model.machines if len(classes[0]) == 1} == {
        (("de",), ("en",)),
        (("es",), ("fr",)),
    }


def test_classifies_unseen_texts_case_insensitively(spark, model):
    rows = [
        (n, generate_text(-n, 15, lang), lang)
        for lang in SYLLABLES
        for n in range(1, 20)
    ]
    rows += [(n, text.upper(), lang) for n, text, lang in rows]
    for row in identify_languages(create_docs_df(spark, rows, "lang"), model).collect():
        assert row.lang_pred == row.lang and 0.5 < row.score <= 1


def test_prediction_uses_full_text(spark, model):
    text = generate_text(1, 3_000, "en") + " " + generate_text(2, 30_000, "es")
    assert (
        identify_languages(create_docs_df(spark, [(1, text)]), model).first().lang_pred
        == "es"
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = make_edge_case_rows("123 ... 😀 €", "日")
    predictions = identify_languages(create_docs_df(spark, rows), model).collect()
    assert to_multiset(row[:2] for row in predictions) == to_multiset(rows)
    for row in predictions:
        if any(char.isalpha() for char in row.text or ""):
            assert row.lang_pred in SYLLABLES
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_training_ignores_duplicates_row_order_ids_and_invalid_rows(spark, model):
    noisy_rows = [
        (None, text, lang) for _, text, lang in reversed(LABELLED_ROWS)
    ] + LABELLED_ROWS[:1] * 200
    noisy_rows += [(1, None, "it"), (2, "42", "it"), (3, generate_text(3, 40), None)]
    retrained = train_language_model(
        create_docs_df(spark, noisy_rows, "lang"), examples_per_side=20
    )
    assert retrained.families == model.families
    assert all(
        np.array_equal(retrained.machines[key], value)
        for key, value in model.machines.items()
    )


@pytest.mark.parametrize("labels", [[], ["xx"], ["xx", "yy"]])
def test_handles_no_labels_single_label_and_unknown_families(spark, labels):
    rows = [
        (1, generate_text(1, 60, lang), label) for label, lang in zip(labels, SYLLABLES)
    ]
    model = train_language_model(create_docs_df(spark, rows, "lang"))
    prediction = identify_languages(
        create_docs_df(spark, [(1, generate_text(2, 60))]), model
    ).first()
    assert prediction.lang_pred == ("xx" if labels else "und")


def test_features_do_not_depend_on_other_texts_in_batch():
    single = extract_ngram_features(Strings.of(pa.array(["ab cd"])))
    batched = extract_ngram_features(
        Strings.of(pa.array(["x", "ab cd", "", "yz"]))
    ).where(np.arange(4) == 1)
    assert np.array_equal(single.columns, batched.columns)
    assert np.array_equal(single.values, batched.values)


def test_features_do_not_depend_on_chunk_size(monkeypatch):
    texts = Strings.of(pa.array([generate_text(1, 300, "fr"), "ab"]))
    unchunked = extract_ngram_features(texts)
    monkeypatch.setattr("bevmart.llm.language_id._STEP", 7)
    chunked = extract_ngram_features(texts)
    assert np.array_equal(unchunked.columns, chunked.columns)
    assert np.array_equal(unchunked.values, chunked.values)


def test_svm_finds_maximum_margin():
    # Of the 1-D points 2, -2 and 5, only 2 and -2 are support vectors, so the weight is 0.5.
    features = SparseRows(np.zeros(3, int), np.array([2.0, -2.0, 5.0]), np.arange(4))
    assert train_svm(features, np.array([1, -1, 1]), 1, cost=1e4)[0] == pytest.approx(
        0.5, abs=0.01
    )


def test_held_out_accuracy_on_sample_corpus(spark, larger_sample):
    labels = spark.read.parquet(f"{larger_sample}/documents.parquet").select(
        "doc_id", "lang"
    )
    held_out = (
        language_predictions(spark, larger_sample)
        .where("held_out")
        .join(labels, "doc_id")
    )
    assert (
        held_out.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[
            0
        ]
        > 0.97
    )
