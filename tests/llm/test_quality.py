"""Quality filter tests. The low-quality texts are deliberately corrupted."""

import random

import numpy as np
import pytest

from quarterbook.llm import quality
from quarterbook.llm.frames import uniform
from quarterbook.llm.linear import (
    LinearModel,
    fit_linear,
    logistic_loss,
    sigmoid,
    squared_hinge_loss,
)
from quarterbook.llm.quality import (
    co_train,
    extract_document_features,
    drop_low_quality,
    pseudo_labels,
    score_quality,
)
from tests.llm.corpus import SCHEMAS, documents, generate_text, with_edge_case_rows
from tests.support import assert_same_rows, make_df, to_sorted_tuples


def corrupt_text(text, kind):
    words = text.split()
    return [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(words[:1] * len(words)),
    ][kind]


def test_co_training_classifies_unlabelled_documents_correctly(spark):
    rng = random.Random(10)
    texts = [generate_text(rng, rng.randint(30, 200)) for _ in range(600)]
    rows = with_edge_case_rows(
        [text if n % 5 else corrupt_text(text, n % 3) for n, text in enumerate(texts)]
    )
    labels = [(n, int(n % 5 > 0), 0) for n in range(120)]
    labels += [labels[0], (1, 0, 0), (200, None, 0), (None, 0, 0)]
    features_df = extract_document_features(
        documents(spark, rows), make_df(spark, labels, SCHEMAS["labels"])
    )
    model = co_train(features_df, labels_per_exchange=100)
    assert all(0 < count <= 300 for count in model.pseudo_labels.values())
    scored = score_quality(features_df, model).collect()
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    unlabelled = [row for row in scored if row.doc_id in range(120, 600)]
    assert all(row.keep == (row.doc_id % 5 > 0) for row in unlabelled)
    for view in ("content_score", "metadata_score"):
        assert np.mean([(row[view] > 0.5) == row.keep for row in unlabelled]) > 0.95


def test_assigns_pseudo_label_when_one_view_is_confident_and_none_disagrees(
    spark, capsys
):
    negative = bytes([0])
    uncertain = bytes([128])
    positive = bytes([255])
    views = [
        (positive, positive),
        (positive, uncertain),
        (uncertain, negative),
        (positive, negative),
        (uncertain, uncertain),
    ]
    rows = [(n, *pair) for n, pair in enumerate(views)]
    classifiers = dict.fromkeys(
        ["content", "metadata"], LinearModel(np.array([10.0]), -5.0)
    )
    labelled_df = pseudo_labels(
        make_df(spark, rows, "doc_id long, content binary, metadata binary"),
        classifiers,
        0.95,
    )
    assert to_sorted_tuples(
        labelled_df, "doc_id", "content_vote", "metadata_vote", "label"
    ) == [
        (0, True, True, 1),
        (1, True, False, 1),
        (2, False, True, 0),
    ]
    labelled_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("MapInArrow") == 1 and "EvalPython" not in plan


def test_keeps_all_documents_when_there_are_no_negative_labels(spark):
    docs = documents(spark, [(1, "a | b"), (1, "a | b"), (2, None), (None, "c")])
    assert_same_rows(
        drop_low_quality(docs, make_df(spark, [(1, 1, 0)], SCHEMAS["labels"])), docs
    )


def test_fit_linear_recovers_known_coefficients():
    rng = np.random.default_rng(11)
    features = rng.normal(size=(20_000, 2))
    labels = rng.random(20_000) < sigmoid(features @ [2, -1] + 0.5)
    logistic_model = fit_linear(features, labels, logistic_loss, 0.1)
    assert [*logistic_model.weights, logistic_model.bias] == pytest.approx(
        [2, -1, 0.5], abs=0.07
    )
    svm_model = fit_linear(
        np.array([[1.0], [3.0], [9.0]]), np.array([0, 1, 1]), squared_hinge_loss, 1e-3
    )
    assert [*svm_model.weights, svm_model.bias] == pytest.approx([1, -2], abs=0.01)


def test_co_training_round_scores_only_a_sample_in_python(spark, monkeypatch):
    row_counts = []

    def pseudo_labels_spy(df, *args):
        row_counts.append(df.count())
        return pseudo_labels(df, *args)

    monkeypatch.setattr(quality, "pseudo_labels", pseudo_labels_spy)
    views = (f"if(id % 2 = 0, X'00', X'FF') AS {view}" for view in quality.VIEWS)
    features_df = spark.range(20_000).selectExpr(
        "id AS doc_id",
        "id AS text_hash",
        *views,
        "if(id < 400, int(id % 2), NULL) AS label",
    )
    model = co_train(features_df, exchanges=1, labels_per_exchange=50)
    assert set(model.pseudo_labels.values()) == {50} and sum(row_counts) < 500


@pytest.mark.parametrize("limit", [10, 100])
def test_rare_pseudo_label_sampling_matches_full_scan(spark, limit):
    views = (f"if(id % 100 = 0, X'FF', X'80') AS {view}" for view in quality.VIEWS)
    df = spark.range(5000).selectExpr("id AS doc_id", *views)
    sample_key = uniform("doc_id")
    classifiers = dict.fromkeys(quality.VIEWS, LinearModel(np.array([10.0]), -5.0))
    expected = pseudo_labels(df, classifiers, 0.95).orderBy(sample_key).limit(limit)
    assert_same_rows(
        quality._sample_pseudo_labels(df, classifiers, 0.95, limit, sample_key),
        expected,
    )


def test_small_labels_table_is_not_broadcast(spark, monkeypatch, capsys):
    monkeypatch.setattr(quality, "materialize_as_table", lambda df: df)
    labels = make_df(spark, [(1, 1, 0)], SCHEMAS["labels"])
    features_df = extract_document_features(
        documents(spark, [(1, "a"), (2, "b")]), labels
    )
    assert to_sorted_tuples(features_df, "doc_id", "label") == [(1, 1), (2, None)]
    features_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
