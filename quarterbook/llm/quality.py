"""Semi-supervised document quality classification using co-training (Blum and Mitchell, 1998).

One classifier uses content features and the other uses page metadata. In each round, Spark scores
unlabelled documents with both, and each classifier's confident predictions become pseudo-labels for
the other. Finally, both are calibrated on a held-out set and combined.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, lit

from quarterbook.llm.frames import (
    Batches,
    bounded_sample,
    select_with_text_hash,
    join_documents,
    map_texts,
    uniform,
    select_consistent_labels,
)
from quarterbook.llm.linear import LinearModel, calibrate, fit_linear, logistic_loss
from quarterbook.llm.quality_views import content_view, metadata_view
from quarterbook.operators.grouping import skew_splittable_join
from quarterbook.workspace import materialize_as_table

VIEWS = {"content": content_view, "metadata": metadata_view}
# Hold out every Nth labelled row for calibration, provided each class has at least N rows.
CALIBRATION_EVERY = 4


@dataclass(frozen=True)
class QualityModel:
    """Calibrated per-view classifiers, their combining model, and per-view pseudo-label counts."""

    views: dict[str, LinearModel]
    combined: LinearModel
    pseudo_labels: dict[str, int]


def _unpack_features(packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        np.frombuffer(b"".join(packed.to_pylist()), np.uint8).reshape(len(packed), -1)
        / 255
    )


def _predict_log_odds(
    features: DataFrame, classifiers: dict[str, LinearModel]
) -> DataFrame:
    """Return `doc_id`, `text_hash` and a column of predicted log odds named after each view."""
    keys = ["doc_id", "text_hash"]

    def predict_batches(batches: Batches) -> Batches:
        for batch in batches:
            log_odds = {
                view: model(_unpack_features(batch[view]))
                for view, model in classifiers.items()
            }
            yield pa.record_batch({key: batch[key] for key in keys} | log_odds)

    fields = [
        features.select(keys).schema.toDDL(),
        *(f"{view} double" for view in classifiers),
    ]
    return features.select(*keys, *classifiers).mapInArrow(
        predict_batches, ", ".join(fields)
    )


def extract_document_features(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return `doc_id`, `text_hash`, both feature views and `label` for each row of `docs`.

    Each feature is quantized to one byte. `docs` must have `text`, `source` and `lang`; nulls are
    treated as empty strings. `labels` has a `quality` of 1 or 0. The output `label` is null when
    the input label is missing, null or conflicting.
    """

    def extract_features(chunk: pa.RecordBatch) -> list:
        quantized = (
            np.rint(255 * view(chunk)).astype(np.uint8) for view in VIEWS.values()
        )
        return [list(map(bytes, matrix)) for matrix in quantized]

    features = map_texts(
        select_with_text_hash(docs, "source", "lang"),
        extract_features,
        "content binary, metadata binary",
    )
    # Force a sort-merge join: labels compress so well that Spark's file size estimate would lead
    # it to broadcast millions of rows.
    consistent_labels = select_consistent_labels(labels, "quality").hint("merge")
    labelled = skew_splittable_join(features, consistent_labels, ["doc_id"], "left")
    return materialize_as_table(labelled.drop("source", "lang"))


def pseudo_labels(
    unlabelled: DataFrame, classifiers: dict[str, LinearModel], confidence: float
) -> DataFrame:
    """Return the rows with a confident prediction and no conflicting one, with that `label`.

    `<view>_vote` indicates whether that view reached `confidence`. Voting and filtering run in one
    step, because filtering on a Python UDF column would evaluate it again in a second Python worker
    in every task.
    """
    min_log_odds = np.log(confidence / (1 - confidence))
    features = unlabelled.drop("label")

    def label_batches(batches: Batches) -> Batches:
        for batch in batches:
            net_votes = np.zeros(len(batch))
            for view, classifier in classifiers.items():
                log_odds = classifier(_unpack_features(batch[view]))
                is_confident = np.abs(log_odds) >= min_log_odds
                net_votes += np.sign(log_odds) * is_confident
                batch = batch.append_column(f"{view}_vote", pa.array(is_confident))
            labels = pa.array((net_votes > 0).astype(np.int32))
            yield batch.append_column("label", labels).filter(net_votes != 0)

    added_fields = [*(f"{view}_vote boolean" for view in classifiers), "label int"]
    return features.mapInArrow(
        label_batches, ", ".join([features.schema.toDDL(), *added_fields])
    )


def _sample_pseudo_labels(
    unlabelled: DataFrame,
    classifiers: dict[str, LinearModel],
    confidence: float,
    limit: int,
    sample_key: Column,
) -> pa.Table:
    """Return up to `limit` pseudo-labelled rows with the lowest `sample_key`.

    The key is independent of the predictions, so the rows with the lowest keys are scored first.
    Once enough are labelled, no other row can enter the sample, which saves the remaining rows a
    round trip through Python.
    """
    fraction = (2 * limit + 50) / max(unlabelled.count(), 1)
    while True:
        pseudo_labelled = pseudo_labels(
            unlabelled.filter(sample_key < fraction), classifiers, confidence
        )
        sample = pseudo_labelled.orderBy(sample_key).limit(limit).toArrow()
        if len(sample) == limit or fraction >= 1:
            return sample
        fraction *= 8


def _fit_classifier(view: str, train_set: pa.Table, penalty: float) -> LinearModel:
    return fit_linear(
        _unpack_features(train_set[view]),
        train_set["label"].to_numpy(),
        logistic_loss,
        penalty,
    )


def _calibrate_classifier(
    view: str, classifier: LinearModel, holdout_set: pa.Table
) -> LinearModel:
    (slope,), intercept = calibrate(
        classifier(_unpack_features(holdout_set[view]))[:, None],
        holdout_set["label"].to_numpy(),
    )
    return LinearModel(slope * classifier.weights, slope * classifier.bias + intercept)


def co_train(
    features: DataFrame,
    max_labelled: int = 8000,
    exchanges: int = 3,
    labels_per_exchange: int = 1000,
    confidence: float = 0.95,
    penalty: float = 0.1,
) -> QualityModel:
    """Co-train a quality model on the output of `extract_document_features`.

    The classifiers are fitted on a hash-based sample of at most `max_labelled` labelled rows. Each
    of the `exchanges` rounds adds at most `labels_per_exchange` pseudo-labels, sampled from all
    rows that reach `confidence`. If either class is absent, every document scores 0.5.
    """
    labelled = features.filter("label IS NOT NULL")
    seed_set = bounded_sample(labelled, max_labelled, "doc_id", "text_hash").select(
        *VIEWS, "label"
    )
    seed_set = seed_set.toArrow().sort_by("label")
    minority_count = np.bincount(seed_set["label"].to_numpy(), minlength=2).min()
    if not minority_count:
        return QualityModel({}, LinearModel(np.zeros(0), 0.0), {})
    is_holdout = np.arange(len(seed_set)) % CALIBRATION_EVERY == 0
    train_set, holdout_set = seed_set.filter(~is_holdout), seed_set.filter(is_holdout)
    if minority_count < CALIBRATION_EVERY:
        train_set = holdout_set = seed_set

    train_by_view = dict.fromkeys(VIEWS, train_set)
    classifiers = {view: _fit_classifier(view, train_set, penalty) for view in VIEWS}
    unlabelled = features.filter("label IS NULL")
    for iteration in range(exchanges):
        sample_key = uniform(lit(iteration), "doc_id", "text_hash")
        sample = _sample_pseudo_labels(
            unlabelled, classifiers, confidence, labels_per_exchange, sample_key
        )
        for view, other_view in zip(VIEWS, reversed(VIEWS)):
            added = sample.filter(sample[f"{other_view}_vote"]).select(
                seed_set.column_names
            )
            train_by_view[view] = pa.concat_tables(
                [train_by_view[view], added], promote_options="default"
            )
            classifiers[view] = _fit_classifier(view, train_by_view[view], penalty)

    calibrated = {
        view: _calibrate_classifier(view, classifiers[view], holdout_set)
        for view in VIEWS
    }
    log_odds = np.column_stack(
        [calibrated[view](_unpack_features(holdout_set[view])) for view in VIEWS]
    )
    added = {view: len(train_by_view[view]) - len(train_set) for view in VIEWS}
    return QualityModel(
        calibrated, calibrate(log_odds, holdout_set["label"].to_numpy()), added
    )


def score_quality(
    features: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `content_score`, `metadata_score`, `score` and `keep` per row.

    Scores are probabilities of good quality, and `keep` is true when `score` >= `threshold`. A
    row's own label is ignored. Empty texts are scored normally and duplicate rows are preserved.
    """

    def sigmoid(log_odds: Column) -> Column:
        return 1 / (1 + exp(-log_odds))

    view_log_odds = {view: col(view) for view in model.views}
    terms = (
        float(weight) * x
        for weight, x in zip(model.combined.weights, view_log_odds.values())
    )
    predictions = _predict_log_odds(features, model.views)
    return predictions.select(
        "doc_id",
        "text_hash",
        *(
            sigmoid(view_log_odds.get(view, lit(0.0))).alias(f"{view}_score")
            for view in VIEWS
        ),
        sigmoid(sum(terms, lit(model.combined.bias))).alias("score"),
    ).withColumn("keep", col("score") >= threshold)


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Co-train a model on `docs` and drop rows scoring below `threshold`, leaving others unchanged.

    If a row is rejected, all rows with the same ID and text are dropped.
    """
    features = extract_document_features(docs, labels)
    rejected = score_quality(features, co_train(features), threshold).filter("NOT keep")
    return join_documents(docs, rejected.select("doc_id", "text_hash"), "left_anti")
