"""Semi-supervised document quality classification using co-training (Blum and Mitchell, 1998).

One classifier uses only content features, the other only page metadata. In each round both score all unlabelled
documents, and each one's most confident predictions become pseudo-labels for the other. Finally, each view is
calibrated on held-out labels and the two are combined.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossbook.llm.logistic import SparseRows, fit_logistic
from lossbook.llm.quality_views import VIEWS, build_document_views, to_sparse_rows
from lossbook.llm.training import SampleLimits, collect_training_sample
from lossbook.llm.words import chunks
from lossbook.session import materialize, temporary_tables

_CALIBRATION_DIVISOR = 4


@dataclass(frozen=True)
class CoTrainingSettings:
    """Co-training hyperparameters.

    In each round, each view pseudo-labels at most ``nominees_per_class`` documents per class, each with a predicted
    probability of at least ``min_confidence``. Pseudo-labels have weight ``pseudo_label_weight``; true labels have 1.
    """

    sample: SampleLimits = SampleLimits(rows_per_class=2_500, total_bytes=12 << 20)
    metadata_columns: tuple[str, ...] = ("source", "lang")
    rounds: int = 3
    nominees_per_class: int = 200
    min_confidence: float = 0.9
    pseudo_label_weight: float = 0.3
    ridge: float = 0.03
    seed: int = 0


class QualityModel(NamedTuple):
    """Per-view coefficients and calibrations, the ensemble weights, and the pseudo-labels assigned in training.

    The last element of every vector is an intercept. ``pseudo_labels`` has ``doc_id``, ``label``, the ``teacher``
    view and the ``round``.
    """

    coefficients: dict[str, np.ndarray]
    calibrations: dict[str, np.ndarray]
    combination: np.ndarray
    pseudo_labels: pa.Table


def classify_quality(
    documents: DataFrame,
    labels: DataFrame,
    settings: CoTrainingSettings = CoTrainingSettings(),
) -> DataFrame:
    """Co-train on ``labels`` (``doc_id`` and a ``quality`` of 0 or 1 for part of the corpus) and score every document.

    Returns one row per input row, including duplicates, with ``doc_id``, ``score`` (the probability of quality 1),
    ``predicted`` (1 if the score is at least 0.5), and the per-view ``content_score`` and ``metadata_score``. Null
    text is treated as empty, a null metadata field is its own category, and null labels are ignored. If there are
    no labels, all scores are 0.5.
    """
    with temporary_tables(documents.sparkSession) as keep:
        views = materialize(build_document_views(documents, settings.metadata_columns))
        return keep(score_views(views, co_train(views, labels, settings)))


def co_train(
    views: DataFrame,
    labels: DataFrame,
    settings: CoTrainingSettings = CoTrainingSettings(),
) -> QualityModel:
    """Fit both classifiers on a labelled sample plus pseudo-labels for the unlabelled documents.

    ``views`` should be the materialized output of ``build_document_views``.
    """
    labels = labels.select(
        "doc_id", (F.col("quality").cast("int") != 0).alias("label")
    ).dropna()
    row_bytes = F.length("content") + F.length("metadata")
    sample = collect_training_sample(
        views, labels, row_bytes, settings.sample, settings.seed
    ).sort_by("label")
    is_held_out = (
        np.arange(len(sample)) % _CALIBRATION_DIVISOR == _CALIBRATION_DIVISOR - 1
    )
    train_set = sample.filter(~is_held_out)
    holdout = sample.filter(is_held_out)

    shared_fields = sample.select(["doc_id", *VIEWS, "label"]).schema
    pseudo_labels = pa.schema(
        [*shared_fields, ("teacher", pa.string()), ("round", pa.int32())]
    ).empty_table()
    model = _fit_model(train_set, pseudo_labels, holdout, settings)
    for round_index in range(settings.rounds):
        new_labels = _select_confident_examples(
            views, labels, model, settings
        ).withColumn("round", F.lit(round_index))
        new_labels = (
            new_labels.select(pseudo_labels.column_names).toArrow().sort_by("doc_id")
        )
        if not len(new_labels):
            break
        pseudo_labels = pa.concat_tables(
            [pseudo_labels, new_labels.cast(pseudo_labels.schema)]
        )
        model = _fit_model(train_set, pseudo_labels, holdout, settings)
    return model


def score_views(views: DataFrame, model: QualityModel) -> DataFrame:
    """Score the output of ``build_document_views`` for any corpus, with the same schema as ``classify_quality``."""
    *slopes, intercept = model.combination.tolist()
    score = _logit_to_probability(
        sum(slope * F.col(view) for slope, view in zip(slopes, VIEWS)) + intercept
    )
    return _compute_logits(views, model).select(
        "doc_id",
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
        *(_logit_to_probability(F.col(view)).alias(f"{view}_score") for view in VIEWS),
    )


def _fit_model(
    train_set: pa.Table,
    pseudo_labels: pa.Table,
    holdout: pa.Table,
    settings: CoTrainingSettings,
) -> QualityModel:
    """Fit each view on the true labels and the other view's pseudo-labels, then calibrate and combine the views.

    Calibration and combination weight the holdout set to match the true class distribution. They are regularized
    toward the identity mapping and a simple average of the logits, respectively.
    """
    holdout_labels = holdout["label"].to_numpy()
    holdout_weights = holdout["weight"].to_numpy()
    holdout_weights = (
        holdout_weights * len(holdout_weights) / max(holdout_weights.sum(), 1)
    )
    coefficients = {}
    calibrations = {}
    calibrated = []
    for view in VIEWS:
        from_other_view = pseudo_labels.filter(pc.field("teacher") != view)
        features = to_sparse_rows(
            pa.chunked_array(
                train_set[view].chunks + from_other_view[view].chunks,
                train_set[view].type,
            )
        )
        targets = np.append(
            train_set["label"].to_numpy(), from_other_view["label"].to_numpy()
        )
        weights = np.repeat(
            [1, settings.pseudo_label_weight], [len(train_set), len(from_other_view)]
        )
        coefficients[view] = fit_logistic(features, targets, weights, settings.ridge)

        logits = SparseRows.of(to_sparse_rows(holdout[view]).times(coefficients[view]))
        calibrations[view] = fit_logistic(
            logits, holdout_labels, holdout_weights, ridge=1, prior=np.array([1, 0])
        )
        calibrated.append(logits.times(calibrations[view]))
    combination = fit_logistic(
        SparseRows.of(*calibrated),
        holdout_labels,
        holdout_weights,
        ridge=4,
        prior=np.array([0.5, 0.5, 0]),
    )
    return QualityModel(
        coefficients, calibrations, combination, pseudo_labels.drop_columns(VIEWS)
    )


def _select_confident_examples(
    views: DataFrame,
    labels: DataFrame,
    model: QualityModel,
    settings: CoTrainingSettings,
) -> DataFrame:
    """Return views and pseudo-labels for each classifier's most confident unlabelled documents, breaking ties by ID."""
    pseudo_labelled_ids = views.sparkSession.createDataFrame(
        model.pseudo_labels.select(["doc_id"]), "doc_id bigint"
    )
    unlabelled = _compute_logits(views, model).join(
        labels.select("doc_id").union(pseudo_labelled_ids), "doc_id", "left_anti"
    )
    candidates = materialize(unlabelled.filter("doc_id IS NOT NULL"))
    min_logit = float(np.log(settings.min_confidence / (1 - settings.min_confidence)))
    top_candidates = (
        candidates.filter(F.col(view) * sign >= min_logit)
        .orderBy(F.col(view) * -sign, "doc_id")
        .limit(settings.nominees_per_class)
        .select("doc_id", F.lit(sign > 0).alias("label"), F.lit(view).alias("teacher"))
        for view in VIEWS
        for sign in (1, -1)
    )
    pseudo_labels = F.broadcast(functools.reduce(DataFrame.union, top_candidates))
    return views.join(pseudo_labels, "doc_id").dropDuplicates(["doc_id", "teacher"])


def _compute_logits(views: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and one calibrated logit column per view, named after the view."""

    def logit_column(view: str) -> Column:
        coefficients, (slope, intercept) = (
            model.coefficients[view],
            model.calibrations[view],
        )

        def score_batch(vectors: pa.Array) -> pa.Array:
            raw_logits = np.concatenate(
                [
                    to_sparse_rows(vectors[rows]).times(coefficients)
                    for rows in chunks(vectors)
                ]
            )
            return pa.array(slope * raw_logits + intercept)

        return F.arrow_udf(score_batch, "double")(view).alias(view)

    return views.select("doc_id", *map(logit_column, VIEWS))


def _logit_to_probability(logit: Column) -> Column:
    return 1 / (1 + F.exp(-logit))
