"""Shared classifier training utilities: bounded stratified sampling and an optimiser."""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from lossbook.session import materialize, temporary_tables

MAX_CLASSES = 1_000
_BUCKETS_PER_HALVING = 16

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class SampleLimits:
    """Size limits for a training sample. ``total_bytes`` is split evenly across classes."""

    rows_per_class: int
    total_bytes: int


def collect_training_sample(
    df: DataFrame,
    labels: DataFrame,
    row_bytes: Column,
    limits: SampleLimits,
    seed: int = 0,
) -> pa.Table:
    """Collect a stratified sample of labelled rows within ``limits``, sorted by ``doc_id``.

    ``labels`` has ``doc_id`` and ``label``; nulls are ignored. ``row_bytes`` gives each row's size. The result has
    the columns of ``df``, plus ``label`` and ``weight``: the number of labelled rows each sampled row represents.

    Rows are hashed by id into buckets of geometrically increasing size, so a few hundred bucket totals summarise
    a class of any size. Buckets are selected smallest first if they fit the limits; rows are never truncated.
    The sample is independent of partitioning, and only ids are shuffled.
    """
    spark = df.sparkSession
    hash_fraction = (
        F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 1
    ) / 2.0**53
    bucket = F.floor(F.log2(hash_fraction) * _BUCKETS_PER_HALVING).alias("lot")
    with temporary_tables(spark):
        valid_labels = labels.select("doc_id", "label").dropna().distinct()
        row_sizes = materialize(
            df.select(
                "doc_id", bucket, F.coalesce(row_bytes, F.lit(0)).alias("size")
            ).join(valid_labels, "doc_id")
        )
        if row_sizes.select("label").distinct().count() > MAX_CLASSES:
            raise ValueError(
                f"The labels have more than {MAX_CLASSES} different values."
            )
        bucket_stats = (
            row_sizes.groupBy("label", "lot")
            .agg(F.count("*").alias("rows"), F.sum("size").alias("bytes"))
            .collect()
        )
        schema = f"label {row_sizes.schema['label'].dataType.simpleString()}, lot bigint, weight double"
        selected_buckets = spark.createDataFrame(
            _select_buckets(bucket_stats, limits), schema
        )
        sampled_ids = (
            row_sizes.join(F.broadcast(selected_buckets), ["label", "lot"])
            .select("doc_id", "label", "weight")
            .distinct()
        )
        sample = df.join(F.broadcast(sampled_ids), "doc_id").toArrow()
    return sample.sort_by([("doc_id", "ascending"), ("label", "ascending")])


def _select_buckets(bucket_stats: list[Row], limits: SampleLimits) -> pa.Table:
    class_count = len({bucket.label for bucket in bucket_stats})
    selected = {"label": [], "lot": [], "weight": []}
    for label, class_buckets in itertools.groupby(
        sorted(bucket_stats), lambda bucket: bucket.label
    ):
        bucket_ids = []
        total_rows = 0
        sampled_rows = 0
        sampled_bytes = 0
        for bucket in class_buckets:
            total_rows += bucket.rows
            if (
                sampled_rows + bucket.rows <= limits.rows_per_class
                and sampled_bytes + bucket.bytes <= limits.total_bytes / class_count
            ):
                bucket_ids.append(bucket.lot)
                sampled_rows = sampled_rows + bucket.rows
                sampled_bytes = sampled_bytes + bucket.bytes
        selected["lot"] += bucket_ids
        selected["label"] += [label] * len(bucket_ids)
        selected["weight"] += [total_rows / max(sampled_rows, 1)] * len(bucket_ids)
    return pa.table(selected)


def sample_balanced_batch(
    indices_by_class: list[np.ndarray], batch_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample about ``batch_size`` row indices, with an equal number from each class."""
    return np.concatenate(
        [
            rng.choice(indices, -(-batch_size // len(indices_by_class)))
            for indices in indices_by_class
        ]
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Adam:
    """Adam optimiser (Kingma and Ba, 2015), with linear learning rate decay to zero over ``steps``."""

    def __init__(self, weights: Weights, learning_rate: float, steps: int):
        self._weights = weights
        self._rate = learning_rate
        self._steps = steps
        self._step = 0
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }

    def descend(self, gradients: Weights) -> None:
        """Run one optimisation step, updating the weights in place."""
        learning_rate = self._rate * (1 - self._step / self._steps)
        self._step += 1
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.01 * (gradient**2 - self._squares[name])
            first_moment = self._means[name] / (1 - 0.9**self._step)
            second_moment = self._squares[name] / (1 - 0.99**self._step)
            # A large epsilon keeps the weights of rare features from changing as fast as those of frequent ones.
            self._weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-3)
            )
