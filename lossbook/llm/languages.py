"""Language identification with a byte-level convolutional neural network.

Filters of several widths are convolved over the byte embeddings of a fixed-length window. Their activations are
max-pooled and passed to a softmax classifier that predicts the window's language (Kim, 2014). A text's windows overlap
just enough for every filter to cover every position, and their predictions are averaged, weighted by window length.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossbook.llm.arrays import lengths_to_offsets
from lossbook.llm.corpus import apply_text_udf, valid_utf8_text
from lossbook.llm.training import (
    Adam,
    SampleLimits,
    Weights,
    sample_balanced_batch,
    collect_training_sample,
)
from lossbook.llm.words import sliding_windows

UNDETERMINED = "und"
MIN_SCORE = 0.5
_PADDING = 256
_WINDOWS_PER_PASS = 32


@dataclass(frozen=True)
class LanguageSettings:
    """Network architecture and training hyperparameters. Larger language sets need more filters and steps."""

    sample: SampleLimits = SampleLimits(rows_per_class=2_000, total_bytes=16 << 20)
    window: int = 128
    filter_widths: tuple[int, ...] = (2, 3, 4)
    filters_per_width: int = 16
    embedding_size: int = 8
    steps: int = 600
    windows_per_step: int = 128
    learning_rate: float = 0.03
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A language identification network and its output labels."""

    settings: LanguageSettings
    languages: tuple[str, ...]
    weights: Weights

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Predict each text's most likely language (``lang_pred``) and its probability (``score``)."""
        data, lengths = _encode_padded_texts(texts)
        width = self.settings.window
        windows = sliding_windows(
            lengths, width, width - max(self.settings.filter_widths) + 1
        )
        pooled = np.empty(
            (len(windows.sizes), len(self.weights["filter_bias"])), np.float32
        )
        for batch_start in range(0, len(pooled), _WINDOWS_PER_PASS):
            batch = slice(batch_start, batch_start + _WINDOWS_PER_PASS)
            pooled[batch] = self._responses(
                self.patches(data, windows.starts[batch], windows.sizes[batch])
            ).max(axis=0)

        weighted_probs = (
            self._classify(pooled)[1].astype(float) * windows.sizes[:, None]
        )
        totals = np.add.reduceat(
            weighted_probs, lengths_to_offsets(windows.counts)[:-1]
        )
        languages = pa.array(self.languages).take(totals.argmax(axis=1))
        languages = pc.if_else(
            pc.match_substring_regex(texts, r"\pL").fill_null(False),
            languages,
            UNDETERMINED,
        )
        scores = pc.if_else(
            pc.equal(languages, UNDETERMINED),
            0.0,
            totals.max(axis=1) / totals.sum(axis=1),
        )
        return pa.StructArray.from_arrays([languages, scores], ["lang_pred", "score"])

    def patches(
        self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Extract byte patches the size of the widest filter, with shape (position, window, offset).

        Short windows are padded toward the fixed length, but only one all-padding patch is needed.
        """
        max_width = max(self.settings.filter_widths)
        positions = np.arange(
            min(sizes.max() + 1, self.settings.window) + max_width - 1
        )[:, None]
        padded = np.where(
            positions < sizes,
            data.take(starts + positions, mode="clip"),
            np.intp(_PADDING),
        )
        return sliding_window_view(padded, max_width, axis=0)

    def gradients(
        self, patches: np.ndarray, class_ids: np.ndarray
    ) -> tuple[float, Weights]:
        """Compute the mean cross-entropy loss and its gradients for a batch of labeled windows."""
        weights = self.weights
        window_indices = np.arange(len(class_ids))
        activations = self._responses(patches)
        features, d_logits = self._classify(activations.max(axis=0))
        loss = -np.log(d_logits[window_indices, class_ids] + 1e-30).mean()
        d_logits[window_indices, class_ids] -= 1
        d_logits /= len(class_ids)
        d_features = (d_logits @ weights["output"].T) * (features > 0)

        # Max pooling propagates gradients only to the patch with each filter's highest activation.
        max_patches = patches[activations.argmax(axis=0), window_indices[:, None]]
        d_patches = np.einsum("wf,oef->ewfo", d_features, weights["filters"])
        d_filters = np.einsum(
            "wf,wfoe->oef", d_features, weights["bytes"].take(max_patches, axis=0)
        )
        return loss, {
            "bytes": np.column_stack(
                [
                    np.bincount(max_patches.ravel(), grad.ravel(), _PADDING + 1)
                    for grad in d_patches
                ]
            ),
            "filters": d_filters * _build_filter_mask(self.settings),
            "filter_bias": d_features.sum(axis=0),
            "output": features.T @ d_logits,
            "output_bias": d_logits.sum(axis=0),
        }

    def _responses(self, patches: np.ndarray) -> np.ndarray:
        """Apply all filters in one matrix multiplication. Narrower filters are zero-padded to the maximum width."""
        filters = self.weights["filters"].reshape(-1, len(self.weights["filter_bias"]))
        embeddings = (
            self.weights["bytes"].take(patches, axis=0).reshape(-1, len(filters))
        )
        return (embeddings @ filters).reshape(*patches.shape[:2], -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.weights["filter_bias"], 0)
        logits = features @ self.weights["output"] + self.weights["output_bias"]
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train_language_id(
    documents: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns of a document sample limited by ``settings.sample``.

    Rows with a null ``doc_id`` or ``lang``, or whose text has no letters, are excluded. If no rows remain, the
    model predicts ``und`` (undetermined) for every text.
    """
    labels = documents.select("doc_id", F.col("lang").cast("string").alias("label"))
    texts = documents.select("doc_id", valid_utf8_text())
    sample = collect_training_sample(
        texts, labels, F.octet_length("text"), settings.sample, settings.seed
    )
    sample = sample.filter(pc.match_substring_regex(sample["text"], r"\pL"))
    return fit(
        sample["text"].combine_chunks(),
        sample["label"].to_numpy(),
        sample["weight"].to_numpy(),
        settings,
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each document's language from its full text, in the scan stage and without a shuffle.

    Returns ``doc_id``, ``lang_pred`` and a ``score`` from 0 to 1 for every row, including duplicates. Ties between
    languages are broken alphabetically. Texts that are null or have no letters get ``und`` with score 0.
    """
    return documents.select(
        "doc_id", _prediction_column(model).alias("verdict")
    ).select("doc_id", "verdict.*")


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    wanted: Collection[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep rows predicted as a ``wanted`` language (default: any known one) with a score of at least ``min_score``."""
    prediction = _prediction_column(model)
    allowed_languages = sorted(
        set(model.languages if wanted is None else wanted) - {UNDETERMINED}
    )
    return documents.filter(
        prediction["lang_pred"].isin(allowed_languages)
        & (prediction["score"] >= min_score)
    )


def _prediction_column(model: LanguageModel) -> Column:
    return apply_text_udf(model.predict, "lang_pred string, score double")


def fit(
    texts: pa.Array,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    settings: LanguageSettings,
) -> LanguageModel:
    """Train on an in-memory sample. ``sample_weights`` gives the number of documents each text represents."""
    rng = np.random.default_rng(settings.seed)
    languages, class_ids = np.unique(labels, return_inverse=True)
    model = _init_model(tuple(languages) or (UNDETERMINED,), settings, rng)
    if len(languages) < 2:
        return model

    data, lengths = _encode_padded_texts(texts)
    offsets = lengths_to_offsets(lengths)
    indices_by_class = [np.flatnonzero(class_ids == i) for i in range(len(languages))]
    optimizer = Adam(model.weights, settings.learning_rate, settings.steps)
    for _ in range(settings.steps):
        batch = sample_balanced_batch(indices_by_class, settings.windows_per_step, rng)
        # Vary the window size from 1/16 to full length so the model also learns texts of one or two words.
        sizes = np.minimum(
            lengths[batch], int(np.ceil(settings.window / 16 ** rng.random()))
        )
        starts = offsets[batch] + rng.integers(lengths[batch] - sizes + 1)
        optimizer.descend(
            model.gradients(model.patches(data, starts, sizes), class_ids[batch])[1]
        )

    # Training batches are class-balanced, so add the log priors to restore the true language distribution.
    model.weights["output_bias"] += np.log(
        np.bincount(class_ids, sample_weights) / sample_weights.sum()
    )
    return model


def _init_model(
    languages: tuple[str, ...], settings: LanguageSettings, rng: np.random.Generator
) -> LanguageModel:
    filter_mask = _build_filter_mask(settings)
    max_width, _, num_filters = filter_mask.shape
    weights = {
        "bytes": rng.normal(0, 0.5, (_PADDING + 1, settings.embedding_size)),
        "filters": rng.normal(0, 0.2, (max_width, settings.embedding_size, num_filters))
        * filter_mask,
        "filter_bias": np.zeros(num_filters),
        "output": rng.normal(0, 0.1, (num_filters, len(languages))),
        "output_bias": np.zeros(len(languages)),
    }
    return LanguageModel(
        settings,
        languages,
        {name: values.astype(np.float32) for name, values in weights.items()},
    )


def _build_filter_mask(settings: LanguageSettings) -> np.ndarray:
    """Build a boolean mask of the offsets within each filter's width, with shape (offset, 1, filter)."""
    widths = np.repeat(settings.filter_widths, settings.filters_per_width)
    return np.arange(widths.max())[:, None, None] < widths


def _encode_padded_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase texts and pad both ends with a space. Return the concatenated UTF-8 bytes and per-text byte lengths."""
    lowercased = pc.utf8_lower(texts.fill_null("")).cast(pa.large_binary())
    data = np.frombuffer(
        b" " + b"  ".join(lowercased.to_numpy(zero_copy_only=False)) + b" ", np.uint8
    )
    return data, pc.binary_length(lowercased).to_numpy() + 2
