"""Toxicity scoring using a bidirectional GRU with attention over word and character n-gram embeddings.

Each word's embedding is concatenated with the sum of its character n-gram embeddings, so unseen variants of a
known insult are still detected. Texts are split into overlapping windows and take the maximum window score.
Training uses the same max pooling because labels apply to documents rather than passages: each step scores all
windows in a batch and backpropagates through each document's highest-scoring window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossbook.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from lossbook.llm.corpus import apply_text_udf, valid_utf8_text
from lossbook.llm.recurrent import backward, forward, init_weights
from lossbook.llm.training import (
    Adam,
    SampleLimits,
    Weights,
    sample_balanced_batch,
    sigmoid,
    collect_training_sample,
)
from lossbook.llm.words import (
    EncodedWords,
    chunks,
    sliding_windows,
    ngram_hashes,
    plain_words,
    spaced_words,
    trailing_ngram_hashes,
)

THRESHOLD = 0.5
_WINDOWS_PER_PASS = 512
_SHINGLE_SIZE = 5


@dataclass(frozen=True)
class ToxicitySettings:
    """Model architecture and training hyperparameters.

    ``window`` and ``stride`` are measured in words. ``vocabulary_size`` limits the number of words with their own
    embedding, and separately the number of character n-grams of each length.
    """

    sample: SampleLimits = SampleLimits(rows_per_class=4_000, total_bytes=16 << 20)
    window: int = 128
    stride: int = 96
    character_ngrams: tuple[int, ...] = (3, 4, 5)
    vocabulary_size: int = 250
    embedding_size: int = 8
    hidden_size: int = 8
    steps: int = 150
    documents_per_step: int = 32
    learning_rate: float = 0.01
    seed: int = 0


class _EmbeddingIndices(NamedTuple):
    """Row indices into the word and n-gram embedding tables for each distinct word in a batch."""

    word_rows: np.ndarray
    ngram_offsets: np.ndarray
    ngram_rows: np.ndarray

    def ngrams_of(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        counts = self.ngram_offsets[codes + 1] - self.ngram_offsets[codes]
        return (
            lengths_to_segment_ids(counts),
            self.ngram_rows[concat_ranges(self.ngram_offsets[codes], counts)],
        )

    def vectors(self, weights: Weights, codes: np.ndarray) -> np.ndarray:
        segment_ids, rows = self.ngrams_of(codes)
        return np.hstack(
            [
                weights["words"][self.word_rows[codes]],
                _scatter_add(weights["ngrams"], rows, segment_ids, len(codes)),
            ]
        )

    def gradients(
        self, weights: Weights, codes: np.ndarray, d_vectors: np.ndarray
    ) -> Weights:
        d_words, d_ngrams = np.split(d_vectors, 2, axis=1)
        segment_ids, rows = self.ngrams_of(codes)
        return {
            "words": _scatter_add(
                d_words,
                np.arange(len(codes)),
                self.word_rows[codes],
                len(weights["words"]),
            ),
            "ngrams": _scatter_add(d_ngrams, segment_ids, rows, len(weights["ngrams"])),
        }


def _scatter_add(
    vectors: np.ndarray, sources: np.ndarray, targets: np.ndarray, num_rows: int
) -> np.ndarray:
    """Sum ``vectors[sources]`` into rows ``targets`` of a new array with ``num_rows`` rows."""
    return np.column_stack(
        [np.bincount(targets, column[sources], num_rows) for column in vectors.T]
    ).astype(vectors.dtype)


@dataclass(frozen=True)
class ToxicityModel:
    """Network weights and the hashes of the in-vocabulary words and character n-grams."""

    settings: ToxicitySettings
    known_words: np.ndarray
    known_ngrams: np.ndarray
    weights: Weights

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's ``score``, ``n_windows`` and the word offset of its highest-scoring window."""
        words = plain_words(texts)
        windows = sliding_windows(
            words.lengths, self.settings.window, self.settings.stride
        )
        vectors = self.spell(words).vectors(
            self.weights, np.arange(len(words.vocabulary))
        )
        logits = self.window_logits(
            vectors,
            words.codes[concat_ranges(windows.starts, windows.sizes)],
            windows.sizes,
        )
        top_windows = _segment_argmax(logits, windows.counts)
        scores = np.where(
            words.lengths > 0, sigmoid(logits[top_windows].astype(float)), 0
        )
        starts = windows.starts[top_windows] - lengths_to_offsets(words.lengths)[:-1]
        return pa.StructArray.from_arrays(
            [scores, windows.counts, starts], ["score", "n_windows", "worst_start"]
        )

    def spell(self, words: EncodedWords) -> _EmbeddingIndices:
        """Look up the embedding indices for each distinct word.

        Out-of-vocabulary words share the last embedding; out-of-vocabulary n-grams are skipped.
        """
        word_rows = pc.index_in(
            words.vocabulary_hashes(), pa.array(self.known_words)
        ).fill_null(len(self.known_words))
        segment_ids, rows = [], []
        for hashes, word_indices in _hash_character_ngrams(
            words.vocabulary, self.settings.character_ngrams
        ):
            ngram_indices = (
                pc.index_in(hashes, pa.array(self.known_ngrams))
                .fill_null(-1)
                .to_numpy()
            )
            segment_ids.append(word_indices[ngram_indices >= 0])
            rows.append(ngram_indices[ngram_indices >= 0])
        segment_ids = np.concatenate(segment_ids)
        rows = np.concatenate(rows)
        offsets = lengths_to_offsets(
            np.bincount(segment_ids, minlength=len(words.vocabulary))
        )
        return _EmbeddingIndices(
            word_rows.to_numpy(), offsets, rows[np.argsort(segment_ids, kind="stable")]
        )

    def window_logits(
        self, vectors: np.ndarray, codes: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Compute one logit per window. ``codes`` holds the windows' concatenated words as indices into ``vectors``."""
        offsets = lengths_to_offsets(sizes)
        logits = np.empty(len(sizes), vectors.dtype)
        size_order = np.argsort(sizes, kind="stable")
        for start in range(0, len(sizes), _WINDOWS_PER_PASS):
            batch = size_order[start : start + _WINDOWS_PER_PASS]
            inputs = vectors.take(
                codes[concat_ranges(offsets[batch], sizes[batch])], axis=0
            )
            logits[batch] = forward(
                self.weights, *_pad_windows(inputs, sizes[batch])
            ).logits
        return logits


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Train a model on document ``text``, joined on ``doc_id`` to the ``toxic`` column (0 or 1) of ``labels``.

    Training uses a sample bounded by ``settings.sample``. Null labels and texts without words are ignored.
    If either class has no examples, the model scores every text 0.
    """
    binary_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") != 0).alias("label")
    )
    texts = documents.select("doc_id", valid_utf8_text())
    sample = collect_training_sample(
        texts, binary_labels, F.octet_length("text"), settings.sample, settings.seed
    )
    sample = _deduplicate_sample(sample)
    return fit(sample["text"].combine_chunks(), sample["label"].to_numpy(), settings)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Score every window of every text during the scan, without a shuffle.

    Returns one row per input row, including duplicates, with ``doc_id``, ``score`` in [0, 1], ``predicted`` (1 if
    the score is at least ``threshold``), ``n_windows`` and ``worst_start``, the zero-based word offset of the
    highest-scoring window. Ties go to the earliest window. Null texts and texts without words score 0.
    """
    predicted = (F.col("verdict.score") >= threshold).cast("int").alias("predicted")
    scored = documents.select("doc_id", _prediction_column(model).alias("verdict"))
    return scored.select(
        "doc_id", "verdict.score", predicted, "verdict.n_windows", "verdict.worst_start"
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep only rows with a toxicity score below ``threshold``."""
    return documents.filter(_prediction_column(model)["score"] < threshold)


def _prediction_column(model: ToxicityModel) -> Column:
    return apply_text_udf(
        model.predict, "score double, n_windows bigint, worst_start bigint"
    )


def _deduplicate_sample(sample: pa.Table) -> pa.Table:
    """Remove near-duplicates by keeping the last row for each (MinHash, label) pair.

    Otherwise every word in a heavily duplicated text would look predictive. Most near-duplicates have the same
    minimum shingle hash.
    """
    texts, min_hashes = sample["text"].combine_chunks(), []
    for words in (spaced_words(texts[rows]) for rows in chunks(texts)):
        shingles = np.split(
            trailing_ngram_hashes(words.hashes(), words.lengths, _SHINGLE_SIZE),
            lengths_to_offsets(words.lengths)[1:-1],
        )
        min_hashes += [
            hashes[min(len(hashes), _SHINGLE_SIZE) - 1 :].min(initial=2**64 - 1)
            for hashes in shingles
        ]
    last_row_by_key = {
        key: row for row, key in enumerate(zip(min_hashes, sample["label"].to_pylist()))
    }
    return sample.take(pa.array(sorted(last_row_by_key.values()), pa.int64()))


def fit(
    texts: pa.Array, is_toxic: np.ndarray, settings: ToxicitySettings
) -> ToxicityModel:
    """Train on an in-memory sample, using balanced batches to offset class imbalance."""
    words = plain_words(texts)
    rng = np.random.default_rng(settings.seed)
    pa.default_memory_pool().release_unused()
    model = _init_model(words, is_toxic, settings, rng)
    class_indices = [
        np.flatnonzero((is_toxic == label) & (words.lengths > 0))
        for label in (False, True)
    ]
    if not all(map(len, class_indices)):
        model.weights["output_bias"][:] = -np.inf
        return model

    embedding_indices = model.spell(words)
    windows = sliding_windows(words.lengths, settings.window, settings.stride)
    window_offsets = lengths_to_offsets(windows.counts)
    optimiser = Adam(model.weights, settings.learning_rate, settings.steps)
    for _ in range(settings.steps):
        batch = sample_balanced_batch(class_indices, settings.documents_per_step, rng)
        batch_windows = concat_ranges(window_offsets[batch], windows.counts[batch])
        unique_codes, codes = np.unique(
            words.codes[
                concat_ranges(
                    windows.starts[batch_windows], windows.sizes[batch_windows]
                )
            ],
            return_inverse=True,
        )
        logits = model.window_logits(
            embedding_indices.vectors(model.weights, unique_codes),
            codes,
            windows.sizes[batch_windows],
        )
        top_windows = batch_windows[_segment_argmax(logits, windows.counts[batch])]
        codes = words.codes[
            concat_ranges(windows.starts[top_windows], windows.sizes[top_windows])
        ]
        optimiser.descend(
            _compute_gradients(
                model.weights,
                embedding_indices,
                codes,
                windows.sizes[top_windows],
                is_toxic[batch],
            )
        )
    return model


def _compute_gradients(
    weights: Weights,
    embedding_indices: _EmbeddingIndices,
    codes: np.ndarray,
    sizes: np.ndarray,
    is_toxic: np.ndarray,
) -> Weights:
    """Compute the gradients of the mean cross-entropy loss over a batch of labelled windows."""
    inputs, mask = _pad_windows(embedding_indices.vectors(weights, codes), sizes)
    cache = forward(weights, inputs, mask, for_training=True)
    gradients, d_inputs = backward(
        weights, cache, (sigmoid(cache.logits) - is_toxic) / len(sizes)
    )
    return gradients | embedding_indices.gradients(
        weights, codes, d_inputs.swapaxes(0, 1)[mask.T]
    )


def _init_model(
    words: EncodedWords,
    is_toxic: np.ndarray,
    settings: ToxicitySettings,
    rng: np.random.Generator,
) -> ToxicityModel:
    """Initialize a model with the most discriminative words and n-grams, seeding embeddings with log odds ratios."""
    doc_freqs, toxic_doc_freqs = _count_document_frequencies(words, is_toxic)
    known_words, word_log_odds = _select_top_features(
        words.vocabulary_hashes(), doc_freqs, toxic_doc_freqs, settings.vocabulary_size
    )
    top_ngrams_by_size = [
        _select_top_features(
            hashes,
            doc_freqs[word_indices],
            toxic_doc_freqs[word_indices],
            settings.vocabulary_size,
        )
        for hashes, word_indices in _hash_character_ngrams(
            words.vocabulary, settings.character_ngrams
        )
    ]
    known_ngrams, ngram_log_odds = map(np.concatenate, zip(*top_ngrams_by_size))

    weights = init_weights(2 * settings.embedding_size, settings.hidden_size, rng)
    for name, log_odds in {
        "words": np.append(word_log_odds, 0),
        "ngrams": ngram_log_odds / 4,
    }.items():
        weights[name] = rng.normal(
            0, 0.01, (len(log_odds), settings.embedding_size)
        ).astype(np.float32)
        weights[name][:, 0] = log_odds
    return ToxicityModel(settings, known_words, known_ngrams, weights)


def _count_document_frequencies(
    words: EncodedWords, is_toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct word's document frequency across all texts and across toxic texts."""
    counts = np.zeros((2, len(words.vocabulary)), np.float32)
    for label, codes in zip(
        is_toxic, np.split(words.codes, lengths_to_offsets(words.lengths)[1:])
    ):
        counts[int(label), codes] += 1
    return counts.sum(axis=0), counts[1]


def _select_top_features(
    hashes: np.ndarray, doc_freqs: np.ndarray, toxic_doc_freqs: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``limit`` hashes by likelihood ratio and their log odds ratios, shrunk toward 0 if not significant."""
    keys, inverse = np.unique(hashes, return_inverse=True)
    total_counts = np.bincount(inverse, doc_freqs)
    toxic_counts = np.bincount(inverse, toxic_doc_freqs)
    base_rate = (toxic_counts.sum() + 1) / (total_counts.sum() + 2)
    toxic_rate = (toxic_counts + base_rate) / (total_counts + 1)
    toxic_log_ratio = np.log(toxic_rate / base_rate)
    clean_log_ratio = np.log((1 - toxic_rate) / (1 - base_rate))
    log_likelihood_ratio = (
        toxic_counts * toxic_log_ratio + (total_counts - toxic_counts) * clean_log_ratio
    )
    top_indices = np.argsort(-log_likelihood_ratio, kind="stable")[:limit]
    return (
        keys[top_indices],
        (
            (toxic_log_ratio - clean_log_ratio)
            * sigmoid(log_likelihood_ratio - np.log1p(len(keys)))
        )[top_indices],
    )


def _hash_character_ngrams(
    vocabulary: pa.Array, sizes: tuple[int, ...]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size, yield the character n-gram hashes of the space-padded words and each n-gram's word index."""
    padded = " " + "  ".join(vocabulary.to_numpy(zero_copy_only=False)) + " "
    lengths = pc.utf8_length(vocabulary).to_numpy() + 2
    code_points = np.frombuffer(
        padded.encode("utf-32-le"), "<u4", lengths.sum()
    ).astype(np.uint64)
    for size in sizes:
        hashes, counts = ngram_hashes(code_points, lengths, size)
        yield hashes, lengths_to_segment_ids(counts)


def _pad_windows(
    vectors: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the windows zero-padded to shape (step, window, feature) and a mask of the non-padding steps."""
    mask = np.arange(sizes.max(initial=1)) < sizes[:, None]
    inputs = np.zeros((*mask.shape, vectors.shape[1]), vectors.dtype)
    inputs[mask] = vectors
    return inputs.swapaxes(0, 1), mask.T


def _segment_argmax(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the index into ``values`` of the first maximum in each contiguous segment."""
    return np.lexsort((-values, lengths_to_segment_ids(counts)))[
        lengths_to_offsets(counts)[:-1]
    ]
