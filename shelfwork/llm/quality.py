"""A text-quality classifier built on averaged subword embeddings.

Word n-grams and character n-grams are hashed into a learned embedding table. A document is
represented by its mean embedding, which a softmax layer maps to class probabilities (Joulin et al.,
"Bag of tricks for efficient text classification", 2017). The model is trained on a bounded sample.
Scoring is a single pass over all texts, with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwork.llm.arrays import (
    RaggedArray,
    is_space,
    hash_ngrams,
    concat_ranges,
    iter_text_slices,
    hash_words,
)
from shelfwork.llm.columns import apply_text_udf, text_or_empty
from shelfwork.operators.frames import create_literal_df, materialize_as_parquet

CLASSES = (0, 1)
ACCEPT_THRESHOLD = 0.3


@dataclass(frozen=True)
class FeatureConfig:
    """The n-gram sizes and the number of hash buckets used for feature extraction.

    Word n-grams are also computed over each word's distance to its previous occurrence (up to
    ``echo_distance``), which captures repetitive text regardless of vocabulary. Every text also
    gets ``end_marks`` constant features, which prevent overconfident scores on very short texts.
    """

    bucket_bits: int = 19
    word_ngrams: tuple[int, ...] = (1, 2)
    character_ngrams: tuple[int, ...] = (2, 3, 4)
    echo_distance: int = 4
    end_marks: int = 32

    def buckets(self, texts: pa.Array) -> Iterator[RaggedArray]:
        """Yield the hash buckets of every text, one array per n-gram type and size."""
        text_bytes = RaggedArray.of_bytes(texts)
        strings = texts.to_pylist()
        words = hash_words(text_bytes, ~is_space(text_bytes.values))
        code_points = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
        characters = RaggedArray.of_lengths(
            code_points, [len(text) for text in strings]
        )
        for tokens, sizes in (
            (words, self.word_ngrams),
            (self._echoes(words), self.word_ngrams),
            (characters, self.character_ngrams),
        ):
            for size in sizes:
                ngrams = hash_ngrams(tokens, size)
                buckets = ngrams.values >> np.uint64(64 - self.bucket_bits)
                yield RaggedArray(buckets.view(np.int64), ngrams.offsets)
        end_markers = np.ones(len(texts) * self.end_marks, np.int64)
        yield RaggedArray.of_lengths(end_markers, [self.end_marks] * len(texts))

    def _echoes(self, words: RaggedArray) -> RaggedArray:
        """Return each word's distance to its last occurrence, capped at ``echo_distance + 1``."""
        positions = concat_ranges(np.zeros(len(words), np.int64), words.lengths)
        distances = np.full(len(positions), self.echo_distance + 1)
        for lag in range(self.echo_distance, 0, -1):
            distances[
                (words.values == np.roll(words.values, lag)) & (positions >= lag)
            ] = lag
        return RaggedArray(distances, words.offsets)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. ``max_rows`` and ``max_bytes`` cap the sample of untruncated texts.

    Small samples are trained for extra epochs, until ``min_steps`` examples have been seen.
    """

    features: FeatureConfig = FeatureConfig()
    dimensions: int = 8
    epochs: int = 5
    min_steps: int = 5_000
    learning_rate: float = 1.0
    max_rows: int = 6_000
    max_bytes: int = 24 << 20
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """One embedding per hash bucket, and a softmax layer applied to the mean embedding."""

    features: FeatureConfig
    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self) -> Column:
        """Return the probability of label 1 for ``text``. A null text is scored as empty.

        Averaging commutes with the output layer, so only two logits per bucket are sent to tasks.
        """
        logits = np.ascontiguousarray((self.vectors @ self.output).T)
        return apply_text_udf(
            partial(_predict_probabilities, self.features, logits, self.bias), "double"
        )


def train(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train a model on ``documents`` (doc_id, text) and ``labels`` (doc_id, label).

    Rows with a null id, or a label other than 0 or 1, are ignored. Duplicate ids are reduced to
    their minimum label and maximum text. With no training examples, every score is 0.5.
    """
    sample = _sample_training_data(documents, labels, config)
    return fit(sample["text"].combine_chunks(), sample["label"].to_numpy(), config)


def classify(
    documents: DataFrame, model: QualityModel, threshold: float = ACCEPT_THRESHOLD
) -> DataFrame:
    """Add ``score`` and ``predicted`` columns, replacing any existing columns of those names."""
    scored_df = documents.withColumn("score", model.score())
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def fit(texts: pa.Array, labels: np.ndarray, config: TrainingConfig) -> QualityModel:
    """Minimise cross-entropy with per-example SGD, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(config.seed)
    shape = (1 << config.features.bucket_bits, config.dimensions)
    embeddings = (rng.random(shape, np.float32) - 0.5) / config.dimensions
    output_weights = rng.standard_normal((config.dimensions, len(CLASSES)), np.float32)
    bias = np.zeros(len(CLASSES), np.float32)
    if not len(labels):
        return QualityModel(
            config.features, embeddings, np.zeros_like(output_weights), bias
        )

    epochs = max(config.epochs, -(-config.min_steps // len(labels)))
    epoch_orders = [rng.permutation(len(labels)) for _ in range(epochs)]
    # Features take several times as much memory as the texts, so recompute them in each epoch.
    bags = (
        bag
        for indices in epoch_orders
        for bag in _iter_ngram_bags(config.features, texts.take(indices))
    )
    order = np.concatenate(epoch_orders)
    learning_rates = np.linspace(
        config.learning_rate, 0, len(order), endpoint=False, dtype=np.float32
    )
    for example_idx, learning_rate, (buckets, frequencies) in zip(
        order, learning_rates, bags, strict=True
    ):
        bag_embeddings = embeddings.take(buckets, axis=0)
        mean_embedding = frequencies @ bag_embeddings
        error = _softmax(mean_embedding @ output_weights + bias)
        error[labels[example_idx]] -= 1
        error *= learning_rate
        embeddings[buckets] = bag_embeddings - np.outer(
            frequencies, output_weights @ error
        )
        # Embedding updates are scaled by small frequencies, so the output layer needs a lower rate.
        output_weights -= np.outer(mean_embedding, error) / config.dimensions
        bias -= error / config.dimensions
    return QualityModel(config.features, embeddings, output_weights, bias)


def _sample_training_data(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig
) -> pa.Table:
    """Sample labelled, untruncated texts in seeded hash order, up to the row and byte limits."""
    sort_keys = [F.xxhash64("doc_id", F.lit(config.seed)), "doc_id"]
    sampled_labels_df = (
        labels.filter(F.col("doc_id").isNotNull() & F.col("label").isin(*CLASSES))
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"))
        .orderBy(*sort_keys)
        .limit(config.max_rows)
    )
    examples_df = materialize_as_parquet(
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_labels_df), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max(text_or_empty()).alias("text"))
    )
    remaining_bytes = config.max_bytes
    selected_ids = []
    for doc_id, size in (
        examples_df.select("doc_id", F.octet_length("text"))
        .orderBy(*sort_keys)
        .collect()
    ):
        if size <= remaining_bytes:
            remaining_bytes -= size
            selected_ids.append((doc_id,))
    ids_df = create_literal_df(
        documents.sparkSession, selected_ids, examples_df.select("doc_id").schema
    )
    return examples_df.join(F.broadcast(ids_df), "doc_id").toArrow().sort_by("doc_id")


def _iter_ngram_bags(
    features: FeatureConfig, texts: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct hash buckets and their relative frequencies."""
    for text_slice in iter_text_slices(texts):
        for bucket_arrays in zip(*features.buckets(texts[text_slice])):
            buckets, counts = np.unique(
                np.concatenate(bucket_arrays), return_counts=True
            )
            yield buckets.astype(np.int32), (counts / counts.sum()).astype(np.float32)


def _predict_probabilities(
    features: FeatureConfig, logits: np.ndarray, bias: np.ndarray, texts: pa.Array
) -> pa.Array:
    sums = np.zeros((len(CLASSES), len(texts)))
    counts = np.zeros(len(texts))
    for buckets in features.buckets(texts):
        is_nonempty = buckets.lengths > 0
        sums[:, is_nonempty] += np.add.reduceat(
            logits.take(buckets.values, axis=1),
            buckets.offsets[:-1][is_nonempty],
            axis=1,
            dtype=float,
        )
        counts += buckets.lengths
    return pa.array(_softmax(sums / np.maximum(counts, 1) + bias[:, None])[1])


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)
