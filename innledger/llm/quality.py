"""A fastText-style text classifier on averaged subword embeddings (Joulin et al., 2017).

Words and their character n-grams are hashed into a learned embedding table. A document is the mean
of its embeddings, which a softmax layer maps to class probabilities. Mean pooling cannot detect
repetitive text, so each repeated word bigram also emits a special repetition feature.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from innledger.llm.workers import (
    cache_per_worker,
    iter_arrow_rows,
    make_text_udf,
    to_utf8_bytes,
)

_NGRAM_SIZES = (2, 3, 4)
_NUM_CLASSES = 2
_SPACE = ord(" ")
_REPEAT_FEATURE_HASH = crc32(b"said before")
# Multiplicative hashing constant: the odd integer nearest to 2**32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B9)
# Each embedding contributes little to the mean, so its learning rate is scaled up. For texts with
# very few features, the resulting update to the mean is clipped.
_EMBEDDING_GAIN = 200
_MAX_STEP_SIZE = 10


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. The first two cap the sample size, and therefore task memory.

    Labeled documents are sampled whole, in order of hashed id, until there are ``max_examples`` of
    them or their distinct feature counts sum to ``max_features`` (eight bytes per feature).
    """

    max_examples: int = 5_000
    max_features: int = 16_000_000
    steps: int = 10_000
    learning_rate: float = 0.05
    bucket_bits: int = 18
    dimensions: int = 8
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """Model parameters: one embedding per hash bucket, plus the softmax weights and bias."""

    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def score(self, text_col: str = "text") -> Column:
        """Return P(label = 1) based only on the full text. Blank text is scored by the bias."""
        # The logits are linear in the embeddings, so project each embedding before averaging.
        weight_diff = self.weights[:, 1] - self.weights[:, 0]
        get_margins = cache_per_worker(
            SparkSession.active(), np.asarray, self.embeddings @ weight_diff
        )
        bias = float(self.bias[1] - self.bias[0])
        bucket_bits = len(self.embeddings).bit_length() - 1

        def predict_proba(text: bytes) -> float:
            buckets = extract_hashed_features(text, bucket_bits)
            margin = (
                get_margins().take(buckets).sum(dtype=np.float64) / max(buckets.size, 1)
                + bias
            )
            return float(0.5 + 0.5 * np.tanh(margin / 2))

        return make_text_udf(predict_proba, "double")(text_col)


def train(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Fit a model on a bounded sample of ``docs`` (doc_id, text) with ``labels`` (doc_id, label).

    Labels other than 0 and 1, null ids and labels without a matching document are ignored. Rows are
    deduplicated by id, keeping the minimum label and maximum text. With no training examples, every
    score is 0.5. The model is independent of input partitioning.
    """
    grouped_labels = labels.filter(col("label").isin(0, 1)).groupBy("doc_id")
    matched_labels = grouped_labels.agg(F.min("label").cast("int").alias("label")).join(
        docs.select("doc_id").distinct(), "doc_id"
    )
    sort_cols = [xxhash64(lit(config.seed), "doc_id"), col("doc_id")]
    sample = broadcast(matched_labels.orderBy(*sort_cols).limit(config.max_examples))
    texts = docs.select("doc_id", to_utf8_bytes("text").alias("text")).join(
        sample, "doc_id"
    )
    examples = texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in iter_arrow_rows([batch["text"], batch["label"]])
        )
        yield pa.record_batch(
            {"array": [array.tobytes() for array in _fit_sgd(rows, config)]}
        )

    sorted_examples = examples.repartition(1).sortWithinPartitions(*sort_cols)
    param_rows = sorted_examples.mapInArrow(fit_partition, "array binary").collect()
    params = [np.frombuffer(row.array, np.float32) for row in param_rows] or _fit_sgd(
        [], config
    )
    embeddings, weights, bias = params
    return QualityModel(
        embeddings.reshape(-1, config.dimensions),
        weights.reshape(-1, _NUM_CLASSES),
        bias,
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows scoring at least ``threshold``, unchanged. Rows are scored independently."""
    return docs.filter(model.score("text") >= threshold)


def extract_hashed_features(text: bytes, bucket_bits: int) -> np.ndarray:
    """Return hash buckets for words, repeated bigrams and character n-grams with word boundaries."""
    words = text.split()
    if not words:
        return np.empty(0, np.uint32)
    padded = b" ".join([b"", *words, b""]).decode(errors="replace")
    code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4")
    word_hashes = np.fromiter(map(crc32, words), np.uint32, len(words))
    bigrams = np.sort(word_hashes[:-1].astype(np.uint64) << 32 | word_hashes[1:])
    repeats = np.full(
        np.count_nonzero(bigrams[:-1] == bigrams[1:]), _REPEAT_FEATURE_HASH, np.uint32
    )
    hashes = [word_hashes * _HASH_MULTIPLIER, repeats]
    rolling_hash = code_points * _HASH_MULTIPLIER
    within_word = np.ones(code_points.size, bool)
    for n in range(2, max(_NGRAM_SIZES) + 1):
        rolling_hash = (
            rolling_hash[:-1] ^ (rolling_hash[:-1] >> 15) ^ code_points[n - 1 :]
        ) * _HASH_MULTIPLIER
        within_word = within_word[:-1]
        if n in _NGRAM_SIZES:
            hashes.append(rolling_hash[within_word])
        within_word = within_word & (code_points[n - 1 :] != _SPACE)
    return np.concatenate(hashes) >> (32 - bucket_bits)


def _fit_sgd(
    rows: Iterable[tuple[bytes, int]], config: TrainingConfig
) -> list[np.ndarray]:
    """Minimize cross-entropy loss with SGD, decaying the learning rate linearly to zero."""
    examples, num_features = [], 0
    for text, label in rows:
        if num_features < config.max_features:
            features = extract_hashed_features(text, config.bucket_bits)
            buckets, counts = np.unique(features, return_counts=True)
            examples.append(
                (buckets, (counts / max(features.size, 1)).astype(np.float32), label)
            )
            num_features += buckets.size

    rng = np.random.default_rng(config.seed)
    dim = config.dimensions
    embeddings = rng.uniform(-1 / dim, 1 / dim, (1 << config.bucket_bits, dim))
    embeddings = embeddings.astype(np.float32)
    weights = rng.normal(0, dim**-0.5 if examples else 0, (dim, _NUM_CLASSES)).astype(
        np.float32
    )
    bias = np.zeros(_NUM_CLASSES, np.float32)
    for step in range(config.steps if examples else 0):
        if step % len(examples) == 0:
            rng.shuffle(examples)
        buckets, freqs, label = examples[step % len(examples)]
        vectors = embeddings.take(buckets, axis=0)
        mean = freqs @ vectors
        logits = mean @ weights + bias
        grad = np.exp(logits - np.logaddexp.reduce(logits))
        grad[label] -= 1
        grad *= config.learning_rate * (1 - step / config.steps)
        if buckets.size:
            gain = min(_EMBEDDING_GAIN, _MAX_STEP_SIZE / (freqs @ freqs))
            embeddings[buckets] = vectors - np.outer(gain * freqs, weights @ grad)
        weights -= np.outer(mean, grad)
        bias -= grad
    return [embeddings, weights, bias]
