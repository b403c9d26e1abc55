"""Compression-based text quality classifier.

Zstandard dictionaries are trained separately on good and bad text. A text compresses better with the dictionary of its
own class, and logistic regression maps the normalised difference in compressed size to the probability that it is good.

Texts are compressed in small chunks. On long inputs the compressor would adapt to the text itself, and the dictionary
would no longer affect the result.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.scratch import bounded_sample, scratch_tables
from tillhouse.llm.texts import scan_texts, sanitize_text
from tillhouse.operators.rows import keep_first_per_key

_COMPRESSION_LEVEL = 3
_CHUNK_BYTES = 512
_DAMPING_BYTES = 128
_NUM_FOLDS = 4
_RIDGE_PENALTY = 0.1


@dataclass(frozen=True)
class QualityModel:
    """Trained compression dictionaries and the logistic regression weight of each feature."""

    good_dictionary: bytes
    bad_dictionaries: tuple[bytes, ...]
    weights: tuple[float, ...]

    def scorer(self) -> Callable[[str], float]:
        featurize = _make_feature_extractor(self.good_dictionary, self.bad_dictionaries)
        weights = np.array(self.weights)
        return lambda text: (
            float(_sigmoid(weights @ featurize(text.encode()))) if text.strip() else 0.0
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_rows: int = 10_000,
    sample_bytes: int = 32 * 2**20,
    dictionary_bytes: int = 128 * 2**10,
    label_column: str = "quality",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Fit the classifier on untruncated labelled texts, sampled by id hash.

    The sample is capped at ``sample_rows`` texts and ``sample_bytes`` in total. Calibration uses out-of-fold features:
    each of the four folds is compressed with dictionaries trained on the other three.

    Labels are 1 for good and 0 for bad. Null or other labels, null ids, ids with conflicting labels and blank texts
    are ignored, and duplicate ids count once. If either class has fewer than two examples, the model predicts the
    smoothed fraction of good labels.
    """
    label_df = labels.select(
        F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")
    )
    texts = docs.select(
        F.col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    sample = _sample_labelled_texts(texts, label_df, sample_rows, sample_bytes)
    good, bad = (
        [text for label, text in sample if label == target and text.strip()]
        for target in (1, 0)
    )
    if len(good) < 2 or len(bad) < 2:
        return QualityModel(
            b"", (b"",), (math.log((len(good) + 1) / (len(bad) + 1)), 0.0, 0.0, 0.0)
        )

    features, is_good = [], []
    for fold in range(_NUM_FOLDS):
        train_sets = (
            [text for i, text in enumerate(class_texts) if i % _NUM_FOLDS != fold]
            for class_texts in (good, bad)
        )
        features += map(
            _make_feature_extractor(
                *_train_dictionaries(*train_sets, dictionary_bytes)
            ),
            good[fold::_NUM_FOLDS] + bad[fold::_NUM_FOLDS],
        )
        is_good += [True] * len(good[fold::_NUM_FOLDS]) + [False] * len(
            bad[fold::_NUM_FOLDS]
        )
    return QualityModel(
        *_train_dictionaries(good, bad, dictionary_bytes),
        _calibrate(np.array(features), np.array(is_good)),
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    *,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add ``score``, between 0 and 1, and ``predicted``, which is 1 if the score is at least ``threshold``, else 0.

    The score depends only on the full text, so duplicate rows get the same score. Null or blank text scores 0. Existing
    ``score`` and ``predicted`` columns are overwritten and all others are preserved. Empty input gives empty output.
    """
    scored = docs.withColumn(
        "score", scan_texts(text_column, model.scorer, pa.float64())
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_poor_quality(
    docs: DataFrame,
    model: QualityModel,
    *,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Keep the rows that :func:`score_quality` predicts to be good, leaving their columns unchanged."""
    return docs.filter(scan_texts(text_column, model.scorer, pa.float64()) >= threshold)


def _sample_labelled_texts(
    texts: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> list[tuple[int, bytes]]:
    """Collect a sample of (label, text) pairs. Ids are sampled first to avoid shuffling the full text table."""
    valid_labels = (
        labels.filter("label IN (0, 1)")
        .groupBy("id")
        .agg(F.avg("label").alias("label"))
        .filter("label IN (0, 1)")
    )
    with scratch_tables() as store:
        matched_labels = store(valid_labels.join(texts.select("id"), "id", "left_semi"))
        sampled_labels = F.broadcast(
            bounded_sample(matched_labels, "id", max_rows, matched_labels.count())
        )
        examples = store(
            keep_first_per_key(
                texts.join(sampled_labels, "id"), ["id"], ["text"]
            ).withColumn("turn", F.xxhash64("id"))
        )
        # Skip any text larger than 1/16 of the byte budget.
        eligible = examples.withColumn("bytes", F.octet_length("text")).filter(
            F.col("bytes") <= max_bytes // 16
        )
        sizes_by_hash = sorted(eligible.select("turn", "bytes").collect())
        num_selected = np.searchsorted(
            np.cumsum([size for _, size in sizes_by_hash]), max_bytes, side="right"
        )
        if not num_selected:
            return []
        selected = eligible.filter(
            F.col("turn") <= sizes_by_hash[num_selected - 1].turn
        ).selectExpr("turn", "label", "BINARY(text)")
        return [
            (label, bytes(text))
            for _, label, text in sorted(selected.toLocalIterator())
        ]


def _train_dictionaries(
    good: Sequence[bytes], bad: Sequence[bytes], max_bytes: int
) -> tuple[bytes, tuple[bytes, bytes]]:
    """Train one good dictionary and two bad ones: one on all bad texts and one on their most prose-like third.

    Bad texts are the minority class and may not cover every language, so junk in a missing language would be
    classified as good. The first bad dictionary is therefore also trained on about as many bytes of good text, so that
    it differs from the good dictionary only in what is specific to bad text.
    """
    prefix_bytes = sum(map(len, bad)) // len(good)
    corpora = b"\n".join(good), b"\n".join(
        [*bad, *(text[:prefix_bytes] for text in good)]
    )
    size = min(max_bytes, *(len(corpus) // 8 for corpus in corpora))
    good_dictionary, bad_dictionary = (
        _train_dictionary(corpus, size) for corpus in corpora
    )
    get_compressed_sizes = _make_compressed_size_fn(
        good_dictionary, bad_dictionary, b""
    )

    def prose_score(text: bytes) -> float:
        good_size, bad_size, baseline_size = get_compressed_sizes(text)
        return (bad_size - good_size + baseline_size / 4) / (len(text) + _DAMPING_BYTES)

    hard_negatives = b"\n".join(
        sorted(bad, key=prose_score, reverse=True)[: len(bad) // 3 + 1]
    )
    return good_dictionary, (
        bad_dictionary,
        _train_dictionary(hard_negatives, min(size, len(hard_negatives) // 8)),
    )


def _train_dictionary(corpus: bytes, size: int) -> bytes:
    """Train a Zstandard dictionary, or use the raw corpus as the dictionary if it is too small to train on."""
    size = max(size, 2 * _CHUNK_BYTES)
    if len(corpus) < 8 * size:
        return corpus
    return zstandard.train_dictionary(
        size, _split_into_chunks(corpus), k=50, d=6, level=_COMPRESSION_LEVEL
    ).as_bytes()


def _split_into_chunks(text: bytes) -> list[bytes]:
    chunk_size = math.ceil(len(text) / math.ceil(len(text) / _CHUNK_BYTES))
    return [
        text[start : start + chunk_size] for start in range(0, len(text), chunk_size)
    ]


def _make_compressed_size_fn(*dictionaries: bytes) -> Callable[[bytes], list[int]]:
    """Return a function that computes a text's compressed size with each dictionary."""
    compressors = [
        zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL,
            zstandard.ZstdCompressionDict(dictionary),
            write_dict_id=False,
        )
        for dictionary in dictionaries
    ]

    def get_compressed_sizes(text: bytes) -> list[int]:
        chunks = _split_into_chunks(text)
        return [
            sum(map(len, map(compressor.compress, chunks)))
            for compressor in compressors
        ]

    return get_compressed_sizes


def _make_feature_extractor(
    good_dictionary: bytes, bad_dictionaries: Sequence[bytes]
) -> Callable[[bytes], tuple[float, ...]]:
    """Return a function that computes a text's feature vector.

    The features are an intercept, the margin (per-byte saving of the good dictionary over the best bad one) and two
    controls: the good dictionary's gain over no dictionary, and the compression ratio without a dictionary.

    A margin near 0 can mean that the text is too short, unlike both dictionaries, or so repetitive that it needs
    neither. The controls let the calibration distinguish these cases.
    """
    get_compressed_sizes = _make_compressed_size_fn(
        good_dictionary, *bad_dictionaries, b""
    )

    def featurize(text: bytes) -> tuple[float, ...]:
        good_size, *bad_sizes, baseline_size = get_compressed_sizes(text)
        # Features are damped or clipped: a few bytes are weak evidence, a very large saving only means that a
        # dictionary contains one of the text's sentences, and a text that barely compresses is just short.
        margin, gain = (
            math.tanh(10 * (size - good_size) / (len(text) + _DAMPING_BYTES))
            for size in (min(bad_sizes), baseline_size)
        )
        return 1.0, margin, gain, min(baseline_size / len(text), 0.7)

    return featurize


def _calibrate(features: np.ndarray, is_good: np.ndarray) -> tuple[float, ...]:
    """Fit logistic regression with a small ridge penalty, using Newton's method with backtracking line search."""
    feature_std = features.std(axis=0)
    penalty = _RIDGE_PENALTY * np.maximum(feature_std**2, 1e-6)

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, np.where(is_good, -1, 1) * (features @ weights)).sum()
            + penalty @ weights**2 / 2
        )

    weights = np.zeros(features.shape[1])
    for _ in range(50):
        probs = _sigmoid(features @ weights)
        hessian = features.T * (probs * (1 - probs)) @ features + np.diag(penalty)
        step = np.linalg.solve(
            hessian, features.T @ (probs - is_good) + penalty * weights
        )
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return tuple(weights.tolist())


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
