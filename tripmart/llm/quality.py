"""Document quality classification using regularised quadratic discriminant analysis.

Each class is modelled as a Gaussian over text features, with its covariance shrunk towards the
pooled covariance and then a scaled identity. See Friedman, "Regularized Discriminant Analysis".
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.tables import sanitize_text
from tripmart.llm.words import WordIndex, byte_class, chunk_texts
from tripmart.operators.materialize import spill_to_parquet

# Uppercase letters, digits, sentence punctuation, emphatic punctuation, and other ASCII symbols.
_CHARACTER_CLASSES = tuple(
    byte_class(pattern)
    for pattern in (
        rb"[A-Z]",
        rb"[0-9]",
        rb"[.,;:]",
        rb"[!?]",
        rb"[#$%&*+/<=>@\[\\\]^_`{|}~]",
    )
)
_SHORT_WORD_BYTES = 3

# Smoothing terms added to the ratio denominators to stabilise features for short texts.
_EXTRA_WORDS, _EXTRA_BYTES = 10, 60

# Keeps the covariance matrix invertible even when all training documents are identical.
_MIN_VARIANCE = 1e-6


@dataclass(frozen=True)
class _Gaussian:
    """Per-class parameters: mean, Cholesky factor of the covariance, and document count."""

    mean: np.ndarray
    factor: np.ndarray
    count: float

    def log_weight(self, features: np.ndarray) -> np.ndarray:
        """Return log(prior * density), up to an additive constant shared by all classes."""
        mahalanobis = np.square(
            np.linalg.solve(self.factor, (features - self.mean).T)
        ).sum(axis=0)
        return (
            math.log(self.count) - np.log(np.diag(self.factor)).sum() - mahalanobis / 2
        )


@dataclass(frozen=True)
class QualityModel:
    """Binary classifier with one Gaussian per label. Predicts `base_rate` if a class is missing."""

    classes: tuple[_Gaussian, ...]
    base_rate: float

    def score(self, features: Column) -> Column:
        """Return the probability of label 1 given the features from `text_statistics`."""
        return self._posterior(features, _as_matrix)

    def score_text(self, text: Column) -> Column:
        """Extract features from raw text and return the probability of label 1 in a single UDF."""
        return self._posterior(text, _compute_batch_statistics)

    def _posterior(
        self, column: Column, to_features: Callable[[pa.Array], np.ndarray]
    ) -> Column:
        if not self.classes:
            return F.lit(self.base_rate)
        negative, positive = self.classes

        @F.arrow_udf("double")
        def predict_quality(values: pa.Array) -> pa.Array:
            features = to_features(values)
            log_odds = positive.log_weight(features) - negative.log_weight(features)
            return pa.array(np.exp(-np.logaddexp(0, -log_odds)))

        return predict_quality(column)


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit a model on all `labels` and return each `doc_id` with a `score` between 0 and 1.

    The score depends only on the full text, so duplicate texts get the same score and rows with a
    null id are scored too. Empty and null texts have all-zero features.
    """
    features = _extract_features(documents)
    model = fit_quality_model(features, labels)
    return features.select("doc_id", model.score(F.col("statistics")).alias("score"))


def filter_by_quality(
    documents: DataFrame, labels: DataFrame, threshold: float
) -> DataFrame:
    """Keep documents whose `score_quality` score is at least `threshold`, preserving all columns.

    Scans the texts a second time, which is cheaper than a shuffle join with their scores.
    """
    model = fit_quality_model(_extract_features(documents), labels)
    return documents.where(model.score_text(sanitize_text()) >= threshold)


def fit_quality_model(
    features: DataFrame,
    labels: DataFrame,
    pooling: float = 0.7,
    shrinkage: float = 0.05,
) -> QualityModel:
    """Fit a model on `features` (`doc_id`, `statistics`) and `labels` with a `quality` of 0 or 1.

    `pooling` weights the pooled covariance and `shrinkage` weights the scaled identity. Other label
    values and documents with conflicting labels are ignored. Only sums are collected to the driver.
    """
    valid_labels = labels.select("doc_id", F.col("quality").cast("int")).where(
        "quality IN (0, 1)"
    )
    unanimous_label = F.when(
        F.min("quality") == F.max("quality"), F.min("quality")
    ).alias("quality")
    examples = features.join(
        valid_labels.groupBy("doc_id").agg(unanimous_label).dropna(), "doc_id"
    )
    moments = _compute_second_moments(examples.select("quality", "statistics"))
    n_negative, n_positive = (
        moments[label][0, 0] if label in moments else 0 for label in (0, 1)
    )
    base_rate = float((n_positive + 1) / (n_negative + n_positive + 2))
    if not (n_negative and n_positive):
        return QualityModel((), base_rate)

    variances = (
        np.diag(_scatter_matrix(moments[0] + moments[1])) / (n_negative + n_positive)
        + _MIN_VARIANCE
    )
    pooled_cov = (_scatter_matrix(moments[0]) + _scatter_matrix(moments[1])) / (
        n_negative + n_positive
    )

    def fit_gaussian(class_moments: np.ndarray) -> _Gaussian:
        count = class_moments[0, 0]
        blended_cov = (1 - pooling) * _scatter_matrix(
            class_moments
        ) / count + pooling * pooled_cov
        shrinkage_target = np.diag(variances) * np.mean(
            np.diag(blended_cov) / variances
        )
        ridge = _MIN_VARIANCE * np.eye(len(variances))
        covariance = (
            (1 - shrinkage) * blended_cov + shrinkage * shrinkage_target + ridge
        )
        return _Gaussian(
            class_moments[0, 1:] / count, np.linalg.cholesky(covariance), count
        )

    return QualityModel((fit_gaussian(moments[0]), fit_gaussian(moments[1])), base_rate)


def text_statistics(text: Column) -> Column:
    """Compute a text's feature vector of log-scaled sizes and square-root-scaled ratios.

    The sizes are word count, words per line and bytes per word. The ratios cover each character
    class, short words, consecutive duplicate words, words seen earlier in the text, and word
    trigrams seen at least twice earlier in the text.
    """

    @F.arrow_udf("array<float>")
    def compute_statistics(texts: pa.Array) -> pa.Array:
        features = _compute_batch_statistics(texts)
        vectors = pa.FixedSizeListArray.from_arrays(features.ravel(), features.shape[1])
        return vectors.cast(pa.list_(pa.float32()))

    return compute_statistics(text)


def _extract_features(documents: DataFrame) -> DataFrame:
    """Compute document features and materialize them so that no task needs two Python workers."""
    return spill_to_parquet(
        documents.select("doc_id", text_statistics(sanitize_text()).alias("statistics"))
    )


def _compute_batch_statistics(texts: pa.Array) -> np.ndarray:
    return np.vstack(
        [
            _compute_chunk_statistics(WordIndex(chunk))
            for _, chunk in chunk_texts(texts)
        ],
        dtype=np.float32,
    )


def _compute_chunk_statistics(words: WordIndex) -> np.ndarray:
    n_texts = len(words.counts)
    word_lengths = words.ends - words.starts

    def count_per_text(text_indices: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, minlength=n_texts)

    def count_matching_bytes(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), words.offsets))

    def count_repeated_ngrams(size: int, min_prior: int) -> np.ndarray:
        starts = np.flatnonzero(words.remaining >= size)
        keys = np.sort(
            words.owners[starts] << 42
            | (words.gram_hashes(size)[starts] >> 22).view(np.int64)
        )
        return count_per_text(
            keys[min_prior:][keys[min_prior:] == keys[:-min_prior]] >> 42
        )

    class_codes = sum(
        class_mask * np.uint8(code)
        for code, class_mask in enumerate(_CHARACTER_CLASSES, 1)
    )
    class_codes = class_codes[words.data]
    char_class_counts = [
        count_matching_bytes(class_codes == code + 1)
        for code in range(len(_CHARACTER_CLASSES))
    ]
    repeats_previous = (words.hashes[1:] == words.hashes[:-1]) & (
        words.remaining[:-1] > 1
    )
    word_feature_counts = [
        count_per_text(words.owners[word_lengths <= _SHORT_WORD_BYTES]),
        count_per_text(words.owners[1:][repeats_previous]),
        count_repeated_ngrams(size=1, min_prior=1),
        count_repeated_ngrams(size=3, min_prior=2),
    ]
    word_bytes = np.bincount(words.owners, word_lengths, n_texts)
    sizes = [
        words.counts,
        words.counts / count_matching_bytes(words.data == ord("\n")),
        word_bytes / np.maximum(words.counts, 1),
    ]
    transformed = [
        np.log1p(sizes),
        np.sqrt(char_class_counts / (word_bytes + _EXTRA_BYTES)),
        np.sqrt(word_feature_counts / (words.counts + _EXTRA_WORDS)),
    ]
    return np.vstack(transformed).T


def _compute_second_moments(examples: DataFrame) -> dict[int, np.ndarray]:
    """Return `X.T @ X` per label, where `X` is the feature matrix with a leading column of ones."""

    def compute_partial_sums(batches):
        for batch in batches:
            features = np.pad(
                _as_matrix(batch["statistics"]), ((0, 0), (1, 0)), constant_values=1
            )
            labels = batch["quality"].to_numpy()
            for label in np.unique(labels):
                sums = (features[labels == label].T @ features[labels == label]).ravel()
                key_columns = {
                    "quality": np.full(len(sums), label),
                    "cell": np.arange(len(sums)),
                }
                yield pa.record_batch({**key_columns, "total": sums})

    partial_sums = examples.mapInArrow(
        compute_partial_sums, "quality int, cell long, total double"
    )
    totals: dict[int, list[float]] = {}
    for label, _, total in sorted(
        partial_sums.groupBy("quality", "cell").sum("total").collect()
    ):
        totals.setdefault(label, []).append(total)
    return {
        label: np.reshape(sums, (math.isqrt(len(sums)), -1))
        for label, sums in totals.items()
    }


def _scatter_matrix(moments: np.ndarray) -> np.ndarray:
    """Compute the mean-centred scatter matrix from raw moment sums."""
    return moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:]) / moments[0, 0]


def _as_matrix(rows: pa.Array) -> np.ndarray:
    return rows.flatten().to_numpy().astype(np.float64).reshape(len(rows), -1)
