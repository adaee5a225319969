"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes log-count ratios.

This is the method of Wang and Manning (2012). Both training steps run on the executors.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from carelake.llm.arrays import count_values
from carelake.llm.blocks import histogram
from carelake.llm.frames import store, unwrap_row, wrap_row
from carelake.llm.text import (
    character_ngrams,
    slice_column,
    normalize_text,
    slice_batches,
)

NGRAM_SIZES = (3, 4, 5, 6, 7)
FEATURE_BITS = 22
NUM_FEATURES = 2**FEATURE_BITS
# Critical value of the G-test at p = 0.001.
SIGNIFICANCE_THRESHOLD = 10.83


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model of the log odds, with an intercept and one weight per hashed n-gram in `features`."""

    intercept: float
    features: np.ndarray
    weights: np.ndarray


def labelled_texts(
    documents: DataFrame, labels: DataFrame, max_examples: int = 1_000_000
) -> DataFrame:
    """Inner join `documents` to `labels` on integer `doc_id` and return `text` and the `toxic` label.

    If there are more than `max_examples` labels, about that many are sampled by a hash of the id. The sample is
    broadcast to avoid shuffling the corpus. Null ids never match.
    """
    valid_labels = labels.select(F.col("doc_id").cast("long"), "toxic").dropna()
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(2**53)) / 2**53
    sampled_labels = (
        valid_labels.where(sample_key * valid_labels.count() < max_examples)
        .orderBy(sample_key, "toxic")
        .limit(max_examples)
    )
    return (
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .drop("doc_id")
    )


def train_toxicity(
    labelled: DataFrame,
    smoothing: float = 10.0,
    min_ratio: float = 2.0,
    regularization: float = 0.003,
) -> ToxicityModel:
    """Train the classifier on rows with a `text` and a `toxic` label of 0 or 1.

    An n-gram's ratio compares the fractions of toxic and clean texts that contain it, after adding `smoothing`
    pseudo-counts split by class prior. It is selected as a feature only if the fractions differ significantly and
    by a factor of at least `min_ratio`, so that thousands of neutral n-grams in a long text can't outweigh a few
    informative ones.

    Rows with a null or any other label are ignored. Null texts are treated as empty, and duplicate rows count each
    time. If no n-gram is selected, as with single-class or empty input, the model predicts the smoothed toxic rate.
    """
    rows = store(
        labelled.selectExpr("text", "try_cast(toxic AS DOUBLE) AS label").where(
            "label IN (0, 1)"
        )
    )
    class_counts = np.array(
        rows.selectExpr("count_if(label = 0)", "count_if(label = 1)").first()
    )

    def compute_bin_indices(batch: pa.RecordBatch) -> np.ndarray:
        row_indices, features = _distinct_row_features(batch["text"])
        return (
            batch["label"].to_numpy().astype(np.int64)[row_indices] << FEATURE_BITS
            | features
        )

    ratios = np.zeros(NUM_FEATURES)
    if class_counts.all():
        feature_counts = histogram(rows, compute_bin_indices, 2 * NUM_FEATURES).reshape(
            2, NUM_FEATURES
        )
        chunks = np.split(feature_counts, 64, axis=1)
        ratios = np.concatenate(
            [
                _log_count_ratios(chunk, class_counts, smoothing, min_ratio)
                for chunk in chunks
            ]
        )
    features = np.flatnonzero(ratios)
    if not len(features):
        return ToxicityModel(
            math.log((class_counts[1] + 0.5) / (class_counts[0] + 1)),
            features,
            ratios[features],
        )

    regression = LogisticRegression(
        regParam=regularization, standardization=False, maxIter=40, tol=1e-4
    )
    fitted = regression.fit(store(_scaled_vectors(rows, features, ratios[features])))
    return ToxicityModel(
        fitted.intercept, features, ratios[features] * fitted.coefficients.toArray()
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `score` from 0 to 1 for each row's full `text`, and `predicted`: 1 if the score is at least 0.5, else 0.

    Null and empty texts are scored by the intercept alone. Identical texts get identical scores, and duplicate rows
    are kept. Existing `score` and `predicted` columns are overwritten. No shuffle is needed.
    """

    @F.arrow_udf("double")
    def predict_probability(texts: pa.Array) -> pa.Array:
        feature_mask = _feature_mask(model.features)
        margins = [np.empty(0)]
        for chunk in slice_column(texts):
            row_indices, active_features = _distinct_row_features(chunk, feature_mask)
            weights = model.weights[np.searchsorted(model.features, active_features)]
            margins.append(
                model.intercept + np.bincount(row_indices, weights, len(chunk))
            )
        return pa.array(np.exp(-np.logaddexp(0, -np.concatenate(margins))))

    scored = wrap_row(documents, score=predict_probability("text")).withColumn(
        "predicted", F.expr("int(score >= 0.5)")
    )
    return unwrap_row(scored, ["score", "predicted"])


def _feature_mask(features: np.ndarray) -> np.ndarray:
    mask = np.zeros(NUM_FEATURES, bool)
    mask[features] = True
    return mask


def _distinct_row_features(
    texts: pa.Array, wanted: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (row index, feature) pairs, optionally filtered by the `wanted` feature mask."""
    row_indices, features = character_ngrams(
        normalize_text(texts), NGRAM_SIZES, FEATURE_BITS
    )
    if wanted is not None:
        selected = np.flatnonzero(wanted[features])
        row_indices = row_indices[selected]
        features = features[selected]
    pairs, _ = count_values(row_indices << FEATURE_BITS | features)
    return pairs >> FEATURE_BITS, pairs & (NUM_FEATURES - 1)


def _log_count_ratios(
    feature_counts: np.ndarray,
    class_counts: np.ndarray,
    smoothing: float,
    min_ratio: float,
) -> np.ndarray:
    """Compute each feature's log-count ratio from clean and toxic document counts. Uninformative features get 0."""
    class_counts = class_counts[:, None]
    class_priors = class_counts / class_counts.sum()
    clean_rate, toxic_rate = (feature_counts + smoothing * class_priors) / class_counts
    ratios = np.log(toxic_rate / clean_rate)

    def compute_g_statistic(observed: np.ndarray) -> np.ndarray:
        expected = np.maximum(observed.sum(axis=0), 1) * class_priors
        return 2 * (observed * np.log(np.maximum(observed, 1) / expected)).sum(axis=0)

    is_informative = (
        compute_g_statistic(feature_counts)
        + compute_g_statistic(class_counts - feature_counts)
        >= SIGNIFICANCE_THRESHOLD
    ) & (np.abs(ratios) >= math.log(min_ratio))
    return np.where(is_informative, ratios, 0.0)


def _scaled_vectors(
    rows: DataFrame, features: np.ndarray, ratios: np.ndarray
) -> DataFrame:
    """Return each row's `label` and a sparse vector holding the ratios of the `features` present in its text."""
    vector_fields = list(to_arrow_type(VectorUDT.sqlType()))

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        feature_mask = _feature_mask(features)
        for batch in slice_batches(batches):
            row_indices, active_features = _distinct_row_features(
                batch["text"], feature_mask
            )
            feature_indices = np.searchsorted(features, active_features).astype(
                np.int32
            )
            offsets = np.searchsorted(row_indices, np.arange(len(batch) + 1)).astype(
                np.int32
            )
            field_arrays = [
                pa.array(np.zeros(len(batch), np.int8)),
                pa.array(np.full(len(batch), len(features), np.int32)),
                pa.ListArray.from_arrays(
                    offsets, feature_indices, vector_fields[2].type
                ),
                pa.ListArray.from_arrays(
                    offsets, ratios[feature_indices], vector_fields[3].type
                ),
            ]
            vectors = pa.StructArray.from_arrays(field_arrays, fields=vector_fields)
            yield pa.record_batch([batch["label"], vectors], ["label", "features"])

    return rows.mapInArrow(
        vectorize, StructType().add("label", "double").add("features", VectorUDT())
    )
