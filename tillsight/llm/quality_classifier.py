"""Document quality classifier using a linear support vector machine with naive Bayes features (NBSVM).

As in Wang and Manning, "Baselines and bigrams" (2012), each binary n-gram feature is scaled by its log-count ratio
between the classes. Hinge loss is minimized with the dual coordinate descent method of Hsieh et al. (2008).
"""

import unicodedata
import warnings
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from tillsight.llm.batching import make_model_udf
from tillsight.llm.characters import classify_bytes, mark_run_starts, sanitized_text
from tillsight.llm.ragged import RaggedArray, mark_value_changes
from tillsight.llm.training import Calibration, labelled_sample

FEATURE_BITS = 20
TOKEN_ORDER, SHAPE_ORDER = 2, 3
TOLERANCE = 0.05
MAX_EPOCHS = 1000

# Character classes. A token is a run of one class, with uppercase characters counting as letters.
_SPACE, _LINE_BREAK, _DIGIT, _SIGN, _LETTER, _CAPITAL = range(6)
_HASH_BASE = 0x01000193
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@cache
def _character_class(character: str) -> int:
    if character.isspace():
        return _LINE_BREAK if character == "\n" else _SPACE
    if character.isupper():
        return _CAPITAL
    return {"L": _LETTER, "M": _LETTER, "N": _DIGIT}.get(
        unicodedata.category(character)[0], _SIGN
    )


def _tokens(texts: RaggedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokenize the texts and return the row index, hash and shape of each token.

    A word's shape encodes only its case and whether it repeats the previous token, so shapes generalize to
    out-of-vocabulary words.
    """
    data = texts.values
    classes = classify_bytes(data, _character_class)
    starts = np.flatnonzero(mark_run_starts(texts, np.minimum(classes, _LETTER)))
    lengths = np.diff(starts, append=len(data))
    powers = np.cumprod(np.full(lengths.max(), _HASH_BASE, np.uint32), dtype=np.uint32)
    positions = np.arange(len(data), dtype=np.int32) - np.repeat(
        starts.astype(np.int32), lengths
    )
    hashes = np.add.reduceat(powers[positions] * data, starts, dtype=np.uint32)

    non_space = classes[starts] != _SPACE
    starts = starts[non_space]
    lengths = lengths[non_space]
    hashes = hashes[non_space].astype(np.uint64)
    row_ids = np.repeat(
        np.arange(len(texts), dtype=np.uint64),
        np.diff(np.searchsorted(starts, texts.offsets)),
    )
    first_class = classes[starts]
    last_class = classes[starts + lengths - 1]
    is_repeat = ~(mark_value_changes(hashes) | mark_value_changes(row_ids))
    shapes = (
        2 * np.where(first_class == _SIGN, hashes, 8 * first_class + last_class)
        + is_repeat
    )
    return row_ids, hashes, shapes + np.uint64(2**40)


def ngram_features(texts: pa.Array) -> RaggedArray:
    """Return the distinct hashed token n-grams (including punctuation) and shape n-grams of each text."""
    text_bytes = RaggedArray.of_bytes(texts)
    if not len(text_bytes.values):
        return RaggedArray(np.zeros(0, np.int32), text_bytes.offsets)
    row_ids, hashes, shapes = _tokens(text_bytes)
    key_arrays = []
    for unigrams, order in (hashes, TOKEN_ORDER), (shapes, SHAPE_ORDER):
        ngrams = np.zeros(len(unigrams) + 1, np.uint64)
        for shift in range(order):
            ngrams = (
                ngrams[:-1] ^ ngrams[:-1] >> 29 ^ unigrams[shift:]
            ) * _HASH_MULTIPLIER
            within_text = row_ids[shift:] == row_ids[: len(ngrams)]
            key_arrays.append(
                (row_ids[shift:] << FEATURE_BITS | ngrams >> 64 - FEATURE_BITS)[
                    within_text
                ]
            )
    keys = np.sort(np.concatenate(key_arrays)).view(np.int64)
    keys = keys[mark_value_changes(keys)]
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << FEATURE_BITS)
    return RaggedArray((keys & 2**FEATURE_BITS - 1).astype(np.int32), offsets)


def log_count_ratios(
    features: RaggedArray, labels: np.ndarray, smoothing: float = 1.0
) -> np.ndarray:
    """Compute each n-gram's smoothed log-count ratio of label 1 to label 0. Unseen n-grams get 0."""
    is_pos = np.repeat(labels == 1, features.lengths)
    pos_counts, neg_counts = (
        np.bincount(features.values[mask], minlength=2**FEATURE_BITS)
        for mask in (is_pos, ~is_pos)
    )
    seen = pos_counts + neg_counts > 0
    ratios = np.zeros(2**FEATURE_BITS)
    pos_counts = pos_counts[seen] + smoothing
    neg_counts = neg_counts[seen] + smoothing
    ratios[seen] = np.log(
        (pos_counts / pos_counts.sum()) / (neg_counts / neg_counts.sum())
    )
    return ratios


def fit_linear_svm(
    features: RaggedArray, values: np.ndarray, targets: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias that minimize ``(|weights|^2 + bias^2) / 2 + cost * hinge loss`` on sparse rows.

    Each step solves the dual problem exactly for one row. Rows that are already optimal at a bound are dropped from
    the active set until the rest converge (shrinking). Training stops after a full pass in which every projected
    gradient is within the tolerance.
    """
    rows = list(
        zip(
            features,
            RaggedArray(values, features.offsets),
            targets.tolist(),
            strict=True,
        )
    )
    weights = np.zeros(2**FEATURE_BITS)
    bias = 0.0
    duals = [0.0] * len(rows)
    rng = np.random.default_rng(0)
    active = range(len(rows))
    for _ in range(MAX_EPOCHS):
        max_violation, next_active = 0.0, []
        for i in rng.permutation(active).tolist():
            indices, x, y = rows[i]
            gradient = y * (weights.take(indices) @ x + bias) - 1
            if (duals[i] == 0 and gradient >= 0) or (
                duals[i] == cost and gradient <= 0
            ):
                continue
            max_violation = max(max_violation, abs(gradient))
            next_active.append(i)
            old_dual, duals[i] = duals[i], min(
                cost, max(0.0, duals[i] - gradient / (x @ x + 1))
            )
            weights[indices] += y * (duals[i] - old_dual) * x
            bias += y * (duals[i] - old_dual)
        if max_violation < TOLERANCE and len(active) == len(rows):
            break
        active = range(len(rows)) if max_violation < TOLERANCE else next_active
    else:
        warnings.warn(
            f"The support vector machine had not converged after {MAX_EPOCHS} epochs",
            stacklevel=2,
        )
    return weights, bias


def _normalize_features(features: RaggedArray, ratios: np.ndarray) -> np.ndarray:
    """Return the log-count ratio of each feature, L2-normalized per text."""
    values = ratios.take(features.values)
    norms = np.sqrt(features.sums(values**2))
    return values / np.repeat(np.where(norms > 0, norms, 1), features.lengths)


@dataclass(frozen=True)
class QualityModel:
    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    calibration: Calibration

    def quality(self, texts: pa.Array) -> pa.Array:
        features = ngram_features(texts)
        margins = (
            features.sums(
                self.weights.take(features.values)
                * _normalize_features(features, self.ratios)
            )
            + self.bias
        )
        return pa.array(self.calibration(margins))


def _feature_lists(_: None, texts: pa.Array) -> pa.Array:
    return ngram_features(texts).to_lists()


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    docs_per_class: int = 3000,
    bytes_per_class: int = 8 << 20,
    cost: float = 10.0,
) -> QualityModel:
    """Train on a :func:`labelled_sample` of ``docs_per_class`` good (``label`` 1) and bad (0) documents.

    Coordinate descent is sequential, so the sample's n-grams are collected to the driver. Each class is capped at
    ``bytes_per_class`` of text, taking whole documents in hash order.
    """
    text_size = octet_length("text")
    sample_df = labelled_sample(documents, labels, docs_per_class).filter(
        text_size <= bytes_per_class
    )
    running_size = F.sum(text_size).over(
        Window.partitionBy("label").orderBy(xxhash64("doc_id"), "doc_id")
    )
    selected_df = sample_df.select("doc_id", running_size.alias("bytes")).filter(
        col("bytes") <= bytes_per_class
    )
    ngrams = make_model_udf(sample_df.sparkSession, None, _feature_lists, "array<int>")(
        "text"
    ).alias("ngrams")
    table = (
        sample_df.join(broadcast(selected_df), "doc_id", "semi")
        .select("doc_id", "label", ngrams)
        .toArrow()
    )

    table = table.sort_by("doc_id")
    features = RaggedArray.of_lists(table["ngrams"].combine_chunks())
    classes = table["label"].to_numpy()
    ratios = log_count_ratios(features, classes)
    values = _normalize_features(features, ratios)
    weights, bias = fit_linear_svm(features, values, 2 * classes - 1, cost)
    margins = features.sums(weights.take(features.values) * values) + bias
    return QualityModel(
        ratios.astype(np.float32),
        weights.astype(np.float32),
        bias,
        Calibration.fit(margins, classes),
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column with the probability that the text is high quality, based on all of its n-grams.

    Null and empty texts have no n-grams and are scored on the bias alone. A model trained on a single class
    returns the smoothed class prior for every text, and one trained without labels returns 0.5.
    """
    quality_udf = make_model_udf(
        documents.sparkSession, model, QualityModel.quality, "double"
    )
    return documents.withColumn("score", quality_udf(sanitized_text()))
