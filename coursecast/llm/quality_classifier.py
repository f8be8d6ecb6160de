"""Document quality scoring with regularised quadratic discriminant analysis (Friedman, 1989).

Each class is modelled as a Gaussian over a few text features, none of which depends on line wrapping. Good documents
are similar across many features while junk deviates in a varying few, which per-class covariances capture and a linear
boundary cannot. Spark aggregates the moments of all labelled documents in one pass and collects only those aggregates.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursecast.functions.sql import array_expr, to_aliased_columns
from coursecast.llm.arrays import run_start_mask, sum_lists
from coursecast.llm.tables import with_fields
from coursecast.llm.words import Words, text_slices, utf8_bytes
from coursecast.operators.joins import Lookup, no_hot_keys

# Character classes whose relative frequencies in a text are used as features.
_CHARACTER_CLASSES = {
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".,;:",
    "exclamations": "!?",
    "symbols": "#*$%&<>=~^\\{}[]",
    "separators": "|",
}
STATISTICS = (
    "words",
    "word_length",
    "reused_words",
    "doubled_words",
    "repeated_phrases",
    *_CHARACTER_CLASSES,
)
# Smooth ratios as if a plain sentence were appended to the text. They would otherwise be noisy for very short texts.
_PADDING_WORDS, _PADDING_CHARACTERS = 20, 120
# Prevents a singular covariance matrix when a feature is constant in the training data.
_MIN_VARIANCE = 1e-4


def document_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of ``STATISTICS`` per text.

    Counts are log-transformed and ratios are square-root-transformed to make both closer to Gaussian.
    """
    slices = [_compute_slice_statistics(texts[rows]) for rows in text_slices(texts)]
    return np.concatenate([np.empty((0, len(STATISTICS))), *slices])


def _compute_slice_statistics(texts: pa.Array) -> np.ndarray:
    (data, offsets), words = utf8_bytes(texts), Words.of(texts)
    bin_offsets = np.repeat(np.arange(len(texts)) << 8, np.diff(offsets))
    byte_counts = np.bincount(bin_offsets | data, minlength=len(texts) << 8).reshape(
        -1, 256
    )
    padded_chars = pc.utf8_length(texts).fill_null(0).to_numpy() + _PADDING_CHARACTERS
    padded_words = words.counts + _PADDING_WORDS
    word_keys = words.owners.astype(np.uint64) << 48 | words.hashes >> 16
    reused, doubled = (
        sum_lists(~run_start_mask(keys), words.offsets)
        for keys in (np.sort(word_keys), word_keys)
    )
    counts = [words.counts, padded_chars / padded_words]
    ratios = [
        reused / padded_words,
        doubled / padded_words,
        words.count_repeated(3) / padded_words,
    ]
    ratios += [
        byte_counts[:, list(chars.encode())].sum(axis=1) / padded_chars
        for chars in _CHARACTER_CLASSES.values()
    ]
    return np.column_stack([*map(np.log1p, counts), *map(np.sqrt, ratios)])


@dataclass(frozen=True)
class Gaussian:
    """A multivariate Gaussian with a precomputed inverse Cholesky factor of its covariance."""

    mean: np.ndarray
    inverse_factor: np.ndarray

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> Gaussian:
        return cls(mean, np.linalg.inv(np.linalg.cholesky(covariance)))

    def log_density(self, points: np.ndarray) -> np.ndarray:
        """Return the log density of each point, omitting the constant shared by all Gaussians of this dimension."""
        squared_distances = np.square((points - self.mean) @ self.inverse_factor.T).sum(
            axis=1
        )
        return np.log(np.diag(self.inverse_factor)).sum() - squared_distances / 2


@dataclass(frozen=True)
class QualityModel:
    """A binary classifier with one Gaussian per class and the prior log odds that a document is good."""

    junk: Gaussian
    good: Gaussian
    prior_log_odds: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        pooling: float = 0.5,
        shrinkage: float = 0.1,
        max_labels: int = 500_000,
    ) -> QualityModel:
        """Fit the model on the ``text`` of documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

        Each class covariance is shrunk towards the pooled covariance by ``pooling``, then towards its own diagonal by
        ``shrinkage``. If there are more than ``max_labels`` labels, about that many are sampled by id hash. The default
        gives thousands of examples per parameter and is small enough to broadcast, which avoids shuffling the corpus.

        Null ids and other label values are ignored. Labels are deduplicated but documents are not, and a document with
        both labels counts towards both classes. If either class has no examples, every score equals the prior.
        """
        sampled_labels = _sample_labels(labels, max_labels)
        examples = sampled_labels.join(
            docs.select("doc_id", "text"), ["doc_id"], hot_keys=no_hot_keys
        )
        counts, sums, products = _class_moments(examples)
        log_odds = math.log((counts[1] + 1) / (counts[0] + 1))
        if not counts.all():
            standard_normal = Gaussian.of(
                np.zeros(len(STATISTICS)), np.eye(len(STATISTICS))
            )
            return cls(standard_normal, standard_normal, log_odds)
        means = sums / counts[:, None]
        covariances = (
            products / counts[:, None, None] - means[:, :, None] * means[:, None, :]
        )
        pooled_covariance = np.average(covariances, axis=0, weights=counts)

        def fit_gaussian(label: int) -> Gaussian:
            blended = (1 - pooling) * covariances[label] + pooling * pooled_covariance
            shrunk = (1 - shrinkage) * blended + np.diag(
                shrinkage * np.diag(blended) + _MIN_VARIANCE
            )
            return Gaussian.of(means[label], shrunk)

        return cls(fit_gaussian(0), fit_gaussian(1), log_odds)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        features = document_statistics(texts)
        log_odds = (
            self.prior_log_odds
            + self.good.log_density(features)
            - self.junk.log_density(features)
        )
        return np.exp(-np.logaddexp(0, -log_odds))

    def score(self, docs: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Add ``score``, the probability that ``text`` is good, and ``predicted``, 1 if ``score >= threshold`` else 0.

        Existing columns with those names are replaced; all others pass through unchanged. Each row is scored
        independently on its full text, without a shuffle. Null and empty texts get the same non-null score.
        """

        @F.arrow_udf("score double, predicted int")
        def predict(texts: pa.Array) -> pa.Array:
            scores = self.probabilities(texts)
            return pa.StructArray.from_arrays(
                [scores, (scores >= threshold).astype(np.int32)], ["score", "predicted"]
            )

        # Mark the UDF nondeterministic so the optimizer doesn't inline it into a downstream filter and run it twice.
        return with_fields(docs, predict.asNondeterministic()("text"))


def _sample_labels(labels: DataFrame, max_labels: int) -> Lookup:
    if max_labels < 1:
        raise ValueError("max_labels must be at least 1.")
    typed_labels = labels.select("doc_id", F.col("quality").cast("int"))
    valid_labels = typed_labels.filter(
        "doc_id IS NOT NULL AND quality IN (0, 1)"
    ).distinct()
    hash_bucket = F.pmod(F.xxhash64("doc_id"), F.lit(max(valid_labels.count(), 1)))
    return Lookup.of(valid_labels.filter(hash_bucket < max_labels))


def _class_moments(examples: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the example count, feature sums and sums of pairwise feature products for each label."""
    num_features = len(STATISTICS)

    @F.arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * num_features, document_statistics(texts).ravel()
        )

    upper_triangle = np.triu_indices(num_features)
    moments = {
        "count": "count(*)",
        "sums": array_expr(f"sum(x[{i}])" for i in range(num_features)),
        "products": array_expr(
            f"sum(x[{i}] * x[{j}])" for i, j in zip(*upper_triangle)
        ),
    }
    counts = np.zeros(2)
    sums = np.zeros((2, num_features))
    products = np.zeros((2, num_features, num_features))
    features = examples.select("quality", extract_features("text").alias("x"))
    for row in features.groupBy("quality").agg(*to_aliased_columns(moments)).collect():
        counts[row.quality], sums[row.quality] = row["count"], row.sums
        products[row.quality][upper_triangle] = products[row.quality].T[
            upper_triangle
        ] = row.products
    return counts, sums, products
