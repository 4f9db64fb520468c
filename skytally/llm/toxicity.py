"""Toxicity classifier trained with non-negative positive-unlabelled (nnPU) learning.

The method follows Kiryo, Niu, du Plessis and Sugiyama, "Positive-Unlabeled Learning with Non-Negative Risk
Estimator" (2017). Moderators only label toxic texts, so there are no negative examples. Unlabelled text
mixes both classes with a known prior, so the negative risk is the unlabelled risk minus the positives' share.

The model is linear in the densities of words and word prefixes. Prefixes cover inflected forms.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    desc,
    lit,
    log,
    try_divide,
    when,
)

from skytally.llm.arrays import build_struct_lists, mix64, sigmoid
from skytally.llm.documents import sample_ids, stored, sanitized_text, with_measures
from skytally.llm.words import ALPHANUMERIC, Words, iter_text_slices
from skytally.session import materialize

THRESHOLD = 0.3

_STEM_BYTES = range(3, 9)

# Feature selection thresholds: minimum G-test statistic and minimum estimated precision.
_LEAST_G, _LEAST_PRECISION = 15.0, 0.3

# Densities are counts per _DENSITY_WORDS words. Lengths are padded so that one word cannot flag a short text.
_DENSITY_WORDS, _PADDING_WORDS = 300, 100

_STEPS, _RATE, _PENALTY = 200, 0.2, 1.0

_VECTOR_SCHEMA = "vector array<struct<column: bigint, density: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add ``score`` (toxicity probability) and ``predicted`` (1 if ``score >= threshold``, else 0).

        Scores depend only on the text, which is not truncated. Null or wordless texts score like any text with
        no toxic features. All rows are preserved, including duplicates and null ids. Existing ``score`` and
        ``predicted`` columns are overwritten.
        """

        def score_batch(texts: pa.Array) -> pa.RecordBatch:
            rows, columns, densities = _compute_feature_densities(texts, self.features)
            logits = (
                np.bincount(rows, self.weights[columns] * densities, len(texts))
                + self.bias
            )
            return pa.record_batch({"score": sigmoid(logits)})

        scored = with_measures(docs, score_batch, "score double")
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def estimate_toxic_prior(labels: DataFrame) -> float:
    """Estimate the class prior from a random audit's 0/1 ``toxic`` labels. Ignore nulls; return 0 if no labels."""
    return labels.agg(avg((col("toxic") == 1).cast("int"))).first()[0] or 0.0


def train_toxicity(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    max_confirmed: int = 5_000,
    max_unlabelled: int = 20_000,
    max_features: int = 4_096,
) -> ToxicityModel:
    """Train a model from the ``doc_id``s of ``confirmed`` toxic documents and the class prior of ``docs``.

    Training uses up to ``max_confirmed`` confirmed and ``max_unlabelled`` unlabelled documents, sampled by id
    hash, and up to ``max_features`` features. Documents are deduplicated by id, keeping the minimum text, and
    null ids are excluded. With no confirmed documents, the model predicts the prior for every text.
    """
    if not 0 <= prior <= 1:
        raise ValueError("The prior is a share, from 0 to 1.")
    flags = sample_ids(confirmed, max_confirmed).withColumn("confirmed", lit(True))
    flags = flags.join(
        sample_ids(docs, max_unlabelled).withColumn("unlabelled", lit(True)),
        "doc_id",
        "full",
    )
    sample = stored(
        docs.select("doc_id", sanitized_text().alias("text"))
        .join(broadcast(materialize(flags.fillna(False))), "doc_id")
        .groupBy("doc_id", "confirmed", "unlabelled")
        .agg(F.min("text").alias("text")),
        "examples",
    )
    sample_sizes = sample.agg(
        count_if("confirmed"), count_if("unlabelled"), count("*")
    ).first()
    prior_log_odds = float(np.log(max(prior, 1e-9) / max(1 - prior, 1e-9)))
    if not all(sample_sizes):
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), prior_log_odds)

    features = _select_features(sample, prior, *sample_sizes, max_features)
    vectors = with_measures(
        sample, partial(_vectorize_texts, features=features), _VECTOR_SCHEMA
    )
    examples = vectors.drop("text").toArrow().sort_by("doc_id")
    coefficients = _minimise_risk(
        examples, np.append(np.zeros(len(features)), prior_log_odds), prior
    )
    return ToxicityModel(features, coefficients[:-1], float(coefficients[-1]))


def _hash_word_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every word and word prefix."""
    text_indices = words.owners()
    lengths = words.ends - words.starts
    prefixes = words.heads(8)
    hashed_features = [(text_indices, words.hashes())]
    for prefix_length in _STEM_BYTES:
        is_longer = lengths > prefix_length
        text_indices = text_indices[is_longer]
        lengths = lengths[is_longer]
        prefixes = prefixes[is_longer]
        hashed_features.append(
            (text_indices, mix64(prefixes & np.uint64(2 ** (8 * prefix_length) - 1)))
        )
    text_indices, hashes = map(np.concatenate, zip(*hashed_features))
    return text_indices, hashes.view(np.int64)


def _compute_feature_densities(
    texts: pa.Array, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sparse feature matrix in COO format: row indices, column indices and values."""
    words = Words.of(texts, ALPHANUMERIC)
    rows, hashes = _hash_word_features(words)
    columns = pc.index_in(hashes, pa.array(features)).fill_null(-1).to_numpy()
    packed_coords, counts = np.unique(
        rows[columns >= 0] << 32 | columns[columns >= 0], return_counts=True
    )
    rows = packed_coords >> 32
    return (
        rows,
        packed_coords & 0xFFFFFFFF,
        np.log1p(counts * _DENSITY_WORDS / (words.counts[rows] + _PADDING_WORDS)),
    )


def _vectorize_texts(texts: pa.Array, features: np.ndarray) -> pa.RecordBatch:
    rows, columns, densities = _compute_feature_densities(texts, features)
    return pa.record_batch(
        {
            "vector": build_struct_lists(
                rows, len(texts), column=columns, density=densities
            )
        }
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each feature's confirmed, unlabelled and total document frequency per batch slice."""
    for batch in batches:
        for chunk in iter_text_slices(batch["text"]):
            rows, hashes = _hash_word_features(
                Words.of(batch["text"][chunk], ALPHANUMERIC)
            )
            features, columns = np.unique(hashes, return_inverse=True)
            packed_coords, _ = np.unique(rows << 32 | columns, return_counts=True)
            rows, columns = packed_coords >> 32, packed_coords & 0xFFFFFFFF
            masks = {
                name: batch[name][chunk].to_numpy(zero_copy_only=False)
                for name in ("confirmed", "unlabelled")
            }
            counts = {
                name: np.bincount(columns[mask[rows]], minlength=len(features))
                for name, mask in masks.items()
            }
            yield pa.record_batch(
                {"feature": features, **counts, "texts": np.bincount(columns)}
            )


def _select_features(
    sample: DataFrame,
    prior: float,
    num_confirmed: int,
    num_unlabelled: int,
    texts: int,
    max_features: int,
) -> np.ndarray:
    """Select the features most overrepresented in confirmed texts by G-test. Using all features would overfit."""

    def g_test_term(observed: Column, rate: float) -> Column:
        return when(
            observed > 0, 2 * observed * log(try_divide(observed, rate * col("texts")))
        ).otherwise(0.0)

    base_rate = num_confirmed / texts
    confirmed_hits = col("confirmed")
    selected = (
        sample.mapInArrow(
            _count_features,
            "feature bigint, confirmed bigint, unlabelled bigint, texts bigint",
        )
        .groupBy("feature")
        .agg(
            *(F.sum(name).alias(name) for name in ("confirmed", "unlabelled", "texts"))
        )
        .filter(
            prior * confirmed_hits / num_confirmed
            >= _LEAST_PRECISION * col("unlabelled") / num_unlabelled
        )
        .withColumn(
            "g",
            g_test_term(confirmed_hits, base_rate)
            + g_test_term(col("texts") - confirmed_hits, 1 - base_rate),
        )
        .filter((confirmed_hits > base_rate * col("texts")) & (col("g") >= _LEAST_G))
        .orderBy(desc("g"), "feature")
        .limit(max_features)
    )
    return selected.toArrow()["feature"].to_numpy()


def _minimise_risk(
    examples: pa.Table, coefficients: np.ndarray, prior: float
) -> np.ndarray:
    """Minimise the nnPU risk with logistic loss using Adam. Return the weights followed by the bias.

    True risk cannot be negative, so a negative-class risk estimate below zero indicates overfitting, and the
    weights take a gradient ascent step on it. Weights are clipped at zero because every feature was selected
    as a toxicity indicator. The bias cannot overfit and always uses the full risk gradient, which keeps the
    mean score at the prior.
    """
    vectors = examples["vector"].combine_chunks()
    rows = pc.list_parent_indices(vectors).to_numpy()
    columns, densities = (field.to_numpy() for field in vectors.flatten().flatten())
    is_confirmed = examples["confirmed"].to_numpy()
    is_unlabelled = examples["unlabelled"].to_numpy()
    pos_loss_weights = prior * is_confirmed / is_confirmed.sum()
    neg_loss_weights = is_unlabelled / is_unlabelled.sum() - pos_loss_weights

    first_moment = second_moment = np.zeros(len(coefficients))
    for step in range(1, _STEPS + 1):
        weights = coefficients[:-1]
        logits = (
            np.bincount(rows, weights[columns] * densities, len(examples))
            + coefficients[-1]
        )
        neg_risk_grads = neg_loss_weights * sigmoid(logits)
        risk_grads = neg_risk_grads - pos_loss_weights * sigmoid(-logits)
        logit_grads = (
            risk_grads
            if neg_loss_weights @ np.logaddexp(0, logits) >= 0
            else -neg_risk_grads
        )
        l2_grad = _PENALTY * pos_loss_weights.max() * weights
        grad = np.append(
            np.bincount(columns, logit_grads[rows] * densities, len(weights)) + l2_grad,
            risk_grads.sum(),
        )

        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9)
        )
        coefficients = coefficients - _RATE * (1 - step / (_STEPS + 1)) * direction
        coefficients[:-1] = np.maximum(coefficients[:-1], 0)
    return coefficients
