"""Score document quality from text features and site-level priors using hierarchical empirical Bayes.

A classifier scores each text, and the scores are aggregated by path, by host and globally. Each level's rate is
shrunk towards its parent's rate, with stronger shrinkage for smaller groups and for lower between-group variance.
A document's prior is the rate of its path, which is then updated with the evidence from its own text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    count,
    greatest,
    least,
    lit,
    log,
    lower,
    nvl,
    regexp_extract,
    regexp_replace,
    tanh,
    try_parse_url,
)

from skytally.llm.arrays import mix64, run_bounds, sigmoid, segment_sums
from skytally.llm.documents import sample_ids, stored, with_measures
from skytally.llm.words import NON_SPACE, Words
from skytally.operators.frames import join_skewed, spread
from skytally.session import materialize

# Byte classes whose fractions of a text are used as features.
_BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:",
    b"!?",
    b"#*$%&|<>=_~^@{}[]\\",
    b"\n",
)
_REPEAT_NGRAM_SIZES = (1, 2, 8)

# The classifier is piecewise linear, with knots at these quantiles of each feature.
_KNOTS = (0.0, 0.02, 0.1, 0.5, 0.9, 0.95, 0.98, 1.0)
_PENALTY, _NEWTON_STEPS = 0.05, 25

# Lower and upper bounds on a level's prior strength, as a pseudo-count of documents.
_LEAST_STRENGTH, _MOST_STRENGTH = 2.0, 1e9


def url_host(url: Column) -> Column:
    """Return the lowercase host without a leading ``www.``, or null if it cannot be parsed."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def url_section(url: Column) -> Column:
    """Return the first directory of the URL path, or an empty string if there is none."""
    return regexp_extract(try_parse_url(url, lit("PATH")), r"^/([^/]*)/", 1)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    max_examples: int = 50_000,
    threshold: float = 0.5,
) -> DataFrame:
    """Return one row per document: ``doc_id, host, path, text_score, host_rate, path_rate, score, kept``.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good). The classifier is trained on at most ``max_examples``
    labels, sampled by id hash; all other steps use every document. ``text_score`` is the text-only prediction,
    ``score`` is the probability of good quality given both text and site, and ``kept`` is ``score >= threshold``.
    Both rates are leave-one-out estimates, so a document's own evidence is not counted twice.

    Null text is treated as empty. A null host or path forms its own group, and duplicate rows are each counted.
    Labels containing nulls are dropped, and labels with the same id are averaged. Without labels, every score is 0.5.
    Texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    site_docs = spread(
        docs.select("doc_id", host.alias("host"), path.alias("path"), "text")
    )
    features_df = stored(
        with_measures(site_docs, _extract_text_features, "measures array<double>").drop(
            "text"
        ),
        "measures",
    )
    classifier = _Classifier.fit(
        *_collect_training_examples(features_df, labels, max_examples)
    )
    predictions = materialize(
        features_df.withColumn("margin", classifier.margin(col("measures"))).drop(
            "measures"
        )
    )

    text_score = _sigmoid_column(col("margin"))
    path_stats = materialize(
        predictions.groupBy("host", "path").agg(
            count("*").cast("double").alias("n"),
            F.sum(text_score).alias("good"),
            F.sum(text_score**2).alias("squares"),
        )
    )
    host_stats = materialize(_roll_up_to_parent(path_stats, "host"))
    global_stats = _roll_up_to_parent(host_stats)
    global_rate = global_stats.select(
        (nvl("good", lit(0)) + 1) / (nvl("n", lit(0)) + 2)
    ).first()[0]

    def shrink_rate(level: str, prior_rate: Column | float, strength: float) -> Column:
        return (strength * prior_rate + col(f"{level}_good") - text_score) / (
            strength + col(f"{level}_n") - 1
        )

    host_rate = shrink_rate("host", global_rate, _estimate_prior_strength(global_stats))
    path_rate = shrink_rate("path", host_rate, _estimate_prior_strength(host_stats))
    prior = least(greatest(path_rate, lit(1e-9)), lit(1 - 1e-9))
    score = _sigmoid_column(
        log(prior / (1 - prior)) + col("margin") - classifier.base_odds
    )
    counts = join_skewed(
        path_stats.select(
            "host", "path", col("n").alias("path_n"), col("good").alias("path_good")
        ),
        host_stats.select(
            "host", col("n").alias("host_n"), col("good").alias("host_good")
        ),
        ["host"],
    )
    return join_skewed(predictions, counts, ["host", "path"]).select(
        "doc_id",
        "host",
        "path",
        text_score.alias("text_score"),
        host_rate.alias("host_rate"),
        path_rate.alias("path_rate"),
        score.alias("score"),
        (score >= threshold).alias("kept"),
    )


def _sigmoid_column(margin: Column) -> Column:
    return 0.5 + 0.5 * tanh(margin / 2)


def _roll_up_to_parent(child_stats: DataFrame, *parent_keys: str) -> DataFrame:
    """Aggregate groups to their parent level, with the sums needed for an ANOVA across each parent's children."""
    return child_stats.groupBy(*parent_keys).agg(
        *(F.sum(name).alias(name) for name in ("n", "good", "squares")),
        count("*").alias("children"),
        F.sum(col("n") ** 2).alias("size_squares"),
        F.sum(col("good") ** 2 / col("n")).alias("explained"),
    )


def _estimate_prior_strength(parent_stats: DataFrame) -> float:
    """Estimate the parent rate's pseudo-count as its children's within-group over between-group variance."""
    sums = parent_stats.selectExpr(
        "sum(squares - explained)",
        "sum(n - children)",
        "sum(explained - good * good / n)",
        "sum(children - 1)",
        "sum(n - size_squares / n)",
    )
    ss_within, dof_within, ss_between, dof_between, weight = (
        value or 0 for value in sums.first()
    )
    if dof_within < 1 or dof_between < 1:
        return _MOST_STRENGTH
    var_within = ss_within / dof_within
    var_between = (ss_between - dof_between * var_within) / weight
    return (
        float(np.clip(var_within / var_between, _LEAST_STRENGTH, _MOST_STRENGTH))
        if var_between > 1e-12
        else _MOST_STRENGTH
    )


def _extract_text_features(texts: pa.Array) -> pa.RecordBatch:
    """Extract language-independent features from each text: length, character class ratios and repetition."""
    words = Words.of(texts, NON_SPACE, lower=False)
    n_bytes = np.maximum(np.diff(words.offsets), 1)
    n_words = np.maximum(words.counts, 1)
    lengths = words.ends - words.starts
    doc_indices = words.owners()
    features = [
        np.log(n_words),
        *(
            segment_sums(values, words.bounds) / n_words
            for values in (lengths, lengths <= 3)
        ),
    ]
    for byte_class in _BYTE_CLASSES:
        is_in_class = np.frombuffer(
            words.data.translate(bytes(byte in byte_class for byte in range(256))), bool
        )
        features.append(
            np.diff(np.searchsorted(np.flatnonzero(is_in_class), words.offsets))
            / n_bytes
        )

    hashes = mix64(words.hashes())
    adjacent_repeat_docs = doc_indices[1:][
        (hashes[1:] == hashes[:-1]) & (doc_indices[1:] == doc_indices[:-1])
    ]
    features.append(np.bincount(adjacent_repeat_docs, minlength=len(texts)) / n_words)
    for width in _REPEAT_NGRAM_SIZES:
        window_starts, fingerprints = words.windows(width, hashes)
        sorted_keys = np.sort(
            doc_indices[window_starts] << 44
            | (fingerprints >> np.uint64(20)).view(np.int64)
        )
        ngram_repeat_docs = np.delete(sorted_keys, run_bounds(sorted_keys)[:-1]) >> 44
        features.append(np.bincount(ngram_repeat_docs, minlength=len(texts)) / n_words)
    rows = pa.FixedSizeListArray.from_arrays(
        np.column_stack(features).ravel(), len(features)
    )
    return pa.record_batch({"measures": rows.cast(pa.list_(pa.float64()))})


def _to_matrix(rows: pa.Array) -> np.ndarray:
    return (
        rows.flatten().to_numpy().reshape(len(rows), -1)
        if len(rows)
        else np.empty((0, 0))
    )


def _collect_training_examples(
    features_df: DataFrame, labels: DataFrame, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    valid_labels = labels.select("doc_id", "quality").dropna()
    sampled_labels = valid_labels.join(
        broadcast(sample_ids(valid_labels, limit)), "doc_id"
    )
    sampled_labels = sampled_labels.groupBy("doc_id").agg(
        avg((col("quality") == 1).cast("int")).alias("good")
    )
    examples = (
        features_df.join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "good")
        .agg(F.min("measures").alias("row"))
    )
    table = examples.toArrow().sort_by("doc_id")
    return _to_matrix(table["row"].combine_chunks()), table["good"].to_numpy()


@dataclass(frozen=True)
class _Classifier:
    """Additive logistic regression. Margins include ``base_odds``, the log odds of the training labels."""

    knots: list[np.ndarray]
    weights: np.ndarray
    base_odds: float

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> "_Classifier":
        knots = [np.unique(np.quantile(feature, _KNOTS)) for feature in features.T]
        base_odds = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        design = _piecewise_linear_basis(features, knots)
        weights = np.zeros(design.shape[1])

        def loss(weights: np.ndarray) -> float:
            margins = design @ weights + base_odds
            return (
                np.logaddexp(0, margins) - labels * margins
            ).sum() + _PENALTY * weights @ weights / 2

        for _ in range(_NEWTON_STEPS):
            probs = sigmoid(design @ weights + base_odds)
            hessian = design.T * (probs * (1 - probs)) @ design + _PENALTY * np.eye(
                len(weights)
            )
            step = np.linalg.solve(
                hessian, design.T @ (probs - labels) + _PENALTY * weights
            )
            weights = min(
                (weights - step * step_size for step_size in (1, 1 / 2, 1 / 8, 1 / 64)),
                key=loss,
            )
        return cls(knots, weights, base_odds)

    def margin(self, features: Column) -> Column:
        @arrow_udf("double")
        def predict_margins(rows: pa.Array) -> pa.Array:
            return pa.array(
                _piecewise_linear_basis(_to_matrix(rows), self.knots) @ self.weights
                + self.base_odds
            )

        return predict_margins(features)


def _piecewise_linear_basis(
    features: np.ndarray, knots: list[np.ndarray]
) -> np.ndarray:
    """Build the design matrix: an intercept, plus a column that ramps from 0 to 1 over each interval between knots."""
    ramps = [
        np.clip((feature[:, None] - feature_knots[:-1]) / np.diff(feature_knots), 0, 1)
        for feature, feature_knots in zip(features.T, knots)
    ]
    return np.hstack([np.ones((len(features), 1)), *ramps])
