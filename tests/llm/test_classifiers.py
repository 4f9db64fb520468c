"""Tests for the toxicity and quality classifiers, evaluated on held-out documents."""

import random

import pytest
from pyspark.sql.functions import col

from skytally.llm import queries
from skytally.llm.site_quality import score_quality, url_host, url_section
from skytally.llm.toxicity import train_toxicity
from tests.llm.corpora import (
    COLLIDING_COLUMNS,
    make_docs_df,
    is_in_fold,
    generate_text,
    read_rows,
    make_docs_with_edge_cases,
    write_corpus,
)
from tests.support import assert_rows, get_data_dir, collect_rows


def generate_toxic_text(rng, length=80, endings=("", "s", "ish", "ing")):
    """Generate text containing a made-up toxic word."""
    return " ".join(
        f"{generate_text(rng, length // 4)} zorgle{rng.choice(endings)}"
        for _ in range(4)
    )


def get_holdout_outcomes(result_df, prediction_col, data_dir, label_col):
    labels = dict(read_rows(data_dir, "labels", "doc_id", label_col))
    predictions = collect_rows(result_df.filter("held_out"), "doc_id", prediction_col)
    return [
        (labels[doc_id], int(predicted))
        for doc_id, predicted in predictions
        if doc_id in labels
    ]


def test_toxicity_recall_and_precision_on_holdout(spark):
    data_dir = get_data_dir("sf0.1")
    outcomes = get_holdout_outcomes(
        queries.toxicity_scores(spark, data_dir), "predicted", data_dir, "toxic"
    )
    true_positives, false_negatives, false_positives = map(
        outcomes.count, [(1, 1), (1, 0), (0, 1)]
    )
    assert (
        true_positives / (true_positives + false_negatives) > 0.9
        and true_positives / (true_positives + false_positives) > 0.95
    )


def test_detects_unlabelled_toxic_texts_and_mean_score_matches_prior(spark):
    rng = random.Random(9)
    docs_df = make_docs_df(
        spark,
        [
            (n, generate_toxic_text(rng) if n % 5 == 0 else generate_text(rng, 80))
            for n in range(1000)
        ],
    )
    model = train_toxicity(
        docs_df, docs_df.filter("doc_id % 20 = 0"), prior=0.2, max_unlabelled=800
    )
    scores = collect_rows(model.score(docs_df), "doc_id", "score", "predicted")
    assert all(predicted == (doc_id % 5 == 0) for doc_id, _, predicted in scores)
    assert sum(score for _, score, _ in scores) / len(scores) == pytest.approx(
        0.2, abs=0.03
    )

    unseen_docs = make_docs_with_edge_cases(
        [
            generate_toxic_text(rng, endings=["dom"]),
            f"{generate_text(rng, 9000)} {generate_toxic_text(rng) * 200}",
            "calm",
        ]
    )
    scored_df = model.score(make_docs_df(spark, unseen_docs))
    assert set(scored_df.columns) == {
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "predicted",
        *COLLIDING_COLUMNS,
    }
    assert_rows(
        scored_df.select("text", "predicted"),
        [(text, int("zorgle" in (text or ""))) for _, text in unseen_docs],
    )


@pytest.mark.parametrize(
    "query", [queries.toxicity_scores, queries.site_quality_scores]
)
def test_training_ignores_holdout_and_null_labels(spark, tmp_path_factory, query):
    rng = random.Random(10)
    docs = make_docs_with_edge_cases(
        generate_toxic_text(rng).upper() if n % 4 == 0 else generate_text(rng, 80)
        for n in range(200)
    )
    labels = [(n, int(n % 4 > 0), int(n % 4 == 0)) for n in range(200)]
    flipped_labels = [
        (n, toxic, quality) if is_in_fold(n, 4) else (n, quality, toxic)
        for n, quality, toxic in labels
    ]
    baseline_scores, flipped_scores = (
        collect_rows(
            query(
                spark, write_corpus(tmp_path_factory.mktemp("corpus"), docs, label_rows)
            ),
            "doc_id",
            "score",
        )
        for label_rows in (labels, [*flipped_labels, (201, None, None)])
    )
    assert len(baseline_scores) == len(docs) and all(
        0 <= score <= 1 for _, score in baseline_scores
    )
    assert (
        max(score for _, score in baseline_scores)
        > 0.8
        > 0.2
        > min(score for _, score in baseline_scores)
    )
    assert_rows(baseline_scores, flipped_scores)


def test_scores_default_to_prior_without_training_examples(spark):
    docs_df = make_docs_df(spark, [(1, "a"), (2, None)])
    assert_rows(
        train_toxicity(docs_df, docs_df.limit(0), 0.1)
        .score(docs_df)
        .select("score", "predicted"),
        [(0.1, 0)] * 2,
    )
    empty_labels_df = spark.createDataFrame([], "doc_id long, quality int")
    assert_rows(
        score_quality(docs_df, empty_labels_df, col("source"), col("lang")).select(
            "score"
        ),
        [(0.5,)] * 2,
    )


def test_quality_error_rates_on_holdout(spark):
    data_dir = get_data_dir("sf0.1")
    outcomes = get_holdout_outcomes(
        queries.site_quality_scores(spark, data_dir), "kept", data_dir, "quality"
    )
    assert outcomes.count((1, 0)) < 0.02 * outcomes.count((1, 1))
    assert outcomes.count((0, 1)) < 0.05 * outcomes.count((0, 0))


def test_ambiguous_text_uses_site_prior_and_sparse_site_shrinks_to_global_prior(spark):
    rng = random.Random(11)

    def make_text(kind):
        return (
            "12 34 56"
            if kind == "doubt"
            else generate_text(rng, 60).replace(" ", "$$$ " if kind == "junk" else " ")
        )

    sections = {
        "https://www.fine.example/news": ["good"] * 60,
        "https://fine.example/ads": ["junk"] * 20,
        "https://spam.example/all": ["junk"] * 60,
        "https://tiny.example/one": ["junk"],
        "https://fine.example/new": [],
        "https://spam.example/new": [],
        "https://unknown.example/new": [],
        "no address": [],
    }
    pages = [
        (f"{url}/{n}", kind)
        for url, kinds in sections.items()
        for n, kind in enumerate([*kinds, "doubt"])
    ]
    docs = [(n, url, make_text(kind)) for n, (url, kind) in enumerate(pages)]
    docs_df = spark.createDataFrame(docs, ["doc_id", "url", "text"])
    labels_by_kind = {"good": [1], "junk": [0], "doubt": [0, 1]}
    labels = [
        (n, label)
        for n, (_, kind) in enumerate(pages)
        for label in labels_by_kind[kind]
    ]
    labels = spark.createDataFrame(labels, ["doc_id", "quality"])

    rows = score_quality(
        docs_df, labels, url_host(docs_df.url), url_section(docs_df.url)
    ).collect()
    assert all(
        row.kept == (pages[row.doc_id][1] == "good")
        for row in rows
        if pages[row.doc_id][1] != "doubt"
    )
    scores = {
        f"{row.host}/{row.path}": row.score
        for row in rows
        if pages[row.doc_id][1] == "doubt"
    }
    assert (
        scores["spam.example/all"]
        < scores["tiny.example/one"]
        < scores["unknown.example/new"]
    )
    assert (
        scores["spam.example/new"]
        < scores["unknown.example/new"]
        < scores["fine.example/new"]
    )
    assert scores["fine.example/ads"] < 0.2 and scores["fine.example/news"] > 0.9
    assert (
        scores["None/None"]
        == pytest.approx(scores["unknown.example/new"])
        == pytest.approx(64 / 149, abs=0.1)
    )
