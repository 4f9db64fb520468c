import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from skytally.llm import queries
from skytally.llm.suffix_tree import TreeSettings, score_texts
from tests.llm.corpora import (
    lowercase_ascii,
    make_docs_df,
    is_in_fold,
    generate_text,
    read_rows,
    spaced_words,
    make_docs_with_edge_cases,
)
from tests.support import assert_rows, get_data_dir, collect_rows

END = None


def brute_force_scores(docs, is_training_doc, settings):
    """Score documents with a dict-based reference implementation of the suffix tree model."""

    def iter_token_contexts(text):
        tokens = (
            [END] * settings.max_depth + spaced_words(lowercase_ascii(text)) + [END]
        )
        for pos in range(settings.max_depth, len(tokens)):
            yield tokens[pos], [
                tuple(tokens[pos - depth : pos])
                for depth in range(settings.max_depth + 1)
            ]

    tree = defaultdict(Counter)
    for doc_id, text in docs:
        for token, contexts in (
            iter_token_contexts(text) if is_training_doc(doc_id) else ()
        ):
            for context in contexts:
                tree[context][token] += 1
    totals = Counter({context: counts.total() for context, counts in tree.items()})

    def compute_divergence(context):
        suffix = context[1:]
        gain = 0.0
        for token, count in tree[context].items():
            suffix_prob = max(tree[suffix][token] - 1, 1) / (totals[suffix] - 1)
            gain += count * math.log(
                (1 + (count - 1) / (totals[context] - 1) / suffix_prob) / 2
            )
        return gain

    frequent_contexts = [
        context for context in tree if context and totals[context] >= settings.min_count
    ]
    retained_contexts = {
        context
        for context in frequent_contexts
        if compute_divergence(context) >= settings.min_divergence
    }
    root = tree[()]
    for doc_id, text in docs:
        n_tokens = 0
        n_known = 0
        unigram_score = 0.0
        score = 0.0
        for token, contexts in iter_token_contexts(text):
            unigram_prob = prob = (root[token] + 1) / (totals[()] + len(root) + 1)
            for context in filter(retained_contexts.__contains__, contexts):
                discounted_count = max(tree[context][token] - settings.discount, 0)
                prob = (
                    discounted_count + settings.discount * len(tree[context]) * prob
                ) / totals[context]
            n_tokens = n_tokens + 1
            n_known = n_known + (token in root)
            unigram_score = unigram_score + math.log10(unigram_prob)
            score = score + math.log10(prob)
        yield doc_id, not is_training_doc(doc_id), n_tokens, n_known, totals[
            ()
        ], unigram_score, score


def select_comparison_columns(scores_df):
    return scores_df.select(
        "doc_id",
        ~scores_df.learned,
        "n_tokens",
        "n_known",
        "train_tokens",
        "unigram_score",
        "score",
    )


def test_sample_scores_match_brute_force_and_beat_unigram_on_held_out_docs(spark):
    data_dir = get_data_dir("sf0.01")
    docs = read_rows(data_dir, "documents", "doc_id", "text")
    scores = collect_rows(queries.suffix_tree_scores(spark, data_dir))
    assert_rows(
        [row[:7] for row in scores],
        brute_force_scores(
            docs, lambda doc_id: not is_in_fold(doc_id, 7), TreeSettings()
        ),
    )
    gains = [
        (score - unigram_score) / n_tokens
        for _, held_out, n_tokens, _, _, unigram_score, score, _ in scores
        if held_out
    ]
    assert sum(gains) / len(gains) > 0.1


def test_edge_case_docs_match_brute_force_across_many_blocks(spark, many_partitions):
    rng = random.Random(7)
    phrases = [generate_text(rng, 4) for _ in range(6)]
    docs = make_docs_with_edge_cases(
        [" ".join(rng.choices(phrases, k=8)) for _ in range(60)]
        + [generate_text(rng, 20_000)]
        + [""] * 9
    )
    settings = TreeSettings(max_depth=4, min_count=3, min_divergence=0.5)
    scores_df = score_texts(
        make_docs_df(spark, docs), col("doc_id") % 5 > 0, settings, block_bytes=1500
    )
    assert_rows(
        select_comparison_columns(scores_df),
        brute_force_scores(docs, lambda doc_id: bool(doc_id and doc_id % 5), settings),
    )


def test_retains_only_informative_contexts(spark):
    rng = random.Random(8)
    # "a x" is always followed by "c", and "b x" by "d". The digits are random.
    patterned_text = " ".join(rng.choices(["a x c", "b x d"], k=600))
    docs = [
        (0, patterned_text),
        (1, " ".join(rng.choices("123", k=3000))),
        (2, "a x c b x d a"),
        (3, "a x d b x c a"),
    ]
    scores = {
        row.doc_id: row
        for row in score_texts(make_docs_df(spark, docs), col("doc_id") < 2).collect()
    }
    assert scores[0].mean_depth == pytest.approx(4 / 3, abs=0.05)
    assert scores[1].mean_depth == pytest.approx(1, abs=0.05)
    assert scores[2].unigram_score == pytest.approx(scores[3].unigram_score)
    assert (
        scores[2].score > scores[3].score + 5
        and scores[2].perplexity < scores[3].perplexity
    )


def test_empty_training_set_gives_zero_scores(spark):
    scores_df = score_texts(
        make_docs_df(spark, [(1, "a b")]), lit(None), TreeSettings(max_depth=1)
    )
    assert collect_rows(select_comparison_columns(scores_df)) == [
        (1, True, 3, 0, 0, 0.0, 0.0)
    ]
