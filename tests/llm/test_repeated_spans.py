import random
from collections import Counter

import pytest

from skytally.llm import queries
from skytally.llm.repeated_spans import find_repeated_spans, remove_repeated_spans
from tests.llm.corpora import (
    apply_random_edits,
    make_docs_df,
    generate_text,
    read_rows,
    sha256,
    spaced_words,
    windows,
    make_docs_with_edge_cases,
)
from tests.support import assert_rows, get_data_dir, collect_rows


def brute_force_repeated_spans(docs, width):
    """Yield each document's ID, its words and the word positions covered by repeated n-grams."""
    ngram_counts = Counter(
        ngram for _, text in docs for ngram in windows(spaced_words(text), width)
    )
    for doc_id, text in docs:
        words = spaced_words(text)
        starts = (
            start
            for start, ngram in enumerate(windows(words, width))
            if ngram_counts[ngram] > 1
        )
        yield doc_id, words, {
            pos for start in starts for pos in range(start, start + width)
        }


def compute_expected_rows(docs, width):
    for doc_id, words, repeated_positions in brute_force_repeated_spans(docs, width):
        yield doc_id, len(words), len(repeated_positions), " ".join(
            word for pos, word in enumerate(words) if pos not in repeated_positions
        )


def assert_repeated_spans_removed(spark, docs, width, block_bytes):
    cleaned_rows = collect_rows(
        remove_repeated_spans(make_docs_df(spark, docs), width, block_bytes).drop(
            "spans"
        )
    )
    assert_rows(
        [(*row, " ".join(spaced_words(text))) for *row, text in cleaned_rows],
        compute_expected_rows(docs, width),
    )


def test_repeated_passages_match_brute_force_on_sample_data(spark):
    data_dir = get_data_dir("sf0.01")
    expected = compute_expected_rows(
        read_rows(data_dir, "documents", "doc_id", "text"), 35
    )
    assert_rows(
        queries.repeated_passages(spark, data_dir),
        [(*row, sha256(cleaned_text)) for *row, cleaned_text in expected],
    )


def test_handles_repeated_passages_duplicates_and_edge_cases_across_blocks(
    spark, many_partitions
):
    rng = random.Random(4)
    frequent_span = generate_text(rng, 90)
    min_length_span = generate_text(rng, 35)
    short_span = generate_text(rng, 34)
    intra_doc_span = generate_text(rng, 40)
    texts = [
        f"{generate_text(rng, 15)}\n{apply_random_edits(rng, frequent_span, rng.randrange(3))} {generate_text(rng, 15)}"
        for _ in range(60)
    ]
    texts += [
        f"{generate_text(rng, 20_000)} {min_length_span}",
        min_length_span.replace(" ", "\t"),
        min_length_span.upper(),
    ]
    texts += [short_span, short_span, f"{intra_doc_span} and {intra_doc_span}"]
    assert_repeated_spans_removed(spark, make_docs_with_edge_cases(texts), 35, 3000)


@pytest.mark.parametrize("width, block_bytes", [(1, 200), (9, 200), (9, 10**6)])
def test_removes_repeats_crossing_factor_boundaries(spark, width, block_bytes):
    rng = random.Random(5)
    docs = list(
        enumerate(" ".join(rng.choices("ab", k=rng.randrange(30))) for _ in range(40))
    )
    assert_repeated_spans_removed(spark, docs, width, block_bytes)


def test_factors_match_their_source_and_cover_all_repeats(spark):
    rng = random.Random(6)
    docs = list(enumerate(" ".join(rng.choices("abc", k=40)) for _ in range(30)))
    words_by_id = {doc_id: spaced_words(text) for doc_id, text in docs}
    covered = set()
    for doc_id, start, length, source_id, source_start in collect_rows(
        find_repeated_spans(make_docs_df(spark, docs), 7, 500)
    ):
        assert length >= 7 and (doc_id, start) != (source_id, source_start)
        assert (
            words_by_id[doc_id][start : start + length]
            == words_by_id[source_id][source_start : source_start + length]
        )
        covered |= {(doc_id, pos) for pos in range(start, start + length)}
    assert covered == {
        (doc_id, pos)
        for doc_id, _, repeated_positions in brute_force_repeated_spans(docs, 7)
        for pos in repeated_positions
    }


@pytest.mark.parametrize("width", [1, 4])
def test_each_factor_is_the_longest_match_in_its_block(spark, width):
    rng = random.Random(9)
    words = [*rng.choices("ab", k=900), *"ab" * 50, *"a" * 70]
    factors = collect_rows(
        find_repeated_spans(make_docs_df(spark, [(0, " ".join(words))]), width)
    )
    assert len(factors) > 30
    for _, start, length, _, source_start in factors:
        assert (
            start != source_start
            and words[start : start + length]
            == words[source_start : source_start + length]
        )
        assert (
            windows(words, length + 1).count(tuple(words[start : start + length + 1]))
            <= 1
        )


def test_preserves_whitespace_in_remaining_text(spark):
    cleaned_df = remove_repeated_spans(
        make_docs_df(spark, [(1, " Title\n\nx y z\nEnd  here\n"), (2, "x  y z")]), 3
    )
    expected = [(" Title\n\nEnd  here\n", [1], [4]), ("", [0], [3])]
    assert_rows(cleaned_df.select("text", "spans.start", "spans.end"), expected)
