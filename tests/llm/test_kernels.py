"""Test the executor-side array kernels against pure Python reference implementations."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from skytally.llm.arrays import (
    merge_spans,
    factorize_hashes,
    split_by_weight,
    build_suffix_array,
)
from skytally.llm.blocks import TextBlocks
from skytally.llm.tallies import decode_responses, aggregate_across_blocks
from skytally.llm.words import ALPHANUMERIC, NON_SPACE, Words
from tests.llm.corpora import (
    make_docs_df,
    plain_words,
    generate_text,
    spaced_words,
    windows,
    make_docs_with_edge_cases,
)
from tests.support import assert_rows, collect_rows

TEXTS = st.lists(st.none() | st.text("aAb \n\x00,_1é漢", max_size=40), max_size=8)


@settings(max_examples=300)
@given(TEXTS)
def test_word_splitting_matches_regex_reference(texts):
    sliced = pa.array(["before", *texts], pa.string())[1:]
    for alphabet, lower, split in (
        (NON_SPACE, False, spaced_words),
        (ALPHANUMERIC, True, plain_words),
    ):
        words = Words.of(sliced, alphabet, lower)
        assert words.strings().to_pylist() == [
            word for text in texts for word in split(text)
        ]
        assert words.counts.tolist() == [len(split(text)) for text in texts]


@settings(max_examples=300)
@given(TEXTS, st.integers(1, 7))
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(texts, width):
    expected = [ngram for text in texts for ngram in windows(spaced_words(text), width)]
    _, hashes = Words.of(pa.array(texts, pa.string()), NON_SPACE, lower=False).windows(
        width
    )
    assert (
        len(set(expected))
        == len(set(hashes))
        == len(set(zip(expected, hashes, strict=True)))
    )


@settings(max_examples=300)
@given(st.lists(st.sampled_from([0, 1, 2**64 - 1]), max_size=12), st.integers(1, 9))
def test_suffix_array_is_sorted_for_periodic_input(period, repeats):
    hashes = period * repeats
    expected = sorted(range(len(hashes)), key=lambda start: hashes[start:])
    assert build_suffix_array(np.array(hashes, np.uint64)).tolist() == expected


def test_word_hash_depends_on_every_byte():
    words = ["a" * pos + "b" + "a" * (40 - pos) for pos in range(41)] + [
        "a",
        "a\x00",
        "a\x00\x00",
    ]
    assert len(set(Words.of(pa.array(words), NON_SPACE).hashes())) == len(words)


@settings(max_examples=200)
@given(st.lists(st.integers(0, 9) | st.integers(0, 2**64 - 1)))
def test_factorize_hashes_assigns_sorted_codes_even_if_only_low_bits_differ(values):
    hashes = np.array(values, np.uint64)
    _, *expected = np.unique(hashes, return_index=True, return_inverse=True)
    assert [array.tolist() for array in factorize_hashes(hashes)] == [
        array.tolist() for array in expected
    ]


def test_spans_merge_only_if_they_overlap():
    merged = merge_spans(np.array([9, 0, 2, 5, 3]), np.array([10, 4, 3, 9, 5]))
    assert list(zip(*merged)) == [(0, 5), (5, 9), (9, 10)]


def test_split_by_weight_isolates_oversized_element():
    assert list(split_by_weight(np.array([1, 2, 9, 3, 1]), 3)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 4),
        slice(4, 5),
    ]


def test_aggregates_counts_across_blocks_without_shuffling_text(spark, capsys):
    rng = random.Random(0)
    docs = make_docs_with_edge_cases(
        [generate_text(rng, 50)] * 30
        + [generate_text(rng, 50) for _ in range(30)]
        + ["a " * 70_000]
    )
    blocks = TextBlocks.store(make_docs_df(spark, docs), block_bytes=1000)

    def count_words(block):
        return np.unique(
            Words.of(block["text"], NON_SPACE, lower=False).hashes(), return_counts=True
        )

    def sum_counts(block, responses):
        words = Words.of(block["text"], NON_SPACE, lower=False)
        counts = decode_responses(responses)[
            np.unique(words.hashes(), return_inverse=True)[1]
        ]
        sums = np.bincount(words.owners(), counts, len(block)).astype(np.int64)
        return pa.table({"doc_id": block["doc_id"], "total": sums})

    responses_df = aggregate_across_blocks(blocks, count_words)
    blocks.keep(responses_df.filter("shard < 5"))
    result_df = blocks.receive(
        blocks.keep(responses_df.filter("shard >= 5")),
        sum_counts,
        "doc_id bigint, total bigint",
    )
    counts = Counter(word for _, text in docs for word in spaced_words(text))
    assert_rows(
        result_df,
        [
            (doc_id, sum(counts[word] for word in spaced_words(text)))
            for doc_id, text in docs
        ],
    )

    block_sizes = collect_rows(
        blocks.rows.selectExpr("block", "octet_length(text) AS size", "1")
        .groupBy("block")
        .sum()
    )
    assert len(block_sizes) == blocks.count > 20 and all(
        n_bytes <= 1000 or n_rows == 1 for *_, n_bytes, n_rows in block_sizes
    )
    result_df.explain()
    assert "Exchange" not in capsys.readouterr().out
