import random

import pytest

from skytally.llm import queries
from skytally.llm.decontamination import PositionalIndex
from tests.llm.corpora import (
    make_docs_df,
    plain_words,
    generate_text,
    read_rows,
    sha256,
    windows,
    make_docs_with_edge_cases,
    write_corpus,
)
from tests.support import assert_rows, get_data_dir, collect_rows


def get_item_ngrams(text, width):
    words = plain_words(text)
    return set(windows(words, min(width, len(words)))) if words else set()


def compute_exact_match_report(docs, benchmark):
    item_ids_by_ngram = {}
    for item_id, text in benchmark:
        for ngram in get_item_ngrams(text, 10):
            item_ids_by_ngram.setdefault(ngram, set()).add(item_id)
    for doc_id, text in docs:
        words = plain_words(text)
        hit_positions = set()
        matched_ids = set()
        for width in {len(ngram) for ngram in item_ids_by_ngram}:
            for start, ngram in enumerate(windows(words, width)):
                if ngram in item_ids_by_ngram:
                    hit_positions |= set(range(start, start + width))
                    matched_ids |= item_ids_by_ngram[ngram] - {None}
        yield doc_id, len(words), len(hit_positions), len(matched_ids), sha256(
            ",".join(sorted(map(str, matched_ids)))
        ), bool(hit_positions)


def count_near_match_words(text, benchmark, width, slop):
    words, covered = plain_words(text), set()
    for ngram in {
        ngram for _, item in benchmark for ngram in get_item_ngrams(item, width)
    }:
        for start in range(-slop, len(words)):
            search_ranges = [
                range(max(start + n, 0), min(start + n + slop + 1, len(words)))
                for n in range(len(ngram))
            ]
            positions = [
                next((pos for pos in candidates if words[pos] == word), None)
                for word, candidates in zip(ngram, search_ranges)
            ]
            if None not in positions:
                covered |= set(range(min(positions), max(positions) + 1))
    return len(covered)


def test_contamination_matches_brute_force_on_sample_data(spark):
    data_dir = get_data_dir("sf0.01")
    docs = read_rows(data_dir, "documents", "doc_id", "text")
    benchmark = read_rows(data_dir, "benchmark", "item_id", "text")
    expected = list(compute_exact_match_report(docs, benchmark))
    assert any(row[-1] for row in expected)
    assert_rows(
        queries.benchmark_contamination(spark, data_dir).drop("n_near"), expected
    )


def test_handles_edge_case_documents_and_benchmark_items(spark, tmp_path):
    rng = random.Random(1)
    long_item = generate_text(rng, 30)
    null_id_item = generate_text(rng, 12)
    words = plain_words(long_item)
    benchmark = [
        (2, long_item),
        (2, long_item),
        (10, long_item),
        (None, null_id_item),
        (3, "Two, words!"),
        (4, None),
        (5, "?"),
        (6, "la la"),
    ]
    fragments = [" ".join(words[:9]), " ".join(words[9:18])]
    docs = make_docs_with_edge_cases(
        [
            f"{generate_text(rng, 20_000)} {long_item.upper()}",
            null_id_item,
            "-".join(words[5:15]),
            *fragments,
        ]
    )
    data_dir = write_corpus(tmp_path, docs, benchmark=benchmark)
    assert_rows(
        queries.benchmark_contamination(spark, data_dir).drop("n_near"),
        compute_exact_match_report(docs, benchmark),
    )


def test_finds_near_matches_across_index_segments_and_benchmark_partitions(spark):
    rng = random.Random(2)
    docs = list(
        enumerate(
            " ".join(rng.choices("abcdefg", k=rng.randrange(40))) for _ in range(60)
        )
    )
    benchmark = list(
        enumerate(
            " ".join(rng.choices("abcdefg", k=length)) for length in (3, 4, 5, 9, 12)
        )
    )
    index = PositionalIndex.build(make_docs_df(spark, docs), segment_bytes=150)
    report_df = index.contamination(
        spark.createDataFrame(benchmark, "item_id long, text string"),
        4,
        2,
        part_bytes=40,
    )
    expected = [
        (doc_id, *(count_near_match_words(text, benchmark, 4, slop) for slop in (0, 2)))
        for doc_id, text in docs
    ]
    assert any(0 < n_hit < n_near for _, n_hit, n_near in expected)
    assert_rows(report_df.select("doc_id", "n_hit", "n_near"), expected)


def test_reloaded_index_matches_item_with_inserted_word(spark, tmp_path):
    original_index = PositionalIndex.build(
        make_docs_df(spark, [(7, "So what is, um, two plus two?")])
    )
    original_index.entries.write.parquet(f"{tmp_path}/index")
    index = PositionalIndex(spark.read.parquet(f"{tmp_path}/index"))
    assert collect_rows(index.entries.filter("term = 'two'"), "positions") == [
        ([4, 6],)
    ]
    benchmark_df = spark.createDataFrame(
        [("sum", "What is two plus two")], "item_id string, text string"
    )
    assert collect_rows(index.matches(benchmark_df).drop("row")) == [
        (7, "sum", False, 1, 7)
    ]
    with pytest.raises(ValueError):
        index.matches(benchmark_df, width=0)
