"""Per-stage, end-to-end and empty-input tests for the pipeline and queries. The toxic word and secret token are fake."""

import inspect
import random

import pytest

import corpus_pipeline
from skytally.llm import queries
from skytally.llm.tokenizer import Tokenizer
from tests.llm.corpora import (
    apply_random_edits,
    make_docs_df,
    generate_text,
    make_docs_with_edge_cases,
    write_corpus,
)
from tests.support import assert_rows, collect_rows

RNG = random.Random(18)
ITEM = generate_text(RNG, 25)
CLEAN = [generate_text(RNG, 120) for _ in range(150)] + [generate_text(RNG, 20_000)]
TOXIC_TEXTS = [
    " zorgle ".join(generate_text(RNG, 20) for _ in range(5)) for _ in range(40)
]
COPIES = [CLEAN[5], apply_random_edits(RNG, CLEAN[6], 1)]
LEAK = f"{generate_text(RNG, 60)} {ITEM}"
SECRET_TEXT = f'{generate_text(RNG, 60)} token = "{"9a" * 20}"'
REDACTED_TEXT = SECRET_TEXT.replace("9a" * 20, "[REDACTED]")
DOCS = make_docs_with_edge_cases([*CLEAN, *TOXIC_TEXTS, *COPIES, LEAK, SECRET_TEXT])

QUERIES = [
    function
    for _, function in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "folder"]
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    labels = [(doc_id, 1, int(text in TOXIC_TEXTS)) for doc_id, text in DOCS[:190:2]]
    return write_corpus(tmp_path_factory.mktemp("corpus"), DOCS, labels, [(1, ITEM)])


@pytest.fixture(scope="module")
def empty_folder(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty"), [])


def deduplicate_docs(docs):
    """Yield the first row per text, skipping the two known near-duplicates. Null and blank texts are always kept."""
    seen = {COPIES[1], "One"}
    for doc_id, text in docs:
        if text not in seen or not (text or "").strip():
            yield doc_id, text
        seen.add(text)


@pytest.mark.parametrize(
    "name, expected",
    [
        ("toxicity", [doc for doc in DOCS if doc[1] not in TOXIC_TEXTS]),
        ("near_duplicates", list(deduplicate_docs(DOCS))),
        ("decontamination", [doc for doc in DOCS if doc[1] != LEAK]),
        (
            "secrets",
            [
                (doc_id, REDACTED_TEXT if text == SECRET_TEXT else text)
                for doc_id, text in DOCS
            ],
        ),
    ],
)
def test_each_stage_affects_only_targeted_documents(spark, folder, name, expected):
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, make_docs_df(spark, DOCS), folder
    )
    assert (
        result_df.dtypes
        == make_docs_df(spark, DOCS).select(corpus_pipeline.COLUMNS).dtypes
    )
    expected_rows = [
        (doc_id, text, None if text is None else len(text)) for doc_id, text in expected
    ]
    assert_rows(result_df.select("doc_id", "text", "n_chars"), expected_rows)


def test_pipeline_output_matches_tokenized_clean_corpus(spark, folder):
    tokenizer = Tokenizer.from_file()
    retained_docs = deduplicate_docs(
        doc for doc in DOCS if doc[1] not in [*TOXIC_TEXTS, LEAK]
    )
    expected = []
    for doc_id, text in retained_docs:
        ids = [
            *tokenizer.encoding.encode_ordinary(
                REDACTED_TEXT if text == SECRET_TEXT else text or ""
            ),
            tokenizer.end_id,
        ]
        expected += [
            (doc_id, start // 2048, ids[start : start + 2048])
            for start in range(0, len(ids), 2048)
        ]
    assert_rows(
        collect_rows(corpus_pipeline.run(spark, folder), "doc_id", "piece", "tokens"),
        expected,
    )


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_empty_tables_give_an_empty_result(spark, empty_folder, query):
    rows = query(spark, empty_folder).collect()
    assert (
        rows == []
        if query is not queries.rule_ablations
        else {row.n_kept for row in rows} == {0}
    )
