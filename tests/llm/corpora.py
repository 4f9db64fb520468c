"""Small test corpora. All texts, insults and credentials in them are synthetic."""

import hashlib
import random
import re
import string
import zlib
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

Doc = tuple[int | None, str | None]

# Column names that the operators use internally.
COLLIDING_COLUMNS = "row block size node score kept n_words text_hash matches findings words lines piece host margin".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "One",
    "two  words",
    "\x00 nul\x00byte \x1f unit\x85next line separator no\xa0break",
    "ÄÖÜ äöü İstanbul ΣΑΣ 漢字 かな 🙂🙂 é",
    "x" * 5000,
    "la " * 3000,
]

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ba Be di do fu ga ke li mö na po ru sa té vi wo".split()
_VOCABULARY = [
    first + second + third
    for first in _SYLLABLES
    for second in _SYLLABLES
    for third in ("", "n", "rinka")
]


def generate_text(rng: random.Random, num_words: int) -> str:
    separators = rng.choices(
        [" ", ", ", ". ", ".\n", "  "], [80, 8, 8, 3, 1], k=num_words
    )
    return "".join(
        word + sep
        for word, sep in zip(rng.choices(_VOCABULARY, k=num_words), separators)
    ).strip()


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(_VOCABULARY)
    return " ".join(words)


def make_docs_with_edge_cases(texts: Iterable[str | None]) -> list[Doc]:
    """Assign IDs to ``texts`` and the edge-case texts, then add a duplicate row, a duplicate ID and null-ID rows."""
    docs = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *docs,
        docs[0],
        (1, "another text under a used id"),
        (None, docs[2][1]),
        (None, None),
    ]


def make_docs_table(docs: Sequence[Doc]) -> pa.Table:
    """Build a documents table with the standard metadata columns (partly null) and columns to test name collisions."""
    row_indices = range(len(docs))
    return pa.table(
        {
            "doc_id": pa.array([doc_id for doc_id, _ in docs], pa.int64()),
            "text": pa.array([text for _, text in docs], pa.string()),
            "lang": pa.array(
                [("en", "de", None)[index % 3] for index in row_indices], pa.string()
            ),
            "source": pa.array(
                [("a", None)[index % 2] for index in row_indices], pa.string()
            ),
            "n_chars": pa.array(
                [None if text is None else len(text) for _, text in docs], pa.int64()
            ),
            **{
                name: pa.array(["clash"] * len(docs), pa.string())
                for name in COLLIDING_COLUMNS
            },
        }
    )


def make_docs_df(spark: SparkSession, docs: Sequence[Doc]) -> DataFrame:
    return spark.createDataFrame(make_docs_table(docs))


def write_corpus(
    path: Path,
    docs: Sequence[Doc],
    labels: Sequence[tuple] = (),
    benchmark: Sequence[Doc] = (),
) -> str:
    """Write the named queries' input tables and return their directory. Labels are ``(doc_id, quality, toxic)``."""
    pq.write_table(make_docs_table(docs), path / "documents.parquet")
    label_schema = pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    )
    rows = [dict(zip(label_schema.names, label)) for label in labels]
    pq.write_table(pa.Table.from_pylist(rows, label_schema), path / "labels.parquet")
    pq.write_table(
        make_docs_table(benchmark).select([0, 1]).rename_columns(["item_id", "text"]),
        path / "benchmark.parquet",
    )
    return str(path)


def read_rows(folder: str, table_name: str, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{folder}/{table_name}.parquet", columns=list(columns)
        ).to_pylist()
    ]


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def windows(words: Sequence[str], width: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def is_in_fold(doc_id: int | None, num_folds: int) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % num_folds == 2
