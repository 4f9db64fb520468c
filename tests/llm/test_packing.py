import itertools
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skytally.llm.packing import optimal_bucket_lengths, pack_into_buckets
from skytally.llm.tokenizer import Tokenizer
from tests.llm.corpora import make_docs_df, generate_text, make_docs_with_edge_cases
from tests.support import assert_rows, collect_rows


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file()


def compute_padded_total(histogram, bucket_lengths):
    return sum(
        count * min(capacity for capacity in bucket_lengths if capacity >= length)
        for length, count in histogram.items()
    )


@settings(max_examples=300)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 50), min_size=1, max_size=11),
    st.integers(1, 5),
)
def test_bucket_lengths_minimize_padding(histogram, n_buckets):
    *shorter, longest = sorted(histogram)
    candidates = itertools.combinations(shorter, min(n_buckets - 1, len(shorter)))
    lengths = optimal_bucket_lengths(histogram, n_buckets)
    assert len(lengths) <= n_buckets and lengths == sorted(set(lengths))
    assert compute_padded_total(histogram, lengths) == min(
        compute_padded_total(histogram, [*boundaries, longest])
        for boundaries in candidates
    )


@settings(max_examples=300)
@given(
    texts=st.lists(
        st.none() | st.text("at's |  \n\t\xa0 1é🙂", max_size=30), max_size=5
    )
)
def test_batch_encoding_matches_per_text_encoding(tokenizer, texts):
    ids, offsets = tokenizer.encode(pa.array(texts, pa.string()))
    expected = [
        [*tokenizer.encoding.encode_ordinary(text or ""), tokenizer.end_id]
        for text in texts
    ]
    assert [
        ids[start:end].tolist() for start, end in itertools.pairwise(offsets)
    ] == expected


def test_packs_each_token_once_and_fills_batches_within_budget(
    spark, many_partitions, tokenizer
):
    rng = random.Random(16)
    texts = [generate_text(rng, rng.randrange(1, 30)) for _ in range(200)]
    docs = make_docs_with_edge_cases(
        texts + ["the same"] * 100 + [generate_text(rng, 5000)]
    )
    packing = pack_into_buckets(
        make_docs_df(spark, docs), tokenizer, max_length=64, buckets=4, token_budget=300
    )
    sequences = packing.sequences.collect()

    encoded = [
        (doc_id, [*tokenizer.encoding.encode_ordinary(text or ""), tokenizer.end_id])
        for doc_id, text in docs
    ]
    expected_chunks = [
        (doc_id, start // 64, ids[start : start + 64])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 64)
    ]
    assert_rows(
        [(row.doc_id, row.piece, row.tokens) for row in sequences], expected_chunks
    )
    assert packing.bucket_lengths == optimal_bucket_lengths(
        Counter(len(ids) for *_, ids in expected_chunks), 4
    )

    slots_by_batch = defaultdict(list)
    for row in sequences:
        assert row.bucket_length == min(
            capacity
            for capacity in packing.bucket_lengths
            if capacity >= row.n_tokens == len(row.tokens)
        )
        slots_by_batch[row.batch_id, row.bucket_length].append(row.slot)
    assert sorted(batch_id for batch_id, _ in slots_by_batch) == list(
        range(len(slots_by_batch))
    )
    for (batch_id, bucket_length), slots in slots_by_batch.items():
        assert (
            sorted(slots) == list(range(len(slots)))
            and len(slots) * bucket_length <= 300
        )
        assert (
            len(slots) == 300 // bucket_length
            or (batch_id + 1, bucket_length) not in slots_by_batch
        )

    rows_by_slot = {(row.batch_id, row.slot): row for row in sequences}
    for batch_id, bucket_length, doc_ids, lengths, matrix in collect_rows(
        packing.batches(pad_id=-1)
    ):
        rows = [rows_by_slot.pop((batch_id, slot)) for slot in range(len(matrix))]
        assert matrix == [
            row.tokens + [-1] * (bucket_length - row.n_tokens) for row in rows
        ]
        assert list(zip(doc_ids, lengths)) == [
            (row.doc_id, row.n_tokens) for row in rows
        ]
    assert not rows_by_slot


def test_batches_are_independent_of_input_partitioning(spark, tokenizer):
    rng = random.Random(17)
    docs_df = make_docs_df(
        spark, [(n, generate_text(rng, rng.randrange(1, 9))) for n in range(60)]
    )
    baseline_df, repartitioned_df = (
        pack_into_buckets(df, tokenizer, 16, 2, 64).sequences
        for df in (docs_df, docs_df.repartition(5))
    )
    assert_rows(baseline_df, repartitioned_df)
    with pytest.raises(ValueError):
        pack_into_buckets(docs_df, tokenizer, max_length=65, token_budget=64)
