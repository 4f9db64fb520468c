import itertools
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, lit

from skytally.llm import queries
from skytally.llm.near_duplicates import drop_near_duplicates, jaccard_join
from tests.llm.corpora import (
    apply_random_edits,
    lowercase_ascii,
    make_docs_df,
    generate_text,
    read_rows,
    spaced_words,
    windows,
    make_docs_with_edge_cases,
)
from tests.support import (
    assert_rows,
    get_data_dir,
    find_connected_components,
    collect_rows,
)


def shingles(text, width):
    words = spaced_words(lowercase_ascii(text))
    return frozenset(windows(words, min(width, len(words))) if words else ())


def brute_force_near_duplicates(docs, width=5, percent=75):
    shingle_sets = [shingles(text, width) for _, text in docs]
    edges = [
        (left, right)
        for (left, left_set), (right, right_set) in itertools.combinations(
            enumerate(shingle_sets), 2
        )
        if not left_set.isdisjoint(right_set)
        and 100 * len(left_set & right_set) >= percent * len(left_set | right_set)
    ]
    degrees = Counter(itertools.chain(*edges))
    for component in find_connected_components(range(len(docs)), edges):
        min_doc_id = min(
            (docs[node][0] for node in component if docs[node][0] is not None),
            default=None,
        )
        yield from (
            (docs[node][0], len(shingle_sets[node]), min_doc_id, degrees[node])
            for node in component
        )


def test_near_duplicates_match_brute_force_on_sample_data(spark):
    data_dir = get_data_dir("sf0.01")
    expected = brute_force_near_duplicates(
        read_rows(data_dir, "documents", "doc_id", "text")
    )
    assert_rows(queries.near_duplicate_classes(spark, data_dir), expected)


def test_handles_clusters_chains_and_edge_cases_across_blocks_and_chunks(
    spark, many_partitions
):
    rng = random.Random(3)
    frequent_text = generate_text(rng, 120)
    boilerplate = generate_text(rng, 60)
    long_text = generate_text(rng, 20_000)
    edit_chain = itertools.accumulate(
        range(12),
        lambda text, _: apply_random_edits(rng, text, 2),
        initial=generate_text(rng, 100),
    )
    texts = (
        [frequent_text] * 40
        + [
            apply_random_edits(rng, frequent_text, rng.randrange(1, 5))
            for _ in range(80)
        ]
        + [*edit_chain, long_text]
    )
    texts += [
        apply_random_edits(rng, long_text, 300),
        *(
            f"{boilerplate} {generate_text(rng, rng.randrange(1, 25))}"
            for _ in range(30)
        ),
    ]
    docs = make_docs_with_edge_cases(rng.sample(texts, len(texts)))

    join = jaccard_join(
        make_docs_df(spark, docs), block_bytes=4000, chunk_weight=40_000
    )
    classes = collect_rows(
        join.classes(), "doc_id", "n_shingles", "component_id", "n_links", "kept"
    )
    assert_rows([row[:4] for row in classes], brute_force_near_duplicates(docs))
    assert all(
        doc_id == component_id
        for doc_id, _, component_id, _, is_kept in classes
        if is_kept
    )
    assert max(collect_rows(join.tiles.groupBy("low", "high").count(), "count")) < (40,)


@pytest.mark.parametrize("width, percent", [(1, 75), (2, 40), (1, 100)])
def test_dense_sets_with_many_ties(spark, width, percent):
    rng = random.Random(percent)
    docs = list(
        enumerate(
            " ".join(rng.choices("abcdefghijkl", k=rng.randrange(12)))
            for _ in range(150)
        )
    )
    classes_df = jaccard_join(
        make_docs_df(spark, docs), width, percent, block_bytes=1500
    ).classes()
    assert_rows(
        classes_df.select("doc_id", "n_shingles", "component_id", "n_links"),
        brute_force_near_duplicates(docs, width, percent),
    )


def test_links_large_cluster_without_pairwise_comparisons(spark):
    words = generate_text(random.Random(11), 120).split()
    docs = [
        (n, " ".join([*words[: n % 120], f"edit{n}", *words[n % 120 + 1 :]]))
        for n in range(20_000)
    ]
    join = jaccard_join(make_docs_df(spark, docs))
    assert collect_rows(join.classes().groupBy("component_id", "n_links").count()) == [
        (0, 19_999, 20_000)
    ]
    assert join.tiles.isEmpty()


def test_preserves_links_and_pairs_at_core_boundaries(spark):
    rng = random.Random(12)
    centres = [set(range(start, start + 14)) for start in (0, 1, 2, 9)]
    word_sets = [
        rng.choice(centres) ^ set(rng.sample(range(24), rng.randrange(4)))
        for _ in range(300)
    ]
    docs = [
        (doc_id, " ".join(map(str, words))) for doc_id, words in enumerate(word_sets)
    ]
    join = jaccard_join(make_docs_df(spark, docs), width=1, chunk_weight=30_000)
    assert join.sets.select("core").distinct().count() > 2
    assert_rows(
        join.classes().select("doc_id", "n_shingles", "component_id", "n_links"),
        brute_force_near_duplicates(docs, 1),
    )

    distinct_sets = [
        (doc_id, words)
        for doc_id, words in enumerate(word_sets)
        if word_sets.index(words) == doc_id
    ]
    pairs = [
        (left, right, len(left_set & right_set) / len(left_set | right_set))
        for (left, left_set), (right, right_set) in itertools.combinations(
            distinct_sets, 2
        )
    ]
    assert_rows(join.pairs(), [pair for pair in pairs if pair[2] >= 0.75])


def test_pairs_use_distinct_sets_and_inclusive_threshold(spark):
    docs = [(5, "a b c"), (4, "C b a a"), (3, "a b c d"), (2, "a b c d e"), (1, "a b")]
    assert_rows(
        jaccard_join(make_docs_df(spark, docs), width=1).pairs(),
        [(3, 4, 0.75), (2, 3, 0.8)],
    )


def test_deduplication_keeps_min_id_per_component_across_blocks(spark, many_partitions):
    rng = random.Random(10)
    originals = [generate_text(rng, 80) for _ in range(25)]
    docs = list(
        enumerate(
            apply_random_edits(rng, rng.choice(originals), rng.randrange(4))
            for _ in range(150)
        )
    )
    min_doc_ids = {
        component_id for _, _, component_id, _ in brute_force_near_duplicates(docs)
    }
    input_df = make_docs_df(spark, rng.sample(docs, len(docs)))
    assert_rows(
        drop_near_duplicates(input_df, block_bytes=2500),
        [row for row in collect_rows(input_df) if row[0] in min_doc_ids],
    )


def test_deduplication_preserves_schema_and_values_for_arbitrary_columns(spark):
    # The invalid UTF-8 is synthetic test data.
    docs = [
        (1, None),
        (1, None),
        (2, b""),
        (3, b"bad \xff byte"),
        (4, b"a b"),
        (5, b"A  b"),
        (None, b"c"),
        (6, b" "),
    ]
    input_df = spark.createDataFrame(docs, "doc_id int, text binary").select(
        create_map(lit("id"), "doc_id").alias("odd. `name`"),
        col("text").cast("string").alias("Text"),
        "doc_id",
        *(
            lit(i).alias(name)
            for i, name in enumerate(
                ["mask", "mask", "given", "mended", "rows", "block"]
            )
        ),
    )
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.dtypes == input_df.dtypes
    actual_df = deduplicated_df.toDF(*"abcdefghi").select(
        "c", F.hex("b"), col("a")["id"], *"defghi"
    )
    expected_docs = {doc for doc in docs if doc[0] != 5}
    expected_rows = [
        (doc_id, None if text is None else text.hex().upper(), doc_id, *range(6))
        for doc_id, text in expected_docs
    ]
    assert_rows(actual_df, expected_rows)


def test_deduplication_does_not_shuffle_text(spark, capsys):
    drop_near_duplicates(make_docs_df(spark, [(1, "a b"), (2, "a b")])).explain(
        "formatted"
    )
    exchanges = re.findall(
        r"\) \w*Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert exchanges and not any(
        "text#" in columns or "given#" in columns for columns in exchanges
    )
