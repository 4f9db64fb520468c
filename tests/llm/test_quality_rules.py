import random
import re
from collections import Counter

import pytest

from skytally.llm import quality_rules, queries
from skytally.llm.quality_rules import (
    MINIMAL_POLICY,
    RULES,
    STANDARD_POLICY,
    STRICT_POLICY,
    Policy,
    Rule,
    compute_rule_ablations,
    apply_policy,
    rule_ledger,
)
from tests.llm.corpora import (
    make_docs_df,
    generate_text,
    read_rows,
    spaced_words,
    windows,
    make_docs_with_edge_cases,
    write_corpus,
)
from tests.support import assert_rows, get_data_dir, collect_rows


def compute_quality_metrics(doc_id, text):
    words = spaced_words(text)
    lines = [line for line in (text or "").split("\n") if spaced_words(line)]
    ngram_counts = Counter(windows(words, 8))
    repeated_positions = {
        start + n
        for start, ngram in enumerate(windows(words, 8))
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    text_stats = (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
    )
    base_failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        doc_id,
        *text_stats,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_quality_metrics_match_brute_force(spark, tmp_path):
    rng = random.Random(14)
    texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "\n", "<\r"], [9, 9, 2, 1, 1], k=120))
        for _ in range(100)
    ]
    docs = make_docs_with_edge_cases(
        [
            *texts,
            generate_text(rng, 10_000) * 2,
            "a " * 8,
            "a " * 9,
            "ab c " * 4 + "a bc " * 4,
        ]
    )
    actual = collect_rows(queries.rule_verdicts(spark, write_corpus(tmp_path, docs)))
    assert_rows(
        [row[:7] for row in actual], [compute_quality_metrics(*doc) for doc in docs]
    )
    assert not any(
        base_failed and is_kept for base_failed, is_kept in (row[6:8] for row in actual)
    )


def test_million_word_text_is_processed_in_linear_time(spark):
    text = " ".join(map(str, range(1_000_000))) + " 1 2 3 4 5 6 7 8 9"
    assert collect_rows(
        rule_ledger(make_docs_df(spark, [(1, text)])), "n_words", "n_repeat_words"
    ) == [(1_000_009, 18)]


def test_standard_policy_matches_sample_quality_labels(spark):
    data_dir = get_data_dir("sf0.01")
    result_df = queries.rule_verdicts(spark, data_dir)
    docs = read_rows(data_dir, "documents", "doc_id", "text")
    assert_rows(
        [row[:7] for row in collect_rows(result_df)],
        [compute_quality_metrics(*doc) for doc in docs],
    )
    kept_by_id = dict(
        collect_rows(result_df.where("NOT base_failed"), "doc_id", "kept")
    )
    labels = read_rows(data_dir, "labels", "doc_id", "quality")
    label_matches = [
        kept_by_id[doc_id] == quality
        for doc_id, quality in labels
        if doc_id in kept_by_id
    ]
    assert sum(label_matches) > 0.99 * len(label_matches)


def test_policies_and_ablations_use_only_failure_bitmask(spark):
    rng = random.Random(15)
    texts = [
        generate_text(rng, 60),
        generate_text(rng, 20),
        generate_text(rng, 19),
        "#" * 7 + generate_text(rng, 60),
        "#" * 7 + generate_text(rng, 60).upper(),
    ]
    ledger_df = rule_ledger(make_docs_df(spark, list(enumerate(texts))))
    expected_failures = ["", "", "too_few_words", "symbols", "symbols,shouting"]
    assert_rows(
        apply_policy(ledger_df).select("doc_id", "failed_rules"),
        enumerate(expected_failures),
    )
    assert collect_rows(
        apply_policy(ledger_df, STRICT_POLICY).where("kept"), "doc_id", "policy"
    ) == [(0, "strict-1")]

    ablations = {
        (policy, rule): tuple(metrics)
        for policy, rule, *metrics in collect_rows(compute_rule_ablations(ledger_df))
    }
    assert len(ablations) == 3 * len(RULES)
    assert ablations[STANDARD_POLICY.version, "symbols"] == (True, 2, 2, 80, 3, 140)
    assert ablations[STANDARD_POLICY.version, "shouting"] == (True, 1, 2, 80, 2, 80)
    assert ablations[STANDARD_POLICY.version, "brief"] == (False, 2, 2, 80, 1, 60)
    assert ablations[MINIMAL_POLICY.version, "too_few_words"] == (
        True,
        1,
        4,
        200,
        5,
        219,
    )


def test_custom_rules_allow_high_bits_and_reject_duplicate_bits(spark):
    docs_df = make_docs_df(spark, [(1, "a"), (2, None)])
    rules = [Rule(62, "wordy", "try_divide(1, n_words) > 0")]
    result_df = apply_policy(
        rule_ledger(docs_df, rules), Policy.of("own-1", "wordy", rules=rules), rules
    )
    assert_rows(result_df.select("failure_bits", "kept"), [(2**62, False), (0, True)])
    with pytest.raises(ValueError):
        rule_ledger(docs_df, rules * 2)


def test_ledger_plan_has_no_python_udf_or_shuffle_and_splits_text_once(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(quality_rules, "stored", lambda df, label: df)
    rule_ledger(
        queries.read_table(spark, get_data_dir("sf0.001"), "documents")
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        not re.search("Python|Arrow|Pandas|Exchange", plan)
        and plan.count(r"[^\x20\x09-\x0D]+") == 1
    )
