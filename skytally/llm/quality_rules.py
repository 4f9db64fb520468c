"""Evaluate document quality rules and store the results in a ledger of failure bitmasks.

Scanning the text is the expensive step, so it is done once: the ledger holds every metric and one bit per
rule. A policy is a mask over those bits. Changing a policy, comparing two, or measuring the impact of each
rule reads only the ledger. This module uses only built-in Spark functions.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat_ws,
    count,
    expr,
    get,
    getbit,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from skytally.llm.documents import stored, sanitized_text
from skytally.operators.frames import single_row_df

_REPEAT_NGRAM_SIZE = 8


class Rule(NamedTuple):
    """A quality rule. ``failure`` is a SQL predicate on the metrics. Stored ledgers rely on ``bit`` never changing."""

    bit: int
    name: str
    failure: str


RULES = (
    Rule(0, "too_few_words", "n_words < 20"),
    Rule(1, "repeated_passages", "100 * n_repeat_words > 30 * n_words"),
    Rule(2, "symbols", "10 * n_symbols > n_words"),
    Rule(3, "duplicate_lines", "2 * n_dup_lines > n_lines"),
    Rule(4, "stutter", "100 * n_stutters > 30 * n_words"),
    Rule(5, "short_words", "word_chars < 2 * n_words"),
    Rule(6, "long_words", "word_chars > 15 * n_words"),
    Rule(7, "shouting", "2 * n_capitals > word_chars"),
    Rule(8, "digits", "2 * n_digits > word_chars"),
    Rule(9, "short_lines", "n_words < 4 * n_lines"),
    Rule(10, "brief", "n_words < 50"),
)


class Policy(NamedTuple):
    """A filter that keeps documents passing every rule in ``mask``. Published versions are immutable."""

    version: str
    mask: int

    @classmethod
    def of(
        cls,
        version: str,
        *names: str,
        extends: "Policy | None" = None,
        rules: Sequence[Rule] = RULES
    ) -> "Policy":
        bit_by_name = {rule.name: rule.bit for rule in rules}
        return cls(
            version,
            sum(1 << bit_by_name[name] for name in set(names))
            | (extends.mask if extends else 0),
        )

    def failures(self) -> Column:
        return col("failure_bits").bitwiseAND(lit(self.mask).cast("long"))

    def keeps(self) -> Column:
        return self.failures() == 0


MINIMAL_POLICY = Policy.of("minimal-1", "too_few_words", "repeated_passages")
STANDARD_POLICY = Policy.of(
    "standard-1",
    *(
        "symbols",
        "duplicate_lines",
        "stutter",
        "short_words",
        "long_words",
        "shouting",
        "digits",
    ),
    extends=MINIMAL_POLICY,
)
STRICT_POLICY = Policy.of("strict-1", "short_lines", "brief", extends=STANDARD_POLICY)


def rule_ledger(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Evaluate the rules on every document, and store ``doc_id``, the quality metrics and ``failure_bits``.

    Words are split on ASCII whitespace, and lines on line feeds. The metrics are:

    * ``n_words``, ``word_chars`` (code points in words) and ``n_stutters`` (words equal to the previous word)
    * ``n_symbols`` (any of ``#*$%&|<>``), ``n_capitals`` and ``n_digits``, all ASCII only
    * ``n_lines`` (non-blank lines) and ``n_dup_lines`` (those that duplicate an earlier line)
    * ``n_repeat_words``: words covered by an 8-gram that repeats in the text, including its first occurrence

    All metrics are 0 for a null text. A rule passes if a value equals its threshold or its predicate is null.
    Texts are not truncated. Every row gets an entry, including duplicates and null ids. Other columns are ignored.
    """
    bits = [rule.bit for rule in rules]
    if len(set(bits)) < len(bits) or not all(0 <= bit < 63 for bit in bits):
        raise ValueError("Every rule needs a bit of its own, from 0 to 62.")
    text = col("text")
    words = col("words")
    lines = col("lines")
    metrics = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_stutters": size(F.filter(words, lambda word, i: word == get(words, i - 1))),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_capitals": regexp_count(text, lit("[A-Z]")),
        "n_digits": regexp_count(text, lit("[0-9]")),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
    }
    failure_bits = [
        when(expr(rule.failure), 1 << rule.bit).otherwise(0).cast("long")
        for rule in rules
    ]
    ledger = (
        docs.select("doc_id", sanitized_text().alias("text"))
        .withColumn("words", regexp_extract_all(text, lit(r"[^\x20\x09-\x0D]+"), 0))
        .withColumn(
            "lines",
            F.filter(split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
        )
        .select(
            "doc_id",
            *(metric.cast("long").alias(name) for name, metric in metrics.items()),
        )
        .withColumn("failure_bits", sum(failure_bits, lit(0).cast("long")))
    )
    return stored(ledger, "rule-ledger")


def apply_policy(
    ledger: DataFrame, policy: Policy = STANDARD_POLICY, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Add the ``policy`` version, the ``kept`` flag and ``failed_rules``, the names of the policy's rules that failed."""
    failed_rules = [
        when(getbit(policy.failures(), lit(rule.bit)) == 1, rule.name) for rule in rules
    ]
    return ledger.withColumns(
        {
            "policy": lit(policy.version),
            "kept": policy.keeps(),
            "failed_rules": concat_ws(",", *failed_rules),
        }
    )


def compute_rule_ablations(
    ledger: DataFrame,
    policies: Sequence[Policy] = (MINIMAL_POLICY, STANDARD_POLICY, STRICT_POLICY),
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Count the documents and words each policy keeps, both as defined and with each rule toggled on or off.

    Return one row per ``policy`` and ``rule``, even for an empty ledger: ``active, n_failed, n_kept, words_kept,
    n_kept_if_toggled, words_kept_if_toggled``. Documents are pre-aggregated by their few distinct failure bitmasks.
    """
    bitmask_counts = ledger.groupBy("failure_bits").agg(
        count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    zero_row = single_row_df(ledger.sparkSession).select(
        *(lit(0).cast("long").alias(name) for name in bitmask_counts.columns)
    )
    ablations = [
        struct(
            lit(policy.version).alias("policy"),
            lit(rule.name).alias("rule"),
            lit(bool(policy.mask >> rule.bit & 1)).alias("active"),
            (getbit("failure_bits", lit(rule.bit)) == 1).alias("failed"),
            policy.keeps().alias("kept"),
            Policy(policy.version, policy.mask ^ 1 << rule.bit)
            .keeps()
            .alias("kept_if_toggled"),
        )
        for policy in policies
        for rule in rules
    ]

    def sum_if(value_col: str, condition_col: str) -> Column:
        return F.sum(when(col(condition_col), col(value_col)).otherwise(0))

    return (
        bitmask_counts.unionByName(zero_row)
        .select("documents", "words", inline(array(*ablations)))
        .groupBy("policy", "rule", "active")
        .agg(
            sum_if("documents", "failed").alias("n_failed"),
            sum_if("documents", "kept").alias("n_kept"),
            sum_if("words", "kept").alias("words_kept"),
            sum_if("documents", "kept_if_toggled").alias("n_kept_if_toggled"),
            sum_if("words", "kept_if_toggled").alias("words_kept_if_toggled"),
        )
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inlining it in a lambda would re-evaluate it for every element."""
    return transform(array(value), body)[0]


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, found by sorting a text's n-grams by their 64-bit hashes."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["hash"].isin(
                get(sorted_ngrams, i - 1)["hash"], get(sorted_ngrams, i + 1)["hash"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(starts, lambda start, i: start - get(starts, i - 1))
        return aggregate(
            gaps, lit(0), lambda acc, gap: acc + least(gap, lit(_REPEAT_NGRAM_SIZE))
        )

    def count_from_hashes(hashes: Column) -> Column:
        ngrams = transform(
            hashes,
            lambda value, start: struct(value.alias("hash"), start.alias("start")),
        )
        has_duplicates = size(array_distinct(hashes)) < size(hashes)
        return when(
            has_duplicates,
            _let(_let(sort_array(ngrams), find_duplicate_starts), count_covered_words),
        ).otherwise(0)

    def hash_ngram_pairs(ngrams: Column, width: int) -> Column:
        # Slicing once per n-gram would copy the whole array each time.
        left_halves, right_halves = (
            F.slice(ngrams, start, size(ngrams) - width) for start in (1, width + 1)
        )
        return zip_with(
            left_halves, right_halves, lambda left, right: xxhash64(left, right)
        )

    four_grams = _let(
        hash_ngram_pairs(words, 1), lambda bigrams: hash_ngram_pairs(bigrams, 2)
    )
    eight_grams = _let(four_grams, lambda ngrams: hash_ngram_pairs(ngrams, 4))
    return when(
        size(words) > _REPEAT_NGRAM_SIZE, _let(eight_grams, count_from_hashes)
    ).otherwise(0)
