"""Named queries that run the operators on a folder of ``documents``, ``labels`` and ``benchmark`` Parquet tables.

Each query takes ``(spark, folder)`` and covers every document. Large values, such as texts and lists of spans,
are returned as SHA-256 digests so that two runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    regexp_replace,
    sha2,
    size,
    sort_array,
    transform,
    trim,
)

from skytally.llm import quality_rules
from skytally.llm.decontamination import PositionalIndex
from skytally.llm.documents import in_fold
from skytally.llm.license_scan import find_licenses
from skytally.llm.license_templates import PHRASES
from skytally.llm.near_duplicates import jaccard_join
from skytally.llm.packing import pack_into_buckets
from skytally.llm.repeated_spans import remove_repeated_spans
from skytally.llm.secret_scan import find_secrets
from skytally.llm.site_quality import score_quality
from skytally.llm.suffix_tree import score_texts
from skytally.llm.tokenizer import Tokenizer
from skytally.llm.toxicity import estimate_toxic_prior, train_toxicity


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document that are covered by benchmark 10-grams, and summarize the matching items."""
    index = PositionalIndex.build(read_table(spark, folder, "documents"))
    return index.contamination(read_table(spark, folder, "benchmark"), width=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "n_near",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity, training on confirmed toxic labels with one of four folds held out."""
    docs = read_table(spark, folder, "documents")
    is_held_out = in_fold(2, 4)
    train_labels = read_table(spark, folder, "labels").filter(~is_held_out)
    model = train_toxicity(
        docs.filter(~is_held_out),
        train_labels.filter("toxic = 1"),
        estimate_toxic_prior(train_labels),
    )
    return model.score(docs, threshold=0.3).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's secrets: counts and a digest of pattern-based findings, and the spans of all findings."""

    def format_findings(findings: Column) -> Column:
        return array_join(
            transform(findings, lambda x: concat_ws(":", x.kind, x.start, x.end)), ","
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda x: x.kind.isin(*kinds))

    pattern_kinds = ("assign", "access", "hex")
    return find_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        sha2(format_findings(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_findings(col("findings")).alias("spans"),
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Report the licenses detected in each document, both by short phrases alone and by all templates."""
    phrase_matches = F.filter(
        "matches",
        lambda match: match.template.isin([phrase.name for phrase in PHRASES]),
    )
    return find_licenses(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        size(phrase_matches).cast("long").alias("n_base"),
        array_min(phrase_matches["start"]).alias("first_word"),
        array_max(phrase_matches["start"]).alias("last_word"),
        array_join(sort_array(array_distinct(phrase_matches["label"])), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def site_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for quality, training with one of four folds held out.

    Documents have no URL, so ``source`` is used as the host and ``lang`` as the path.
    """
    is_held_out = in_fold(2, 4)
    train_labels = read_table(spark, folder, "labels").filter(~is_held_out)
    scored_df = score_quality(
        read_table(spark, folder, "documents"),
        train_labels,
        host=col("source"),
        path=col("lang"),
    )
    return scored_df.select(
        "doc_id",
        "kept",
        "score",
        "text_score",
        "host_rate",
        "path_rate",
        is_held_out.alias("held_out"),
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at a 75 percent Jaccard similarity threshold on five-word shingles."""
    clusters = jaccard_join(
        read_table(spark, folder, "documents"), width=5, percent=75
    ).classes()
    return clusters.select("doc_id", "n_shingles", "component_id", "n_links")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove spans of 35 or more words that repeat in the corpus, and summarize each document's remaining text."""
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return remove_repeated_spans(
        read_table(spark, folder, "documents"), min_words=35
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the minimal and standard policies."""
    ledger = quality_rules.rule_ledger(read_table(spark, folder, "documents"))
    return quality_rules.apply_policy(ledger, quality_rules.STANDARD_POLICY).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality_rules.MINIMAL_POLICY.keeps()).alias("base_failed"),
        "kept",
        "failure_bits",
        "failed_rules",
        "policy",
    )


def rule_ablations(spark: SparkSession, folder: str) -> DataFrame:
    """Count the documents and words each policy would keep with one rule added or removed."""
    return quality_rules.compute_rule_ablations(
        quality_rules.rule_ledger(read_table(spark, folder, "documents"))
    )


def length_bucket_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize all documents and assign each sequence a bucket, batch and slot."""
    return pack_into_buckets(
        read_table(spark, folder, "documents"), Tokenizer.from_file()
    ).sequences


def suffix_tree_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree trained with one of seven folds held out."""
    return score_texts(
        read_table(spark, folder, "documents"), learn_from=~in_fold(2, 7)
    ).select(
        "doc_id",
        (~col("learned")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        col("unigram_score").alias("base_score"),
        "score",
        "mean_depth",
    )
