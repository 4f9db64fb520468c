"""Five-stage pipeline that turns raw documents into training batches.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing ``documents``,
``labels`` and ``benchmark``. Its output is written to Parquet and read back by the next stage. All stages but the
last return the ``documents`` columns and drop any others. Null text is treated as empty and retained, and
empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from skytally.llm.decontamination import drop_contaminated
from skytally.llm.documents import stored
from skytally.llm.near_duplicates import drop_near_duplicates
from skytally.llm.packing import pack_into_buckets
from skytally.llm.queries import read_table
from skytally.llm.secret_scan import redact_secrets
from skytally.llm.tokenizer import Tokenizer
from skytally.llm.toxicity import estimate_toxic_prior, train_toxicity
from skytally.session import build_session

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows flagged by a toxicity model trained on the ``sf_dir`` documents. Duplicates get the same prediction."""
    labels = read_table(spark, sf_dir, "labels")
    model = train_toxicity(
        read_table(spark, sf_dir, "documents"),
        labels.filter("toxic = 1"),
        estimate_toxic_prior(labels),
    )
    return model.score(docs.select(COLUMNS)).filter("predicted = 0").select(COLUMNS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate rows and keep the lowest doc_id per near-duplicate cluster. Empty texts are not clustered."""
    return drop_near_duplicates(docs.select(COLUMNS))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return drop_contaminated(
        docs.select(COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping rows, and recompute ``n_chars`` for modified texts."""
    redacted = redact_secrets(docs.select(COLUMNS))
    n_chars = when(col("n_masked") > 0, length("text")).otherwise(col("n_chars"))
    return redacted.withColumn("n_chars", n_chars).select(COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per token sequence, with its bucket, batch and slot. Every row has at least an end token."""
    return pack_into_buckets(docs, Tokenizer.from_file()).sequences


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents. Their results are kept under ``spark.checkpoint.dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training batches."
    )
    parser.add_argument(
        "folder",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the token sequences")
    args = parser.parse_args()
    run(build_session(), args.folder).write.parquet(args.output)
