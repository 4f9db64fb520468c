"""Read and write dumps of staged records as JSON Lines, the interchange format of document stores."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from skytally import schemas


def write_documents(df: DataFrame, path: str) -> None:
    """Write one JSON document per record to a new directory. Null fields are omitted."""
    df.write.json(path)


def read_documents(
    spark: SparkSession,
    path: str,
    predicate: Column | str | None = None,
    schema: StructType = schemas.STAGED_RECORDS,
) -> DataFrame:
    """Read documents, optionally filtered by ``predicate``. Missing fields are null and unknown ones are ignored."""
    documents_df = spark.read.schema(schema).json(path)
    return documents_df if predicate is None else documents_df.filter(predicate)
