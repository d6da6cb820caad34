"""Corpus table readers and the column expressions shared by all document operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.sources.tables import read_table
from basketry.validation import require_columns

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Required columns for each table in a corpus directory.
REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text"),
    "labels": ("doc_id", "toxic"),
    "benchmark": ("item_id", "text"),
    "pages": ("page_id", "url", "html"),
    "conversations": ("conv_id", "turn", "role", "text"),
}


def read_texts(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the table at `path`, which must have the REQUIRED_COLUMNS for `table_name`.

    Spark's default Arrow batch size suits narrow rows; with text, a batch takes tens of megabytes
    of off-heap memory, twice per task. This sets a lower limit unless the session already has one.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, "8m")
    return read_table(spark, path, REQUIRED_COLUMNS[table_name], table_name)


def read_corpus_table(
    spark: SparkSession, corpus_dir: str, table_name: str
) -> DataFrame:
    """Read the table `table_name` from the corpus in `corpus_dir`."""
    return read_texts(spark, f"{corpus_dir}/{table_name}.parquet", table_name)


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, cast to long, and `text`, with nulls replaced by empty strings."""
    require_columns(docs, REQUIRED_COLUMNS["documents"], "documents")
    return docs.select(
        F.col("doc_id").cast("long"), null_to_empty("text").alias("text")
    )


def row_key() -> Column:
    """Return a non-null join key that distinguishes different texts with the same `doc_id`."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(null_to_empty("text")).alias("text_hash"),
    ).alias("row_key")


def nest_document(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Nest each row in a `document` struct to avoid column name collisions with `extra_cols`."""
    return docs.select(F.struct("*").alias("document"), *extra_cols)


def unnest_document(nested_docs: DataFrame) -> DataFrame:
    return nested_docs.select("document.*")
