"""Turn raw documents into token files: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes a session, the previous stage's output and the corpus directory, which contains
the toxicity labels and the benchmark. Every stage except the last returns documents.
"""

from pyspark.sql import DataFrame, SparkSession

from basketry.llm.decontamination import drop_contaminated
from basketry.llm.documents import read_corpus_table, unnest_document
from basketry.llm.mixing import mix
from basketry.llm.queries import (
    MAX_DISTANCE,
    MIXTURE,
    SHINGLE_WORDS,
    build_token_report,
    train_corpus_toxicity_model,
)
from basketry.llm.simhash import drop_near_duplicates
from basketry.llm.toxicity import drop_toxic
from basketry.sources.scratch import materialize, new_scratch_path, scratch_scope
from basketry.sources.tables import write_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus labels."""
    return drop_toxic(docs, train_corpus_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per SimHash near-duplicate cluster."""
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_DISTANCE)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target domain, language and source weights; extra epochs repeat rows."""
    return unnest_document(mix(docs, MIXTURE))


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token IDs to files and return each document's location, length and checksum."""
    return build_token_report(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("source_mixing", mix_sources),
    ("token_blocks", write_token_files),
]


def select_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run every stage except tokenization and return the training documents.

    Each stage's output is written to Parquet, after which its scratch tables are deleted.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        path = new_scratch_path(spark, name)
        with scratch_scope():
            docs = write_table(stage(spark, docs, sf_dir), path)
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the full pipeline on the corpus, materializing each stage's output as Parquet."""
    _, tokenize = STAGES[-1]
    return materialize(tokenize(spark, select_documents(spark, sf_dir), sf_dir))
