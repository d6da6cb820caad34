"""CLI for the corpus jobs: each job reads a Parquet table and writes to a new directory."""

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.commands import CommandRegistry
from basketry.llm.budgets import Mixture
from basketry.llm.chat_layouts import normalize_turns
from basketry.llm.chat_template import format_conversations, format_segments
from basketry.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    flag_contaminated,
)
from basketry.llm.documents import read_texts, unnest_document
from basketry.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from basketry.llm.html_extraction import extract_main_text
from basketry.llm.language_id import identify_languages, train_language_model
from basketry.llm.mixing import mix, plan_mixture
from basketry.llm.queries import MAX_DISTANCE, SHINGLE_WORDS
from basketry.llm.secret_scan import find_secrets
from basketry.llm.simhash import drop_near_duplicates, find_near_duplicates
from basketry.llm.token_files import write_tokens
from basketry.llm.tokenizing import BroadcastTokenizer
from basketry.llm.toxicity import (
    THRESHOLD,
    drop_toxic,
    score_toxicity,
    train_on_spans,
    train_toxicity_model,
)
from basketry.session import build_session
from basketry.sources import files
from basketry.sources.scratch import scratch_scope
from basketry.sources.tables import read_table, write_table

_command = CommandRegistry()

_REQUIRED = {"required": True}
_PATHS = {"input": _REQUIRED, "output": _REQUIRED}
_REPORT_OPTION = {
    "action": "store_true",
    "help": "store the decisions instead of the documents that stay",
}
_LEARN_FROM_OPTION = {"help": "the documents to learn from, if not the input"}


def _read_documents(spark: SparkSession, path: str) -> DataFrame:
    return read_texts(spark, path, "documents")


@_command("extract", **_PATHS)
def _run_html_extraction(spark: SparkSession, a: Namespace) -> None:
    """Extract the main text from the HTML of web pages."""
    write_table(extract_main_text(read_texts(spark, a.input, "pages")), a.output)


@_command("languages", **_PATHS, learn_from=_LEARN_FROM_OPTION)
def _run_language_id(spark: SparkSession, a: Namespace) -> None:
    """Identify each document's language with a model trained on documents that have a lang."""
    model = train_language_model(_read_documents(spark, a.learn_from or a.input))
    write_table(identify_languages(_read_documents(spark, a.input), model), a.output)


@_command(
    "toxicity",
    **_PATHS,
    labels=_REQUIRED,
    spans={
        "action": "store_true",
        "help": "the labels are (doc_id, spans), not (doc_id, toxic)",
    },
    learn_from=_LEARN_FROM_OPTION,
    threshold={"type": float, "default": THRESHOLD},
    report=_REPORT_OPTION,
)
def _run_toxicity_filter(spark: SparkSession, a: Namespace) -> None:
    """Drop toxic documents."""
    docs = _read_documents(spark, a.input)
    labels = read_table(spark, a.labels, what="labels")
    train_fn = train_on_spans if a.spans else train_toxicity_model
    model = train_fn(_read_documents(spark, a.learn_from or a.input), labels)
    result_df = (
        score_toxicity(docs, model)
        if a.report
        else drop_toxic(docs, model, a.threshold)
    )
    write_table(result_df, a.output)


@_command(
    "secrets", **_PATHS, known={"help": "a table (kind, value) of example credentials"}
)
def _run_secret_scan(spark: SparkSession, a: Namespace) -> None:
    """Find the spans in each document that contain credentials."""
    known_secrets = (
        read_table(spark, a.known, ["kind", "value"], "credentials")
        if a.known
        else None
    )
    write_table(find_secrets(_read_documents(spark, a.input), known_secrets), a.output)


@_command("exact-copies", **_PATHS, report=_REPORT_OPTION)
def _run_exact_dedup(spark: SparkSession, a: Namespace) -> None:
    """Remove exact duplicates, keeping one document per group."""
    operator = find_exact_duplicates if a.report else drop_exact_duplicates
    write_table(operator(_read_documents(spark, a.input)), a.output)


@_command(
    "near-copies",
    **_PATHS,
    shingle_words={"type": int, "default": SHINGLE_WORDS},
    max_distance={"type": int, "default": MAX_DISTANCE},
    report=_REPORT_OPTION,
)
def _run_near_dedup(spark: SparkSession, a: Namespace) -> None:
    """Remove near-duplicates, keeping one document per group."""
    operator = find_near_duplicates if a.report else drop_near_duplicates
    write_table(
        operator(_read_documents(spark, a.input), a.shingle_words, a.max_distance),
        a.output,
    )


@_command(
    "decontaminate",
    **_PATHS,
    benchmark=_REQUIRED,
    window={"type": int, "default": OverlapRule.window},
    substitutions={"type": int, "default": OverlapRule.substitutions},
    report=_REPORT_OPTION,
)
def _run_decontamination(spark: SparkSession, a: Namespace) -> None:
    """Drop documents that contain a benchmark passage."""
    operator = flag_contaminated if a.report else drop_contaminated
    docs = _read_documents(spark, a.input)
    benchmark = read_texts(spark, a.benchmark, "benchmark")
    write_table(
        operator(docs, benchmark, OverlapRule(a.window, a.substitutions)), a.output
    )


@_command(
    "mix",
    **_PATHS,
    mixture={"required": True, "help": "a JSON file with the fields of a Mixture"},
    tokens={
        "help": "the column with each document's token count; by default words are counted"
    },
    report=_REPORT_OPTION,
)
def _run_mixing(spark: SparkSession, a: Namespace) -> None:
    """Resample domains, languages and sources to their target weights."""
    mixture = Mixture(**files.read_json(spark, a.mixture))
    mix_args = (
        _read_documents(spark, a.input),
        mixture,
        F.col(a.tokens) if a.tokens else None,
    )
    write_table(
        plan_mixture(*mix_args) if a.report else unnest_document(mix(*mix_args)),
        a.output,
    )


@_command(
    "chats",
    **_PATHS,
    trained_role={"default": "assistant"},
    segment_positions={
        "type": int,
        "help": "cut conversations into rows of this many positions",
    },
)
def _run_chat_formatting(spark: SparkSession, a: Namespace) -> None:
    """Format JSON chat records (conv_id, position, record) as training text with a loss mask."""
    turns = normalize_turns(read_table(spark, a.input, what="chat records"))
    if a.segment_positions is None:
        formatted_df = format_conversations(turns, trained_role=a.trained_role)
    else:
        formatted_df = format_segments(
            turns, a.segment_positions, trained_role=a.trained_role
        )
    write_table(formatted_df, a.output)


@_command(
    "tokenize",
    **_PATHS,
    vocabulary={
        "required": True,
        "help": "a local JSON file of the tokenizers library",
    },
    end_id={
        "type": int,
        "required": True,
        "help": "the id that follows every document",
    },
)
def _run_tokenization(spark: SparkSession, a: Namespace) -> None:
    """Write the documents as one stream of token ids."""
    tokenizer = BroadcastTokenizer.from_file(spark, a.vocabulary, a.end_id)
    write_tokens(_read_documents(spark, a.input), a.output, tokenizer)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = ArgumentParser(
        "basketry.llm", description="Jobs that prepare text corpora on Spark."
    )
    args = _command.add_to(parser).parse_args(argv)
    spark = spark or build_session()
    files.require_paths_absent(spark, args.output)
    with scratch_scope():
        args.handler(spark, args)
