"""CLI tests for the corpus jobs. All text, chats and credentials are synthetic."""

import json

import pytest

from basketry.llm.cli import main
from basketry.llm.token_files import read_tokens
from tests.llm.corpus import generate_text
from tests.support import assert_rows, create_df, list_scratch_entries

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"


@pytest.fixture
def store(spark, tmp_path):
    def write_parquet(
        name: str, rows: list[tuple], schema: str = DOCUMENT_SCHEMA
    ) -> str:
        create_df(spark, rows, schema).coalesce(1).write.parquet(f"{tmp_path}/{name}")
        return f"{tmp_path}/{name}"

    return write_parquet


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a CLI job on an input path and returns the output path."""

    def run_job(command: str, input_path: str) -> str:
        output_path = f"{tmp_path}/{command.split()[0]}"
        scratch_before = list_scratch_entries(spark)
        main([*command.split(), "--input", input_path, "--output", output_path], spark)
        assert list_scratch_entries(spark) == scratch_before
        return output_path

    return run_job


def test_jobs_chain_from_documents_to_token_files(
    spark, store, run, tmp_path, tokenizer_dir
):
    sources = {1: "a", 2: "a", 3: "a", 4: "unwanted", 5: "b"}
    rows = [
        (n, generate_text(max(n, 2), 40), "en", name) for n, name in sources.items()
    ]
    docs_path = store(
        "docs", [*rows, (6, generate_text(5, 40).capitalize(), "en", "b")]
    )
    benchmark_path = store(
        "benchmark", [(1, generate_text(3, 40))], "item_id long, text string"
    )
    (tmp_path / "mixture.json").write_text(json.dumps({"sources": {"unwanted": 0}}))
    for command in (
        "exact-copies",
        "near-copies",
        f"decontaminate --benchmark {benchmark_path}",
        f"mix --mixture {tmp_path}/mixture.json",
        f"tokenize --vocabulary {tokenizer_dir}/word_bpe_49k.json --end-id 1",
    ):
        docs_path = run(command, docs_path)
    assert_rows(read_tokens(spark, docs_path).select("doc_id"), [(1,), (5,)])


def test_classifiers_train_on_separate_dataset(spark, store, run):
    toxic_text = "grumbleweed snarfwit"
    clean_text = "tikkala puhuu"
    texts = [
        f"{toxic_text if n % 2 else clean_text} {generate_text(n, 12)}"
        for n in range(200)
    ]
    train_path = store(
        "known", [(n, text, "xy"[n % 2], None) for n, text in enumerate(texts)]
    )
    labels_path = store(
        "labels", [(n, n % 2) for n in range(200)], "doc_id long, toxic int"
    )
    test_path = store(
        "new",
        [
            (0, f"{toxic_text} {generate_text(999, 1)}", None, None),
            (1, clean_text, None, None),
        ],
    )
    filtered_path = run(
        f"toxicity --labels {labels_path} --learn-from {train_path}", test_path
    )
    assert_rows(spark.read.parquet(filtered_path).select("doc_id"), [(1,)])
    languages_path = run(f"languages --learn-from {train_path}", test_path)
    assert_rows(spark.read.parquet(languages_path).drop("score"), [(0, "y"), (1, "x")])


@pytest.mark.parametrize(
    ("line", "column", "expected"),
    [
        ("exact-copies --report", "keep_id", [1, 1, 3]),
        ("near-copies --report", "component_id", [1, 1, 3]),
        ("secrets", "size(spans)", [0, 0, 1]),
    ],
)
def test_reports_have_one_row_per_document(spark, store, run, line, column, expected):
    texts = ["the same", "the  same", "password = not-a-real-one"]
    docs_path = store(
        "docs", [(n, text, None, None) for n, text in enumerate(texts, 1)]
    )
    report_df = spark.read.parquet(run(line, docs_path))
    assert_rows(report_df.selectExpr("doc_id", column), list(enumerate(expected, 1)))
    with pytest.raises(FileExistsError):
        run(line, docs_path)


def test_extracts_html_text_and_formats_chats(spark, store, run):
    html = "<nav>Home</nav><article><p>Tea &amp; cake</p></article>"
    pages_path = store(
        "pages", [(1, None, html)], "page_id long, url string, html string"
    )
    assert spark.read.parquet(run("extract", pages_path)).first().text == "Tea & cake"
    record = json.dumps({"question": "Tea?", "answer": "Yes"})
    records_path = store(
        "records", [(1, 0, record)], "conv_id long, position int, record string"
    )
    assert spark.read.parquet(run("chats", records_path)).first().formatted == (
        "[INST]Tea?[/INST]<s>Yes</s>"
    )


def test_splits_long_chats_into_segments(spark, store, run):
    rows = [
        (1, position, json.dumps({"question": str(position)})) for position in range(3)
    ]
    records_path = store("records", rows, "conv_id long, position int, record string")
    segments_df = spark.read.parquet(run("chats --segment-positions 2", records_path))
    expected = [(0, "[INST]0[/INST][INST]1[/INST]"), (1, "[INST]2[/INST]")]
    assert_rows(segments_df.select("segment", "formatted"), expected)


def test_toxicity_model_trains_on_span_labels(spark, store, run):
    rows = [
        (n, "snarfwit " * (n % 2) + generate_text(n, 12), None, None) for n in range(42)
    ]
    span_labels = [(n, [(0, 8)] * (n % 2)) for n in range(40)]
    labels_path = store(
        "labels", span_labels, "doc_id long, spans array<struct<start: int, end: int>>"
    )
    filtered_path = run(f"toxicity --labels {labels_path} --spans", store("docs", rows))
    assert_rows(
        spark.read.parquet(filtered_path).select("doc_id"),
        [(n,) for n in range(0, 42, 2)],
    )
