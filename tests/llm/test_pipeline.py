"""End-to-end tests for the corpus pipeline, where each stage's output feeds the next."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from basketry.sources.scratch import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, documents, replace_words, generate_text
from tests.support import collect_sorted_rows

METADATA_SCHEMA = "lang string, source string"


def collect_ids_per_stage(spark, docs, data_dir) -> list[list]:
    ids = []
    for _, stage in corpus_pipeline.STAGES:
        assert not ids or docs.dtypes == documents(spark, [], METADATA_SCHEMA).dtypes
        docs = materialize(stage(spark, docs, data_dir))
        ids.append([doc_id for (doc_id,) in collect_sorted_rows(docs.select("doc_id"))])
    return ids


@pytest.fixture(scope="module")
def planted(sample_folder, sample_documents) -> list[tuple]:
    labels = pq.read_table(f"{sample_folder}/labels.parquet").to_pylist()
    toxic_ids = {row["doc_id"] for row in labels if row["toxic"]}
    english_rows = [row for row in sample_documents if row["lang"] == "en"]
    toxic_texts = [row["text"] for row in english_rows if row["doc_id"] in toxic_ids]
    benchmark_text = pq.read_table(f"{sample_folder}/benchmark.parquet")["text"][
        0
    ].as_py()
    return [
        # Use the text with the most distinct words: some labeled toxic are just repetitive spam.
        (1, max(toxic_texts, key=lambda text: len(set(text.split())))),
        (2, generate_text(2, 3000)),
        (3, replace_words(generate_text(2, 3000), [0])),
        (4, f"{generate_text(4, 50)} {benchmark_text} {generate_text(5, 50)}"),
    ]


def test_each_stage_drops_its_target_rows_from_edge_case_input(
    spark, sample_folder, planted
):
    rows = [(*row, "en", "src0") for row in planted] + [
        (*row, None, None) for row in EDGE_CASE_ROWS
    ]
    non_toxic_ids, deduped_ids, decontaminated_ids, mixed_ids, encoded_ids = (
        collect_ids_per_stage(
            spark, documents(spark, rows, METADATA_SCHEMA), sample_folder
        )
    )
    assert 1 not in non_toxic_ids and len(non_toxic_ids) == len(rows) - 1
    assert set(non_toxic_ids) - set(deduped_ids) == {3, 901, 902, 904, 2**63 - 1}
    assert deduped_ids.count(908) == 2 and deduped_ids.count(None) == 1
    assert decontaminated_ids == [doc_id for doc_id in deduped_ids if doc_id != 4]
    assert set(mixed_ids) <= set(decontaminated_ids) and mixed_ids.count(2) == 2
    assert encoded_ids == mixed_ids


def test_all_stages_handle_empty_input(spark, sample_folder):
    assert (
        collect_ids_per_stage(
            spark, documents(spark, [], METADATA_SCHEMA), sample_folder
        )
        == [[]] * 5
    )


def test_run_produces_contiguous_token_stream(spark, sample_folder):
    result = corpus_pipeline.run(spark, sample_folder).orderBy("start").collect()
    assert len(result) > 100 and result[0].start == 0
    for previous, current in zip(result, result[1:]):
        assert (
            previous.doc_id <= current.doc_id
            and previous.start + previous.n_tokens == current.start
        )
