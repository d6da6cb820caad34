"""Test spaced-seed decontamination against a brute-force sliding-window reference."""

import re
from itertools import combinations, product

import numpy as np
import pyarrow.parquet as pq
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from basketry.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    flag_contaminated,
    unsearchable_items,
)
from basketry.llm.queries import benchmark_decontamination
from tests.llm.corpus import EDGE_CASE_ROWS, documents, replace_words, generate_text
from tests.support import assert_rows, create_df, collect_sorted_rows

BENCHMARK_ITEMS = [
    (1, generate_text(-1001, 13)),
    (2, generate_text(-1002, 40)),
    (7, generate_text(-1002, 40)),
    (3, generate_text(-1003, 9)),
    (4, generate_text(-1004, 7)),
    (5, None),
    (6, ""),
    (None, generate_text(-1005, 20)),
]
THIRTEEN, FORTY, _, NINE, SEVEN = [text for _, text in BENCHMARK_ITEMS[:5]]
# Synthetic contaminated texts, some deliberately perturbed.
TEXTS = [
    *[
        f"{generate_text(5, 3)} {replace_words(THIRTEEN, positions)} end"
        for positions in combinations(range(13), 2)
    ],
    *[
        replace_words(THIRTEEN, positions)
        for positions in [(0, 1, 2), (3, 6, 9), (0, 6, 12)]
    ],
    THIRTEEN.split(" ", 1)[1],
    f"{generate_text(6, 30_000)} {' '.join(FORTY.split()[20:33])}",
    replace_words(FORTY, range(0, 40, 5)),
    "!! | ".join(FORTY.upper().split()),
    f"before {NINE} after",
    replace_words(NINE, [2]),
    SEVEN,
    BENCHMARK_ITEMS[-1][1],
]
ROWS = (
    EDGE_CASE_ROWS
    + list(enumerate(TEXTS))
    + [(None, FORTY), (908, FORTY), (908, FORTY)]
)


def reference_word_hashes(text: str | None) -> np.ndarray:
    return np.array(
        [hash(word) for word in re.findall(r"\w+", (text or "").casefold())]
    )


def reference_contamination(text: str | None) -> tuple:
    doc_hashes = reference_word_hashes(text)
    matches = []
    for item_id, item_hashes in (
        (item_id, reference_word_hashes(item_text))
        for item_id, item_text in BENCHMARK_ITEMS
    ):
        window_size = min(len(item_hashes), 13)
        for window in (
            sliding_window_view(item_hashes, window_size)
            if 8 <= window_size <= len(doc_hashes)
            else []
        ):
            mismatches = (sliding_window_view(doc_hashes, window_size) != window).sum(
                axis=1
            )
            for offset in np.flatnonzero(mismatches <= 2 * window_size // 13).tolist():
                matches.append((item_id, offset, int(mismatches[offset])))
    first_match = min(
        matches,
        key=lambda match: (*match[1:], match[0] or 0),
        default=(None, None, None),
    )
    return bool(matches), *first_match


@pytest.fixture
def benchmark_items(spark):
    return create_df(spark, BENCHMARK_ITEMS, "item_id long, text string")


def test_contamination_flags_match_brute_force(spark, benchmark_items):
    expected = [(doc_id, *reference_contamination(text)) for doc_id, text in ROWS]
    assert sum(row[1] for row in expected) == 78 + 6 + 3
    assert_rows(flag_contaminated(documents(spark, ROWS), benchmark_items), expected)


def test_preserves_clean_rows_sharing_id_with_contaminated_row(spark, benchmark_items):
    docs = documents(spark, ROWS)
    clean_df = drop_contaminated(docs, benchmark_items)
    assert clean_df.dtypes == docs.dtypes
    assert_rows(
        clean_df.select("doc_id", "text"),
        [row for row in ROWS if not reference_contamination(row[1])[0]],
    )


def test_short_items_match_with_at_most_one_substitution(spark):
    # Test each synthetic item truncated, and with every combination of up to two substitutions.
    items = {size: generate_text(-2000 - size, size) for size in range(8, 13)}
    cases = [
        (item.split(" ", 1)[1], (False, None, None, None)) for item in items.values()
    ]
    for size, item in items.items():
        for num_substitutions, offset in product(range(3), (0, 9)):
            expected_match = (
                (True, size, offset, num_substitutions)
                if num_substitutions < 2
                else (False, None, None, None)
            )
            for positions in combinations(range(size), num_substitutions):
                cases.append(
                    (
                        f"{generate_text(1, offset)} {replace_words(item, positions)}",
                        expected_match,
                    )
                )
    docs = documents(spark, [(n, text) for n, (text, _) in enumerate(cases)])
    benchmark_df = create_df(spark, list(items.items()), "item_id long, text string")
    expected = [(n, *expected_match) for n, (_, expected_match) in enumerate(cases)]
    assert_rows(flag_contaminated(docs, benchmark_df), expected)


def test_reports_items_below_minimum_length(spark, benchmark_items):
    assert_rows(unsearchable_items(benchmark_items), [(4, 7)])
    with pytest.warns(UserWarning, match="1 benchmark item.* under 8 words"):
        drop_contaminated(documents(spark, [(1, SEVEN)]), benchmark_items)


def test_scripts_without_spaces_are_matched_by_character(spark):
    item = "".join(map(chr, range(0x4E00, 0x4E10)))
    docs = documents(spark, [(1, f"前{item[:6]}换{item[7:]}后"), (2, item[:9])])
    flagged_df = flag_contaminated(
        docs, create_df(spark, [(1, item)], "item_id long, text string")
    )
    assert_rows(flagged_df.select("doc_id", "contaminated"), [(1, True), (2, False)])


def test_handles_empty_inputs(spark, benchmark_items):
    assert flag_contaminated(documents(spark, []), benchmark_items).count() == 0
    assert (
        drop_contaminated(
            documents(spark, [(1, FORTY)]), benchmark_items.limit(0)
        ).count()
        == 1
    )


def test_rejects_masks_that_allow_false_negatives():
    with pytest.raises(ValueError, match="miss"):
        OverlapRule(masks=("1111111",))


def test_query_flags_contaminated_sample_documents(
    spark, sample_folder, sample_documents
):
    def normalize_text(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.casefold()))

    items = pq.read_table(f"{sample_folder}/benchmark.parquet")["text"].to_pylist()
    items = list(map(normalize_text, items))
    texts = {row["doc_id"]: normalize_text(row["text"]) for row in sample_documents}
    contaminated_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    result = collect_sorted_rows(benchmark_decontamination(spark, sample_folder))
    assert len(result) == len(texts)
    assert contaminated_ids and {row[0] for row in result if row[1]} == contaminated_ids
