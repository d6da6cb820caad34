"""Tests for shuffle volume when fusing scores from multiple recall rules."""

from basketry.operators.candidates.wide import fuse_methods
from tests.shuffles import measure_shuffles
from tests.support import create_df

CANDIDATE_SCHEMA = (
    "week int, customer_id long, article_id long, method string, score double"
)


def test_candidates_are_filtered_summed_and_ranked_in_one_shuffle(spark):
    rows = [(w, c, n, "a", n / 8) for w in (1, 2) for c in range(10) for n in range(9)]
    targets_df = create_df(
        spark, [(1, c) for c in [0, *range(9)]], "week int, customer_id long"
    )
    metrics = measure_shuffles(
        spark,
        lambda: fuse_methods(
            create_df(spark, rows, CANDIDATE_SCHEMA), 5, [], targets_df
        ),
    )
    assert sorted(metrics.result) == [
        (1, c, n, n / 8, 9 - n) for c in range(9) for n in range(4, 9)
    ]
    assert [count for count in metrics.rows if count > 20] == [len(rows)]
