"""Tests for catalogue search shuffle volume when customers probe many index cells."""

import numpy as np

from basketry.operators.recall.catalogue_search import (
    _sample_vectors,
    search_catalogue_top_n,
)
from tests.shuffles import measure_shuffles
from tests.support import create_df


def test_search_emits_one_top_n_list_per_customer_and_cell_group(spark):
    rng = np.random.default_rng(0)
    customers_df, articles_df = (
        create_df(
            spark,
            enumerate(rng.normal(size=(n, 16)).tolist()),
            f"{id_field}, vector array<float>",
        )
        for id_field, n in (("customer_id long", 1000), ("article_id long", 200))
    )
    metrics = measure_shuffles(
        spark, lambda: search_catalogue_top_n(customers_df, articles_df)
    )
    assert len(metrics.result) == 12_000
    assert max(metrics.rows) < 2 * len(metrics.result)


def test_index_training_sample_is_deterministic(spark):
    vectors_df = create_df(
        spark, [(n, [n]) for n in range(1000)], "id long, vector array<float>"
    )
    assert _sample_vectors(vectors_df, "id", 20).equals(
        _sample_vectors(vectors_df, "id", 20)
    )
