"""Tests for summing per-shard arrays."""

import numpy as np

from basketry.functions.arrays import pickle_column
from basketry.operators.learning.shards import sum_over_blocks
from tests.support import create_df


def test_driver_collects_single_sum_instead_of_per_shard_arrays(spark, monkeypatch):
    rows = [(0, shard, pickle_column([{"n": shard}])[0].as_py()) for shard in range(30)]
    blocks = create_df(spark, rows, "model int, shard int, block binary")
    collected_tables = []
    original_to_arrow = type(blocks).toArrow

    def spy_to_arrow(self):
        collected_tables.append(original_to_arrow(self))
        return collected_tables[-1]

    monkeypatch.setattr(type(blocks), "toArrow", spy_to_arrow)
    total = sum_over_blocks(blocks, 30, lambda shard, block: np.array([block["n"], 1]))
    assert total.tolist() == [435, 30]
    assert list(map(len, collected_tables)) == [1]
