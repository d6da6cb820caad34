"""Helpers for measuring a query's shuffle volume as if its tables were too large to broadcast."""

import io
import re
from collections.abc import Callable
from contextlib import redirect_stdout
from typing import NamedTuple
from unittest.mock import patch

from pyspark.sql import DataFrame, SparkSession

from basketry.sources import scratch

WIDE_ID_LENGTH = 2000
_FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
_SHUFFLE_STAGE_PATTERN = r"ShuffleQueryStage \(\d+\), Statistics\(sizeInBytes=([\d.]+) (\w+), rowCount=([\d.E+]+)"
_BYTES_PER_UNIT = {"B": 1, "KiB": 1 << 10, "MiB": 1 << 20, "GiB": 1 << 30}


class ShuffleStats(NamedTuple):
    """The query result, plus the uncompressed size in bytes and the row count of each shuffle."""

    result: list[tuple]
    sizes: list[float]
    rows: list[float]


def make_wide_id(number: int) -> str:
    """Return an ID padded to WIDE_ID_LENGTH characters so it dominates the shuffled row size."""
    return str(number).zfill(WIDE_ID_LENGTH)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return plan.getvalue()


def measure_shuffles(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> ShuffleStats:
    """Collect the result of `build_df` and measure its shuffles, including scratch table writes."""
    stages, original_write = [], scratch.write_table

    def collect_and_record(df: DataFrame) -> list[tuple]:
        rows = list(map(tuple, df.collect()))
        stages.extend(re.findall(_SHUFFLE_STAGE_PATTERN, get_query_plan(df)))
        return rows

    def record_and_write(df: DataFrame, path: str) -> DataFrame:
        collect_and_record(df)
        return original_write(df, path)

    for key, value in _FORCE_SHUFFLE_CONF.items():
        spark.conf.set(key, value)
    try:
        with patch.object(scratch, "write_table", record_and_write):
            result = collect_and_record(build_df())
    finally:
        for key in _FORCE_SHUFFLE_CONF:
            spark.conf.unset(key)
    assert stages, "the plans show no shuffle"
    sizes = [float(size) * _BYTES_PER_UNIT[unit] for size, unit, _ in stages]
    return ShuffleStats(result, sizes, [float(row_count) for *_, row_count in stages])
