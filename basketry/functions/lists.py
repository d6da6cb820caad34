"""Column expressions for sort orders, sorted list aggregation and prediction formatting."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

LIST_LENGTH = 12


def ranking_order(
    score_col: str = "score", item_col: str = "article_id"
) -> list[Column]:
    """Return the sort order for rankings: score descending, then item id ascending.

    Scores are compared as 32-bit floats so that nondeterministic summation order across
    tasks cannot change a ranking.
    """
    return [F.col(score_col).cast("float").desc(), F.col(item_col).asc()]


def collect_sorted_list(value_col: str, *order_by: Column | str) -> Column:
    """Aggregate `value_col` into an array sorted ascending by `order_by`, then by value."""
    return F.sort_array(F.collect_list(F.struct(*order_by, value_col)))[value_col]


def collect_repeated_list(
    value_col: str, count_col: str, *order_by: Column | str
) -> Column:
    """Like `collect_sorted_list` for pre-aggregated rows: repeat each value `count_col` times."""
    runs = F.sort_array(F.collect_list(F.struct(*order_by, value_col, count_col)))
    return F.flatten(
        F.transform(
            runs, lambda run: F.array_repeat(run[value_col], run[count_col].cast("int"))
        )
    )


def format_prediction(articles: Column, prefix: str = "") -> Column:
    """Format an array of ids as a space-separated string, prepending `prefix` to each id."""
    text = F.concat(
        F.lit(prefix), F.array_join(articles.cast("array<string>"), f" {prefix}")
    )
    return F.when(F.size(articles) > 0, text).otherwise("")


def map_lookup(mapping: Mapping, key_col: str) -> Column:
    """Look up `key_col` in a small constant mapping, returning null for missing keys."""
    entries = [F.lit(part) for entry in mapping.items() for part in entry]
    return F.try_element_at(F.create_map(*entries), F.col(key_col))
