"""Argument validation that fails fast while building the plan, before using any cluster time."""

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame


def require_columns(df: DataFrame, columns: Iterable[str], description: str) -> None:
    """Raise KeyError if `df` is missing any of `columns`; `description` names it in the error."""
    available_columns = set(df.columns)
    missing_columns = [name for name in columns if name not in available_columns]
    if missing_columns:
        raise KeyError(
            f"{description} lacks the column(s) {', '.join(missing_columns)}"
        )


def require_positive(**values: int) -> None:
    """Raise ValueError for the first keyword argument that is less than 1."""
    for name, value in values.items():
        if value < 1:
            raise ValueError(f"{name} must be at least 1, not {value}")


def require_choice(name: str, value: object, choices: Collection[object]) -> None:
    """Raise ValueError unless `value` is one of `choices`."""
    if value not in choices:
        raise ValueError(
            f"{name} must be one of {', '.join(map(str, choices))}, not {value!r}"
        )
