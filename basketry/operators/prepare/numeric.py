"""Null imputation and type downcasting to prepare numeric columns for storage and modelling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from basketry.operators.joins import join_summary, broadcast_if_small

_INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}


def fill_below_minimum(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> tuple[DataFrame, list[str]]:
    """Impute nulls with the column minimum minus 1, so that tree models can isolate them.

    Returns the DataFrame, with `n_filled` counting the imputed values per row, and the names of
    the imputed columns. A column that is all null in a `by` group stays null in that group.
    `df` is read twice.
    """
    fill_values = [
        F.when(F.count(c) < F.count("*"), F.min(c) - 1).alias(c) for c in columns
    ]
    summary = broadcast_if_small(
        df.groupBy(*by).agg(F.struct(*fill_values).alias("_filler"))
    )
    imputed_group_counts = summary.agg(
        *[F.count(F.col("_filler")[c]).alias(c) for c in columns]
    ).first()
    dtypes = dict(df.dtypes)
    imputed = {c: F.coalesce(c, F.col("_filler")[c].cast(dtypes[c])) for c in columns}
    n_filled = sum(
        (F.isnull(c) & F.col("_filler")[c].isNotNull()).cast("int") for c in columns
    )
    result = join_summary(df, summary, by).withColumns(
        {**imputed, "n_filled": n_filled}
    )
    return result.select(*df.columns, "n_filled"), [
        c for c in columns if imputed_group_counts[c]
    ]


def downcast_numeric_types(df: DataFrame) -> DataFrame:
    """Cast integer-valued columns to the smallest integer type, and other numerics to float32."""
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    if not numeric_cols:
        return df
    stats = df.agg(
        *[
            F.struct(F.min(c), F.max(c), F.bool_and(F.col(c) % 1 == 0)).alias(c)
            for c in numeric_cols
        ]
    ).first()

    def get_smallest_type(min_value: float, max_value: float, is_integral: bool) -> str:
        for type_name, bits in _INTEGER_BITS.items():
            if (
                is_integral
                and -(2 ** (bits - 1)) <= min_value
                and max_value < 2 ** (bits - 1)
            ):
                return type_name
        return "float"

    return df.withColumns(
        {c: F.col(c).cast(get_smallest_type(*stats[c])) for c in numeric_cols}
    )
