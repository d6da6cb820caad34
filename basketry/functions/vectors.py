"""Vector arithmetic on array columns, in double precision."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from basketry.functions.arrays import lists_to_matrix


def _dot_product_udf(left: pa.Array, right: pa.Array) -> pa.Array:
    is_valid = pc.and_(left.is_valid(), right.is_valid()).to_numpy(zero_copy_only=False)
    products = np.zeros(len(is_valid))
    if is_valid.any():
        matrices = [
            lists_to_matrix(operand.filter(is_valid)) for operand in (left, right)
        ]
        products[is_valid] = np.einsum("ij,ij->i", *matrices, dtype=np.float64)
    return pa.array(products, mask=~is_valid)


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product, or null if either vector is null.

    Spark interprets zip_with and aggregate element by element, which takes three times as
    long as this Arrow UDF.
    """
    return F.arrow_udf(_dot_product_udf, "double")(left, right)


def norm(vector: Column | str) -> Column:
    """Return the Euclidean (L2) norm."""
    return F.sqrt(
        F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )


def constant_vector(value: float, size: int) -> Column:
    return F.array_repeat(F.lit(value).cast("float"), size)


def weighted_vector_sum(vector_col: str, weight_col: str, size: int) -> Column:
    """Compute the weighted element-wise sum as `size` scalar sums to allow map-side aggregation."""
    sums = ", ".join(
        f"sum(double(`{vector_col}`[{i}]) * `{weight_col}`)" for i in range(size)
    )
    return F.expr(f"array({sums})")
