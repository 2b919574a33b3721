"""Column expressions over feature arrays and MLlib vectors.

Vector conversion uses ``pyspark.ml.functions`` (JVM side); validity checks
are SQL higher-order functions, so no Python worker is involved.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_vector(column) -> Column:
    """``array<float|double>`` to a dense MLlib vector (doubles)."""
    return array_to_vector(_col(column))


def to_array(column, dtype: str = "float64") -> Column:
    """Dense or sparse MLlib vector back to an array (``float64`` or ``float32``)."""
    return vector_to_array(_col(column), dtype)


def flatten_tensor(column, depth: int) -> Column:
    """Flatten a nested array of the given depth in row-major order."""
    c = _col(column)
    for _ in range(max(depth - 1, 0)):
        c = F.flatten(c)
    return c


def all_finite(column) -> Column:
    """True when no element is NaN or infinite (NULL for a NULL array)."""
    return ~F.exists(_col(column), lambda x: F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))


def vector_status(features, model_known, dim) -> Column:
    """First reason a stored feature row is unusable, or ``'ok'``.

    Order: ``null``, ``unknown_model``, ``wrong_length``, ``not_finite``.
    """
    f = _col(features)
    return (
        F.when(f.isNull(), F.lit("null"))
        .when(~_col(model_known), F.lit("unknown_model"))
        .when(F.size(f) != _col(dim), F.lit("wrong_length"))
        .when(~all_finite(f), F.lit("not_finite"))
        .otherwise(F.lit("ok"))
    )


def is_usable(features, dim) -> Column:
    """Non-NULL, of length ``dim`` and finite."""
    f = _col(features)
    return f.isNotNull() & (F.size(f) == _col(dim)) & all_finite(f)


def expand_components(df, column: str, k: int, prefix: str = "F"):
    """Split a k-vector column (array or MLlib vector) into ``F1..Fk``, numbered from 1; other columns kept."""
    from pyspark.sql.types import ArrayType

    c = F.col(column)
    if not isinstance(df.schema[column].dataType, ArrayType):
        c = to_array(c)
    others = [x for x in df.columns if x != column]
    return df.select(*others, *[F.get(c, i).alias(f"{prefix}{i + 1}") for i in range(k)])
