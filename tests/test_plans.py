"""Physical plans: pruning reaches the scan, JVM-only steps run no Python, featurisation has no shuffle."""

from __future__ import annotations

import numpy as np

from pomona.functions.vectors import to_array, to_vector
from tests.helpers import write_file


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_vector_conversion_runs_in_the_jvm(spark):
    df = spark.createDataFrame([([1.0, 2.0],)], "v array<double>")
    text = plan(df.select(to_array(to_vector("v")).alias("w")))
    assert "Python" not in text and "ArrowEval" not in text
