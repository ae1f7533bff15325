"""Feature maps computed inside tasks with NumPy over Arrow batches.

``random_fourier`` approximates a radial-basis kernel (Rahimi and Recht 2007): with
W drawn from N(0, 2 gamma I) and b from U(0, 2 pi), ``sqrt(2 / D) cos(W x + b)``
makes inner products approximate ``exp(-gamma |x - y|^2)``. The projection matrix is
model-sized and travels with the task closure; rows never leave their partition.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def random_fourier(df: DataFrame, vec_col: str, out_col: str, dim: int, gamma: float, seed: int = 7) -> DataFrame:
    """Append ``out_col``, the random Fourier feature vector of the vector column ``vec_col``."""
    first = df.select(F.size(vector_to_array(vec_col)).alias("d")).first()
    d = int(first["d"]) if first else 0
    rng = np.random.default_rng(seed)
    w = rng.normal(scale=np.sqrt(2 * gamma), size=(dim, d))
    b = rng.uniform(0, 2 * np.pi, size=dim)
    scale = np.sqrt(2.0 / dim)

    def project(x: pd.Series) -> pd.Series:
        m = np.vstack(x.to_numpy()) if len(x) else np.zeros((0, d))
        z = scale * np.cos(m @ w.T + b)
        return pd.Series(list(z))

    rff = F.pandas_udf(project, "array<double>")
    return df.withColumn(out_col, array_to_vector(rff(vector_to_array(vec_col))))
