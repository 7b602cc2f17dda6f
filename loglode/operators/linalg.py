"""Pseudo-inverse of a tall, thin distributed matrix.

The triangular factor R of X = QR is computed by TSQR: each partition
reduces its rows to a d×d factor with NumPy, and the few partial factors
are reduced again on the driver (d×d per partition).  Then
(X⁺)ᵀ = X (XᵀX)⁻¹ = X R⁻¹ R⁻ᵀ, applied row by row as a built-in expression,
so the result stays distributed and aligned with the input rows.  Going
through R instead of the Gram matrix avoids squaring the condition number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANK_TOLERANCE = 1e-9


def _partial_r(batches: Iterator[pd.DataFrame], dim: int) -> Iterator[pd.DataFrame]:
    r = np.zeros((0, dim))
    for batch in batches:
        block = np.vstack([r] + [np.asarray(v, dtype=np.float64).reshape(1, dim) for v in batch["features"]])
        r = np.linalg.qr(block, mode="r") if len(block) else r
    if len(r):
        yield pd.DataFrame({"row": [list(map(float, x)) for x in r]})


def triangular_factor(df: DataFrame, dim: int, features: str = "features") -> np.ndarray:
    """R of a QR factorisation of the rows (d×d)."""
    parts = df.select(F.col(features).alias("features")).mapInPandas(
        lambda it: _partial_r(it, dim), "row array<double>").collect()
    stacked = np.array([p["row"] for p in parts], dtype=np.float64).reshape(-1, dim)
    return np.linalg.qr(stacked, mode="r")


def pseudo_inverse_transpose(df: DataFrame, dim: int, id_col: str = "row_id", features: str = "features",
                             out_col: str = "pinv_t", tolerance: float = RANK_TOLERANCE) -> DataFrame:
    """``row_id, pinv_t``: rows of (X⁺)ᵀ; an error if X is not of full column rank."""
    r = triangular_factor(df, dim, features)
    sv = np.linalg.svd(r, compute_uv=False)
    if r.shape[0] < dim or sv.size < dim or sv.min() <= tolerance * sv.max():
        raise ValueError("matrix is rank-deficient: its pseudo-inverse is not X(XᵀX)⁻¹")
    r_inv = np.linalg.inv(r)
    m = r_inv @ r_inv.T
    x = F.col(features)
    out = [sum((x[i] * F.lit(float(m[i, j])) for i in range(dim)), F.lit(0.0)) for j in range(dim)]
    return df.select(id_col, F.array(*out).alias(out_col))
