"""MinHash signatures of hashed shingle sets, computed with numpy inside Arrow batches.

Each of ``n_hashes`` functions is a multiply-shift hash ``(a * x + b) mod 2^64`` with fixed odd
multipliers; the signature holds, per function, the minimum over the set. One signature is a
small numeric array per document, so this stays a per-row helper while Spark does the grouping
and joins around it.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

# Ship these helpers to the Python workers by value, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SEED = 20240611


def _coefficients(n_hashes: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(_SEED)
    a = rng.integers(1, 2**63 - 1, size=n_hashes, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    b = rng.integers(0, 2**63 - 1, size=n_hashes, dtype=np.uint64)
    return a, b


def _signature(values, a: np.ndarray, b: np.ndarray) -> list[int] | None:
    if values is None or len(values) == 0:
        return None
    x = np.asarray(values, dtype=np.int64).view(np.uint64)
    with np.errstate(over="ignore"):
        hashed = np.multiply.outer(a, x) + b[:, None]
    return hashed.min(axis=1).view(np.int64).tolist()


def minhash_signature(shingles: Column | str, n_hashes: int) -> Column:
    """array<bigint> of ``n_hashes`` MinHash values of an array<bigint> set; NULL when empty."""
    a, b = _coefficients(n_hashes)

    @F.pandas_udf(ArrayType(LongType()))
    def signature(sets: pd.Series) -> pd.Series:
        return sets.map(lambda v: _signature(v, a, b))

    return signature(F.col(shingles) if isinstance(shingles, str) else shingles)
