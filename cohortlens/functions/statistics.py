"""Probabilities that Spark has no built-in expression for."""

from __future__ import annotations

import math
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

# Ship these helpers to the Python workers by value, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(DoubleType())
def two_sided_normal(z: pd.Series) -> pd.Series:
    """The probability of a standard normal value at least as far from 0; NULL for NULL."""
    return z.map(lambda x: math.erfc(abs(x) / math.sqrt(2)))
