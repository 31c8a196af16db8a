"""Reading embedding columns into numpy."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows with an id and a vector that has a direction: not null, not zero, every component finite."""
    odd = F.exists(column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == float("inf")))
    some = F.exists(column, lambda x: x != 0)
    return vectors.where(F.col("vec_id").isNotNull() & F.col(column).isNotNull() & ~odd & some)


def as_matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_list()).astype(np.float64) if len(column) else np.empty((0, 0))


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    # Dividing by the largest component first keeps squares of extreme values in range.
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))
