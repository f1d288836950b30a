"""Whole-number vectors: what the operators on embeddings share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Scaled components are held within this distance of zero, so that sums of products fit 64 bits.
MOST = 1 << 25


def whole(vectors: DataFrame, scale: int, *keep: str) -> DataFrame:
    """The columns ``keep`` and ``parts``, each component x as floor(scale * x).

    Rows whose ``embedding`` is NULL or holds a NULL, NaN or infinite component
    are left out. A component whose result lies beyond ``MOST`` becomes ``MOST``.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    parts = F.transform("embedding", lambda x: F.greatest(F.lit(-MOST), F.least(F.lit(MOST), F.floor(x.cast("double") * scale))))
    return vectors.where(usable).select(*keep, parts.cast("array<int>").alias("parts"))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """An Arrow column of integer lists as rows of ``width`` 64-bit numbers, short ones filled up with zeros."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    if (sizes == width).all():
        return values.reshape(len(sizes), width)
    rows = np.zeros((len(sizes), width), np.int64)
    rows[np.arange(width) < sizes[:, None]] = values
    return rows
