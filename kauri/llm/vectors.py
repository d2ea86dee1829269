"""Whole-number vectors, on which sums and distances are exact in any order."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Scaled parts are held within this distance from 0, so that squared distances fit 64-bit integers.
LIMIT = 1 << 24


def whole_vectors(vectors: DataFrame, scale: int, *others: str) -> tuple[DataFrame, int]:
    """The columns ``others`` and ``vector``: every part of ``embedding`` times ``scale``, rounded down (``array<int>``).

    Also returns the number of parts; 0 if no row is left. Rows fall away whose vector is null or
    empty, holds a null or non-finite part, or has another number of parts than most. Parts beyond
    ``LIMIT`` are set to it.
    """
    whole = F.transform("embedding", lambda x: F.greatest(F.lit(-LIMIT), F.least(F.lit(LIMIT), F.floor(x.cast("double") * scale))).cast("int"))
    finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False)))
    rows = vectors.filter(F.col("embedding").isNotNull() & finite & (F.size("embedding") > 0))
    common = rows.groupBy(F.size("embedding").alias("parts")).count().orderBy(F.desc("count"), "parts").first()
    parts = common["parts"] if common else 0
    return rows.filter(F.size("embedding") == parts).select(*others, whole.alias("vector")), parts


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as one row of integers each."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.int64)
