"""Which documents a classifier may learn from."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def held_out(folds: int, fold: int) -> Column:
    """Whether a document's id falls in the fold kept for measuring; rows without an id do."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(True))
