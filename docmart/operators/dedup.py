"""First-arrival deduplication.

Per key the document with the smallest arrival number ``_ord`` wins; rows that share an ``_ord``
are one document delivered twice.  ``dropDuplicates`` keeps an arbitrary row and would not do.

The plan is one shuffle on the key followed by a per-key top-1 (``WindowGroupLimit``): Spark
also applies the limit on the map side, before the exchange, so a key that arrives many times
ships one row per map task, not all of its versions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docmart.sources.schemas import ORDER_COL


def dedup_first(df: DataFrame, keys: Sequence[str], order_by: str = ORDER_COL) -> DataFrame:
    """Keep, whole, the first-arrived row of every key."""
    w = Window.partitionBy(*keys).orderBy(F.col(order_by).asc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")

