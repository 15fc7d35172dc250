"""Key upserts expressed as DataFrame algebra.

An upsert keeps every target row whose key is not in the batch and adds the batch: new keys are
inserted and matching keys take the batch's columns.  Nothing is deleted and no recency test is
made; the batch always wins.  The anti join shuffles both sides on the key (or broadcasts the
batch keys when AQE measures them small); it never compares rows pairwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows without a batch key, plus every batch row."""
    keys = list(keys)
    kept = target.join(batch.select(*keys), keys, "left_anti")
    return kept.unionByName(batch.select(*target.columns))
