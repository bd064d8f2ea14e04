"""Deterministic train/holdout split."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.text import column

_BUCKETS = 2**14


def held_out(df: DataFrame, keys: Sequence[str], fraction: float = 0.2) -> Column:
    """Return a predicate that selects about ``fraction`` of the rows of ``df`` for holdout, based only on their keys.

    Keys are hashed into a fixed number of buckets, and the lowest buckets are held out. The threshold is an exact
    percentile that needs only one count per bucket, so the fraction is accurate from a few dozen rows to billions.
    """
    bucket = F.pmod(F.xxhash64(*map(column, keys)), F.lit(_BUCKETS))
    (cutoff,) = (
        df.groupBy(bucket.alias("bucket"))
        .count()
        .agg(F.percentile("bucket", fraction, F.col("count")))
        .first()
    )
    return bucket < (cutoff or 0)
