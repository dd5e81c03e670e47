"""Joins that stay balanced when one key holds a large share of the rows.

The impression log is heavily skewed on prospect_id (one internal test prospect alone can
hold a tenth of all impressions). A plain shuffle join sends all of that key's rows to one
task. ``split_hot_join`` finds the hot keys with one aggregate, joins their rows against a
broadcast of the matching small-side rows (at most 1 / fraction keys, so the broadcast has a
proven bound) and shuffles only the rest.

The rest is always a sort-merge join. Spark estimates a derived table from the size of its compressed
files, which for contexts is a small part of what they take in memory, and would broadcast
all of them through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_keys(df: DataFrame, key: str, fraction: float = 0.01, min_rows: int = 10000) -> list:
    """Keys holding at least ``fraction`` of the rows (and at least ``min_rows`` rows).

    At most ``1 / fraction`` keys can qualify, so the collected list is bounded.
    """
    total = df.select(key).count()
    threshold = max(int(total * fraction), int(min_rows), 1)
    if total < threshold:
        return []
    bound = int(1.0 / fraction) + 1
    rows = (df.groupBy(key).count().filter(F.col("count") >= threshold)
            .select(key).limit(bound).collect())
    return [r[0] for r in rows if r[0] is not None]


def split_hot_join(big: DataFrame, small: DataFrame, key: str, how: str = "inner",
                   fraction: float = 0.01, min_rows: int = 10000,
                   keys: list | None = None) -> DataFrame:
    """``big.join(small, key, how)`` with the hot keys of ``big`` joined by broadcast.

    ``small`` must have at most one row per key (a dimension such as contexts). Supported
    ``how``: inner and left. The result has the same rows as the plain join.
    """
    if how not in ("inner", "left"):
        raise ValueError("split_hot_join supports inner and left joins")
    hot = hot_keys(big, key, fraction, min_rows) if keys is None else list(keys)
    if not hot:
        return big.join(small.hint("merge"), key, how)
    is_hot = F.coalesce(F.col(key).isin(hot), F.lit(False))
    hot_side = big.filter(is_hot).join(F.broadcast(small.filter(is_hot)), key, how)
    cold_side = big.filter(~is_hot).join(small.filter(~is_hot).hint("merge"), key, how)
    return hot_side.unionByName(cold_side)
