"""Joins with one row per key when some keys may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is hot if it holds at least this share of all rows; there are thus at most as many hot
#: keys as the share goes into one, and broadcasting their rows is safe at any size.
HOT_SHARE = 1e-5


def join_by_key(rows: DataFrame, values: DataFrame, key: str, count: str, hot_share: float = HOT_SHARE) -> DataFrame:
    """``rows`` with the columns of ``values``, which has one row for each key of ``rows``.

    ``values`` counts the rows of its key in ``count``. Hot keys are joined without moving
    ``rows``; only the rows of the other keys, none of which holds many, are dealt by key.
    """
    total = values.agg(F.sum(count)).first()[0] or 0
    hot = F.col(count) >= hot_share * total
    few = F.broadcast(values.where(hot))
    rest = rows.join(few.select(key), key, "left_anti")
    return rows.join(few, key).unionByName(rest.join(values.where(~hot), key))
