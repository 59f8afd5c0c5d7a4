"""A unique number for every row, whatever its id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoptime.session import scratch_root


def with_row_keys(df: DataFrame, id_col: str, key: str) -> DataFrame:
    """Add the column ``key``: unique, never null, and in the order of the ids, null ids last.

    Ids that are unique already are taken as they are. Otherwise the rows are
    numbered in a checkpointed table, so each keeps its number however often
    the result is read.
    """
    ids = F.col(id_col).cast("long")
    rows, different = df.agg(F.count("*"), F.count_distinct(ids)).first()
    if rows == different:
        return df.withColumn(key, ids)
    scratch_root(df.sparkSession)
    number = F.monotonically_increasing_id()
    return (df.withColumn(key, number).orderBy(ids.asc_nulls_last(), key)  # equal ids are spread by number
            .withColumn(key, number).checkpoint())
