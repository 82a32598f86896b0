"""Ranked reports that keep ties, computed without gathering a whole table into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.operators.joins import join_on_group_keys


def ranked(df: DataFrame, by: str, partition_by: list[str] | None = None, rank_name: str = "rank") -> DataFrame:
    """All rows with ``rank = 1 + (rows with a greater `by`)``, within each group of ``partition_by``."""
    order = Window.partitionBy(*(partition_by or [])).orderBy(F.col(by).desc())
    return df.select("*", F.rank().over(order).alias(rank_name))


def top_with_ties(df: DataFrame, by: str, k: int, partition_by: list[str] | None = None,
                  rank_name: str = "rank") -> DataFrame:
    """Rows whose rank is at most ``k``, ties included; rows without a ``by`` are left out.

    The filter on the rank lets every task keep only its own first ``k`` ranks
    before the shuffle, so one pass over the input is enough and what meets in
    one place is small.
    """
    return ranked(df.where(F.col(by).isNotNull()), by, partition_by, rank_name).where(F.col(rank_name) <= k)


def numbered(df: DataFrame, keys: list[str], day: str, order: list[str], name: str) -> DataFrame:
    """Number rows from 1 within ``keys`` in ``order``, which starts with the date column ``day``.

    A long history is never gathered: rows are numbered within each month, and
    the counts of earlier months, one small row each, shift them. The monthly
    numbering is checkpointed, so ``df`` is computed once.
    """
    within = Window.partitionBy(*keys, "_month").orderBy(*order)
    rows = df.withColumn("_month", F.trunc(day, "month")).withColumn("_at", F.row_number().over(within)).checkpoint()
    counts = rows.groupBy(*keys, "_month").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select(*keys, "_month", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    joined = join_on_group_keys(rows, before, [*keys, "_month"])
    return joined.select(*df.columns, (F.col("_at") + F.col("_before")).alias(name))
