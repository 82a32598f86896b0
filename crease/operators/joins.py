"""Joins on keys where NULL is a value of its own (a group key produced by an aggregation)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def join_on_group_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join two aggregates on their shared group keys, NULL matching NULL; keys appear once, first.

    Spark plans a null-safe equi-join as a hash or sort-merge join on the
    keys, so this costs the same as a plain equi-join.
    """
    renamed = right.select(*[right[k].alias(f"_r_{k}") for k in keys],
                           *[right[c] for c in right.columns if c not in keys])
    condition = reduce(lambda acc, k: acc & left[k].eqNullSafe(renamed[f"_r_{k}"]),
                       keys[1:], left[keys[0]].eqNullSafe(renamed[f"_r_{keys[0]}"]))
    joined = left.join(renamed, condition, how)
    others = [c for c in left.columns if c not in keys] + [c for c in right.columns if c not in keys]
    return joined.select(*[left[k] for k in keys], *others)
