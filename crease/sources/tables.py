"""Read the raw tables of a landing folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crease.schemas import RAW_SCHEMAS


def raw_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw table (``cricket_matches``, ``deliveries``, ...) read with its declared schema.

    The scan is lazy: later filters and projections are pushed into the
    Parquet reader by Catalyst.
    """
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(raw_path(root, name))
