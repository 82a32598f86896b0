"""Land raw files as bronze tables with declared schemas, quarantining rows that cannot be read.

Rows are kept exactly as delivered (repeats included); cleaning belongs to
the silver jobs. A row is quarantined, with its file name and a reason, when
it is malformed for the declared schema (text formats) or lacks a column
every row of that table must carry.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"


def _reason(df: DataFrame, required: list[str], text_format: bool) -> Column:
    checks = [(F.col(CORRUPT).isNotNull(), "malformed record")] if text_format else []
    checks += [(F.col(name).isNull(), f"missing {name}") for name in required]
    if not checks:
        return F.lit(None).cast("string")
    return reduce(lambda acc, chk: acc.when(chk[0], F.lit(chk[1])),
                  checks[1:], F.when(checks[0][0], F.lit(checks[0][1])))


def read_landed(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                required: list[str] | None = None, options: dict | None = None) -> tuple[DataFrame, DataFrame]:
    """Read landed files with a declared schema (never inferred).

    Returns ``(rows, quarantine)``: the readable rows with exactly the
    declared columns, and the unreadable ones as ``(source_file, reason,
    raw_record)``.
    """
    text_format = fmt in ("csv", "json")
    reader = spark.read.format(fmt).options(**(options or {}))
    if text_format:
        schema = T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType(), True)])
        reader = reader.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
    df = reader.schema(schema).load(path).withColumn("_source", F.col("_metadata.file_path"))
    df = df.withColumn("_reason", _reason(df, required or [], text_format))
    columns = [f.name for f in schema.fields if f.name != CORRUPT]
    rows = df.filter(F.col("_reason").isNull()).select(*columns)
    raw = F.col(CORRUPT) if text_format else F.to_json(F.struct(*columns))
    quarantine = df.filter(F.col("_reason").isNotNull()).select(
        F.col("_source").alias("source_file"), F.col("_reason").alias("reason"), raw.alias("raw_record"))
    return rows, quarantine
