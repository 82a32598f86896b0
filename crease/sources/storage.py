"""Layered table storage under one root folder (``<root>/<layer>/<table>``) and row-count audits.

Every write replaces the table's rows and schema. Tables are plain folders
of the format asked for (Parquet by default), so any reader of it can use them; a table is
named ``layer.table`` in audits.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(store_root: str, layer: str, name: str) -> str:
    return f"{store_root.rstrip('/')}/{layer}/{name}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in whatever file system its path names."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(where)


def overwrite_table(df: DataFrame, store_root: str, layer: str, name: str, fmt: str = "parquet",
                    partition_by: list[str] | None = None) -> str:
    """Replace a stored table's rows and schema with ``df``; returns the table's path.

    With ``partition_by``, only the partitions present in ``df`` are replaced
    (dynamic partition overwrite), each of them completely. Formats that keep a
    schema of their own are told to replace it (``overwriteSchema``).
    """
    path = table_path(store_root, layer, name)
    writer = df.write.format(fmt).mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.option("overwriteSchema", "true")
    writer.save(path)
    return path


def overwrite_tables(writes: list[tuple[DataFrame, str, str]], store_root: str, fmt: str = "parquet",
                     parallel: int = 4) -> None:
    """Write independent tables ``(df, layer, name)`` as concurrent Spark jobs.

    Small tables (the match-side ones) leave most executors idle when written
    one after another; submitting independent writes together lets the
    scheduler fill the cluster. Each write still replaces its table whole.
    """
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        for future in [pool.submit(overwrite_table, df, store_root, layer, name, fmt) for df, layer, name in writes]:
            future.result()


def read_table(spark: SparkSession, store_root: str, layer: str, name: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(table_path(store_root, layer, name))


def row_count_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count)`` for each named frame, counted in one Spark job.

    Each count is a global aggregate (per-partition partial counts, one tiny
    final merge), so an empty table has a row with 0; the frames are read, never collected.
    """
    counts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
              for name, df in tables.items()]
    return reduce(DataFrame.unionByName, counts)


def stored_row_counts(spark: SparkSession, store_root: str, names: list[str], fmt: str = "parquet") -> DataFrame:
    """Audit of stored tables named ``layer.table``, read back from storage."""
    return row_count_audit({name: read_table(spark, store_root, *name.split(".", 1), fmt) for name in names})
