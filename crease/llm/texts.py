"""Run Python over whole texts in Arrow batches, and keep results that several jobs read."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from crease.session import scratch_folder

SLICE_ROWS = 512


def fresh_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it (case ignored)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, or an error if a column of ``df`` has it already (case ignored)."""
    if fresh_name(df, name) != name:
        raise ValueError(f"there is a column {name} already; choose another name for the result")
    return name


def with_text_result(df: DataFrame, text_col: str, name: str, kind: str, start: Callable[[], Callable[[list], Sequence]]) -> DataFrame:
    """``df`` plus a column ``name`` of DDL type ``kind`` worked out from each whole text.

    ``start`` runs once a task and returns the function from a list of texts
    (None for null) to their results. All other columns pass through as Arrow
    buffers, so extra columns cost nothing and cannot clash. Texts are handled
    a few hundred rows at a time, which bounds the worker's memory. ``name`` must be new to ``df``.
    """
    unused_name(df, name)
    result = T._parse_datatype_string(kind)
    position = df.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work, arrow = start(), to_arrow_type(result)
        for batch in batches:
            for first in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(first, SLICE_ROWS)
                found = pa.array(work(part.column(position).to_pylist()), arrow)
                yield pa.RecordBatch.from_arrays([*part.columns, found], names=[*part.schema.names, name])

    fields = [T.StructField(f.name, f.dataType, True) for f in df.schema.fields]
    return df.mapInArrow(run, T.StructType([*fields, T.StructField(name, result)]))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back.

    Later jobs then neither repeat its work nor depend on the executors that did it.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
