"""Compress vectors to short codes: each part of a vector becomes the index of its nearest codebook entry.

The nearest entry is found by slicing and intersecting bit masks. A codebook
keeps the entries' coordinates sorted in every dimension, each position with a
mask of all entries up to it. The distance to any first entry is a radius that the nearest
one cannot exceed, so two look-ups a dimension give the entries inside, and
the masks' intersection leaves a few candidates for exact comparison.
All arithmetic is on integers, so codes do not depend on how rows are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.llm.texts import unused_name
from crease.sources.tables import raw_path

PARTS = 8
ENTRIES = 16
ROUNDS = 6
UNIT = 4096
MASK_BITS = 64


class Codebook:
    """The entries of one vector part (rows of integers), ready for exact searches."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.blocks = [self._masks(first) for first in range(0, len(entries), MASK_BITS)]
        self.widest = int(np.argmax(np.ptp(entries, axis=0))) if entries.size else 0

    def _masks(self, first: int) -> tuple[int, np.ndarray, np.ndarray]:
        """For up to 64 entries: sorted coordinates a dimension, and masks of the entries before each position."""
        block = self.entries[first : first + MASK_BITS]
        order = np.argsort(block, axis=0, kind="stable")
        upto = np.bitwise_or.accumulate(np.uint64(1) << order.astype(np.uint64), axis=0)
        return first, np.take_along_axis(block, order, axis=0), np.concatenate([np.zeros_like(upto[:1]), upto])

    def first_guess(self, rows: np.ndarray) -> np.ndarray:
        """Squared distance to an entry that is close in the dimension where entries differ most."""
        along = self.entries[:, self.widest]
        order = np.argsort(along, kind="stable")
        at = np.minimum(np.searchsorted(along[order], rows[:, self.widest]), len(along) - 1)
        return ((rows - self.entries[order[at]]) ** 2).sum(axis=1)

    def nearest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the nearest entry for each row, ties to the lower index, and the squared distance."""
        index, best = np.zeros(len(rows), np.int64), np.full(len(rows), np.iinfo(np.int64).max)
        if not rows.shape[1]:
            return index, np.zeros(len(rows), np.int64)
        radius = np.sqrt(self.first_guess(rows)).astype(np.int64) + 1
        for first, along, before in self.blocks:
            inside = np.full(len(rows), np.iinfo(np.uint64).max, np.uint64)
            for d in range(rows.shape[1]):
                low = np.searchsorted(along[:, d], rows[:, d] - radius, "left")
                high = np.searchsorted(along[:, d], rows[:, d] + radius, "right")
                inside &= before[high, d] & ~before[low, d]
            for k in range(len(along)):
                at = np.flatnonzero(inside >> np.uint64(k) & np.uint64(1))
                apart = ((rows[at] - self.entries[first + k]) ** 2).sum(axis=1)
                closer = apart < best[at]
                index[at[closer]], best[at[closer]] = first + k, apart[closer]
        return index, best


def usable(vector_col: str) -> F.Column:
    """Whether a vector is there and all its components are finite numbers."""
    odd = F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(vector_col).isNotNull() & ~odd


def whole_numbers(vectors: pa.ListArray, parts: int) -> np.ndarray:
    """Vectors as integers, ``floor(UNIT * x)``, shaped (rows, parts, components a part)."""
    sizes = np.unique(vectors.value_lengths().to_numpy(zero_copy_only=False))
    if len(sizes) > 1 or (sizes % parts).any():
        raise ValueError(f"vectors need one length, a multiple of {parts}; found {sizes.tolist()}")
    scaled = np.floor(UNIT * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    size = int(sizes[0]) // parts if len(sizes) else 0
    # Squared distances have to fit into 64 bits.
    if len(scaled) and np.abs(scaled).max() > np.sqrt(2.0**61 / size / parts):
        raise ValueError("a vector component is too large for distances of 64 bits")
    return scaled.astype(np.int64).reshape(len(vectors), parts, size)


def refined(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks (parts, entries, components) whose entries are the floored means of the vector parts nearest to them; unused entries stay.

    Tasks add up their own vectors; a few numbers an entry arrive here, whatever the number of vectors.
    """
    parts, entries, size = books.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, total = [Codebook(book) for book in books], np.zeros((parts, entries, size + 1), np.int64)
        for batch in batches:
            rows = whole_numbers(batch.column(0), parts)
            for part, book in enumerate(found):
                index, _ = book.nearest(rows[:, part])
                np.add.at(total[part], index, np.pad(rows[:, part], ((0, 0), (0, 1)), constant_values=1))
        yield pa.RecordBatch.from_pydict({"slot": np.arange(total.size), "n": total.ravel()})

    sums = vectors.mapInArrow(add, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(books.size + parts * entries, np.int64)
    total[sums["slot"]] = sums["n"]
    total = total.reshape(parts, entries, size + 1)
    counts = total[:, :, size:]
    return np.where(counts > 0, total[:, :, :size] // np.maximum(counts, 1), books)


def fit_codebooks(df: DataFrame, id_col: str, vector_col: str, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks fitted to all usable vectors, starting from those with the smallest ids; fewer vectors give fewer entries."""
    kept = df.filter(usable(vector_col)).select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    first = [row[0] for row in kept.orderBy("id", "vector").limit(entries).select("vector").collect()]
    books = whole_numbers(pa.array(first, pa.list_(pa.float64())), parts).transpose(1, 0, 2)
    for _ in range(rounds if first else 0):
        before, books = books, refined(kept.select("vector"), books)
        if (before == books).all():
            break  # further rounds would change nothing
    return books


def encode(df: DataFrame, vector_col: str, books: np.ndarray, name: str = "coded") -> DataFrame:
    """The rows of ``df`` with usable vectors, plus a struct ``name``: ``code`` (an index a part) and ``error`` (squared distance to the entries).

    ``name`` must be new to ``df``.
    """
    unused_name(df, name)
    kept, parts = df.filter(usable(vector_col)), len(books)
    position = df.columns.index(vector_col)
    kind = pa.struct([("code", pa.list_(pa.int32())), ("error", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [Codebook(book) for book in books]
        for batch in batches:
            rows = whole_numbers(batch.column(position), parts)
            nearest = [book.nearest(rows[:, part]) for part, book in enumerate(found)]
            codes = np.stack([index for index, _ in nearest], axis=1).astype(np.int32)
            offsets = np.arange(len(rows) + 1, dtype=np.int32) * parts
            coded = pa.StructArray.from_arrays([pa.ListArray.from_arrays(offsets, codes.ravel()), sum(apart for _, apart in nearest)], fields=list(kind))
            yield pa.RecordBatch.from_arrays([*batch.columns, coded], names=[*batch.schema.names, name])

    result = T.StructType([T.StructField("code", T.ArrayType(T.IntegerType())), T.StructField("error", T.LongType())])
    return kept.mapInArrow(run, T.StructType([*(T.StructField(f.name, f.dataType) for f in df.schema), T.StructField(name, result)]))


def decode(coded: DataFrame, code_col: str, books: np.ndarray, name: str = "vector") -> DataFrame:
    """``coded`` plus the vectors that its codes stand for, as an array of doubles ``name``."""
    entries = F.array(*(F.array(*(F.array(*(F.lit(float(x) / UNIT) for x in entry)) for entry in book)) for book in books))
    return coded.withColumn(name, F.flatten(F.transform(code_col, lambda index, part: entries[part][index])))


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all entries' components in decimal, by part, entry and position."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every usable embedding's code and error, the error of its whole label, and a digest of the codebooks."""
    rows = spark.read.parquet(raw_path(root, "embeddings")).select("vec_id", "label", "embedding")
    books = fit_codebooks(rows, "vec_id", "embedding")
    coded = encode(rows, "embedding", books).select("vec_id", "label", "coded.*")
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digits = F.array_join(F.transform("code", lambda k: F.lpad(F.lower(F.hex(k)), 2, "0")), "")
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of")), "left").select(
        "vec_id", digits.alias("code"), "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256")
    )
