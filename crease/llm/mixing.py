"""Mix sources to target weights with the cube method.

Every source gets a target number of words. A document is taken as many whole
times as the ratio of target to size allows, and the fraction left over is its
inclusion probability in a balanced sample: the probabilities move through the
null-space of the balancing constraints (documents and words) until all but a
few are 0 or 1, so that the sample's totals stay at their targets while each
single choice remains random.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.texts import fresh_name, stored
from crease.sources.tables import raw_path

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MAX_REPEATS = 2
BLOCK_ROWS = 2_000


def word_count(text: str) -> F.Column:
    """Words of a text column: runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: np.ndarray, weights: np.ndarray, share: float, max_repeats: float) -> np.ndarray:
    """Split ``share`` times all sizes by weight; nothing exceeds ``max_repeats`` times its size.

    What is cut off goes to the others by weight, until none is above its limit.
    """
    limits, total = sizes * float(max_repeats), sizes.sum() * share
    out, full = np.zeros(len(sizes)), np.zeros(len(sizes), bool)
    while not full.all():
        left = total - limits[full].sum()
        out = np.where(full, limits, left * weights / weights[~full].sum())
        over = ~full & (out > limits)
        if not over.any():
            return out
        full |= over
    return limits


def source_targets(docs: DataFrame, source_col: str, size_col: str, weights=WEIGHTS, share=SHARE, max_repeats=MAX_REPEATS, max_sources: int = 1_000_000) -> DataFrame:
    """One row per source: its size, target and number of documents.

    Sources in code point order, null last, take ``weights`` in turn. A mix is set by
    source, so their table is small; over ``max_sources`` raises an error.
    """
    sums = docs.groupBy(F.col(source_col).alias("source")).agg(F.sum(size_col).alias("source_size"), F.count("*").alias("n_docs"))
    rows = sums.limit(max_sources + 1).toPandas()
    if len(rows) > max_sources:
        raise ValueError(f"more than {max_sources} sources to weigh")
    rows = rows.iloc[sorted(range(len(rows)), key=lambda k: (rows["source"][k] is None, rows["source"][k] or ""))].reset_index(drop=True)
    weighed = np.resize(np.array(weights, float), len(rows))
    rows["target"] = targets(rows["source_size"].to_numpy(float), weighed, share, max_repeats)
    return docs.sparkSession.createDataFrame(
        list(rows.itertuples(index=False, name=None)), "source string, source_size long, n_docs long, target double"
    )


def flight(chances: np.ndarray, sizes: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Move inclusion probabilities until at most two documents are undecided.

    Three undecided documents leave one direction in which neither their
    expected number nor their expected words change. A step goes along it,
    either way, to where the first of the three reaches 0 or 1; the odds of the
    two ways keep every document's own probability.
    """
    p, x = chances.tolist(), sizes.tolist()
    order = [k for k, v in enumerate(p) if 1e-9 < v < 1 - 1e-9]
    draws, active = rng.random(len(order)).tolist(), []
    for k in order:
        active.append(k)
        while len(active) == 3 and draws:
            a, b, c = active
            move = (x[b] - x[c], x[c] - x[a], x[a] - x[b])
            if not any(move):
                move = (1, -1, 0)
            pairs = [(i, m) for i, m in zip(active, move) if m]
            up = min((1 - p[i]) / m if m > 0 else p[i] / -m for i, m in pairs)
            down = min(p[i] / m if m > 0 else (1 - p[i]) / -m for i, m in pairs)
            step = up if draws.pop() * (up + down) < down else -down
            for i, m in pairs:
                p[i] = min(1.0, max(0.0, p[i] + step * m))
            active = [i for i in active if 1e-9 < p[i] < 1 - 1e-9]
    return np.array([0.0 if v <= 1e-9 else 1.0 if v >= 1 - 1e-9 else v for v in p])


def land(chances: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Decide the last documents: largest first, take one where that brings the words nearer to what is expected."""
    taken, open_rows = chances.copy(), np.flatnonzero((chances > 0) & (chances < 1))
    owed = float((chances[open_rows] * sizes[open_rows]).sum())
    for k in sorted(open_rows, key=lambda k: -sizes[k]):
        taken[k] = float(sizes[k] <= 2 * owed)
        owed -= taken[k] * sizes[k]
    return taken


def settling(seed: int, last: bool):
    """The function that decides the rows of one block; all of them where it is the ``last`` of its source."""
    def settle(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["spot", "id", "size"], na_position="last").reset_index(drop=True)
        rng = np.random.default_rng([seed, len(group), int(group["spot"].iloc[0]) & (2**63 - 1)])
        sizes = group["size"].to_numpy(float)
        after = flight(group["chance"].to_numpy(float), sizes, rng)
        return group.assign(chance=land(after, sizes) if last else after)

    return settle


def balanced_sample(chances: DataFrame, largest: int, seed: int = 0, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Decide every row of ``chances`` (id, source, size, chance): adds ``taken``, 0 or 1.

    Rows are dealt by a hash into blocks of about ``block_rows`` within their
    source, so a huge source is many tasks. Each block decides all but two of
    its rows; those of all blocks form new, fewer blocks, until one block a source
    remains and lands. ``largest`` is the number of rows of the largest source.
    Order and draws depend only on ids, sizes and ``seed``: reruns agree.
    """
    schema = "id string, source string, size long, chance double, spot long, block long"
    rows = chances.withColumn("spot", F.xxhash64("id", "size", F.lit(seed)))
    decided = None
    while True:
        blocks = -(-largest // block_rows)
        last = blocks <= 1
        dealt = rows.withColumn("block", F.pmod(F.xxhash64("spot"), F.lit(max(blocks, 1))))
        settled = dealt.groupBy("source", "block").applyInPandas(settling(seed, last), schema)
        if not last:
            settled = stored(settled, "mix-blocks")
        whole = settled if last else settled.filter("chance IN (0, 1)")
        whole = whole.select("id", "source", "size", F.col("chance").cast("int").alias("taken"))
        decided = whole if decided is None else decided.unionByName(whole)
        if last:
            return decided
        rows, largest = settled.filter("chance NOT IN (0, 1)").drop("block"), 2 * blocks


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", weights=WEIGHTS, share=SHARE, max_repeats=MAX_REPEATS, seed: int = 0) -> DataFrame:
    """One row per document: id, size, source_size, target and ``copies``, the times that the mix takes it.

    Null texts have size 0; a null source is one of its own. Repeated rows are documents of their own.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    sized = stored(docs.select(F.col(id_col).cast("string").alias("id"), F.col(source_col).cast("string").alias("source"), word_count(text_col).alias("size")), "mix-sizes")
    by_source = source_targets(sized, "source", "size", weights, share, max_repeats)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    by_source = by_source.select(F.col("source").alias("of"), "source_size", "target", F.floor(ratio).alias("whole"), (ratio - F.floor(ratio)).alias("chance"))
    largest = sized.groupBy("source").count().agg(F.max("count")).first()[0] or 0
    joined = sized.join(F.broadcast(by_source), F.col("source").eqNullSafe(F.col("of")))
    taken = balanced_sample(joined.select("id", "source", "size", "chance"), largest, seed)
    return taken.join(F.broadcast(by_source), F.col("source").eqNullSafe(F.col("of"))).select(
        F.col("id").cast(kind).alias(id_col), "size", "source_size", "target", (F.col("whole") + F.col("taken")).cast("int").alias("copies")
    )


def corpus_mix(spark: SparkSession, root: str) -> DataFrame:
    """For every document: its words, its source's words and target, and the words that the mix takes from it."""
    docs = spark.read.parquet(raw_path(root, "documents"))
    return mix(docs).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def mixed_rows(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` (``doc_id``, ``text``, ``source``), each as often as the mix takes it.

    Rows that share an id are all taken as often as the most taken of them.
    """
    copies, again = fresh_name(docs, "copies"), fresh_name(docs, "again")
    chosen = mix(docs, **options).filter("copies > 0").groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").alias(copies))
    rows = docs.join(chosen, F.col("doc_id").eqNullSafe(F.col("_id")))
    return rows.withColumn(again, F.explode(F.sequence(F.lit(1), F.col(copies)))).select(*docs.columns)
