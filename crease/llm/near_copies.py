"""Link near copies: an exact Jaccard join of documents on rare word shingles.

Two texts with similarity t share a shingle among the rarest 1 - t of each, so
texts meet only in the groups of those prefixes (prefix filter, rare first),
and only where their sizes and the places of the shared shingle still allow t
(length and positional filter). What is left is verified once a pair on the
whole sets.

Only connected groups are wanted, so a group of thousands of copies is not
expanded into pairs: first every member is compared to the group's most
central text; then only members that are still in different components
meet each other. Exact copies are one class from the start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.texts import fresh_name, stored, with_text_result
from crease.llm.words import SHINGLE_WORDS, WordHashes, shingle_set
from crease.sources.tables import raw_path

PERCENT = 80
LOAD_BITS = 20
CHUNKS = 64
FILTER_BITS = 26


def shingle_loads(docs: DataFrame, text_col: str, width: int) -> np.ndarray:
    """How many documents' shingles fall into each of ``2 ** LOAD_BITS`` hash bins, over all documents.

    The bins order shingles from rare to frequent. Any common order keeps the
    join exact; a good one keeps groups small. Their number is fixed, whatever the input.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, loads = WordHashes(), np.zeros(1 << LOAD_BITS, np.int64)
        for batch in batches:
            for first in range(0, len(batch), 64):
                sets = [shingle_set(t, hashes, width) for t in batch["text"][first : first + 64]]
                bins = np.concatenate(sets) >> np.uint64(64 - LOAD_BITS)
                loads += np.bincount(bins.astype(np.int64), minlength=1 << LOAD_BITS)
        yield pd.DataFrame({"chunk": range(CHUNKS), "loads": [part.astype("<u4").tobytes() for part in np.split(loads, CHUNKS)]})

    def add(key: tuple, parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum(np.frombuffer(raw, "<u4").astype(np.int64) for part in parts for raw in part["loads"])
        yield pd.DataFrame({"chunk": [key[0]], "loads": [total.tobytes()]})

    counted = docs.select(F.col(text_col).alias("text")).mapInPandas(count, "chunk int, loads binary")
    chunks = counted.groupBy("chunk").applyInPandas(add, "chunk int, loads binary").toPandas().sort_values("chunk")
    return np.frombuffer(b"".join(chunks["loads"]), np.int64) if len(chunks) else np.zeros(1 << LOAD_BITS, np.int64)


def with_prefixes(docs: DataFrame, text_col: str, width: int, percent: int) -> DataFrame:
    """``docs`` plus a struct ``set``: its size ``n``, its identity ``same`` and the ``prefix`` to join on, rarest first."""
    shared = docs.sparkSession.sparkContext.broadcast(shingle_loads(docs, text_col, width))

    def start():
        loads, hashes = shared.value, WordHashes()

        def describe(texts: list[str | None]) -> list[dict]:
            out = []
            for text in texts:
                found = shingle_set(text, hashes, width)
                size = len(found) - -(-percent * len(found) // 100) + 1 if len(found) else 0
                order = np.lexsort((found, loads[(found >> np.uint64(64 - LOAD_BITS)).astype(np.int64)]))[:size]
                same = xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None
                out.append({"n": len(found), "same": same, "prefix": found[order].tobytes()})
            return out

        return describe

    return with_text_result(docs, text_col, "set", "struct<n: long, same: binary, prefix: binary>", start)


def key_filter(df: DataFrame, key: str) -> bytes:
    """A bitmap of ``2 ** FILTER_BITS`` bits with those of ``df``'s keys set (longs, by their low bits).

    It lets tasks drop most rows without a partner before a shuffle. It has a
    fixed size and never drops a row with one; exact joins follow.
    """
    bit = (F.col(key).bitwiseAND(F.lit((1 << FILTER_BITS) - 1))).alias("bit")
    where = df.select(bit).select(F.shiftright("bit", 15).alias("part"), F.col("bit").bitwiseAND(F.lit(32767)).alias("at"))
    parts = where.groupBy("part").agg(F.bitmap_construct_agg("at").alias("bits")).collect()
    out = bytearray(1 << (FILTER_BITS - 3))
    for part, bits in parts:
        out[part * 4096 : part * 4096 + len(bits)] = bits
    return bytes(out)


def passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = keys.astype(np.int64) & ((1 << FILTER_BITS) - 1)
    return (bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1


def exploded(classes: DataFrame, wanted: bytes | None = None) -> DataFrame:
    """A row for every prefix shingle: ``shingle``, ``doc``, ``n`` and its place ``at``; only those that pass the filter ``wanted``."""
    shared = classes.sparkSession.sparkContext.broadcast(wanted)

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits = None if shared.value is None else np.frombuffer(shared.value, np.uint8)
        for batch in batches:
            for first in range(0, len(batch), 2000):
                part = batch[first : first + 2000]
                counts = part["prefix"].map(len).to_numpy() // 8
                shingles = np.frombuffer(b"".join(part["prefix"]), np.int64)
                at = np.arange(len(shingles)) - np.repeat(np.cumsum(counts) - counts, counts)
                rows = {"shingle": shingles, "doc": np.repeat(part["doc"].to_numpy(), counts), "n": np.repeat(part["n"].to_numpy(), counts), "at": at}
                found = pd.DataFrame(rows)
                yield found if bits is None else found[passes(bits, shingles)]

    return classes.select("doc", "n", "prefix").mapInPandas(spread, "shingle long, doc long, n long, at long")


def may_link(a: str, b: str, percent: int) -> Column:
    """Whether sizes and the places of a shared shingle allow the similarity (length and positional filter)."""
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    sizes = 100 * F.least(n, m) >= percent * F.greatest(n, m)
    # The overlap is at most what follows the shared shingle in the shorter rest, itself included.
    return sizes & ((100 + percent) * F.least(n - F.col(f"{a}.at"), m - F.col(f"{b}.at")) >= percent * (n + m))


def verified(pairs: DataFrame, docs: DataFrame, id_col: str, text_col: str, width: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose whole shingle sets have the similarity."""
    wanted = docs.sparkSession.sparkContext.broadcast(key_filter(pairs.select(F.explode(F.array("a", "b")).alias("doc")).distinct(), "doc"))

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits, hashes = np.frombuffer(wanted.value, np.uint8), WordHashes()
        for batch in batches:
            batch = batch[passes(bits, batch["doc"].to_numpy(np.int64))] if len(batch) else batch
            for first in range(0, len(batch), 256):
                part = batch[first : first + 256]
                yield pd.DataFrame({"doc": part["doc"], "shingles": [shingle_set(t, hashes, width).tobytes() for t in part["text"]]})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            alike = []
            for x, y in zip(batch["of_a"], batch["of_b"]):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                alike.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.loc[alike, ["a", "b"]]

    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text")).filter("doc IS NOT NULL")
    found = rows.mapInPandas(sets, "doc long, shingles binary")
    with_a = pairs.join(found.select(F.col("doc").alias("a"), F.col("shingles").alias("of_a")), "a")
    with_b = with_a.join(found.select(F.col("doc").alias("b"), F.col("shingles").alias("of_b")), "b")
    return with_b.select("a", "b", "of_a", "of_b").mapInPandas(compare, "a long, b long").distinct()


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (``a``, ``b``): each linked ``doc`` with the smallest one it reaches, ``component``.

    Every step points each document's links at the smallest document among
    them, first for all links and then for those to smaller ones, until nothing
    changes: the links then are stars. Steps are hash aggregations and joins
    over the links, written out one by one; a long chain takes a number of steps that
    grows with the logarithm of its length.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("doc"), F.least("a", "b").alias("component")).filter("doc <> component").distinct(), "links")
    before = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("doc", "component").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return edges
        before = now
        both = edges.unionAll(edges.select(F.col("component").alias("doc"), F.col("doc").alias("component")))
        least = both.groupBy("doc").agg(F.min("component").alias("low")).select("doc", F.least("doc", "low").alias("low"))
        large = both.filter("component > doc").join(least, "doc").select(F.col("component").alias("doc"), F.col("low").alias("component")).distinct()
        low = large.groupBy("doc").agg(F.min("component").alias("low"))
        small = large.join(low, "doc").select(F.col("component").alias("doc"), F.col("low").alias("component")).unionAll(low.select("doc", F.col("low").alias("component")))
        edges = stored(small.filter("doc <> component").distinct(), "links")


def near_copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """One row per row of ``docs``: id (long), ``n_shingles`` and ``component``, the smallest id it is linked to, itself included.

    Texts link at a Jaccard similarity of ``percent`` or more over their sets of
    ``width``-word shingles. Texts without words link with nothing. Rows that
    share an id are one document, linked through any of its texts. A row
    without an id takes the component of texts with the same set, else null.
    """
    sized = with_prefixes(docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text")), "text", width, percent)
    sized = stored(sized.select("doc", "set.*"), "shingle-prefixes")
    # Rows of one set are a class; its smallest document stands for it.
    classes = sized.filter("n > 0").groupBy("same").agg(F.min("doc").alias("doc"), F.first("n").alias("n"), F.first("prefix").alias("prefix"))
    classes = stored(classes.filter("doc IS NOT NULL"), "text-classes")

    often = exploded(classes).groupBy("shingle").agg(F.count("*").alias("n")).filter("n > 1")
    members = stored(exploded(classes, key_filter(often, "shingle")), "shared-shingles")
    # The text whose shared shingle stands first has the fewest rare ones of its own: the most central.
    hubs = members.groupBy("shingle").agg(F.min(F.struct("at", "n", "doc")).alias("h"), F.count("*").alias("size")).filter("size > 1")
    stars = members.alias("m").join(hubs.select("shingle", "h.*").alias("h"), "shingle").filter((F.col("m.doc") != F.col("h.doc")) & may_link("m", "h", percent))
    tried = stored(stars.select(F.least("m.doc", "h.doc").alias("a"), F.greatest("m.doc", "h.doc").alias("b")).distinct(), "star-pairs")
    links = stored(verified(tried, docs, id_col, text_col, width, percent), "star-links")
    found = components(links)

    # Members of one shingle that are in different components still have to meet.
    placed = members.join(found, "doc", "left").select("shingle", "doc", "n", "at", F.coalesce("component", "doc").alias("component"))
    parts = placed.groupBy("shingle", "component").agg(F.count("*").alias("size"))
    mixed = parts.groupBy("shingle").agg(F.max(F.struct("size", "component")).alias("top"), F.count("*").alias("parts")).filter("parts > 1")
    placed = stored(placed.join(mixed.select("shingle", F.col("top.component").alias("largest")), "shingle"), "split-shingles")
    # All but the largest component's members look for partners, so its own pairs are never made.
    rest = placed.filter("component <> largest").alias("r").join(placed.alias("o"), "shingle").filter(
        (F.col("r.component") != F.col("o.component")) & may_link("r", "o", percent)
    )
    rest = rest.select(F.least("r.doc", "o.doc").alias("a"), F.greatest("r.doc", "o.doc").alias("b")).distinct().join(tried, ["a", "b"], "left_anti")
    rest = stored(rest, "other-pairs")
    if not rest.isEmpty():
        more = stored(verified(rest, docs, id_col, text_col, width, percent), "other-links")
        if not more.isEmpty():
            found = components(found.select(F.col("doc").alias("a"), F.col("component").alias("b")).unionAll(more))

    labels = classes.select("same", F.col("doc").alias("first")).join(found.select(F.col("doc").alias("first"), "component"), "first", "left")
    labels = labels.select("same", F.coalesce("component", "first").alias("component"))
    return sized.select("doc", "n", "same").join(labels, "same", "left").select(
        F.col("doc").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "doc").alias("component")
    )


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document: the size of its shingle set and the first document of its group of near copies."""
    return near_copy_groups(spark.read.parquet(raw_path(root, "documents"))).withColumnRenamed("component", "component_id")


def keep_first_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (``doc_id``, ``text``) without those that repeat an earlier document of their group."""
    groups = near_copy_groups(docs)
    repeats = stored(groups.filter("component < doc_id").select(F.col("doc_id").alias(fresh_name(docs, "_copy"))).distinct(), "repeats")
    return docs.join(repeats, docs["doc_id"] == repeats[repeats.columns[0]], "left_anti")
