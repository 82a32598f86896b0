"""Link near copies by SimHash fingerprints, found exactly with vantage-point trees.

Every text becomes 64 bits, each the majority of its shingles' hashes in that
bit; texts link where few bits differ. Fingerprints are split in two parts and
each part has a tree of its own, because 3 differing bits leave at most one in
one of the parts. A node holds a vantage point: parts at most as far from it as
the median go to one side, others to the other. Parts a bit apart are also at most a bit
apart as seen from there (triangle bound), so a search leaves out a side
unless it stands at the boundary. Leaves are shards that Spark shuffles.

Vantage points are random and follow from the node's number, so a tree needs no
building, storing or sending. Whatever the data, half of all points are
within the median distance of a part, and with an odd number of bits the median
falls between two whole distances.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from crease.llm.near_copies import components
from crease.llm.texts import stored, with_text_result
from crease.llm.words import LOWER, MIX, mixed
from crease.sources.tables import raw_path

SEED = 42
NEAR_BITS = 3
PART_BITS = (33, 31)
SHARD_MEMBERS = 1024
SHARD_VISITORS = 65_536


def fingerprint(text: str | None, width: int = 3) -> int:
    """The SimHash of a text as a signed 64-bit number; 0 for a text without words.

    A-Z count as a-z and words end at ASCII white space. Shingles are ``width``
    words joined by spaces, repeats included; a text of fewer words is one shingle.
    """
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    span = min(width, len(words))
    starts = np.concatenate([[0], ends[: len(words) - span] + 1]).tolist()
    hashes = [xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends[span - 1 :].tolist())]
    ones = np.zeros(64, np.int64)
    for first in range(0, len(hashes), 1 << 16):
        part = np.array(hashes[first : first + (1 << 16)], ">u8")
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), signed=True)


def with_fingerprint(docs: DataFrame, text_col: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` plus the SimHash of each whole text as a long, ``name``. A null text counts as empty."""
    return with_text_result(docs, text_col, name, "long", lambda: lambda texts: [fingerprint(t) for t in texts])


def sides(part: np.ndarray, node: np.ndarray, tree: int) -> np.ndarray:
    """How far each part is beyond the median distance from its node's vantage point (0 and less: the near side)."""
    width = PART_BITS[tree]
    point = mixed((node.astype(np.uint64) * np.uint64(2) + np.uint64(tree)) * MIX) & np.uint64((1 << width) - 1)
    return np.bitwise_count(part ^ point).astype(np.int64) - width // 2


def leaves(prints: np.ndarray, tree: int, depth: int, radius: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of ``prints`` with the leaves to search for partners within ``radius`` in the tree's part, and whether each is the row's own.

    Of two partners the one with the higher own leaf looks for the other, so no row visits leaves above its own.
    """
    prints = prints.astype(np.uint64)
    part = prints & np.uint64((1 << PART_BITS[0]) - 1) if tree == 0 else prints >> np.uint64(PART_BITS[0])
    row, node, home = np.arange(len(part)), np.ones(len(part), np.int64), np.ones(len(part), np.int64)
    for _ in range(depth):
        home = 2 * home + (sides(part, home, tree) > 0)
        beyond = sides(part[row], node, tree)
        near, far = beyond - radius <= 0, beyond + radius > 0
        row, node = np.concatenate([row[near], row[far]]), np.concatenate([2 * node[near], 2 * node[far] + 1])
        below = node <= home[row]
        row, node = row[below], node[below]
    return row, node, node == home[row]


def shards(prints: DataFrame, depth: int, near_bits: int) -> DataFrame:
    """``prints`` (``doc``, ``fingerprint``) dealt to the leaves of both trees: ``shard``, and ``home`` where the row belongs there."""
    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            doc, found = batch["doc"].to_numpy(np.int64), batch["fingerprint"].to_numpy(np.int64)
            for tree in range(2):
                row, node, home = leaves(found, tree, depth, near_bits // 2)
                yield pd.DataFrame({"shard": 2 * node + tree, "home": home, "doc": doc[row], "fingerprint": found[row]})

    return prints.mapInPandas(route, "shard long, home boolean, doc long, fingerprint long")


def cell_links(cell: pd.DataFrame, near_bits: int) -> pd.DataFrame:
    """Links between the members of a shard and all rows that visit it, enough to connect what is connected.

    Members that reach each other stand behind one of them, so a row has one link to such a group.
    """
    members, visitors = cell[cell["member"]], cell[~cell["member"]]
    docs, prints = members["doc"].to_numpy(np.int64), members["fingerprint"].to_numpy(np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints) <= near_bits
    group = np.arange(len(docs))
    while len(docs):
        lower = np.where(near, group, len(docs)).min(axis=1)
        lower = lower[lower]
        if (lower == group).all():
            break
        group = lower
    links = [np.stack([docs, docs[group]], axis=1)]
    of, theirs = visitors["doc"].to_numpy(np.int64), visitors["fingerprint"].to_numpy(np.uint64)
    for first in range(0, len(of), 256):
        row, to = np.nonzero(np.bitwise_count(theirs[first : first + 256, None] ^ prints) <= near_bits)
        pairs = np.unique(row * len(docs) + group[to])
        links.append(np.stack([of[first + pairs // max(len(docs), 1)], docs[pairs % max(len(docs), 1)]], axis=1))
    found = np.concatenate(links)
    return pd.DataFrame(found[found[:, 0] != found[:, 1]], columns=["a", "b"])


def fingerprint_links(prints: DataFrame, near_bits: int = NEAR_BITS) -> DataFrame:
    """Links ``a``, ``b`` between the rows of ``prints`` (``doc``, ``fingerprint``; no fingerprint twice).

    They connect exactly the rows that links of at most ``near_bits`` differing bits connect, without listing all pairs of a group.
    """
    depth = max(0, -(-prints.count() // SHARD_MEMBERS) - 1).bit_length()
    dealt = shards(prints, depth, near_bits)
    # Alike fingerprints fall into one leaf however deep the tree is: such a shard is compared block by block.
    sizes = dealt.groupBy("shard").agg(F.ceil(F.sum(F.col("home").cast("long")) / SHARD_MEMBERS).alias("m"), F.ceil(F.count("*") / SHARD_VISITORS).alias("v"))
    large = stored(sizes.filter("m > 1 OR v > 1"), "large-shards")
    cells = F.expr("""concat(
        transform(sequence(0, greatest(coalesce(m, 1), 1) - 1), k -> struct(k AS block, pmod(hash(doc), coalesce(v, 1)) AS visit, false AS member)),
        if(home, transform(sequence(0, coalesce(v, 1) - 1), k -> struct(pmod(xxhash64(doc), coalesce(m, 1)) AS block, k AS visit, true AS member)), array()))""")
    placed = dealt.join(large, "shard", "left").select("shard", "doc", "fingerprint", F.explode(cells).alias("cell")).select("shard", "doc", "fingerprint", "cell.*")
    return placed.groupBy("shard", "block", "visit").applyInPandas(lambda cell: cell_links(cell, near_bits), "a long, b long").distinct()


def fingerprint_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", near_bits: int = NEAR_BITS) -> DataFrame:
    """One row per row of ``docs``: id (long), ``fingerprint`` (long) and ``component``, the smallest id that links reach, itself included.

    Rows of one fingerprint always link, those without words among them. Rows
    that share an id each get the component of their own text. A row without an
    id gets the component of its fingerprint, or null if no row with an id has that.
    """
    prints = stored(with_fingerprint(docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))).drop("text"), "fingerprints")
    classes = stored(prints.filter("doc IS NOT NULL").groupBy("fingerprint").agg(F.min("doc").alias("doc")), "fingerprint-classes")
    found = components(fingerprint_links(classes, near_bits))
    labels = classes.join(found, "doc", "left").select("fingerprint", F.coalesce("component", "doc").alias("component"))
    return prints.join(labels, "fingerprint", "left").select(F.col("doc").alias(id_col), "fingerprint", "component")


def fingerprint_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal digits and the first document of its group of near copies."""
    groups = fingerprint_groups(spark.read.parquet(raw_path(root, "documents")))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), F.col("component").alias("component_id"))
