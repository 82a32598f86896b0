"""Write a corpus as compressed token ids and read it back.

Ids are coded by a canonical Huffman code with limited code lengths, fitted to
the counts of all ids. Documents stand in ascending id order in blocks that
can be decoded on their own; checkpoints give the bit offset of every
``CHECKPOINT``-th id, so a reader decodes all stretches between them at once
with one look-up table.

Format: a Parquet folder ``blocks`` with one row a block - ``part`` and
``block`` (their order is document order), ``start`` (ids before it in its part), ``n`` (its ids), ``docs`` (document ids), ``lengths``
(ids of each document, unsigned 32-bit), ``offsets`` (checkpoints, unsigned
32-bit) and ``bits`` (codes, first bit highest) - a Parquet folder ``parts`` with the
number of ids ``before`` each part, and a Parquet folder ``code`` with the code length of every id, from which the codes follow.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from crease.llm.texts import stored, unused_name
from crease.session import scratch_folder
from crease.sources.tables import raw_path

MAX_BITS = 16
CHECKPOINT = 128
BLOCK_IDS = 1_000_000
SLICE_BYTES = 8_000_000
PLAIN_WORD = re.compile("[a-zß-öø-ÿ]+").fullmatch
ENDED_WORD = re.compile(r"([a-zß-öø-ÿ]+)([!-&(-/:-@\[-`{-~]+)").fullmatch
# Texts that are not lower-cased beforehand: with letters beyond Latin ones, accents that join the letter before them, or names of special tokens.
KEEPS_CASE = r"[^\x00-\x{12F}\x{131}-\x{24F}\x{2010}-\x{205E}]|<\|"


class WordTokens(dict):
    """Ids, as bytes, of words seen before; emptied when it holds ``most`` words.

    With a tokenizer that lower-cases, drops white space, parts letters from
    punctuation and marks the ends of words, a text's ids are those of its
    words in a row, and "The," has the ids of "the" and ",". Words repeat far
    more than texts do, so few need a tokenizer run. Other tokenizers get whole texts.
    """

    def __init__(self, tokenizer_json: str, most: int = 600_000):
        self.most = most
        self.whole = Tokenizer.from_str(tokenizer_json)
        # Words of lower-case Latin letters need no normalising: they go through in one run, told apart by their last ids.
        self.plain = Tokenizer.from_str(tokenizer_json)
        self.plain.normalizer = normalizers.Sequence([])
        self.plain.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.is_last = np.zeros(self.whole.get_vocab_size(), bool)
        self.is_last[[k for token, k in self.whole.get_vocab().items() if token.endswith("</w>")]] = True
        self.by_word = self.is_last.any() and self._ids("\tThe,.& Zoë\n") == [k for w in ("the", ",.&", "zoë") for k in self._ids(w)]

    def _ids(self, text: str) -> list[int]:
        return self.whole.encode(text, add_special_tokens=False).ids

    def learn(self, words: list[str]) -> None:
        """Run the tokenizer for words that are new."""
        letters = [w for w in words if PLAIN_WORD(w)]
        if letters:
            ids = np.array(self.plain.encode_batch_fast([" ".join(letters)], add_special_tokens=False)[0].ids, "<u4")
            raw, first = ids.tobytes(), 0
            for word, end in zip(letters, (4 * (np.flatnonzero(self.is_last[ids]) + 1)).tolist()):
                self[word] = raw[first:end]
                first = end
        others = [w for w in words if w not in self]
        for word, found in zip(others, self.whole.encode_batch_fast(others, add_special_tokens=False)):
            self[word] = np.array(found.ids, "<u4").tobytes()

    def ids_of(self, words: list[str]) -> list[bytes]:
        """The ids of each word; punctuation after letters is looked up by itself."""
        if len(self) > self.most:
            self.clear()
        found = list(map(self.get, words))
        missing = [k for k, ids in enumerate(found) if ids is None]
        parts = [m.groups() if (m := ENDED_WORD(words[k])) else (words[k],) for k in missing]
        self.learn([w for w in set(chain.from_iterable(parts)) if w not in self])
        for k, of in zip(missing, parts):
            found[k] = b"".join([self[part] for part in of])
        return found

    def of(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's end."""
        texts = pc.fill_null(texts, "")
        if not self.by_word:
            found = [np.array(e.ids, np.uint32) for e in self.whole.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)]
            return np.concatenate([np.zeros(0, np.uint32), *found]), np.cumsum([len(ids) for ids in found], dtype=np.int64)
        words = pc.ascii_split_whitespace(pc.if_else(pc.match_substring_regex(texts, KEEPS_CASE), texts, pc.utf8_lower(texts)))
        coded = words.flatten().dictionary_encode()
        known = self.ids_of(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
        sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
        # Every word's ids are copied from where the distinct words' ids stand.
        index = coded.indices.to_numpy()
        n = sizes[index]
        ends = np.concatenate([[0], np.cumsum(n)])
        at = np.repeat((np.cumsum(sizes) - sizes)[index] - ends[:-1], n) + np.arange(ends[-1])
        return np.frombuffer(b"".join(known), "<u4")[at], ends[words.offsets.to_numpy()[1:] - words.offsets[0].as_py()]


def id_type(tokenizer_file: str, end_id: int) -> str:
    """The narrowest type that holds every id of a tokenizer: unsigned, little-endian, 16 or 32 bits."""
    return "<u2" if max(Tokenizer.from_file(tokenizer_file).get_vocab().values(), default=0) < 1 << 16 > end_id else "<u4"


def encoded(docs: DataFrame, tokenizer_file: str, text_col: str = "text", end_id: int = 2, name: str = "ids", kind: str = "<u4") -> DataFrame:
    """``docs`` plus a binary column ``name``: the ids of each whole text, then ``end_id``, as numbers of the type ``kind``.

    A null text is an empty one; ``name`` must be new to ``docs``. The tokenizer's file is read once here and its content sent to the tasks.
    """
    unused_name(docs, name)
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast({"tokenizer": file.read()})
    position = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        here = shared.value  # stays with the worker process, whose next task finds the words already learnt
        if "words" not in here:
            here["words"] = WordTokens(here["tokenizer"])
        for batch in batches:
            size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(position)), 0).to_numpy()) // SLICE_BYTES
            bounds = [0, *(np.flatnonzero(np.diff(size)) + 1).tolist(), batch.num_rows]
            for first, end in pairwise(bounds):
                part = batch.slice(first, end - first)
                ids, ends = here["words"].of(part.column(position))
                data = np.insert(ids, ends, end_id).astype(kind)
                offsets = np.concatenate([[0], data.itemsize * (ends + np.arange(1, len(ends) + 1))]).astype(np.int32)
                found = pa.Array.from_buffers(pa.binary(), part.num_rows, [None, pa.py_buffer(offsets), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([*part.columns, found], names=[*part.schema.names, name])

    return docs.mapInArrow(run, T.StructType([*(T.StructField(f.name, f.dataType) for f in docs.schema), T.StructField(name, T.BinaryType())]))


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Optimal code lengths of at most ``max_bits`` for symbols with these counts (package-merge); 0 where the count is 0.

    Where more symbols occur than codes of that length can tell apart, the limit is the least that can.
    """
    symbols = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    max_bits = max(max_bits, (len(symbols) - 1).bit_length())
    if len(symbols) < 2:
        lengths[symbols] = 1
        return lengths
    symbols = symbols[np.argsort(counts[symbols], kind="stable")]
    leaves = counts[symbols].astype(np.int64)
    weights, levels = leaves, []
    for _ in range(max_bits - 1):
        pairs = weights[: len(weights) // 2 * 2].reshape(-1, 2).sum(axis=1)
        merged = np.concatenate([leaves, pairs])
        order = np.argsort(merged, kind="stable")
        levels.append(order < len(leaves))
        weights = merged[order]
    # Walk back: of the cheapest items taken at a level, leaves lengthen their codes and pairs open the level below.
    take = 2 * len(leaves) - 2
    for is_leaf in reversed(levels):
        n = int(is_leaf[:take].sum())
        lengths[symbols[:n]] += 1
        take = 2 * (take - n)
    lengths[symbols[:take]] += 1
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """The canonical code of every symbol: shorter codes first, then by symbol."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    widest = int(lengths.max(initial=1))
    starts = np.concatenate([[0], np.cumsum(1 << (widest - lengths[order].astype(np.int64)))[:-1]]) if len(order) else order
    codes = np.zeros(len(lengths), np.uint64)
    codes[order] = starts >> (widest - lengths[order].astype(np.int64))
    return codes


def pack(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[bytes, bytes]:
    """Bits and checkpoints of a block of ids."""
    widths = lengths[ids].astype(np.int64)
    ends = np.cumsum(widths)
    starts = ends - widths
    word, free = starts >> 5, 64 - (starts & 31) - widths
    placed = codes[ids] << free.astype(np.uint64)
    words = np.zeros((int(ends[-1]) >> 5) + 3 if len(ids) else 2, np.uint64)
    if len(ids):
        first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
        words[word[first]] |= np.bitwise_or.reduceat(placed >> np.uint64(32), first)
        words[word[first] + 1] |= np.bitwise_or.reduceat(placed & np.uint64(0xFFFFFFFF), first)
    return words.astype(">u4").tobytes(), starts[::CHECKPOINT].astype("<u4").tobytes()


def decoding_table(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every window as long as the longest code: the symbol that it starts with and that symbol's length."""
    widest = int(lengths.max(initial=1))
    symbols, widths = np.zeros(1 << widest, np.uint32), np.ones(1 << widest, np.int64)
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    spans = 1 << (widest - lengths[order].astype(np.int64))
    used = int(spans.sum())
    symbols[:used], widths[:used] = np.repeat(order, spans), np.repeat(lengths[order], spans)
    return symbols, widths


def unpack(bits: bytes, offsets: bytes, n: int, table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The ``n`` ids of a block: every step decodes the next id after each checkpoint."""
    symbols, widths = table
    words = np.frombuffer(bits, ">u4").astype(np.uint64)
    windows = (words[:-1] << np.uint64(32)) | words[1:]
    at = np.frombuffer(offsets, "<u4").astype(np.int64)
    out = np.zeros((CHECKPOINT, len(at)), np.uint32)
    shift, mask = 65 - len(symbols).bit_length(), np.uint64(len(symbols) - 1)
    last = (len(windows) << 5) - 1
    for step in range(min(CHECKPOINT, n)):
        window = (windows[at >> 5] >> (shift - (at & 31)).astype(np.uint64)) & mask
        out[step] = symbols[window]
        at = np.minimum(at + widths[window], last)
    return out.T.ravel()[:n]


def id_counts(rows: DataFrame, name: str = "ids", kind: str = "<u4") -> np.ndarray:
    """How often each id occurs in all rows: tasks count, Spark sums, a row an id arrives here."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for first in range(0, len(batch), 256):
                found = np.bincount(np.frombuffer(b"".join(batch[name][first : first + 256]), kind), minlength=len(total))
                found[: len(total)] += total
                total = found
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"id": seen, "n": total[seen]})

    found = rows.select(name).mapInPandas(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    return np.bincount(found["id"].astype(np.int64), found["n"], minlength=1).astype(np.int64)


def write_tokens(docs: DataFrame, folder: str, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = 2) -> None:
    """Encode every whole text and write blocks and code below ``folder``, in ascending document order.

    Nulls among document ids come first; rows that share an id stand next to each other.
    """
    spark, kind = docs.sparkSession, id_type(tokenizer_file, end_id)
    width = np.dtype(kind).itemsize
    rows = stored(encoded(docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text")), tokenizer_file, "text", end_id, kind=kind).drop("text"), "token-ids")
    lengths = code_lengths(id_counts(rows, kind=kind))
    spark.createDataFrame(pd.DataFrame({"id": np.arange(len(lengths)), "bits": lengths.astype(np.int32)}), "id long, bits int").coalesce(1).write.parquet(f"{folder}/code")
    shared = spark.sparkContext.broadcast((lengths, canonical_codes(lengths)))

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, block, start, waiting, n = TaskContext.get().partitionId(), 0, 0, [], 0

        def flush() -> pd.DataFrame:
            nonlocal block, start, waiting, n
            ids = np.frombuffer(b"".join(raw for _, raw in waiting), kind)
            bits, offsets = pack(ids, *shared.value)
            row = {
                "part": part, "block": block, "start": start, "n": len(ids), "docs": [None if pd.isna(d) else int(d) for d, _ in waiting],
                "lengths": np.array([len(raw) // width for _, raw in waiting], "<u4").tobytes(), "offsets": offsets, "bits": bits,
            }
            block, start, waiting, n = block + 1, start + len(ids), [], 0
            return pd.DataFrame([row])

        for batch in batches:
            for doc, raw in zip(batch["doc"], batch["ids"]):
                waiting.append((doc, raw))
                n += len(raw) // width
                if n >= BLOCK_IDS:
                    yield flush()
        if waiting:
            yield flush()

    in_order = rows.repartitionByRange(F.col("doc").asc_nulls_first()).sortWithinPartitions(F.col("doc").asc_nulls_first(), "ids")
    in_order.mapInPandas(blocks, "part int, block int, start long, n long, docs array<long>, lengths binary, offsets binary, bits binary").write.parquet(f"{folder}/blocks")
    # One small row a part, whatever the number of documents: a running sum in one task.
    parts = spark.read.parquet(f"{folder}/blocks").groupBy("part").agg(F.sum("n").alias("ids"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts.select("part", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("before")).write.parquet(f"{folder}/parts")


def read_tokens(spark: SparkSession, folder: str, id_col: str = "doc_id", with_ids: bool = True) -> DataFrame:
    """Documents of a folder of token files: id, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32`` and, if asked for, ``ids``."""
    code = spark.read.parquet(f"{folder}/code").toPandas()
    lengths = np.zeros(len(code), np.uint8)
    lengths[code["id"]] = code["bits"]
    blocks = spark.read.parquet(f"{folder}/blocks")
    placed = blocks.join(spark.read.parquet(f"{folder}/parts"), "part")
    shared = spark.sparkContext.broadcast(lengths)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = decoding_table(shared.value)
        for batch in batches:
            for row in batch.itertuples():
                sizes = np.frombuffer(row.lengths, "<u4").astype(np.int64)
                ends = np.cumsum(sizes)
                ids = unpack(row.bits, row.offsets, int(ends[-1]), table).astype("<u4")
                raws = [ids[end - n : end].tobytes() for end, n in zip(ends.tolist(), sizes.tolist())]
                out = pd.DataFrame({
                    id_col: pd.array(row.docs, "Int64"), "start": row.before + row.start + ends - sizes, "n_tokens": sizes,
                    "ids_crc32": [zlib.crc32(raw) for raw in raws],
                })
                yield out.assign(ids=raws) if with_ids else out

    return placed.mapInPandas(decode, f"`{id_col}` long, start long, n_tokens long, ids_crc32 long" + ", ids binary" * with_ids)


def token_round_trip(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Write ``docs`` as token files in the shared folder, read them back and digest every document's ids."""
    folder = scratch_folder(docs.sparkSession, "token-files")
    write_tokens(docs, folder, os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_tokens(docs.sparkSession, folder, with_ids=False)


def corpus_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Position, length and checksum of every document in the token files of the corpus."""
    return token_round_trip(spark.read.parquet(raw_path(root, "documents")))
