"""Find benchmark passages in documents by Wu-Manber search over words.

Patterns are ten-word windows of the benchmark items (whole items where they
are shorter). For patterns of one length, a table over two-word blocks says
how far the search may jump: a block found in no pattern skips nearly a whole
window. Where the jump is zero, the block's bucket names the patterns that end
with it, split by their first block, and a direct comparison confirms.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.texts import fresh_name, with_text_result
from crease.sources.tables import raw_path

WINDOW = 10
SPAN = "array<struct<first: int, end: int, items: array<string>>>"
# A word character is 0-9, a-z (A-Z are lowered first) or any non-ASCII byte.
WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256)
)


def item_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


class EqualLengthPatterns:
    """Shift, suffix and prefix tables for patterns of ``length`` words."""

    def __init__(self, length: int, patterns: dict[tuple[bytes, ...], list[str]]):
        self.length, self.block = length, min(2, length)
        self.skip = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple, dict] = defaultdict(dict)
        for pattern, items in patterns.items():
            for end in range(self.block, length + 1):
                block = pattern[end - self.block : end]
                self.shift[block] = min(self.shift.get(block, self.skip), length - end)
            # The suffix block and the first block choose the few patterns to compare.
            self.buckets[pattern[length - self.block :]].setdefault(pattern[: self.block], []).append((pattern, items))

    def find(self, words: list[bytes]) -> list[tuple[int, int, list[str]]]:
        found, end, shift, skip, block, length = [], self.length, self.shift, self.skip, self.block, self.length
        while end <= len(words):
            last = tuple(words[end - block : end])
            jump = shift.get(last, skip)
            if jump:
                end += jump
                continue
            first = end - length
            for pattern, items in self.buckets[last].get(tuple(words[first : first + block]), ()):
                if tuple(words[first:end]) == pattern:
                    found.append((first, end, items))
            end += 1
        return found


def search_tables(items: list[tuple[str | None, str | None]], window: int = WINDOW) -> list[EqualLengthPatterns]:
    """Tables for the windows of ``(item id, text)`` pairs, one for each pattern length."""
    by_length: dict[int, dict[tuple[bytes, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = item_words(text)
        length = min(window, len(words))
        for first in range(len(words) - length + 1 if words else 0):
            by_length[length][tuple(words[first : first + length])].update([item] if item is not None else [])
    return [EqualLengthPatterns(n, {p: sorted(ids) for p, ids in found.items()}) for n, found in sorted(by_length.items())]


def benchmark_spans(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", name: str = "leaks", window: int = WINDOW, max_benchmark_chars: int = 200_000_000
) -> DataFrame:
    """``docs`` plus a struct column ``name``: ``n_words`` and ``spans``, where benchmark windows occur.

    A span holds word positions ``[first, end)`` and the ids, as strings, of the items whose window it is.
    Documents are searched whole and never shuffled. The benchmark, a fixed
    test set, goes to every task; one of over ``max_benchmark_chars`` raises an
    error, so pass it in parts then. Null or wordless texts have no words and
    no spans; so have null items. An item without an id marks words but is not named.
    """
    items = benchmark.select(F.col("item_id").cast("string"), "text")
    size = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    if size > max_benchmark_chars:
        raise ValueError(f"the benchmark has {size} characters, over the {max_benchmark_chars} allowed in one search")
    shared = docs.sparkSession.sparkContext.broadcast([tuple(row) for row in items.collect()])

    def start():
        tables = search_tables(shared.value, window)

        def search(texts: list[str | None]) -> list[dict]:
            out = []
            for text in texts:
                words = item_words(text)
                spans = [{"first": a, "end": b, "items": ids} for table in tables for a, b, ids in table.find(words)]
                out.append({"n_words": len(words), "spans": spans})
            return out

        return search

    return with_text_result(docs, text_col, name, f"struct<n_words: long, spans: {SPAN}>", start)


def contamination_report(spark: SparkSession, root: str) -> DataFrame:
    """For every document: its words, those inside benchmark windows, and a digest of the items found."""
    docs = spark.read.parquet(raw_path(root, "documents")).select("doc_id", "text")
    found = benchmark_spans(docs, spark.read.parquet(raw_path(root, "benchmark"))).drop("text")
    # Words hit: spans in order of their starts, each adding what lies beyond the words already counted.
    hit = F.expr(
        "aggregate(array_sort(transform(leaks.spans, s -> struct(s.first, s.end))), struct(0 AS upto, 0L AS n),"
        " (a, s) -> struct(greatest(s.end, a.upto) AS upto, a.n + greatest(s.end - greatest(s.first, a.upto), 0) AS n), a -> a.n)"
    )
    items = F.array_sort(F.array_distinct(F.flatten("leaks.spans.items")))
    return found.select("doc_id", "leaks.n_words", hit.alias("n_hit"), items.alias("items")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``text`` holds no benchmark window."""
    name = fresh_name(docs, "leaks")
    return benchmark_spans(docs, benchmark, name=name).filter(F.size(f"{name}.spans") == 0).drop(name)
