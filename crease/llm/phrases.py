"""Mine collocations: phrases whose words stand together far more often than apart.

Phrases of up to three words are counted exactly. A phrase is frequent only if
all two-word phrases in it are, so a first pass counts hashes of word pairs and
the second leaves out what cannot be frequent before anything is shuffled.

The counts then are streams, one for each phrase length. Ordered by their
phrases' first words, two streams are merged in step to find how often each phrase's
beginning occurs; ordered by last words, how often its end does. The same merges
tell each phrase how often its longer forms occur. No merge needs a hash table.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.llm.key_filter import key_filter
from crease.llm.texts import stored
from crease.llm.words import LOWER, MIX, WordHashes, mixed
from crease.sources.tables import raw_path

LONGEST = 3
LEAST_COUNT = 10
TOP = 2000
SCORE_UNIT = 1_000_000
EXTENDED_PERCENT = 50

BREAK = b"."
LOWER_AND_BREAKS = bytes(BREAK[0] if chr(c) in ".,;:!?\n\x0b\x0c\r" else c for c in LOWER)
CHUNK_CHARS = 1_000_000
HELD_PHRASES = 400_000


def tokens(texts: Iterable[str | None]) -> list[bytes]:
    """Words of all texts in a row, lower-cased (A-Z), with ``BREAK`` where a phrase cannot go on."""
    raw = b".".join((t or "").encode().translate(LOWER_AND_BREAKS) for t in texts) + BREAK
    return raw.replace(BREAK, b" . ").split()


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """Each language of a task's texts (columns text and language) with its tokens, a few million characters at a time."""
    held, size = defaultdict(list), 0
    for batch in batches:
        for text, lang in zip(*batch.columns):
            held[lang.as_py()].append(text.as_py())
            size += len(held[lang.as_py()][-1] or "")
            if size > CHUNK_CHARS:
                yield from ((lang, tokens(texts)) for lang, texts in held.items())
                held, size = defaultdict(list), 0
    yield from ((lang, tokens(texts)) for lang, texts in held.items())


def pair_keys(lang: str, words: list[bytes], hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit key for every word and the next one in a language, and whether the two are a phrase."""
    found = hashes.of(words)
    inside = found != np.uint64(hashes[BREAK])
    keys = mixed(mixed(found[:-1] * MIX + np.uint64(xxhash.xxh3_64_intdigest(lang))) * MIX + found[1:])
    return keys, inside[:-1] & inside[1:]


def frequent_pairs(texts: DataFrame, least: int) -> DataFrame:
    """Keys (``key``) of two-word phrases that may occur ``least`` times or more; tasks add up before the shuffle."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, held = WordHashes(), []

        def summed() -> pa.RecordBatch:
            keys, n = np.unique(np.concatenate(held or [np.zeros(0, np.uint64)]), return_counts=True)
            held.clear()
            return pa.RecordBatch.from_pydict({"key": keys.view(np.int64), "n": n})

        for lang, words in chunks(batches):
            keys, inside = pair_keys(lang, words, hashes)
            held.append(keys[inside])
            if sum(map(len, held)) > 4_000_000:
                yield summed()
        yield summed()

    return texts.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).filter(F.col("n") >= least).select("key")


def phrase_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = LEAST_COUNT, longest: int = LONGEST) -> DataFrame:
    """Exact counts of all words and phrases that occur ``least`` times or more in a language: ``lang``, ``phrase``, ``words``, ``n``.

    The phrase of no words has the number of all word occurrences, whatever it is. A null language is ``und``.
    """
    texts = docs.select(F.col(text_col).alias("text"), F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"))
    shared = docs.sparkSession.sparkContext.broadcast(key_filter(stored(frequent_pairs(texts, least), "frequent-pairs"), "key"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, seen = WordHashes(), {}

        def taken(lang: str, size: int) -> pa.RecordBatch:
            counter = seen.pop((lang, size))
            found = pa.array(counter, pa.binary()).cast(pa.string()), pa.repeat(pa.scalar(size, pa.int32()), len(counter)), pa.array(counter.values(), pa.int64())
            return pa.RecordBatch.from_arrays([pa.repeat(lang, len(counter)), *found], names=["lang", "phrase", "words", "n"])

        for lang, words in chunks(batches):
            keys, inside = pair_keys(lang, words, hashes)
            goes_on = inside & shared.value.passes(keys)
            single = seen.setdefault((lang, 1), Counter())
            single.update(words)
            n_breaks = single.pop(BREAK)
            seen.setdefault((lang, 0), Counter())[b""] += len(words) - n_breaks
            starts = goes_on
            for size in range(2, longest + 1):
                at = np.flatnonzero(starts).tolist()
                seen.setdefault((lang, size), Counter()).update(b" ".join(words[k : k + size]) for k in at)
                starts = starts[:-1] & goes_on[size - 1 :]
            while sum(map(len, seen.values())) > HELD_PHRASES:  # the fullest counts, those of long phrases, repeat least
                yield taken(*max(seen, key=lambda of: len(seen[of])))
        for of in list(seen):
            yield taken(*of)

    found = texts.mapInArrow(count, "lang string, phrase string, words int, n long")
    return found.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).filter((F.col("n") >= least) | (F.col("words") == 0))


def cut_scores(whole: Column, lefts: Column, rights: Column) -> Column:
    """For every cut of a phrase: ``score`` (``SCORE_UNIT * whole * whole / (left * right)``, floored), its place ``k`` and both counts.

    Products may pass 64 bits, so they are decimals without a fraction.
    """
    wide = lambda n: n.cast("decimal(20,0)")
    top = F.lit(SCORE_UNIT) * wide(whole) * wide(whole)
    return F.transform(F.arrays_zip(lefts.alias("l"), rights.alias("r")), lambda cut, k: F.struct(
        F.call_function("div", top, wide(cut["l"]) * wide(cut["r"])).alias("score"), k.alias("k"), cut["l"].alias("l"), cut["r"].alias("r")))


def scored_phrases(counts: DataFrame, longest: int = LONGEST, extended_percent: int = EXTENDED_PERCENT) -> DataFrame:
    """Phrases of two words or more with their counts and score: ``lang``, ``phrase``, ``a``, ``l``, ``r``, ``score``.

    Of all cuts of a phrase in two, the one with the lowest score counts, the
    earliest if equal. A phrase goes if ``extended_percent`` or more of its
    occurrences are within one longer phrase.
    """
    none = F.array().cast("array<long>")
    streams = [counts.filter("words = 1").select("lang", "phrase", F.col("n").alias("a"), none.alias("lefts"), none.alias("rights"))]
    for size in range(2, longest + 1):
        phrases = counts.filter(F.col("words") == size).select(
            "lang", "phrase", F.col("n").alias("a"), F.expr("left(phrase, length(phrase) - length(substring_index(phrase, ' ', -1)) - 1)").alias("beginning"),
            F.expr("substring(phrase, length(substring_index(phrase, ' ', 1)) + 2)").alias("end"))
        # A phrase one word shorter brings the counts of its own beginnings and ends along.
        begun = streams[-1].select("lang", F.col("phrase").alias("beginning"), F.array_append("lefts", F.col("a")).alias("lefts"))
        ended = streams[-1].select("lang", F.col("phrase").alias("end"), F.array_prepend("rights", F.col("a")).alias("rights"))
        merged = phrases.join(begun.hint("merge"), ["lang", "beginning"]).join(ended.hint("merge"), ["lang", "end"])
        streams.append(stored(merged, f"phrases-of-{size}"))
    kept = []
    for phrases, longer in zip(streams[1:], [*streams[2:], None]):
        for side in ("beginning", "end") if longer else ():
            forms = longer.select(F.col("lang").alias("of"), F.col(side).alias("part"), F.col("a").alias("extended"))
            within = (F.col("lang") == F.col("of")) & (F.col("phrase") == F.col("part")) & (100 * F.col("extended") >= extended_percent * F.col("a"))
            phrases = phrases.join(forms.hint("merge"), within, "left_anti")
        kept.append(phrases.select("lang", "phrase", "a", F.array_min(cut_scores(F.col("a"), F.col("lefts"), F.col("rights"))).alias("cut")))
    return reduce(DataFrame.unionAll, kept).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def top_phrases(docs: DataFrame, top: int = TOP, text_col: str = "text", lang_col: str = "lang", least: int = LEAST_COUNT) -> DataFrame:
    """Each language's ``top`` collocations by score, then count, then phrase, with their ``rank`` and the language's number of words ``n``."""
    counts = stored(phrase_counts(docs, text_col, lang_col, least), "phrase-counts")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored_phrases(counts).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    words = counts.filter("words = 0").select("lang", "n")
    return ranked.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def corpus_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The strongest collocations of every language in the corpus."""
    return top_phrases(spark.read.parquet(raw_path(root, "documents")))
