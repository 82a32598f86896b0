"""Identify languages by comparing ranked n-gram profiles.

A language's profile ranks its most frequent character n-grams. A document's
own ranking is compared to each profile by out-of-place distance: every
n-gram costs the number of places by which its ranks differ, or the whole
profile's length where the profile lacks it. The nearest language wins.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.llm.texts import with_text_result
from crease.sources.tables import raw_path

PROFILE = 400
LONGEST = 3
UNKNOWN = "und"
_CODE_BITS = 21
_ALL = (1 << _CODE_BITS) - 1


def ranked_ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Codes of a text's distinct n-grams of 1 to 3 characters and their counts.

    Case is folded. Letters and the marks between them form words; a word's start and end
    count as a character of their own (0), and no n-gram spans two words.
    """
    chars = np.frombuffer((text or "").lower().encode("utf-32-le", "ignore"), np.uint32).astype(np.int64)
    if not len(chars):
        return chars, chars
    ascii_letter = (chars >= 97) & (chars <= 122)
    chars = np.where(ascii_letter | (chars > 191) & (chars != 215) & (chars != 247), chars, 0)
    chars = np.concatenate([[0], chars, [0]])
    chars = chars[np.r_[True, (chars[1:] != 0) | (chars[:-1] != 0)]]
    two = (chars[:-1] << _CODE_BITS) | chars[1:]
    three = (two[:-1] << _CODE_BITS) | chars[2:]
    found = np.concatenate([chars[chars != 0], two, three[(chars[1:-1] != 0)]])
    found.sort()
    first = np.flatnonzero(np.r_[True, found[1:] != found[:-1]]) if len(found) else found
    return found[first], np.diff(np.r_[first, len(found)])


def top(codes: np.ndarray, counts: np.ndarray, size: int = PROFILE) -> np.ndarray:
    """The ``size`` most frequent n-grams, most frequent first; ties by code."""
    return codes[np.lexsort((codes, -counts))[:size]]


def profiles(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", size: int = PROFILE, max_languages: int = 10_000) -> dict[str, np.ndarray]:
    """Each language's ranked profile, from the n-gram counts of all its documents.

    Tasks count, Spark sums and ranks; ``size`` n-grams a language arrive here. Rows without a language are not used.
    """
    def count(batches):
        kept: dict[str, list] = {}
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                parts = kept.setdefault(lang, [])
                for first in range(0, len(texts), 64):
                    parts.append(ranked_ngrams("\n".join(t for t in texts[first : first + 64] if t)))
                kept[lang] = [_summed(parts)]
        for lang, [(codes, counts)] in kept.items():
            yield pd.DataFrame({"lang": lang, "ngram": codes, "n": counts})

    rows = labelled.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")).filter("lang IS NOT NULL AND text IS NOT NULL")
    sums = rows.mapInPandas(count, "lang string, ngram long, n long").groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
    best = most_frequent(sums, size).groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("place", "ngram"))).alias("ranked"))
    found = best.select("lang", F.col("ranked.ngram").alias("ngrams")).limit(max_languages + 1).collect()
    if len(found) > max_languages:
        raise ValueError(f"more than {max_languages} languages")
    return {row["lang"]: np.array(row["ngrams"], np.int64) for row in sorted(found)}


def most_frequent(sums: DataFrame, size: int) -> DataFrame:
    """The ``size`` most frequent n-grams of each language with their ``place`` from 1; ties by code.

    Spark keeps only each task's first ones before it brings a language together.
    """
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "ngram"))
    return sums.withColumn("place", place).filter(F.col("place") <= size)


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    codes, counts = (np.concatenate(p).astype(np.int64) for p in zip(*parts))
    distinct, where = np.unique(codes, return_inverse=True)
    return distinct, np.bincount(where, counts, len(distinct)).astype(np.int64)


class Ranks:
    """Ranks of n-grams in every language's profile."""

    def __init__(self, profiles: dict[str, np.ndarray], size: int = PROFILE):
        self.langs, self.size = sorted(profiles), size
        self.known = np.unique(np.concatenate([*profiles.values(), [np.int64(-1)]]))
        self.ranks = np.full((len(self.langs), len(self.known) + 1), -1, np.int64)
        for k, lang in enumerate(self.langs):
            self.ranks[k, np.searchsorted(self.known, profiles[lang])] = np.arange(len(profiles[lang]))

    def nearest(self, text: str | None) -> tuple[str, float]:
        """The nearest language and how clearly it wins: 0 for a tie, 1 where only it shares n-grams."""
        if not self.langs or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        mine = top(*ranked_ngrams(text), self.size)
        if not len(mine):
            return UNKNOWN, 0.0
        at = np.searchsorted(self.known, mine)
        at[at == len(self.known)] = 0
        at[self.known[at] != mine] = len(self.known)
        theirs = self.ranks[:, at]
        far = np.where(theirs < 0, self.size, np.abs(theirs - np.arange(len(mine)))).sum(axis=1)
        order = np.argsort(far, kind="stable")
        if len(order) == 1:
            return self.langs[0], 1.0 - float(far[0]) / (self.size * len(mine))
        best, second = float(far[order[0]]), float(far[order[1]])
        return self.langs[order[0]], (second - best) / second if second else 0.0


def with_language(docs: DataFrame, profiles: dict[str, np.ndarray], text_col: str = "text", name: str = "language") -> DataFrame:
    """``docs`` plus a struct column ``name``: ``lang`` and ``score`` (0 to 1). Null texts and texts without letters are ``und``."""
    shared = docs.sparkSession.sparkContext.broadcast(profiles)

    def start():
        ranks = Ranks(shared.value)
        return lambda texts: [dict(zip(("lang", "score"), ranks.nearest(t))) for t in texts]

    return with_text_result(docs, text_col, name, "struct<lang: string, score: double>", start)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learnt from four fifths of them; the rest is held out."""
    docs = spark.read.parquet(raw_path(root, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    learnt = profiles(docs.filter(~held_out))
    found = with_language(docs.select("doc_id", held_out.alias("held_out"), "text"), learnt)
    return found.select("doc_id", "held_out", F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"))
