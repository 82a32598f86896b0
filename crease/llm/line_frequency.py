"""Drop boilerplate lines: those that an unusual share of a host's pages contain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.texts import fresh_name, stored
from crease.llm.words import WHITE_SPACE
from crease.sources.tables import raw_path

MAX_RATIO = 0.1


def line_keys(text: Column) -> Column:
    """A 64-bit key for every ``\\n``-split line, without white space at its ends; null for a blank line."""
    trimmed = lambda line: F.btrim(line, F.lit(WHITE_SPACE.decode()))
    return F.transform(F.split(text, "\n", -1), lambda line: F.when(F.length(trimmed(line)) > 0, F.xxhash64(trimmed(line))))


def boilerplate_lines(docs: DataFrame, host_col: str = "source", text_col: str = "text", max_ratio: float = MAX_RATIO) -> DataFrame:
    """One row per host with such lines: their keys as an array ``boilerplate``.

    A line counts once a page. It is boilerplate where a page that contains it
    shares it with over ``max_ratio`` of the host's other pages. So a line on all
    pages always is, from two pages up, one on a single page never is, and a host's
    array holds at most 1 / ``max_ratio`` times the lines of an average page.
    Equal texts are one page: copies of a page do not make its lines boilerplate.
    A null host is a host of its own; null and empty texts are pages without lines.
    """
    text = F.col(text_col)
    pages = docs.select(F.col(host_col).alias("host"), F.xxhash64(text).alias("page"), F.hash(text).alias("page_2"), F.array_distinct(line_keys(text)).alias("keys"))
    pages = pages.dropDuplicates(["host", "page", "page_2"])
    # The null key stands for the page itself: one aggregation counts pages and lines.
    keys = F.concat(F.array(F.lit(None).cast("long")), F.filter(F.coalesce("keys", F.array().cast("array<long>")), lambda k: k.isNotNull()))
    counts = pages.select("host", F.explode(keys).alias("key")).groupBy("host", "key").agg(F.count("*").alias("n"))
    counts = stored(counts.filter((F.col("n") > 1) | F.col("key").isNull()), "line-counts")
    totals = counts.filter("key IS NULL").select(F.col("host").alias("of"), F.col("n").alias("n_pages"))
    often = counts.filter("key IS NOT NULL").join(totals, F.col("host").eqNullSafe(F.col("of")))
    return often.filter(F.col("n") - 1 > max_ratio * (F.col("n_pages") - 1)).groupBy("host").agg(F.collect_set("key").alias("boilerplate"))


def drop_boilerplate(docs: DataFrame, host_col: str = "source", text_col: str = "text", name: str = "n_dropped", **limits) -> DataFrame:
    """``docs`` with boilerplate lines taken out of their texts, plus how many went (``name``).

    Other lines keep their text and order; every row stays, even if its text becomes empty. A null text stays null.
    """
    lines, keys, often, of = (fresh_name(docs, n) for n in ("_lines", "_keys", "_often", "_of"))
    hosts = stored(boilerplate_lines(docs, host_col, text_col, **limits), "boilerplate").select(F.col("host").alias(of), F.col("boilerplate").alias(often))
    joined = docs.join(hosts, F.col(host_col).eqNullSafe(F.col(of)), "left")
    is_kept = lambda pair: pair["key"].isNull() | ~F.coalesce(F.array_contains(F.col(often), pair["key"]), F.lit(False))
    pairs = F.arrays_zip(F.split(F.col(text_col), "\n", -1).alias("line"), line_keys(F.col(text_col)).alias("key"))
    split = joined.withColumn(keys, pairs).withColumn(lines, F.filter(keys, is_kept))
    dropped = F.when(F.col(text_col).isNull(), 0).otherwise(F.size(keys) - F.size(lines)).cast("long")
    text = F.when(F.col(often).isNull(), F.col(text_col)).otherwise(F.array_join(F.col(f"{lines}.line"), "\n"))
    return split.select(*(text.alias(c) if c == text_col else F.col(c) for c in docs.columns), dropped.alias(name))


def corpus_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that are boilerplate in its source, and how many lines went."""
    docs = spark.read.parquet(raw_path(root, "documents")).select("doc_id", "source", "text")
    return drop_boilerplate(docs)
