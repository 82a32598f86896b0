"""Quality rules judged together with the host (source) that a document comes from.

A single document's rule failures are weak evidence: a list page trips a
symbol rule, a poem a repetition rule. So failures are counted by host, each
host's failure rate is shrunk towards the rate of all hosts by a beta prior
fitted to the hosts themselves, and the host's verdict is joined back to its
documents: a trusted host's documents may fail one soft rule, an ordinary
host's none, and a rejected host's documents all go.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.texts import fresh_name, stored, with_text_result
from crease.llm.words import WHITE_SPACE
from crease.sources.tables import raw_path

MEASURES = "n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, n_repeat_words: long, n_capitals: long"
SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(65, 91))
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def measure(text: str | None) -> tuple[int, ...]:
    """Words, their code points, symbols, repeated lines, words in repeated three-word windows and capitals A-Z."""
    raw = (text or "").encode()
    words = raw.split()
    chars = len(text or "") - (len(raw) - len(raw.translate(None, WHITE_SPACE)))
    lines = [line for line in raw.split(b"\n") if line.strip()]
    repeated = 0
    if len(words) > 3:
        windows = list(zip(words, words[1:], words[2:]))
        seen = Counter(windows)
        if len(seen) < len(windows):
            twice = np.fromiter(map(seen.__getitem__, windows), np.int64, len(windows)) > 1
            covered = np.zeros(len(words), bool)
            for k in range(3):
                covered[k : k + len(twice)] |= twice
            repeated = int(covered.sum())
    symbols, capitals = (len(raw) - len(raw.translate(None, those)) for those in (SYMBOLS, CAPITALS))
    return len(words), chars, symbols, len(lines) - len(set(lines)), repeated, capitals


def rule_failures(docs: DataFrame, text_col: str = "text", name: str = "rules") -> DataFrame:
    """``docs`` plus a struct column ``name``: the measures, ``base_failed`` and ``strikes``, the soft rules failed.

    Base rules: fewer than 50 words, or more than half of the words in
    repeated three-word windows. Soft rules: symbols over 5% or capitals over 30% of the word
    characters, over three repeated lines in ten words, words of under 2 or over 15 characters on
    average. A null text counts as empty and fails the base rules. Repeated rows stay.
    """
    found = fresh_name(docs, "found")
    measured = with_text_result(docs, text_col, found, f"struct<{MEASURES}>", lambda: lambda texts: [measure(t) for t in texts])
    at = {n: F.col(f"{found}.{n}") for n in (part.split(":")[0] for part in MEASURES.split(", "))}
    base = (at["n_words"] < MIN_WORDS) | (100 * at["n_repeat_words"] > MAX_REPEAT_PERCENT * at["n_words"])
    length = at["word_chars"] / F.greatest(at["n_words"], F.lit(1))
    soft = [
        100 * at["n_symbols"] > 5 * at["word_chars"],
        100 * at["n_capitals"] > 30 * at["word_chars"],
        10 * at["n_dup_lines"] > 3 * at["n_words"],
        (length < 2) | (length > 15),
    ]
    strikes = sum(rule.cast("int") for rule in soft)
    both = F.struct(*(column.alias(n) for n, column in at.items()), base.alias("base_failed"), strikes.alias("strikes"))
    return measured.select(*docs.columns, both.alias(name))


def host_verdicts(failures: DataFrame, host_col: str = "source", trusted_rate: float = 0.05, rejected_rate: float = 0.9) -> DataFrame:
    """One row per host: documents, failures, shrunk failure rate and ``strikes_allowed``.

    A document counts as failed when it breaks any rule. The beta prior has
    the mean and variance of the hosts' own failure rates (method of moments,
    hosts weighted by their documents, the variance less what sampling alone explains), so a host of few
    documents is judged much like the average host. A host with a rate of up
    to ``trusted_rate`` may have one strike a document, others none; -1 rejects
    a host over ``rejected_rate``. A null host is a host of its own.
    """
    failed = F.col("rules.base_failed") | (F.col("rules.strikes") > 0)
    hosts = failures.groupBy(F.col(host_col).alias("host")).agg(F.count("*").alias("n_docs"), F.sum(failed.cast("long")).alias("n_failed"))
    n = F.col("n_docs")
    moments = hosts.agg(
        F.sum(n).alias("n"), F.count("*").alias("hosts"), (F.sum("n_failed") / F.sum(n)).alias("mean"),
        F.sum(F.col("n_failed") * F.col("n_failed") / n).alias("squares"), F.sum(n * n / F.lit(1.0)).alias("sizes"),
    )
    # How alike two documents of a host are, beyond what sampling explains; every host counts by its documents.
    unit = F.greatest(F.col("mean") * (1 - F.col("mean")), F.lit(1e-12))
    sampling = F.col("hosts") - 1
    alike = ((F.col("squares") - n * F.col("mean") ** 2) / unit - sampling) / F.greatest(n - F.col("sizes") / n - sampling, F.lit(1e-9))
    prior = moments.withColumnRenamed("n", "n_docs").select("mean", (1 / F.greatest(F.least(alike, F.lit(1.0)), F.lit(1e-9)) - 1).alias("weight"))
    shrunk = (F.col("n_failed") + F.col("mean") * F.col("weight")) / (F.col("n_docs") + F.col("weight"))
    allowed = F.when(shrunk <= trusted_rate, 1).when(shrunk <= rejected_rate, 0).otherwise(-1)
    # The prior is a single row: this join only adds two numbers to each host.
    return hosts.join(F.broadcast(prior)).select("host", "n_docs", "n_failed", shrunk.alias("host_rate"), allowed.alias("strikes_allowed"))


def judge(failures: DataFrame, hosts: DataFrame, host_col: str = "source") -> DataFrame:
    """Join host verdicts back to documents: ``failures`` plus a struct column ``verdict`` (``host_rate``, ``kept``)."""
    kept = ~F.col("rules.base_failed") & (F.col("rules.strikes") <= F.col("_host.strikes_allowed"))
    verdicts = hosts.select(F.struct("*").alias("_host"))
    return failures.join(verdicts, F.col(host_col).eqNullSafe(F.col("_host.host")), "left").select(
        *failures.columns, F.struct(F.col("_host.host_rate").alias("host_rate"), kept.alias("kept")).alias("verdict")
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures, base rules and the final verdict for every document."""
    docs = spark.read.parquet(raw_path(root, "documents")).select("doc_id", "source", "text")
    failures = stored(rule_failures(docs).drop("text"), "rule-failures")
    return judge(failures, host_verdicts(failures)).select(
        "doc_id", "rules.n_words", "rules.word_chars", "rules.n_symbols", "rules.n_dup_lines", "rules.n_repeat_words",
        "rules.base_failed", "verdict.kept", "source", "rules.strikes", "verdict.host_rate",
    )


def keep_quality(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (with ``text`` and ``source``) that the rules and their hosts' verdicts keep.

    The rules run twice, once to count by host and once to filter, so no text is shuffled.
    """
    packed = docs.select(F.struct("*").alias("row"), "text", "source")
    hosts = stored(host_verdicts(rule_failures(docs.select("text", "source")).drop("text")), "host-verdicts")
    return judge(rule_failures(packed), hosts).filter("verdict.kept").select("row.*")
