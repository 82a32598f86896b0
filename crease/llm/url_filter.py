"""Allow or block URLs: a policy of host and path rules, then a language-model ratio for the rest.

Two smoothed variable-order Markov models over characters are fitted to the
URLs that the policy allows and blocks. The rest are judged by the difference
of the two log-likelihoods a character, against a threshold calibrated so that
few allowed URLs would fall below it.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.texts import fresh_name, with_text_result
from crease.sources.tables import raw_path

# Host and path prefixes with their verdicts; a rule covers its host's subdomains too.
POLICY = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

# The models' alphabet: letters, "0" for any digit, "." "/" "-" "_" and "?" for all else; 0 pads the start.
ALPHABET = "abcdefghijklmnopqrstuvwxyz0./-_"
SYMBOLS = len(ALPHABET) + 1
ORDER = 4
# Weights are whole numbers of this fraction, so their sums do not depend on the order of tasks.
WEIGHT_UNIT = 1 / 1024
OTHER = ALPHABET.index("_") + 1
_CODES = np.array(
    [OTHER if chr(c) not in ALPHABET else ALPHABET.index(chr(c)) + 1 for c in range(128)] + [OTHER] * 128, np.int64
)
_CODES[48:58] = ALPHABET.index("0") + 1


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lowered) and path of a URL; both empty where it is null or has no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda k: F.coalesce(F.regexp_extract(url, pattern, k), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def covers(host: Column, domain: str) -> Column:
    """Whether ``host`` is ``domain`` or one of its subdomains."""
    return (host == domain) | host.endswith(f".{domain}")


def longest_rule(host: Column, path: Column, policy: dict[str, str]) -> Column:
    """The longest rule of ``policy`` that covers host and path, else null."""
    fits = []
    for rule in sorted(policy, key=lambda r: (-len(r), r)):
        domain, slash, rest = rule.partition("/")
        fits.append(F.when(covers(host, domain) & path.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*fits) if fits else F.lit(None).cast("string")


def own_host(host: Column, policy: dict[str, str]) -> Column:
    """``host`` without the labels at its end that rules name: ``casino.`` for casino.com and casino.example.org.

    A label counts at its place from the end, whatever stands beside it, so a rule for example.net covers the example of example.org.
    """
    places: dict[int, set[str]] = {}
    for rule in policy:
        for place, label in enumerate(reversed(rule.partition("/")[0].split("."))):
            places.setdefault(place, set()).add(re.escape(label))
    named = ""
    for place in sorted(places, reverse=True):
        labels = f"(?:{'|'.join(sorted(places[place]))})"
        named = rf"(?:{named}{labels}\.)?" if place else named + labels
    return F.regexp_replace(host, rf"(?:^|(?<=\.)){named}\z", "")


def own_path(host: Column, path: Column, policy: dict[str, str]) -> Column:
    """``path`` without the segments at its start that a rule names, or that decide whether a rule for ``host`` holds.

    Where a rule allows only /en/, any other first segment means "not allowed" and says as much about the policy as /en/ does.
    """
    rules = sorted((len(rest.strip("/").split("/")), domain, rest.rstrip("/")) for domain, _, rest in (r.partition("/") for r in policy) if rest)
    named = "|".join(re.escape(f"/{rest}") for _, _, rest in reversed(rules))
    own = F.regexp_replace(path, rf"^(?:{named})(?=/|\z)", "")
    for depth, domain, _ in rules:
        own = F.when(covers(host, domain), F.regexp_replace(path, rf"^(?:/[^/]*){{1,{depth}}}", "")).otherwise(own)
    return own


def model_text(host: Column, path: Column, policy: dict[str, str]) -> Column:
    """What the models read: host and path without the parts that the policy speaks of.

    Models that saw those would only repeat the policy, not learn what blocked sites look like.
    A run of digits reads as one 0.
    """
    return F.regexp_replace(F.concat(own_host(host, policy), own_path(host, path, policy)), "[0-9]+", "0")


def grams(text: str | None) -> np.ndarray:
    """Codes of the ``ORDER``-character windows that end at each character, padded at the start."""
    codes = np.concatenate([np.zeros(ORDER - 1, np.int64), _CODES[np.frombuffer((text or "").encode(), np.uint8)]])
    n = len(codes) - ORDER + 1
    total = np.zeros(n, np.int64)
    for k in range(ORDER):
        total = total * SYMBOLS + codes[k : k + n]
    return total


def log_probabilities(counts: np.ndarray) -> np.ndarray:
    """log P(last character | those before it) for every window, from window counts.

    Witten-Bell smoothing: a context that was followed by many different
    characters leans more on the next shorter context, down to a uniform start.
    """
    levels = [counts.reshape([SYMBOLS] * ORDER).astype(float)]
    for _ in range(ORDER - 1):
        levels.append(levels[-1].sum(axis=0))
    probability = np.full(SYMBOLS, 1.0 / SYMBOLS)
    for level in reversed(levels):
        seen = level.sum(axis=-1, keepdims=True)
        kinds = np.maximum((level > 0).sum(axis=-1, keepdims=True), 1)
        probability = (level + kinds * probability) / (seen + kinds)
    return np.log(probability).ravel().astype(np.float32)


def gram_counts(labelled: DataFrame) -> pd.DataFrame:
    """Weighted counts ``n`` of every character window by ``verdict`` and ``fold``, over all labelled rows (columns ``text``, ``weight``).

    Tasks count first and Spark sums. At most ``32 ** ORDER`` windows a verdict
    and fold can exist, which bounds what is gathered whatever the input.
    """
    def count(batches):
        kept: dict[tuple, np.ndarray] = {}
        for batch in batches:
            for key, rows in batch.groupby(["verdict", "fold"]):
                total = kept.setdefault(key, np.zeros(SYMBOLS**ORDER, np.int64))
                found = [grams(t) for t in rows["text"]]
                np.add.at(total, np.concatenate(found), np.repeat(rows["weight"].to_numpy(), [len(f) for f in found]))
        for (verdict, fold), total in kept.items():
            gram = np.flatnonzero(total)
            yield pd.DataFrame({"verdict": verdict, "fold": fold, "gram": gram, "n": total[gram]})

    counted = labelled.select("verdict", "fold", "text", "weight").mapInPandas(count, "verdict string, fold long, gram long, n long")
    return counted.groupBy("verdict", "fold", "gram").agg(F.sum("n").alias("n")).toPandas()


def ratio_table(counts: pd.DataFrame) -> np.ndarray:
    """Log-likelihood differences (allow minus block) for every character window."""
    logs = []
    for verdict in ("allow", "block"):
        part = counts[counts["verdict"] == verdict]
        logs.append(log_probabilities(np.bincount(part["gram"].astype(np.int64), part["n"] * WEIGHT_UNIT, SYMBOLS**ORDER)))
    return logs[0] - logs[1]


def with_ratio(df: DataFrame, ratio: np.ndarray, text_col: str = "text", name: str = "ratio") -> DataFrame:
    """``df`` plus the mean log-likelihood difference a character; 0 for an empty or null text."""
    shared = df.sparkSession.sparkContext.broadcast(ratio)

    def start():
        table = shared.value
        return lambda texts: [float(table[grams(t)].mean()) if t else 0.0 for t in texts]

    return with_text_result(df, text_col, name, "double", start)


def site_name(host: Column, policy: dict[str, str]) -> Column:
    """The label that all hosts of a site share, whatever their subdomain prefix."""
    return F.regexp_extract(own_host(host, policy), r"([^.]*)\.?\z", 1)


def weighted_patterns(labelled: DataFrame) -> DataFrame:
    """Distinct texts of ``labelled`` (``verdict``, ``site``, ``fold``, ``text``) with the ``weight`` of all URLs that read so.

    A site's URLs weigh the square root of their number together. So every URL
    adds to what is learnt, but a site with many pages does not teach the models its own name.
    """
    patterns = labelled.groupBy("verdict", "site", "fold", "text").agg(F.count("*").alias("n"))
    sites = patterns.groupBy("verdict", "site").agg(F.sum("n").alias("of_site"))
    weight = F.greatest(F.round(F.col("n") / F.sqrt("of_site") / WEIGHT_UNIT), F.lit(1)).cast("long")
    return patterns.join(sites, ["verdict", "site"]).withColumn("weight", weight)


def judge_urls(pages: DataFrame, policy: dict[str, str] = POLICY, false_block_rate: float = 0.001, url_col: str = "url", folds: int = 4) -> DataFrame:
    """``pages`` plus a struct ``judged``: host, path, rule, ratio and verdict.

    The threshold is set on sites that the models have not seen: each fold of
    sites is scored by models fitted to the other folds, and at most
    ``false_block_rate`` of the allowed URLs lie below it. It is never above 0,
    so a URL without evidence (empty, null) is allowed. Without both allowed and blocked
    examples nothing is learnt and the rest is allowed.
    """
    host, path = host_and_path(F.col(url_col))
    parts = pages.withColumn("judged", F.struct(host.alias("host"), path.alias("path")))
    rule = longest_rule(F.col("judged.host"), F.col("judged.path"), policy)
    text = model_text(F.col("judged.host"), F.col("judged.path"), policy)
    parts = parts.withColumn("judged", F.struct("judged.*", rule.alias("rule"), text.alias("text")))
    by_rule = F.coalesce(*(F.when(F.col("judged.rule") == r, F.lit(v)) for r, v in policy.items()), F.lit(None).cast("string"))
    labelled = parts.select("judged.text", by_rule.alias("verdict"), site_name(F.col("judged.host"), policy).alias("site"))
    labelled = labelled.withColumn("fold", F.pmod(F.xxhash64("site"), F.lit(folds)))
    counts = gram_counts(weighted_patterns(labelled.filter("verdict IS NOT NULL")))
    ratio = ratio_table(counts)
    unseen = None
    for fold in range(folds):
        allowed = labelled.filter((F.col("verdict") == "allow") & (F.col("fold") == fold))
        scored = with_ratio(allowed, ratio_table(counts[counts["fold"] != fold]))
        unseen = scored if unseen is None else unseen.unionAll(scored)
    threshold = min(unseen.agg(F.percentile_approx("ratio", false_block_rate, 10_000)).first()[0] or 0.0, 0.0)
    read = fresh_name(parts, "read")
    scored = with_ratio(parts.withColumn(read, F.col("judged.text")), ratio, read, f"{read}_ratio")
    ratio_col = F.col(f"{read}_ratio")
    verdict = F.coalesce(by_rule, F.when(ratio_col < threshold, "block").otherwise("allow"))
    judged = F.struct("judged.host", "judged.path", "judged.rule", ratio_col.alias("ratio"), verdict.alias("verdict"))
    return scored.select(*pages.columns, judged.alias("judged"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, covering rule and verdict for every page's URL."""
    pages = spark.read.parquet(raw_path(root, "pages")).select("page_id", "url")
    return judge_urls(pages).select("page_id", "judged.*")
