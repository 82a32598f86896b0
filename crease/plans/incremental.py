"""Incremental maintenance of the silver ball table and the batting scorecard.

Landed ball rows are consumed in batches of increasing ``loaded_at``. Each
batch is written once, into a folder of its own, and counts from the moment
a progress row names that folder. Stored batches are never rewritten: a
stop during a write leaves a folder that nothing refers to, and the next run does that
batch again. Now and then the current rows of many batches are merged into one, so that
readers open few folders and no replaced load. All rows of a match's latest load share one ``loaded_at`` and so
lie in one batch, which readers find by taking each match's latest load.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.plans import gold, silver
from crease.sources.storage import path_exists

c = F.col

PROGRESS = "part string, number int, high_water double, folder string, merged boolean"
MERGE_AFTER = 20


def batch_bounds(raw: DataFrame, batches: int, after: float | None = None) -> list[float]:
    """Upper ``loaded_at`` bounds of about ``batches`` equal batches of the rows landed later than ``after``.

    One aggregation pass; only ``batches`` numbers reach the driver.
    """
    t = c("loaded_at").cast("double")
    fractions = [i / batches for i in range(1, batches)]
    cuts = F.percentile_approx(t, fractions, 1000) if fractions else F.array().cast("array<double>")
    new = raw if after is None else raw.where(t > after)
    row = new.agg(cuts.alias("cuts"), F.max(t).alias("top")).first()
    return [] if row["top"] is None else sorted({*(row["cuts"] or []), row["top"]})


class BatchLog:
    """Batches of named parts (``deliveries``, ``batting_scorecard``, ...) below one store folder."""

    def __init__(self, spark: SparkSession, store_root: str):
        self.spark, self.root = spark, store_root.rstrip("/")
        self.progress_path = f"{self.root}/progress"

    def entries(self, part: str) -> list:
        """Finished batches of a part in order: ``number``, ``high_water``, ``folder`` (one small row a batch)."""
        if not path_exists(self.spark, self.progress_path):
            return []
        rows = self.spark.read.schema(PROGRESS).parquet(self.progress_path).where(c("part") == part)
        return sorted(rows.collect(), key=lambda r: r["number"])

    def high_water(self, part: str) -> float | None:
        return max((r["high_water"] for r in self.entries(part)), default=None)

    def add(self, part: str, high_water: float, rows: DataFrame | None = None, merged: bool = False) -> None:
        """Write ``rows`` into a new folder and record it; without rows, record the mark alone.

        ``merged`` rows stand for all batches before them.
        """
        number, folder = len(self.entries(part)), ""
        if rows is not None:
            folder = f"{self.root}/{part}/{uuid.uuid4().hex}"
            rows.withColumn("batch", F.lit(number)).write.parquet(folder)
        self.spark.createDataFrame([(part, number, float(high_water), folder, merged)], PROGRESS).coalesce(1).write.mode(
            "append").parquet(self.progress_path)

    def folders(self, part: str) -> list[str]:
        """Folders that hold the part's rows: the last merged one and those after it."""
        entries = [r for r in self.entries(part) if r["folder"]]
        first = max((k for k, r in enumerate(entries) if r["merged"]), default=0)
        return [r["folder"] for r in entries[first:]]

    def read(self, part: str) -> DataFrame | None:
        """All rows of a part's finished batches, with the number of their batch as ``batch``."""
        folders = self.folders(part)
        return self.spark.read.parquet(*folders) if folders else None

    def merge(self, part: str, current: DataFrame) -> None:
        """Once a part has many batches, write its ``current`` rows as one that stands for them all."""
        if len(self.folders(part)) > MERGE_AFTER:
            self.add(part, self.high_water(part), current, merged=True)


def run_incremental(log: BatchLog, raw: DataFrame, batches: int = 4, on_batch=None, stop_after: int | None = None) -> None:
    """Consume the ``raw`` ball rows not yet consumed, batch by batch, into the log's part ``deliveries``.

    ``on_batch(rows, high_water)`` runs before a batch is recorded, so what it derives
    is redone with the batch after a stop. ``stop_after`` ends the run after so many batches.
    """
    low, t = log.high_water("deliveries"), c("loaded_at").cast("double")
    for upper in batch_bounds(raw, batches, low)[:stop_after]:
        rows = raw.where(t <= upper if low is None else (t > low) & (t <= upper))
        # Cast as the silver table has it: Spark would not recognise the partitioning behind a later cast.
        rows = silver.latest_delivery_rows(rows.withColumn("match_id", c("match_id").cast("int")), whole_rows=True)
        if on_batch is not None:
            on_batch(rows, upper)
        log.add("deliveries", upper, rows.withColumn("match_id", c("match_id").cast("bigint")))
        low = upper
    if low is not None:
        log.merge("deliveries", stored_deliveries(log))


def stored_deliveries(log: BatchLog) -> DataFrame:
    """The raw ball rows of each match's latest load among all finished batches.

    A load lies in one batch, which holds it without copies, so only replaced loads
    have to go. They are few and written out first: Spark then knows their size, and balls need no shuffle while it is small.
    """
    balls = log.read("deliveries").drop("batch")
    loads = balls.select("match_id", "loaded_at").distinct()
    latest = F.max("loaded_at").over(Window.partitionBy("match_id"))
    folder = f"{log.root}/replaced_loads/{uuid.uuid4().hex}"
    loads.select("match_id", "loaded_at", latest.alias("latest")).where("loaded_at < latest").drop("latest").write.parquet(folder)
    return balls.join(log.spark.read.parquet(folder), ["match_id", "loaded_at"], "left_anti").select(*balls.columns)


def deliveries_incremental_merge(spark: SparkSession, raw: DataFrame, store_root: str, **options) -> DataFrame:
    """The silver ball table kept by batch merges: one cleaned row per ball of each match's latest load."""
    log = BatchLog(spark, store_root)
    run_incremental(log, raw, **options)
    if log.read("deliveries") is None:
        return silver.clean_deliveries(raw.limit(0))
    return silver.clean_deliveries(stored_deliveries(log))


def incremental_gold_refresh(spark: SparkSession, raw: DataFrame, matches: DataFrame, changes: dict[str, DataFrame],
                             store_root: str, **options) -> DataFrame:
    """Keep a stored batting scorecard current, recomputing only the matches that changed since the last run.

    ``matches`` is the corrected match table (one row per id). Each of ``changes``,
    e.g. landed match rows and corrections, has ``match_id`` and ``changed_at``; matches with
    rows later than the latest of their kind in the last run are recomputed from the stored balls.
    """
    log = BatchLog(spark, store_root)
    seen = {kind: log.high_water(kind) for kind in changes}

    def card(balls: DataFrame) -> DataFrame:
        return gold.batting_scorecard(silver.enrich_deliveries(silver.clean_deliveries(balls), matches))

    def refresh(balls: DataFrame, high_water: float) -> None:
        # Batches follow load times, so a match's newest batch holds the card of its latest load.
        log.add("batting_scorecard", high_water, card(balls))

    run_incremental(log, raw, on_batch=refresh, **options)
    if log.read("deliveries") is None:
        return card(raw.limit(0))
    at, touched = c("changed_at").cast("double"), None
    latest = {kind: rows.agg(F.max(at)).first()[0] for kind, rows in changes.items()}
    for kind in [k for k, top in latest.items() if top is not None and seen[k] is not None and top > seen[k]]:
        new = changes[kind].where(at > seen[kind]).select(c("match_id").cast("bigint").alias("match_id"))
        touched = new if touched is None else touched.unionAll(new)
    if touched is not None:
        # Written out, the ids no longer share a plan with the match table that the balls join next.
        folder = f"{log.root}/changed_matches/{uuid.uuid4().hex}"
        touched.distinct().write.parquet(folder)
        ids = spark.read.parquet(folder)
        refresh(stored_deliveries(log).join(ids, "match_id", "left_semi"), max(filter(None, latest.values())))
    for kind, top in latest.items():
        if top is not None and (seen[kind] is None or top > seen[kind]):
            log.add(kind, top)
    log.merge("batting_scorecard", _newest_cards(log))
    return _newest_cards(log)


def _newest_cards(log: BatchLog) -> DataFrame:
    cards = log.read("batting_scorecard")
    newest = cards.groupBy("match_id").agg(F.max("batch").alias("batch"))
    return cards.join(newest, ["match_id", "batch"], "left_semi").drop("batch")


def _incremental_gold_refresh_sql() -> str:
    from crease.plans.corrections import MATCH_CORRECTIONS_MERGE_SQL
    from crease.plans.gold import BATTING_SCORECARD_SQL
    from crease.plans.silver import DELIVERIES_DEDUP_SQL, ENRICH_DELIVERIES_SQL

    enriched = f"""(SELECT d.*, m.id, m.season, m.match_year, m.match_month, m.venue, m.city
FROM ({DELIVERIES_DEDUP_SQL}) d LEFT JOIN ({MATCH_CORRECTIONS_MERGE_SQL}) m ON d.match_id = m.id) e"""
    start = BATTING_SCORECARD_SQL.index("FROM (")
    end = BATTING_SCORECARD_SQL.index(" GROUP BY match_id, season, inning, batting_team, batter")
    assert ENRICH_DELIVERIES_SQL in BATTING_SCORECARD_SQL[start:end]
    return BATTING_SCORECARD_SQL[:start] + "FROM " + enriched + BATTING_SCORECARD_SQL[end:]


INCREMENTAL_GOLD_REFRESH_SQL = _incremental_gold_refresh_sql()
