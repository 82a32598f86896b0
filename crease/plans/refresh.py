"""Refresh jobs: raw files -> bronze -> silver -> gold, each write replacing rows and schema.

Each layer reads the previous layer back from storage, so a stage's lineage
starts at stored files and a lost executor recomputes from them rather than
from the raw landing. Rerunning a refresh after a stop rewrites every table
in dependency order with deterministic contents, so the final state equals
one uninterrupted run.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from crease.operators.spreading import spread_by
from crease.plans import gold, silver
from crease.schemas import RAW_SCHEMAS, REQUIRED_COLUMNS
from crease.sources.bronze import read_landed
from crease.sources.storage import overwrite_tables, read_table, stored_row_counts
from crease.sources.tables import raw_path

# Bronze table name -> landed raw table it holds.
BRONZE_TABLES = {"matches": "cricket_matches", "deliveries": "deliveries"}
SILVER_TABLES = ["silver.matches", "silver.deliveries"]
GOLD_TABLE_NAMES = [f"gold.{name}" for name in gold.GOLD_TABLES]


def bronze_ingest(spark: SparkSession, landing_root: str, store_root: str, fmt: str = "parquet", store_fmt: str = "parquet") -> DataFrame:
    """Land raw match and ball files as ``bronze.matches`` and ``bronze.deliveries``.

    Files are read with the declared schemas; unreadable rows go to
    ``quarantine.<table>`` with file name and reason. ``fmt`` is the format of the
    files, ``store_fmt`` that of the tables. Returns the stored bronze deliveries table.
    """
    writes = []
    for table, raw in BRONZE_TABLES.items():
        rows, quarantine = read_landed(spark, raw_path(landing_root, raw), RAW_SCHEMAS[raw], fmt,
                                       REQUIRED_COLUMNS[raw])
        writes += [(rows, "bronze", table), (quarantine, "quarantine", table)]
    overwrite_tables(writes, store_root, store_fmt)
    return read_table(spark, store_root, "bronze", "deliveries", store_fmt)


def silver_refresh(spark: SparkSession, raw_matches: DataFrame, raw_deliveries: DataFrame,
                   store_root: str, store_fmt: str = "parquet") -> DataFrame:
    """Write ``silver.matches`` and ``silver.deliveries`` by the cleaning rules; audit the stored counts."""
    overwrite_tables([(silver.clean_matches(raw_matches), "silver", "matches"),
                      (silver.clean_deliveries(raw_deliveries), "silver", "deliveries")], store_root, store_fmt)
    return stored_row_counts(spark, store_root, SILVER_TABLES, store_fmt)


@contextmanager
def kept_by_match(balls: DataFrame) -> Iterator[DataFrame]:
    """``balls`` shuffled once, by match, and kept that way inside the ``with`` block, for several tables to be made from them."""
    kept = spread_by(balls, "match_id").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield kept
    finally:
        kept.unpersist()


@contextmanager
def gold_tables(matches: DataFrame, deliveries: DataFrame) -> Iterator[dict[str, DataFrame]]:
    """The eleven gold tables of silver matches and deliveries by name, to be written inside the ``with`` block.

    The batting and bowling lines of each innings feed two tables each, so these
    aggregates are kept meanwhile. Balls :func:`kept_by_match` meet their match and are added up where they are.
    """
    # Looking matches up in a hash table leaves the balls in place and in order; a merge join would sort them for every table.
    enriched = silver.enrich_deliveries(deliveries, matches.hint("shuffle_hash"))
    batting = gold.batting_innings(enriched).persist(StorageLevel.MEMORY_AND_DISK)
    bowling = gold.bowling_scorecard(enriched).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield {
            "gold.match_summary": gold.match_summary(matches),
            "gold.batting_scorecard": gold.batting_card(batting),
            "gold.bowling_scorecard": bowling,
            "gold.team_season_stats": gold.team_season_stats(matches),
            "gold.batter_season_stats": gold.batter_seasons(batting),
            "gold.bowler_season_stats": gold.bowler_seasons(bowling),
            "gold.partnership_stats": gold.partnership_stats(enriched),
            "gold.venue_stats": gold.venue_stats(enriched),
            "gold.toss_analysis": gold.toss_analysis(matches),
            "gold.toss_venue_analysis": gold.toss_venue_analysis(matches),
            "gold.phase_stats": gold.phase_stats(enriched),
        }
    finally:
        batting.unpersist()
        bowling.unpersist()


def gold_refresh(spark: SparkSession, matches: DataFrame, deliveries: DataFrame, store_root: str, store_fmt: str = "parquet") -> DataFrame:
    """Write the eleven gold tables from silver matches and deliveries as concurrent jobs; audit the stored counts."""
    with kept_by_match(deliveries) as balls, gold_tables(matches, balls) as tables:
        overwrite_tables([(df, *name.split(".")) for name, df in tables.items()], store_root, store_fmt)
    return stored_row_counts(spark, store_root, GOLD_TABLE_NAMES, store_fmt)


def medallion_refresh(spark: SparkSession, landing_root: str, store_root: str, fmt: str = "parquet", store_fmt: str = "parquet") -> DataFrame:
    """Full refresh raw -> bronze -> silver -> gold, then an audit of all fifteen stored tables."""
    def stored(layer: str) -> list[DataFrame]:
        return [read_table(spark, store_root, layer, table, store_fmt) for table in ("matches", "deliveries")]

    bronze_ingest(spark, landing_root, store_root, fmt, store_fmt)
    silver_refresh(spark, *stored("bronze"), store_root, store_fmt)
    gold_refresh(spark, *stored("silver"), store_root, store_fmt)
    names = [f"bronze.{t}" for t in BRONZE_TABLES] + SILVER_TABLES + GOLD_TABLE_NAMES
    return stored_row_counts(spark, store_root, names, store_fmt)
