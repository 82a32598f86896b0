"""What a refresh changes: rows that a new version of a table adds and removes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.operators.spreading import spread_by
from crease.plans import refresh
from crease.plans.silver import clean_deliveries, clean_matches
from crease.plans.summaries import GOLD_STATEMENTS
from crease.sources.store import TableStore

c = F.col


def row_changes(before: DataFrame | None, after: DataFrame) -> DataFrame:
    """One row: ``rows_before``, ``rows_after``, ``rows_added`` and ``rows_removed`` of two versions of a table.

    Rows pair off one to one when all columns are equal, NULL equalling NULL,
    so a row that is there twice needs two counterparts. A column that only one version has
    counts as NULL in the other. No join is needed. Rows that name a match are shuffled by it: neighbours then
    stay together, and alike as they are, they take far less room than rows dealt out one by one.
    """
    old = after.limit(0) if before is None else before
    sides = old.withColumn("_old", F.lit(1)).withColumn("_new", F.lit(0)).unionByName(
        after.withColumn("_old", F.lit(0)).withColumn("_new", F.lit(1)), allowMissingColumns=True)
    if "match_id" in sides.columns:
        sides = spread_by(sides, "match_id")
    per_row = sides.groupBy(*[x for x in sides.columns if x not in ("_old", "_new")]).agg(
        F.sum("_old").alias("old"), F.sum("_new").alias("new"))

    def total(n: F.Column) -> F.Column:
        return F.coalesce(F.sum(n), F.lit(0)).cast("bigint")

    return per_row.agg(total(c("old")).alias("rows_before"), total(c("new")).alias("rows_after"),
                       total(F.greatest(c("new") - c("old"), F.lit(0))).alias("rows_added"),
                       total(F.greatest(c("old") - c("new"), F.lit(0))).alias("rows_removed"))


def refreshed_gold(store: TableStore, raw_matches: DataFrame, raw_deliveries: DataFrame) -> DataFrame:
    """Replace the store's gold tables with ones built from these rows; one report row a table says what that changed."""
    with refresh.gold_tables(clean_matches(raw_matches), clean_deliveries(raw_deliveries)) as tables:
        version = store.publish(tables)
    reports = [row_changes(store.read_before(name, version), store.read(name)).select(F.lit(name).alias("table_name"), "*")
               for name in tables]
    return reduce(DataFrame.unionAll, reports)


def _change_sql(cutoff: str) -> str:
    """Both versions of every gold table, restated over the rows that had landed at the time."""
    old = ", ".join(f"{t} AS (SELECT * FROM main.{t} WHERE loaded_at < TIMESTAMPTZ '{cutoff}')" for t in ("cricket_matches", "deliveries"))
    parts = []
    for name, sql in GOLD_STATEMENTS.items():
        before, after = f"(WITH {old} SELECT * FROM ({sql}))", f"({sql})"
        parts.append(f"""SELECT '{name}' AS table_name, (SELECT count(*) FROM {before}) AS rows_before,
       (SELECT count(*) FROM {after}) AS rows_after,
       (SELECT count(*) FROM (SELECT * FROM {after} EXCEPT ALL SELECT * FROM {before})) AS rows_added,
       (SELECT count(*) FROM (SELECT * FROM {before} EXCEPT ALL SELECT * FROM {after})) AS rows_removed""")
    return "\nUNION ALL ".join(parts)


FIRST_CUTOFF = "2026-01-01 00:00:00+00"
REFRESH_CHANGE_REPORT_SQL = _change_sql(FIRST_CUTOFF)
