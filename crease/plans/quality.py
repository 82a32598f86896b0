"""Data-quality reports over the raw landings: repeats, rule breaks, orphans and column profiles.

Reports on single columns aggregate map-side before any shuffle, so a hot key (a
team, a match landed many times) combines within each task first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.functions import as_double, count_where, is_counted_wicket, iso_date, missing
from crease.operators.spreading import spread_by
from crease.plans.silver import DEDUP_DELIVERIES_CTE, LATEST_MATCHES_CTE
from crease.plans.sqltext import cnt

c = F.col

# ---------------------------------------------------------------- repeated landings


def duplicate_counts(raw: DataFrame, table_name: str, key: list[str]) -> DataFrame:
    """Rows, distinct rows, duplicates, keys and keys landed in several versions for one raw table.

    Whole rows are first counted per distinct row, then rolled up per key and
    finally over the table: three aggregations, no join. Rows are shuffled once, by the first column of the
    key and as they landed, since neighbouring rows are alike and compress well.
    """
    per_row = spread_by(raw, key[0]).groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = per_row.groupBy(*key).agg(
        F.sum("_copies").alias("_rows"),
        F.count(F.lit(1)).alias("_distinct"),
        F.count_distinct("loaded_at").alias("_versions"),
    )
    totals = per_key.agg(
        F.sum("_rows").alias("rows"),
        F.sum("_distinct").alias("distinct_rows"),
        F.count(F.lit(1)).alias("keys"),
        count_where(c("_versions") > 1).alias("multi_version_keys"),
    )
    return totals.select(F.lit(table_name).alias("table_name"), "rows", "distinct_rows",
                         (c("rows") - c("distinct_rows")).alias("duplicate_rows"), "keys", "multi_version_keys")


def load_duplicates_report(raw_matches: DataFrame, raw_deliveries: DataFrame) -> DataFrame:
    """Exact duplicate rows and multi-version keys of the match and ball landings."""
    return duplicate_counts(raw_matches, "cricket_matches", ["id"]).unionByName(
        duplicate_counts(raw_deliveries, "deliveries", ["match_id", "inning", "over", "ball"]))


# ---------------------------------------------------------------- rule checks


def _rule_rows(df: DataFrame, rules: list[tuple[str, Column]], key: list[str]) -> DataFrame:
    """One row per distinct (key, rule) where the rule's predicate is true."""
    hits = F.array(*[F.when(predicate, F.lit(name)) for name, predicate in rules])
    flagged = df.select(*key, F.explode(F.filter(hits, lambda x: x.isNotNull())).alias("rule"))
    return flagged.dropDuplicates(key + ["rule"])


def delivery_rules() -> list[tuple[str, Column]]:
    """Basic scoring rules by name, each with what breaks it ('NA' counts as missing)."""
    return [
        ("total_mismatch", c("total_runs") != c("batsman_runs") + c("extra_runs")),
        ("bad_over", (c("over") < 0) | (c("over") > 19)),
        ("bad_ball", c("ball") < 1),
        ("wicket_without_player", (c("is_wicket") == 1) & missing("player_dismissed")),
        ("player_without_wicket", (c("is_wicket") == 0) & ~missing("player_dismissed")),
        ("extras_without_type", (c("extra_runs") > 0) & missing("extras_type")),
        ("same_team", c("batting_team") == c("bowling_team")),
        ("bad_inning", (c("inning") < 1) | (c("inning") > 4)),
    ]


def delivery_rule_breaks(raw: DataFrame) -> DataFrame:
    """Every landed ball row that breaks a basic scoring rule, once per rule."""
    return _rule_rows(raw, delivery_rules(), ["match_id", "inning", "over", "ball", "loaded_at"])


def _name(column: str) -> Column:
    """A team name trimmed of outer spaces, NULL when missing."""
    return F.when(~missing(F.trim(c(column))), F.trim(c(column)))


def _plays(team: Column) -> Column:
    return team.eqNullSafe(_name("team1")) | team.eqNullSafe(_name("team2"))


def match_rules() -> list[tuple[str, Column]]:
    """Basic consistency rules of a match row by name, each with what breaks it."""
    result = c("result")
    return [
        ("bad_date", iso_date("date").isNull()),
        ("same_teams", _name("team1") == _name("team2")),
        ("winner_not_playing", _name("winner").isNotNull() & ~_plays(_name("winner"))),
        ("toss_winner_not_playing", _name("toss_winner").isNotNull() & ~_plays(_name("toss_winner"))),
        ("bad_toss_decision", c("toss_decision").isNull() | ~c("toss_decision").isin("bat", "field")),
        ("bad_result", missing(result) | ~result.isin("runs", "wickets", "tie", "no result")),
        ("margin_not_numeric", result.isin("runs", "wickets") & as_double("result_margin").isNull()),
        ("winner_without_result", (result == "no result") & ~missing("winner")),
    ]


def match_rule_breaks(raw: DataFrame) -> DataFrame:
    """Every landed match row that breaks a basic consistency rule, once per rule."""
    return _rule_rows(raw, match_rules(), ["id", "loaded_at", "source_file"])


# ---------------------------------------------------------------- orphans


def _orphans(side: DataFrame, side_key: str, other: DataFrame, other_key: str, issue: str) -> DataFrame:
    """Ids of ``side`` (with their row counts) that ``other`` does not contain.

    The side is counted per id before the anti join, so only one row per id
    crosses the shuffle.
    """
    counted = side.groupBy(c(side_key).alias("match_id")).agg(F.count(F.lit(1)).alias("rows"))
    present = other.select(c(other_key).alias("match_id")).distinct()
    missing_ids = counted.join(present, "match_id", "left_anti")
    return missing_ids.select("match_id", F.lit(issue).alias("issue"), "rows")


def referential_integrity_report(matches: DataFrame, deliveries: DataFrame, feed: DataFrame,
                                 corrections: DataFrame) -> DataFrame:
    """Match ids present on one side of a relationship but not the other."""
    return reduce(DataFrame.unionByName, [
        _orphans(deliveries, "match_id", matches, "id", "deliveries_without_match"),
        _orphans(matches, "id", deliveries, "match_id", "match_without_deliveries"),
        _orphans(feed, "match_id", matches, "id", "feed_without_match"),
        _orphans(corrections, "match_id", matches, "id", "correction_without_match"),
    ]).where(c("match_id").isNotNull())


# ---------------------------------------------------------------- column profile


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULLs, 'NA' texts and exact distinct values of every column of every table.

    Each row is unpivoted to (column, value-as-text) and counted per distinct
    value with map-side combining; distinct counts then come from a second,
    much smaller aggregation. Text renderings of values are one-to-one per
    column, so distinct texts count distinct values exactly.
    """
    profiles = []
    for table_name, df in tables.items():
        cells = F.explode(F.array(*[
            F.struct(F.lit(f.name).alias("column_name"),
                     F.lit(isinstance(f.dataType, T.StringType)).alias("is_text"),
                     c(f.name).cast("string").alias("value"))
            for f in df.schema.fields])).alias("cell")
        per_value = df.select(cells).select("cell.*").groupBy("column_name", "is_text", "value").agg(
            F.count(F.lit(1)).alias("n"))
        profile = per_value.groupBy("column_name").agg(
            F.sum("n").alias("rows"),
            F.coalesce(F.sum(F.when(c("value").isNull(), c("n"))), F.lit(0)).alias("nulls"),
            F.coalesce(F.sum(F.when(c("is_text") & (c("value") == "NA"), c("n"))), F.lit(0)).alias("na_texts"),
            F.count("value").alias("distinct_values"),
        )
        profiles.append(profile.select(F.lit(table_name).alias("table_name"), "column_name", "rows", "nulls",
                                       "na_texts", "distinct_values"))
    return reduce(DataFrame.unionByName, profiles)


# ---------------------------------------------------------------- results versus balls


def innings_sides(deliveries: DataFrame) -> DataFrame:
    """Per match: batting sides, runs and counted wickets of innings 1 and 2, with presence flags."""
    inn1, inn2 = c("inning") == 1, c("inning") == 2
    return deliveries.groupBy("match_id").agg(
        F.min(F.when(inn1, c("batting_team"))).alias("first"),
        F.min(F.when(inn2, c("batting_team"))).alias("second"),
        count_where(inn1).alias("_balls1"),
        count_where(inn2).alias("_balls2"),
        F.sum(F.when(inn2, c("total_runs"))).alias("runs2"),
        count_where(inn2 & is_counted_wicket()).alias("wickets2"),
    )


def result_consistency_check(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Decided matches whose recorded winner or margin disagrees with the innings totals."""
    sides = innings_sides(deliveries).where((c("_balls1") > 0) & (c("_balls2") > 0))
    decided = matches.where(c("result").isin("runs", "wickets") & c("target_runs").isNotNull())
    joined = decided.join(sides, decided["id"] == sides["match_id"], "inner")
    by_runs = c("result") == "runs"
    expected = F.when(by_runs, c("first")).otherwise(c("second"))
    computed = F.when(by_runs, c("target_runs") - 1 - c("runs2")).otherwise(10 - c("wickets2")).cast("bigint")
    checked = joined.select(
        c("id").alias("match_id"), "result", "winner", expected.alias("expected_winner"),
        c("result_margin").alias("recorded_margin"), computed.alias("computed_margin"), "runs2", "target_runs")
    fails = (~F.trim(c("winner")).eqNullSafe(F.trim(c("expected_winner")))
             | ~c("recorded_margin").eqNullSafe(c("computed_margin").cast("double"))
             | ((c("result") == "wickets") & ~F.coalesce(c("runs2") >= c("target_runs"), F.lit(False))))
    return checked.where(fails).drop("runs2", "target_runs")


# ---------------------------------------------------------------- statements

LOAD_DUPLICATES_REPORT_SQL = """
SELECT 'cricket_matches' AS table_name, (SELECT count(*) FROM cricket_matches) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM cricket_matches)) AS distinct_rows,
       (SELECT count(*) FROM cricket_matches) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cricket_matches))
         AS duplicate_rows,
       (SELECT count(DISTINCT id) FROM cricket_matches) AS keys,
       (SELECT count(*) FROM (SELECT id FROM cricket_matches GROUP BY id HAVING count(DISTINCT loaded_at) > 1))
         AS multi_version_keys
UNION ALL
SELECT 'deliveries', (SELECT count(*) FROM deliveries),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM deliveries)),
       (SELECT count(*) FROM deliveries) - (SELECT count(*) FROM (SELECT DISTINCT * FROM deliveries)),
       (SELECT count(*) FROM (SELECT DISTINCT match_id, inning, "over", ball FROM deliveries)),
       (SELECT count(*) FROM (SELECT 1 FROM deliveries GROUP BY match_id, inning, "over", ball
                              HAVING count(DISTINCT loaded_at) > 1))"""

_MISSING = "({0} IS NULL OR {0} = 'NA')"

DELIVERY_VALIDATION_SQL = f"""
SELECT DISTINCT match_id, inning, "over", ball, loaded_at, rule FROM (
  SELECT *, unnest([
    CASE WHEN total_runs <> batsman_runs + extra_runs THEN 'total_mismatch' END,
    CASE WHEN "over" < 0 OR "over" > 19 THEN 'bad_over' END,
    CASE WHEN ball < 1 THEN 'bad_ball' END,
    CASE WHEN is_wicket = 1 AND {_MISSING.format('player_dismissed')} THEN 'wicket_without_player' END,
    CASE WHEN is_wicket = 0 AND NOT {_MISSING.format('player_dismissed')} THEN 'player_without_wicket' END,
    CASE WHEN extra_runs > 0 AND {_MISSING.format('extras_type')} THEN 'extras_without_type' END,
    CASE WHEN batting_team = bowling_team THEN 'same_team' END,
    CASE WHEN inning < 1 OR inning > 4 THEN 'bad_inning' END]) AS rule
  FROM deliveries) WHERE rule IS NOT NULL"""


def _nm(x: str) -> str:
    return f"(CASE WHEN NOT {_MISSING.format(f'trim({x})')} THEN trim({x}) END)"


def _plays_sql(x: str) -> str:
    return f"({x} IS NOT DISTINCT FROM {_nm('team1')} OR {x} IS NOT DISTINCT FROM {_nm('team2')})"


MATCH_VALIDATION_SQL = f"""
SELECT DISTINCT id, loaded_at, source_file, rule FROM (
  SELECT *, unnest([
    CASE WHEN NOT coalesce(regexp_full_match("date", '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                           AND TRY_CAST("date" AS DATE) IS NOT NULL, false) THEN 'bad_date' END,
    CASE WHEN {_nm('team1')} = {_nm('team2')} THEN 'same_teams' END,
    CASE WHEN {_nm('winner')} IS NOT NULL AND NOT {_plays_sql(_nm('winner'))} THEN 'winner_not_playing' END,
    CASE WHEN {_nm('toss_winner')} IS NOT NULL AND NOT {_plays_sql(_nm('toss_winner'))}
         THEN 'toss_winner_not_playing' END,
    CASE WHEN toss_decision IS NULL OR toss_decision NOT IN ('bat', 'field') THEN 'bad_toss_decision' END,
    CASE WHEN {_MISSING.format('result')} OR result NOT IN ('runs', 'wickets', 'tie', 'no result')
         THEN 'bad_result' END,
    CASE WHEN result IN ('runs', 'wickets') AND TRY_CAST(result_margin AS DOUBLE) IS NULL
         THEN 'margin_not_numeric' END,
    CASE WHEN result = 'no result' AND NOT {_MISSING.format('winner')} THEN 'winner_without_result' END
  ]) AS rule FROM cricket_matches) WHERE rule IS NOT NULL"""


def _orphans_sql(table: str, key: str, other: str, other_key: str, issue: str) -> str:
    return (f"SELECT {key} AS match_id, '{issue}' AS issue, count(*) AS rows FROM {table} "
            f"WHERE {key} IS NOT NULL AND {key} NOT IN (SELECT {other_key} FROM {other} WHERE {other_key} IS NOT NULL) "
            f"GROUP BY {key}")


REFERENTIAL_INTEGRITY_REPORT_SQL = " UNION ALL ".join([
    _orphans_sql("deliveries", "match_id", "cricket_matches", "id", "deliveries_without_match"),
    _orphans_sql("cricket_matches", "id", "deliveries", "match_id", "match_without_deliveries"),
    _orphans_sql("ball_feed", "match_id", "cricket_matches", "id", "feed_without_match"),
    _orphans_sql("match_corrections", "match_id", "cricket_matches", "id", "correction_without_match"),
])

RESULT_CONSISTENCY_CHECK_SQL = f"""
WITH {LATEST_MATCHES_CTE}, {DEDUP_DELIVERIES_CTE},
s AS (SELECT match_id, min(CASE WHEN inning = 1 THEN batting_team END) AS first,
             min(CASE WHEN inning = 2 THEN batting_team END) AS second,
             {cnt('inning = 1')} AS b1, {cnt('inning = 2')} AS b2,
             SUM(CASE WHEN inning = 2 THEN total_runs END) AS r2,
             {cnt("inning = 2 AND is_wicket = 1 AND dismissal_kind <> 'retired hurt'")} AS w2
      FROM dd GROUP BY match_id),
j AS (SELECT lm.id AS match_id, result, winner,
             CASE WHEN result = 'runs' THEN first ELSE second END AS expected_winner,
             result_margin AS recorded_margin,
             CAST(CASE WHEN result = 'runs' THEN target_runs - 1 - r2 ELSE 10 - w2 END AS BIGINT) AS computed_margin,
             r2, target_runs
      FROM lm JOIN s ON lm.id = s.match_id
      WHERE result IN ('runs', 'wickets') AND target_runs IS NOT NULL AND b1 > 0 AND b2 > 0)
SELECT match_id, result, winner, expected_winner, recorded_margin, computed_margin FROM j
WHERE trim(winner) IS DISTINCT FROM trim(expected_winner)
   OR recorded_margin IS DISTINCT FROM CAST(computed_margin AS DOUBLE)
   OR (result = 'wickets' AND NOT coalesce(r2 >= target_runs, false))"""


def _column_profile_sql() -> str:
    from crease.schemas import RAW_SCHEMAS

    parts = []
    for table, schema in RAW_SCHEMAS.items():
        for f in schema.fields:
            na = f"{cnt(f'\"{f.name}\" = ' + repr('NA'))}" if isinstance(f.dataType, T.StringType) else "0"
            parts.append(f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, count(*) AS rows, "
                         f"count(*) - count(\"{f.name}\") AS nulls, CAST({na} AS BIGINT) AS na_texts, "
                         f"count(DISTINCT \"{f.name}\") AS distinct_values FROM {table}")
    return "\nUNION ALL ".join(parts)


COLUMN_PROFILE_SQL = _column_profile_sql()
