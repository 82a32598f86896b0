"""Each building block of the pipeline applied on its own over the raw tables.

These jobs isolate one operator each (a scan, a cast, a fill, a flag, a band,
a join, an aggregate, a rate), so that it can be run, timed and checked
separately from the tables that combine them. They use the same helpers as
the silver and gold jobs.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.functions import (
    as_double,
    as_truncated_int,
    count_where,
    flag,
    guarded_ratio,
    iso_date,
    pair_key,
    pct,
    per_over,
    phase,
    points,
    ratio,
    sum_where,
)
from crease.plans import gold, silver
from crease.plans.silver import CLEAN_DELIVERIES_SQL, CLEAN_MATCHES_SQL, ENRICH_DELIVERIES_SQL
from crease.plans.sqltext import bsum, cnt, div, r
from crease.schemas import DELIVERY_DEFAULTS
from crease.session import scratch_folder
from crease.sources import storage
from crease.sources.tables import read_raw

c = F.col


def _matches(spark, root):
    return silver.clean_matches(read_raw(spark, root, "cricket_matches"))


def _deliveries(spark, root):
    return silver.clean_deliveries(read_raw(spark, root, "deliveries"))


def _enriched(spark, root):
    return silver.enrich_deliveries(_deliveries(spark, root), _matches(spark, root))


def table_scan(spark: SparkSession, root: str) -> DataFrame:
    """A raw table read by name with its declared schema (the ball table)."""
    return read_raw(spark, root, "deliveries")


def overwrite_table(spark: SparkSession, root: str) -> DataFrame:
    """The silver match table written to storage (replacing rows and schema) and read back."""
    store = scratch_folder(spark, "overwrite-table")
    storage.overwrite_table(_matches(spark, root), store, "silver", "matches")
    return storage.read_table(spark, store, "silver", "matches")


def shared_cache(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the seven tables fed by one persisted copy of the enriched balls.

    The enriched balls are persisted once, the seven consumers are counted,
    and the copy is released; the small audit is checkpointed first so it
    outlives the cache.
    """
    enriched = _enriched(spark, root).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        consumers = {
            "batting_scorecard": gold.batting_scorecard(enriched),
            "bowling_scorecard": gold.bowling_scorecard(enriched),
            "batter_season_stats": gold.batter_season_stats(enriched),
            "bowler_season_stats": gold.bowler_season_stats(enriched),
            "partnership_stats": gold.partnership_stats(enriched),
            "venue_stats": gold.venue_stats(enriched),
            "phase_stats": gold.phase_stats(enriched),
        }
        return storage.row_count_audit(consumers).checkpoint()
    finally:
        enriched.unpersist()


def project_rename(spark: SparkSession, root: str) -> DataFrame:
    """Selected, ordered and renamed match columns (id becomes match_id)."""
    return _matches(spark, root).select(c("id").alias("match_id"), "season", "date", "team1", "team2",
                                        "winner", "result")


def conform_schema(spark: SparkSession, root: str) -> DataFrame:
    """Raw match rows cast to their declared types (lenient: bad text becomes NULL); other columns dropped."""
    raw = read_raw(spark, root, "cricket_matches")
    return raw.select(c("id").cast("int").alias("id"), "season", iso_date("date").alias("date"),
                      as_double("result_margin").alias("result_margin"),
                      as_truncated_int("target_runs").alias("target_runs"),
                      as_double("target_overs").alias("target_overs"))


def fill_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Ball rows with NULL extras type, dismissed player, dismissal kind and fielder replaced by sentinels."""
    raw = read_raw(spark, root, "deliveries")
    return raw.select("match_id", "inning", "over", "ball",
                      *[F.coalesce(c(name), F.lit(value)).alias(name) for name, value in DELIVERY_DEFAULTS.items()])


def indicator_flag(spark: SparkSession, root: str) -> DataFrame:
    """0/1 flags of each ball: boundary (four or more off the bat), six, four, wicket; NULL gives 0."""
    raw = read_raw(spark, root, "deliveries")
    runs = c("batsman_runs")
    return raw.select("match_id", "inning", "over", "ball", flag(runs >= 4).alias("is_boundary"),
                      flag(runs == 6).alias("is_six"), flag(runs == 4).alias("is_four"),
                      flag(c("is_wicket") == 1).alias("wicket_flag"))


def milestone_bands(spark: SparkSession, root: str) -> DataFrame:
    """Half-open milestone bands of each batting innings: fifty, hundred, duck."""
    return gold.batting_scorecard(_enriched(spark, root)).select(
        "match_id", "season", "inning", "batting_team", "batter", "runs_scored", "is_fifty", "is_hundred", "is_duck")


def split_by_category(spark: SparkSession, root: str) -> DataFrame:
    """The result margin routed into a runs column or a wickets column by result kind."""
    return gold.match_summary(_matches(spark, root)).select(
        "match_id", "result", "result_margin", "winning_margin_runs", "winning_margin_wickets")


def range_bucket(spark: SparkSession, root: str) -> DataFrame:
    """Each ball labelled with its innings phase (Powerplay, Middle, Death) from its over number."""
    return _deliveries(spark, root).select("match_id", "inning", "over", "ball", phase("over").alias("phase"))


def group_sum(spark: SparkSession, root: str) -> DataFrame:
    """Runs, bat runs and extras per season and batting team."""
    return _enriched(spark, root).groupBy("season", "batting_team").agg(
        F.sum("total_runs").alias("runs"), F.sum("batsman_runs").alias("batting_runs"),
        F.sum("extra_runs").alias("extras"))


def group_count(spark: SparkSession, root: str) -> DataFrame:
    """Rows and non-NULL balls per match and innings."""
    return _deliveries(spark, root).groupBy("match_id", "inning").agg(
        F.count(F.lit(1)).alias("rows"), F.count("ball").alias("balls"))


def group_count_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Distinct matches and distinct batters per season and batting team."""
    return _enriched(spark, root).groupBy("season", "batting_team").agg(
        F.count_distinct("match_id").alias("matches"), F.count_distinct("batter").alias("batters"))


def group_max(spark: SparkSession, root: str) -> DataFrame:
    """Most runs off one ball and highest over number per season and batter."""
    return _enriched(spark, root).groupBy("season", "batter").agg(
        F.max("batsman_runs").alias("best_ball"), F.max("over").alias("last_over"))


def conditional_count(spark: SparkSession, root: str) -> DataFrame:
    """Wides, no-balls and wickets per bowler and innings (0 when none)."""
    return _deliveries(spark, root).groupBy("match_id", "inning", "bowler").agg(
        count_where(c("extras_type") == "wides").alias("wides"),
        count_where(c("extras_type") == "noballs").alias("no_balls"),
        count_where(c("is_wicket") == 1).alias("wickets"))


def conditional_sum(spark: SparkSession, root: str) -> DataFrame:
    """Runs from deliveries without extras, per bowler and innings."""
    return _deliveries(spark, root).groupBy("match_id", "inning", "bowler").agg(
        sum_where(c("extras_type") == "none", "total_runs").alias("dot_runs"))


def group_first(spark: SparkSession, root: str) -> DataFrame:
    """Dismissal kind, fielder and bowler of the earliest ball of each batting innings."""
    return gold.batting_scorecard(_enriched(spark, root)).select(
        "match_id", "season", "inning", "batting_team", "batter", "dismissal_kind", "fielder", "dismissed_by")


def reaggregate(spark: SparkSession, root: str) -> DataFrame:
    """Innings scorecards rolled up to seasons: innings, runs and best innings per season and batter."""
    card = gold.batting_scorecard(_enriched(spark, root))
    return card.groupBy("season", "batter").agg(
        F.count(F.lit(1)).alias("innings"), F.sum("runs_scored").alias("runs"),
        F.max("runs_scored").alias("best_innings"))


def union_roles(spark: SparkSession, root: str) -> DataFrame:
    """One row per team per match row (team1 and team2 stacked from a single scan)."""
    return gold.team_appearances(_matches(spark, root), ["id", "season", "winner"])


def date_parts(spark: SparkSession, root: str) -> DataFrame:
    """Calendar year and month of each match date."""
    return _matches(spark, root).select("id", "date", "match_year", "match_month")


def unordered_pair_key(spark: SparkSession, root: str) -> DataFrame:
    """The order-free key of the two batters at the crease for each ball."""
    return _deliveries(spark, root).select("match_id", "inning", "over", "ball",
                                           pair_key("batter", "non_striker").alias("pair"))


def percentage(spark: SparkSession, root: str) -> DataFrame:
    """Share of matches won by the toss winner per season, rounded half up to 2 places."""
    stats = _matches(spark, root).groupBy("season").agg(
        F.count(F.lit(1)).alias("matches"), count_where(c("winner") == c("toss_winner")).alias("toss_wins"))
    return stats.withColumn("toss_win_pct", pct("toss_wins", "matches"))


def rate_per_over(spark: SparkSession, root: str) -> DataFrame:
    """Runs per over of each innings, counting every ball (wides included), to 2 places."""
    stats = _deliveries(spark, root).groupBy("match_id", "inning").agg(
        F.sum("total_runs").alias("runs"), F.count("ball").alias("balls"))
    return stats.withColumn("run_rate", per_over("runs", "balls"))


def rounded_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Decimal overs of each bowler's innings (balls / 6 to 1 place)."""
    stats = _deliveries(spark, root).groupBy("match_id", "inning", "bowler").agg(F.count("ball").alias("balls"))
    return stats.withColumn("overs", ratio("balls", F.lit(6), 1))


def guarded_ratio_average(spark: SparkSession, root: str) -> DataFrame:
    """Season batting average per batter: runs per dismissal, or the runs when never dismissed."""
    stats = _enriched(spark, root).groupBy("season", "batter").agg(
        F.sum("batsman_runs").alias("runs"), count_where(c("player_dismissed") == c("batter")).alias("dismissals"))
    return stats.withColumn("average", guarded_ratio("runs", "dismissals", 2, c("runs").cast("double")))


def weighted_points(spark: SparkSession, root: str) -> DataFrame:
    """League points per season and team: two per win, one per no-result."""
    stats = gold.team_season_stats(_matches(spark, root))
    return stats.select("season", "team", "wins", "no_results", points("wins", "no_results").alias("points"))


def left_join_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Each ball with its match's season and venue looked up by id; balls without a match row keep NULLs."""
    found = _matches(spark, root).select("id", "season", "venue")
    balls = _deliveries(spark, root).select("match_id", "inning", "over", "ball")
    return balls.join(found, balls["match_id"] == found["id"], "left").drop("id")


def left_join_using(spark: SparkSession, root: str) -> DataFrame:
    """Season and team results joined with the team's toss wins on both shared column names, which appear once."""
    matches = _matches(spark, root)
    tosses = matches.groupBy("season", c("toss_winner").alias("team")).agg(F.count(F.lit(1)).alias("toss_wins"))
    return gold.team_season_stats(matches).select("season", "team", "wins").join(tosses, ["season", "team"], "left")


# ---------------------------------------------------------------- statements

_M = f"({CLEAN_MATCHES_SQL})"
_D = f"({CLEAN_DELIVERIES_SQL})"
_E = f"({ENRICH_DELIVERIES_SQL})"

TABLE_SCAN_SQL = "SELECT * FROM deliveries"
OVERWRITE_TABLE_SQL = CLEAN_MATCHES_SQL
PROJECT_RENAME_SQL = f"SELECT id AS match_id, season, date, team1, team2, winner, result FROM {_M}"
CONFORM_SCHEMA_SQL = """
SELECT CAST(id AS INTEGER) AS id, season,
       CASE WHEN regexp_full_match("date", '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST("date" AS DATE) END AS date,
       TRY_CAST(result_margin AS DOUBLE) AS result_margin,
       CAST(trunc(TRY_CAST(target_runs AS DOUBLE)) AS INTEGER) AS target_runs,
       TRY_CAST(target_overs AS DOUBLE) AS target_overs
FROM cricket_matches"""
FILL_DEFAULTS_SQL = """
SELECT match_id, inning, "over", ball, coalesce(extras_type, 'none') AS extras_type,
       coalesce(player_dismissed, 'not_out') AS player_dismissed, coalesce(dismissal_kind, 'not_out') AS dismissal_kind,
       coalesce(fielder, 'none') AS fielder FROM deliveries"""
INDICATOR_FLAG_SQL = """
SELECT match_id, inning, "over", ball, CASE WHEN batsman_runs >= 4 THEN 1 ELSE 0 END AS is_boundary,
       CASE WHEN batsman_runs = 6 THEN 1 ELSE 0 END AS is_six, CASE WHEN batsman_runs = 4 THEN 1 ELSE 0 END AS is_four,
       CASE WHEN is_wicket = 1 THEN 1 ELSE 0 END AS wicket_flag FROM deliveries"""
MILESTONE_BANDS_SQL = (f"SELECT match_id, season, inning, batting_team, batter, runs_scored, is_fifty, is_hundred, "
                       f"is_duck FROM ({gold.BATTING_SCORECARD_SQL})")
SPLIT_BY_CATEGORY_SQL = (f"SELECT match_id, result, result_margin, winning_margin_runs, winning_margin_wickets "
                         f"FROM ({gold.MATCH_SUMMARY_SQL})")
RANGE_BUCKET_SQL = (f"SELECT match_id, inning, \"over\", ball, CASE WHEN \"over\" <= 6 THEN 'Powerplay' "
                    f"WHEN \"over\" >= 7 AND \"over\" <= 15 THEN 'Middle' ELSE 'Death' END AS phase FROM {_D}")
GROUP_SUM_SQL = (f"SELECT season, batting_team, {bsum('total_runs')} AS runs, {bsum('batsman_runs')} AS batting_runs, "
                 f"{bsum('extra_runs')} AS extras FROM {_E} GROUP BY season, batting_team")
GROUP_COUNT_SQL = f"SELECT match_id, inning, count(*) AS rows, count(ball) AS balls FROM {_D} GROUP BY match_id, inning"
GROUP_COUNT_DISTINCT_SQL = (f"SELECT season, batting_team, count(DISTINCT match_id) AS matches, "
                            f"count(DISTINCT batter) AS batters FROM {_E} GROUP BY season, batting_team")
GROUP_MAX_SQL = (f"SELECT season, batter, max(batsman_runs) AS best_ball, max(\"over\") AS last_over "
                 f"FROM {_E} GROUP BY season, batter")
CONDITIONAL_COUNT_SQL = f"""
SELECT match_id, inning, bowler, {cnt("extras_type = 'wides'")} AS wides, {cnt("extras_type = 'noballs'")} AS no_balls,
       {cnt('is_wicket = 1')} AS wickets FROM {_D} GROUP BY match_id, inning, bowler"""
CONDITIONAL_SUM_SQL = f"""
SELECT match_id, inning, bowler, {bsum("CASE WHEN extras_type = 'none' THEN total_runs ELSE 0 END")} AS dot_runs
FROM {_D} GROUP BY match_id, inning, bowler"""
GROUP_FIRST_SQL = (f"SELECT match_id, season, inning, batting_team, batter, dismissal_kind, fielder, dismissed_by "
                   f"FROM ({gold.BATTING_SCORECARD_SQL})")
REAGGREGATE_SQL = (f"SELECT season, batter, count(*) AS innings, {bsum('runs_scored')} AS runs, "
                   f"max(runs_scored) AS best_innings FROM ({gold.BATTING_SCORECARD_SQL}) GROUP BY season, batter")
UNION_ROLES_SQL = (f"SELECT id, season, winner, team1 AS team FROM {_M} "
                   f"UNION ALL SELECT id, season, winner, team2 AS team FROM {_M}")
DATE_PARTS_SQL = f"SELECT id, date, match_year, match_month FROM {_M}"
UNORDERED_PAIR_KEY_SQL = (f"SELECT match_id, inning, \"over\", ball, CASE WHEN batter < non_striker "
                          f"THEN concat_ws('_', batter, non_striker) ELSE concat_ws('_', non_striker, batter) END AS pair "
                          f"FROM {_D}")
PERCENTAGE_SQL = (f"SELECT season, count(*) AS matches, {cnt('winner = toss_winner')} AS toss_wins, "
                  f"{r(div(cnt('winner = toss_winner'), 'count(*)') + ' * 100', 2)} AS toss_win_pct "
                  f"FROM {_M} GROUP BY season")
RATE_PER_OVER_SQL = (f"SELECT match_id, inning, {bsum('total_runs')} AS runs, count(ball) AS balls, "
                     f"{r(div('SUM(total_runs)', div('count(ball)', '6')), 2)} AS run_rate "
                     f"FROM {_D} GROUP BY match_id, inning")
ROUNDED_RATIO_SQL = (f"SELECT match_id, inning, bowler, count(ball) AS balls, {r(div('count(ball)', '6'), 1)} AS overs "
                     f"FROM {_D} GROUP BY match_id, inning, bowler")
GUARDED_RATIO_SQL = (f"SELECT season, batter, {bsum('batsman_runs')} AS runs, {cnt('player_dismissed = batter')} "
                     f"AS dismissals, CASE WHEN {cnt('player_dismissed = batter')} > 0 THEN "
                     f"{r(div('SUM(batsman_runs)', cnt('player_dismissed = batter')), 2)} "
                     f"ELSE CAST(SUM(batsman_runs) AS DOUBLE) END AS average FROM {_E} GROUP BY season, batter")
WEIGHTED_POINTS_SQL = f"SELECT season, team, wins, no_results, points FROM ({gold.TEAM_SEASON_STATS_SQL})"
LEFT_JOIN_LOOKUP_SQL = f"""
SELECT d.match_id, d.inning, d."over", d.ball, m.season, m.venue FROM {_D} d LEFT JOIN {_M} m ON d.match_id = m.id"""
LEFT_JOIN_USING_SQL = f"""
SELECT season, team, wins, toss_wins FROM ({gold.TEAM_SEASON_STATS_SQL})
LEFT JOIN (SELECT season, toss_winner AS team, count(*) AS toss_wins FROM {_M} GROUP BY ALL) USING (season, team)"""
SHARED_CACHE_SQL = "\nUNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({getattr(gold, name.upper() + '_SQL')})"
    for name in ["batting_scorecard", "bowling_scorecard", "batter_season_stats", "bowler_season_stats",
                 "partnership_stats", "venue_stats", "phase_stats"])
