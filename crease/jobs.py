"""Runnable jobs: each takes a session and the folder holding the raw tables and returns a DataFrame.

These are the entry points a scheduler or notebook calls. They read the raw
tables with their declared schemas and apply the dataset operators of
:mod:`crease.plans`. Jobs that write take a lasting folder as ``store``, where a
later run replaces tables or resumes streams and merges; without one they use a
fresh folder below the session's checkpoint root (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.plans import (
    changes,
    corrections,
    gold,
    graph,
    incremental,
    innings,
    models,
    official,
    publishing,
    quality,
    records,
    refresh,
    registry,
    seasons,
    silver,
    situations,
    summaries,
    teams,
)
from crease.operators.ranking import top_with_ties
from crease.session import checkpoint_root, scratch_folder
from crease.sources import storage
from crease.sources.store import TableStore
from crease.sources.tables import raw_path, read_raw
from crease.streaming import feed, live_balls
from crease.streaming import jobs as streams

RAW_TABLE_NAMES = ["cricket_matches", "deliveries", "ball_feed", "match_corrections", "players", "venues"]


def _matches(spark, root):
    return silver.clean_matches(read_raw(spark, root, "cricket_matches"))


def _deliveries(spark, root):
    return silver.clean_deliveries(read_raw(spark, root, "deliveries"))


def _enriched(spark, root):
    return silver.enrich_deliveries(_deliveries(spark, root), _matches(spark, root))


def latest_matches(spark: SparkSession, root: str) -> DataFrame:
    return silver.matches_latest_version(read_raw(spark, root, "cricket_matches"))


def dedup_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return silver.deliveries_dedup(read_raw(spark, root, "deliveries"))


# ---------------------------------------------------------------- silver


def clean_matches(spark: SparkSession, root: str) -> DataFrame:
    return _matches(spark, root)


def clean_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return _deliveries(spark, root)


def enrich_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return _enriched(spark, root)


def matches_latest_version(spark: SparkSession, root: str) -> DataFrame:
    return latest_matches(spark, root)


def deliveries_dedup(spark: SparkSession, root: str) -> DataFrame:
    return silver.deliveries_dedup(read_raw(spark, root, "deliveries"), whole_rows=True)


# ---------------------------------------------------------------- gold


def match_summary(spark: SparkSession, root: str) -> DataFrame:
    return gold.match_summary(_matches(spark, root))


def batting_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return gold.batting_scorecard(_enriched(spark, root))


def bowling_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return gold.bowling_scorecard(_enriched(spark, root))


def team_season_stats(spark: SparkSession, root: str) -> DataFrame:
    return gold.team_season_stats(_matches(spark, root))


def batter_season_stats(spark: SparkSession, root: str) -> DataFrame:
    return gold.batter_season_stats(_enriched(spark, root))


def bowler_season_stats(spark: SparkSession, root: str) -> DataFrame:
    return gold.bowler_season_stats(_enriched(spark, root))


def partnership_stats(spark: SparkSession, root: str) -> DataFrame:
    return gold.partnership_stats(_enriched(spark, root))


def venue_stats(spark: SparkSession, root: str) -> DataFrame:
    return gold.venue_stats(_enriched(spark, root))


def toss_analysis(spark: SparkSession, root: str) -> DataFrame:
    return gold.toss_analysis(_matches(spark, root))


def toss_venue_analysis(spark: SparkSession, root: str) -> DataFrame:
    return gold.toss_venue_analysis(_matches(spark, root))


def phase_stats(spark: SparkSession, root: str) -> DataFrame:
    return gold.phase_stats(_enriched(spark, root))


# ---------------------------------------------------------------- storage and refreshes


def row_count_audit(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the six raw tables."""
    return row_count_audit_of(spark, root, RAW_TABLE_NAMES)


def row_count_audit_of(spark: SparkSession, root: str, names: list[str]) -> DataFrame:
    return storage.row_count_audit({name: read_raw(spark, root, name) for name in names})


def bronze_ingest(spark: SparkSession, root: str, store: str | None = None, fmt: str = "parquet") -> DataFrame:
    return refresh.bronze_ingest(spark, root, store or scratch_folder(spark, "bronze-ingest"), store_fmt=fmt)


def silver_refresh(spark: SparkSession, root: str, store: str | None = None, fmt: str = "parquet") -> DataFrame:
    return refresh.silver_refresh(spark, read_raw(spark, root, "cricket_matches"),
                                  read_raw(spark, root, "deliveries"), store or scratch_folder(spark, "silver-refresh"), store_fmt=fmt)


def gold_refresh(spark: SparkSession, root: str, store: str | None = None, fmt: str = "parquet") -> DataFrame:
    return refresh.gold_refresh(spark, _matches(spark, root), _deliveries(spark, root),
                                store or scratch_folder(spark, "gold-refresh"), store_fmt=fmt)


def medallion_refresh(spark: SparkSession, root: str, store: str | None = None, fmt: str = "parquet") -> DataFrame:
    return refresh.medallion_refresh(spark, root, store or scratch_folder(spark, "medallion-refresh"), store_fmt=fmt)


def _store(spark: SparkSession, store: str | None, purpose: str, fmt: str) -> TableStore:
    """The caller's lasting tables, or those of a new folder, whose names in the catalog nothing else uses."""
    folder = store or scratch_folder(spark, purpose)
    return TableStore(spark, folder, fmt, prefix="" if store else folder.rsplit("/", 1)[-1].replace("-", "_") + "_")


def refresh_change_report(spark: SparkSession, root: str, store: str | None = None, first_cutoff: str = changes.FIRST_CUTOFF,
                          fmt: str = "parquet") -> DataFrame:
    """Refresh the gold tables from what had landed before ``first_cutoff``, then from everything; report what the second refresh changed."""
    tables = _store(spark, store, "gold-changes", fmt)
    # Cast as the silver table has it: Spark would not recognise the partitioning behind a later cast.
    deliveries = read_raw(spark, root, "deliveries").withColumn("match_id", F.col("match_id").cast("int"))
    with refresh.kept_by_match(deliveries) as balls:
        landed = [read_raw(spark, root, "cricket_matches"), balls]
        changes.refreshed_gold(tables, *[df.where(F.col("loaded_at") < F.lit(first_cutoff).cast("timestamp")) for df in landed])
        return changes.refreshed_gold(tables, *landed)


def match_publish_gate(spark: SparkSession, root: str, store: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Release matches that pass every check, hold back the others, and say why."""
    return publishing.publish_matches(_store(spark, store, "match-release", fmt), read_raw(spark, root, "cricket_matches"),
                                      read_raw(spark, root, "deliveries"))


def star_schema_export(spark: SparkSession, root: str, store: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Store balls, matches, players and grounds as a star schema; returns the ball facts."""
    return publishing.star_schema(_store(spark, store, "star-schema", fmt), *[
        read_raw(spark, root, name) for name in ("cricket_matches", "deliveries", "players", "venues")])


# ---------------------------------------------------------------- data quality


def load_duplicates_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.load_duplicates_report(read_raw(spark, root, "cricket_matches"), read_raw(spark, root, "deliveries"))


def delivery_validation(spark: SparkSession, root: str) -> DataFrame:
    """Rule breaks of the landed balls, also written to a quarantine table read back here."""
    return _quarantined(spark, quality.delivery_rule_breaks(read_raw(spark, root, "deliveries")), "deliveries")


def match_validation(spark: SparkSession, root: str) -> DataFrame:
    """Rule breaks of the landed match rows, also written to a quarantine table read back here."""
    return _quarantined(spark, quality.match_rule_breaks(read_raw(spark, root, "cricket_matches")), "matches")


def _quarantined(spark: SparkSession, breaks: DataFrame, table: str) -> DataFrame:
    store = scratch_folder(spark, f"{table}-validation")
    storage.overwrite_table(breaks, store, "quarantine", f"{table}_rule_breaks")
    return storage.read_table(spark, store, "quarantine", f"{table}_rule_breaks")


def referential_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.referential_integrity_report(
        read_raw(spark, root, "cricket_matches"), read_raw(spark, root, "deliveries"),
        read_raw(spark, root, "ball_feed"), read_raw(spark, root, "match_corrections"))


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.column_profile({name: read_raw(spark, root, name) for name in RAW_TABLE_NAMES})


def result_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    return quality.result_consistency_check(latest_matches(spark, root), dedup_deliveries(spark, root))


# ---------------------------------------------------------------- registers and corrections


def venue_canonicalize(spark: SparkSession, root: str) -> DataFrame:
    return registry.venue_canonicalize(read_raw(spark, root, "cricket_matches"), read_raw(spark, root, "venues"))


def player_name_resolution(spark: SparkSession, root: str) -> DataFrame:
    return registry.player_name_resolution(read_raw(spark, root, "deliveries"), read_raw(spark, root, "players"))


def match_corrections_merge(spark: SparkSession, root: str) -> DataFrame:
    """Merge corrections into a stored copy of the latest match table; unknown-match changes are set aside."""
    store = scratch_folder(spark, "corrections-merge")
    changes = read_raw(spark, root, "match_corrections")
    storage.overwrite_table(latest_matches(spark, root), store, "silver", "matches")
    current = storage.read_table(spark, store, "silver", "matches")
    storage.overwrite_table(corrections.unknown_changes(current, changes), store, "quarantine", "match_corrections")
    # A table cannot be replaced while it is read, so the merged rows are checkpointed first.
    storage.overwrite_table(corrections.match_corrections_merge(current, changes).checkpoint(), store, "silver", "matches")
    return storage.read_table(spark, store, "silver", "matches")


def match_result_history(spark: SparkSession, root: str, store: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Every version of each match result, kept in ``store`` and extended by corrections that it does not have yet."""
    return corrections.keep_result_history(_store(spark, store, "result-history", fmt), latest_matches(spark, root),
                                           read_raw(spark, root, "match_corrections"))


def standings_restatement(spark: SparkSession, root: str) -> DataFrame:
    """How re-sent match files and corrections changed each season's standings since they were first published."""
    raw = read_raw(spark, root, "cricket_matches")
    now = corrections.match_corrections_merge(silver.matches_latest_version(raw), read_raw(spark, root, "match_corrections"))
    return corrections.standings_restatement(silver.matches_first_version(raw), now)


# ---------------------------------------------------------------- innings


def innings_totals(spark: SparkSession, root: str) -> DataFrame:
    return innings.innings_totals(dedup_deliveries(spark, root))


def score_progression(spark: SparkSession, root: str) -> DataFrame:
    return innings.score_progression(dedup_deliveries(spark, root))


def fall_of_wickets(spark: SparkSession, root: str) -> DataFrame:
    return innings.fall_of_wickets(dedup_deliveries(spark, root))


def chase_state(spark: SparkSession, root: str) -> DataFrame:
    return innings.chase_state(latest_matches(spark, root), dedup_deliveries(spark, root))


def partnerships_by_wicket(spark: SparkSession, root: str) -> DataFrame:
    return innings.partnerships_by_wicket(dedup_deliveries(spark, root))


def milestone_balls(spark: SparkSession, root: str) -> DataFrame:
    return innings.milestone_balls(dedup_deliveries(spark, root))


def hat_tricks(spark: SparkSession, root: str) -> DataFrame:
    return innings.hat_tricks(dedup_deliveries(spark, root))


def player_run_value(spark: SparkSession, root: str) -> DataFrame:
    checkpoint_root(spark)
    return situations.player_run_value(dedup_deliveries(spark, root), latest_matches(spark, root))


def match_momentum(spark: SparkSession, root: str) -> DataFrame:
    return situations.match_momentum(dedup_deliveries(spark, root))


def super_over_summary(spark: SparkSession, root: str) -> DataFrame:
    return innings.super_over_summary(dedup_deliveries(spark, root), latest_matches(spark, root))


# ---------------------------------------------------------------- standard scoring


def official_batting_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return official.official_batting_scorecard(dedup_deliveries(spark, root))


def official_bowling_figures(spark: SparkSession, root: str) -> DataFrame:
    return official.official_bowling_figures(dedup_deliveries(spark, root))


def career_batting(spark: SparkSession, root: str) -> DataFrame:
    return official.career_batting(official_batting_scorecard(spark, root))


def career_bowling(spark: SparkSession, root: str) -> DataFrame:
    return official.career_bowling(official_bowling_figures(spark, root))


def batter_vs_bowler(spark: SparkSession, root: str) -> DataFrame:
    return official.batter_vs_bowler(dedup_deliveries(spark, root))


def highest_individual_scores(spark: SparkSession, root: str) -> DataFrame:
    return official.highest_individual_scores(official_batting_scorecard(spark, root), latest_matches(spark, root))


def batter_form_rolling(spark: SparkSession, root: str) -> DataFrame:
    checkpoint_root(spark)
    return official.batter_form_rolling(official_batting_scorecard(spark, root), latest_matches(spark, root))


def player_profile(spark: SparkSession, root: str) -> DataFrame:
    return official.player_profile(read_raw(spark, root, "players"), player_name_resolution(spark, root),
                                   career_batting(spark, root), career_bowling(spark, root))


def fielding_season_stats(spark: SparkSession, root: str) -> DataFrame:
    return records.fielding_season_stats(dedup_deliveries(spark, root), latest_matches(spark, root), read_raw(spark, root, "players"))


def batter_match_features(spark: SparkSession, root: str) -> DataFrame:
    checkpoint_root(spark)
    return records.batter_match_features(official_batting_scorecard(spark, root), innings_totals(spark, root),
                                         latest_matches(spark, root), venue_canonicalize(spark, root))


def opposition_adjusted_ratings(spark: SparkSession, root: str) -> DataFrame:
    checkpoint_root(spark)
    return records.opposition_adjusted_ratings(dedup_deliveries(spark, root))


def highest_team_totals(spark: SparkSession, root: str) -> DataFrame:
    totals = innings_totals(spark, root).where(F.col("inning").isin(1, 2))
    top = top_with_ties(totals, "runs", 20)
    return top.select(F.col("rank").cast("int"), "match_id", "inning", "batting_team", "bowling_team", "runs",
                      "wickets", "overs")


# ---------------------------------------------------------------- seasons


def _season_balls(spark: SparkSession, root: str) -> DataFrame:
    return seasons.with_season(dedup_deliveries(spark, root), latest_matches(spark, root))


def dot_ball_stats(spark: SparkSession, root: str) -> DataFrame:
    return seasons.dot_ball_stats(_season_balls(spark, root))


def boundary_percentage(spark: SparkSession, root: str) -> DataFrame:
    return seasons.boundary_percentage(_season_balls(spark, root))


def extras_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return seasons.extras_breakdown(_season_balls(spark, root))


def dismissal_kind_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return seasons.dismissal_kind_breakdown(_season_balls(spark, root))


def season_runs_rollup(spark: SparkSession, root: str) -> DataFrame:
    return seasons.season_runs_rollup(_season_balls(spark, root))


def phase_pivot(spark: SparkSession, root: str) -> DataFrame:
    return seasons.phase_pivot(_season_balls(spark, root))


def top_run_scorers(spark: SparkSession, root: str) -> DataFrame:
    return seasons.top_run_scorers(_season_balls(spark, root))


def top_wicket_takers(spark: SparkSession, root: str) -> DataFrame:
    return seasons.top_wicket_takers(_season_balls(spark, root))


def nationality_splits(spark: SparkSession, root: str) -> DataFrame:
    return seasons.nationality_splits(_season_balls(spark, root), player_name_resolution(spark, root),
                                      read_raw(spark, root, "players"))


def umpire_appearances(spark: SparkSession, root: str) -> DataFrame:
    return seasons.umpire_appearances(latest_matches(spark, root))


def player_of_match_awards(spark: SparkSession, root: str) -> DataFrame:
    return seasons.player_of_match_awards(latest_matches(spark, root))


# ---------------------------------------------------------------- teams and grounds


def points_table_nrr(spark: SparkSession, root: str) -> DataFrame:
    return teams.points_table_nrr(latest_matches(spark, root), innings_totals(spark, root))


def head_to_head(spark: SparkSession, root: str) -> DataFrame:
    return teams.head_to_head(latest_matches(spark, root))


def winning_streaks(spark: SparkSession, root: str) -> DataFrame:
    checkpoint_root(spark)
    return teams.winning_streaks(latest_matches(spark, root))


def close_finishes(spark: SparkSession, root: str) -> DataFrame:
    return teams.close_finishes(latest_matches(spark, root), innings_totals(spark, root))


def venue_chasing_record(spark: SparkSession, root: str) -> DataFrame:
    matches = latest_matches(spark, root)
    canonical = registry.venue_canonicalize(read_raw(spark, root, "cricket_matches"), read_raw(spark, root, "venues"))
    return teams.venue_chasing_record(matches, canonical, innings_totals(spark, root))


def player_team_spells(spark: SparkSession, root: str) -> DataFrame:
    checkpoint_root(spark)
    return teams.player_team_spells(dedup_deliveries(spark, root), latest_matches(spark, root))


# ---------------------------------------------------------------- live feed


def _classified_feed(spark: SparkSession, root: str) -> DataFrame:
    return feed.classify(read_raw(spark, root, "ball_feed"))


def feed_parse_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Typed ball rows of the valid feed messages; malformed ones go to a quarantine table with a reason."""
    store = scratch_folder(spark, "feed-parse")
    classified = _classified_feed(spark, root)
    storage.overwrite_table(feed.quarantined_messages(classified), store, "quarantine", "ball_feed")
    return feed.valid_messages(classified)


def late_event_report(spark: SparkSession, root: str) -> DataFrame:
    return feed.late_event_report(feed.valid_messages(_classified_feed(spark, root)))


def live_score(spark: SparkSession, root: str) -> DataFrame:
    """The live score table as a batch over the whole feed (the stream's final state)."""
    return feed.live_score(feed.kept_balls(feed.valid_messages(_classified_feed(spark, root), keep_payload=True)))


def balls_including_live(spark: SparkSession, root: str) -> DataFrame:
    return live_balls.balls_including_live(read_raw(spark, root, "deliveries"), read_raw(spark, root, "ball_feed"))


def feed_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return feed.feed_reconciliation(live_score(spark, root), dedup_deliveries(spark, root))


def live_score_stream(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return streams.live_score_stream(spark, raw_path(root, "ball_feed"), store or scratch_folder(spark, "live-score"))


def live_over_summary_stream(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return streams.live_over_summary_stream(spark, raw_path(root, "ball_feed"), store or scratch_folder(spark, "live-overs"))


def feed_volume_windows(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return streams.feed_volume_windows_stream(spark, raw_path(root, "ball_feed"), store or scratch_folder(spark, "feed-volume"))


# ---------------------------------------------------------------- summaries, samples and exports


def approx_distinct_batters(spark: SparkSession, root: str) -> DataFrame:
    balls = seasons.with_season(dedup_deliveries(spark, root), latest_matches(spark, root), ("venue",))
    return summaries.approx_distinct_batters(balls)


def approx_first_innings_quantiles(spark: SparkSession, root: str) -> DataFrame:
    firsts = innings_totals(spark, root).where(F.col("inning") == 1)
    venues = latest_matches(spark, root).select(F.col("id").alias("match_id"), "venue")
    return summaries.approx_first_innings_quantiles(firsts.join(venues, "match_id", "inner"))


def stratified_delivery_sample(spark: SparkSession, root: str) -> DataFrame:
    return summaries.stratified_delivery_sample(_season_balls(spark, root))


def approx_top_run_scorers(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """All-time run leaders from a stored summary, into which newly landed balls are merged first."""
    summary = summaries.merge_run_summary(spark, store or scratch_folder(spark, "run-summary"), read_raw(spark, root, "deliveries"))
    return summaries.approx_top_run_scorers(summary)


def season_partitioned_export(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    seasons_of = latest_matches(spark, root).select(F.col("id").alias("match_id"), "season")
    # Looking seasons up in a hash table spares a sort of all balls.
    balls = deliveries_dedup(spark, root).join(seasons_of.hint("shuffle_hash"), "match_id", "left")
    return summaries.season_partitioned_export(spark, balls, store or scratch_folder(spark, "season-export"))


# ---------------------------------------------------------------- models


def _chase_rows(spark: SparkSession, root: str) -> DataFrame:
    matches = latest_matches(spark, root)
    state = innings.chase_state(matches, dedup_deliveries(spark, root))
    return state.join(matches.select(F.col("id").alias("match_id"), "match_year"), "match_id", "inner")


def win_probability_model(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Fit the chase model on seasons to 2023, keep it in ``store`` for the live scorer, and score 2024-2026."""
    return models.win_probability_model(_chase_rows(spark, root), f"{store or scratch_folder(spark, 'chase-model')}/chase_model")


def first_innings_projection(spark: SparkSession, root: str) -> DataFrame:
    checkpoint_root(spark)
    matches = latest_matches(spark, root).select(F.col("id").alias("match_id"), "match_year")
    deliveries = dedup_deliveries(spark, root)
    states = models.state_after_balls(innings.score_progression(deliveries))
    totals = innings.innings_totals(deliveries).where(F.col("inning") == 1).select("match_id", "runs")
    rows = states.join(totals, "match_id", "inner").join(matches, "match_id", "inner")
    return models.first_innings_projection(rows)


def live_win_probability_stream(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Score live chases ball by ball from the feed with the chase model kept in ``store``; without one, fit and keep it first."""
    store = store or scratch_folder(spark, "live-win-probability")
    path = f"{store}/chase_model"
    if not storage.path_exists(spark, path):
        models.fit_chase_model(_chase_rows(spark, root)).write().save(path)
    return streams.live_win_probability_stream(spark, raw_path(root, "ball_feed"), f"{store}/live_win_probability",
                                               PipelineModel.load(path), latest_matches(spark, root))


def dismissal_graph_rank(spark: SparkSession, root: str) -> DataFrame:
    checkpoint_root(spark)
    return graph.dismissal_graph_rank(dedup_deliveries(spark, root))


# ---------------------------------------------------------------- incremental maintenance


def deliveries_incremental_merge(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return incremental.deliveries_incremental_merge(spark, read_raw(spark, root, "deliveries"),
                                                    store or scratch_folder(spark, "deliveries-merge"))


def incremental_gold_refresh(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Batting scorecard kept in ``store``: later runs recompute only matches with new balls, match rows or corrections."""
    corrected = read_raw(spark, root, "match_corrections")
    matches = corrections.match_corrections_merge(latest_matches(spark, root), corrected)
    landed = read_raw(spark, root, "cricket_matches").select(F.col("id").alias("match_id"), F.col("loaded_at").alias("changed_at"))
    return incremental.incremental_gold_refresh(
        spark, read_raw(spark, root, "deliveries"), matches, {"match_rows": landed, "corrections": corrected},
        store or scratch_folder(spark, "incremental-gold"))


# ---------------------------------------------------------------- further reports


def bowler_phase_economy(spark: SparkSession, root: str) -> DataFrame:
    return seasons.bowler_phase_economy(_season_balls(spark, root))


def batting_position_stats(spark: SparkSession, root: str) -> DataFrame:
    positions = official.batting_positions(official.batting_lines(dedup_deliveries(spark, root)))
    return official.batting_position_stats(positions, latest_matches(spark, root))
