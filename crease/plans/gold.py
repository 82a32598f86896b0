"""Gold layer: the eleven analytics tables, by the project's own counting rules.

The rules deliberately differ from official scoring in places (wides count as
balls faced, byes are charged to the bowler, run outs credit the bowler,
``overs_bowled`` is a decimal, a five counts as a boundary); the standard-scoring
cards live in :mod:`crease.plans.official`.

Batting and bowling measures are defined once, at the innings grain. The
season tables roll up from that grain; each branch reads only the columns it
needs from the ball table, and distinct counts run as two-level aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions import band, count_where, flag, guarded_ratio, pair_key, pct, per_over, phase, ratio, split_by
from crease.plans.silver import CLEAN_MATCHES_SQL, ENRICH_DELIVERIES_SQL
from crease.plans.sqltext import bsum, cnt, div, r

c = F.col

# ---------------------------------------------------------------- match tables


def match_summary(matches: DataFrame) -> DataFrame:
    """One row per match row: context, result, whether the toss winner won, and the margin by kind."""
    return matches.select(
        c("id").alias("match_id"), "season", "match_year", "match_month", "city", "venue", "date",
        "team1", "team2", "toss_winner", "toss_decision", "winner", "result", "result_margin",
        "target_runs", "target_overs", "is_super_over", "method", "player_of_match", "umpire1", "umpire2",
        flag(c("winner") == c("toss_winner")).alias("toss_winner_won_match"),
        split_by("result", "runs", "result_margin").cast("double").alias("winning_margin_runs"),
        split_by("result", "wickets", "result_margin").cast("double").alias("winning_margin_wickets"),
    )


def team_appearances(matches: DataFrame, keep: list[str]) -> DataFrame:
    """One row per team per match row (team1 and team2 stacked), read in a single scan."""
    return matches.select(*keep, F.explode(F.array(c("team1"), c("team2"))).alias("team"))


def team_season_stats(matches: DataFrame) -> DataFrame:
    """Matches, wins, losses, no-results, points and win percentage per season and team.

    A tie without a winner is a loss for both sides; a NULL result is neither
    a loss nor a no-result.
    """
    teams = team_appearances(matches, ["season", "winner", "result"])
    stats = teams.groupBy("season", "team").agg(
        F.count(F.lit(1)).alias("matches_played"),
        count_where(c("team") == c("winner")).alias("wins"),
        count_where((c("team") != c("winner")) & (c("result") != "no result")).alias("losses"),
        count_where(c("result") == "no result").alias("no_results"),
    )
    return stats.select(
        "season", "team", "matches_played", "wins", "losses", "no_results",
        (c("wins") * 2 + c("no_results")).alias("points"),
        pct("wins", "matches_played").alias("win_pct"),
    )


def toss_analysis(matches: DataFrame) -> DataFrame:
    """How often the toss winner also won, per season and toss decision (no-results included)."""
    stats = matches.groupBy("season", "toss_decision").agg(
        F.count(F.lit(1)).alias("toss_count"),
        count_where(c("winner") == c("toss_winner")).alias("toss_winner_also_won"),
    )
    return stats.withColumn("toss_win_match_pct", pct("toss_winner_also_won", "toss_count"))


def toss_venue_analysis(matches: DataFrame) -> DataFrame:
    """How often the toss winner also won, per ground (as written) and toss decision."""
    stats = matches.groupBy("venue", "toss_decision").agg(
        F.count(F.lit(1)).alias("count"),
        count_where(c("winner") == c("toss_winner")).alias("won"),
    )
    return stats.withColumn("win_pct", pct("won", "count"))


# ---------------------------------------------------------------- batting

BATTING_KEYS = ["match_id", "season", "inning", "batting_team", "batter"]


def batting_innings(enriched: DataFrame, with_dismissal: bool = True) -> DataFrame:
    """Batting measures per innings grain, plus the hidden ``_best_ball`` (most runs off one ball).

    ``with_dismissal`` adds the dismissal kind, fielder and bowler of the
    group's earliest ball (smallest over, ball, then values), which needs a
    sort-based aggregate; the season roll-up does without it.
    """
    measures = [
        F.sum("batsman_runs").alias("runs_scored"),
        F.count("ball").alias("balls_faced"),
        F.sum("is_four").alias("fours"),
        F.sum("is_six").alias("sixes"),
        F.sum("is_boundary").alias("boundaries"),
        count_where(c("player_dismissed") == c("batter")).alias("got_out"),
        F.max("batsman_runs").alias("_best_ball"),
    ]
    if with_dismissal:
        measures.append(F.min(F.struct("over", "ball", "dismissal_kind", "fielder", "bowler")).alias("_first"))
    return enriched.groupBy(*BATTING_KEYS).agg(*measures)


def batting_card(innings: DataFrame) -> DataFrame:
    runs = c("runs_scored")
    return innings.select(
        *BATTING_KEYS, "runs_scored", "balls_faced", "fours", "sixes", "boundaries", "got_out",
        c("_first.dismissal_kind").alias("dismissal_kind"),
        c("_first.fielder").alias("fielder"),
        c("_first.bowler").alias("dismissed_by"),
        pct("runs_scored", "balls_faced").alias("strike_rate"),
        band(runs, 50, 100).alias("is_fifty"),
        band(runs, 100).alias("is_hundred"),
        flag((runs == 0) & (c("got_out") == 1)).alias("is_duck"),
    )


def batting_scorecard(enriched: DataFrame) -> DataFrame:
    """A batter's line per innings: runs, balls (wides included), boundaries, dismissal, milestones."""
    return batting_card(batting_innings(enriched))


def batter_season_stats(enriched: DataFrame) -> DataFrame:
    """Season batting rows per batter and team, with milestones per batter (all teams) attached."""
    return batter_seasons(batting_innings(enriched, with_dismissal=False))


def _over_all_teams(player: str, values: dict[str, F.Column]) -> list[F.Column]:
    """Season values of a player over the rows of all their teams; NULL where season or player is NULL."""
    known = c("season").isNotNull() & c(player).isNotNull()
    same = Window.partitionBy("season", player)
    return [F.when(known, value.over(same)).alias(name) for name, value in values.items()]


def batter_seasons(innings: DataFrame) -> DataFrame:
    """Roll :func:`batting_innings` up to seasons in one aggregation.

    Milestones belong to a batter's whole season, so they are combined over
    the few rows (one a team) that the aggregation leaves of it.
    """
    runs = c("runs_scored")
    totals = innings.groupBy("season", "batting_team", "batter").agg(
        F.count_distinct("match_id").alias("matches"),
        F.sum("balls_faced").alias("balls_faced"),
        F.sum("runs_scored").alias("runs_scored"),
        F.max("_best_ball").alias("highest_score_ball"),
        F.sum("fours").alias("fours"),
        F.sum("sixes").alias("sixes"),
        F.sum("boundaries").alias("boundaries"),
        F.sum("got_out").alias("dismissals"),
        F.max("runs_scored").alias("_highest"),
        count_where((runs >= 50) & (runs < 100)).alias("_fifties"),
        count_where(runs >= 100).alias("_hundreds"),
        count_where((runs == 0) & (c("got_out") == 1)).alias("_ducks"),
    )
    return totals.select(
        "season", "batter", "batting_team", "matches", "balls_faced", "runs_scored",
        "highest_score_ball", "fours", "sixes", "boundaries", "dismissals",
        guarded_ratio("runs_scored", "dismissals", 2, c("runs_scored").cast("double")).alias("batting_avg"),
        pct("runs_scored", "balls_faced").alias("strike_rate"),
        *_over_all_teams("batter", {"highest_score": F.max("_highest"), "fifties": F.sum("_fifties"),
                                    "hundreds": F.sum("_hundreds"), "ducks": F.sum("_ducks")}),
    )


# ---------------------------------------------------------------- bowling

BOWLING_KEYS = ["match_id", "season", "inning", "bowling_team", "bowler"]


def bowling_innings(enriched: DataFrame) -> DataFrame:
    """Bowling counts per innings grain (balls, runs, wickets, extras, distinct overs)."""
    extras = c("extras_type")
    return enriched.groupBy(*BOWLING_KEYS).agg(
        F.count("ball").alias("balls_bowled"),
        F.sum("total_runs").alias("runs_conceded"),
        F.sum("is_wicket").alias("wickets"),
        count_where(extras == "wides").alias("wides"),
        count_where(extras == "noballs").alias("no_balls"),
        F.sum(F.when(extras == "none", c("total_runs")).otherwise(F.lit(0))).alias("dot_runs"),
        F.count_distinct("over").alias("overs_bowled_raw"),
    )


def _bowling_rates() -> list:
    return [
        ratio("balls_bowled", F.lit(6), 1).alias("overs_bowled"),
        per_over("runs_conceded", "balls_bowled").alias("economy_rate"),
        guarded_ratio("runs_conceded", "wickets").alias("bowling_avg"),
        guarded_ratio("balls_bowled", "wickets").alias("bowling_sr"),
    ]


def bowling_scorecard(enriched: DataFrame) -> DataFrame:
    """A bowler's line per innings: balls, runs (byes included), wickets (run outs included), rates, hauls."""
    return bowling_innings(enriched).select(
        *BOWLING_KEYS, "balls_bowled", "runs_conceded", "wickets", "wides", "no_balls", "dot_runs",
        "overs_bowled_raw", *_bowling_rates(),
        band("wickets", 3, 5).alias("is_three_wicket_haul"),
        band("wickets", 5).alias("is_five_wicket_haul"),
    )


def bowler_season_stats(enriched: DataFrame) -> DataFrame:
    """Season bowling rows per bowler and team, with best figures and hauls per bowler attached."""
    return bowler_seasons(bowling_innings(enriched))


def bowler_seasons(innings: DataFrame) -> DataFrame:
    """Roll :func:`bowling_innings` (or a stored bowling scorecard) up to seasons in one aggregation."""
    wickets = c("wickets")
    totals = innings.groupBy("season", "bowling_team", "bowler").agg(
        F.count_distinct("match_id").alias("matches"),
        F.sum("balls_bowled").alias("balls_bowled"),
        F.sum("runs_conceded").alias("runs_conceded"),
        F.sum("wickets").alias("wickets"),
        F.sum("wides").alias("wides"),
        F.sum("no_balls").alias("no_balls"),
        F.max("wickets").alias("_best"),
        count_where(wickets >= 5).alias("_fives"),
        count_where((wickets >= 3) & (wickets < 5)).alias("_threes"),
    )
    return totals.select(
        "season", "bowler", "bowling_team", "matches", "balls_bowled", "runs_conceded", "wickets",
        "wides", "no_balls", *_bowling_rates(),
        *_over_all_teams("bowler", {"best_bowling_wickets": F.max("_best"), "five_wicket_hauls": F.sum("_fives"),
                                    "three_wicket_hauls": F.sum("_threes")}),
    )


# ---------------------------------------------------------------- other ball aggregates


def partnership_stats(enriched: DataFrame) -> DataFrame:
    """Runs off the bat per unordered pair of batters at the crease, per innings."""
    with_pair = enriched.withColumn("pair", pair_key("batter", "non_striker"))
    stats = with_pair.groupBy("match_id", "season", "inning", "batting_team", "pair").agg(
        F.sum("batsman_runs").alias("partnership_runs"),
        F.count("ball").alias("balls"),
        F.sum("is_four").alias("fours"),
        F.sum("is_six").alias("sixes"),
    )
    return stats.withColumn("partnership_sr", pct("partnership_runs", "balls"))


def venue_stats(enriched: DataFrame) -> DataFrame:
    """Scoring per ground, city and innings number; 'per match' means are per innings number."""
    stats = enriched.groupBy("venue", "city", "inning").agg(
        F.count_distinct("match_id").alias("matches_played"),
        F.sum("total_runs").alias("total_runs"),
        F.sum("batsman_runs").alias("batting_runs"),
        F.sum("extra_runs").alias("extra_runs"),
        F.sum("is_wicket").alias("wickets"),
        F.sum("is_four").alias("fours"),
        F.sum("is_six").alias("sixes"),
        F.count("ball").alias("balls_bowled"),
    )
    return stats.select(
        "*",
        ratio("total_runs", "matches_played").alias("avg_runs_per_match"),
        ratio("wickets", "matches_played").alias("avg_wickets_per_match"),
        per_over("total_runs", "balls_bowled").alias("run_rate"),
    )


def phase_stats(enriched: DataFrame) -> DataFrame:
    """Scoring per innings in the Powerplay (over <= 6), Middle (7-15) and Death phases."""
    stats = enriched.withColumn("phase", phase("over")).groupBy(
        "match_id", "season", "inning", "batting_team", "bowling_team", "phase").agg(
        F.count("ball").alias("balls"),
        F.sum("total_runs").alias("runs"),
        F.sum("batsman_runs").alias("batting_runs"),
        F.sum("extra_runs").alias("extras"),
        F.sum("is_wicket").alias("wickets"),
        F.sum("is_four").alias("fours"),
        F.sum("is_six").alias("sixes"),
    )
    return stats.withColumn("run_rate", per_over("runs", "balls"))


GOLD_TABLES = [
    "match_summary", "batting_scorecard", "bowling_scorecard", "team_season_stats", "batter_season_stats",
    "bowler_season_stats", "partnership_stats", "venue_stats", "toss_analysis", "toss_venue_analysis",
    "phase_stats",
]

# ---------------------------------------------------------------- statements of what each table holds

_M = f"({CLEAN_MATCHES_SQL}) m"
_E = f"({ENRICH_DELIVERIES_SQL}) e"

MATCH_SUMMARY_SQL = f"""
SELECT id AS match_id, season, match_year, match_month, city, venue, date, team1, team2, toss_winner,
       toss_decision, winner, result, result_margin, target_runs, target_overs, is_super_over, method,
       player_of_match, umpire1, umpire2,
       CASE WHEN winner = toss_winner THEN 1 ELSE 0 END AS toss_winner_won_match,
       CASE WHEN result = 'runs' THEN result_margin END AS winning_margin_runs,
       CASE WHEN result = 'wickets' THEN result_margin END AS winning_margin_wickets
FROM {_M}"""

TEAM_SEASON_STATS_SQL = f"""
SELECT season, team, matches_played, wins, losses, no_results, wins * 2 + no_results AS points,
       {r(div('wins', 'matches_played') + ' * 100', 2)} AS win_pct
FROM (SELECT season, team, COUNT(*) AS matches_played, {cnt('team = winner')} AS wins,
             {cnt("team <> winner AND result <> 'no result'")} AS losses,
             {cnt("result = 'no result'")} AS no_results
      FROM (SELECT season, team1 AS team, winner, result FROM {_M}
            UNION ALL SELECT season, team2 AS team, winner, result FROM {_M})
      GROUP BY season, team)"""

TOSS_ANALYSIS_SQL = f"""
SELECT season, toss_decision, COUNT(*) AS toss_count, {cnt('winner = toss_winner')} AS toss_winner_also_won,
       {r(div(cnt('winner = toss_winner'), 'COUNT(*)') + ' * 100', 2)} AS toss_win_match_pct
FROM {_M} GROUP BY season, toss_decision"""

TOSS_VENUE_ANALYSIS_SQL = f"""
SELECT venue, toss_decision, COUNT(*) AS "count", {cnt('winner = toss_winner')} AS won,
       {r(div(cnt('winner = toss_winner'), 'COUNT(*)') + ' * 100', 2)} AS win_pct
FROM {_M} GROUP BY venue, toss_decision"""

BATTING_SCORECARD_SQL = f"""
SELECT match_id, season, inning, batting_team, batter,
       {bsum('batsman_runs')} AS runs_scored, COUNT(ball) AS balls_faced, {bsum('is_four')} AS fours,
       {bsum('is_six')} AS sixes, {bsum('is_boundary')} AS boundaries,
       {cnt('player_dismissed = batter')} AS got_out,
       first(dismissal_kind ORDER BY "over", ball, dismissal_kind, fielder, bowler) AS dismissal_kind,
       first(fielder ORDER BY "over", ball, dismissal_kind, fielder, bowler) AS fielder,
       first(bowler ORDER BY "over", ball, dismissal_kind, fielder, bowler) AS dismissed_by,
       {r(div('SUM(batsman_runs)', 'COUNT(ball)') + ' * 100', 2)} AS strike_rate,
       CASE WHEN SUM(batsman_runs) >= 50 AND SUM(batsman_runs) < 100 THEN 1 ELSE 0 END AS is_fifty,
       CASE WHEN SUM(batsman_runs) >= 100 THEN 1 ELSE 0 END AS is_hundred,
       CASE WHEN SUM(batsman_runs) = 0 AND {cnt('player_dismissed = batter')} = 1 THEN 1 ELSE 0 END AS is_duck
FROM {_E} GROUP BY match_id, season, inning, batting_team, batter"""

_BOWLING_INNINGS_SQL = f"""
SELECT match_id, season, inning, bowling_team, bowler, COUNT(ball) AS balls_bowled,
       {bsum('total_runs')} AS runs_conceded, {bsum('is_wicket')} AS wickets,
       {cnt("extras_type = 'wides'")} AS wides, {cnt("extras_type = 'noballs'")} AS no_balls,
       {bsum("CASE WHEN extras_type = 'none' THEN total_runs ELSE 0 END")} AS dot_runs,
       COUNT(DISTINCT "over") AS overs_bowled_raw
FROM {_E} GROUP BY match_id, season, inning, bowling_team, bowler"""


def _bowling_rates_sql() -> str:
    return f"""{r(div('balls_bowled', '6'), 1)} AS overs_bowled,
       {r(div('runs_conceded', div('balls_bowled', '6')), 2)} AS economy_rate,
       CASE WHEN wickets > 0 THEN {r(div('runs_conceded', 'wickets'), 2)} END AS bowling_avg,
       CASE WHEN wickets > 0 THEN {r(div('balls_bowled', 'wickets'), 2)} END AS bowling_sr"""


BOWLING_SCORECARD_SQL = f"""
SELECT match_id, season, inning, bowling_team, bowler, balls_bowled, runs_conceded, wickets, wides, no_balls,
       dot_runs, overs_bowled_raw, {_bowling_rates_sql()},
       CASE WHEN wickets >= 3 AND wickets < 5 THEN 1 ELSE 0 END AS is_three_wicket_haul,
       CASE WHEN wickets >= 5 THEN 1 ELSE 0 END AS is_five_wicket_haul
FROM ({_BOWLING_INNINGS_SQL})"""

BATTER_SEASON_STATS_SQL = f"""
WITH a AS (
  SELECT season, batting_team, batter, COUNT(DISTINCT match_id) AS matches, COUNT(ball) AS balls_faced,
         {bsum('batsman_runs')} AS runs_scored, max(batsman_runs) AS highest_score_ball,
         {bsum('is_four')} AS fours, {bsum('is_six')} AS sixes, {bsum('is_boundary')} AS boundaries,
         {cnt('player_dismissed = batter')} AS dismissals
  FROM {_E} GROUP BY season, batting_team, batter),
b AS (
  SELECT season, batter, max(runs_scored) AS highest_score, {bsum('is_fifty')} AS fifties,
         {bsum('is_hundred')} AS hundreds, {bsum('is_duck')} AS ducks
  FROM ({BATTING_SCORECARD_SQL}) GROUP BY season, batter)
SELECT a.season, a.batter, a.batting_team, matches, balls_faced, runs_scored, highest_score_ball, fours, sixes,
       boundaries, dismissals,
       CASE WHEN dismissals > 0 THEN {r(div('runs_scored', 'dismissals'), 2)}
            ELSE CAST(runs_scored AS DOUBLE) END AS batting_avg,
       {r(div('runs_scored', 'balls_faced') + ' * 100', 2)} AS strike_rate,
       highest_score, fifties, hundreds, ducks
FROM a LEFT JOIN b ON a.season = b.season AND a.batter = b.batter"""

BOWLER_SEASON_STATS_SQL = f"""
WITH a AS (
  SELECT season, bowling_team, bowler, COUNT(DISTINCT match_id) AS matches, COUNT(ball) AS balls_bowled,
         {bsum('total_runs')} AS runs_conceded, {bsum('is_wicket')} AS wickets,
         {cnt("extras_type = 'wides'")} AS wides, {cnt("extras_type = 'noballs'")} AS no_balls
  FROM {_E} GROUP BY season, bowling_team, bowler),
b AS (
  SELECT season, bowler, max(wickets) AS best_bowling_wickets, {bsum('is_five_wicket_haul')} AS five_wicket_hauls,
         {bsum('is_three_wicket_haul')} AS three_wicket_hauls
  FROM ({BOWLING_SCORECARD_SQL}) GROUP BY season, bowler)
SELECT a.season, a.bowler, a.bowling_team, matches, balls_bowled, runs_conceded, wickets, wides, no_balls,
       {_bowling_rates_sql()}, best_bowling_wickets, five_wicket_hauls, three_wicket_hauls
FROM a LEFT JOIN b ON a.season = b.season AND a.bowler = b.bowler"""

PARTNERSHIP_STATS_SQL = f"""
SELECT match_id, season, inning, batting_team, pair, {bsum('batsman_runs')} AS partnership_runs,
       COUNT(ball) AS balls, {bsum('is_four')} AS fours, {bsum('is_six')} AS sixes,
       {r(div('SUM(batsman_runs)', 'COUNT(ball)') + ' * 100', 2)} AS partnership_sr
FROM (SELECT *, CASE WHEN batter < non_striker THEN concat_ws('_', batter, non_striker)
                     ELSE concat_ws('_', non_striker, batter) END AS pair FROM {_E})
GROUP BY match_id, season, inning, batting_team, pair"""

VENUE_STATS_SQL = f"""
SELECT venue, city, inning, COUNT(DISTINCT match_id) AS matches_played, {bsum('total_runs')} AS total_runs,
       {bsum('batsman_runs')} AS batting_runs, {bsum('extra_runs')} AS extra_runs, {bsum('is_wicket')} AS wickets,
       {bsum('is_four')} AS fours, {bsum('is_six')} AS sixes, COUNT(ball) AS balls_bowled,
       {r(div('SUM(total_runs)', 'COUNT(DISTINCT match_id)'), 2)} AS avg_runs_per_match,
       {r(div('SUM(is_wicket)', 'COUNT(DISTINCT match_id)'), 2)} AS avg_wickets_per_match,
       {r(div('SUM(total_runs)', div('COUNT(ball)', '6')), 2)} AS run_rate
FROM {_E} GROUP BY venue, city, inning"""

PHASE_STATS_SQL = f"""
SELECT match_id, season, inning, batting_team, bowling_team, phase, COUNT(ball) AS balls,
       {bsum('total_runs')} AS runs, {bsum('batsman_runs')} AS batting_runs, {bsum('extra_runs')} AS extras,
       {bsum('is_wicket')} AS wickets, {bsum('is_four')} AS fours, {bsum('is_six')} AS sixes,
       {r(div('SUM(total_runs)', div('COUNT(ball)', '6')), 2)} AS run_rate
FROM (SELECT *, CASE WHEN "over" <= 6 THEN 'Powerplay' WHEN "over" >= 7 AND "over" <= 15 THEN 'Middle'
                     ELSE 'Death' END AS phase FROM {_E})
GROUP BY match_id, season, inning, batting_team, bowling_team, phase"""
