"""Innings-level analytics over the de-duplicated ball table, by standard scoring.

Ball order within an innings is (over, ball), unique after de-duplication.
Running values use window frames partitioned by (match_id, inning): an
innings holds a few hundred balls at most, so no partition grows with the
data; per-innings aggregates that follow reuse that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions import (
    balls_quota,
    count_where,
    flag,
    is_counted_wicket,
    is_credited_wicket,
    is_legal,
    overs_text,
    per_over,
)
from crease.plans.silver import DEDUP_DELIVERIES_CTE, LATEST_MATCHES_CTE
from crease.plans.sqltext import CREDITED, bsum, cnt, counted, legal, overs

c = F.col
INNINGS = ["match_id", "inning"]


def _ball_order() -> Window:
    return Window.partitionBy(*INNINGS).orderBy("over", "ball")


def innings_totals(deliveries: DataFrame) -> DataFrame:
    """Each innings' runs, extras, wickets (retirements excluded), legal balls, overs and run rate."""
    totals = deliveries.groupBy(*INNINGS).agg(
        F.min("batting_team").alias("batting_team"),
        F.min("bowling_team").alias("bowling_team"),
        F.sum("total_runs").alias("runs"),
        F.sum("extra_runs").alias("extras"),
        count_where(is_counted_wicket()).alias("wickets"),
        count_where(is_legal()).alias("legal_balls"),
    )
    return totals.select("*", overs_text("legal_balls").alias("overs"),
                         per_over("runs", "legal_balls", None).alias("run_rate"))


def score_progression(deliveries: DataFrame) -> DataFrame:
    """Ball-by-ball running runs, wickets and legal balls of every innings."""
    upto = _ball_order().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return deliveries.select(
        *INNINGS, "over", "ball",
        F.sum("total_runs").over(upto).alias("cum_runs"),
        F.sum(flag(is_counted_wicket())).over(upto).cast("bigint").alias("cum_wickets"),
        F.sum(flag(is_legal())).over(upto).cast("bigint").alias("cum_legal_balls"),
    )


def fall_of_wickets(deliveries: DataFrame) -> DataFrame:
    """The score, over and ball at which each wicket of an innings fell."""
    upto = _ball_order().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = is_counted_wicket()
    running = deliveries.select(
        "*", counted.alias("_out"),
        F.sum("total_runs").over(upto).alias("score"),
        F.sum(flag(counted)).over(upto).alias("_n"))
    return running.where(c("_out")).select(
        *INNINGS, c("_n").cast("int").alias("wicket_number"), "score", "over", "ball",
        c("player_dismissed").alias("player_out"), "dismissal_kind", "bowler")


def chase_state(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The state before each ball of a chase: runs needed, balls and wickets left, required rate, outcome.

    Only second innings of matches with a target count; a match table row per
    id is expected (the latest landed version).
    """
    targets = matches.where(c("target_runs").isNotNull() & c("target_overs").isNotNull()).select(
        c("id").alias("match_id"), "target_runs", balls_quota("target_overs").alias("quota"),
        F.trim(c("winner")).alias("_winner"))
    chase = deliveries.where(c("inning") == 2).join(targets, "match_id", "inner")
    before = _ball_order().rowsBetween(Window.unboundedPreceding, -1)
    state = chase.select(
        "match_id", "over", "ball", c("batting_team").alias("chasing_team"), "target_runs", "quota", "_winner",
        F.coalesce(F.sum("total_runs").over(before), F.lit(0)).alias("_scored"),
        F.coalesce(F.sum(flag(is_legal())).over(before), F.lit(0)).alias("_legal"),
        F.coalesce(F.sum(flag(is_counted_wicket())).over(before), F.lit(0)).alias("_out"))
    balls_left = (c("quota") - c("_legal")).cast("bigint")
    runs_needed = (c("target_runs") - c("_scored")).cast("bigint")
    return state.select(
        "match_id", "over", "ball", "chasing_team", runs_needed.alias("runs_needed"),
        balls_left.alias("balls_left"), (10 - c("_out")).cast("bigint").alias("wickets_left"),
        F.when(balls_left > 0, runs_needed / (balls_left / 6)).alias("required_rate"),
        flag(c("_winner") == F.trim(c("chasing_team"))).alias("chase_won"),
    )


def targets_from_first_innings(deliveries: DataFrame, overs: float = 20.0) -> DataFrame:
    """Chase targets for :func:`chase_state` of matches without a match row: one more than the first innings made, in full ``overs``."""
    made = deliveries.where(c("inning") == 1).groupBy(c("match_id").alias("id")).agg((F.sum("total_runs") + 1).cast("int").alias("target_runs"))
    return made.select("id", "target_runs", F.lit(overs).alias("target_overs"), F.lit(None).cast("string").alias("winner"))


def partnerships_by_wicket(deliveries: DataFrame) -> DataFrame:
    """Runs and legal balls added between consecutive falls of wicket (retirements close one too).

    The partnership number of a ball is one more than the wicket rows before
    it; the grouping that follows keeps the innings partitioning of the
    window, so it adds no shuffle.
    """
    before = _ball_order().rowsBetween(Window.unboundedPreceding, -1)
    numbered = deliveries.select(
        "*", (F.coalesce(F.sum(flag(c("is_wicket") == 1)).over(before), F.lit(0)) + 1).alias("wicket_number"))
    stands = numbered.groupBy(*INNINGS, "wicket_number").agg(
        F.min(F.struct("over", "ball", "batter", "non_striker")).alias("_first"),
        F.sum("total_runs").alias("runs"),
        count_where(is_legal()).alias("legal_balls"),
        F.max(flag(c("is_wicket") == 1)).alias("ended_by_wicket"),
    )
    return stands.select(
        *INNINGS, c("wicket_number").cast("int"),
        F.least("_first.batter", "_first.non_striker").alias("batter_a"),
        F.greatest("_first.batter", "_first.non_striker").alias("batter_b"),
        "runs", "legal_balls", "ended_by_wicket")


def milestone_balls(deliveries: DataFrame, milestones: tuple[int, ...] = (50, 100)) -> DataFrame:
    """The ball on which each batter reached fifty and a hundred in an innings, and balls it took.

    Runs never decrease a batter's total, so the reaching ball is the one where
    the running total crosses the milestone: one window pass, no second ranking.
    """
    order = Window.partitionBy("match_id", "inning", "batter").orderBy("over", "ball").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    running = deliveries.select(
        "match_id", "inning", "batter", "over", "ball", "batsman_runs",
        F.sum("batsman_runs").over(order).alias("runs_at"),
        F.sum(flag(c("extras_type") != "wides")).over(order).cast("bigint").alias("balls_taken"))
    crossed = running.select("*", F.explode(F.array(*[F.lit(m) for m in milestones])).alias("milestone"))
    return crossed.where((c("runs_at") >= c("milestone")) & (c("runs_at") - c("batsman_runs") < c("milestone"))
                         ).select("match_id", "inning", "batter", "milestone", "over", "ball", "balls_taken",
                                  "runs_at")


def hat_tricks(deliveries: DataFrame) -> DataFrame:
    """Credited wickets on three consecutive legal deliveries of one bowler in one match."""
    order = Window.partitionBy("match_id", "bowler").orderBy("inning", "over", "ball")
    legal = deliveries.where(is_legal()).select("match_id", "bowler", "inning", "over", "ball",
                                                is_credited_wicket().alias("_w"))
    streak = legal.select("*", F.lag("_w", 1).over(order).alias("_w1"), F.lag("_w", 2).over(order).alias("_w2"))
    return streak.where(c("_w") & c("_w1") & c("_w2")).select("match_id", "bowler", "inning", "over", "ball")


def super_over_summary(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Each super over: both sides' runs and wickets, the side ahead, and the recorded winner."""
    i3, i4 = c("inning") == 3, c("inning") == 4
    sides = deliveries.where(c("inning").isin(3, 4)).groupBy("match_id").agg(
        F.min(F.when(i3, c("batting_team"))).alias("team_3"),
        F.sum(F.when(i3, c("total_runs"))).alias("runs_3"),
        count_where(i3 & (c("is_wicket") == 1)).alias("wickets_3"),
        F.min(F.when(i4, c("batting_team"))).alias("team_4"),
        F.sum(F.when(i4, c("total_runs"))).alias("runs_4"),
        count_where(i4 & (c("is_wicket") == 1)).alias("wickets_4"),
    )
    recorded = matches.select(c("id").alias("match_id"), c("winner").alias("recorded_winner"))
    joined = sides.join(recorded, "match_id", "left")
    leader = (F.when(c("runs_3") > c("runs_4"), c("team_3")).when(c("runs_4") > c("runs_3"), c("team_4")))
    return joined.select("match_id", "team_3", "runs_3", "wickets_3", "team_4", "runs_4", "wickets_4",
                         leader.alias("so_leader"), "recorded_winner")


# ---------------------------------------------------------------- statements

_QUOTA = "(CAST(floor(target_overs) AS BIGINT) * 6 + CAST(round((target_overs - floor(target_overs)) * 10) AS BIGINT))"

INNINGS_TOTALS_SQL = f"""
WITH {DEDUP_DELIVERIES_CTE}
SELECT match_id, inning, min(batting_team) AS batting_team, min(bowling_team) AS bowling_team,
       {bsum('total_runs')} AS runs, {bsum('extra_runs')} AS extras, {cnt(counted())} AS wickets,
       {cnt(legal())} AS legal_balls, {overs(cnt(legal()))} AS overs,
       CAST(SUM(total_runs) AS DOUBLE) / NULLIF({cnt(legal())} / 6, 0) AS run_rate
FROM dd GROUP BY match_id, inning"""

SCORE_PROGRESSION_SQL = f"""
WITH {DEDUP_DELIVERIES_CTE}
SELECT match_id, inning, "over", ball, CAST(SUM(total_runs) OVER w AS BIGINT) AS cum_runs,
       CAST(SUM(CASE WHEN {counted()} THEN 1 ELSE 0 END) OVER w AS BIGINT) AS cum_wickets,
       CAST(SUM(CASE WHEN {legal()} THEN 1 ELSE 0 END) OVER w AS BIGINT) AS cum_legal_balls
FROM dd WINDOW w AS (PARTITION BY match_id, inning ORDER BY "over", ball
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

FALL_OF_WICKETS_SQL = f"""
WITH {DEDUP_DELIVERIES_CTE},
r AS (SELECT *, {counted()} AS out_, CAST(SUM(total_runs) OVER w AS BIGINT) AS score,
             SUM(CASE WHEN {counted()} THEN 1 ELSE 0 END) OVER w AS n
      FROM dd WINDOW w AS (PARTITION BY match_id, inning ORDER BY "over", ball
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT match_id, inning, CAST(n AS INTEGER) AS wicket_number, score, "over", ball,
       player_dismissed AS player_out, dismissal_kind, bowler FROM r WHERE out_"""

CHASE_STATE_SQL = f"""
WITH {LATEST_MATCHES_CTE}, {DEDUP_DELIVERIES_CTE},
t AS (SELECT id, target_runs, {_QUOTA} AS quota, trim(winner) AS w FROM lm
      WHERE target_runs IS NOT NULL AND target_overs IS NOT NULL),
s AS (SELECT d.match_id, d."over", d.ball, d.batting_team, t.target_runs, t.quota, t.w,
             coalesce(SUM(total_runs) OVER b, 0) AS scored,
             coalesce(SUM(CASE WHEN {legal('d.extras_type')} THEN 1 ELSE 0 END) OVER b, 0) AS lg,
             coalesce(SUM(CASE WHEN {counted('d.')} THEN 1 ELSE 0 END) OVER b, 0) AS outs
      FROM dd d JOIN t ON d.match_id = t.id WHERE d.inning = 2
      WINDOW b AS (PARTITION BY d.match_id, d.inning ORDER BY d."over", d.ball
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT match_id, "over", ball, batting_team AS chasing_team, CAST(target_runs - scored AS BIGINT) AS runs_needed,
       CAST(quota - lg AS BIGINT) AS balls_left, CAST(10 - outs AS BIGINT) AS wickets_left,
       CASE WHEN quota - lg > 0 THEN (target_runs - scored) / ((quota - lg) / 6) END AS required_rate,
       CASE WHEN w = trim(batting_team) THEN 1 ELSE 0 END AS chase_won
FROM s"""

PARTNERSHIPS_BY_WICKET_SQL = f"""
WITH {DEDUP_DELIVERIES_CTE},
n AS (SELECT *, coalesce(SUM(CASE WHEN is_wicket = 1 THEN 1 ELSE 0 END) OVER (PARTITION BY match_id, inning
             ORDER BY "over", ball ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + 1 AS wn FROM dd)
SELECT match_id, inning, CAST(wn AS INTEGER) AS wicket_number,
       least(first(batter ORDER BY "over", ball), first(non_striker ORDER BY "over", ball)) AS batter_a,
       greatest(first(batter ORDER BY "over", ball), first(non_striker ORDER BY "over", ball)) AS batter_b,
       {bsum('total_runs')} AS runs, {cnt(legal())} AS legal_balls,
       max(CASE WHEN is_wicket = 1 THEN 1 ELSE 0 END) AS ended_by_wicket
FROM n GROUP BY match_id, inning, wn"""

MILESTONE_BALLS_SQL = f"""
WITH {DEDUP_DELIVERIES_CTE},
r AS (SELECT match_id, inning, batter, "over", ball, batsman_runs,
             CAST(SUM(batsman_runs) OVER w AS BIGINT) AS runs_at,
             CAST(SUM(CASE WHEN extras_type <> 'wides' THEN 1 ELSE 0 END) OVER w AS BIGINT) AS balls_taken
      FROM dd WINDOW w AS (PARTITION BY match_id, inning, batter ORDER BY "over", ball
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT match_id, inning, batter, m AS milestone, "over", ball, balls_taken, runs_at
FROM r, (VALUES (50), (100)) ms(m)
WHERE runs_at >= m AND runs_at - batsman_runs < m"""

HAT_TRICKS_SQL = f"""
WITH {DEDUP_DELIVERIES_CTE},
l AS (SELECT match_id, bowler, inning, "over", ball, (is_wicket = 1 AND dismissal_kind IN {CREDITED}) AS w
      FROM dd WHERE {legal()}),
s AS (SELECT *, lag(w, 1) OVER o AS w1, lag(w, 2) OVER o AS w2 FROM l
      WINDOW o AS (PARTITION BY match_id, bowler ORDER BY inning, "over", ball))
SELECT match_id, bowler, inning, "over", ball FROM s WHERE w AND w1 AND w2"""

SUPER_OVER_SUMMARY_SQL = f"""
WITH {LATEST_MATCHES_CTE}, {DEDUP_DELIVERIES_CTE},
s AS (SELECT match_id,
             min(CASE WHEN inning = 3 THEN batting_team END) AS team_3,
             CAST(SUM(CASE WHEN inning = 3 THEN total_runs END) AS BIGINT) AS runs_3,
             {cnt('inning = 3 AND is_wicket = 1')} AS wickets_3,
             min(CASE WHEN inning = 4 THEN batting_team END) AS team_4,
             CAST(SUM(CASE WHEN inning = 4 THEN total_runs END) AS BIGINT) AS runs_4,
             {cnt('inning = 4 AND is_wicket = 1')} AS wickets_4
      FROM dd WHERE inning IN (3, 4) GROUP BY match_id)
SELECT s.*, CASE WHEN runs_3 > runs_4 THEN team_3 WHEN runs_4 > runs_3 THEN team_4 END AS so_leader,
       lm.winner AS recorded_winner
FROM s LEFT JOIN lm ON s.match_id = lm.id"""

HIGHEST_TEAM_TOTALS_SQL = f"""
WITH t AS ({INNINGS_TOTALS_SQL}),
r AS (SELECT *, CAST(rank() OVER (ORDER BY runs DESC) AS INTEGER) AS rank FROM t WHERE inning IN (1, 2))
SELECT rank, match_id, inning, batting_team, bowling_team, runs, wickets, overs FROM r WHERE rank <= 20"""
