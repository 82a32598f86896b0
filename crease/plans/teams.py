"""Team and ground reports over the latest match rows: standings, rivalries, streaks, spells, finishes.

Team names are trimmed of outer spaces before comparing, since landed files
occasionally pad them. Streaks and spells number the matches of a team or player
month by month, so no window holds a whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions import balls_quota, count_where, flag, pct
from crease.operators.joins import join_on_group_keys
from crease.operators.ranking import numbered
from crease.plans.innings import INNINGS_TOTALS_SQL
from crease.plans.registry import VENUE_CANONICALIZE_SQL
from crease.plans.silver import DEDUP_DELIVERIES_CTE, LATEST_MATCHES_CTE
from crease.plans.sqltext import cnt, r

c = F.col


def _trimmed(matches: DataFrame) -> DataFrame:
    return matches.select("*", F.trim("team1").alias("t1"), F.trim("team2").alias("t2"),
                          F.trim("winner").alias("w"))


def team_matches(matches: DataFrame) -> DataFrame:
    """One row per (match, side) with the trimmed team, opponent and the match's outcome for that side."""
    m = _trimmed(matches)
    sides = m.select("id", "season", "date", "result", "target_overs", "w", F.explode(F.array(
        F.struct(c("t1").alias("team"), c("t2").alias("opponent")),
        F.struct(c("t2").alias("team"), c("t1").alias("opponent")))).alias("s")).select("*", "s.*").drop("s")
    outcome = (F.when(c("w") == c("team"), F.lit("W")).when(c("w") == c("opponent"), F.lit("L"))
               .otherwise(F.lit("N")))
    return sides.withColumn("outcome", outcome)


def points_table_nrr(matches: DataFrame, totals: DataFrame) -> DataFrame:
    """Season standings: played, won, lost, no-results, points, net run rate and position.

    Net run rate uses the first two innings of each decided-or-tied match: runs
    per over scored minus conceded, an all-out innings counting the full
    quota of overs.
    """
    sides = team_matches(matches)
    table = sides.groupBy("season", "team").agg(
        F.count(F.lit(1)).alias("played"),
        count_where(c("outcome") == "W").alias("won"),
        count_where(c("outcome") == "L").alias("lost"),
        count_where(c("result") == "no result").alias("no_result"))
    innings = totals.where(c("inning").isin(1, 2)).select(
        "match_id", F.trim("batting_team").alias("bat"), F.trim("bowling_team").alias("bowl"), "runs",
        "legal_balls", "wickets")
    counted = sides.where(c("result").isNull() | (c("result") != "no result")).select(
        c("id").alias("match_id"), "season", "team", "target_overs")
    joined = counted.join(innings, "match_id", "inner")
    quota = F.coalesce(balls_quota("target_overs"), F.lit(120))
    # Whole balls are summed and divided once, so equal rates are equal to the last digit.
    balls = F.when(c("wickets") >= 10, quota).otherwise(c("legal_balls"))
    batting, bowling = c("bat") == c("team"), c("bowl") == c("team")
    rates = joined.groupBy("season", "team").agg(
        F.sum(F.when(batting, c("runs"))).alias("_for_runs"),
        F.sum(F.when(batting, balls)).alias("_for_balls"),
        F.sum(F.when(bowling, c("runs"))).alias("_against_runs"),
        F.sum(F.when(bowling, balls)).alias("_against_balls"))
    nrr = (F.try_divide(c("_for_runs") * 6, c("_for_balls")) - F.try_divide(c("_against_runs") * 6, c("_against_balls")))
    standings = join_on_group_keys(table, rates.select("season", "team", nrr.alias("nrr")), ["season", "team"])
    standings = standings.withColumn("points", c("won") * 2 + c("no_result"))
    order = Window.partitionBy("season").orderBy(c("points").desc(), c("nrr").desc_nulls_last())
    return standings.select("season", "team", "played", "won", "lost", "no_result", "points", "nrr",
                            F.rank().over(order).cast("int").alias("position"))


def head_to_head(matches: DataFrame) -> DataFrame:
    """Matches and wins for each unordered pair of teams that met."""
    m = _trimmed(matches).where(c("t1").isNotNull() & c("t2").isNotNull() & (c("t1") != c("t2")))
    a, b = F.least("t1", "t2"), F.greatest("t1", "t2")
    paired = m.select(a.alias("team_a"), b.alias("team_b"), "w")
    return paired.groupBy("team_a", "team_b").agg(
        F.count(F.lit(1)).alias("matches"),
        count_where(c("w") == c("team_a")).alias("team_a_wins"),
        count_where(c("w") == c("team_b")).alias("team_b_wins"),
        count_where(~F.coalesce(c("w").isin(c("team_a"), c("team_b")), F.lit(False))).alias("undecided"))


def winning_streaks(matches: DataFrame) -> DataFrame:
    """Longest runs of consecutive wins and losses per team and season (no-results skipped).

    Runs are found as islands: among a team's decided matches in date order,
    consecutive equal outcomes share ``position - position within outcome``.
    """
    sides = team_matches(matches.where(c("date").isNotNull())).where(c("team").isNotNull())
    counts = sides.groupBy("season", "team").agg(F.count(F.lit(1)).alias("matches"))
    decided = sides.where(c("outcome") != "N")
    placed = numbered(decided.select("season", "team", "outcome", "date", "id"), ["season", "team"], "date", ["date", "id"], "_place")
    placed = numbered(placed, ["season", "team", "outcome"], "date", ["date", "id"], "_of_outcome")
    islands = placed.select("season", "team", "outcome", (c("_place") - c("_of_outcome")).alias("_island"))
    runs = islands.groupBy("season", "team", "outcome", "_island").agg(F.count(F.lit(1)).alias("_len"))
    longest = runs.groupBy("season", "team").agg(
        F.max(F.when(c("outcome") == "W", c("_len"))).alias("_w"),
        F.max(F.when(c("outcome") == "L", c("_len"))).alias("_l"))
    joined = join_on_group_keys(counts, longest, ["season", "team"])
    return joined.select("season", "team", "matches",
                         F.coalesce(c("_w"), F.lit(0)).cast("int").alias("longest_win_streak"),
                         F.coalesce(c("_l"), F.lit(0)).cast("int").alias("longest_loss_streak"))


def close_finishes(matches: DataFrame, totals: DataFrame, run_margin: float = 5, spare_balls: int = 3) -> DataFrame:
    """Ties, wins by at most five runs, and chases completed with at most three balls to spare."""
    second = totals.where(c("inning") == 2).select("match_id", c("legal_balls").alias("_chase_balls"))
    joined = matches.join(second, matches["id"] == second["match_id"], "left")
    spare = (balls_quota("target_overs") - c("_chase_balls")).cast("bigint")
    kind = (F.when(c("result") == "tie", F.lit("tie"))
            .when((c("result") == "runs") & (c("result_margin") <= run_margin), F.lit("runs"))
            .when((c("result") == "wickets") & (spare <= spare_balls), F.lit("balls")))
    rows = joined.select(c("id").alias("match_id"), "season", "result", "result_margin",
                         F.when(kind == "balls", spare).alias("balls_to_spare"), kind.alias("kind"))
    return rows.where(c("kind").isNotNull())


def venue_chasing_record(matches: DataFrame, canonical: DataFrame, totals: DataFrame) -> DataFrame:
    """Per canonical ground: defended and chased wins, chase share and mean first-innings total."""
    grounds = canonical.where(c("venue_id").isNotNull()).select("venue", "venue_id", "venue_name")
    located = matches.join(grounds, "venue", "inner")
    first = totals.where(c("inning") == 1).select(c("match_id").alias("id"), c("runs").alias("_first"))
    joined = located.join(first, "id", "left")
    stats = joined.groupBy("venue_id", "venue_name").agg(
        F.count(F.lit(1)).alias("matches"),
        count_where(c("result") == "runs").alias("defended"),
        count_where(c("result") == "wickets").alias("chased"),
        F.avg("_first").alias("avg_first_innings"))
    return stats.select("venue_id", "venue_name", "matches", "defended", "chased",
                        pct("chased", c("defended") + c("chased")).alias("chase_pct"), "avg_first_innings")


def player_team_spells(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Dated spells of each player with one team: maximal runs of consecutive appearances for it.

    Within a spell, an appearance's number among all of the player's and its number among those for the team grow together.
    """
    dated = matches.where(c("date").isNotNull()).select(c("id").alias("match_id"), "date")
    roles = F.array(
        F.struct(c("batter").alias("player"), c("batting_team").alias("team")),
        F.struct(c("non_striker").alias("player"), c("batting_team").alias("team")),
        F.struct(c("bowler").alias("player"), c("bowling_team").alias("team")))
    appearances = (deliveries.select("match_id", F.explode(roles).alias("a")).select("match_id", "a.*")
                   .distinct().join(dated, "match_id", "inner"))
    placed = numbered(appearances, ["player"], "date", ["date", "match_id", "team"], "_place")
    placed = numbered(placed, ["player", "team"], "date", ["date", "match_id"], "_for_team")
    spells = placed.groupBy("player", "team", (c("_place") - c("_for_team")).alias("_spell")).agg(
        F.min("date").alias("valid_from"), F.max("date").alias("valid_to"), F.count(F.lit(1)).alias("matches"), F.min("_place").alias("_first"))
    spells = numbered(spells, ["player"], "valid_from", ["valid_from", "_first"], "spell_number")
    last = spells.groupBy("player").agg(F.max("spell_number").alias("_last"))
    return join_on_group_keys(spells, last, ["player"]).select(
        "player", c("spell_number").cast("int"), "team", "valid_from", "valid_to", "matches", flag(c("spell_number") == c("_last")).alias("is_current"))


# ---------------------------------------------------------------- statements

_TEAM_SIDES = f"""{LATEST_MATCHES_CTE},
tm AS (SELECT id, season, date, result, target_overs, trim(winner) AS w, trim(team1) AS team, trim(team2) AS opponent
       FROM lm UNION ALL
       SELECT id, season, date, result, target_overs, trim(winner), trim(team2), trim(team1) FROM lm),
sides AS (SELECT *, CASE WHEN w = team THEN 'W' WHEN w = opponent THEN 'L' ELSE 'N' END AS outcome FROM tm)"""

_QUOTA = "(CAST(floor(target_overs) AS BIGINT) * 6 + CAST(round((target_overs - floor(target_overs)) * 10) AS BIGINT))"

POINTS_TABLE_NRR_SQL = f"""
WITH {_TEAM_SIDES}, it AS ({INNINGS_TOTALS_SQL}),
t AS (SELECT season, team, count(*) AS played, {cnt("outcome = 'W'")} AS won, {cnt("outcome = 'L'")} AS lost,
             {cnt("result = 'no result'")} AS no_result FROM sides GROUP BY season, team),
j AS (SELECT s.season, s.team, it.runs, trim(it.batting_team) = s.team AS bat, trim(it.bowling_team) = s.team AS bowl,
             (CASE WHEN it.wickets >= 10 THEN coalesce({_QUOTA}, 120) ELSE it.legal_balls END) / 6 AS ov
      FROM sides s JOIN it ON s.id = it.match_id
      WHERE (s.result IS NULL OR s.result <> 'no result') AND it.inning IN (1, 2)),
rt AS (SELECT season, team,
              SUM(CASE WHEN bat THEN runs END) / NULLIF(SUM(CASE WHEN bat THEN ov END), 0)
              - SUM(CASE WHEN bowl THEN runs END) / NULLIF(SUM(CASE WHEN bowl THEN ov END), 0) AS nrr
       FROM j GROUP BY season, team)
SELECT t.season, t.team, played, won, lost, no_result, won * 2 + no_result AS points, nrr,
       CAST(rank() OVER (PARTITION BY t.season ORDER BY won * 2 + no_result DESC, nrr DESC NULLS LAST) AS INTEGER)
         AS position
FROM t LEFT JOIN rt ON t.season IS NOT DISTINCT FROM rt.season AND t.team IS NOT DISTINCT FROM rt.team"""

HEAD_TO_HEAD_SQL = f"""
WITH {LATEST_MATCHES_CTE},
m AS (SELECT least(trim(team1), trim(team2)) AS team_a, greatest(trim(team1), trim(team2)) AS team_b,
             trim(winner) AS w FROM lm
      WHERE team1 IS NOT NULL AND team2 IS NOT NULL AND trim(team1) <> trim(team2))
SELECT team_a, team_b, count(*) AS matches, {cnt('w = team_a')} AS team_a_wins, {cnt('w = team_b')} AS team_b_wins,
       {cnt('NOT coalesce(w IN (team_a, team_b), false)')} AS undecided
FROM m GROUP BY team_a, team_b"""

WINNING_STREAKS_SQL = f"""
WITH {_TEAM_SIDES},
d AS (SELECT * FROM sides WHERE date IS NOT NULL AND team IS NOT NULL),
c AS (SELECT season, team, count(*) AS matches FROM d GROUP BY season, team),
i AS (SELECT season, team, outcome,
             row_number() OVER (PARTITION BY season, team ORDER BY date, id)
             - row_number() OVER (PARTITION BY season, team, outcome ORDER BY date, id) AS isl
      FROM d WHERE outcome <> 'N'),
l AS (SELECT season, team, max(CASE WHEN outcome = 'W' THEN n END) AS w, max(CASE WHEN outcome = 'L' THEN n END) AS l
      FROM (SELECT season, team, outcome, isl, count(*) AS n FROM i GROUP BY ALL) GROUP BY season, team)
SELECT c.season, c.team, matches, CAST(coalesce(w, 0) AS INTEGER) AS longest_win_streak,
       CAST(coalesce(l, 0) AS INTEGER) AS longest_loss_streak
FROM c LEFT JOIN l ON c.season IS NOT DISTINCT FROM l.season AND c.team = l.team"""

CLOSE_FINISHES_SQL = f"""
WITH {LATEST_MATCHES_CTE}, it AS ({INNINGS_TOTALS_SQL}),
j AS (SELECT lm.*, CAST({_QUOTA} - it.legal_balls AS BIGINT) AS spare
      FROM lm LEFT JOIN it ON lm.id = it.match_id AND it.inning = 2),
k AS (SELECT id AS match_id, season, result, result_margin, spare,
             CASE WHEN result = 'tie' THEN 'tie' WHEN result = 'runs' AND result_margin <= 5 THEN 'runs'
                  WHEN result = 'wickets' AND spare <= 3 THEN 'balls' END AS kind FROM j)
SELECT match_id, season, result, result_margin, CASE WHEN kind = 'balls' THEN spare END AS balls_to_spare, kind
FROM k WHERE kind IS NOT NULL"""

VENUE_CHASING_RECORD_SQL = f"""
WITH {LATEST_MATCHES_CTE}, it AS ({INNINGS_TOTALS_SQL}), vc AS ({VENUE_CANONICALIZE_SQL}),
j AS (SELECT vc.venue_id, vc.venue_name, lm.result, it.runs AS first_runs
      FROM lm JOIN vc ON lm.venue = vc.venue LEFT JOIN it ON lm.id = it.match_id AND it.inning = 1
      WHERE vc.venue_id IS NOT NULL)
SELECT venue_id, venue_name, count(*) AS matches, {cnt("result = 'runs'")} AS defended,
       {cnt("result = 'wickets'")} AS chased,
       {r("CAST(" + cnt("result = 'wickets'") + " AS DOUBLE) / NULLIF(" + cnt("result IN ('runs', 'wickets')") + ", 0) * 100", 2)}
         AS chase_pct,
       avg(first_runs) AS avg_first_innings
FROM j GROUP BY venue_id, venue_name"""

PLAYER_TEAM_SPELLS_SQL = f"""
WITH {LATEST_MATCHES_CTE}, {DEDUP_DELIVERIES_CTE},
a AS (SELECT DISTINCT p.match_id, p.player, p.team, lm.date FROM (
        SELECT match_id, batter AS player, batting_team AS team FROM dd
        UNION ALL SELECT match_id, non_striker, batting_team FROM dd
        UNION ALL SELECT match_id, bowler, bowling_team FROM dd) p
      JOIN lm ON p.match_id = lm.id WHERE lm.date IS NOT NULL),
f AS (SELECT *, CASE WHEN row_number() OVER o > 1 AND lag(team) OVER o IS NOT DISTINCT FROM team THEN 0 ELSE 1 END AS nw FROM a
      WINDOW o AS (PARTITION BY player ORDER BY date, match_id, team)),
s AS (SELECT *, CAST(SUM(nw) OVER (PARTITION BY player ORDER BY date, match_id, team
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS spell_number FROM f),
g AS (SELECT player, spell_number, first(team) AS team, min(date) AS valid_from, max(date) AS valid_to,
             count(DISTINCT match_id) AS matches FROM s GROUP BY player, spell_number)
SELECT player, spell_number, team, valid_from, valid_to, matches,
       CASE WHEN spell_number = max(spell_number) OVER (PARTITION BY player) THEN 1 ELSE 0 END AS is_current FROM g"""
