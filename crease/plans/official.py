"""Standard-scoring cards and career records, over the de-duplicated ball table.

Unlike the gold scorecards, wides are not balls faced, the dismissal comes from
the actual wicket ball, non-striker run outs count, bowlers are charged only
bat runs, wides and no-balls, and only bowler-credited dismissals are wickets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions import count_where, flag, is_credited_wicket, is_legal, overs_text, pct, per_over, ratio
from crease.operators.ranking import numbered, top_with_ties
from crease.plans.registry import PLAYER_NAME_RESOLUTION_SQL
from crease.plans.silver import DEDUP_DELIVERIES_CTE, LATEST_MATCHES_CTE
from crease.plans.sqltext import CREDITED, bsum, cnt, legal, overs

c = F.col


def _illegal() -> F.Column:
    return c("extras_type").isin("wides", "noballs")


def official_batting_scorecard(deliveries: DataFrame) -> DataFrame:
    """Batting card per innings: every name at the crease, runs, balls (wides excluded), how out."""
    return batting_lines(deliveries).drop("arrived")


def batting_lines(deliveries: DataFrame) -> DataFrame:
    """The batting card per innings, and when each batter ``arrived`` at the crease.

    Each ball contributes up to three records (the batter, the non-striker and
    the dismissed player) to a single aggregation per (match, innings, name),
    so the card takes one shuffle. At a batter's first ball the striker arrives before the non-striker.
    """
    # Only wicket records carry names beside the batter's: the aggregation sorts its records, and most are not wickets.
    wicket = F.struct("over", "ball", "dismissal_kind", "fielder", "bowler")
    roles = F.array(
        F.struct(F.lit("bat").alias("role"), c("batter").alias("name"), F.when(F.lit(False), wicket).alias("wicket")),
        F.struct(F.lit("ns").alias("role"), c("non_striker").alias("name"), F.when(F.lit(False), wicket).alias("wicket")),
        F.when(c("is_wicket") == 1, F.struct(F.lit("out").alias("role"), c("player_dismissed").alias("name"), wicket.alias("wicket"))),
    )
    records = deliveries.select("match_id", "inning", "over", "ball", "batsman_runs", flag(c("extras_type") != "wides").alias("_faced"),
                                F.explode(F.filter(roles, lambda r: r.isNotNull())).alias("r"))
    bat = c("r.role") == "bat"
    card = records.groupBy("match_id", "inning", c("r.name").alias("batter")).agg(
        count_where(c("r.role").isin("bat", "ns")).alias("_present"),
        F.coalesce(F.sum(F.when(bat, c("batsman_runs"))), F.lit(0)).cast("bigint").alias("runs"),
        count_where(bat & (c("_faced") == 1)).alias("balls_faced"),
        count_where(bat & (c("batsman_runs") == 4)).alias("fours"),
        count_where(bat & (c("batsman_runs") == 6)).alias("sixes"),
        F.min("r.wicket").alias("_w"),
        F.min(F.when(c("r.role") != "out", F.struct("over", "ball", flag(c("r.role") == "ns").alias("end")))).alias("arrived"),
    )
    kind = c("_w.dismissal_kind")
    return card.where(c("_present") > 0).select(
        "match_id", "inning", "batter", "runs", "balls_faced", "fours", "sixes",
        F.when(c("_w").isNotNull() & (kind != "retired hurt"), 1).otherwise(0).alias("out"),
        kind.alias("dismissal_kind"), c("_w.fielder").alias("fielder"),
        F.when(~kind.isin("run out", "retired hurt"), c("_w.bowler")).alias("bowler_credited"),
        pct("runs", "balls_faced", None).alias("strike_rate"), "arrived",
    )


def _conceded() -> F.Column:
    return c("batsman_runs") + F.when(_illegal(), c("extra_runs")).otherwise(F.lit(0))


def official_bowling_figures(deliveries: DataFrame) -> DataFrame:
    """Bowling figures per innings: legal balls, overs, runs charged, credited wickets, maidens, dots.

    Overs are first aggregated per (bowler, over number) for maidens; the
    per-innings figures then roll up from those.
    """
    legal_ball = is_legal()
    per_over_rows = deliveries.groupBy("match_id", "inning", "bowler", "over").agg(
        count_where(legal_ball).alias("legal_balls"),
        F.sum(_conceded()).alias("runs_conceded"),
        count_where(is_credited_wicket()).alias("wickets"),
        count_where(legal_ball & (_conceded() == 0)).alias("dots"),
    )
    figures = per_over_rows.groupBy("match_id", "inning", "bowler").agg(
        F.sum("legal_balls").alias("legal_balls"),
        F.sum("runs_conceded").alias("runs_conceded"),
        F.sum("wickets").alias("wickets"),
        count_where((c("legal_balls") == 6) & (c("runs_conceded") == 0)).alias("maidens"),
        F.sum("dots").alias("dots"),
    )
    return figures.select("match_id", "inning", "bowler", "legal_balls", overs_text("legal_balls").alias("overs"),
                          "runs_conceded", "wickets", "maidens", "dots",
                          per_over("runs_conceded", "legal_balls", None).alias("economy"))


def career_batting(card: DataFrame) -> DataFrame:
    """Career batting record per player from the standard batting cards."""
    runs = c("runs")
    career = card.groupBy("batter").agg(
        F.count_distinct("match_id").alias("matches"),
        F.count(F.lit(1)).alias("innings"),
        F.sum("runs").alias("runs"),
        F.sum("balls_faced").alias("balls"),
        F.sum("out").cast("bigint").alias("outs"),
        F.max("runs").alias("highest"),
        count_where((runs >= 50) & (runs < 100)).alias("fifties"),
        count_where(runs >= 100).alias("hundreds"),
        count_where((runs == 0) & (c("out") == 1)).alias("ducks"),
    )
    return career.select("batter", "matches", "innings", "runs", "balls", "outs",
                         (c("innings") - c("outs")).alias("not_outs"), "highest",
                         ratio("runs", "outs", None).alias("average"), pct("runs", "balls", None).alias("strike_rate"),
                         "fifties", "hundreds", "ducks")


def career_bowling(figures: DataFrame) -> DataFrame:
    """Career bowling record per player from the standard bowling figures; best = most wickets, fewest runs."""
    career = figures.groupBy("bowler").agg(
        F.count(F.lit(1)).alias("innings"),
        F.sum("legal_balls").alias("legal_balls"),
        F.sum("runs_conceded").alias("runs_conceded"),
        F.sum("wickets").alias("wickets"),
        F.sum("maidens").alias("maidens"),
        F.max(F.struct(c("wickets"), (-c("runs_conceded")).alias("neg_runs"))).alias("_best"),
        count_where(c("wickets") == 4).alias("four_fors"),
        count_where(c("wickets") >= 5).alias("five_fors"),
    )
    best = F.concat(c("_best.wickets").cast("string"), F.lit("/"), (-c("_best.neg_runs")).cast("string"))
    return career.select("bowler", "innings", "legal_balls", "runs_conceded", "wickets", "maidens",
                         best.alias("best_figures"), ratio("runs_conceded", "wickets", None).alias("average"),
                         per_over("runs_conceded", "legal_balls", None).alias("economy"),
                         ratio("legal_balls", "wickets", None).alias("strike_rate"), "four_fors", "five_fors")


def batter_vs_bowler(deliveries: DataFrame) -> DataFrame:
    """Career match-up of every batter against every bowler (map-side combined per pair)."""
    faced = c("extras_type") != "wides"
    stats = deliveries.groupBy("batter", "bowler").agg(
        count_where(faced).alias("balls"),
        F.sum("batsman_runs").alias("runs"),
        count_where(faced & (c("batsman_runs") == 0)).alias("dots"),
        count_where(c("batsman_runs") == 4).alias("fours"),
        count_where(c("batsman_runs") == 6).alias("sixes"),
        count_where(is_credited_wicket() & (c("player_dismissed") == c("batter"))).alias("dismissals"),
    )
    return stats.withColumn("strike_rate", pct("runs", "balls", None))


def highest_individual_scores(card: DataFrame, matches: DataFrame, k: int = 20) -> DataFrame:
    """The k highest individual innings of all time, ties at the cut kept, with season."""
    seasons = matches.select(c("id").alias("match_id"), "season")
    top = top_with_ties(card.select("match_id", "inning", "batter", "runs", "balls_faced", "out"), "runs", k)
    return top.join(seasons, "match_id", "left").select(
        c("rank").cast("int"), "match_id", "inning", "batter", "runs", "balls_faced", "out", "season")


def batter_form_rolling(card: DataFrame, matches: DataFrame, window_innings: int = 5, block: int = 1000) -> DataFrame:
    """Runs, outs and average over each batter's current and previous four dated innings.

    Innings are numbered and cut into blocks of ``block``, so a long career is
    many small windows; the last four innings of a block also go to the next one, as its past.
    """
    dated = card.join(matches.where(c("date").isNotNull()).select(c("id").alias("match_id"), "date"),
                      "match_id", "inner").select("batter", "match_id", "inning", "date", "runs", "out")
    placed = numbered(dated, ["batter"], "date", ["date", "match_id", "inning"], "_place")
    own, left = F.floor(c("_place") / block), block - c("_place") % block
    blocks = F.when(left < window_innings, F.array(own, own + 1)).otherwise(F.array(own))
    spread = placed.select("*", own.alias("_own"), F.explode(blocks).alias("_block"))
    frame = Window.partitionBy("batter", "_block").orderBy("_place").rowsBetween(-(window_innings - 1), Window.currentRow)
    rolled = spread.select(
        "batter", "match_id", "inning", "date", "runs",
        F.count(F.lit(1)).over(frame).cast("int").alias("window_innings"),
        F.sum("runs").over(frame).alias("window_runs"),
        F.sum("out").over(frame).cast("bigint").alias("window_outs"), "_own", "_block").where(c("_own") == c("_block"))
    return rolled.drop("_own", "_block").withColumn("window_average", ratio("window_runs", "window_outs", None))


def player_profile(players: DataFrame, resolution: DataFrame, batting: DataFrame, bowling: DataFrame) -> DataFrame:
    """Register details with career runs, average, wickets and economy when the name is the player's alone."""
    unique = resolution.where(c("status") == "unique").select(c("name").alias("player_name"), c("player_id").alias("_pid"))
    bat = batting.select(c("batter").alias("player_name"), "runs", c("average").alias("batting_average"))
    bowl = bowling.select(c("bowler").alias("player_name"), "wickets", "economy")
    joined = players.join(unique, "player_name", "left").join(bat, "player_name", "left").join(
        bowl, "player_name", "left")
    own = c("_pid") == c("player_id")
    return joined.select("player_id", "player_name", "full_name", "country",
                         *[F.when(own, c(n)).alias(n) for n in ("runs", "batting_average", "wickets", "economy")])


# ---------------------------------------------------------------- statements

OFFICIAL_BATTING_SCORECARD_SQL = f"""
WITH {DEDUP_DELIVERIES_CTE},
names AS (SELECT DISTINCT match_id, inning, batter AS name FROM dd
          UNION SELECT DISTINCT match_id, inning, non_striker FROM dd),
bat AS (SELECT match_id, inning, batter, {bsum('batsman_runs')} AS runs,
               {cnt("extras_type <> 'wides'")} AS balls_faced, {cnt('batsman_runs = 4')} AS fours,
               {cnt('batsman_runs = 6')} AS sixes FROM dd GROUP BY ALL),
w AS (SELECT match_id, inning, player_dismissed,
             first(dismissal_kind ORDER BY "over", ball) AS dismissal_kind,
             first(fielder ORDER BY "over", ball) AS fielder, first(bowler ORDER BY "over", ball) AS bowler
      FROM dd WHERE is_wicket = 1 GROUP BY ALL)
SELECT n.match_id, n.inning, n.name AS batter, coalesce(b.runs, 0) AS runs, coalesce(b.balls_faced, 0) AS balls_faced,
       coalesce(b.fours, 0) AS fours, coalesce(b.sixes, 0) AS sixes,
       CASE WHEN w.dismissal_kind IS NOT NULL AND w.dismissal_kind <> 'retired hurt' THEN 1 ELSE 0 END AS out,
       w.dismissal_kind, w.fielder,
       CASE WHEN w.dismissal_kind NOT IN ('run out', 'retired hurt') THEN w.bowler END AS bowler_credited,
       CAST(coalesce(b.runs, 0) AS DOUBLE) / NULLIF(coalesce(b.balls_faced, 0), 0) * 100 AS strike_rate
FROM names n
LEFT JOIN bat b ON n.match_id = b.match_id AND n.inning = b.inning AND n.name = b.batter
LEFT JOIN w ON n.match_id = w.match_id AND n.inning = w.inning AND n.name = w.player_dismissed"""

_CONCEDED_SQL = "(batsman_runs + CASE WHEN extras_type IN ('wides', 'noballs') THEN extra_runs ELSE 0 END)"

OFFICIAL_BOWLING_FIGURES_SQL = f"""
WITH {DEDUP_DELIVERIES_CTE},
o AS (SELECT match_id, inning, bowler, "over", {cnt(legal())} AS lb, {bsum(_CONCEDED_SQL)} AS rc,
             {cnt(f"is_wicket = 1 AND dismissal_kind IN {CREDITED}")} AS wk,
             {cnt(f"{legal()} AND {_CONCEDED_SQL} = 0")} AS dots
      FROM dd GROUP BY ALL)
SELECT match_id, inning, bowler, {bsum('lb')} AS legal_balls, {overs('SUM(lb)')} AS overs,
       {bsum('rc')} AS runs_conceded, {bsum('wk')} AS wickets, {cnt('lb = 6 AND rc = 0')} AS maidens,
       {bsum('dots')} AS dots, CAST(SUM(rc) AS DOUBLE) / NULLIF(SUM(lb) / 6, 0) AS economy
FROM o GROUP BY match_id, inning, bowler"""

CAREER_BATTING_SQL = f"""
SELECT batter, count(DISTINCT match_id) AS matches, count(*) AS innings, {bsum('runs')} AS runs,
       {bsum('balls_faced')} AS balls, {bsum('out')} AS outs, count(*) - SUM(out) AS not_outs,
       max(runs) AS highest, CAST(SUM(runs) AS DOUBLE) / NULLIF(SUM(out), 0) AS average,
       CAST(SUM(runs) AS DOUBLE) / NULLIF(SUM(balls_faced), 0) * 100 AS strike_rate,
       {cnt('runs >= 50 AND runs < 100')} AS fifties, {cnt('runs >= 100')} AS hundreds,
       {cnt('runs = 0 AND out = 1')} AS ducks
FROM ({OFFICIAL_BATTING_SCORECARD_SQL}) GROUP BY batter"""

CAREER_BOWLING_SQL = f"""
SELECT bowler, count(*) AS innings, {bsum('legal_balls')} AS legal_balls, {bsum('runs_conceded')} AS runs_conceded,
       {bsum('wickets')} AS wickets, {bsum('maidens')} AS maidens,
       first(CAST(wickets AS VARCHAR) || '/' || CAST(runs_conceded AS VARCHAR)
             ORDER BY wickets DESC, runs_conceded ASC) AS best_figures,
       CAST(SUM(runs_conceded) AS DOUBLE) / NULLIF(SUM(wickets), 0) AS average,
       CAST(SUM(runs_conceded) AS DOUBLE) / NULLIF(SUM(legal_balls) / 6, 0) AS economy,
       CAST(SUM(legal_balls) AS DOUBLE) / NULLIF(SUM(wickets), 0) AS strike_rate,
       {cnt('wickets = 4')} AS four_fors, {cnt('wickets >= 5')} AS five_fors
FROM ({OFFICIAL_BOWLING_FIGURES_SQL}) GROUP BY bowler"""

BATTER_VS_BOWLER_SQL = f"""
WITH {DEDUP_DELIVERIES_CTE}
SELECT batter, bowler, {cnt("extras_type <> 'wides'")} AS balls, {bsum('batsman_runs')} AS runs,
       {cnt("extras_type <> 'wides' AND batsman_runs = 0")} AS dots, {cnt('batsman_runs = 4')} AS fours,
       {cnt('batsman_runs = 6')} AS sixes,
       {cnt(f"is_wicket = 1 AND dismissal_kind IN {CREDITED} AND player_dismissed = batter")} AS dismissals,
       CAST(SUM(batsman_runs) AS DOUBLE) / NULLIF({cnt("extras_type <> 'wides'")}, 0) * 100 AS strike_rate
FROM dd GROUP BY batter, bowler"""

HIGHEST_INDIVIDUAL_SCORES_SQL = f"""
WITH {LATEST_MATCHES_CTE}, s AS ({OFFICIAL_BATTING_SCORECARD_SQL}),
r AS (SELECT *, CAST(rank() OVER (ORDER BY runs DESC) AS INTEGER) AS rank FROM s)
SELECT rank, match_id, inning, batter, runs, balls_faced, out, lm.season
FROM r LEFT JOIN lm ON r.match_id = lm.id WHERE rank <= 20"""

BATTER_FORM_ROLLING_SQL = f"""
WITH {LATEST_MATCHES_CTE}, s AS ({OFFICIAL_BATTING_SCORECARD_SQL})
SELECT batter, match_id, inning, lm.date, runs, CAST(count(*) OVER w AS INTEGER) AS window_innings,
       CAST(SUM(runs) OVER w AS BIGINT) AS window_runs, CAST(SUM(out) OVER w AS BIGINT) AS window_outs,
       CAST(SUM(runs) OVER w AS DOUBLE) / NULLIF(SUM(out) OVER w, 0) AS window_average
FROM s JOIN lm ON s.match_id = lm.id WHERE lm.date IS NOT NULL
WINDOW w AS (PARTITION BY batter ORDER BY lm.date, match_id, inning ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)"""

PLAYER_PROFILE_SQL = f"""
WITH res AS ({{resolution}}), cb AS ({CAREER_BATTING_SQL}), cw AS ({CAREER_BOWLING_SQL})
SELECT p.player_id, p.player_name, p.full_name, p.country,
       CASE WHEN res.player_id = p.player_id THEN cb.runs END AS runs,
       CASE WHEN res.player_id = p.player_id THEN cb.average END AS batting_average,
       CASE WHEN res.player_id = p.player_id THEN cw.wickets END AS wickets,
       CASE WHEN res.player_id = p.player_id THEN cw.economy END AS economy
FROM players p LEFT JOIN res ON p.player_name = res.name AND res.status = 'unique'
LEFT JOIN cb ON p.player_name = cb.batter LEFT JOIN cw ON p.player_name = cw.bowler""".replace(
    "{resolution}", PLAYER_NAME_RESOLUTION_SQL)


def batting_positions(lines: DataFrame) -> DataFrame:
    """:func:`batting_lines` with each batter's ``position`` in the innings: the order of first arrival at the crease.

    The openers are 1 and 2. The ranking window covers one innings.
    """
    order = Window.partitionBy("match_id", "inning").orderBy("arrived", "batter")
    return lines.withColumn("position", F.row_number().over(order).cast("int")).drop("arrived")


def batting_position_stats(positions: DataFrame, matches: DataFrame) -> DataFrame:
    """Runs, outs, average and strike rate by season and batting position (standard scoring)."""
    seasons = matches.select(c("id").alias("match_id"), "season")
    rows = positions.dropna(subset=["inning", "batter"]).join(seasons, "match_id", "inner")
    stats = rows.groupBy("season", "position").agg(
        F.count(F.lit(1)).alias("innings"), F.sum("runs").alias("runs"), F.sum("balls_faced").alias("balls"),
        F.sum("out").cast("bigint").alias("outs"))
    return stats.select("season", "position", "innings", "runs", "balls", "outs",
                        ratio("runs", "outs", None).alias("average"), pct("runs", "balls", None).alias("strike_rate"))


BATTING_POSITION_STATS_SQL = f"""
WITH {LATEST_MATCHES_CTE}, {DEDUP_DELIVERIES_CTE}, s AS ({OFFICIAL_BATTING_SCORECARD_SQL}),
a AS (SELECT match_id, inning, batter AS name, "over", ball, 0 AS e FROM dd
      UNION ALL SELECT match_id, inning, non_striker, "over", ball, 1 FROM dd),
f AS (SELECT match_id, inning, name, min(("over", ball, e)) AS k FROM a GROUP BY ALL),
pos AS (SELECT match_id, inning, name, CAST(row_number() OVER (PARTITION BY match_id, inning ORDER BY k, name)
               AS INTEGER) AS position FROM f),
j AS (SELECT lm.season, pos.position, s.runs, s.balls_faced, s.out FROM s
      JOIN pos ON s.match_id = pos.match_id AND s.inning = pos.inning AND s.batter = pos.name
      JOIN lm ON s.match_id = lm.id)
SELECT season, position, count(*) AS innings, {bsum('runs')} AS runs, {bsum('balls_faced')} AS balls,
       {bsum('out')} AS outs, CAST(SUM(runs) AS DOUBLE) / NULLIF(SUM(out), 0) AS average,
       CAST(SUM(runs) AS DOUBLE) / NULLIF(SUM(balls_faced), 0) * 100 AS strike_rate
FROM j GROUP BY season, position"""
