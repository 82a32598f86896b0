"""Season reports over the de-duplicated balls joined to the latest match rows.

Balls whose match has no row are left out (an inner join). The match side is
one row per match, so Spark broadcasts it when its measured size allows and
otherwise shuffles both sides on the match id, with adaptive skew splitting.
Every report is a map-side-combined aggregation; a team holding a large share
of all balls is combined within each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions import count_where, is_credited_wicket, is_legal, pct, phase, sum_where
from crease.operators.ranking import ranked, top_with_ties
from crease.plans.registry import PLAYER_NAME_RESOLUTION_SQL
from crease.plans.silver import DEDUP_DELIVERIES_CTE, LATEST_MATCHES_CTE
from crease.plans.sqltext import CREDITED, bsum, cnt, legal, phase as phase_sql
from crease.schemas import DISMISSAL_KIND_COLUMNS, EXTRAS_KINDS

c = F.col


def with_season(deliveries: DataFrame, matches: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Balls with their match's season (and ``extra`` match columns); balls without a match are dropped."""
    context = matches.select(c("id").alias("match_id"), "season", *extra)
    return deliveries.join(context, "match_id", "inner")


def dot_ball_stats(balls: DataFrame) -> DataFrame:
    """Legal balls, dot balls and their share per season and bowler."""
    legal = is_legal()
    stats = balls.groupBy("season", "bowler").agg(
        count_where(legal).alias("legal_balls"),
        count_where(legal & (c("total_runs") == 0)).alias("dot_balls"))
    return stats.withColumn("dot_pct", pct("dot_balls", "legal_balls", None))


def boundary_percentage(balls: DataFrame) -> DataFrame:
    """Share of each batter's season runs scored in fours and sixes."""
    stats = balls.groupBy("season", "batter").agg(
        F.sum("batsman_runs").alias("runs"),
        count_where(c("batsman_runs") == 4).alias("fours"),
        count_where(c("batsman_runs") == 6).alias("sixes"))
    stats = stats.withColumn("boundary_runs", c("fours") * 4 + c("sixes") * 6)
    return stats.withColumn("boundary_pct", pct("boundary_runs", "runs", None))


def extras_breakdown(balls: DataFrame) -> DataFrame:
    """Extras conceded per season and fielding side, one column per kind plus the total."""
    return balls.groupBy("season", "bowling_team").agg(
        *[sum_where(c("extras_type") == kind, "extra_runs").cast("bigint").alias(kind) for kind in EXTRAS_KINDS],
        F.sum("extra_runs").alias("total_extras"))


def dismissal_kind_breakdown(balls: DataFrame) -> DataFrame:
    """Wickets per season, one column per dismissal kind, the rest as ``other``."""
    kinds = [kind for kind, _ in DISMISSAL_KIND_COLUMNS]
    kind = c("dismissal_kind")
    return balls.where(c("is_wicket") == 1).groupBy("season").agg(
        *[count_where(kind == k).alias(name) for k, name in DISMISSAL_KIND_COLUMNS],
        count_where(kind.isNull() | ~kind.isin(*kinds)).alias("other"),
        F.count(F.lit(1)).alias("total"))


def season_runs_rollup(balls: DataFrame) -> DataFrame:
    """Runs, balls and wickets by season, batting team and phase with subtotals at every level."""
    level = (F.when(F.grouping_id() == 0, 0).when(F.grouping_id() == 1, 1)
             .when(F.grouping_id() == 3, 2).otherwise(3))
    rolled = balls.withColumn("phase", phase("over")).rollup("season", "batting_team", "phase").agg(
        level.alias("level"), F.sum("total_runs").alias("runs"), F.count(F.lit(1)).alias("balls"),
        F.sum("is_wicket").alias("wickets"))
    return rolled.select("season", "batting_team", "phase", "level", "runs", "balls", "wickets")


def phase_pivot(balls: DataFrame) -> DataFrame:
    """Runs and wickets per phase side by side, one row per season and batting team."""
    p = phase("over")
    names = [("Powerplay", "powerplay"), ("Middle", "middle"), ("Death", "death")]
    return balls.groupBy("season", "batting_team").agg(
        *[sum_where(p == label, "total_runs").cast("bigint").alias(f"{name}_runs") for label, name in names],
        *[sum_where(p == label, "is_wicket").cast("bigint").alias(f"{name}_wickets") for label, name in names])


def top_run_scorers(balls: DataFrame, k: int = 10) -> DataFrame:
    """The k leading run scorers of each season (all teams), ties at the cut kept."""
    stats = balls.groupBy("season", "batter").agg(
        F.sum("batsman_runs").alias("runs"),
        F.count_distinct("match_id", "inning").alias("innings"),
        count_where(c("extras_type") != "wides").alias("balls"))
    top = top_with_ties(stats, "runs", k, ["season"])
    return top.select("season", c("rank").cast("int"), "batter", "runs", "innings", "balls")


def top_wicket_takers(balls: DataFrame, k: int = 10) -> DataFrame:
    """The k leading wicket takers of each season by credited wickets, ties at the cut kept."""
    charged = c("batsman_runs") + F.when(c("extras_type").isin("wides", "noballs"), c("extra_runs")).otherwise(0)
    stats = balls.groupBy("season", "bowler").agg(
        count_where(is_credited_wicket()).alias("wickets"),
        count_where(is_legal()).alias("legal_balls"),
        F.sum(charged).alias("runs_conceded"))
    top = top_with_ties(stats, "wickets", k, ["season"])
    return top.select("season", c("rank").cast("int"), "bowler", "wickets", "legal_balls", "runs_conceded")


def nationality_splits(balls: DataFrame, resolution: DataFrame, players: DataFrame) -> DataFrame:
    """Runs, balls faced and distinct batters per season by the batter's registered nationality."""
    countries = resolution.join(players.select(c("player_id"), "country"), "player_id", "left").select(
        c("name").alias("batter"),
        F.when(c("status") == "unique", F.coalesce(c("country"), F.lit("Unknown"))).otherwise(
            F.lit("Unresolved")).alias("country"))
    # Sum per season and batter first: the join then moves one row a batter, not every ball.
    batters = balls.groupBy("season", "batter").agg(
        F.sum("batsman_runs").alias("runs"), count_where(c("extras_type") != "wides").alias("balls"))
    tagged = batters.join(countries, "batter", "left").withColumn(
        "country", F.coalesce(c("country"), F.lit("Unresolved")))
    return tagged.groupBy("season", "country").agg(
        F.sum("runs").alias("runs"), F.sum("balls").alias("balls"), F.count("batter").alias("batters"))


def umpire_appearances(matches: DataFrame) -> DataFrame:
    """Matches per umpire and season in either on-field position ('NA' and NULL skipped)."""
    slots = matches.select("season", F.explode(F.array(
        F.struct(c("umpire1").alias("umpire"), F.lit(1).alias("position")),
        F.struct(c("umpire2").alias("umpire"), F.lit(2).alias("position")))).alias("u")).select("season", "u.*")
    named = slots.where(c("umpire").isNotNull() & (c("umpire") != "NA"))
    return named.groupBy("season", "umpire").agg(
        F.count(F.lit(1)).alias("matches"),
        count_where(c("position") == 1).alias("as_umpire1"),
        count_where(c("position") == 2).alias("as_umpire2"))


def player_of_match_awards(matches: DataFrame) -> DataFrame:
    """Player-of-the-match awards per player and season, ranked within the season."""
    awarded = matches.where(~c("player_of_match").isin("No Award", "NA"))
    counts = awarded.groupBy("season", "player_of_match").agg(F.count(F.lit(1)).alias("awards"))
    return ranked(counts, "awards", ["season"]).select("season", "player_of_match", "awards", c("rank").cast("int"))


# ---------------------------------------------------------------- statements

_SEASON_BALLS = f"WITH {LATEST_MATCHES_CTE}, {DEDUP_DELIVERIES_CTE}, b AS (SELECT dd.*, lm.season FROM dd JOIN lm ON dd.match_id = lm.id)"

DOT_BALL_STATS_SQL = f"""{_SEASON_BALLS}
SELECT season, bowler, {cnt(legal())} AS legal_balls, {cnt(legal() + ' AND total_runs = 0')} AS dot_balls,
       CAST({cnt(legal() + ' AND total_runs = 0')} AS DOUBLE) / NULLIF({cnt(legal())}, 0) * 100 AS dot_pct
FROM b GROUP BY season, bowler"""

BOUNDARY_PERCENTAGE_SQL = f"""{_SEASON_BALLS}
SELECT season, batter, {bsum('batsman_runs')} AS runs, {cnt('batsman_runs = 4')} AS fours,
       {cnt('batsman_runs = 6')} AS sixes, 4 * {cnt('batsman_runs = 4')} + 6 * {cnt('batsman_runs = 6')} AS boundary_runs,
       CAST(4 * {cnt('batsman_runs = 4')} + 6 * {cnt('batsman_runs = 6')} AS DOUBLE)
         / NULLIF(SUM(batsman_runs), 0) * 100 AS boundary_pct
FROM b GROUP BY season, batter"""

EXTRAS_BREAKDOWN_SQL = f"""{_SEASON_BALLS}
SELECT season, bowling_team,
       {", ".join(f"{bsum(f"CASE WHEN extras_type = '{k}' THEN extra_runs ELSE 0 END")} AS {k}" for k in EXTRAS_KINDS)},
       {bsum('extra_runs')} AS total_extras
FROM b GROUP BY season, bowling_team"""

DISMISSAL_KIND_BREAKDOWN_SQL = f"""{_SEASON_BALLS}
SELECT season, {", ".join(f"{cnt(f"dismissal_kind = '{k}'")} AS {n}" for k, n in DISMISSAL_KIND_COLUMNS)},
       {cnt("dismissal_kind IS NULL OR dismissal_kind NOT IN (" + ", ".join(f"'{k}'" for k, _ in DISMISSAL_KIND_COLUMNS) + ")")} AS other,
       count(*) AS total
FROM b WHERE is_wicket = 1 GROUP BY season"""

SEASON_RUNS_ROLLUP_SQL = f"""{_SEASON_BALLS}
SELECT season, batting_team, phase,
       CASE grouping(season, batting_team, phase) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS level,
       {bsum('total_runs')} AS runs, count(*) AS balls, {bsum('is_wicket')} AS wickets
FROM (SELECT *, {phase_sql()} AS phase FROM b) GROUP BY ROLLUP (season, batting_team, phase)"""

PHASE_PIVOT_SQL = f"""{_SEASON_BALLS}
SELECT season, batting_team,
       {", ".join(f"{bsum(f"CASE WHEN ph = '{label}' THEN total_runs ELSE 0 END")} AS {name}_runs" for label, name in [("Powerplay", "powerplay"), ("Middle", "middle"), ("Death", "death")])},
       {", ".join(f"{bsum(f"CASE WHEN ph = '{label}' THEN is_wicket ELSE 0 END")} AS {name}_wickets" for label, name in [("Powerplay", "powerplay"), ("Middle", "middle"), ("Death", "death")])}
FROM (SELECT *, {phase_sql()} AS ph FROM b) GROUP BY season, batting_team"""

TOP_RUN_SCORERS_SQL = f"""{_SEASON_BALLS},
s AS (SELECT season, batter, {bsum('batsman_runs')} AS runs, count(DISTINCT (match_id, inning)) AS innings,
             {cnt("extras_type <> 'wides'")} AS balls FROM b GROUP BY season, batter),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY season ORDER BY runs DESC) AS INTEGER) AS rank FROM s)
SELECT season, rank, batter, runs, innings, balls FROM r WHERE rank <= 10"""

TOP_WICKET_TAKERS_SQL = f"""{_SEASON_BALLS},
s AS (SELECT season, bowler, {cnt(f"is_wicket = 1 AND dismissal_kind IN {CREDITED}")} AS wickets,
             {cnt(legal())} AS legal_balls,
             {bsum("batsman_runs + CASE WHEN extras_type IN ('wides', 'noballs') THEN extra_runs ELSE 0 END")}
               AS runs_conceded FROM b GROUP BY season, bowler),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY season ORDER BY wickets DESC) AS INTEGER) AS rank FROM s)
SELECT season, rank, bowler, wickets, legal_balls, runs_conceded FROM r WHERE rank <= 10"""

UMPIRE_APPEARANCES_SQL = f"""
WITH {LATEST_MATCHES_CTE},
u AS (SELECT season, umpire1 AS umpire, 1 AS pos FROM lm UNION ALL SELECT season, umpire2, 2 FROM lm)
SELECT season, umpire, count(*) AS matches, {cnt('pos = 1')} AS as_umpire1, {cnt('pos = 2')} AS as_umpire2
FROM u WHERE umpire IS NOT NULL AND umpire <> 'NA' GROUP BY season, umpire"""

PLAYER_OF_MATCH_AWARDS_SQL = f"""
WITH {LATEST_MATCHES_CTE},
a AS (SELECT season, player_of_match, count(*) AS awards FROM lm
      WHERE player_of_match NOT IN ('No Award', 'NA') GROUP BY season, player_of_match)
SELECT season, player_of_match, awards,
       CAST(rank() OVER (PARTITION BY season ORDER BY awards DESC) AS INTEGER) AS rank FROM a"""

NATIONALITY_SPLITS_SQL = f"""{_SEASON_BALLS},
res AS ({{resolution}}),
cty AS (SELECT res.name, CASE WHEN status = 'unique' THEN coalesce(p.country, 'Unknown') ELSE 'Unresolved' END
               AS country FROM res LEFT JOIN players p ON res.player_id = p.player_id)
SELECT season, coalesce(cty.country, 'Unresolved') AS country, {bsum('batsman_runs')} AS runs,
       {cnt("extras_type <> 'wides'")} AS balls, count(DISTINCT batter) AS batters
FROM b LEFT JOIN cty ON b.batter = cty.name GROUP BY 1, 2""".replace("{resolution}", PLAYER_NAME_RESOLUTION_SQL)


def bowler_phase_economy(balls: DataFrame) -> DataFrame:
    """Standard-scoring bowling per season, bowler and phase: legal balls, runs charged, dots, wickets, economy."""
    charged = c("batsman_runs") + F.when(c("extras_type").isin("wides", "noballs"), c("extra_runs")).otherwise(0)
    legal = is_legal()
    stats = balls.withColumn("phase", phase("over")).groupBy("season", "bowler", "phase").agg(
        count_where(legal).alias("legal_balls"),
        F.sum(charged).alias("runs_conceded"),
        count_where(legal & (charged == 0)).alias("dots"),
        count_where(is_credited_wicket()).alias("wickets"))
    return stats.withColumn("economy", F.try_divide(c("runs_conceded"), c("legal_balls") / 6))


BOWLER_PHASE_ECONOMY_SQL = f"""{_SEASON_BALLS},
p AS (SELECT *, {phase_sql()} AS phase,
             batsman_runs + CASE WHEN extras_type IN ('wides', 'noballs') THEN extra_runs ELSE 0 END AS charged FROM b)
SELECT season, bowler, phase, {cnt(legal())} AS legal_balls, {bsum('charged')} AS runs_conceded,
       {cnt(legal() + ' AND charged = 0')} AS dots, {cnt(f"is_wicket = 1 AND dismissal_kind IN {CREDITED}")} AS wickets,
       CAST(SUM(charged) AS DOUBLE) / NULLIF({cnt(legal())} / 6, 0) AS economy
FROM p GROUP BY season, bowler, phase"""
