"""Player records: fielding, what was known of a batter before an innings, and ratings against the opposition met."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.functions import count_where
from crease.operators.joins import join_on_group_keys
from crease.plans.innings import INNINGS_TOTALS_SQL
from crease.plans.official import OFFICIAL_BATTING_SCORECARD_SQL
from crease.plans.registry import VENUE_CANONICALIZE_SQL
from crease.plans.silver import DEDUP_DELIVERIES_CTE, LATEST_MATCHES_CTE

c = F.col

# ---------------------------------------------------------------- fielding

FIELDED = ("caught", "caught and bowled", "stumped", "run out")
SUBSTITUTE = r"^sub \((.*)\)$"


def fielding_season_stats(balls: DataFrame, matches: DataFrame, players: DataFrame) -> DataFrame:
    """Catches, stumpings and run-outs per player and season, and how many of them as a substitute.

    Substitutes are written with their full name; the register gives the short
    one where exactly one player has that full name. Dismissals are added up by match before
    they meet the match table.
    """
    fielder = F.when(c("dismissal_kind") == "caught and bowled", c("bowler")).otherwise(c("fielder"))
    out = balls.where((c("is_wicket") == 1) & c("dismissal_kind").isin(*FIELDED)).select("match_id", "dismissal_kind", fielder.alias("written"))
    is_sub = c("written").rlike(SUBSTITUTE)
    per_match = out.where(~c("written").isin("none", "NA")).groupBy("match_id", "written").agg(
        count_where(c("dismissal_kind").isin("caught", "caught and bowled")).alias("catches"),
        count_where(c("dismissal_kind") == "stumped").alias("stumpings"),
        count_where(c("dismissal_kind") == "run out").alias("run_outs"))
    per_match = per_match.withColumn("full_name", F.when(is_sub, F.regexp_extract("written", SUBSTITUTE, 1)))
    known = players.groupBy("full_name").agg(F.count(F.lit(1)).alias("n"), F.min("player_name").alias("short")).where("n = 1").drop("n")
    named = per_match.join(known, "full_name", "left").join(matches.select(c("id").alias("match_id"), "season"), "match_id", "left")
    return named.groupBy("season", F.coalesce("short", "written").alias("player")).agg(
        *[F.sum(name).alias(name) for name in ("catches", "stumpings", "run_outs")],
        F.sum(F.when(c("full_name").isNotNull(), c("catches") + c("stumpings") + c("run_outs")).otherwise(0)).alias("as_substitute"))


# ---------------------------------------------------------------- features before an innings

YEAR_DAYS = 365


def _known_before(innings: DataFrame, keys: list[str], measures: dict[str, Column], features: dict[str, Column]) -> DataFrame:
    """``features`` of each (``keys``, day) from earlier days only.

    Innings are added up by day first, so a window holds at most a row for each
    day of the calendar, however many innings a career has.
    """
    days = innings.groupBy(*keys, "day").agg(*[measure.alias(name) for name, measure in measures.items()])
    return days.select(*keys, "day", *[feature.alias(name) for name, feature in features.items()])


def batter_match_features(card: DataFrame, totals: DataFrame, matches: DataFrame, grounds: DataFrame) -> DataFrame:
    """A training row for each innings of each batter: the runs made, beside what earlier days had shown.

    ``card`` and ``totals`` are the standard batting card and the innings
    totals, ``grounds`` maps spellings (``venue``) to ``venue_id``. The day itself never counts, so later matches
    change no earlier row. The innings are checkpointed: every feature looks back over them, and balls are read and added up once.
    """
    dated = matches.join(grounds.select("venue", "venue_id"), "venue", "left").where(c("date").isNotNull())
    dated = dated.select(c("id").alias("match_id"), "date", "venue_id", F.unix_date("date").alias("day"))
    innings = card.where(c("inning").isin(1, 2)).select("match_id", "inning", "batter", "runs", "balls_faced", "out")
    innings = innings.join(totals.select("match_id", "inning", "bowling_team"), ["match_id", "inning"]).join(dated, "match_id").checkpoint()

    def earlier(keys: list[str], days: int | None = None):
        since = Window.unboundedPreceding if days is None else -days
        return Window.partitionBy(*keys).orderBy("day").rangeBetween(since, -1)

    count, runs = F.count(F.lit(1)), F.sum("runs")
    past = earlier(["batter"])
    career = _known_before(innings, ["batter"], {"n": count, "runs": runs, "outs": F.sum("out"), "balls": F.sum("balls_faced")}, {
        "innings_before": F.coalesce(F.sum("n").over(past), F.lit(0)),
        "average_before": F.try_divide(F.sum("runs").over(past), F.sum("outs").over(past)),
        "strike_rate_before": F.try_divide(F.sum("runs").over(past), F.sum("balls").over(past)) * 100,
        "runs_last_year": F.coalesce(F.sum("runs").over(earlier(["batter"], YEAR_DAYS)), F.lit(0)),
        "days_since_last": c("day") - F.max("day").over(past)})

    def mean_before(keys: list[str], name: str) -> DataFrame:
        before = earlier(keys)
        return _known_before(innings, keys, {"n": count, "runs": runs}, {name: F.sum("runs").over(before) / F.sum("n").over(before)})

    against = mean_before(["batter", "bowling_team"], "mean_vs_opponent")
    there = mean_before(["batter", "venue_id"], "mean_at_ground").where(c("venue_id").isNotNull())
    rows = join_on_group_keys(innings, against, ["batter", "bowling_team", "day"]).join(career, ["batter", "day"])
    rows = rows.join(there, ["batter", "venue_id", "day"], "left")
    return rows.select("match_id", "inning", "batter", "date", "innings_before", "average_before", "strike_rate_before", "runs_last_year",
                       "mean_vs_opponent", "mean_at_ground", "days_since_last", "runs")


# ---------------------------------------------------------------- ratings

PENALTY = 100.0
CONVERGED = 1e-10


def opposition_adjusted_ratings(balls: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Runs a ball above or below average for all batters and bowlers, each allowing for the others they met.

    Effects minimise the squared error over all balls plus ``penalty`` times
    their own squares, which draws players of few balls towards average. Balls are added up by pair
    of batter and bowler once. Then batters are solved given the bowlers and bowlers given the batters, in turn, until nothing
    moves. Moving all batters up and all bowlers down by the same amount changes only the penalty, so each turn ends
    with the best such move, without which turns would converge slowly.
    """
    faced = balls.where(~c("extras_type").eqNullSafe("wides"))
    pairs = faced.groupBy("batter", "bowler").agg(F.count(F.lit(1)).alias("n"), F.sum("batsman_runs").alias("runs")).checkpoint()
    total = pairs.agg(F.sum("runs") / F.sum("n")).first()[0]
    pairs = pairs.withColumn("over_mean", c("runs") - F.lit(total or 0.0) * c("n"))

    def solved(role: str, other: str, given: DataFrame) -> DataFrame:
        rest = F.sum(c("over_mean") - c("n") * c("effect"))
        return pairs.join(given, other).groupBy(role).agg((rest / (F.sum("n") + penalty)).alias("effect"))

    bowlers, moved = pairs.select("bowler").distinct().withColumn("effect", F.lit(0.0)).checkpoint(), True
    while moved:
        batters = solved("batter", "bowler", bowlers).checkpoint()
        after = solved("bowler", "batter", batters).withColumnRenamed("effect", "new").join(bowlers, "bowler").checkpoint()
        up, n_up = batters.agg(F.sum("effect"), F.count(F.lit(1))).first()
        down, n_down, change = after.agg(F.sum("new"), F.count(F.lit(1)), F.max(F.abs(c("new") - c("effect")))).first()
        shift = ((down or 0.0) - (up or 0.0)) / max(n_up + n_down, 1)
        bowlers = after.select("bowler", (c("new") - shift).alias("effect"))
        moved = (change or 0.0) > CONVERGED
    sides = []
    for role, effects in (("batter", solved("batter", "bowler", bowlers)), ("bowler", bowlers)):
        raw = pairs.groupBy(role).agg(F.sum("n").alias("balls"), (F.sum("over_mean") / F.sum("n")).alias("raw"))
        sides.append(raw.join(effects, role).select(c(role).alias("player"), F.lit(role).alias("role"), "balls", "raw", c("effect").alias("adjusted")))
    return sides[0].unionByName(sides[1])


# ---------------------------------------------------------------- statements

FIELDING_SEASON_STATS_SQL = f"""
WITH {LATEST_MATCHES_CTE}, {DEDUP_DELIVERIES_CTE},
f AS (SELECT match_id, dismissal_kind AS kind, CASE WHEN dismissal_kind = 'caught and bowled' THEN bowler ELSE fielder END AS name
      FROM dd WHERE is_wicket = 1 AND dismissal_kind IN {FIELDED}),
s AS (SELECT *, name LIKE 'sub (%)' AS sub, CASE WHEN name LIKE 'sub (%)' THEN name[6:-2] END AS full_name FROM f WHERE name NOT IN ('none', 'NA')),
p AS (SELECT full_name, min(player_name) AS short FROM players GROUP BY full_name HAVING count(*) = 1)
SELECT season, coalesce(short, name) AS player, count(*) FILTER (kind IN ('caught', 'caught and bowled')) AS catches,
       count(*) FILTER (kind = 'stumped') AS stumpings, count(*) FILTER (kind = 'run out') AS run_outs, count(*) FILTER (sub) AS as_substitute
FROM s LEFT JOIN p ON s.full_name = p.full_name LEFT JOIN lm ON s.match_id = lm.id GROUP BY ALL"""

BATTER_MATCH_FEATURES_SQL = f"""
WITH {LATEST_MATCHES_CTE},
i AS (SELECT o.match_id, o.inning, batter, date, bowling_team, venue_id, o.runs, balls_faced, out
      FROM ({OFFICIAL_BATTING_SCORECARD_SQL}) o JOIN lm ON o.match_id = lm.id
      JOIN ({INNINGS_TOTALS_SQL}) t ON o.match_id = t.match_id AND o.inning = t.inning
      LEFT JOIN ({VENUE_CANONICALIZE_SQL}) v ON lm.venue = v.venue
      WHERE o.inning IN (1, 2) AND date IS NOT NULL)
SELECT a.match_id, a.inning, a.batter, a.date, count(h.match_id) AS innings_before, sum(h.runs) / nullif(sum(h.out), 0) AS average_before,
       sum(h.runs) / nullif(sum(h.balls_faced), 0) * 100 AS strike_rate_before,
       CAST(coalesce(sum(h.runs) FILTER (a.date - h.date <= 365), 0) AS BIGINT) AS runs_last_year,
       avg(h.runs) FILTER (h.bowling_team = a.bowling_team) AS mean_vs_opponent, avg(h.runs) FILTER (h.venue_id = a.venue_id) AS mean_at_ground,
       CAST(a.date - max(h.date) AS INTEGER) AS days_since_last, a.runs
FROM i a LEFT JOIN i h ON a.batter = h.batter AND h.date < a.date GROUP BY a.match_id, a.inning, a.batter, a.date, a.runs"""
