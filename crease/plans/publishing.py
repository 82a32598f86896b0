"""Releasing cleaned data: only matches that pass all checks, and a star schema for reporting tools."""

from __future__ import annotations

import uuid
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.plans import quality, registry, silver
from crease.plans.silver import DEDUP_DELIVERIES_CTE, LATEST_MATCHES_CTE
from crease.sources.store import TableStore

c = F.col


def _breaks_any(rules: list[tuple[str, Column]]) -> Column:
    return reduce(or_, (F.coalesce(predicate, F.lit(False)) for _, predicate in rules))


def publish_decisions(raw_matches: DataFrame, latest_balls: DataFrame) -> DataFrame:
    """``match_id``, ``status``, ``reasons`` and ``balls`` for every match id of either table.

    Only a match's latest load counts (``latest_balls`` holds no other), so a fault that a re-sent file mended does
    not hold it back. Both sides are reduced to a row a match before they meet.
    """
    latest_load = F.max(F.struct("loaded_at", _breaks_any(quality.match_rules()).alias("broken")))
    result = silver.matches_latest_version(raw_matches).select(c("id").cast("bigint").alias("match_id"), "result")
    landed = raw_matches.groupBy(c("id").cast("bigint").alias("match_id")).agg(latest_load["broken"].alias("bad_match")).join(result, "match_id")
    balls = latest_balls.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("balls"), F.max(_breaks_any(quality.delivery_rules())).alias("bad_ball"))
    differs = quality.result_consistency_check(silver.matches_latest_version(raw_matches), silver.clean_deliveries(latest_balls))
    differs = differs.select(c("match_id").cast("bigint"), F.lit(True).alias("differs"))
    both = landed.join(balls.withColumn("match_id", c("match_id").cast("bigint")), "match_id", "full").join(differs, "match_id", "left")
    reasons = F.array_compact(F.array(
        F.when(c("bad_match").isNull(), F.lit("no_match")),
        F.when(c("balls").isNull() & ~c("result").eqNullSafe("no result"), F.lit("no_balls")),
        F.when(c("bad_match"), F.lit("bad_match")),
        F.when(c("bad_ball"), F.lit("bad_ball")),
        F.when(c("differs"), F.lit("result_differs"))))
    held = F.size(reasons) > 0
    return both.select("match_id", F.when(held, "held").otherwise("published").alias("status"),
                       F.when(held, F.array_join(reasons, ",")).alias("reasons"), F.coalesce("balls", F.lit(0)).cast("bigint").alias("balls"))


def publish_matches(store: TableStore, raw_matches: DataFrame, raw_deliveries: DataFrame) -> DataFrame:
    """Release matches without a fault to ``published.*`` and hold the others in ``quarantine.*`` with the reasons.

    Balls are shuffled once, to find each match's latest load, which is written out for the checks and
    the tables to read. All checks run first and their decisions are stored. The four tables and the
    decisions (``published.decisions``, returned) then change together.
    """
    def written(df: DataFrame, name: str) -> DataFrame:
        folder = f"{store.root}/{name}/{uuid.uuid4().hex}"
        df.write.parquet(folder)
        return store.spark.read.parquet(folder)

    raw_deliveries = raw_deliveries.withColumn("match_id", c("match_id").cast("int"))
    latest = written(silver.latest_delivery_rows(raw_deliveries, whole_rows=True), "latest_balls")
    decisions = publish_decisions(raw_matches, latest).checkpoint()
    released = decisions.where("status = 'published'").select("match_id")
    # Held matches are few. Spark knows the size of a written table, and balls need no shuffle to meet a small one.
    held = written(decisions.where("status = 'held'").select("match_id", "reasons"), "held_matches")
    matches, balls = silver.matches_latest_version(raw_matches), silver.clean_deliveries(latest)
    store.publish({
        "published.matches": matches.join(released, c("id") == c("match_id"), "left_semi"),
        "published.deliveries": balls.join(held, "match_id", "left_anti").select(*balls.columns),
        "quarantine.matches": matches.join(held, c("id") == c("match_id")).select(*matches.columns, "reasons"),
        "quarantine.deliveries": balls.join(held, "match_id").select(*balls.columns, "reasons"),
        "published.decisions": decisions,
    })
    return store.read("published.decisions")


FACT_COLUMNS = ["match_id", "inning", "over", "ball", "season", "date", "venue_id", "batting_team", "bowling_team",
                "batter", "batter_id", "non_striker", "non_striker_id", "bowler", "bowler_id", "batsman_runs",
                "extra_runs", "total_runs", "is_wicket", "dismissal_kind"]


def star_schema(store: TableStore, raw_matches: DataFrame, raw_deliveries: DataFrame, players: DataFrame,
                venues: DataFrame) -> DataFrame:
    """Store ``star.balls`` with its dimensions ``star.matches``, ``star.players`` and ``star.grounds``; returns the facts.

    A ball keeps its names beside the ids, because a name that several registered
    players share, or a ground spelling that cannot be mapped, has no id.
    """
    spellings = registry.venue_canonicalize(raw_matches, venues).select("venue", "venue_id")
    matches = silver.matches_latest_version(raw_matches)
    matches = matches.join(spellings, "venue", "left").select(*matches.columns, "venue_id")
    facts = silver.deliveries_dedup(raw_deliveries).join(
        matches.select(c("id").alias("match_id"), "season", "date", "venue_id"), "match_id", "left")
    named = registry.players_by_name(players).where("candidates = 1")
    for role in ("batter", "non_striker", "bowler"):
        facts = facts.join(named.select(c("name").alias(role), c("player_id").alias(f"{role}_id")), role, "left")
    described = [x for x in venues.columns if x not in ("venue_id", "venue_alias")]
    grounds = venues.groupBy("venue_id").agg(F.min(F.struct(*described)).alias("v")).select("venue_id", "v.*")
    store.publish({"star.balls": facts.select(*FACT_COLUMNS), "star.matches": matches, "star.players": players, "star.grounds": grounds})
    return store.read("star.balls")


# ---------------------------------------------------------------- statements

MATCH_PUBLISH_GATE_SQL = f"""
WITH {LATEST_MATCHES_CTE}, {DEDUP_DELIVERIES_CTE},
ids AS (SELECT id AS match_id FROM cricket_matches UNION SELECT match_id FROM deliveries),
bad_match AS (SELECT DISTINCT id FROM ({quality.MATCH_VALIDATION_SQL}) b
              WHERE loaded_at = (SELECT max(loaded_at) FROM cricket_matches m WHERE m.id = b.id)),
bad_ball AS (SELECT DISTINCT match_id FROM ({quality.DELIVERY_VALIDATION_SQL}) b
             WHERE loaded_at = (SELECT max(loaded_at) FROM deliveries d WHERE d.match_id = b.match_id)),
r AS (SELECT match_id, nullif(concat_ws(',',
        CASE WHEN match_id NOT IN (SELECT id FROM cricket_matches) THEN 'no_match' END,
        CASE WHEN match_id NOT IN (SELECT match_id FROM deliveries)
              AND match_id NOT IN (SELECT id FROM lm WHERE result = 'no result') THEN 'no_balls' END,
        CASE WHEN match_id IN (SELECT id FROM bad_match) THEN 'bad_match' END,
        CASE WHEN match_id IN (SELECT match_id FROM bad_ball) THEN 'bad_ball' END,
        CASE WHEN match_id IN (SELECT match_id FROM ({quality.RESULT_CONSISTENCY_CHECK_SQL})) THEN 'result_differs' END), '') AS reasons
      FROM ids)
SELECT match_id, CASE WHEN reasons IS NULL THEN 'published' ELSE 'held' END AS status, reasons,
       (SELECT count(*) FROM dd WHERE dd.match_id = r.match_id) AS balls FROM r"""

STAR_SCHEMA_EXPORT_SQL = f"""
WITH {LATEST_MATCHES_CTE}, {DEDUP_DELIVERIES_CTE},
p AS (SELECT name, player_id FROM ({registry.PLAYER_NAME_RESOLUTION_SQL}) WHERE player_id IS NOT NULL),
v AS ({registry.VENUE_CANONICALIZE_SQL})
SELECT dd.match_id, dd.inning, dd."over", dd.ball, lm.season, lm.date, v.venue_id, batting_team, bowling_team,
       batter, p1.player_id AS batter_id, non_striker, p2.player_id AS non_striker_id, bowler,
       p3.player_id AS bowler_id, batsman_runs, extra_runs, total_runs, is_wicket, dismissal_kind
FROM dd LEFT JOIN lm ON dd.match_id = lm.id LEFT JOIN v ON lm.venue = v.venue
LEFT JOIN p p1 ON batter = p1.name LEFT JOIN p p2 ON non_striker = p2.name LEFT JOIN p p3 ON bowler = p3.name"""
