"""Resolving free-text names in the landings against the ground and player registers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

c = F.col


def normalized_name(text) -> F.Column:
    """Trimmed, inner runs of spaces collapsed to one, lower-cased."""
    return F.lower(F.regexp_replace(F.trim(c(text) if isinstance(text, str) else text), " +", " "))


def venue_canonicalize(matches: DataFrame, venues: DataFrame) -> DataFrame:
    """Map each ground spelling used in match rows to its canonical ground.

    An exact alias match wins; otherwise a normalized spelling that points to
    exactly one ground is accepted; anything else stays unmapped (NULLs).
    """
    spellings = matches.where(c("venue").isNotNull()).groupBy("venue").agg(F.count(F.lit(1)).alias("match_rows"))
    exact = venues.select(c("venue_alias").alias("venue"), c("venue_id").alias("exact_id"),
                          c("venue_name").alias("exact_name"))
    by_norm = venues.groupBy(normalized_name("venue_alias").alias("norm")).agg(
        F.count_distinct("venue_id").alias("grounds"),
        F.min(F.struct("venue_id", "venue_name")).alias("ground"))
    by_norm = by_norm.where(c("grounds") == 1).select("norm", c("ground.venue_id").alias("norm_id"),
                                                       c("ground.venue_name").alias("norm_name"))
    joined = (spellings.join(exact, "venue", "left")
              .join(by_norm, normalized_name("venue") == c("norm"), "left"))
    is_exact = c("exact_id").isNotNull()
    return joined.select(
        "venue", "match_rows",
        F.when(is_exact, c("exact_id")).otherwise(c("norm_id")).alias("venue_id"),
        F.when(is_exact, c("exact_name")).otherwise(c("norm_name")).alias("venue_name"),
        F.when(is_exact, F.lit("exact")).when(c("norm_id").isNotNull(), F.lit("normalized")).alias("matched_by"),
    )


def players_by_name(players: DataFrame) -> DataFrame:
    """Each short name of the register with its number of ``candidates`` and the smallest ``player_id`` among them."""
    return players.groupBy(c("player_name").alias("name")).agg(
        F.count(F.lit(1)).alias("candidates"), F.min("player_id").alias("player_id"))


def player_name_resolution(deliveries: DataFrame, players: DataFrame) -> DataFrame:
    """Resolve short names used as batter, bowler or non-striker to register ids.

    ``appearances`` counts (ball row, role) pairs naming the player; each
    ball row contributes its three names, combined map-side per name.
    """
    names = deliveries.select(F.explode(F.array("batter", "bowler", "non_striker")).alias("name"))
    used = names.where(c("name").isNotNull()).groupBy("name").agg(F.count(F.lit(1)).alias("appearances"))
    joined = used.join(players_by_name(players), "name", "left")
    n = F.coalesce(c("candidates"), F.lit(0))
    return joined.select(
        "name",
        F.when(n == 1, F.lit("unique")).when(n > 1, F.lit("ambiguous")).otherwise(F.lit("unknown")).alias("status"),
        n.cast("bigint").alias("candidates"),
        F.when(n == 1, c("player_id")).alias("player_id"),
        "appearances",
    )


def _norm_sql(x: str) -> str:
    return f"lower(regexp_replace(trim({x}), ' +', ' ', 'g'))"


VENUE_CANONICALIZE_SQL = f"""
WITH s AS (SELECT venue, count(*) AS match_rows FROM cricket_matches WHERE venue IS NOT NULL GROUP BY venue),
n AS (SELECT {_norm_sql('venue_alias')} AS norm, min(venue_id) AS venue_id,
             arg_min(venue_name, venue_id) AS venue_name
      FROM venues GROUP BY 1 HAVING count(DISTINCT venue_id) = 1)
SELECT s.venue, s.match_rows, coalesce(v.venue_id, n.venue_id) AS venue_id,
       CASE WHEN v.venue_id IS NOT NULL THEN v.venue_name ELSE n.venue_name END AS venue_name,
       CASE WHEN v.venue_id IS NOT NULL THEN 'exact' WHEN n.venue_id IS NOT NULL THEN 'normalized' END AS matched_by
FROM s LEFT JOIN venues v ON s.venue = v.venue_alias LEFT JOIN n ON {_norm_sql('s.venue')} = n.norm"""

PLAYER_NAME_RESOLUTION_SQL = """
WITH u AS (SELECT name, count(*) AS appearances FROM (
             SELECT batter AS name FROM deliveries UNION ALL SELECT bowler FROM deliveries
             UNION ALL SELECT non_striker FROM deliveries) WHERE name IS NOT NULL GROUP BY name),
r AS (SELECT player_name, count(*) AS candidates, min(player_id) AS pid FROM players GROUP BY player_name)
SELECT name, CASE WHEN coalesce(candidates, 0) = 1 THEN 'unique' WHEN candidates > 1 THEN 'ambiguous'
                  ELSE 'unknown' END AS status,
       CAST(coalesce(candidates, 0) AS BIGINT) AS candidates,
       CASE WHEN candidates = 1 THEN pid END AS player_id, appearances
FROM u LEFT JOIN r ON u.name = r.player_name"""
