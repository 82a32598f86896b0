"""Applying result corrections: upsert into the silver match table and keep a dated history."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions import as_double
from crease.plans.silver import LATEST_MATCHES_CTE, MATCHES_LATEST_VERSION_SQL
from crease.schemas import MATCH_DEFAULTS, SILVER_MATCH_COLUMNS
from crease.sources.store import TableStore

c = F.col
HISTORY_COLUMNS = ["id", "version", "valid_from", "valid_to", "winner", "result", "result_margin", "is_deleted", "is_current"]
CORRECTED = ["winner", "result", "result_margin", "method", "player_of_match"]


def _cleaned_change(prefix: str = "") -> dict[str, F.Column]:
    """A change's after-image cleaned by the silver match rules, by column name."""
    def field(name: str) -> F.Column:
        return c(f"{prefix}{name}")

    return {
        "winner": F.coalesce(field("winner"), F.lit(MATCH_DEFAULTS["winner"])),
        "result": field("result"),
        "result_margin": as_double(field("result_margin")),
        "method": F.coalesce(field("method"), F.lit(MATCH_DEFAULTS["method"])),
        "player_of_match": F.coalesce(field("player_of_match"), F.lit(MATCH_DEFAULTS["player_of_match"])),
    }


def latest_changes(corrections: DataFrame) -> DataFrame:
    """The deciding change per match: greatest (changed_at, change_id), one map-side-combined aggregate."""
    return corrections.groupBy("match_id").agg(
        F.max(F.struct("changed_at", "change_id", "op", *CORRECTED)).alias("change"))


def unknown_changes(matches: DataFrame, corrections: DataFrame) -> DataFrame:
    """Changes that refer to no match of the table; they are set aside, not applied."""
    return corrections.join(matches.select(c("id").alias("match_id")), "match_id", "left_anti")


def match_corrections_merge(matches: DataFrame, corrections: DataFrame) -> DataFrame:
    """Upsert corrections into a one-row-per-id match table: deletes remove, updates replace results.

    Only the latest change of a match counts, so replaying changes gives the
    same table.
    """
    latest = latest_changes(corrections)
    joined = matches.join(latest, matches["id"] == latest["match_id"], "left")
    kept = joined.where(c("change.op").isNull() | (c("change.op") != "D"))
    update = c("change.op") == "U"
    replaced = _cleaned_change("change.")
    return kept.select(*[
        F.when(update, replaced[name]).otherwise(matches[name]).alias(name) if name in replaced else matches[name]
        for name in SILVER_MATCH_COLUMNS])


def _landed_versions(matches: DataFrame) -> DataFrame:
    return matches.select("id", F.lit(None).cast("timestamp").alias("valid_from"), F.lit(None).cast("long").alias("change_id"),
                          "winner", "result", "result_margin", F.lit(0).alias("is_deleted"))


def _changed_versions(corrections: DataFrame) -> DataFrame:
    cleaned, is_delete = _cleaned_change(), c("op") == "D"
    return corrections.select(
        c("match_id").cast("int").alias("id"), c("changed_at").alias("valid_from"), "change_id",
        *[F.when(~is_delete, cleaned[name]).alias(name) for name in ("winner", "result", "result_margin")],
        F.when(is_delete, 1).otherwise(0).alias("is_deleted"))


def _with_validity(versions: DataFrame) -> DataFrame:
    """Number each match's versions in (changed_at, change_id) order; each is valid until the next starts."""
    order = Window.partitionBy("id").orderBy(c("valid_from").asc_nulls_first(), c("change_id").asc_nulls_first())
    numbered = versions.select(
        "*", (F.row_number().over(order) - 1).alias("version"),
        F.lead("valid_from").over(order).alias("valid_to"),
        F.lead("is_deleted").over(order).isNull().alias("_last"))
    return numbered.select("id", c("version").cast("int"), *HISTORY_COLUMNS[2:-1], F.when(c("_last"), 1).otherwise(0).alias("is_current"), "change_id")


def extended_history(stored: DataFrame | None, matches: DataFrame, corrections: DataFrame) -> DataFrame:
    """The history with ``corrections`` added: new versions are appended and each closes the one before it.

    Version 0 is the landed result. A delete is a version with NULL values and
    ``is_deleted = 1``. A change counts once, by its ``change_id``, however often
    it is delivered; one that arrives late takes its place in time. Only matches with a new change or a newly landed
    result are numbered anew. ``stored`` is the history so far, None if there is none.
    """
    landed = _landed_versions(matches)
    changes = _changed_versions(corrections.join(matches.select(c("id").alias("match_id")), "match_id", "left_semi"))
    if stored is None:
        return _with_validity(landed.unionByName(changes))
    fresh = changes.join(stored.where(c("change_id").isNotNull()).select("change_id"), "change_id", "left_anti")
    first = stored.where("version = 0").select(*[c(name).alias(f"_{name}") for name in ("id", "winner", "result", "result_margin")])
    same = reduce(and_, (c(name).eqNullSafe(c(f"_{name}")) for name in ("winner", "result", "result_margin")), c("id") == c("_id"))
    touched = fresh.select("id").union(landed.join(first, same, "left_anti").select("id")).distinct()
    known = stored.where(c("change_id").isNotNull()).select(*landed.columns)
    rebuilt = landed.unionByName(known).unionByName(fresh).join(touched, "id", "left_semi")
    return stored.join(touched, "id", "left_anti").unionByName(_with_validity(rebuilt))


def keep_result_history(store: TableStore, matches: DataFrame, corrections: DataFrame) -> DataFrame:
    """Add corrections to the stored history ``history.match_results`` and return it."""
    name = "history.match_results"
    stored = store.read(name) if store.has(name) else None
    store.publish({name: extended_history(stored, matches, corrections)})
    return store.read(name).select(*HISTORY_COLUMNS)


def _season_points(matches: DataFrame, name: str) -> DataFrame:
    """League points of each team by season and match, in the column ``name``."""
    teams = F.array_distinct(F.array_compact(F.array(F.trim("team1"), F.trim("team2"))))
    won = F.when(F.trim("winner") == c("team"), 2).otherwise(0) + F.when(c("result") == "no result", 1).otherwise(0)
    return matches.select("season", "id", "winner", "result", F.explode(teams).alias("team")).select("season", "team", "id", won.alias(name))


def standings_restatement(first: DataFrame, now: DataFrame) -> DataFrame:
    """Each team's points and position per season as first published and as they stand now, and how many matches made the difference.

    Both versions are added up together, by match and then by team. A team that only one version has gets NULL in the other.
    """
    both = _season_points(first, "was").unionByName(_season_points(now, "is"), allowMissingColumns=True)
    per_match = both.groupBy("season", "team", "id").agg(F.sum("was").alias("was"), F.sum("is").alias("is"))
    changed = F.coalesce("was", F.lit(0)) != F.coalesce("is", F.lit(0))
    table = per_match.groupBy("season", "team").agg(
        F.sum("was").alias("points_first"), F.sum("is").alias("points_now"), F.count_if(changed).alias("matches_changed"))

    def position(points: str) -> F.Column:
        place = F.rank().over(Window.partitionBy("season").orderBy(c(points).desc_nulls_last()))
        return F.when(c(points).isNotNull(), place)

    return table.select("season", "team", "points_first", position("points_first").alias("position_first"), "points_now",
                        position("points_now").alias("position_now"), "matches_changed")


_CLEAN_CHANGE_SQL = """coalesce(winner, 'No Result') AS winner, result,
       TRY_CAST(result_margin AS DOUBLE) AS result_margin, coalesce(method, 'Normal') AS method,
       coalesce(player_of_match, 'No Award') AS player_of_match"""

MATCH_CORRECTIONS_MERGE_SQL = f"""
WITH {LATEST_MATCHES_CTE},
ch AS (SELECT * FROM match_corrections QUALIFY row_number() OVER (PARTITION BY match_id
       ORDER BY changed_at DESC, change_id DESC) = 1),
cc AS (SELECT match_id, op, {_CLEAN_CHANGE_SQL} FROM ch)
SELECT lm.id, season, city, date, match_type,
       CASE WHEN cc.op = 'U' THEN cc.player_of_match ELSE lm.player_of_match END AS player_of_match,
       venue, team1, team2, toss_winner, toss_decision,
       CASE WHEN cc.op = 'U' THEN cc.winner ELSE lm.winner END AS winner,
       CASE WHEN cc.op = 'U' THEN cc.result ELSE lm.result END AS result,
       CASE WHEN cc.op = 'U' THEN cc.result_margin ELSE lm.result_margin END AS result_margin,
       target_runs, target_overs, is_super_over,
       CASE WHEN cc.op = 'U' THEN cc.method ELSE lm.method END AS method,
       umpire1, umpire2, match_year, match_month
FROM lm LEFT JOIN cc ON lm.id = cc.match_id WHERE cc.op IS NULL OR cc.op <> 'D'"""

MATCH_RESULT_HISTORY_SQL = f"""
WITH {LATEST_MATCHES_CTE},
v AS (SELECT id, CAST(NULL AS TIMESTAMPTZ) AS valid_from, CAST(NULL AS BIGINT) AS change_id, winner, result,
             result_margin, 0 AS is_deleted FROM lm
      UNION ALL
      SELECT CAST(match_id AS INTEGER), changed_at, change_id,
             CASE WHEN op <> 'D' THEN coalesce(winner, 'No Result') END,
             CASE WHEN op <> 'D' THEN result END,
             CASE WHEN op <> 'D' THEN TRY_CAST(result_margin AS DOUBLE) END,
             CASE WHEN op = 'D' THEN 1 ELSE 0 END
      FROM match_corrections WHERE match_id IN (SELECT id FROM lm)),
n AS (SELECT *, row_number() OVER w - 1 AS version, lead(valid_from) OVER w AS valid_to,
             lead(is_deleted) OVER w IS NULL AS last_
      FROM v WINDOW w AS (PARTITION BY id ORDER BY valid_from ASC NULLS FIRST, change_id ASC NULLS FIRST))
SELECT id, CAST(version AS INTEGER) AS version, valid_from, valid_to, winner, result, result_margin, is_deleted,
       CASE WHEN last_ THEN 1 ELSE 0 END AS is_current FROM n"""


_POINTS_SQL = """SELECT season, team, id, 2 * CAST(coalesce(trim(winner) = team, false) AS INTEGER)
                        + CAST(coalesce(result = 'no result', false) AS INTEGER) AS points
                 FROM (SELECT season, id, winner, result, trim(team1) AS team FROM {0} UNION SELECT season, id, winner, result, trim(team2) FROM {0})
                 WHERE team IS NOT NULL"""
_STANDINGS_SQL = "SELECT season, team, sum(points) AS points, rank() OVER (PARTITION BY season ORDER BY sum(points) DESC) AS position FROM {0} GROUP BY season, team"

STANDINGS_RESTATEMENT_SQL = f"""
WITH v1 AS (WITH cricket_matches AS (SELECT * FROM main.cricket_matches m
              WHERE loaded_at = (SELECT min(loaded_at) FROM main.cricket_matches o WHERE o.id = m.id)) SELECT * FROM ({MATCHES_LATEST_VERSION_SQL})),
v2 AS ({MATCH_CORRECTIONS_MERGE_SQL}),
p1 AS ({_POINTS_SQL.format("v1")}), p2 AS ({_POINTS_SQL.format("v2")}),
s1 AS ({_STANDINGS_SQL.format("p1")}), s2 AS ({_STANDINGS_SQL.format("p2")}),
d AS (SELECT coalesce(p1.season, p2.season) AS season, coalesce(p1.team, p2.team) AS team, count(*) AS n
      FROM p1 FULL JOIN p2 ON p1.id = p2.id AND p1.team = p2.team AND p1.season IS NOT DISTINCT FROM p2.season
      WHERE coalesce(p1.points, 0) <> coalesce(p2.points, 0) GROUP BY ALL),
k AS (SELECT season, team FROM s1 UNION SELECT season, team FROM s2)
SELECT k.season, k.team, CAST(s1.points AS BIGINT) AS points_first, CAST(s1.position AS INTEGER) AS position_first,
       CAST(s2.points AS BIGINT) AS points_now, CAST(s2.position AS INTEGER) AS position_now, coalesce(d.n, 0) AS matches_changed
FROM k LEFT JOIN s1 ON k.team = s1.team AND k.season IS NOT DISTINCT FROM s1.season
LEFT JOIN s2 ON k.team = s2.team AND k.season IS NOT DISTINCT FROM s2.season
LEFT JOIN d ON k.team = d.team AND k.season IS NOT DISTINCT FROM d.season"""
