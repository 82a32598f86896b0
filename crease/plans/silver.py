"""Silver layer: typed, filled and flagged match and ball tables.

``clean_matches`` and ``clean_deliveries`` are single projections (no shuffle,
no row dropped). ``matches_latest_version`` and ``deliveries_dedup`` resolve
repeated and re-sent landings; they are the inputs of the standard-scoring
analytics. ``enrich_deliveries`` attaches match context to every ball.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions import as_double, as_truncated_int, flag, iso_date
from crease.operators.spreading import spread_by
from crease.schemas import (
    DELIVERY_DEFAULTS,
    MATCH_CONTEXT_COLUMNS,
    MATCH_DEFAULTS,
    RAW_MATCHES,
    SILVER_DELIVERY_COLUMNS,
    SILVER_MATCH_COLUMNS,
)


def _filled(name: str, defaults: dict) -> F.Column:
    return F.coalesce(F.col(name), F.lit(defaults[name])).alias(name)


def clean_matches(raw: DataFrame) -> DataFrame:
    """Type, fill and derive raw match rows into the silver match schema; every row is kept.

    NULL city, player_of_match, method and winner get sentinels; other text
    (including 'NA') stays. Dates must be exactly yyyy-MM-dd, numbers are
    parsed leniently (NULL instead of an error), and ``super_over = 'Y'``
    becomes the 0/1 ``is_super_over``.
    """
    c = F.col
    match_date = iso_date(c("date"))
    return raw.select(
        c("id").cast("int").alias("id"),
        c("season").cast("string").alias("season"),
        _filled("city", MATCH_DEFAULTS),
        match_date.alias("date"),
        c("match_type"),
        _filled("player_of_match", MATCH_DEFAULTS),
        c("venue"), c("team1"), c("team2"), c("toss_winner"), c("toss_decision"),
        _filled("winner", MATCH_DEFAULTS),
        c("result"),
        as_double(c("result_margin")).alias("result_margin"),
        as_truncated_int(c("target_runs")).alias("target_runs"),
        as_double(c("target_overs")).alias("target_overs"),
        flag(c("super_over") == "Y").alias("is_super_over"),
        _filled("method", MATCH_DEFAULTS),
        c("umpire1"), c("umpire2"),
        F.year(match_date).alias("match_year"),
        F.month(match_date).alias("match_month"),
    )


def clean_deliveries(raw: DataFrame) -> DataFrame:
    """Type, fill and flag raw ball rows into the silver delivery schema; every row is kept.

    ``total_runs`` is kept as recorded. ``is_boundary`` counts any ball worth
    four or more off the bat, so a five is a boundary but neither a four nor a six.
    """
    c = F.col
    runs = c("batsman_runs")
    return raw.select(
        c("match_id").cast("int").alias("match_id"),
        c("inning"), c("batting_team"), c("bowling_team"), c("over"), c("ball"),
        c("batter"), c("bowler"), c("non_striker"),
        c("batsman_runs"), c("extra_runs"), c("total_runs"),
        _filled("extras_type", DELIVERY_DEFAULTS),
        c("is_wicket"),
        _filled("player_dismissed", DELIVERY_DEFAULTS),
        _filled("dismissal_kind", DELIVERY_DEFAULTS),
        _filled("fielder", DELIVERY_DEFAULTS),
        flag(runs >= 4).alias("is_boundary"),
        flag(runs == 6).alias("is_six"),
        flag(runs == 4).alias("is_four"),
    )


def enrich_deliveries(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Append each ball's match context (id, season, year, month, venue, city).

    A left join: balls without a match row keep NULL context, and a match id
    landed k times multiplies its balls k times. Only the six context columns
    of the match table are read. Spark picks the join strategy from the
    match side's measured size (broadcast below the threshold, otherwise a
    shuffle join whose skewed partitions adaptive execution splits).
    """
    context = matches.select(*MATCH_CONTEXT_COLUMNS)
    joined = deliveries.join(context, deliveries["match_id"] == context["id"], "left")
    return joined.select(*[deliveries[c] for c in SILVER_DELIVERY_COLUMNS],
                         *[context[c] for c in MATCH_CONTEXT_COLUMNS])


def latest_match_rows(raw: DataFrame) -> DataFrame:
    """One raw row per match id: the latest landing, ties broken by file name, then by the row itself.

    A single aggregation of ``max(struct(...))``, so it combines map-side and a
    match landed many times never gathers in one task.
    """
    order = ["loaded_at", "source_file"] + [f.name for f in RAW_MATCHES.fields
                                            if f.name not in ("id", "loaded_at", "source_file")]
    best = raw.groupBy("id").agg(F.max(F.struct(*order)).alias("_row"))
    return best.select("id", *[F.col(f"_row.{name}").alias(name) for name in order])


def matches_latest_version(raw: DataFrame) -> DataFrame:
    """The latest landed version of each match, cleaned into the silver schema (``id`` unique)."""
    return clean_matches(latest_match_rows(raw)).select(*SILVER_MATCH_COLUMNS)


def matches_first_version(raw: DataFrame) -> DataFrame:
    """Each match as it first landed, cleaned into the silver schema (``id`` unique)."""
    first = raw.groupBy("id").agg(F.min("loaded_at").alias("loaded_at"))
    return matches_latest_version(raw.join(first, ["id", "loaded_at"], "left_semi"))


BALL_KEY = ["match_id", "inning", "over", "ball"]


def latest_delivery_rows(raw: DataFrame, whole_rows: bool = False) -> DataFrame:
    """Raw ball rows of each match's latest landed file, exact copies collapsed; rows without a match id are left out.

    Balls are shuffled once, by match: finding the latest load, collapsing
    copies and any later grouping or window within a match share that partitioning. By default copies are found by
    ball key, the balls of a task are sorted once for all these steps, and columns a consumer does not use are pruned
    at the Parquet scan. ``whole_rows`` keeps every column and collapses copies with a whole-row hash ``distinct``
    instead, which avoids sorting text columns.
    """
    raw = raw.where(F.col("match_id").isNotNull())
    if whole_rows:
        latest = spread_by(raw, "match_id").withColumn("_latest", F.max("loaded_at").over(Window.partitionBy("match_id")))
        return latest.where(F.col("loaded_at") == F.col("_latest")).drop("_latest").distinct()
    balls = raw.withColumn("match_id", F.col("match_id").cast("int"))
    loads = spread_by(balls, "match_id").sortWithinPartitions(*BALL_KEY).withColumn("_latest", F.max("loaded_at").over(Window.partitionBy("match_id")))
    # Copies of a ball share its rank, so the first of them is the row whose number is its rank: no table of all balls is built to find them.
    over = Window.partitionBy(*BALL_KEY[:-1]).orderBy(BALL_KEY[-1])
    latest = loads.where(F.col("loaded_at") == F.col("_latest")).select("*", (F.row_number().over(over) == F.rank().over(over)).alias("_is_first"))
    return latest.where("_is_first").drop("_latest", "_is_first")


def deliveries_dedup(raw: DataFrame, whole_rows: bool = False) -> DataFrame:
    """One cleaned row per ball from each match's latest landed file.

    A re-sent file replaces its whole match: balls missing from it disappear.
    Pass ``whole_rows=True`` when every column will be used.
    """
    # The cast comes first: Spark would not recognise the partitioning behind a later one.
    return clean_deliveries(latest_delivery_rows(raw.withColumn("match_id", F.col("match_id").cast("int")), whole_rows))


def _clean_matches_sql(source: str) -> str:
    return f"""
SELECT CAST(id AS INTEGER) AS id, season, COALESCE(city, 'Unknown') AS city, date_ AS date, match_type,
       COALESCE(player_of_match, 'No Award') AS player_of_match, venue, team1, team2, toss_winner,
       toss_decision, COALESCE(winner, 'No Result') AS winner, result,
       TRY_CAST(result_margin AS DOUBLE) AS result_margin,
       CAST(trunc(TRY_CAST(target_runs AS DOUBLE)) AS INTEGER) AS target_runs,
       TRY_CAST(target_overs AS DOUBLE) AS target_overs,
       CASE WHEN super_over = 'Y' THEN 1 ELSE 0 END AS is_super_over,
       COALESCE(method, 'Normal') AS method, umpire1, umpire2,
       CAST(year(date_) AS INTEGER) AS match_year, CAST(month(date_) AS INTEGER) AS match_month
FROM (SELECT *, CASE WHEN regexp_full_match("date", '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                     THEN TRY_CAST("date" AS DATE) END AS date_ FROM {source})"""


def _clean_deliveries_sql(source: str) -> str:
    return f"""
SELECT CAST(match_id AS INTEGER) AS match_id, inning, batting_team, bowling_team, "over", ball, batter,
       bowler, non_striker, batsman_runs, extra_runs, total_runs,
       COALESCE(extras_type, 'none') AS extras_type, is_wicket,
       COALESCE(player_dismissed, 'not_out') AS player_dismissed,
       COALESCE(dismissal_kind, 'not_out') AS dismissal_kind, COALESCE(fielder, 'none') AS fielder,
       CASE WHEN batsman_runs >= 4 THEN 1 ELSE 0 END AS is_boundary,
       CASE WHEN batsman_runs = 6 THEN 1 ELSE 0 END AS is_six,
       CASE WHEN batsman_runs = 4 THEN 1 ELSE 0 END AS is_four
FROM {source}"""


CLEAN_MATCHES_SQL = _clean_matches_sql("cricket_matches")
CLEAN_DELIVERIES_SQL = _clean_deliveries_sql("deliveries")

MATCHES_LATEST_VERSION_SQL = _clean_matches_sql("""(
  SELECT * FROM cricket_matches QUALIFY row_number() OVER (PARTITION BY id ORDER BY
    loaded_at DESC, source_file DESC, season DESC NULLS LAST, city DESC NULLS LAST, "date" DESC NULLS LAST,
    match_type DESC NULLS LAST, player_of_match DESC NULLS LAST, venue DESC NULLS LAST,
    team1 DESC NULLS LAST, team2 DESC NULLS LAST, toss_winner DESC NULLS LAST,
    toss_decision DESC NULLS LAST, winner DESC NULLS LAST, result DESC NULLS LAST,
    result_margin DESC NULLS LAST, target_runs DESC NULLS LAST, target_overs DESC NULLS LAST,
    super_over DESC NULLS LAST, method DESC NULLS LAST, umpire1 DESC NULLS LAST,
    umpire2 DESC NULLS LAST) = 1)""")

DELIVERIES_DEDUP_SQL = _clean_deliveries_sql("""(
  SELECT DISTINCT d.* FROM deliveries d
  JOIN (SELECT match_id, max(loaded_at) AS latest FROM deliveries GROUP BY match_id) l
    ON d.match_id = l.match_id AND d.loaded_at = l.latest)""")

ENRICH_DELIVERIES_SQL = f"""
SELECT d.*, m.id, m.season, m.match_year, m.match_month, m.venue, m.city
FROM ({CLEAN_DELIVERIES_SQL}) d LEFT JOIN ({CLEAN_MATCHES_SQL}) m ON d.match_id = m.id"""

# Building blocks for statements over the de-duplicated tables.
LATEST_MATCHES_CTE = f"lm AS ({MATCHES_LATEST_VERSION_SQL})"
DEDUP_DELIVERIES_CTE = f"dd AS ({DELIVERIES_DEDUP_SQL})"
