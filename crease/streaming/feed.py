"""Parsing live feed messages and the live tables defined over them.

Each live table is defined here once, as a batch function over parsed
messages. The streaming jobs in :mod:`crease.streaming.jobs` apply the same
functions to the keys touched by each micro-batch, so the stored tables always
equal these definitions over everything received so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.functions import count_where, flag, is_legal, overs_text

c = F.col

# Declared schema of a feed payload (a JSON object).
PAYLOAD_SCHEMA = T.StructType([
    T.StructField("match_id", T.LongType()),
    T.StructField("inning", T.IntegerType()),
    T.StructField("over", T.IntegerType()),
    T.StructField("ball", T.IntegerType()),
    T.StructField("batting_team", T.StringType()),
    T.StructField("batter", T.StringType()),
    T.StructField("non_striker", T.StringType()),
    T.StructField("bowler", T.StringType()),
    T.StructField("runs", T.StructType([
        T.StructField("batter", T.IntegerType()),
        T.StructField("extras", T.IntegerType()),
        T.StructField("total", T.IntegerType())])),
    T.StructField("extras_type", T.StringType()),
    T.StructField("wicket", T.StructType([
        T.StructField("kind", T.StringType()),
        T.StructField("player_out", T.StringType()),
        T.StructField("fielder", T.StringType())])),
    T.StructField("event_time", T.StringType()),
    T.StructField("rev", T.IntegerType()),
    T.StructField("commentary", T.StringType()),
])

PARSED_COLUMNS = ["event_id", "match_id", "received_at", "inning", "over", "ball", "batting_team", "batter",
                  "non_striker", "bowler", "batter_runs", "extra_runs", "total_runs", "extras_type", "wicket_kind",
                  "player_out", "wicket_fielder", "event_time", "rev", "commentary"]

EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"


def classify(feed: DataFrame) -> DataFrame:
    """Feed rows with their parsed fields and a ``reason`` (NULL for a valid message).

    A message is valid when its payload is a well-formed JSON object whose
    inning, over, ball, runs.total and rev are integers and whose event_time
    is UTC text of the form yyyy-MM-ddTHH:mm:ssZ.
    """
    p = F.from_json(c("payload"), PAYLOAD_SCHEMA)
    parsed = feed.select("event_id", "match_id", "received_at", "payload", p.alias("p"))
    event_time = F.when(c("p.event_time").rlike(EVENT_TIME_PATTERN),
                        F.try_to_timestamp(c("p.event_time"), F.lit("yyyy-MM-dd'T'HH:mm:ssX")))
    well_formed = F.ltrim(c("payload")).startswith("{") & F.try_parse_json(c("payload")).isNotNull()
    reason = (F.when(~F.coalesce(well_formed, F.lit(False)), F.lit("malformed json"))
              .when(c("p.inning").isNull() | c("p.over").isNull() | c("p.ball").isNull(),
                    F.lit("missing ball position"))
              .when(c("p.runs.total").isNull(), F.lit("missing runs"))
              .when(c("p.rev").isNull(), F.lit("missing rev"))
              .when(event_time.isNull(), F.lit("bad event_time")))
    return parsed.select(
        "event_id", "match_id", "received_at", "payload",
        c("p.inning").alias("inning"), c("p.over").alias("over"), c("p.ball").alias("ball"),
        c("p.batting_team").alias("batting_team"), c("p.batter").alias("batter"),
        c("p.non_striker").alias("non_striker"), c("p.bowler").alias("bowler"),
        c("p.runs.batter").alias("batter_runs"), c("p.runs.extras").alias("extra_runs"),
        c("p.runs.total").alias("total_runs"), c("p.extras_type").alias("extras_type"),
        c("p.wicket.kind").alias("wicket_kind"), c("p.wicket.player_out").alias("player_out"),
        c("p.wicket.fielder").alias("wicket_fielder"), event_time.alias("event_time"),
        c("p.rev").alias("rev"), c("p.commentary").alias("commentary"), reason.alias("reason"))


def _select_where(classified: DataFrame, keep, columns: list[str]) -> DataFrame:
    """Rows passing ``keep`` (a function of the row struct), with ``columns``, parsing each payload once.

    The test sits inside a generator over a one-element array, so the
    optimizer cannot push it below the projection that parses the payload
    (a pushed filter would parse every payload a second time).
    """
    extra = [] if "reason" in columns else ["reason"]
    rows = F.filter(F.array(F.struct(*columns, *extra)), keep)
    return classified.select(F.inline(rows)).select(*columns)


def valid_messages(classified: DataFrame, keep_payload: bool = False) -> DataFrame:
    """The valid messages' parsed columns (and the raw payload, to break redelivery ties)."""
    return _select_where(classified, lambda m: m["reason"].isNull(),
                         PARSED_COLUMNS + (["payload"] if keep_payload else []))


def quarantined_messages(classified: DataFrame) -> DataFrame:
    """The malformed messages with their raw payload and the reason they were set aside."""
    return _select_where(classified, lambda m: m["reason"].isNotNull(),
                         ["event_id", "match_id", "received_at", "payload", "reason"])


KEPT_FIELDS = ["rev", "event_id", "total_runs", "batter_runs", "extras_type", "wicket_kind", "bowler", "event_time",
               "batting_team"]


def kept_balls(messages: DataFrame, more: tuple[str, ...] = ()) -> DataFrame:
    """One message per ball: redeliveries collapse to the earliest copy, then the highest rev wins.

    ``more`` names parsed columns to keep besides the usual ones. Both steps are map-side-combined ``max``/``min`` aggregations over
    structs, so a heavily redelivered message never gathers in one task.
    """
    tie_break = ["payload"] if "payload" in messages.columns else []
    first_copy = messages.groupBy("event_id").agg(F.min(F.struct(
        "received_at", *tie_break, F.col("event_id").alias("_e"),
        *[x for x in PARSED_COLUMNS if x not in ("event_id", "received_at")])).alias("m"))
    unique = first_copy.select(c("m._e").alias("event_id"),
                               *[c(f"m.{x}").alias(x) for x in PARSED_COLUMNS if x != "event_id"])
    best = unique.groupBy("match_id", "inning", "over", "ball").agg(
        F.max(F.struct(*KEPT_FIELDS, *more)).alias("k"))
    return best.select("match_id", "inning", "over", "ball", *[c(f"k.{x}").alias(x) for x in (*KEPT_FIELDS, *more)])


def _counted_wicket() -> F.Column:
    return c("wicket_kind").isNotNull() & (c("wicket_kind") != "retired hurt")


def live_score(balls: DataFrame) -> DataFrame:
    """Running score per innings from kept balls: runs, wickets, legal balls, overs, latest ball time."""
    score = balls.groupBy("match_id", "inning").agg(
        F.sum("total_runs").alias("runs"),
        count_where(_counted_wicket()).alias("wickets"),
        count_where(is_legal()).alias("legal_balls"),
        F.max("event_time").alias("last_event_time"))
    return score.select("match_id", "inning", "runs", "wickets", "legal_balls",
                        overs_text("legal_balls").alias("overs"), "last_event_time")


def live_over_summary(balls: DataFrame) -> DataFrame:
    """Per-over runs, wickets, balls, legal balls and boundaries, with the over's opening bowler."""
    summary = balls.groupBy("match_id", "inning", "over").agg(
        F.min(F.struct("ball", "bowler")).alias("_first"),
        F.sum("total_runs").alias("runs"),
        count_where(_counted_wicket()).alias("wickets"),
        F.count(F.lit(1)).alias("balls"),
        count_where(is_legal()).alias("legal_balls"),
        count_where(c("batter_runs").isin(4, 6)).alias("boundaries"))
    return summary.select("match_id", "inning", "over", c("_first.bowler").alias("bowler"), "runs", "wickets",
                          "balls", "legal_balls", "boundaries")


def late_event_report(messages: DataFrame, late_after_seconds: float = 600) -> DataFrame:
    """Per match: messages, messages arriving more than ten minutes after the ball, worst delay, share."""
    delay = c("received_at").cast("double") - c("event_time").cast("double")
    report = messages.select("match_id", delay.alias("delay")).groupBy("match_id").agg(
        F.count(F.lit(1)).alias("messages"),
        count_where(c("delay") > late_after_seconds).alias("late_messages"),
        F.max("delay").alias("max_delay_seconds"))
    return report.withColumn("late_share", c("late_messages") / c("messages"))


def window_counts(classified: DataFrame, minutes: int = 10) -> DataFrame:
    """Messages and malformed payloads per arrival window, match and event: all that window totals need, without payloads."""
    start = F.window("received_at", f"{minutes} minutes").start
    return classified.groupBy(start.alias("window_start"), "match_id", "event_id").agg(
        F.count(F.lit(1)).alias("messages"), count_where(c("reason").isNotNull()).alias("malformed"))


def window_totals(counts: DataFrame, minutes: int = 10) -> DataFrame:
    """Messages, matches, malformed payloads and distinct events per arrival window, from any number of partial counts."""
    totals = counts.groupBy("window_start").agg(
        F.sum("messages").alias("messages"), F.count_distinct("match_id").alias("matches"),
        F.sum("malformed").alias("malformed"), F.count_distinct("event_id").alias("distinct_events"))
    end = (c("window_start") + F.expr(f"INTERVAL {minutes} MINUTES")).alias("window_end")
    return totals.select("window_start", end, "messages", "matches", "malformed", "distinct_events")


def feed_volume_windows(classified: DataFrame, minutes: int = 10) -> DataFrame:
    """Messages, matches, malformed payloads and distinct events per tumbling window of arrival time."""
    return window_totals(window_counts(classified, minutes), minutes)


def feed_reconciliation(score: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Live-feed innings totals against the landed score file, for the matches the feed covers."""
    feed = score.select("match_id", "inning", c("runs").alias("feed_runs"), c("wickets").alias("feed_wickets"))
    counted = (c("is_wicket") == 1) & (c("dismissal_kind") != "retired hurt")
    files = deliveries.select(c("match_id").cast("bigint").alias("match_id"), "inning", "total_runs",
                              flag(counted).alias("_w"))
    files = files.join(feed.select("match_id").distinct(), "match_id", "left_semi").groupBy(
        "match_id", "inning").agg(F.sum("total_runs").alias("file_runs"), F.sum("_w").cast("bigint").alias("file_wickets"))
    joined = feed.join(files, ["match_id", "inning"], "full")
    status = (F.when(c("file_runs").isNull() & c("file_wickets").isNull(), F.lit("feed_only"))
              .when(c("feed_runs").isNull() & c("feed_wickets").isNull(), F.lit("file_only"))
              .when(~c("feed_runs").eqNullSafe(c("file_runs")) | ~c("feed_wickets").eqNullSafe(c("file_wickets")),
                    F.lit("mismatch"))
              .otherwise(F.lit("match")))
    return joined.select("match_id", "inning", "feed_runs", "feed_wickets", "file_runs", "file_wickets",
                         status.alias("status"))


# ---------------------------------------------------------------- statements


def _int(path: str) -> str:
    return (f"CASE WHEN json_type(pj, '{path}') IN ('UBIGINT', 'BIGINT') "
            f"THEN TRY_CAST(pj->>'{path}' AS INTEGER) END")


_PARSED_SQL = f"""
WITH f0 AS (SELECT *, CASE WHEN coalesce(json_valid(payload), false) THEN payload END AS pj FROM ball_feed),
f AS (SELECT *, coalesce(json_type(pj) = 'OBJECT', false) AS obj FROM f0),
p AS (SELECT event_id, match_id, received_at, payload,
             {_int('$.inning')} AS inning, {_int('$.over')} AS "over", {_int('$.ball')} AS ball,
             pj->>'$.batting_team' AS batting_team, pj->>'$.batter' AS batter,
             pj->>'$.non_striker' AS non_striker, pj->>'$.bowler' AS bowler,
             {_int('$.runs.batter')} AS batter_runs, {_int('$.runs.extras')} AS extra_runs,
             {_int('$.runs.total')} AS total_runs, pj->>'$.extras_type' AS extras_type,
             pj->>'$.wicket.kind' AS wicket_kind, pj->>'$.wicket.player_out' AS player_out,
             pj->>'$.wicket.fielder' AS wicket_fielder,
             CASE WHEN regexp_full_match(pj->>'$.event_time', '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z')
                  THEN CAST(TRY_STRPTIME(pj->>'$.event_time', '%Y-%m-%dT%H:%M:%SZ') AS TIMESTAMP) END AS event_time,
             {_int('$.rev')} AS rev, pj->>'$.commentary' AS commentary
      FROM f WHERE obj),
v AS (SELECT * FROM p WHERE inning IS NOT NULL AND "over" IS NOT NULL AND ball IS NOT NULL
                        AND total_runs IS NOT NULL AND rev IS NOT NULL AND event_time IS NOT NULL)"""

FEED_PARSE_QUARANTINE_SQL = _PARSED_SQL + """
SELECT event_id, match_id, received_at, inning, "over", ball, batting_team, batter, non_striker, bowler, batter_runs,
       extra_runs, total_runs, extras_type, wicket_kind, player_out, wicket_fielder, event_time, rev, commentary FROM v"""

_KEPT_SQL = _PARSED_SQL + """,
u AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at, payload) = 1),
k AS (SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY match_id, inning, "over", ball
                                                ORDER BY rev DESC, event_id DESC) = 1)"""

KEPT_BALLS_CTES = _KEPT_SQL.strip().removeprefix("WITH ")

_WK = "wicket_kind IS NOT NULL AND wicket_kind <> 'retired hurt'"
_LEGAL = "(extras_type IS NULL OR extras_type NOT IN ('wides', 'noballs'))"

LIVE_SCORE_SQL = _KEPT_SQL + f"""
SELECT match_id, inning, CAST(SUM(total_runs) AS BIGINT) AS runs,
       CAST(SUM(CASE WHEN {_WK} THEN 1 ELSE 0 END) AS BIGINT) AS wickets,
       CAST(SUM(CASE WHEN {_LEGAL} THEN 1 ELSE 0 END) AS BIGINT) AS legal_balls,
       CAST(SUM(CASE WHEN {_LEGAL} THEN 1 ELSE 0 END) // 6 AS VARCHAR) || '.' ||
       CAST(SUM(CASE WHEN {_LEGAL} THEN 1 ELSE 0 END) % 6 AS VARCHAR) AS overs,
       max(event_time) AS last_event_time
FROM k GROUP BY match_id, inning"""

LIVE_OVER_SUMMARY_SQL = _KEPT_SQL + f"""
SELECT match_id, inning, "over", arg_min(bowler, ball) AS bowler, CAST(SUM(total_runs) AS BIGINT) AS runs,
       CAST(SUM(CASE WHEN {_WK} THEN 1 ELSE 0 END) AS BIGINT) AS wickets, count(*) AS balls,
       CAST(SUM(CASE WHEN {_LEGAL} THEN 1 ELSE 0 END) AS BIGINT) AS legal_balls,
       CAST(SUM(CASE WHEN batter_runs IN (4, 6) THEN 1 ELSE 0 END) AS BIGINT) AS boundaries
FROM k GROUP BY match_id, inning, "over\""""

LATE_EVENT_REPORT_SQL = _PARSED_SQL + """,
d AS (SELECT match_id, epoch(received_at) - epoch(CAST(event_time AS TIMESTAMPTZ)) AS delay FROM v)
SELECT match_id, count(*) AS messages, CAST(SUM(CASE WHEN delay > 600 THEN 1 ELSE 0 END) AS BIGINT) AS late_messages,
       max(delay) AS max_delay_seconds,
       CAST(SUM(CASE WHEN delay > 600 THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS late_share
FROM d GROUP BY match_id"""

FEED_VOLUME_WINDOWS_SQL = _PARSED_SQL + """,
w AS (SELECT b.*, time_bucket(INTERVAL 10 MINUTE, b.received_at) AS ws,
             (b.event_id, b.received_at, b.payload) NOT IN (SELECT (event_id, received_at, payload) FROM v) AS bad
      FROM ball_feed b)
SELECT ws AS window_start, ws + INTERVAL 10 MINUTE AS window_end, count(*) AS messages,
       count(DISTINCT match_id) AS matches, CAST(SUM(CASE WHEN bad THEN 1 ELSE 0 END) AS BIGINT) AS malformed,
       count(DISTINCT event_id) AS distinct_events
FROM w GROUP BY ws"""


def _feed_reconciliation_sql() -> str:
    from crease.plans.silver import DEDUP_DELIVERIES_CTE

    live = LIVE_SCORE_SQL.replace("WITH f0 AS", "f0 AS", 1)
    return f"""
WITH {DEDUP_DELIVERIES_CTE}, {live.split('SELECT match_id, inning, CAST(SUM(total_runs)')[0].rstrip()},
ls AS (SELECT match_id, inning, CAST(SUM(total_runs) AS BIGINT) AS feed_runs,
              CAST(SUM(CASE WHEN {_WK} THEN 1 ELSE 0 END) AS BIGINT) AS feed_wickets FROM k GROUP BY match_id, inning),
fs AS (SELECT CAST(match_id AS BIGINT) AS match_id, inning, CAST(SUM(total_runs) AS BIGINT) AS file_runs,
              CAST(SUM(CASE WHEN is_wicket = 1 AND dismissal_kind <> 'retired hurt' THEN 1 ELSE 0 END) AS BIGINT)
                AS file_wickets
       FROM dd WHERE match_id IN (SELECT match_id FROM ls) GROUP BY 1, 2)
SELECT coalesce(ls.match_id, fs.match_id) AS match_id, coalesce(ls.inning, fs.inning) AS inning, feed_runs,
       feed_wickets, file_runs, file_wickets,
       CASE WHEN fs.match_id IS NULL THEN 'feed_only' WHEN ls.match_id IS NULL THEN 'file_only'
            WHEN feed_runs IS DISTINCT FROM file_runs OR feed_wickets IS DISTINCT FROM file_wickets THEN 'mismatch'
            ELSE 'match' END AS status
FROM ls FULL JOIN fs ON ls.match_id = fs.match_id AND ls.inning = fs.inning"""


FEED_RECONCILIATION_SQL = _feed_reconciliation_sql()


def as_ball_rows(balls: DataFrame) -> DataFrame:
    """Kept feed balls in the columns of the silver ball table that chase states read."""
    return balls.select("match_id", "inning", "over", "ball", "batting_team", "total_runs", "extras_type",
                        F.when(c("wicket_kind").isNotNull(), 1).otherwise(0).alias("is_wicket"),
                        c("wicket_kind").alias("dismissal_kind"))
