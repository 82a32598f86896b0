"""One ball table for finished matches and those still in play."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions import flag
from crease.plans import silver
from crease.schemas import DELIVERY_DEFAULTS
from crease.streaming import feed

c = F.col

COLUMNS = ["match_id", "inning", "over", "ball", "origin", "batting_team", "bowling_team", "batter", "non_striker", "bowler",
           "batsman_runs", "extra_runs", "total_runs", "extras_type", "is_wicket", "player_dismissed", "dismissal_kind", "fielder"]


def feed_balls(raw_feed: DataFrame) -> DataFrame:
    """The feed's balls in the columns of the silver ball table; the feed does not name the bowling team."""
    messages = feed.valid_messages(feed.classify(raw_feed), keep_payload=True)
    kept = feed.kept_balls(messages, more=("batter", "non_striker", "extra_runs", "player_out", "wicket_fielder"))
    named = kept.select(
        "match_id", "inning", "over", "ball", F.lit("feed").alias("origin"), "batting_team",
        F.lit(None).cast("string").alias("bowling_team"), "batter", "non_striker", "bowler",
        c("batter_runs").alias("batsman_runs"), "extra_runs", "total_runs", "extras_type",
        flag(c("wicket_kind").isNotNull()).alias("is_wicket"), c("player_out").alias("player_dismissed"),
        c("wicket_kind").alias("dismissal_kind"), c("wicket_fielder").alias("fielder"))
    return named.fillna(DELIVERY_DEFAULTS)


def balls_including_live(raw_deliveries: DataFrame, raw_feed: DataFrame) -> DataFrame:
    """Every match's balls from its latest score file, or from the feed as long as no file has landed; never from both.

    This is the state when the feed's last message arrived, so files that landed
    later do not count. The time is one value, looked up first so that it filters the scan of the files.
    """
    last = raw_feed.agg(F.max("received_at").cast("string")).first()[0]
    landed = raw_deliveries if last is None else raw_deliveries.where(c("loaded_at") <= F.lit(last).cast("timestamp"))
    files = silver.deliveries_dedup(landed).withColumn("origin", F.lit("file")).withColumn("match_id", c("match_id").cast("bigint"))
    with_file = landed.select(c("match_id").cast("bigint").alias("match_id")).distinct()
    live = feed_balls(raw_feed).join(with_file, "match_id", "left_anti")
    return files.select(*COLUMNS).unionByName(live.select(*COLUMNS))


BALLS_INCLUDING_LIVE_SQL = f"""
WITH deliveries AS (SELECT * FROM main.deliveries WHERE loaded_at <= coalesce((SELECT max(received_at) FROM ball_feed), loaded_at)),
{silver.DEDUP_DELIVERIES_CTE}, {feed.KEPT_BALLS_CTES}
SELECT CAST(match_id AS BIGINT) AS match_id, inning, "over", ball, 'file' AS origin, batting_team, bowling_team, batter, non_striker, bowler,
       batsman_runs, extra_runs, total_runs, extras_type, is_wicket, player_dismissed, dismissal_kind, fielder FROM dd
UNION ALL
SELECT match_id, inning, "over", ball, 'feed', batting_team, NULL, batter, non_striker, bowler, batter_runs, extra_runs, total_runs,
       coalesce(extras_type, 'none'), CASE WHEN wicket_kind IS NULL THEN 0 ELSE 1 END, coalesce(player_out, 'not_out'),
       coalesce(wicket_kind, 'not_out'), coalesce(wicket_fielder, 'none')
FROM k WHERE match_id NOT IN (SELECT match_id FROM dd)"""
