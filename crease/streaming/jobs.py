"""Streaming jobs over the live ball feed.

Each job reads the feed as a file stream with the declared raw schema and
processes micro-batches with ``foreachBatch``:

1. the batch's messages are classified (parsed or quarantined) and landed,
   partitioned by batch id, with dynamic partition overwrite, so a replayed
   batch replaces exactly what it wrote before;
2. the keys the batch touched (innings, overs or arrival windows) are
   recomputed from everything landed so far, using the batch definitions of
   :mod:`crease.streaming.feed`;
3. the recomputed rows are written to a log partitioned by batch id.

The stored table is the latest log row per key. Progress lives in the
stream's checkpoint below the store, so a restart resumes without losing or
double-counting messages, and late messages are never dropped: they simply
touch their key again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.plans.innings import chase_state, targets_from_first_innings
from crease.plans.models import score_chase
from crease.schemas import RAW_BALL_FEED
from crease.sources.storage import path_exists
from crease.streaming import feed

c = F.col

Recompute = Callable[[DataFrame, DataFrame], DataFrame]


def _write_batch(df: DataFrame, path: str, partition_by: list[str]) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def stream_source(path: str) -> str:
    """A path the file stream source accepts: folders as they are, a single file as a one-name glob."""
    path = path.rstrip("/")
    if path.endswith(".parquet"):
        folder, name = path.rsplit("/", 1)
        return f"{folder}/{{{name}}}"
    return path


def run_feed_stream(spark: SparkSession, feed_path: str, store_root: str, touched: list[str],
                    recompute: Recompute, max_files_per_trigger: int | None = None) -> None:
    """Process every feed file not yet processed, then stop (``availableNow``).

    ``touched`` names the landed columns that identify the keys a batch
    changes; ``recompute(landed, touched_keys)`` returns the table's rows for
    those keys. An index of the matches in each batch tells which earlier batches have messages
    of the touched matches; only those are read again.
    """
    landed_path, log_path, index_path = f"{store_root}/landed", f"{store_root}/log", f"{store_root}/matches_by_batch"
    quarantine_path = f"{store_root}/quarantine"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        classified = feed.classify(batch).withColumn("batch_id", F.lit(batch_id)).persist()
        try:
            _write_batch(classified, landed_path, ["batch_id"])
            _write_batch(feed.quarantined_messages(classified).withColumn("batch_id", F.lit(batch_id)),
                         quarantine_path, ["batch_id"])
            matches = classified.select("match_id", "batch_id").distinct()
            _write_batch(matches, index_path, ["batch_id"])
            index = spark.read.schema(matches.schema).parquet(index_path)
            batches = index.join(matches.select("match_id"), "match_id", "left_semi").select("batch_id").distinct()
            # A match is in play for a few hours, so this is a short list, and it prunes folders.
            landed = spark.read.schema(classified.schema).parquet(landed_path).where(c("batch_id").isin([r[0] for r in batches.collect()]))
            rows = recompute(landed, classified.select(*touched).distinct())
            _write_batch(rows.withColumn("batch_id", F.lit(batch_id)), log_path, ["batch_id"])
        finally:
            classified.unpersist()

    run_batches(spark, feed_path, store_root, on_batch, max_files_per_trigger)


def run_batches(spark: SparkSession, feed_path: str, store_root: str, on_batch: Callable[[DataFrame, int], None],
                max_files_per_trigger: int | None = None) -> None:
    """Hand every feed file not yet processed to ``on_batch``, then stop; progress is kept below ``store_root``."""
    reader = spark.readStream.schema(RAW_BALL_FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (reader.parquet(stream_source(feed_path)).writeStream.foreachBatch(on_batch)
             .option("checkpointLocation", f"{store_root}/_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()


def current_table(spark: SparkSession, store_root: str, keys: list[str]) -> DataFrame:
    """The stored table: for each key, its row from the latest batch that recomputed it."""
    log = spark.read.parquet(f"{store_root}/log")
    values = [x for x in log.columns if x not in keys and x != "batch_id"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("v"))
    return latest.select(*keys, *[c(f"v.{x}").alias(x) for x in values])


# ---------------------------------------------------------------- recomputation per touched key


def _touched_balls(landed: DataFrame, keys: DataFrame, by: list[str]) -> DataFrame:
    landed = landed.withColumn("match_id", c("match_id").cast("bigint"))
    messages = feed.valid_messages(landed, keep_payload=True)
    return feed.kept_balls(messages.join(keys.where(c("reason").isNull()).select(*by).distinct(), by, "left_semi"))


def _score_rows(landed: DataFrame, keys: DataFrame) -> DataFrame:
    return feed.live_score(_touched_balls(landed, keys, ["match_id", "inning"]))


def _over_rows(landed: DataFrame, keys: DataFrame) -> DataFrame:
    return feed.live_over_summary(_touched_balls(landed, keys, ["match_id", "inning"]))


WINDOW_MINUTES = 10
SCORE_KEYS = ["match_id", "inning"]
OVER_KEYS = ["match_id", "inning", "over"]
WINDOW_VALUES = ["window_end", "messages", "matches", "malformed", "distinct_events"]


def live_score_stream(spark: SparkSession, feed_path: str, store_root: str, **options) -> DataFrame:
    """Maintain the live score per innings from the feed stream; returns the stored table."""
    run_feed_stream(spark, feed_path, store_root, ["match_id", "inning", "reason"], _score_rows, **options)
    return current_table(spark, store_root, SCORE_KEYS)


def live_over_summary_stream(spark: SparkSession, feed_path: str, store_root: str, **options) -> DataFrame:
    """Maintain per-over summaries of each live innings from the feed stream; returns the stored table."""
    run_feed_stream(spark, feed_path, store_root, ["match_id", "inning", "reason"], _over_rows, **options)
    return current_table(spark, store_root, OVER_KEYS)


def feed_volume_windows_stream(spark: SparkSession, feed_path: str, store_root: str, close_after_minutes: int = 60,
                               **options) -> DataFrame:
    """Store feed volumes of ten-minute arrival windows as they close; returns them with those still open.

    A window closes when the feed has moved ``close_after_minutes`` past its end.
    Messages that arrive later still count: their window is written again. A
    batch lands counts by window, match and event, so no payload is read twice.
    """
    landed_path, log_path, mark_path = (f"{store_root}/{name}" for name in ("landed", "log", "marks"))
    landed_schema = "window_start timestamp, match_id long, event_id long, messages long, malformed long, arrival_day date, batch_id long"
    log_schema = "window_start timestamp, window_end timestamp, messages long, matches long, malformed long, distinct_events long, batch_id long"

    def stored(path: str, schema: str) -> DataFrame:
        return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)

    def open_from(before_batch: int | None = None):
        """Start of the first window that is still open: the greatest arrival time so far, less the time allowed."""
        marks = stored(mark_path, "mark timestamp, batch_id long")
        marks = marks if before_batch is None else marks.where(c("batch_id") < before_batch)
        late = F.expr(f"INTERVAL {close_after_minutes + WINDOW_MINUTES} MINUTES")
        return marks.agg((F.max("mark") - late).cast("string")).first()[0]

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        counts = feed.window_counts(feed.classify(batch), WINDOW_MINUTES)
        counts = counts.withColumn("arrival_day", F.to_date("window_start")).withColumn("batch_id", F.lit(batch_id))
        _write_batch(counts, landed_path, ["arrival_day", "batch_id"])
        _write_batch(batch.agg(F.max("received_at").alias("mark")).withColumn("batch_id", F.lit(batch_id)), mark_path, ["batch_id"])
        landed = stored(landed_path, landed_schema)
        touched = landed.where(c("batch_id") == batch_id).select("arrival_day", "window_start").distinct()
        before, now = open_from(before_batch=batch_id), open_from()
        closed = landed.where(c("window_start") <= F.lit(now).cast("timestamp"))
        if before is not None:
            # Besides the windows that this batch changed, those that it closed.
            since = F.lit(before).cast("timestamp")
            closing = closed.where((c("arrival_day") >= F.to_date(since)) & (c("window_start") > since)).select("arrival_day", "window_start")
            touched = touched.union(closing).distinct()
        rows = feed.window_totals(closed.join(touched, ["arrival_day", "window_start"], "left_semi"), WINDOW_MINUTES)
        _write_batch(rows.withColumn("batch_id", F.lit(batch_id)), log_path, ["batch_id"])

    run_batches(spark, feed_path, store_root, on_batch, **options)
    latest = stored(log_path, log_schema).groupBy("window_start").agg(F.max_by(F.struct(*WINDOW_VALUES), "batch_id").alias("v"))
    still_open = stored(landed_path, landed_schema)
    since = open_from()
    if since is not None:
        since = F.lit(since).cast("timestamp")
        still_open = still_open.where((c("arrival_day") >= F.to_date(since)) & (c("window_start") > since))
    return latest.select("window_start", "v.*").unionByName(feed.window_totals(still_open, WINDOW_MINUTES))


def live_win_probability_stream(spark: SparkSession, feed_path: str, store_root: str, model, matches: DataFrame,
                                **options) -> DataFrame:
    """Score the chasing side's win chance before each second-innings ball as feed messages arrive.

    ``model`` is the fitted chase model and ``matches`` the match table that
    supplies each chase's target. A match that has not landed there takes it from
    the first innings in the feed, so a late message of either innings scores the chase again. Returns the stored table of
    (match_id, over, ball) with the state and ``win_prob``.
    """
    known = matches.select(c("id").cast("bigint").alias("id"), "target_runs", "target_overs", "winner")

    def recompute(landed: DataFrame, keys: DataFrame) -> DataFrame:
        balls = feed.as_ball_rows(_touched_balls(landed, keys, ["match_id"]))
        live = targets_from_first_innings(balls).join(known.select("id"), "id", "left_anti")
        scored = score_chase(model, chase_state(known.unionByName(live), balls))
        return scored.select("match_id", "over", "ball", "runs_needed", "balls_left", "wickets_left", "win_prob")

    run_feed_stream(spark, feed_path, store_root, ["match_id", "inning", "reason"], recompute, **options)
    return current_table(spark, store_root, ["match_id", "over", "ball"])
