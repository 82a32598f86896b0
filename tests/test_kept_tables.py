"""Tables that jobs keep and extend: the same end state however the input arrives, on rows made up for these tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease import jobs
from crease.plans import corrections
from crease.schemas import RAW_BALL_FEED, RAW_DELIVERIES
from crease.sources.bronze import read_landed
from crease.sources.store import TableStore
from crease.sources.tables import read_raw
from crease.streaming import feed
from crease.streaming import jobs as streams

T0 = dt.datetime(2024, 4, 1, 12, 0, 0)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_result_history_grows_by_each_change_once(spark, data_root, tmp_path):
    root = f"{data_root}/odd"
    matches, changes = jobs.latest_matches(spark, root).checkpoint(), read_raw(spark, root, "match_corrections")
    whole = rows(corrections.extended_history(None, matches, changes).drop("change_id"))
    store = TableStore(spark, str(tmp_path), prefix="grown_")
    early = matches.where("id % 3 > 0").withColumn("winner", F.when(F.col("id") % 5 > 0, F.col("winner")))
    corrections.keep_result_history(store, early, changes.where("change_id % 2 = 0"))
    for _ in range(2):
        assert rows(corrections.keep_result_history(store, matches, changes)) == whole
    assert rows(corrections.keep_result_history(store, matches, changes.limit(0))) == whole


@pytest.mark.parametrize("fmt, good, bad", [
    ("json", '{"match_id":1,"inning":1,"over":0,"ball":1,"batter":"x"}', '{"match_id":1,"inning"'),
    ("csv", "1,1,A,B,0,1,x,y,b", "one,1,A,B,0,1,x,y,b"),
])
def test_unreadable_lines_are_set_aside_with_file_and_reason(spark, tmp_path, fmt, good, bad):
    (tmp_path / f"landed.{fmt}").write_text(f"{good}\n{bad}\n{good}\n")
    fields = RAW_DELIVERIES.fieldNames()[:9] if fmt == "csv" else RAW_DELIVERIES.fieldNames()
    found, aside = read_landed(spark, str(tmp_path), T.StructType([RAW_DELIVERIES[name] for name in fields]), fmt, ["match_id", "inning"])
    assert found.columns == fields and [(r["match_id"], r["ball"], r["batter"]) for r in found.collect()] == [(1, 1, "x")] * 2
    assert [(r["source_file"][-len(fmt) :], r["reason"], r["raw_record"]) for r in aside.collect()] == [(fmt, "malformed record", bad)]


def test_refreshes_write_the_format_asked_for(spark, data_root, tmp_path):
    counts = jobs.medallion_refresh(spark, f"{data_root}/sf0.001", store=str(tmp_path), fmt="orc")
    assert counts.count() == 15 and counts.where("row_count = 0").isEmpty()
    assert spark.read.orc(f"{tmp_path}/gold/match_summary").count() == counts.where("table_name = 'gold.match_summary'").first()["row_count"]


def test_a_match_is_read_again_only_from_its_own_batches(spark, tmp_path, monkeypatch):
    def land(*messages):
        rows = [(event, match, T0, json.dumps({"inning": 1, "over": 0, "ball": event, "runs": {"total": 1}, "rev": 1, "event_time": "2024-04-01T12:00:00Z"}))
                for event, match in messages]
        spark.createDataFrame(rows, RAW_BALL_FEED).coalesce(1).write.mode("append").parquet(f"{tmp_path}/feed")

    read, touched_balls = [], streams._touched_balls
    monkeypatch.setattr(streams, "_touched_balls", lambda landed, *rest: read.append({r[0] for r in landed.select("event_id").collect()}) or touched_balls(landed, *rest))
    for messages in ([(1, 1), (2, 2)], [(3, 3)], [(4, 1)]):
        land(*messages)
        score = streams.live_score_stream(spark, f"{tmp_path}/feed", f"{tmp_path}/store")
    assert read == [{1, 2}, {3}, {1, 2, 4}]
    assert sorted((r["match_id"], r["runs"]) for r in score.collect()) == [(1, 2), (2, 1), (3, 1)]


@pytest.fixture
def feed_files(spark, tmp_path):
    """Adds a file of cut-off messages that arrived so many minutes after noon; returns the folder."""
    def land(*minutes):
        messages = [(100 * k + m, k % 2, T0 + dt.timedelta(minutes=m), "{") for k, m in enumerate(minutes)]
        spark.createDataFrame(messages, RAW_BALL_FEED).coalesce(1).write.mode("append").parquet(f"{tmp_path}/feed")
        return f"{tmp_path}/feed"

    return land


def test_windows_are_stored_when_they_close_and_late_messages_count(spark, tmp_path, feed_files):
    store, log = f"{tmp_path}/volumes", spark.read.schema("window_start timestamp, messages long")

    def stored():
        return {(r["window_start"].minute, r["messages"]) for r in log.parquet(f"{store}/log").collect()}

    def run():
        got = streams.feed_volume_windows_stream(spark, feed_files(), store, close_after_minutes=15)
        assert rows(got) == rows(feed.feed_volume_windows(feed.classify(spark.read.schema(RAW_BALL_FEED).parquet(f"{tmp_path}/feed"))))

    feed_files(1, 2, 12)
    run()
    assert stored() == set()  # nothing is fifteen minutes past its end yet
    feed_files(26, 27)
    run()
    assert stored() == {(0, 2)}
    feed_files(3, 14, 36)
    run()
    assert stored() == {(0, 2), (0, 3), (10, 2)}
    run()
