"""Lasting tables by name, and the jobs that release, compare and export them, on rows made up for these tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from crease import jobs
from crease.plans import changes, publishing
from crease.schemas import RAW_BALL_FEED, RAW_DELIVERIES, RAW_MATCHES
from crease.sources.store import TableStore
from crease.sources.tables import read_raw
from crease.streaming import live_balls
from tests.test_edge_rows import T0, _ball, _match

LATER = T0 + dt.timedelta(days=1)


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect() if columns else df.collect()), key=str)


def test_names_outlive_a_session_and_schemas_are_replaced(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), prefix="kept_")
    store.publish({"gold.a": spark.range(3), "gold.b": spark.range(2)})
    version = TableStore(spark, str(tmp_path), fmt="orc", prefix="kept_").publish({"gold.a": spark.range(1).select(F.lit("x").alias("name"))})
    spark.sql("DROP VIEW kept_gold.a")
    spark.sql("DROP VIEW kept_gold.b")
    again = TableStore(spark.newSession(), str(tmp_path), prefix="kept_")
    assert rows(again.read("gold.a")) == [("x",)] and spark.table("kept_gold.b").count() == 2
    assert again.read_before("gold.a", version).count() == 3 and again.read_before("gold.a", 1) is None


def test_a_stop_while_publishing_changes_no_table(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), prefix="stopped_")
    store.publish({"gold.a": spark.range(3), "gold.b": spark.range(3)})
    broken = spark.range(5).select(F.raise_error(F.lit("stopped")).cast("bigint").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        store.publish({"gold.a": spark.range(9), "gold.b": broken})
    for tables in (store, TableStore(spark, str(tmp_path), prefix="stopped_")):
        assert tables.read("gold.a").count() == tables.read("gold.b").count() == 3


def test_changed_rows_pair_off_one_to_one(spark):
    before = spark.createDataFrame([(1, None), (1, None), (2, "x"), (3, "y")], "k int, v string")
    after = spark.createDataFrame([(1, None), (2, "z"), (3, "y"), (3, "y")], "k int, v string")
    assert rows(changes.row_changes(before, after)) == [(4, 4, 2, 2)]
    assert rows(changes.row_changes(None, after)) == [(0, 4, 4, 0)]
    assert rows(changes.row_changes(before, before)) == [(4, 4, 0, 0)]
    assert rows(changes.row_changes(before.limit(0), after.limit(0))) == [(0, 0, 0, 0)]
    assert rows(changes.row_changes(before.drop("v"), before)) == [(4, 4, 2, 2)]


def test_refreshing_unchanged_input_changes_nothing(spark, data_root, tmp_path):
    root = f"{data_root}/sf0.001"
    jobs.refresh_change_report(spark, root, store=str(tmp_path), fmt="orc")
    landed = [read_raw(spark, root, name) for name in ("cricket_matches", "deliveries")]
    report = changes.refreshed_gold(TableStore(spark, str(tmp_path)), *landed).collect()
    assert len(report) == 11 and all(r["rows_after"] > 0 and r["rows_added"] == r["rows_removed"] == 0 for r in report)


def test_matches_are_held_for_faults_of_their_latest_load_only(spark, tmp_path):
    fair = dict(date="2024-04-01", team1="A", team2="B", toss_winner="A", toss_decision="bat", winner="A", result="tie")
    matches = spark.createDataFrame([
        _match(id=1, **fair), _match(id=2, **fair | {"result": "no result", "winner": None}), _match(id=3, **fair),
        _match(id=4, **fair), _match(id=5, **fair | {"toss_decision": None}), _match(id=5, loaded_at=LATER, **fair),
        _match(id=7, **fair | {"date": None}),
    ], RAW_MATCHES)
    balls = spark.createDataFrame([
        _ball(match_id=1), _ball(match_id=4, total_runs=3), _ball(match_id=5, over=30), _ball(match_id=5, loaded_at=LATER),
        _ball(match_id=6), _ball(match_id=7, ball=0), _ball(match_id=7, ball=0),
    ], RAW_DELIVERIES)
    store = TableStore(spark, str(tmp_path), prefix="gate_")
    for _ in range(2):
        decisions = publishing.publish_matches(store, matches, balls)
        assert rows(decisions) == [
            (1, "published", None, 1), (2, "published", None, 0), (3, "held", "no_balls", 0), (4, "held", "bad_ball", 1),
            (5, "published", None, 1), (6, "held", "no_match", 1), (7, "held", "bad_match,bad_ball", 1),
        ]
        assert rows(store.read("published.matches"), "id") == [(1,), (2,), (5,)]
        assert rows(store.read("published.deliveries"), "match_id", "over") == [(1, 0), (5, 0)]
        assert rows(store.read("quarantine.matches"), "id", "reasons") == [(3, "no_balls"), (4, "bad_ball"), (7, "bad_match,bad_ball")]
        assert rows(store.read("quarantine.deliveries"), "match_id", "reasons") == [(4, "bad_ball"), (6, "no_match"), (7, "bad_match,bad_ball")]
    assert publishing.publish_matches(store, matches.limit(0), balls.limit(0)).count() == 0
    assert store.read("published.matches").count() == 0


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_every_id_of_the_star_schema_has_one_dimension_row(spark, data_root, tmp_path, tables):
    facts = jobs.star_schema_export(spark, f"{data_root}/{tables}", store=str(tmp_path))
    players, grounds = spark.table("star.players"), spark.table("star.grounds")
    for key, dimension, of in [("venue_id", grounds, "venue_id"), *((f"{r}_id", players, "player_id") for r in ("batter", "non_striker", "bowler"))]:
        ids = facts.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("used")).count()
        found = ids.join(dimension, F.col("used") == F.col(of), "left").groupBy("used").agg(F.count(of).alias("n"))
        assert ids.count() > 0 and rows(found.select("n").distinct()) == [(1,)]
    assert spark.table("star.matches").groupBy("id").count().where("count > 1").isEmpty()


def test_a_match_comes_from_its_file_or_from_the_feed(spark):
    def message(event, match, ball, rev=1, wicket=None, at=T0):
        payload = {"match_id": match, "inning": 1, "over": 0, "ball": ball, "batting_team": "A", "batter": f"x{rev}", "non_striker": "y", "bowler": "b",
                   "runs": {"batter": 0, "extras": 0, "total": 0}, "extras_type": None, "wicket": wicket, "event_time": "2024-04-01T12:00:00Z", "rev": rev}
        return event, match, at, json.dumps(payload)

    out = {"kind": "bowled", "player_out": "x1", "fielder": None}
    messages = spark.createDataFrame([
        message(1, 1, 1), message(2, 2, 1), message(2, 2, 1), message(3, 2, 1, rev=2), message(4, 2, 2, wicket=out), message(5, 3, 1),
    ], RAW_BALL_FEED)
    files = spark.createDataFrame([_ball(match_id=1, fielder="NA"), _ball(match_id=1, ball=2), _ball(match_id=3, loaded_at=LATER)], RAW_DELIVERIES)
    found = live_balls.balls_including_live(files, messages)
    shown = rows(found, "match_id", "ball", "origin", "batter", "bowling_team", "is_wicket", "player_dismissed", "dismissal_kind", "fielder")
    assert shown == [
        (1, 1, "file", "x", "B", 0, "not_out", "not_out", "NA"), (1, 2, "file", "x", "B", 0, "not_out", "not_out", "none"),
        (2, 1, "feed", "x2", None, 0, "not_out", "not_out", "none"), (2, 2, "feed", "x1", None, 1, "x1", "bowled", "none"),
        (3, 1, "feed", "x1", None, 0, "not_out", "not_out", "none"),
    ]
    assert live_balls.balls_including_live(files, messages.limit(0)).count() == 3  # without a feed, every file counts


def test_run_values_cancel_out(spark, data_root):
    totals = jobs.player_run_value(spark, f"{data_root}/sf0.001").agg(F.sum("batting_value"), F.sum("bowling_value"), F.sum(F.abs("batting_value"))).first()
    assert totals[0] + totals[1] == pytest.approx(0, abs=1e-6) and totals[2] > 100
