"""Hand-built rows for the rules that the landed tables exercise rarely."""

import datetime as dt

from pyspark.sql import functions as F

from crease.functions import balls_quota, overs_text, pair_key, phase
from crease.plans import gold, innings, official, silver
from crease.schemas import RAW_DELIVERIES, RAW_MATCHES
from crease.streaming import feed

T0 = dt.datetime(2024, 4, 1, 12, 0, 0)


def _match(**values):
    row = {f.name: None for f in RAW_MATCHES.fields}
    row.update(id=1, loaded_at=T0, source_file="f.csv")
    row.update(values)
    return tuple(row[f.name] for f in RAW_MATCHES.fields)


def _ball(**values):
    row = {f.name: None for f in RAW_DELIVERIES.fields}
    row.update(match_id=1, inning=1, over=0, ball=1, batting_team="A", bowling_team="B", batter="x", bowler="b1",
               non_striker="y", batsman_runs=0, extra_runs=0, total_runs=0, is_wicket=0, loaded_at=T0)
    row.update(values)
    return tuple(row[f.name] for f in RAW_DELIVERIES.fields)


def test_clean_matches_parses_leniently_and_fills_only_real_nulls(spark):
    raw = spark.createDataFrame([
        _match(date="2019-04-01", target_runs="150.7", result_margin="21.0", super_over="Y", city="NA"),
        _match(id=2, date="01/04/2019", target_runs="NA", result_margin="NA", super_over="y"),
        _match(id=3, date="2019-02-30", target_runs="-3.9"),
    ], RAW_MATCHES)
    rows = {r.id: r for r in silver.clean_matches(raw).collect()}
    assert rows[1].date == dt.date(2019, 4, 1) and rows[1].match_year == 2019 and rows[1].match_month == 4
    assert rows[1].target_runs == 150 and rows[1].result_margin == 21.0 and rows[1].is_super_over == 1
    assert rows[1].city == "NA" and rows[2].city == "Unknown" and rows[2].winner == "No Result"
    assert rows[2].date is None and rows[2].target_runs is None and rows[2].is_super_over == 0
    assert rows[3].date is None and rows[3].match_year is None and rows[3].target_runs == -3


def test_scorecard_quirks_five_is_a_boundary_and_wides_are_balls(spark):
    raw = spark.createDataFrame([
        _ball(ball=1, batsman_runs=5, total_runs=5),
        _ball(ball=2, extras_type="wides", extra_runs=1, total_runs=1),
        _ball(ball=3, is_wicket=1, player_dismissed="x", dismissal_kind="bowled"),
    ], RAW_DELIVERIES)
    matches = spark.createDataFrame([_match(season="2024")], RAW_MATCHES)
    card = gold.batting_scorecard(silver.enrich_deliveries(silver.clean_deliveries(raw), silver.clean_matches(matches)))
    row = card.collect()[0]
    assert (row.runs_scored, row.balls_faced, row.fours, row.sixes, row.boundaries, row.got_out) == (5, 3, 0, 0, 1, 1)
    assert row.dismissal_kind == "not_out" and row.dismissed_by == "b1" and row.strike_rate == 166.67
    std = official.official_batting_scorecard(silver.clean_deliveries(raw)).where("batter = 'x'").collect()[0]
    assert (std.runs, std.balls_faced, std.out, std.dismissal_kind, std.bowler_credited) == (5, 2, 1, "bowled", "b1")


def test_non_striker_run_out_counts_on_the_standard_card_only(spark):
    raw = spark.createDataFrame([
        _ball(ball=1, batsman_runs=1, total_runs=1, is_wicket=1, player_dismissed="y", dismissal_kind="run out",
              fielder="f"),
    ], RAW_DELIVERIES)
    std = {r.batter: r for r in official.official_batting_scorecard(silver.clean_deliveries(raw)).collect()}
    assert std["y"].out == 1 and std["y"].bowler_credited is None and std["y"].fielder == "f"
    assert std["x"].out == 0 and std["x"].dismissal_kind is None


def test_hat_trick_spans_overs_and_skips_wides(spark):
    balls = [
        _ball(over=0, ball=6, is_wicket=1, player_dismissed="p1", dismissal_kind="caught"),
        _ball(over=2, ball=1, extras_type="wides", extra_runs=1, total_runs=1),
        _ball(over=2, ball=2, is_wicket=1, player_dismissed="p2", dismissal_kind="lbw"),
        _ball(over=2, ball=3, is_wicket=1, player_dismissed="p3", dismissal_kind="bowled"),
        _ball(over=2, ball=4, is_wicket=1, player_dismissed="p4", dismissal_kind="stumped"),
        _ball(over=2, ball=5, is_wicket=1, player_dismissed="p5", dismissal_kind="run out"),
    ]
    raw = spark.createDataFrame(balls, RAW_DELIVERIES)
    found = sorted((r.over, r.ball) for r in innings.hat_tricks(silver.clean_deliveries(raw)).collect())
    assert found == [(2, 3), (2, 4)]


def test_milestone_ball_counts_balls_without_wides(spark):
    balls = [_ball(ball=i, batsman_runs=6, total_runs=6) for i in range(1, 9)]
    balls.append(_ball(over=1, ball=1, extras_type="wides", extra_runs=1, total_runs=1))
    balls.append(_ball(over=1, ball=2, batsman_runs=4, total_runs=4))
    raw = spark.createDataFrame(balls, RAW_DELIVERIES)
    rows = innings.milestone_balls(silver.clean_deliveries(raw)).collect()
    assert [(r.milestone, r.over, r.ball, r.balls_taken, r.runs_at) for r in rows] == [(50, 1, 2, 9, 52)]


def test_column_helpers(spark):
    df = spark.createDataFrame([("b", "a", 9.3, 22, 6), (None, "a", 20.0, 0, 7), ("a", "b", None, 6, None)],
                               "p string, q string, t double, n int, o int")
    rows = df.select(pair_key("p", "q").alias("k"), balls_quota("t").alias("quota"), overs_text("n").alias("ov"),
                     phase("o").alias("ph")).collect()
    assert [tuple(r) for r in rows] == [("a_b", 57, "3.4", "Powerplay"), ("a", 120, "0.0", "Middle"),
                                        ("a_b", None, "1.0", "Death")]


def test_feed_keeps_highest_revision_and_counts_redeliveries_once(spark):
    # Payloads below are made up for the test: two revisions of one ball, a redelivery and broken messages.
    base = ('{{"match_id":7,"inning":1,"over":0,"ball":1,"batting_team":"A","batter":"x","non_striker":"y",'
            '"bowler":"b","runs":{{"batter":{r},"extras":0,"total":{r}}},"extras_type":null,"wicket":null,'
            '"event_time":"2026-05-03T14:00:09Z","rev":{rev},"commentary":"c"}}')
    rows = [(1, 7, T0, base.format(r=1, rev=1)), (1, 7, T0 + dt.timedelta(minutes=5), base.format(r=1, rev=1)),
            (2, 7, T0, base.format(r=4, rev=2)), (3, 7, T0, '{"match_id":7,"inning":1,"ov'), (4, 7, T0, ""),
            (5, 7, T0, base.format(r=1, rev=1).replace("14:00:09Z", "14:00:09"))]
    raw = spark.createDataFrame(rows, "event_id long, match_id long, received_at timestamp, payload string")
    classified = feed.classify(raw)
    assert sorted(r.event_id for r in feed.valid_messages(classified).collect()) == [1, 1, 2]
    assert sorted(r.reason for r in feed.quarantined_messages(classified).collect()) == [
        "bad event_time", "malformed json", "malformed json"]
    score = feed.live_score(feed.kept_balls(feed.valid_messages(classified, keep_payload=True))).collect()
    assert [(s.runs, s.legal_balls, s.overs) for s in score] == [(4, 1, "0.1")]
    windows = feed.feed_volume_windows(classified).collect()
    assert sum(w.messages for w in windows) == 6 and sum(w.malformed for w in windows) == 3


def test_cleaning_adds_no_shuffle_and_no_python(spark, data_root):
    import os

    from crease.sources.tables import read_raw

    root = os.path.join(data_root, "sf0.001")
    for frame in (silver.clean_matches(read_raw(spark, root, "cricket_matches")),
                  silver.clean_deliveries(read_raw(spark, root, "deliveries"))):
        plan = frame._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan and "Python" not in plan


def test_repartitioned_input_gives_the_same_scorecard(spark, data_root):
    import os

    from crease.sources.tables import read_raw

    root = os.path.join(data_root, "sf0.001")
    raw = read_raw(spark, root, "deliveries")
    matches = silver.clean_matches(read_raw(spark, root, "cricket_matches"))
    a = gold.batting_scorecard(silver.enrich_deliveries(silver.clean_deliveries(raw), matches))
    b = gold.batting_scorecard(silver.enrich_deliveries(silver.clean_deliveries(raw.repartition(13, F.rand(3))),
                                                        matches.repartition(5)))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_pagerank_of_an_empty_graph_is_empty(spark):
    from crease.plans import graph

    edges = spark.createDataFrame([], "src string, dst string, w long")
    assert graph.pagerank(edges).count() == 0


def test_incremental_merge_of_an_empty_landing_is_empty(spark):
    from crease.plans import incremental
    from crease.session import scratch_folder

    raw = spark.createDataFrame([], RAW_DELIVERIES)
    assert incremental.batch_bounds(raw, 4) == []
    incremental.run_incremental(incremental.BatchLog(spark, scratch_folder(spark, "test-empty")), raw)


def test_balls_are_shuffled_once_for_deduplication_and_innings(spark, data_root):
    from crease import jobs

    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = jobs.innings_totals(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("Exchange hashpartitioning") == 1


def test_one_row_is_kept_of_each_ball_of_the_latest_load(spark):
    later = T0 + dt.timedelta(days=1)
    raw = spark.createDataFrame([
        _ball(ball=9), _ball(loaded_at=later), _ball(loaded_at=later), _ball(loaded_at=later), _ball(ball=2, loaded_at=later), _ball(over=1, loaded_at=later),
        _ball(ball=None, loaded_at=later), _ball(ball=None, loaded_at=later), _ball(match_id=2), _ball(match_id=2), _ball(match_id=None),
    ], RAW_DELIVERIES)
    kept = silver.deliveries_dedup(raw).select("match_id", "over", "ball").collect()
    assert sorted(map(tuple, kept), key=repr) == sorted([(1, 0, None), (1, 0, 1), (1, 0, 2), (1, 1, 1), (2, 0, 1)], key=repr)
