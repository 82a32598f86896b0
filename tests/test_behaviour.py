"""Jobs without an exact statement, checked against brute force, tolerances, round trips and held-out quality."""

import math
import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from crease import jobs
from crease.plans import graph, incremental, innings, models, official, records, silver
from crease.plans.innings import INNINGS_TOTALS_SQL
from crease.plans.silver import DEDUP_DELIVERIES_CTE, DELIVERIES_DEDUP_SQL, LATEST_MATCHES_CTE
from crease.session import scratch_folder
from crease.sources import storage
from crease.sources.tables import read_raw
from crease.streaming import feed
from crease.streaming import jobs as streams
from tests.compare import assert_rows_equal, duck_result


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.01")


def test_approx_distinct_batters_within_five_percent(spark, small):
    got = {(r.season, r.venue): (r.balls, r.approx_batters) for r in jobs.approx_distinct_batters(spark, small).collect()}
    _, want = duck_result(f"WITH {LATEST_MATCHES_CTE}, {DEDUP_DELIVERIES_CTE} SELECT season, venue, count(*), "
                          "count(DISTINCT batter) FROM dd JOIN lm ON dd.match_id = lm.id GROUP BY 1, 2", small)
    assert len(got) == len(want)
    for season, venue, balls, exact in want:
        assert got[(season, venue)][0] == balls
        assert abs(got[(season, venue)][1] - exact) <= max(1, 0.05 * exact)


def test_first_innings_quantiles_are_within_rank_error(spark, small):
    got = {r.venue: r for r in jobs.approx_first_innings_quantiles(spark, small).collect()}
    _, values = duck_result(f"WITH {LATEST_MATCHES_CTE}, it AS ({INNINGS_TOTALS_SQL}) SELECT venue, "
                            "list(runs ORDER BY runs) FROM it JOIN lm ON it.match_id = lm.id WHERE inning = 1 "
                            "GROUP BY venue", small)
    assert len(got) == len(values)
    for venue, runs in values:
        row, n = got[venue], len(runs)
        assert row.innings == n
        for q, v in [(0.25, row.p25), (0.5, row.p50), (0.75, row.p75)]:
            positions = [i + 1 for i, x in enumerate(runs) if x == v]
            assert positions and min(abs(p - math.ceil(q * n)) for p in positions) <= math.ceil(0.01 * n)


def test_stratified_sample_rate_per_season_and_rows_distinct(spark, data_root):
    root = os.path.join(data_root, "sf0.1")
    sample = jobs.stratified_delivery_sample(spark, root)
    counts = {r.season: r["count"] for r in sample.groupBy("season").count().collect()}
    _, population = duck_result(f"WITH {LATEST_MATCHES_CTE}, {DEDUP_DELIVERIES_CTE} SELECT season, count(*) "
                                "FROM dd JOIN lm ON dd.match_id = lm.id GROUP BY 1", root)
    for season, n in population:
        assert abs(counts.get(season, 0) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
    keys = sample.select("match_id", "inning", "over", "ball")
    assert keys.count() == keys.distinct().count()
    assert sorted(map(tuple, sample.collect())) == sorted(map(tuple, jobs.stratified_delivery_sample(spark, root).collect()))


def test_pagerank_solves_the_linear_system(spark, small):
    got = {r.player: r for r in jobs.dismissal_graph_rank(spark, small).collect()}
    edges = graph.dismissal_edges(jobs.dedup_deliveries(spark, small)).collect()
    names = sorted({e.src for e in edges} | {e.dst for e in edges})
    index = {n: i for i, n in enumerate(names)}
    weights = np.zeros((len(names), len(names)))
    for e in edges:
        weights[index[e.src], index[e.dst]] += e.w
    out = weights.sum(1)
    transition = np.where(out[:, None] > 0, weights / np.where(out[:, None] > 0, out[:, None], 1), 1.0 / len(names)).T
    expected = np.linalg.solve(np.eye(len(names)) - 0.85 * transition, np.full(len(names), 0.15 / len(names)))
    assert set(got) == set(names)
    for name in names:
        assert abs(got[name].rank - expected[index[name]]) <= 1e-9 * expected[index[name]]
        assert got[name].wickets_taken == int(weights[:, index[name]].sum())
        assert got[name].times_dismissed == int(weights[index[name]].sum())


def test_pagerank_on_a_hand_built_graph_with_a_dangling_node(spark):
    edges = spark.createDataFrame([("a", "b", 2), ("b", "c", 1), ("a", "c", 1)], "src string, dst string, w long")
    ranks = {r.node: r.r for r in graph.pagerank(edges).collect()}
    transition = np.array([[0, 0, 1 / 3], [2 / 3, 0, 1 / 3], [1 / 3, 1, 1 / 3]])
    expected = np.linalg.solve(np.eye(3) - 0.85 * transition, np.full(3, 0.05))
    assert np.allclose([ranks["a"], ranks["b"], ranks["c"]], expected, rtol=1e-9)
    assert abs(sum(ranks.values()) - 1) < 1e-9


def test_ratings_solve_the_penalised_least_squares(spark, small):
    got = {(r.player, r.role): (r.balls, r.raw, r.adjusted) for r in jobs.opposition_adjusted_ratings(spark, small).collect()}
    _, pairs = duck_result(f"WITH {DEDUP_DELIVERIES_CTE} SELECT batter, bowler, count(*), sum(batsman_runs) FROM dd "
                           "WHERE extras_type <> 'wides' GROUP BY 1, 2", small)
    names = {key: k for k, key in enumerate(sorted({(b, "batter") for b, *_ in pairs} | {(w, "bowler") for _, w, *_ in pairs}))}
    assert set(got) == set(names)
    mean = sum(runs for *_, runs in pairs) / sum(n for *_, n, _ in pairs)
    system, right, balls = 100 * np.eye(len(names)), np.zeros(len(names)), np.zeros(len(names))
    for batter, bowler, n, runs in pairs:
        both = [names[batter, "batter"], names[bowler, "bowler"]]
        system[np.ix_(both, both)] += n
        right[both] += float(runs) - mean * n
        balls[both] += n
    effects = np.linalg.solve(system, right)
    for key, k in names.items():
        assert got[key][0] == balls[k] and got[key][1:] == pytest.approx((right[k] / balls[k], effects[k]), abs=1e-8)


def test_ratings_without_balls(spark, small):
    assert records.opposition_adjusted_ratings(jobs.dedup_deliveries(spark, small).limit(0)).count() == 0


def test_win_probability_beats_the_base_rate_on_held_out_seasons(spark, small):
    rows = jobs._chase_rows(spark, small)
    scored = jobs.win_probability_model(spark, small).join(
        rows.select("match_id", "over", "ball", "chase_won"), ["match_id", "over", "ball"]).toPandas()
    base = rows.where("match_year <= 2023").agg(F.avg("chase_won")).first()[0]
    y, p = scored.chase_won.to_numpy(), np.clip(scored.win_prob.to_numpy(), 1e-12, 1 - 1e-12)
    assert ((p >= 0) & (p <= 1)).all()
    loss = -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))
    base_loss = -np.mean(y * math.log(base) + (1 - y) * math.log(1 - base))
    order = np.argsort(p)
    ranks = np.empty(len(p))
    ranks[order] = np.arange(1, len(p) + 1)
    auc = (ranks[y == 1].sum() - (y == 1).sum() * ((y == 1).sum() + 1) / 2) / ((y == 1).sum() * (y == 0).sum())
    assert loss <= 0.8 * base_loss and auc >= 0.8


def test_first_innings_projection_beats_the_mean(spark, small):
    projected = jobs.first_innings_projection(spark, small).toPandas()
    deliveries = jobs.dedup_deliveries(spark, small)
    totals = innings.innings_totals(deliveries).where("inning = 1").select("match_id", "runs")
    years = jobs.latest_matches(spark, small).select(F.col("id").alias("match_id"), "match_year")
    states = models.state_after_balls(innings.score_progression(deliveries))
    known = totals.join(years, "match_id").join(states, "match_id").toPandas()
    mean = known[known.match_year <= 2023].runs.mean()
    scored = projected.merge(known, on="match_id")
    assert len(scored) == len(known[known.match_year.between(2024, 2026)])
    assert (scored.projected_total - scored.runs).abs().mean() <= 0.85 * (mean - scored.runs).abs().mean()


def _split_feed(source: str, folder: str, parts: int) -> None:
    table = pq.read_table(source)
    step = math.ceil(table.num_rows / parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))


def test_live_score_stream_survives_a_restart(spark, small, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    _split_feed(os.path.join(small, "ball_feed.parquet"), str(landing), 6)
    store = scratch_folder(spark, "test-live-score")
    first = sorted(os.listdir(landing))[:3]
    staged = tmp_path / "staged"
    staged.mkdir()
    for name in sorted(os.listdir(landing)):
        if name not in first:
            os.rename(landing / name, staged / name)
    streams.live_score_stream(spark, str(landing), store, max_files_per_trigger=1)
    for name in sorted(os.listdir(staged)):
        os.rename(staged / name, landing / name)
    resumed = streams.live_score_stream(spark, str(landing), store, max_files_per_trigger=2)
    assert_rows_equal([tuple(r) for r in resumed.collect()], [tuple(r) for r in jobs.live_score(spark, small).collect()])


def test_over_summary_and_volume_streams_equal_their_batch_definitions(spark, small):
    classified = feed.classify(read_raw(spark, small, "ball_feed"))
    balls = feed.kept_balls(feed.valid_messages(classified, keep_payload=True))
    overs = jobs.live_over_summary_stream(spark, small)
    assert_rows_equal([tuple(r) for r in overs.collect()], [tuple(r) for r in feed.live_over_summary(balls).collect()])
    windows = jobs.feed_volume_windows(spark, small)
    assert_rows_equal([tuple(r) for r in windows.collect()],
                      [tuple(r) for r in feed.feed_volume_windows(classified).collect()])


def test_live_chases_use_the_stored_model_and_need_no_match_row(spark, small):
    store = scratch_folder(spark, "test-live-chase")
    jobs.win_probability_model(spark, small, store)
    stored = os.path.getmtime(f"{store.removeprefix('file:')}/chase_model")
    scored = jobs.live_win_probability_stream(spark, small, store)
    assert os.path.getmtime(f"{store.removeprefix('file:')}/chase_model") == stored
    matches = jobs.latest_matches(spark, small)
    messages = feed.valid_messages(feed.classify(read_raw(spark, small, "ball_feed")), keep_payload=True)
    balls = feed.as_ball_rows(feed.kept_balls(messages))
    state = ["match_id", "over", "ball", "runs_needed", "balls_left", "wickets_left"]
    landed = scored.join(matches.select(F.col("id").alias("match_id")), "match_id", "left_semi")
    assert_rows_equal([tuple(r) for r in landed.select(state).collect()], [tuple(r) for r in innings.chase_state(matches, balls).select(state).collect()])
    assert scored.where("win_prob IS NULL OR win_prob NOT BETWEEN 0 AND 1").isEmpty()

    plain = matches.where("method = 'Normal' AND target_overs = 20").join(scored, F.col("id") == F.col("match_id"), "left_semi").first()["id"]
    model = PipelineModel.load(f"{store}/chase_model")
    again = streams.live_win_probability_stream(spark, os.path.join(small, "ball_feed.parquet"), scratch_folder(spark, "test-unlanded"), model, matches.where(F.col("id") != plain))
    rows = [sorted(map(tuple, t.where(F.col("match_id") == plain).select("over", "ball", "balls_left", "wickets_left").collect())) for t in (scored, again)]
    assert rows[0] and rows[0] == rows[1]


def test_incremental_merge_resumes_after_a_stop(spark, small):
    raw = read_raw(spark, small, "deliveries")
    store = scratch_folder(spark, "test-incremental")
    log = incremental.BatchLog(spark, store)
    incremental.run_incremental(log, raw, batches=5, stop_after=2)
    first = log.entries("deliveries")
    # A stop during the next write leaves a folder that no progress row names.
    raw.limit(50).write.parquet(f"{store}/deliveries/unfinished")
    merged = incremental.deliveries_incremental_merge(spark, raw, store, batches=5)
    _, want = duck_result(DELIVERIES_DEDUP_SQL, small)
    assert_rows_equal([tuple(r) for r in merged.collect()], want)
    replayed = incremental.deliveries_incremental_merge(spark, raw, store, batches=5)
    assert merged.count() == replayed.count() == len(want)
    assert log.entries("deliveries")[:2] == first


def test_gold_refresh_recomputes_only_changed_matches(spark, data_root):
    root, store = os.path.join(data_root, "sf0.001"), scratch_folder(spark, "test-gold-increments")
    raw, matches = read_raw(spark, root, "deliveries"), jobs.latest_matches(spark, root)
    landed = matches.selectExpr("id AS match_id", "timestamp'2024-01-01' AS changed_at")
    before = incremental.incremental_gold_refresh(spark, raw, matches, {"match_rows": landed}, store, batches=2)
    one = before.where("season IS NOT NULL").first()["match_id"]
    log, n = incremental.BatchLog(spark, store), before.count()
    batches = len(log.entries("batting_scorecard"))
    renamed = matches.withColumn("season", F.when(F.col("id") == one, "moved").otherwise(F.col("season")))
    again = landed.unionAll(landed.where(F.col("match_id") == one).withColumn("changed_at", F.lit("2024-02-01").cast("timestamp")))
    after = incremental.incremental_gold_refresh(spark, raw, renamed, {"match_rows": again}, store, batches=2)
    assert after.count() == n and {r[0] for r in after.where("season = 'moved'").select("match_id").collect()} == {one}
    assert len(log.entries("batting_scorecard")) == batches + 1
    newest = log.read("batting_scorecard").where(F.col("batch") == batches)
    assert {r[0] for r in newest.select("match_id").collect()} == {one}


def test_audit_counts_an_empty_table(spark):
    assert storage.row_count_audit({"a": spark.range(3), "b": spark.range(0)}).collect() == [("a", 3), ("b", 0)]


def test_incremental_merge_does_not_depend_on_batch_sizes(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    raw = read_raw(spark, root, "deliveries")
    one = incremental.deliveries_incremental_merge(spark, raw, scratch_folder(spark, "test-one-batch"), batches=1)
    many = incremental.deliveries_incremental_merge(spark, raw, scratch_folder(spark, "test-many"), batches=7)
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, silver.deliveries_dedup(raw).collect()))


def test_many_batches_are_merged_into_one(spark, data_root, monkeypatch):
    monkeypatch.setattr(incremental, "MERGE_AFTER", 3)
    root, store = os.path.join(data_root, "sf0.001"), scratch_folder(spark, "test-merged")
    raw, log = read_raw(spark, root, "deliveries"), incremental.BatchLog(spark, store)
    middle = raw.selectExpr("percentile_approx(loaded_at, 0.5)").first()[0]
    for landed in (raw.where(F.col("loaded_at") <= F.lit(middle)), raw, raw):
        cards = incremental.incremental_gold_refresh(spark, landed, jobs.latest_matches(spark, root), {}, store, batches=4)
    whole = incremental.incremental_gold_refresh(spark, raw, jobs.latest_matches(spark, root), {}, scratch_folder(spark, "test-whole"), batches=1)
    assert len(log.folders("deliveries")) == len(log.folders("batting_scorecard")) == 1 < len(log.entries("deliveries"))
    assert sorted(map(str, cards.collect())) == sorted(map(str, whole.collect()))
    assert sorted(map(str, incremental.deliveries_incremental_merge(spark, raw, store).collect())) == sorted(map(str, silver.deliveries_dedup(raw).collect()))


def test_medallion_refresh_rerun_gives_the_same_tables(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    store = scratch_folder(spark, "test-medallion")
    from crease.plans import refresh

    first = sorted(map(tuple, refresh.medallion_refresh(spark, root, store).collect()))
    second = sorted(map(tuple, refresh.medallion_refresh(spark, root, store).collect()))
    assert first == second and len(first) == 15


def test_form_does_not_depend_on_how_careers_are_cut(spark, small):
    card, matches = jobs.official_batting_scorecard(spark, small), jobs.latest_matches(spark, small)
    whole, cut = (official.batter_form_rolling(card, matches, block=n).collect() for n in (1000, 7))
    assert sorted(map(str, whole)) == sorted(map(str, cut))
