"""Balls are dealt out by match over a number of tasks that follows from their count."""

import re

import pytest

from crease import jobs
from crease.operators import spreading
from crease.plans import incremental, refresh, silver


def test_tasks_hold_a_bounded_number_of_rows():
    assert [spreading.tasks_for(n) for n in (0, 1, 200_001, 40_000_000, 900_000_000, 5_000_000_000)] == [2, 2, 2, 200, 200, 1000]


def test_small_neighbouring_partitions_are_not_joined(spark, data_root, monkeypatch):
    raw = spark.read.parquet(f"{data_root}/sf0.001/deliveries.parquet")
    monkeypatch.setattr(spreading, "FEW_ROWS", -(-raw.count() // 7))
    for whole in (False, True):
        assert silver.deliveries_dedup(raw, whole).rdd.getNumPartitions() == 7


def plan_of(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("name", [
    "match_momentum",
    "load_duplicates_report",
    "batting_position_stats",
    "extras_breakdown",
    "dismissal_kind_breakdown",
    "phase_pivot",
    "season_runs_rollup",
    "venue_chasing_record",
    "approx_first_innings_quantiles",
    "feed_reconciliation",
    "result_consistency_check",
])
def test_balls_are_dealt_out_by_row_count(spark, data_root, capsys, name):
    plan = plan_of(getattr(jobs, name)(spark, f"{data_root}/sf0.001"), capsys)
    assert "REPARTITION_BY_NUM" in plan


@pytest.mark.parametrize("name", [
    "extras_breakdown",
    "dismissal_kind_breakdown",
    "phase_pivot",
    "season_runs_rollup",
    "venue_chasing_record",
    "approx_first_innings_quantiles",
    "result_consistency_check",
])
def test_copies_are_found_without_a_group_for_each_ball(spark, data_root, capsys, name):
    plan = plan_of(getattr(jobs, name)(spark, f"{data_root}/sf0.001"), capsys)
    assert not re.search(r"Aggregate\(keys?=\[[^\]]*\bball#", plan)


def test_positions_and_cards_of_batters_share_one_shuffle_of_the_balls(spark, data_root, capsys):
    assert plan_of(jobs.batting_position_stats(spark, f"{data_root}/sf0.001"), capsys).count("REPARTITION_BY_NUM") == 1


def test_release_checks_share_one_shuffle_of_the_balls(spark, data_root, monkeypatch):
    spreads = []
    monkeypatch.setattr(silver, "spread_by", lambda df, key: spreads.append(key) or spreading.spread_by(df, key))
    assert jobs.match_publish_gate(spark, f"{data_root}/sf0.001").count() > 0
    assert spreads == ["match_id"]


def test_gold_tables_do_not_move_balls_again(spark, data_root, capsys):
    matches, balls = (jobs.clean_matches(spark, f"{data_root}/sf0.001"), jobs.clean_deliveries(spark, f"{data_root}/sf0.001"))
    with refresh.kept_by_match(balls) as kept, refresh.gold_tables(matches, kept) as tables:
        kept.count()  # Spark knows how kept rows are dealt out once they are there.
        for name in ("partnership_stats", "phase_stats"):
            # The one shuffle is that of the match rows.
            assert plan_of(tables[f"gold.{name}"], capsys).count("ENSURE_REQUIREMENTS") == 1


def test_both_refreshes_of_a_change_report_share_one_shuffle_of_the_balls(spark, data_root, monkeypatch):
    spreads = []
    monkeypatch.setattr(refresh, "spread_by", lambda df, key: spreads.append(key) or spreading.spread_by(df, key))
    assert jobs.refresh_change_report(spark, f"{data_root}/sf0.001").count() == 11
    assert spreads == ["match_id"]


def test_cards_of_a_batch_use_the_shuffle_of_its_balls(spark, data_root, capsys, tmp_path):
    plans = []
    incremental.run_incremental(incremental.BatchLog(spark, str(tmp_path)), spark.read.parquet(f"{data_root}/sf0.001/deliveries.parquet"), batches=1,
                                on_batch=lambda rows, _: plans.append(plan_of(silver.clean_deliveries(rows).groupBy("match_id").count(), capsys)))
    assert len(plans) == 1 and "REPARTITION_BY_NUM" in plans[0] and "ENSURE_REQUIREMENTS" not in plans[0]


def test_full_refresh_shuffles_balls_once_for_its_gold_tables(spark, data_root, monkeypatch):
    spreads = []
    monkeypatch.setattr(refresh, "spread_by", lambda df, key: spreads.append(key) or spreading.spread_by(df, key))
    assert jobs.medallion_refresh(spark, f"{data_root}/sf0.001").count() == 15
    assert spreads == ["match_id"]
