"""Physical-plan properties the jobs rely on at scale."""

import pytest

from trendline.operators import reads as R
from trendline.operators import rollups, snapshot
from trendline.operators.ranking import rank_runs
from trendline.plans import reads
from trendline.sources.tables import read_market, read_scores, read_ticks


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_tick_aggregation_is_partial_before_the_shuffle(spark, sf001):
    p = plan(snapshot.market_snapshot(read_market(spark, sf001), read_ticks(spark, sf001), "2024-12-31"))
    assert "partial_max_by" in p and "SortAggregate" not in p
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,open)" in p


def test_baseline_cutoff_reaches_the_scan(spark, sf001):
    p = plan(snapshot.baseline_tick(read_ticks(spark, sf001), "2024-12-31"))
    assert "LessThanOrEqual(ts," in p


def test_latest_run_is_a_pushed_scalar_subquery(spark, sf001):
    p = plan(R.latest_run_scores(read_scores(spark, sf001), read_market(spark, sf001)))
    assert "EqualTo(run_at,ScalarSubquery" in p


def test_ranking_never_gathers_a_run_into_one_task(spark, sf001):
    ranked = rank_runs(read_scores(spark, sf001).drop("rank"), num_partitions=8)
    p = plan(ranked)
    assert "SinglePartition" not in p and "BroadcastHashJoin" in p


def test_timeline_filter_is_pushed(spark, sf001):
    p = plan(R.market_timeline(read_scores(spark, sf001), "aug_8800001"))
    assert "EqualTo(market_uid,aug_8800001)" in p and "ReadSchema: struct<market_uid:string,run_at:timestamp" in p


def test_trending_takes_the_top_without_a_full_sort(spark, sf001):
    assert "TakeOrderedAndProject(limit=10" in plan(reads.trending_now(spark, sf001))
    whole = reads.rank_run(spark, sf001).where("rank <= 10").select("market_uid", "rank").orderBy("rank").collect()
    assert reads.trending_now(spark, sf001).select("market_uid", "rank").collect() == whole


def test_momentum_reads_only_the_runs_it_needs(spark, sf001):
    recent = reads.category_momentum(spark, sf001, days=3)
    assert "GreaterThanOrEqual(run_at,2024-12-22" in plan(recent)
    found = recent.collect()
    whole = rollups.category_momentum(reads.category_index(spark, sf001), 3).collect()
    assert [(r.date, r.category) for r in found] == [(r.date, r.category) for r in whole]
    assert [r.momentum_7d for r in found] == pytest.approx([r.momentum_7d for r in whole])
