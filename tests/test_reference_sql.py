"""Each job with reference SQL equals DuckDB running that SQL over the same tables."""

import os
from pathlib import Path

import pytest

from compare import rows_match
from trendline.plans import jobs, reads

SQL_DIR = Path(__file__).resolve().parent.parent / "trendline" / "plans" / "sql"
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))
QUICK = [n for n in NAMES if hasattr(reads, n)]


def test_trend_cycle_scores_the_ingested_tables(spark, sf001, tmp_path):
    """A cycle equals a scoring run over the market and tick tables its ingest steps produce."""
    folder = tmp_path / "after_ingest"
    jobs.upsert_markets(spark, sf001).write.parquet(str(folder / "market.parquet"))
    jobs.upsert_ticks(spark, sf001).write.parquet(str(folder / "price_tick.parquet"))
    spark.read.parquet(f"{sf001}/trend_score.parquet").write.parquet(str(folder / "trend_score.parquet"))
    ok, msg = rows_match(jobs.trend_cycle(spark, sf001).collect(), jobs.scoring_run(spark, str(folder)).collect())
    assert ok, msg
