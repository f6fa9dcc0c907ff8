-- Change of each market's stored rank since its previous run.
SELECT market_uid, run_at, rank,
       lag(rank) OVER w AS previous_rank, lag(run_at) OVER w AS previous_run_at,
       lag(rank) OVER w - rank AS rank_change
FROM trend_score WINDOW w AS (PARTITION BY market_uid ORDER BY run_at)
