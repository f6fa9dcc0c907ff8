-- Greatest run_at over the whole score table.
SELECT max(run_at) AS run_at FROM trend_score
