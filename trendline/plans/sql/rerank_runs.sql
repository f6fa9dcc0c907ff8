-- Every stored run ranked by score descending, ties by market_uid.
SELECT market_uid, run_at, CAST(row_number() OVER (PARTITION BY run_at ORDER BY trend_score DESC, market_uid) AS INTEGER) AS rank FROM trend_score
