-- NULL counts of every required column.
SELECT 'market' AS table_name, 'market_uid' AS column_name, count(*) FILTER (WHERE market_uid IS NULL) AS null_rows FROM market
UNION ALL SELECT 'market', 'vendor', count(*) FILTER (WHERE vendor IS NULL) FROM market
UNION ALL SELECT 'market', 'question', count(*) FILTER (WHERE question IS NULL) FROM market
UNION ALL SELECT 'market', 'created_at', count(*) FILTER (WHERE created_at IS NULL) FROM market
UNION ALL SELECT 'market', 'url', count(*) FILTER (WHERE url IS NULL) FROM market
UNION ALL SELECT 'price_tick', 'market_uid', count(*) FILTER (WHERE market_uid IS NULL) FROM price_tick
UNION ALL SELECT 'price_tick', 'ts', count(*) FILTER (WHERE ts IS NULL) FROM price_tick
UNION ALL SELECT 'trend_score', 'market_uid', count(*) FILTER (WHERE market_uid IS NULL) FROM trend_score
UNION ALL SELECT 'trend_score', 'run_at', count(*) FILTER (WHERE run_at IS NULL) FROM trend_score
UNION ALL SELECT 'trend_score', 'trend_score', count(*) FILTER (WHERE trend_score IS NULL) FROM trend_score
