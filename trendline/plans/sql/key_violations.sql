-- Primary-key values held by two or more rows.
SELECT 'market' AS table_name, market_uid, NULL::TIMESTAMPTZ AS "at", count(*) AS copies
FROM market WHERE market_uid IS NOT NULL GROUP BY market_uid HAVING count(*) > 1
UNION ALL
SELECT 'price_tick', market_uid, ts, count(*) FROM price_tick
WHERE market_uid IS NOT NULL AND ts IS NOT NULL GROUP BY market_uid, ts HAVING count(*) > 1
UNION ALL
SELECT 'trend_score', market_uid, run_at, count(*) FROM trend_score
WHERE market_uid IS NOT NULL AND run_at IS NOT NULL GROUP BY market_uid, run_at HAVING count(*) > 1
