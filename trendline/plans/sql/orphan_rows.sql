-- Ticks and scores naming a market missing from market.
SELECT 'price_tick' AS table_name, market_uid, ts AS "at" FROM price_tick p
WHERE NOT EXISTS (SELECT 1 FROM market m WHERE m.market_uid = p.market_uid)
UNION ALL
SELECT 'trend_score', market_uid, run_at FROM trend_score s
WHERE NOT EXISTS (SELECT 1 FROM market m WHERE m.market_uid = s.market_uid)
