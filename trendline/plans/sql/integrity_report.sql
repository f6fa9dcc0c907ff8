-- One summary line per stored table.
SELECT 'market' AS table_name, (SELECT count(*) FROM market) AS rows,
  (SELECT count(*) FROM (SELECT market_uid FROM market WHERE market_uid IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS duplicate_keys,
  (SELECT count(*) FROM market WHERE market_uid IS NULL OR vendor IS NULL OR question IS NULL OR created_at IS NULL OR url IS NULL) AS null_required,
  0 AS orphans
UNION ALL
SELECT 'price_tick', (SELECT count(*) FROM price_tick),
  (SELECT count(*) FROM (SELECT market_uid, ts FROM price_tick WHERE market_uid IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1)),
  (SELECT count(*) FROM price_tick WHERE market_uid IS NULL OR ts IS NULL),
  (SELECT count(*) FROM price_tick p WHERE NOT EXISTS (SELECT 1 FROM market m WHERE m.market_uid = p.market_uid))
UNION ALL
SELECT 'trend_score', (SELECT count(*) FROM trend_score),
  (SELECT count(*) FROM (SELECT market_uid, run_at FROM trend_score WHERE market_uid IS NOT NULL AND run_at IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1)),
  (SELECT count(*) FROM trend_score WHERE market_uid IS NULL OR run_at IS NULL OR trend_score IS NULL),
  (SELECT count(*) FROM trend_score s WHERE NOT EXISTS (SELECT 1 FROM market m WHERE m.market_uid = s.market_uid))
