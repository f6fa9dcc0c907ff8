-- Rows removed and left when markets with status 'closed' are deleted with their children.
WITH doomed AS (SELECT market_uid FROM market WHERE status = 'closed')
SELECT 'market' AS table_name, (SELECT count(*) FROM market WHERE market_uid IN (SELECT market_uid FROM doomed)) AS removed,
  (SELECT count(*) FROM market WHERE market_uid NOT IN (SELECT market_uid FROM doomed)) AS remaining
UNION ALL
SELECT 'price_tick', (SELECT count(*) FROM price_tick WHERE market_uid IN (SELECT market_uid FROM doomed)),
  (SELECT count(*) FROM price_tick WHERE market_uid IS NULL OR market_uid NOT IN (SELECT market_uid FROM doomed))
UNION ALL
SELECT 'trend_score', (SELECT count(*) FROM trend_score WHERE market_uid IN (SELECT market_uid FROM doomed)),
  (SELECT count(*) FROM trend_score WHERE market_uid IS NULL OR market_uid NOT IN (SELECT market_uid FROM doomed))
