-- Row counts before and after retention.
SELECT 'price_tick' AS table_name, (SELECT count(*) FROM price_tick) AS rows_before,
  (SELECT count(*) FROM price_tick WHERE ts >= to_timestamp(floor(epoch(TIMESTAMPTZ '2024-12-31 00:00:00+00' - INTERVAL 90 DAY) / 86400) * 86400)) AS rows_after
UNION ALL
SELECT 'trend_score', (SELECT count(*) FROM trend_score),
  (SELECT count(*) FROM trend_score WHERE run_at >= to_timestamp(floor(epoch(TIMESTAMPTZ '2024-12-31 00:00:00+00' - INTERVAL 180 DAY) / 86400) * 86400))
