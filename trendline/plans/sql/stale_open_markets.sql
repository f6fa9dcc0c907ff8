-- Open markets whose newest tick is at or before now - 24 h, with that tick's age in hours.
WITH latest AS (SELECT market_uid, max(ts) AS ts FROM price_tick GROUP BY market_uid)
SELECT m.market_uid, m.category, m.vendor, l.ts AS ts_last,
       (epoch(TIMESTAMPTZ '2024-12-31 00:00:00+00') - epoch(l.ts)) / 3600.0 AS hours_stale
FROM market m JOIN latest l ON l.market_uid = m.market_uid
WHERE m.status = 'open' AND l.ts <= TIMESTAMPTZ '2024-12-31 00:00:00+00' - INTERVAL 24 HOUR
