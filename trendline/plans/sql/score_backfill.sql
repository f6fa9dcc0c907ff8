-- Stored scores after writing the replayed runs and ranking each of them.
WITH runs AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2024-12-21 06:00:00+00', TIMESTAMPTZ '2024-12-31 00:00:00+00', INTERVAL 6 HOUR)) AS run_at
), om AS (
  SELECT m.market_uid, m.vendor, m.category, m.created_at, r.run_at, r.run_at - INTERVAL 24 HOUR AS run_prev
  FROM market m JOIN runs r ON m.status = 'open'
), lt AS (
  SELECT om.*, p.ts AS ts_now, p.price AS price_now, p.volume_24h AS vol_now, p.liquidity AS liq_now
  FROM om ASOF JOIN price_tick p ON om.market_uid = p.market_uid AND om.run_at >= p.ts
), snap AS (
  SELECT lt.*, q.ts AS ts_prev, q.price AS price_prev, q.volume_24h AS vol_prev, q.liquidity AS liq_prev
  FROM lt ASOF LEFT JOIN price_tick q ON lt.market_uid = q.market_uid AND lt.run_prev >= q.ts
), sig AS (
  SELECT *,
    CASE WHEN vol_now <> 0 AND vol_prev <> 0 THEN vol_now / vol_prev - 1 END AS dvol_24h,
    price_now - price_prev AS dprice_24h,
    CASE WHEN liq_now <> 0 AND liq_prev <> 0 THEN liq_now / liq_prev - 1 END AS dliq_24h,
    exp(-((epoch(run_at) - epoch(created_at)) / 3600.0) / 72.0) AS freshness
  FROM snap
), sc AS (
  SELECT *, greatest(0.0, least(100.0, (
      0.4 * greatest(-0.95, least(5.0, CASE WHEN isfinite(dvol_24h) THEN dvol_24h ELSE 0.0 END))
    + 0.3 * greatest(-0.25, least(0.25, CASE WHEN isfinite(dprice_24h) THEN dprice_24h ELSE 0.0 END))
    + 0.2 * greatest(-0.95, least(5.0, CASE WHEN isfinite(dliq_24h) THEN dliq_24h ELSE 0.0 END))
    + 0.1 * freshness + 1.0) * 50.0)) AS trend_score
  FROM sig
), batch AS (SELECT market_uid, run_at, trend_score, category, vendor, dvol_24h, dprice_24h, dliq_24h, price_now, vol_now AS volume_24h_now, liq_now AS liquidity_now FROM sc), merged AS (
  SELECT coalesce(s.market_uid, b.market_uid) AS market_uid, coalesce(s.run_at, b.run_at) AS run_at,
    CASE WHEN b.market_uid IS NOT NULL THEN b.trend_score ELSE s.trend_score END AS trend_score,
    s.rank AS rank,
    CASE WHEN s.market_uid IS NOT NULL THEN s.category ELSE b.category END AS category,
    CASE WHEN s.market_uid IS NOT NULL THEN s.vendor ELSE b.vendor END AS vendor,
    CASE WHEN b.market_uid IS NOT NULL THEN b.dvol_24h ELSE s.dvol_24h END AS dvol_24h,
    CASE WHEN b.market_uid IS NOT NULL THEN b.dprice_24h ELSE s.dprice_24h END AS dprice_24h,
    CASE WHEN b.market_uid IS NOT NULL THEN b.dliq_24h ELSE s.dliq_24h END AS dliq_24h,
    CASE WHEN b.market_uid IS NOT NULL THEN b.price_now ELSE s.price_now END AS price_now,
    CASE WHEN b.market_uid IS NOT NULL THEN b.volume_24h_now ELSE s.volume_24h_now END AS volume_24h_now,
    CASE WHEN b.market_uid IS NOT NULL THEN b.liquidity_now ELSE s.liquidity_now END AS liquidity_now
  FROM trend_score s FULL OUTER JOIN batch b ON s.market_uid = b.market_uid AND s.run_at = b.run_at
)
SELECT market_uid, run_at, trend_score,
  CASE WHEN run_at IN (SELECT run_at FROM runs)
       THEN CAST(row_number() OVER (PARTITION BY run_at ORDER BY trend_score DESC, market_uid) AS INTEGER)
       ELSE rank END AS rank,
  category, vendor, dvol_24h, dprice_24h, dliq_24h, price_now, volume_24h_now, liquidity_now
FROM merged
