-- Category momentum of the last 7 days over the replayed history.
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
), replayed AS (SELECT market_uid, run_at, trend_score, category, vendor, dvol_24h, dprice_24h, dliq_24h, price_now, vol_now AS volume_24h_now, liq_now AS liquidity_now, CAST(row_number() OVER (PARTITION BY run_at ORDER BY trend_score DESC, market_uid) AS INTEGER) AS rank FROM sc), daily0 AS (
  SELECT to_timestamp(floor(epoch(r.run_at) / 86400) * 86400) AS day, m.category,
         avg(r.trend_score) AS avg_trend_score, avg(r.dvol_24h) AS avg_dvol_24h, avg(r.dprice_24h) AS avg_dprice_24h
  FROM replayed r JOIN market m ON m.market_uid = r.market_uid GROUP BY ALL
), daily AS (SELECT *, DATE '1970-01-01' + CAST(floor(epoch(day) / 86400) AS INTEGER) AS d FROM daily0), idx AS (
SELECT a.category, a.d AS date,
       (SELECT avg(b.avg_trend_score) FROM daily b WHERE b.category = a.category AND b.d BETWEEN a.d - 6 AND a.d) AS momentum_7d,
       a.avg_dvol_24h, a.avg_dprice_24h
FROM daily a WHERE a.category IS NOT NULL)
SELECT * FROM idx WHERE date >= DATE '2024-12-31' - 7 ORDER BY date DESC, category
