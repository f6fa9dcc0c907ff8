-- Seven-day momentum of daily average scores per category.
WITH daily0 AS (SELECT to_timestamp(floor(epoch(t.run_at) / 86400) * 86400) AS day, m.category,
       avg(t.trend_score) AS avg_trend_score, avg(t.dvol_24h) AS avg_dvol_24h, avg(t.dprice_24h) AS avg_dprice_24h
FROM trend_score t JOIN market m ON m.market_uid = t.market_uid
GROUP BY ALL), daily AS (SELECT *, DATE '1970-01-01' + CAST(floor(epoch(day) / 86400) AS INTEGER) AS d FROM daily0)
SELECT a.category, a.d AS date,
       (SELECT avg(b.avg_trend_score) FROM daily b WHERE b.category = a.category
          AND b.d BETWEEN a.d - 6 AND a.d) AS momentum_7d,
       a.avg_dvol_24h, a.avg_dprice_24h
FROM daily a WHERE a.category IS NOT NULL
