-- Daily averages per UTC day and current category.
SELECT to_timestamp(floor(epoch(t.run_at) / 86400) * 86400) AS day, m.category,
       avg(t.trend_score) AS avg_trend_score, avg(t.dvol_24h) AS avg_dvol_24h, avg(t.dprice_24h) AS avg_dprice_24h
FROM trend_score t JOIN market m ON m.market_uid = t.market_uid
GROUP BY ALL
