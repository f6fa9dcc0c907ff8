-- Whole score history of market aug_8800001, oldest first.
SELECT run_at AS "timestamp", trend_score, dvol_24h, dprice_24h, dliq_24h
FROM trend_score WHERE market_uid = 'aug_8800001' ORDER BY run_at
