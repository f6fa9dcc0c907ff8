-- Scores from the start of the UTC day holding now - 180 days on.
SELECT * FROM trend_score WHERE run_at >= to_timestamp(floor(epoch(TIMESTAMPTZ '2024-12-31 00:00:00+00' - INTERVAL 180 DAY) / 86400) * 86400)
