-- Compaction keeps every score unchanged.
SELECT * FROM trend_score
