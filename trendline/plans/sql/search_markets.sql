-- Markets whose question contains 'cup' in any case, newest first, at most 50.
SELECT market_uid, vendor, question AS market, category, url, created_at, status
FROM market WHERE question ILIKE '%cup%'
ORDER BY created_at DESC, market_uid LIMIT 50
