-- Ticks from the start of the UTC day holding now - 90 days on.
SELECT * FROM price_tick WHERE ts >= to_timestamp(floor(epoch(TIMESTAMPTZ '2024-12-31 00:00:00+00' - INTERVAL 90 DAY) / 86400) * 86400)
