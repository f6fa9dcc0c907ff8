-- Compaction keeps every tick unchanged.
SELECT * FROM price_tick
