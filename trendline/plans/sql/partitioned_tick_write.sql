-- Every tick with the UTC date of its timestamp.
SELECT market_uid, ts, price, volume_24h, liquidity, DATE '1970-01-01' + CAST(floor(epoch(ts) / 86400) AS INTEGER) AS tick_date FROM price_tick
