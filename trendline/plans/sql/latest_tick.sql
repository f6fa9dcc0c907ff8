-- Newest tick per market, whole row, unbounded by any clock.
SELECT market_uid, ts, price, volume_24h, liquidity FROM (
  SELECT *, row_number() OVER (PARTITION BY market_uid ORDER BY ts DESC) AS rn FROM price_tick
) WHERE rn = 1
