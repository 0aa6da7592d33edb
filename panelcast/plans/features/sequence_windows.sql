-- Every price with the 24 before it.
WITH prices AS (
    SELECT series_id, ts, arg_min(price, reading_id) AS price
    FROM price_readings
    WHERE isfinite(price)
    GROUP BY series_id, ts
), numbered AS (
    SELECT *,
        row_number() OVER (PARTITION BY series_id ORDER BY ts) AS i,
        count(*) OVER (PARTITION BY series_id) AS n
    FROM prices
)
SELECT series_id, ts, min(ts) OVER earlier AS history_start, list(price) OVER earlier AS history, price AS target,
    if(i - 24 <= (n - 24) * 4 // 5, 'train', 'validation') AS split
FROM numbered
WINDOW earlier AS (PARTITION BY series_id ORDER BY ts ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
QUALIFY i > 24
