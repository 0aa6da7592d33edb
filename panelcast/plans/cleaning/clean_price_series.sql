-- Filled prices without outliers or impossible values, on an hourly grid.
WITH prices AS (
    SELECT DISTINCT ON (series_id, ts) series_id, ts, if(isfinite(price), price, NULL) AS price
    FROM price_readings
    ORDER BY reading_id
), numbered AS (
    SELECT *,
        row_number() OVER (PARTITION BY series_id ORDER BY ts) AS i,
        count(*) OVER (PARTITION BY series_id) AS n
    FROM prices
), neighbours AS (
    SELECT *,
        last_value(price IGNORE NULLS) OVER upto AS earlier,
        max(i) FILTER (price IS NOT NULL) OVER upto AS earlier_i,
        last_value(price IGNORE NULLS) OVER onward AS later,
        min(i) FILTER (price IS NOT NULL) OVER onward AS later_i,
        coalesce(price, earlier + (later - earlier) * (i - earlier_i) / (later_i - earlier_i), earlier) AS linear
    FROM numbered
    WINDOW upto AS (PARTITION BY series_id ORDER BY i), onward AS (PARTITION BY series_id ORDER BY i DESC)
), kept AS (
    SELECT series_id, ts, linear AS price
    FROM neighbours
    WINDOW series AS (PARTITION BY series_id)
    QUALIFY linear BETWEEN -100 AND 1000 AND (
        min(linear) OVER series = max(linear) OVER series
        OR abs(linear - avg(linear) OVER series) / stddev_samp(linear) OVER series <= if(n < 100, 5, 3)
    )
), grid AS (
    SELECT series_id, unnest(range(date_trunc('hour', min(ts)), max(ts), INTERVAL 1 HOUR)) AS ts
    FROM kept
    GROUP BY series_id
)
SELECT series_id, ts, price FROM grid LEFT JOIN kept USING (series_id, ts)
