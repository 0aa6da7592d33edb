-- Every price filled by each of the five methods.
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
)
SELECT series_id, ts, price, linear AS fill_linear, earlier AS fill_forward, later AS fill_backward,
    coalesce(price, avg(price) OVER (PARTITION BY series_id)) AS fill_mean,
    coalesce(earlier, later, 0) AS fill_cascade
FROM neighbours
