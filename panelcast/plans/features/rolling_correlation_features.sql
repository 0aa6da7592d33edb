-- Trailing correlations, each worked out from the pairs inside its window.
WITH prices AS (
    SELECT DISTINCT ON (series_id, ts) series_id, ts, if(isfinite(price), price, NULL) AS price
    FROM price_readings
    ORDER BY reading_id
), numbered AS (
    SELECT *, row_number() OVER series AS i, count(*) OVER (PARTITION BY series_id) AS n,
        lag(price) OVER series AS lag_1, lag(price, 24) OVER series AS lag_24
    FROM prices
    WINDOW series AS (PARTITION BY series_id ORDER BY ts)
), members AS (
    SELECT series_id, i + age AS i, age, price AS x, hour(ts)::DOUBLE AS hour, isodow(ts)::DOUBLE AS weekday,
        if(age + 1 < 168, lag_1, NULL) AS lag_1, if(age + 24 < 168, lag_24, NULL) AS lag_24
    FROM numbered, range(168) AS ages (age)
    WHERE i + age <= n AND price IS NOT NULL
), correlations AS (
    SELECT series_id, i, other, count(*) AS pairs, if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS r
    FROM members UNPIVOT (y FOR other IN (hour, weekday, lag_1, lag_24))
    GROUP BY series_id, i, other
    QUALIFY max(pairs) OVER (PARTITION BY series_id, i) >= 24
)
SELECT series_id, ts,
    max(r) FILTER (other = 'hour') AS price_hour_corr,
    max(r) FILTER (other = 'weekday') AS price_day_corr,
    max(r) FILTER (other = 'lag_1') AS price_autocorr_lag_1,
    max(r) FILTER (other = 'lag_24') AS price_autocorr_lag_24,
    NULL::DOUBLE AS price_autocorr_lag_168
FROM numbered LEFT JOIN correlations USING (series_id, i)
GROUP BY series_id, ts
