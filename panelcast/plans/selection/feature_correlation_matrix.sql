-- The absolute correlation of every two features within each series.
WITH cells AS (
    SELECT series_id, ts, price, feature, if(isfinite(raw), raw, NULL) AS x
    FROM (SELECT DISTINCT * FROM model_inputs WHERE isfinite(price))
    UNPIVOT INCLUDE NULLS (raw FOR feature IN (COLUMNS('^feature_')))
), filled AS (
    SELECT series_id, ts, price, feature, feature[9:]::INTEGER AS number,
        coalesce(x, median(x) OVER (PARTITION BY series_id, feature), 0) AS x
    FROM cells
)
SELECT series_id, a.feature AS feature_a, b.feature AS feature_b,
    if(min(a.x) < max(a.x) AND min(b.x) < max(b.x), abs(corr(a.x, b.x)), NULL) AS abs_correlation
FROM filled AS a JOIN filled AS b USING (series_id, ts)
WHERE a.number < b.number
GROUP BY ALL
