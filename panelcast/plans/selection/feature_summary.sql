-- The distribution of every feature of every series.
WITH cells AS (
    SELECT series_id, ts, price, feature, if(isfinite(raw), raw, NULL) AS x
    FROM (SELECT DISTINCT * FROM model_inputs WHERE isfinite(price))
    UNPIVOT INCLUDE NULLS (raw FOR feature IN (COLUMNS('^feature_')))
), filled AS (
    SELECT *, coalesce(x, median(x) OVER (PARTITION BY series_id, feature), 0) AS filled_x FROM cells
)
SELECT series_id, feature, count(x) AS n_finite, avg(x) AS mean_value, stddev_samp(x) AS std_value,
    min(x) AS min_value, quantile_cont(x, 0.25) AS q25_value, median(x) AS median_value,
    quantile_cont(x, 0.75) AS q75_value, max(x) AS max_value,
    var_pop(filled_x) AS filled_variance, round(filled_variance, 9) > 0.01 AS is_kept
FROM filled
GROUP BY series_id, feature
