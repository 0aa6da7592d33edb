-- Design rows scaled by the standard and by the robust scaler of their training rows.
WITH cells AS (
    SELECT series_id, ts, price, feature, if(isfinite(raw), raw, NULL) AS x
    FROM (SELECT DISTINCT * FROM model_inputs WHERE isfinite(price))
    UNPIVOT INCLUDE NULLS (raw FOR feature IN (COLUMNS('^feature_')))
), marked AS (
    SELECT *,
        if(row_number() OVER (per_feature ORDER BY ts) <= count(*) OVER per_feature * 4 // 5, 'train', 'test') AS split
    FROM cells
    WINDOW per_feature AS (PARTITION BY series_id, feature)
), filled AS (
    SELECT series_id, ts, split, feature,
        coalesce(x, avg(x) FILTER (split = 'train') OVER (PARTITION BY series_id, feature), 0) AS x
    FROM marked
), scalers AS (
    SELECT series_id, feature,
        unnest(['standard', 'robust']) AS scaler,
        unnest([avg(x), median(x)]) AS centre,
        unnest([stddev_pop(x), quantile_cont(x, 0.75) - quantile_cont(x, 0.25)]) AS spread
    FROM filled
    WHERE split = 'train'
    GROUP BY series_id, feature
), scaled AS (
    SELECT series_id, ts, scaler, split, feature, (x - centre) / if(spread < 1e-9, 1, spread) AS z
    FROM filled JOIN scalers USING (series_id, feature)
)
PIVOT scaled ON feature IN (
    'feature_0', 'feature_1', 'feature_2', 'feature_3', 'feature_4', 'feature_5', 'feature_6',
    'feature_7', 'feature_8', 'feature_9', 'feature_10', 'feature_11', 'feature_12', 'feature_13',
    'feature_14', 'feature_15', 'feature_16', 'feature_17', 'feature_18', 'feature_19'
)
USING max(z)
GROUP BY series_id, ts, scaler, split
